"""Chunk history audits: integrity checks, per-version changes and content hash verification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    left,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from policyloom.functions import keys
from policyloom.functions.times import period_end
from policyloom.operators.chunking import DEFAULT_CHUNKING, ChunkingConfig
from policyloom.operators.skew import with_running_aggregates
from policyloom.scratch import checkpoint

_VERSION_KEYS = ["record_id", "valid_from", "content_hash"]


def audit_history(
    history: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Count overlapping and incomplete periods, current versions, duplicate rows and invalid chunks per document.

    `chunk_key` and `valid_from` identify a row, so duplicates are detected without comparing text.
    """
    length = F.length("chunk")
    is_valid = coalesce(
        (length > chunking.min_chars) & (length == col("chunk_length")), lit(False)
    )
    chunk_stats = history.groupBy(
        *_VERSION_KEYS, "valid_to", "chunk_index", "chunk_key"
    ).agg(
        count("*").alias("copies"),
        count_if(~is_valid).alias("bad"),
        F.max("is_current").alias("is_current"),
    )
    index_count = count_distinct("chunk_index")
    periods = chunk_stats.groupBy(*_VERSION_KEYS, "valid_to").agg(
        F.sum(col("copies") - 1).alias("repeats"),
        F.sum("bad").alias("bad"),
        F.max("is_current").alias("is_current"),
        ((F.min("chunk_index") != 0) | (F.max("chunk_index") != index_count - 1)).alias(
            "is_broken"
        ),
    )
    period_start = unix_micros("valid_from")
    periods_with_prior_end = with_running_aggregates(
        periods, "record_id", period_start, {"earlier_end": period_end()}
    )
    audit = periods_with_prior_end.groupBy("record_id").agg(
        count("*").alias("periods"),
        count_if(period_start < col("earlier_end")).alias("overlapping_periods"),
        count_if("is_broken").alias("broken_periods"),
        count_distinct(when(col("is_current"), col("content_hash"))).alias(
            "current_versions"
        ),
        F.sum("repeats").alias("repeated_rows"),
        F.sum("bad").alias("bad_chunks"),
    )
    violation_count = expr(
        "overlapping_periods + broken_periods + repeated_rows + bad_chunks"
    )
    return audit.withColumn(
        "sound", (col("current_versions") <= 1) & (violation_count == 0)
    )


def compute_version_changes(history: DataFrame) -> DataFrame:
    """Number each document's versions and count the chunk texts that each one added, kept and removed."""
    distinct_versions = history.select(*_VERSION_KEYS).distinct()
    ranked = with_running_aggregates(
        distinct_versions,
        "record_id",
        unix_micros("valid_from"),
        {"before": struct("valid_from", "content_hash")},
        count="earlier",
        then_by=["content_hash"],
    )
    versions = checkpoint(
        ranked.select(
            *_VERSION_KEYS,
            (col("earlier") + 1).cast("int").alias("version_no"),
            expr("before.content_hash = content_hash").alias("is_repeat"),
        )
    )

    join_keys = ["record_id", "version_no"]
    first_occurrences = versions.groupBy("record_id", "content_hash").agg(
        F.min("version_no").alias("version_no")
    )
    first_occurrences = first_occurrences.select(
        *join_keys, lit(True).alias("is_debut")
    )
    change_kind = (
        when(col("version_no") == 1, "first")
        .when(col("is_repeat"), "repeat")
        .when(col("is_debut").isNull(), "revert")
        .when(expr("texts_added = 0 AND texts_removed = 0"), "same_text")
        .otherwise("edit")
    )
    count_columns = ["texts_added", "texts_kept", "texts_removed"]
    return (
        versions.join(first_occurrences, join_keys, "left")
        .join(_count_text_changes(history, versions), join_keys, "left")
        .fillna(0, count_columns)
        .select(
            *join_keys,
            "valid_from",
            "content_hash",
            change_kind.alias("change_kind"),
            *count_columns,
        )
    )


def _count_text_changes(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Count added, kept and removed texts by exploding each text into rows for its own version and the next."""
    texts = history.filter(col("chunk").isNotNull()).select(
        *_VERSION_KEYS, keys.fingerprint("chunk").alias("text")
    )
    # Deduplicate before the join to avoid skew: all copies of a duplicate row would go to the same task.
    exploded = (
        texts.distinct()
        .join(versions, _VERSION_KEYS)
        .withColumn("ahead", explode(array(lit(0), lit(1))))
    )
    presence = exploded.groupBy(
        "record_id", (col("version_no") + col("ahead")).alias("version_no"), "text"
    ).agg(
        (F.min("ahead") == 0).alias("in_this"),
        (F.max("ahead") == 1).alias("in_previous"),
    )
    return presence.groupBy("record_id", "version_no").agg(
        count_if(expr("in_this AND NOT in_previous")).alias("texts_added"),
        count_if(expr("in_this AND in_previous")).alias("texts_kept"),
        count_if(expr("NOT in_this")).alias("texts_removed"),
    )


def reassemble_versions(
    chunks: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Reassemble each version's text from `chunks` (one row per chunk key) and verify its content hash.

    Each group is a single document version, so it is no larger than the source row it came from.
    """
    entry = struct("chunk_index", "chunk_key", "chunk", "category")
    versions = chunks.groupBy("record_id", "content_hash").agg(
        sort_array(collect_list(entry)).alias("pieces")
    )
    last_index = size("pieces") - 1
    segments = transform(
        "pieces.chunk",
        lambda chunk, i: when(
            i < last_index, left(chunk, lit(chunking.step))
        ).otherwise(chunk),
    )
    reassembled = versions.select(
        "record_id",
        "content_hash",
        concat_ws("", segments).alias("content"),
        size("pieces").cast("bigint").alias("chunks"),
        (col("pieces.chunk_index") == sequence(lit(0), last_index)).alias("contiguous"),
        col("pieces")[0]["category"].alias("category"),
    )
    return reassembled.withColumn(
        "verified", keys.content_hash() == col("content_hash")
    ).drop("category")

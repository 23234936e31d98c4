"""Reports across Bronze, Silver, Gold and the index."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    zeroifnull,
)

from policyloom.errors import require_positive
from policyloom.functions.text import fill_missing_category
from policyloom.operators.changes import join_snapshots
from policyloom.operators.chunking import (
    DEFAULT_CHUNKING,
    ChunkingConfig,
    explode_chunk_keys,
)
from policyloom.operators.history import (
    changed_documents,
    current_rows,
    get_live_chunks,
    with_text,
)
from policyloom.operators.skew import latest_per_key
from policyloom.operators.worklist import plan_embedding, exclude_documents
from policyloom.scratch import checkpoint_and_count


def sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name and sum every non-key column per `key`, treating missing values as 0."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    sums = [
        zeroifnull(F.sum(col(name).cast("bigint"))).alias(name)
        for name in unioned.columns
        if name != key
    ]
    return unioned.groupBy(key).agg(*sums)


def summarise_layers(
    bronze: DataFrame, history: DataFrame, gold: DataFrame, by_category: bool = False
) -> DataFrame:
    """Return exact row, document and version counts and the last write time per layer, optionally by category."""
    group_cols = ["category"] if by_category else []

    def summarise_layer(layer: str, df: DataFrame, timestamp_col: str) -> DataFrame:
        group_exprs = [fill_missing_category().alias(name) for name in group_cols]
        versions = df.groupBy(*group_exprs, "record_id", "content_hash").agg(
            count("*").alias("rows"), F.max(timestamp_col).alias("written_at")
        )
        totals = versions.groupBy(*group_cols).agg(
            zeroifnull(F.sum("rows")).alias("total_rows"),
            count_distinct("record_id").alias("documents"),
            count("*").alias("versions"),
            F.max("written_at").alias("last_written_at"),
        )
        return totals.select(lit(layer).alias("layer"), "*")

    return (
        summarise_layer("bronze", bronze, "ingested_at")
        .union(summarise_layer("silver", history, "processed_at"))
        .union(summarise_layer("silver_current", current_rows(history), "processed_at"))
        .union(summarise_layer("gold", gold, "embedded_at"))
    )


def reconcile_layers(
    bronze: DataFrame,
    history: DataFrame,
    gold: DataFrame,
    index: DataFrame,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> DataFrame:
    """Report, per document, where each layer is out of sync with its upstream layer."""
    changes = changed_documents(bronze, current_rows(history), chunking)
    pending_changes = changes.filter("rows_to_close > 0 OR chunks_to_open > 0")

    live_keys = get_live_chunks(history, chunking).select(
        "chunk_key", col("record_id").alias("live_in")
    )
    gold_keys = gold.select("chunk_key", col("record_id").alias("stored_in")).distinct()
    index_keys = index.select("chunk_key", lit(True).alias("is_indexed"))
    chunks = gold_keys.join(index_keys, "chunk_key", "left").join(
        live_keys, "chunk_key", "full"
    )

    mismatch_counts = sum_by_key(
        "record_id",
        pending_changes.select("record_id", lit(1).alias("silver_behind")),
        chunks.select(
            coalesce("stored_in", "live_in").alias("record_id"),
            col("stored_in").isNull().alias("unembedded"),
            col("live_in").isNull().alias("outdated"),
            expr("stored_in IS NOT NULL AND is_indexed IS NULL").alias("unindexed"),
        ),
        bronze.select("record_id"),
        history.select("record_id"),
    )
    in_sync = expr("silver_behind + unembedded + outdated + unindexed = 0")
    return mismatch_counts.withColumns(
        {"silver_behind": col("silver_behind") > 0, "in_sync": in_sync}
    )


def estimate_pending_work(
    bronze: DataFrame,
    history: DataFrame,
    gold: DataFrame,
    now: datetime,
    batch_sizes: Sequence[int] = (1,),
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> DataFrame:
    """Estimate the work for a refresh at `now`, including the number of model calls at each batch size.

    The chunks that the merge would insert are derived from text lengths, so no text is chunked or shuffled.
    """
    for batch_size in batch_sizes:
        require_positive("batch_size", batch_size)
    changes = checkpoint_and_count(
        changed_documents(bronze, current_rows(history), chunking),
        rows_to_close=F.sum("rows_to_close"),
        chunks_to_open=F.sum("chunks_to_open"),
    )
    new_chunks = explode_chunk_keys(changes.rows, col("chunks_to_open")).withColumn(
        "valid_from", lit(now)
    )
    unchanged_chunks = exclude_documents(
        with_text(current_rows(history), chunking), changes.rows, changes.count
    )
    live_chunks = latest_per_key(
        unchanged_chunks.select(*new_chunks.columns).union(new_chunks),
        ["chunk_key"],
        ["valid_from"],
    )
    worklist = plan_embedding(live_chunks, gold)
    metrics = {
        "changed_documents": changes.count,
        **changes.totals,
        "stale_documents": worklist.stale.count,
        "rows_to_delete": worklist.stale.totals["gold_rows"],
    }
    return (
        worklist.chunks.rows.agg(count("*").alias("chunks_to_embed"))
        .select(
            explode(array(*map(lit, batch_sizes))).alias("batch_size"),
            *[
                lit(value or 0).cast("bigint").alias(name)
                for name, value in metrics.items()
            ],
            "chunks_to_embed",
        )
        .withColumn("batches", ceil(col("chunks_to_embed") / col("batch_size")))
    )


def get_index_status(searchable: DataFrame, entries: DataFrame) -> DataFrame:
    """Compare the index `entries` with Gold's `searchable` rows and return one row of counts and a `ready` flag."""
    counts = join_snapshots(entries, searchable, ["chunk_key"]).agg(
        count("new").alias("expected"),
        count("old").alias("indexed"),
        count_if(col("old").isNull()).alias("missing"),
        count_if(col("old") != col("new")).alias("stale"),
        count_if(col("new").isNull()).alias("orphaned"),
    )
    return counts.withColumn(
        "ready", expr("expected > 0 AND missing + stale + orphaned = 0")
    )

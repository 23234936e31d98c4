"""The chunk history (Silver): a type 2 slowly changing dimension with half-open validity periods."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from policyloom.functions.text import text_length
from policyloom.operators import changes
from policyloom.operators.chunking import (
    CHUNK_COLUMNS,
    DEFAULT_CHUNKING,
    ChunkingConfig,
    chunk_deliveries,
)
from policyloom.operators.deliveries import DELIVERY_ORDER, get_latest_deliveries
from policyloom.operators.skew import (
    latest_per_key,
    lookup_join,
    with_running_aggregates,
)

SILVER_COLUMNS = (
    *CHUNK_COLUMNS,
    "ingested_at",
    "processed_at",
    "valid_from",
    "valid_to",
    "is_current",
)


def current_rows(history: DataFrame) -> DataFrame:
    """Return the rows that have not been superseded by a later version."""
    return history.filter("is_current")


def filter_valid_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows whose validity period contains `as_of`, regardless of `is_current`."""
    return history.filter(
        (col("valid_from") <= as_of)
        & (col("valid_to").isNull() | (col("valid_to") > as_of))
    )


def with_text(df: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING) -> DataFrame:
    """Return the rows whose chunk is long enough to embed."""
    return df.filter(
        col("chunk").isNotNull() & (col("chunk_length") > chunking.min_chars)
    )


def select_embeddable_chunks(
    df: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Filter history rows to those long enough to embed, keeping the latest row per chunk key."""
    return latest_per_key(with_text(df, chunking), ["chunk_key"], ["valid_from"])


def get_live_chunks(
    history: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Return the current, embeddable chunks that Gold should contain."""
    return select_embeddable_chunks(current_rows(history), chunking)


def changed_documents(
    bronze: DataFrame, history: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Find documents whose latest delivery is not their only current version, with counts of rows to close and open.

    `change_kind` is `new` if the document has no history, `returned` if it has no current row, otherwise `edited`.
    Both sides are reduced to one narrow row per document before the join, so no text is shuffled.
    """
    source = bronze.select(
        "record_id",
        *DELIVERY_ORDER,
        chunking.count(text_length("content")).alias("chunks_to_open")
    )
    counts = history.groupBy(
        "record_id", when(col("is_current"), col("content_hash")).alias("current_hash")
    ).agg(count_if("is_current").alias("rows"))
    current_state = counts.groupBy("record_id").agg(
        F.sum("rows").alias("current_rows"),
        F.min("current_hash").alias("low"),
        F.max("current_hash").alias("high"),
    )
    change_kind = (
        when(col("current_rows").isNull(), "new")
        .when(col("current_rows") == 0, "returned")
        .when(expr("low != content_hash OR high != content_hash"), "edited")
    )
    return (
        get_latest_deliveries(source)
        .join(current_state, "record_id", "left")
        .withColumns(
            {"change_kind": change_kind, "rows_to_close": zeroifnull("current_rows")}
        )
        .filter(col("change_kind").isNotNull())
        .select(
            "record_id",
            "content_hash",
            "change_kind",
            "rows_to_close",
            "chunks_to_open",
        )
    )


def open_chunks(chunks: DataFrame, now: datetime) -> DataFrame:
    """Build history rows for chunks that become current at `now`."""
    scd_columns = {
        "processed_at": lit(now),
        "valid_from": lit(now),
        "valid_to": lit(None).cast("timestamp"),
        "is_current": lit(True),
    }
    return chunks.withColumns(scd_columns).select(*SILVER_COLUMNS)


def filter_by_documents(
    chunks: DataFrame, documents: DataFrame, document_count: int | None = None
) -> DataFrame:
    """Return the chunk rows that belong to `documents`."""
    return lookup_join(
        chunks,
        documents.select("record_id"),
        "record_id",
        "left_semi",
        ["chunk_key"],
        document_count,
    )


def close_chunks(
    history: DataFrame,
    documents: DataFrame,
    now: datetime,
    document_count: int | None = None,
) -> DataFrame:
    """Return `history` with all current rows of `documents` closed at `now`."""
    changed_ids = documents.select("record_id", lit(True).alias("is_changed"))
    flagged = lookup_join(
        history,
        changed_ids,
        "record_id",
        "left",
        ["chunk_key", "valid_from"],
        document_count,
    )
    should_close = col("is_current") & col("is_changed").isNotNull()
    updates = {
        "valid_to": when(should_close, lit(now)).otherwise(col("valid_to")),
        "is_current": col("is_current") & ~should_close,
    }
    return flagged.withColumns(updates).select(*history.columns)


def backfill_history(
    bronze: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Rebuild the history as if it had been refreshed after every ingestion batch, in a fixed number of passes.

    Validity periods are computed from keys and timestamps only. Text is joined in last, for the deliveries that
    start a version.
    """
    batch_keys = ["record_id", "ingested_at"]
    deduplicated = latest_per_key(bronze, batch_keys, DELIVERY_ORDER)
    ingest_time = unix_micros("ingested_at")

    log = deduplicated.select(*batch_keys, "content_hash")
    lagged = with_running_aggregates(
        log, "record_id", ingest_time, {"before": struct("ingested_at", "content_hash")}
    )
    version_starts = lagged.filter("NOT before.content_hash <=> content_hash").select(
        *batch_keys
    )

    # With timestamps negated, the running max over preceding rows gives the start of the next version.
    periods = with_running_aggregates(
        version_starts, "record_id", -ingest_time, {"next_start": -ingest_time}
    ).select(*batch_keys, timestamp_micros(-col("next_start")).alias("valid_to"))
    versions = deduplicated.join(periods, batch_keys).withColumns(
        {
            "processed_at": col("ingested_at"),
            "valid_from": col("ingested_at"),
            "is_current": col("valid_to").isNull(),
        }
    )
    return chunk_deliveries(versions, chunking).select(*SILVER_COLUMNS)


def get_chunks_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per chunk valid at `as_of`, with `current_now` true if the same chunk is also current now."""
    snapshot = latest_per_key(
        filter_valid_at(history, as_of), ["chunk_key"], ["valid_from"]
    )
    current_keys = (
        current_rows(history)
        .select("chunk_key")
        .distinct()
        .withColumn("current_now", lit(True))
    )
    return snapshot.join(current_keys, "chunk_key", "left").fillna(
        {"current_now": False}
    )


def get_history_changes(
    history: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Return the net row changes to the history between `since` and `until`.

    Rows are only inserted and later closed, and they record both timestamps. The change feed is therefore a
    filter that is pushed down to the Parquet scan; no snapshots are built or joined.
    """
    if until < since:
        raise ValueError("until must not be before since")
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    is_inserted = (valid_from > since) & (valid_from <= until)
    is_closed = (valid_from <= since) & (valid_to > since) & (valid_to <= until)
    change_types = when(is_inserted, array(lit(changes.INSERT))).otherwise(
        array(lit(changes.BEFORE_UPDATE), lit(changes.AFTER_UPDATE))
    )
    keep_valid_to = (col("change_type") != changes.BEFORE_UPDATE) & (valid_to <= until)
    return (
        history.filter(is_inserted | is_closed)
        .distinct()
        .withColumn("change_type", explode(change_types))
        .withColumn("valid_to", when(keep_valid_to, valid_to))
        .withColumn("is_current", valid_to.isNull())
    )

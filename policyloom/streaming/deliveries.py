"""Streaming jobs over deliveries. Input rows must include the Bronze keys; see `operators.deliveries.with_keys`."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, window

from policyloom.functions.text import fill_missing_category, text_length
from policyloom.functions.times import HOUR, micros_between, utc_now
from policyloom.jobs.silver import merge_deliveries
from policyloom.jobs.upsert import upsert
from policyloom.operators.chunking import DEFAULT_CHUNKING, ChunkingConfig
from policyloom.operators.deliveries import (
    BRONZE_COLUMNS,
    DELIVERY_ORDER,
    get_latest_deliveries,
)
from policyloom.operators.skew import broadcast_if_small
from policyloom.scratch import Counted, checkpoint_and_count
from policyloom.sources.table import Table
from policyloom.streaming.runner import MicroBatch, run_stream

# A revision that reaches Bronze more than a week after it was saved is late.
LATE_AFTER = 168 * HOUR

# Use few partitions: Spark writes a file per state store partition in every batch, however small the state is.
_LITTLE_STATE = {"spark.sql.shuffle.partitions": "4"}


def track_latest_versions(
    deliveries: DataFrame, versions: Table, progress: str, every: str | None = None
) -> None:
    """Maintain one row per document in `versions`: its latest delivery, first ingestion time and delivery count.

    The table is the only state. Each batch is aggregated to one row per document and merged with the
    existing rows for those documents, so the result does not depend on arrival order.
    """

    def aggregate_by_record(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("record_id")
            .agg(
                F.max(struct(*DELIVERY_ORDER)).alias("latest"),
                F.min("first_ingested_at").alias("first_ingested_at"),
                F.sum("deliveries").alias("deliveries"),
            )
            .select("record_id", "latest.*", "first_ingested_at", "deliveries")
        )

    def upsert_versions(batch: MicroBatch) -> None:
        if batch.has_reached(versions):
            return
        deliveries_df = batch.rows.withColumns(
            {"first_ingested_at": col("ingested_at"), "deliveries": lit(1)}
        )
        updates = checkpoint_and_count(aggregate_by_record(deliveries_df))
        if versions.exists:
            updates = checkpoint_and_count(
                aggregate_by_record(
                    _read_matching_records(updates, versions).unionByName(updates.rows)
                )
            )
        upsert(versions, updates, ["record_id"], batch.receipt)

    run_stream(
        deliveries.select("record_id", *DELIVERY_ORDER),
        progress,
        upsert_versions,
        every,
    )


def maintain_silver(
    deliveries: DataFrame,
    silver: Table,
    latest_deliveries: Table,
    progress: str,
    clock: Callable[[], datetime] = utc_now,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    every: str | None = None,
) -> None:
    """Merge deliveries into Silver as they arrive, in any order.

    `latest_deliveries` stores the ordering key of each document's latest delivery, which Silver cannot
    record for a version without chunks or for an unchanged duplicate. It is committed after Silver, so a
    retried batch selects the same deliveries.
    """

    def merge_batch(batch: MicroBatch) -> None:
        if batch.has_reached(latest_deliveries):
            return
        updates = checkpoint_and_count(get_latest_deliveries(batch.rows))
        if latest_deliveries.exists:
            existing_df = _read_matching_records(updates, latest_deliveries).select(
                "record_id", struct(*DELIVERY_ORDER).alias("head")
            )
            joined_df = updates.rows.join(existing_df, "record_id", "left")
            is_newer = col("head").isNull() | (struct(*DELIVERY_ORDER) > col("head"))
            updates = checkpoint_and_count(joined_df.filter(is_newer).drop("head"))
        if not batch.has_reached(silver):
            merge_deliveries(updates.rows, silver, clock(), chunking, batch.receipt)
        upsert(
            latest_deliveries,
            updates.select("record_id", *DELIVERY_ORDER),
            ["record_id"],
            batch.receipt,
        )

    run_stream(deliveries.select(*BRONZE_COLUMNS), progress, merge_batch, every)


def daily_ingest_metrics(
    deliveries: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Aggregate volume, unusable documents and late revisions per UTC day and category, in batch or streaming mode."""
    length = col("length")
    return (
        deliveries.withColumn("length", text_length("content"))
        .groupBy(
            window("ingested_at", "1 day"), fill_missing_category().alias("category")
        )
        .agg(
            count("*").alias("deliveries"),
            F.sum(length).alias("content_chars"),
            F.sum(chunking.count(length)).alias("chunks"),
            count_if(length <= chunking.min_chars).alias("without_chunks"),
            count_if(micros_between("revised_at", "ingested_at") > LATE_AFTER).alias(
                "late_revisions"
            ),
        )
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def monitor_ingestion(
    deliveries: DataFrame, metrics: Table, progress: str, every: str | None = None
) -> None:
    """Upsert the output of `daily_ingest_metrics` into the `metrics` table.

    There is no watermark, so late rows still update their day's totals. The state is one row per day and category.
    """

    def upsert_metrics(batch: MicroBatch) -> None:
        # A retried batch must be recomputed for Spark to commit its state; upserting its totals is idempotent.
        upsert(metrics, checkpoint_and_count(batch.rows), ["window_start", "category"])

    run_stream(
        daily_ingest_metrics(deliveries),
        progress,
        upsert_metrics,
        every,
        "update",
        _LITTLE_STATE,
    )


def _read_matching_records(documents: Counted, table: Table) -> DataFrame:
    record_ids_df = broadcast_if_small(
        documents.rows.select("record_id"), documents.count
    )
    return table.read().join(record_ids_df, "record_id", "left_semi")

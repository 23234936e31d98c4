"""Merge deliveries into the SCD Type 2 chunk history (Silver)."""

import logging
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, zeroifnull

from policyloom.functions.text import text_length
from policyloom.jobs.bronze import Arrivals
from policyloom.operators.changes import AFTER_UPDATE, BEFORE_UPDATE, INSERT
from policyloom.operators.chunking import (
    DEFAULT_CHUNKING,
    ChunkingConfig,
    chunk_deliveries,
    explode_chunk_keys,
)
from policyloom.operators.deliveries import BRONZE_COLUMNS, get_latest_deliveries
from policyloom.operators.history import (
    changed_documents,
    close_chunks,
    current_rows,
    open_chunks,
    filter_by_documents,
)
from policyloom.operators.quality import check_unique, enforce, require_columns
from policyloom.operators.skew import broadcast_if_small, prefilter_by_key_hash
from policyloom.scratch import Counted, checkpoint_and_count
from policyloom.sources.catalog import TableName
from policyloom.sources.table import CommitMetadata, Table

logger = logging.getLogger(__name__)

# Sort order of rows in compacted files.
SILVER_ORDER = ("record_id", "valid_from", "chunk_key")


@dataclass(frozen=True)
class MergeResult:
    """Metrics for a merge. A delivered document with no chunks counts as changed every time it is processed.

    If the merge wrote anything, `documents` contains the `record_id` of each changed document and `changes`
    contains the opened and closed rows, tagged with a `change_type`.
    """

    changed_documents: int
    closed_rows: int
    opened_rows: int
    documents: Counted | None = field(
        default=None, compare=False, repr=False, kw_only=True
    )
    changes: DataFrame | None = field(
        default=None, compare=False, repr=False, kw_only=True
    )


@dataclass(frozen=True)
class SilverReport(MergeResult):
    """Merge metrics plus Silver's row counts after the merge."""

    current_rows: int
    total_rows: int


def silver_table(spark: SparkSession, location: str | TableName) -> Table:
    """Return the Silver table, partitioned by `is_current` so a refresh neither reads nor rewrites closed rows."""
    return Table(spark, location, partition_by=["is_current"])


def catch_up(
    bronze: Table,
    silver: Table,
    now: datetime,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> SilverReport:
    """Incrementally refresh Silver from Bronze, reading only deliveries that arrived after the last watermark.

    This is sufficient because a new delivery supersedes all earlier deliveries of the same document. If a
    batch has an out-of-order timestamp, all of Bronze is read.
    """
    watermark_key = f"merged {bronze.path}"
    arrivals = Arrivals.of(bronze)
    watermark = (
        Arrivals(**silver.notes[watermark_key])
        if watermark_key in silver.notes
        else Arrivals(0, 0)
    )
    if watermark == arrivals and silver.exists:
        return _build_report(silver, MergeResult(0, 0, 0))
    commit_metadata = {watermark_key: asdict(arrivals)}
    report = refresh_silver(
        bronze.read().filter(arrivals.since(watermark)),
        silver,
        now,
        chunking,
        commit_metadata,
    )
    if report.changes is None:
        silver.annotate(commit_metadata)
    return report


def refresh_silver(
    bronze: DataFrame,
    silver: Table,
    now: datetime,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    notes: CommitMetadata = None,
) -> SilverReport:
    """Merge the deliveries in `bronze` into Silver and report the resulting row counts."""
    return _build_report(silver, merge_deliveries(bronze, silver, now, chunking, notes))


def merge_deliveries(
    bronze: DataFrame,
    silver: Table,
    now: datetime,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    notes: CommitMetadata = None,
) -> MergeResult:
    """Make each document's latest delivery its current version, creating Silver if it does not exist.

    Old rows are closed and new rows opened with the same timestamp in a single commit, so validity
    periods have no overlaps or gaps. Only changed documents are chunked, and nothing is written if
    there are no changes.
    """
    bronze = require_columns(bronze, BRONZE_COLUMNS, "Bronze").select(*BRONZE_COLUMNS)
    if not silver.exists:
        latest, opened_df = _open_versions(get_latest_deliveries(bronze), now, chunking)
        silver.overwrite(opened_df, notes)
        change_feed = _build_change_feed(opened_df, opened_df.limit(0), now)
        return MergeResult(
            latest.count,
            0,
            latest.totals["chunks"],
            documents=latest.select("record_id"),
            changes=change_feed,
        )

    changes = checkpoint_and_count(
        changed_documents(bronze, current_rows(silver.read()), chunking),
        closing=zeroifnull(F.sum("rows_to_close")),
        opening=zeroifnull(F.sum("chunks_to_open")),
    )
    counts = changes.count, changes.totals["closing"], changes.totals["opening"]
    if not any(counts[1:]):
        return MergeResult(*counts)
    changed_ids = changes.rows.select("record_id")

    def get_superseded_rows(df: DataFrame) -> DataFrame:
        return filter_by_documents(current_rows(df), changed_ids, changes.count)

    latest = get_latest_deliveries(prefilter_by_key_hash(bronze, changes, "record_id"))
    _, opened_df = _open_versions(
        latest.join(broadcast_if_small(changed_ids, changes.count), "record_id"),
        now,
        chunking,
    )
    change_feed = _build_change_feed(opened_df, get_superseded_rows(silver.read()), now)
    silver.merge(
        get_superseded_rows,
        lambda df: close_chunks(df, changed_ids, now, changes.count),
        opened_df,
        notes,
    )
    return MergeResult(
        *counts, documents=changes.select("record_id"), changes=change_feed
    )


def _build_change_feed(
    opened_df: DataFrame, superseded_df: DataFrame, now: datetime
) -> DataFrame:
    """Return inserts for `opened_df`, plus update pre- and post-images for the distinct rows of `superseded_df`."""
    before_df = (
        superseded_df.select(*opened_df.columns)
        .distinct()
        .withColumn("change_type", lit(BEFORE_UPDATE))
    )
    after_df = before_df.withColumns(
        {
            "valid_to": lit(now),
            "is_current": lit(False),
            "change_type": lit(AFTER_UPDATE),
        }
    )
    return (
        opened_df.withColumn("change_type", lit(INSERT))
        .union(before_df)
        .union(after_df)
    )


def _build_report(silver: Table, merge_result: MergeResult) -> SilverReport:
    current_count, total_count = (
        silver.read().agg(count_if("is_current"), count("*")).first()
    )
    report = SilverReport(
        **vars(merge_result), current_rows=current_count, total_rows=total_count
    )
    logger.info("Refreshed %s: %s", silver.path, report)
    return report


def _open_versions(
    deliveries: DataFrame, now: datetime, chunking: ChunkingConfig
) -> tuple[Counted, DataFrame]:
    """Return the counted `deliveries` and their new history rows. Raises `DataQualityError` on duplicate chunk keys."""
    chunk_count = chunking.count(text_length("content"))
    latest = checkpoint_and_count(deliveries, chunks=zeroifnull(F.sum(chunk_count)))
    enforce(
        [
            check_unique(
                explode_chunk_keys(latest.rows, chunk_count),
                "chunk_key",
                "the incoming chunks",
            )
        ]
    )
    return latest, open_chunks(chunk_deliveries(latest.rows, chunking), now)

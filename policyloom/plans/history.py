"""Plans for document chunking and the Silver chunk history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from policyloom.jobs.silver import merge_deliveries, refresh_silver, silver_table
from policyloom.operators import history, history_audit
from policyloom.operators.chunking import (
    DEFAULT_CHUNKING,
    ChunkingConfig,
    explode_chunks,
    compute_chunking_costs,
)
from policyloom.operators.deliveries import get_latest_deliveries
from policyloom.operators.skew import repartition_if_small
from policyloom.plans.dataset import (
    MERGE_TIMESTAMP,
    QUARTER_END,
    QUARTER_START,
    Dataset,
)
from policyloom.scratch import create_scratch_folder

CANDIDATE_SETTINGS = (
    ChunkingConfig(250, 50),
    ChunkingConfig(500, 0),
    ChunkingConfig(500, 100),
    ChunkingConfig(1000, 200),
)


def chunk_documents(
    spark: SparkSession, data_dir: str, chunking: ChunkingConfig = DEFAULT_CHUNKING
) -> DataFrame:
    """Split each text in `documents` into overlapping chunks for embedding."""
    documents_df = repartition_if_small(
        Dataset(spark, data_dir)["documents"].select("doc_id", "text"), "doc_id"
    )
    offset = (col("chunk_index") * chunking.step).alias("start_offset")
    return explode_chunks(documents_df, "text", chunking).select(
        "doc_id", "chunk_index", offset, "chunk", "chunk_length"
    )


def chunk_setting_costs(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[ChunkingConfig] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Compare chunk size and overlap settings by embedding volume and amount of text dropped."""
    return compute_chunking_costs(
        get_latest_deliveries(Dataset(spark, data_dir).bronze()), "content", settings
    )


def changed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents whose latest delivery is new to Silver or differs from their current chunks."""
    dataset = Dataset(spark, data_dir)
    return history.changed_documents(dataset.bronze(), dataset["chunk_history"])


def silver_first_load(
    spark: SparkSession, data_dir: str, now: datetime = MERGE_TIMESTAMP
) -> DataFrame:
    """Create the Silver table from the latest delivery of each document, and return it."""
    silver = silver_table(spark, create_scratch_folder(spark, "silver"))
    refresh_silver(Dataset(spark, data_dir).bronze(), silver, now)
    return silver.read()


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, now: datetime = MERGE_TIMESTAMP
) -> DataFrame:
    """Merge deliveries into the SCD Type 2 history, closing superseded chunks, and return the full Silver table."""
    dataset = Dataset(spark, data_dir)
    silver = silver_table(spark, create_scratch_folder(spark, "silver")).adopt(
        dataset.path("chunk_history")
    )
    refresh_silver(dataset.bronze(), silver, now)
    return silver.read()


def silver_merge_changes(
    spark: SparkSession, data_dir: str, now: datetime = MERGE_TIMESTAMP
) -> DataFrame:
    """Merge deliveries into the existing history, and return the change feed for that merge."""
    dataset = Dataset(spark, data_dir)
    silver = silver_table(spark, create_scratch_folder(spark, "silver")).adopt(
        dataset.path("chunk_history")
    )
    changes_df = merge_deliveries(dataset.bronze(), silver, now).changes
    if changes_df is None:
        changes_df = silver.read().limit(0).withColumn("change_type", lit(""))
    return changes_df.select(
        "chunk_key",
        "valid_from",
        "change_type",
        "record_id",
        "chunk",
        "valid_to",
        "is_current",
    )


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the delivery log, as if it had been refreshed after every ingestion batch."""
    backfilled_df = history.backfill_history(Dataset(spark, data_dir).bronze())
    silver = silver_table(spark, create_scratch_folder(spark, "silver")).overwrite(
        backfilled_df
    )
    return silver.read().select(
        "chunk_key",
        "valid_from",
        "record_id",
        "content_hash",
        "chunk_index",
        "chunk",
        "valid_to",
        "is_current",
    )


def chunks_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = QUARTER_START
) -> DataFrame:
    """Return a point-in-time snapshot of the chunks valid at `moment`, flagging those that are still current."""
    return history.get_chunks_as_of(
        Dataset(spark, data_dir)["chunk_history"], moment
    ).select(
        "chunk_key",
        "record_id",
        "content_hash",
        "chunk_index",
        "chunk",
        "source_file",
        "valid_from",
        "valid_to",
        "current_now",
    )


def silver_change_feed(
    spark: SparkSession,
    data_dir: str,
    since: datetime = QUARTER_START,
    until: datetime = QUARTER_END,
) -> DataFrame:
    """Return the net row changes in Silver between `since` and `until`, for downstream consumers."""
    history_df = Dataset(spark, data_dir)["chunk_history"].select(
        "chunk_key", "valid_from", "record_id", "chunk", "valid_to"
    )
    return history.get_history_changes(history_df, since, until).select(
        "chunk_key",
        "valid_from",
        "change_type",
        "record_id",
        "chunk",
        "valid_to",
        "is_current",
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each document's history for overlaps, multiple current versions, duplicates and missing or invalid chunks."""
    return history_audit.audit_history(Dataset(spark, data_dir)["chunk_history"])


def document_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's versions with counts of chunk texts added, kept and removed, flagging reverts."""
    return history_audit.compute_version_changes(
        Dataset(spark, data_dir)["chunk_history"]
    )


def reassemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each current document's text from its chunks and verify it against its content hash."""
    return history_audit.reassemble_versions(
        history.get_live_chunks(Dataset(spark, data_dir)["chunk_history"])
    )

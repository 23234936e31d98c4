"""Streaming jobs that embed chunks into Gold and upsert Gold rows into the vector index."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct

from policyloom.functions.times import utc_now
from policyloom.functions.vectors import is_valid_vector
from policyloom.jobs.compaction import DEFAULT_UPKEEP
from policyloom.jobs.gold import GOLD_ORDER
from policyloom.jobs.index import ENTRY_COLUMNS, VectorIndex
from policyloom.jobs.upsert import upsert
from policyloom.models.embedders import Embedder
from policyloom.operators.chunking import (
    CHUNK_COLUMNS,
    DEFAULT_CHUNKING,
    ChunkingConfig,
)
from policyloom.operators.embedding import embed_chunks
from policyloom.operators.history import get_live_chunks
from policyloom.operators.skew import broadcast_if_small_else_shuffle
from policyloom.operators.worklist import get_latest_embeddings
from policyloom.scratch import Counted, checkpoint_and_count
from policyloom.sources.table import Table
from policyloom.streaming.runner import MicroBatch, run_stream


def maintain_gold(
    history: DataFrame,
    gold: Table,
    embedder: Embedder,
    checkpoint_location: str,
    batch_size: int = 1,
    clock: Callable[[], datetime] = utc_now,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    trigger_interval: str | None = None,
) -> None:
    """Embed the live chunks in a stream of history rows and upsert them into Gold.

    Rows written by this job record their chunk's `valid_from`, and are replaced only by a row for the same chunk
    with a later one. Gold rows written any other way have no `valid_from`, so this job never re-embeds them.
    """

    def embed_batch(batch: MicroBatch) -> None:
        if batch.has_reached(gold):
            return
        incoming = checkpoint_and_count(
            get_live_chunks(batch.rows, chunking).select(*CHUNK_COLUMNS, "valid_from")
        )
        existing_df = gold.read() if gold.exists else incoming.rows.limit(0)
        pending_df = _join_stored_timestamp(incoming, existing_df, "valid_from").filter(
            "stored IS NULL OR valid_from > stored.at"
        )
        embedded = checkpoint_and_count(
            embed_chunks(pending_df.drop("stored"), embedder, clock(), batch_size)
        )
        upsert(gold, embedded, ["chunk_key"], batch.receipt, GOLD_ORDER)

    run_stream(
        history.filter("is_current"), checkpoint_location, embed_batch, trigger_interval
    )


def maintain_index(
    gold: DataFrame,
    index: VectorIndex,
    rejected: Table,
    checkpoint_location: str,
    trigger_interval: str | None = None,
) -> None:
    """Upsert a stream of Gold rows into the index, keeping each chunk's latest `embedded_at` in any arrival order.

    Rows with an invalid vector are appended to `rejected` and leave the index unchanged. Deletes are
    handled separately by `VectorIndex.sync`.
    """
    is_valid = is_valid_vector("embedding", index.dimensions)

    def index_batch(batch: MicroBatch) -> None:
        if batch.has_reached(index.entries):
            return
        incoming = checkpoint_and_count(batch.rows, unusable=count_if(~is_valid))
        if incoming.totals["unusable"] and not batch.has_reached(rejected):
            rejected.append(incoming.rows.filter(~is_valid), batch.receipt)
            DEFAULT_UPKEEP.apply(rejected, ["embedded_at", "chunk_key"])
        latest = Counted(
            get_latest_embeddings(incoming.rows.filter(is_valid)), incoming.count
        )
        joined_df = _join_stored_timestamp(
            latest, index.read_without_vectors(), "embedded_at"
        )
        updates = checkpoint_and_count(
            joined_df.filter("stored.at IS NULL OR embedded_at > stored.at").drop(
                "stored"
            )
        )
        index.replace(updates, updates.rows, batch.receipt)

    run_stream(
        gold.select(*ENTRY_COLUMNS, "embedded_at"),
        checkpoint_location,
        index_batch,
        trigger_interval,
    )


def _join_stored_timestamp(
    incoming: Counted, existing_df: DataFrame, timestamp_column: str
) -> DataFrame:
    """Add a `stored` struct whose `at` field is the chunk's latest `timestamp_column` in `existing_df`.

    `stored` is null if the chunk is not in `existing_df`; only `stored.at` is null if it exists without a timestamp.
    """
    stored_timestamp = (
        col(timestamp_column)
        if timestamp_column in existing_df.columns
        else lit(None).cast("timestamp")
    )
    chunk_keys_df = broadcast_if_small_else_shuffle(
        incoming.rows.select("chunk_key"), incoming.count
    )
    timestamps_df = (
        existing_df.join(chunk_keys_df, "chunk_key", "left_semi")
        .groupBy("chunk_key")
        .agg(struct(F.max(stored_timestamp).alias("at")).alias("stored"))
    )
    return incoming.rows.join(
        broadcast_if_small_else_shuffle(timestamps_df, incoming.count),
        "chunk_key",
        "left",
    )

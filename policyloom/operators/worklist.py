"""Plan which chunks to embed, keep and delete in Gold. Change detection reads keys and hashes, never vectors."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, when, zeroifnull

from policyloom.functions.keys import fingerprint
from policyloom.functions.vectors import is_valid_vector
from policyloom.operators.chunking import DEFAULT_CHUNKING, ChunkingConfig
from policyloom.operators.history import get_live_chunks
from policyloom.operators.skew import (
    broadcast_if_small,
    latest_per_key_low_shuffle,
    latest_per_key,
    lookup_join,
    prefilter_by_key_hash,
    top_n_per_key,
)
from policyloom.scratch import Counted, checkpoint, checkpoint_and_count

# Reason codes for chunks on the worklist.
NEW_DOCUMENT = "new_document"
CHANGED_DOCUMENT = "changed_document"
OTHER_MODEL = "other_model"
MISSING_CHUNK = "missing_chunk"


def get_latest_embeddings(gold: DataFrame) -> DataFrame:
    """Return the latest row for each chunk key."""
    return latest_per_key(gold, ["chunk_key"], ["embedded_at"])


def get_searchable_rows(
    gold: DataFrame, dimensions: int, model: str | None = None, in_place: bool = False
) -> DataFrame:
    """Return each chunk key's latest row if its vector is valid, optionally filtered by `model`.

    There is no fallback to an older vector when the latest is invalid. Set `in_place` when the caller
    will not otherwise shuffle the rows: it finds duplicate keys first and shuffles only their vectors.
    """
    latest = (
        latest_per_key_low_shuffle(gold, "chunk_key", ["embedded_at"])
        if in_place
        else get_latest_embeddings(gold)
    )
    valid = latest.filter(is_valid_vector("embedding", dimensions))
    return valid.filter(col("embedding_model") == model) if model else valid


def stale_documents(
    live_chunks: DataFrame, gold: DataFrame, model: str | None = None
) -> DataFrame:
    """Return documents in `live_chunks` whose Gold rows must all be replaced, with the `reason` and `gold_rows` count.

    A document is stale if it is missing from Gold, or if its live chunks and Gold rows do not all share one
    content hash. If the serving `model` is given, a row embedded by another model also makes it stale.
    """
    is_other_model = col("embedding_model") != model if model else lit(False)
    unioned = live_chunks.select(
        "record_id",
        "content_hash",
        lit(True).alias("is_live"),
        lit(False).alias("foreign"),
    ).union(gold.select("record_id", "content_hash", lit(False), is_other_model))
    versions = unioned.groupBy("record_id", "content_hash").agg(
        F.max("is_live").alias("is_live"),
        count_if(~col("is_live")).alias("gold_rows"),
        F.max("foreign").alias("foreign"),
    )
    reason = (
        when(~F.max("is_live"), None)
        .when(F.sum("gold_rows") == 0, NEW_DOCUMENT)
        .when(count("*") > 1, CHANGED_DOCUMENT)
        .when(F.max("foreign"), OTHER_MODEL)
    )
    documents = versions.groupBy("record_id").agg(
        reason.alias("reason"), F.sum("gold_rows").alias("gold_rows")
    )
    return documents.filter(col("reason").isNotNull())


@dataclass(frozen=True)
class Worklist:
    """Pending work for a Gold refresh: the `stale` documents and the keys of the `chunks` to embed."""

    stale: Counted
    chunks: Counted

    def with_text(
        self, history: DataFrame, chunking: ChunkingConfig = DEFAULT_CHUNKING
    ) -> DataFrame:
        """Return the pending chunks' `history` rows with their `reason`. Small worklists avoid shuffling other text."""
        pending_keys = broadcast_if_small(
            self.chunks.rows.select("chunk_key", "reason"), self.chunks.count
        )
        return get_live_chunks(
            prefilter_by_key_hash(history, self.chunks, "chunk_key"), chunking
        ).join(pending_keys, "chunk_key")


def plan_embedding(
    live_chunks: DataFrame, gold: DataFrame, model: str | None = None
) -> Worklist:
    """List the live chunks to embed, with a `reason`: all chunks of stale documents and any missing from Gold."""
    gold_keys = gold.select("chunk_key").distinct().withColumn("is_stored", lit(True))
    chunk_status = checkpoint(
        live_chunks.select("chunk_key", "record_id", "content_hash").join(
            gold_keys, "chunk_key", "left"
        )
    )
    stale = checkpoint_and_count(
        stale_documents(chunk_status, gold, model),
        gold_rows=zeroifnull(F.sum("gold_rows")),
    )
    with_reason = lookup_join(
        chunk_status,
        stale.rows.drop("gold_rows"),
        "record_id",
        "left",
        ["chunk_key"],
        stale.count,
    )
    pending_chunks = with_reason.filter(
        "reason IS NOT NULL OR is_stored IS NULL"
    ).fillna({"reason": MISSING_CHUNK})
    return Worklist(
        stale,
        checkpoint_and_count(pending_chunks.select("chunk_key", "record_id", "reason")),
    )


def find_missing_chunks(live_chunks: DataFrame, gold: DataFrame) -> DataFrame:
    """Return the live chunks whose keys are missing from Gold."""
    return live_chunks.join(
        gold.select("chunk_key").distinct(), "chunk_key", "left_anti"
    )


def exclude_documents(
    chunks: DataFrame, documents: DataFrame, document_count: int | None = None
) -> DataFrame:
    """Filter out the chunks that belong to any of `documents`."""
    return lookup_join(
        chunks,
        documents.select("record_id"),
        "record_id",
        "left_anti",
        ["chunk_key"],
        document_count,
    )


def find_orphan_keys(gold: DataFrame, live_chunks: DataFrame) -> DataFrame:
    """Return the distinct chunk keys in Gold that have no matching live chunk."""
    return (
        gold.select("chunk_key").distinct().join(live_chunks, "chunk_key", "left_anti")
    )


def plan_migration(
    gold: DataFrame, retired_models: Collection[str], dimensions: int
) -> DataFrame:
    """Return the chunks whose latest row needs re-embedding.

    `action` is `migrated` for a retired model, or `repaired` for an invalid vector.
    """
    is_retired = col("embedding_model").isin(list(retired_models))
    action = when(is_retired, "migrated").when(
        ~is_valid_vector("embedding", dimensions), "repaired"
    )
    candidates = get_latest_embeddings(
        gold.withColumn("action", action).filter(col("action").isNotNull())
    )
    # For valid rows, shuffle only the key and timestamp to check whether one supersedes the candidate.
    latest_timestamps = gold.groupBy("chunk_key").agg(
        F.max("embedded_at").alias("newest_at")
    )
    return (
        candidates.join(latest_timestamps, "chunk_key")
        .filter("embedded_at >= newest_at")
        .drop("newest_at")
    )


def with_text_fingerprint(chunks: DataFrame) -> DataFrame:
    """Add a `fingerprint` of the chunk text. Apply this before a shuffle so Spark can prune the text column."""
    return chunks.withColumn("fingerprint", fingerprint("chunk"))


def with_reusable_embeddings(
    chunks: DataFrame, gold: DataFrame, model: str, dimensions: int
) -> DataFrame:
    """Join fingerprinted `chunks` to `model`'s latest `embedding` of the same text, if any, and its `donor_key`.

    Existing embeddings are deduplicated by fingerprint first, so boilerplate shared by many documents
    does not cause join fan-out.
    """
    existing = get_searchable_rows(with_text_fingerprint(gold), dimensions).filter(
        col("embedding_model") == model
    )
    latest = top_n_per_key(
        existing, ["fingerprint"], [desc("embedded_at"), "chunk_key"], 1
    )
    embedding_lookup = latest.select(
        "fingerprint", col("chunk_key").alias("donor_key"), "embedding"
    )
    return lookup_join(
        checkpoint(chunks), embedding_lookup, "fingerprint", "left", ["chunk_key"]
    ).drop("fingerprint")

"""Plans for embedding generation and Gold table maintenance."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from policyloom.jobs.gold import (
    GoldReport,
    migrate_model,
    prune_orphans,
    recover_embeddings,
    refresh_gold,
)
from policyloom.jobs.index import ENTRY_COLUMNS
from policyloom.models.embedders import Embedder, HashingEmbedder
from policyloom.operators import embedding_replies, worklist
from policyloom.operators.changes import diff_snapshots
from policyloom.operators.chunking import CHUNK_COLUMNS
from policyloom.operators.embedding import embed_texts
from policyloom.operators.history import get_live_chunks
from policyloom.operators.layers import sum_by_key
from policyloom.operators.quality import enforce
from policyloom.operators.skew import broadcast_if_small
from policyloom.plans.dataset import (
    DIMENSIONS,
    LOCAL_BATCH_SIZE,
    MERGE_TIMESTAMP,
    OFFLINE_DIMENSIONS,
    RETIRED_MODEL,
    SERVING_MODEL,
    Dataset,
    make_scratch_table,
)
from policyloom.sources.table import Table

_ACTION_COLUMNS = (
    "chunk_key",
    "record_id",
    "action",
    "embedding_model",
    "embedded_at",
    "new_embedding",
)


def gold_first_build(
    spark: SparkSession,
    data_dir: str,
    embedder: Embedder | None = None,
    batch_size: int = 1,
    now: datetime = MERGE_TIMESTAMP,
) -> DataFrame:
    """Embed all live chunks into a new Gold table, enforce its quality checks and return it."""
    gold = make_scratch_table(spark, "gold")
    history_df = Dataset(spark, data_dir)["chunk_history"]
    report = refresh_gold(
        history_df, gold, embedder or HashingEmbedder(), now, batch_size
    )
    enforce(report.checks)
    return gold.read() if gold.exists else report.written


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, now: datetime = MERGE_TIMESTAMP
) -> DataFrame:
    """Refresh Gold by embedding only changed documents and missing chunks, and return the full table.

    `new_embedding` is populated only for rows written by this run.
    """
    dataset = Dataset(spark, data_dir)
    gold = make_scratch_table(spark, "gold").adopt(dataset.path("chunk_embeddings"))
    report = refresh_gold(
        dataset["chunk_history"],
        gold,
        HashingEmbedder(DIMENSIONS),
        now,
        LOCAL_BATCH_SIZE,
    )
    return _with_actions(gold, report).select(
        *CHUNK_COLUMNS, "embedding_model", "embedded_at", "new_embedding"
    )


def gold_refresh_with_pruning(
    spark: SparkSession, data_dir: str, now: datetime = MERGE_TIMESTAMP
) -> DataFrame:
    """Prune and then refresh Gold so that its keys exactly match the live chunks, and return the table.

    Pruning first also avoids re-embedding documents that have both an old and a current version in Gold.
    """
    dataset = Dataset(spark, data_dir)
    history_df = dataset["chunk_history"]
    gold = make_scratch_table(spark, "gold").adopt(dataset.path("chunk_embeddings"))
    prune_orphans(history_df, gold)
    report = refresh_gold(
        history_df, gold, HashingEmbedder(DIMENSIONS), now, LOCAL_BATCH_SIZE
    )
    return _with_actions(gold, report).select(*_ACTION_COLUMNS)


def gold_refresh_with_reuse(
    spark: SparkSession, data_dir: str, now: datetime = MERGE_TIMESTAMP
) -> DataFrame:
    """Refresh the offline Gold table, reusing embeddings for unchanged text, and return each row with its action."""
    dataset = Dataset(spark, data_dir)
    gold = make_scratch_table(spark, "gold").adopt(dataset.path("offline_embeddings"))
    embedder = HashingEmbedder(OFFLINE_DIMENSIONS)
    report = refresh_gold(
        dataset["chunk_history"],
        gold,
        embedder,
        now,
        LOCAL_BATCH_SIZE,
        reuse_vectors=True,
    )
    written_df = report.written.withColumn(
        "action", when(col("donor_key").isNull(), "embedded").otherwise("reused")
    )
    return _with_actions(gold, replace(report, written=written_df), "donor_key").select(
        *CHUNK_COLUMNS,
        "embedding_model",
        "embedded_at",
        "action",
        "donor_key",
        "new_embedding"
    )


def embedding_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks that need embedding, with the reason for each."""
    dataset = Dataset(spark, data_dir)
    history_df = dataset["chunk_history"]
    pending_df = worklist.plan_embedding(
        get_live_chunks(history_df), dataset["chunk_embeddings"]
    ).with_text(history_df)
    return pending_df.select(
        "chunk_key", "record_id", "content_hash", "chunk_index", "chunk", "reason"
    )


def embed_questions(
    spark: SparkSession, data_dir: str, embedder: Embedder | None = None
) -> DataFrame:
    """Embed every request's question with the same model as the chunks."""
    embedder = embedder or HashingEmbedder()
    questions_df = (
        Dataset(spark, data_dir).questions().select("question_id", "question")
    )
    embedded_df = embed_texts(questions_df, "question", embedder, LOCAL_BATCH_SIZE)
    return embedded_df.withColumn("embedding_model", lit(embedder.name))


def embed_with_timeout_split(
    spark: SparkSession, data_dir: str, batch_size: int = 16, call_limit: int = 3
) -> DataFrame:
    """Embed live chunks with a model that times out above `call_limit` texts, splitting timed-out batches in half.

    Comparing `batch_size` with `call_size` shows how far each chunk's batch was split, which helps tune the batch size.
    """
    chunks_df = get_live_chunks(Dataset(spark, data_dir)["chunk_history"]).select(
        "chunk_key", "chunk"
    )
    embedder = HashingEmbedder(call_limit=call_limit)
    return embed_texts(chunks_df, "chunk", embedder, batch_size, trace_calls=True).drop(
        "chunk"
    )


def parse_embedding_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse logged embedding responses into per-chunk vectors, flagging failed calls and invalid responses."""
    replies_df = embedding_replies.parse_embedding_replies(
        Dataset(spark, data_dir)["embedding_calls"]
    )
    return replies_df.select("call_id", "item_no", "chunk_key", "status", "embedding")


def embedding_retry_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split timed-out embedding batches in half for retry, and list the failures that splitting cannot fix."""
    return embedding_replies.build_retry_batches(
        Dataset(spark, data_dir)["embedding_calls"]
    )


def upsert_embedding_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged embeddings of an interrupted run into Gold, and return each chunk with its action."""
    dataset = Dataset(spark, data_dir)
    gold = make_scratch_table(spark, "gold").adopt(dataset.path("chunk_embeddings"))
    rejected_calls = make_scratch_table(spark, "rejected-calls")
    report = recover_embeddings(
        dataset["embedding_calls"],
        dataset["chunk_history"],
        gold,
        rejected_calls,
        DIMENSIONS,
    )
    return _with_actions(gold, report).select(*_ACTION_COLUMNS)


def embedding_model_migration(
    spark: SparkSession, data_dir: str, now: datetime = MERGE_TIMESTAMP
) -> DataFrame:
    """Re-embed rows with a retired model or an invalid vector, and return each Gold row with its action."""
    gold = make_scratch_table(spark, "gold").adopt(
        Dataset(spark, data_dir).path("chunk_embeddings")
    )
    report = migrate_model(
        gold, HashingEmbedder(DIMENSIONS), [RETIRED_MODEL], now, LOCAL_BATCH_SIZE
    )
    return _with_actions(gold, report).select(*_ACTION_COLUMNS)


def prune_orphan_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete embeddings of withdrawn or superseded chunks from Gold, and return row counts per document."""
    dataset = Dataset(spark, data_dir)
    history_df = dataset["chunk_history"]
    gold = make_scratch_table(spark, "gold").adopt(dataset.path("chunk_embeddings"))
    before_df = gold.read()
    prune_orphans(history_df, gold)
    counts_df = sum_by_key(
        "record_id",
        before_df.select("record_id", lit(1).alias("before")),
        gold.read().select("record_id", lit(1).alias("rows_kept")),
        get_live_chunks(history_df).select("record_id", lit(1).alias("live")),
    )
    return counts_df.filter("before > 0").selectExpr(
        "record_id",
        "before - rows_kept AS rows_deleted",
        "rows_kept",
        "live = 0 AS withdrawn",
    )


def reuse_unchanged_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each chunk missing from Gold, look up an existing embedding of the same text to avoid a model call."""
    dataset = Dataset(spark, data_dir)
    live_df = get_live_chunks(worklist.with_text_fingerprint(dataset["chunk_history"]))
    gold_df = dataset["chunk_embeddings"]
    missing_df = worklist.find_missing_chunks(live_df, gold_df).select(
        "chunk_key", "record_id", "fingerprint"
    )
    reuse_df = worklist.with_reusable_embeddings(
        missing_df, gold_df, SERVING_MODEL, DIMENSIONS
    )
    return reuse_df.withColumn("needs_model", col("donor_key").isNull())


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, deletes and updates between the last indexed snapshot and the current Gold table."""
    dataset = Dataset(spark, data_dir)
    return diff_snapshots(
        dataset["index_entries"].select(*ENTRY_COLUMNS),
        dataset.searchable(),
        ["chunk_key"],
    )


def _with_actions(gold: Table, report: GoldReport, *extra_cols: str) -> DataFrame:
    """Return Gold with `action`, `new_embedding` and `extra_cols` set on newly written rows; mark the rest `kept`."""
    join_keys = ["chunk_key", "embedded_at"]
    action_col = (
        "action" if "action" in report.written.columns else lit("added").alias("action")
    )
    written_df = broadcast_if_small(
        report.written.select(*join_keys, action_col, *extra_cols), report.written_rows
    )
    joined_df = gold.read().join(written_df, join_keys, "left")
    is_new = col("action").isNotNull()
    return joined_df.withColumn("new_embedding", when(is_new, col("embedding"))).fillna(
        {"action": "kept"}
    )

"""Streaming jobs driven by replaying stored tables. Each job restarts from its checkpoint between input batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, expr, lit, zeroifnull

from policyloom.jobs.ask import Assistant, search_index
from policyloom.jobs.index import ENTRY_COLUMNS, VectorIndex
from policyloom.jobs.silver import silver_table
from policyloom.models.answerers import ExtractiveAnswerer
from policyloom.models.embedders import HashingEmbedder
from policyloom.operators.deliveries import with_keys
from policyloom.operators.history import current_rows
from policyloom.plans.dataset import (
    DIMENSIONS,
    LOCAL_BATCH_SIZE,
    Dataset,
    make_scratch_table,
)
from policyloom.plans.search import create_stored_index
from policyloom.scratch import create_scratch_folder
from policyloom.sources.replay import replay
from policyloom.streaming import deliveries, embeddings, requests


def stream_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a table of each document's latest delivery, and return it."""
    versions = make_scratch_table(spark, "versions")
    checkpoint_dir = create_scratch_folder(spark, "progress")
    for stream in replay(Dataset(spark, data_dir)["policy_deliveries"]):
        deliveries.track_latest_versions(with_keys(stream), versions, checkpoint_dir)
    return versions.read().select(
        "record_id",
        "content_hash",
        "source_path",
        "ingested_at",
        "first_ingested_at",
        "deliveries",
    )


def stream_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streaming deliveries into the Silver chunk history, and return its current rows."""
    silver = silver_table(spark, create_scratch_folder(spark, "silver"))
    heads = make_scratch_table(spark, "heads")
    checkpoint_dir = create_scratch_folder(spark, "progress")
    for stream in replay(Dataset(spark, data_dir)["policy_deliveries"]):
        deliveries.maintain_silver(with_keys(stream), silver, heads, checkpoint_dir)
    return current_rows(silver.read()).select(
        "chunk_key", "record_id", "content_hash", "chunk_index", "chunk", "chunk_length"
    )


def stream_ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily ingestion metrics per category, and return the metrics table."""
    metrics = make_scratch_table(spark, "metrics")
    checkpoint_dir = create_scratch_folder(spark, "progress")
    for stream in replay(Dataset(spark, data_dir)["policy_deliveries"]):
        deliveries.monitor_ingestion(stream, metrics, checkpoint_dir)
    return metrics.read()


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed new Silver chunks into the existing Gold table as they arrive, and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    gold = make_scratch_table(spark, "gold").adopt(dataset.path("chunk_embeddings"))
    checkpoint_dir = create_scratch_folder(spark, "progress")
    for stream in replay(dataset["chunk_history"]):
        embeddings.maintain_gold(
            stream, gold, HashingEmbedder(DIMENSIONS), checkpoint_dir, LOCAL_BATCH_SIZE
        )
    inserted_df = _ensure_timestamp_column(gold.read(), "valid_from").filter(
        col("valid_from").isNotNull()
    )
    return inserted_df.select(
        "chunk_key",
        "record_id",
        "content_hash",
        "chunk_index",
        "embedding",
        "embedding_model",
    )


def stream_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the stored index with the rows written to Gold, and return its entries."""
    dataset = Dataset(spark, data_dir)
    index = create_stored_index(dataset["index_entries"])
    rejected = make_scratch_table(spark, "rejected-vectors")
    checkpoint_dir = create_scratch_folder(spark, "progress")
    for stream in replay(
        dataset["chunk_embeddings"].select(*ENTRY_COLUMNS, "embedded_at")
    ):
        embeddings.maintain_index(stream, index, rejected, checkpoint_dir)
    return _ensure_timestamp_column(index.read(), "embedded_at").select(
        *ENTRY_COLUMNS, "embedded_at"
    )


def stream_ask_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer streaming requests using an index that is built once, and return the stored answers."""
    dataset = Dataset(spark, data_dir)
    gold_df = dataset["chunk_embeddings"]
    index = VectorIndex(spark, create_scratch_folder(spark, "index")).build(
        gold_df, DIMENSIONS
    )
    assistant = Assistant(
        search_index(index, gold_df), DIMENSIONS, ExtractiveAnswerer()
    )
    presets_df = dataset["question_presets"]
    answers = make_scratch_table(spark, "answers")
    checkpoint_dir = create_scratch_folder(spark, "progress")
    for stream in replay(dataset["ask_requests"]):
        requests.answer_requests(stream, presets_df, assistant, answers, checkpoint_dir)
    hits = zeroifnull(array_size("passages")).alias("hits")
    return answers.read().select(
        "question_id",
        "status",
        hits,
        expr("passages.chunk_key AS chunk_keys"),
        "answer",
    )


def stream_request_reply_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request stream with the model's reply stream to find slow and unanswered requests."""
    dataset = Dataset(spark, data_dir)
    matches = make_scratch_table(spark, "matches")
    events = make_scratch_table(spark, "events")
    checkpoint_dir = create_scratch_folder(spark, "progress")
    request_times_df = dataset["ask_requests"].select("question_id", "asked_at")
    for request_stream, reply_stream in zip(
        replay(request_times_df), replay(dataset["answer_replies"])
    ):
        requests.match_replies(
            request_stream, reply_stream, matches, events, checkpoint_dir
        )
    return matches.read()


def _ensure_timestamp_column(rows: DataFrame, column: str) -> DataFrame:
    """Add `column` as a null timestamp if missing. A stream only creates it once it has written a row."""
    return (
        rows
        if column in rows.columns
        else rows.withColumn(column, lit(None).cast("timestamp"))
    )

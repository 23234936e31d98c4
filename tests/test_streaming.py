"""Tests for streaming jobs, covering crash recovery and out-of-order data."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from policyloom.jobs.gold import refresh_gold
from policyloom.jobs.index import VectorIndex
from policyloom.jobs.silver import silver_table
from policyloom.models.embedders import HashingEmbedder
from policyloom.operators.history import backfill_history
from policyloom.plans import streams, streams_sql
from policyloom.sources.table import Table
from policyloom.streaming import deliveries as delivery_streams
from policyloom.streaming import embeddings, requests, runner
from tests.builders import (
    RecordingEmbedder,
    day,
    deliveries,
    make_text,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows, run_sql


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def crashing(monkeypatch):
    """Crash each stream run after its first commit to each table, and restart it until it completes."""
    original_publish = Table._publish

    def run_with_restarts(*args):
        crashed_paths = set()

        def publish_then_crash(table, *publish_args):
            original_publish(table, *publish_args)
            if table.path not in crashed_paths:
                crashed_paths.add(table.path)
                raise SimulatedCrash
            return table

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_publish", publish_then_crash)
            while True:
                try:
                    return runner.run_stream(*args)
                except SimulatedCrash:
                    continue

    for module in (delivery_streams, embeddings, requests):
        monkeypatch.setattr(module, "run_stream", run_with_restarts)


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(streams_sql) if name.startswith("STREAM_")]
)
def test_crashes_do_not_change_results(spark, datasets, crashing, name):
    result_df = getattr(streams, name)(spark, datasets["awkward"])
    assert_same_rows(
        result_df, run_sql(getattr(streams_sql, name.upper()), datasets["awkward"])
    )


def test_crashes_do_not_duplicate_answers(spark, datasets, crashing):
    answers_df = streams.stream_ask_requests(spark, datasets["awkward"])
    assert sorted(row.question_id for row in answers_df.collect()) == list(range(60))


def append_and_read_stream(df, path):
    """Append `df` to `path` as Parquet and return a streaming DataFrame that reads from that path."""
    df.write.mode("append").parquet(str(path))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(path))


def test_late_delivery_does_not_restore_deleted_document(spark, locations, tmp_path):
    silver = silver_table(spark, locations.silver)
    heads = Table(spark, str(tmp_path / "heads"))
    clock = map(day, count(10)).__next__
    for content, ingestion_day in [
        (make_text("first"), 1),
        (None, 3),
        (make_text("late"), 2),
        (make_text("first"), 4),
    ]:
        stream_df = append_and_read_stream(
            deliveries(spark, ("a", content, ingestion_day)), tmp_path / "arrivals"
        )
        delivery_streams.maintain_silver(
            stream_df, silver, heads, locations.progress, clock
        )
    validity_periods = collect_sorted_tuples(
        silver.read(), "chunk", "valid_from", "valid_to"
    )
    assert validity_periods == [
        (make_text("first"), day(10), day(11)),
        (make_text("first"), day(13), None),
    ]


def test_continuous_job_runs_until_stopped(spark, locations, tmp_path):
    stream_df = append_and_read_stream(
        deliveries(spark, ("a", "text", 1)), tmp_path / "arrivals"
    )
    versions = Table(spark, str(tmp_path / "versions"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            delivery_streams.track_latest_versions,
            stream_df,
            versions,
            locations.progress,
            "1 second",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_and_read_stream(
                deliveries(spark, ("a", "text", 2)), tmp_path / "arrivals"
            )
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert collect_sorted_tuples(versions.read(), "ingested_at", "deliveries") == [
        (day(2), 2)
    ]


def test_chunks_already_in_gold_are_not_reembedded(spark, locations, tmp_path):
    history_df = backfill_history(
        deliveries(spark, ("old", make_text("old"), 1), ("new", make_text("new"), 1))
    )
    gold = Table(spark, locations.gold)
    embedder = RecordingEmbedder(tmp_path)
    refresh_gold(
        history_df.filter("source_file = 'old'"), gold, HashingEmbedder(16), day(1)
    )
    for _ in range(2):
        embeddings.maintain_gold(
            append_and_read_stream(history_df, tmp_path / "arrivals"),
            gold,
            embedder,
            locations.progress,
        )
    assert embedder.texts == [make_text("new")] and (
        gold.version,
        gold.read().count(),
    ) == (2, 2)


def test_large_batch_is_indexed_without_broadcast(
    spark, locations, tmp_path, monkeypatch
):
    def make_gold_df(start: int, stop: int, day_number: int):
        label_exprs = [
            f"'{day_number}' AS {name}"
            for name in ("source_file", "category", "embedding_model")
        ]
        vector_expr = "CAST(array(sin(id), cos(id)) AS array<float>) AS embedding"
        df = spark.range(start, stop).selectExpr(
            "CAST(id AS string) AS chunk_key", *label_exprs, vector_expr
        )
        return df.withColumn("embedded_at", lit(day(day_number)))

    index = VectorIndex(spark, locations.index).build(make_gold_df(0, 200, 1), 2)
    rejected = Table(spark, str(tmp_path / "bad"))
    batch_df = make_gold_df(100, 21_000, 2)
    broadcasts = []
    monkeypatch.setattr(F, "broadcast", lambda df: broadcasts.append(df.columns) or df)
    embeddings.maintain_index(
        append_and_read_stream(batch_df, tmp_path / "arrivals"),
        index,
        rejected,
        locations.progress,
    )
    assert broadcasts == []
    assert collect_sorted_tuples(
        index.read(), *batch_df.columns
    ) == collect_sorted_tuples(make_gold_df(0, 100, 1).union(batch_df))

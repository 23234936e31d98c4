"""Tests for the Silver, Gold and end-to-end refresh jobs."""

import os
from datetime import timedelta
from threading import Barrier

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, spark_partition_id

from policyloom.errors import (
    ConcurrentWriteError,
    DataQualityError,
    MissingColumnsError,
)
from policyloom.functions import keys
from policyloom.jobs import gold as gold_jobs
from policyloom.jobs.compaction import CompactionPolicy
from policyloom.jobs.gold import (
    migrate_model,
    prune_orphans,
    recover_embeddings,
    refresh_gold,
)
from policyloom.jobs.lock import writer_lock
from policyloom.jobs.refresh import refresh
from policyloom.jobs.silver import SilverReport, refresh_silver, silver_table
from policyloom.models.embedders import HashingEmbedder
from policyloom.operators import skew
from policyloom.operators.chunking import CHUNK_COLUMNS
from policyloom.operators.deliveries import with_keys
from policyloom.operators.embedding import embed_chunks
from policyloom.operators.history import backfill_history, get_live_chunks
from policyloom.operators.history_audit import audit_history, reassemble_versions
from policyloom.plans import layers, layers_sql
from policyloom.plans.dataset import Dataset
from policyloom.scratch import checkpoint_and_count
from policyloom.sources.table import Table
from tests.builders import (
    RecordingEmbedder,
    UnreachableEmbedder,
    day,
    deliveries,
    make_document,
    get_file_paths,
    capture_job_ids,
    write_landing_file,
    make_text,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows, run_sql

EMBEDDER = HashingEmbedder(16)


@pytest.fixture
def silver(spark, locations) -> Table:
    return silver_table(spark, locations.silver)


@pytest.fixture
def gold(spark, locations) -> Table:
    return Table(spark, locations.gold)


def test_incremental_loads_apply_edits_withdrawals_and_reverts(
    spark, datasets, silver, gold
):
    """Load 2 edits, relabels, redelivers, withdraws and adds documents. Load 3 reverts half of the edits."""
    loads_df = spark.sql(
        """
        SELECT CASE WHEN load = 2 AND doc_id % 10 = 0 THEN text || ' [rev 2]'
                    WHEN load = 2 AND doc_id % 10 = 3 THEN 'withdrawn' ELSE text END AS content,
               CASE WHEN load = 2 AND doc_id % 10 = 1 THEN 'reclassified'
                    WHEN doc_id % 17 != 0 THEN lang END AS category,
               'doc_' || doc_id AS source_file, source AS path, 'landing' AS source_path,
               make_timestamp(2024, 1, load, 0, 0, 0, 'UTC') AS ingested_at
        FROM {documents} LATERAL VIEW explode(array(1, 2, 3)) AS load
        WHERE CASE load WHEN 1 THEN doc_id % 10 != 9 WHEN 2 THEN doc_id % 10 IN (0, 1, 2, 3, 9) ELSE doc_id % 20 = 0 END
        """,
        documents=Dataset(spark, datasets["sample"])["documents"],
    )
    bronze_df = with_keys(loads_df)
    expected = {
        1: (SilverReport(900, 0, 5762, 5762, 5762), 5762),
        2: (SilverReport(409, 2040, 1971, 5693, 7733), 6385),
        3: (SilverReport(161, 409, 408, 5692, 8141), 6384),
    }
    for load, (silver_report, gold_rows) in expected.items():
        assert (
            refresh_silver(
                bronze_df.filter(col("ingested_at") <= day(load)), silver, day(load)
            )
            == silver_report
        )
        report = refresh_gold(silver.read(), gold, EMBEDDER, day(load), batch_size=64)
        assert (report.written_rows, report.total_rows) == (
            silver_report.opened_rows,
            gold_rows,
        )
    assert prune_orphans(silver.read(), gold) == 6384 - 5692
    assert collect_sorted_tuples(gold.read(), "chunk_key") == collect_sorted_tuples(
        get_live_chunks(silver.read()), "chunk_key"
    )

    assert_same_rows(backfill_history(bronze_df), silver.read())
    assert audit_history(silver.read()).filter("NOT sound").isEmpty()
    assert (
        reassemble_versions(get_live_chunks(silver.read()))
        .filter("NOT (verified AND contiguous)")
        .isEmpty()
    )


def test_repeated_refresh_is_a_noop(spark, locations, tmp_path):
    write_landing_file(
        locations,
        "1.json",
        [make_document("a", make_text("alpha")), make_document("empty", None)],
    )
    refresh(spark, locations, EMBEDDER, prune=True)
    layer_paths = (locations.bronze, locations.silver, locations.gold)
    embedder = RecordingEmbedder(tmp_path)
    versions = [Table(spark, path).version for path in layer_paths]
    report = refresh(spark, locations, embedder, prune=True)
    assert (report.silver, report.gold.total_rows, embedder.calls) == (
        SilverReport(0, 0, 0, 1, 1),
        1,
        [],
    )
    _, silver, gold = tables = [Table(spark, path) for path in layer_paths]
    assert [(table.version, table.revision) for table in tables] == [
        (version, 1) for version in versions
    ]

    with capture_job_ids(spark) as job_ids:
        assert all(
            check.passed
            for check in gold_jobs.catch_up(
                silver, None, gold, embedder, day(9), prune=True
            ).checks
        )
    assert job_ids == []


def test_incremental_refresh_keeps_gold_in_sync_and_compacts_files(spark, locations):
    batches = [
        {"a": "one", "b": "two", "c": "three"},
        {"a": "edited", "b": None, "d": "new"},
        {"b": "two", "c": "three"},
    ]
    for load, batch in enumerate(batches, 1):
        for name, word in batch.items():
            write_landing_file(
                locations,
                f"{load}{name}.json",
                make_document(name, word and make_text(word, 600)),
            )
        report = refresh(
            spark,
            locations,
            EMBEDDER,
            now=day(load),
            prune=True,
            upkeep=CompactionPolicy(max_small_files=2),
        )
        bronze, silver, gold = (
            Table(spark, path)
            for path in (locations.bronze, locations.silver, locations.gold)
        )
        assert collect_sorted_tuples(gold.read(), "chunk_key") == collect_sorted_tuples(
            get_live_chunks(silver.read()), "chunk_key"
        )
        assert max(bronze.file_count, silver.file_count, gold.file_count) <= 2
    assert (
        report.silver.changed_documents,
        report.gold.written_rows,
        report.gold.total_rows,
    ) == (1, 2, 8)


def test_document_edit_rewrites_only_affected_files(spark, silver, gold):
    class ConcurrentEmbedder(HashingEmbedder):
        concurrency = 4

    refresh_silver(
        deliveries(spark, *((f"d{n}", make_text(f"w{n}", 3000), 1) for n in range(20))),
        silver,
        day(1),
    )
    refresh_gold(silver.read(), gold, ConcurrentEmbedder(16), day(1), batch_size=64)
    files_before = get_file_paths(gold)
    refresh_silver(
        deliveries(spark, ("d7", make_text("edited", 3000), 2)), silver, day(2)
    )
    refresh_gold(silver.read(), gold, EMBEDDER, day(2), batch_size=64)
    assert (len(files_before), len(files_before - get_file_paths(gold))) == (4, 1)


def test_restart_skips_chunks_embedded_by_failed_run(spark, silver, gold, tmp_path):
    class QuotaLimitedEmbedder(RecordingEmbedder):
        concurrency = 1

        def __call__(self, texts):
            if len(self.calls) >= 6:
                raise ConnectionError("quota used up")
            return super().__call__(texts)

    refresh_silver(
        deliveries(spark, *((f"d{n}", make_text(f"w{n}"), 1) for n in range(10))),
        silver,
        day(1),
    )
    failing_embedder = QuotaLimitedEmbedder(tmp_path)
    retry_embedder = RecordingEmbedder(tmp_path)
    with pytest.raises(Exception, match="quota used up"):
        refresh_gold(silver.read(), gold, failing_embedder, day(1))
    assert not gold.exists
    refresh_gold(silver.read(), gold, retry_embedder, day(2))
    assert len(retry_embedder.texts) == 4 and not set(failing_embedder.texts) & set(
        retry_embedder.texts
    )
    assert_same_rows(
        gold.read(),
        embed_chunks(silver.read().select(*CHUNK_COLUMNS), EMBEDDER, day(2)),
    )


def test_refresh_resumes_after_embedder_failure(spark, locations, tmp_path):
    write_landing_file(
        locations,
        "1.json",
        [
            make_document(name, make_text(name))
            for name in ("kept", "edited", "withdrawn")
        ],
    )
    refresh(spark, locations, EMBEDDER, now=day(1))
    write_landing_file(
        locations,
        "2.json",
        [make_document("edited", make_text("new")), make_document("withdrawn", "")],
    )
    with pytest.raises(PythonException, match="no route"):
        refresh(spark, locations, UnreachableEmbedder(16), now=day(2))
    original_texts = [(make_text(name),) for name in ("edited", "kept", "withdrawn")]
    assert (
        collect_sorted_tuples(Table(spark, locations.gold).read(), "chunk")
        == original_texts
    )

    embedder = RecordingEmbedder(tmp_path)
    report = refresh(spark, locations, embedder, now=day(2), prune=True)
    assert (report.bronze.added_rows, report.gold.pruned_keys, embedder.texts) == (
        0,
        2,
        [make_text("new")],
    )
    assert collect_sorted_tuples(Table(spark, locations.gold).read(), "chunk") == [
        (make_text("kept"),),
        (make_text("new"),),
    ]


class CrashingEmbedder(HashingEmbedder):
    """Kills the Python worker on a task's first attempt if the first text in a batch contains "doomed"."""

    def __call__(self, texts):
        if TaskContext.get().attemptNumber() == 0 and "doomed" in texts[0]:
            os._exit(1)
        return super().__call__(texts)


def test_task_retries_do_not_duplicate_or_lose_rows(spark, silver, gold):
    for load in (1, 2):
        texts = {
            f"{name}{load}": make_text(f"{name}{load}")
            for name in ("a", "b", "doomed", "c")
        }
        refresh_silver(
            deliveries(spark, *[(*item, load) for item in texts.items()]),
            silver,
            day(load),
        )
        report = refresh_gold(silver.read(), gold, CrashingEmbedder(16), day(load))
        assert (report.written_rows, report.total_rows) == (4, 4 * load)
    assert collect_sorted_tuples(gold.read(), "chunk_key") == collect_sorted_tuples(
        silver.read(), "chunk_key"
    )
    assert (
        checkpoint_and_count(
            embed_chunks(silver.read(), CrashingEmbedder(16), day(3))
        ).count
        == 8
    )


def test_non_increasing_timestamps_do_not_lose_deliveries(spark, locations):
    write_landing_file(locations, "5.json", make_document("a", make_text("first")))
    refresh(spark, locations, EMBEDDER, now=day(5))
    write_landing_file(locations, "4.json", make_document("a", make_text("lower")))
    refresh(spark, locations, EMBEDDER, now=day(5))
    write_landing_file(
        locations,
        "9.json",
        [
            make_document("a", make_text("earlier")),
            make_document("b", make_text("new")),
        ],
    )
    refresh(spark, locations, EMBEDDER, now=day(1))
    assert collect_sorted_tuples(Table(spark, locations.silver).read(), "chunk") == [
        (make_text("first"),),
        (make_text("new"),),
    ]


def test_edit_can_reuse_embeddings_of_unchanged_chunks(spark, silver, gold, tmp_path):
    prefix = make_text("alpha", 500)
    embedder = RecordingEmbedder(tmp_path)
    for load, model in [(1, EMBEDDER), (2, embedder)]:
        refresh_silver(
            deliveries(spark, ("a", f"{prefix} ending {load}", load)), silver, day(load)
        )
        refresh_gold(silver.read(), gold, model, day(load), reuse_vectors=True)
    assert embedder.texts == [f"{prefix[400:]} ending 2"]
    assert_same_rows(
        gold.read(),
        embed_chunks(
            get_live_chunks(silver.read()).select(*CHUNK_COLUMNS), EMBEDDER, day(2)
        ),
    )


def test_stage_failure_skips_downstream_stages(spark, locations):
    write_landing_file(locations, "1.json", {"unrelated": 1})
    with pytest.raises(MissingColumnsError):
        refresh(spark, locations, EMBEDDER)
    assert not Table(spark, locations.silver).exists and not os.listdir(locations.locks)


def test_refresh_raises_when_gold_fails_quality_checks(spark, locations):
    write_landing_file(locations, "1.json", make_document("a", make_text("alpha")))
    refresh(spark, locations, EMBEDDER)
    gold = Table(spark, locations.gold)
    gold.append(gold.read().withColumn("embedding", lit(None).cast("array<float>")))
    with pytest.raises(DataQualityError, match="1 duplicated keys.*1 null vectors"):
        refresh(spark, locations, EMBEDDER)


def test_writer_lock_prevents_concurrent_refresh(spark, locations):
    with writer_lock(spark, locations.locks, timedelta(hours=1)), pytest.raises(
        ConcurrentWriteError
    ):
        refresh(spark, locations, EMBEDDER)
    with writer_lock(spark, locations.locks, timedelta(0)), writer_lock(
        spark, locations.locks, timedelta(hours=1)
    ):
        assert (
            len(
                [
                    name
                    for name in os.listdir(locations.locks)
                    if name.startswith("lock")
                ]
            )
            == 2
        )


def test_each_layer_reports_missing_columns(spark, silver, gold):
    bronze_df = deliveries(spark, ("a", make_text("alpha"), 1))
    with pytest.raises(MissingColumnsError, match="Bronze lacks record_id, content"):
        refresh_silver(bronze_df.drop("content", "record_id"), silver, day(1))
    refresh_silver(bronze_df, silver, day(1))
    with pytest.raises(MissingColumnsError, match="Silver lacks chunk, path"):
        refresh_gold(silver.read().drop("path", "chunk"), gold, EMBEDDER, day(1))
    with pytest.raises(ValueError, match="batch_size"):
        refresh_gold(silver.read(), gold, EMBEDDER, day(1), batch_size=0)


def test_duplicate_chunk_keys_abort_merge_before_write(spark, silver, monkeypatch):
    monkeypatch.setattr(keys, "chunk_key", lambda: lit("same"))
    with pytest.raises(DataQualityError, match="1 duplicated keys"):
        refresh_silver(
            deliveries(spark, ("a", make_text("alpha", 900), 1)), silver, day(1)
        )
    assert not silver.exists


def test_gold_is_not_created_without_chunks(spark, silver, gold):
    refresh_silver(deliveries(spark, ("a", "too short", 1)), silver, day(1))
    assert (
        refresh_gold(silver.read(), gold, EMBEDDER, day(1)).total_rows == 0
        and not gold.exists
    )


def test_model_change_reembeds_only_when_requested(spark, silver, gold, tmp_path):
    refresh_silver(deliveries(spark, ("a", make_text("alpha"), 1)), silver, day(1))
    refresh_gold(silver.read(), gold, HashingEmbedder(8), day(1))
    assert refresh_gold(silver.read(), gold, EMBEDDER, day(2)).written_rows == 0
    refresh_gold(silver.read(), gold, EMBEDDER, day(2), replace_other_models=True)
    assert collect_sorted_tuples(gold.read(), "embedding_model") == [("hash-16",)]


def test_migration_reembeds_only_retired_model_and_invalid_rows(
    spark, datasets, gold, tmp_path
):
    gold.adopt(f"{datasets['awkward']}/chunk_embeddings.parquet")
    embedder = RecordingEmbedder(tmp_path, 64)
    report = migrate_model(gold, embedder, ["enc-v1"], day(1), batch_size=4)
    assert (
        len(embedder.texts) == report.written_rows < report.total_rows
        and max(map(len, embedder.calls)) == 4
    )
    assert all(check.passed for check in report.checks)


def test_embedding_recovery_is_idempotent(spark, datasets, gold, tmp_path):
    dataset = Dataset(spark, datasets["awkward"])
    rejected_table = Table(spark, str(tmp_path / "rejected"))
    gold.adopt(dataset.path("chunk_embeddings"))
    for _ in range(2):
        recover_embeddings(
            dataset["embedding_calls"],
            dataset["chunk_history"],
            gold,
            rejected_table,
            64,
        )
    assert gold.version == 2
    expected_reasons = {
        "call_failed",
        "bad_json",
        "bad_item",
        "count_mismatch",
        "unusable_vector",
        "chunk_not_live",
    }
    assert {
        reason for (reason,) in collect_sorted_tuples(rejected_table.read(), "reason")
    } == expected_reasons


def test_changes_too_large_to_broadcast_produce_same_result(
    spark, datasets, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "SIEVE_KEYS", -1)
    refreshed_df = layers.refresh_incremental(spark, datasets["awkward"])
    assert_same_rows(
        refreshed_df, run_sql(layers_sql.REFRESH_INCREMENTAL, datasets["awkward"])
    )


def test_layers_are_compacted_concurrently_and_errors_propagate(spark, locations):
    start_barrier = Barrier(3, timeout=30)

    class FailingCompactionPolicy(CompactionPolicy):
        def apply(self, table, cluster_by):
            if start_barrier.wait() == 0:
                raise OSError("no space left")

    write_landing_file(locations, "a.json", make_document("a", make_text("alpha")))
    with pytest.raises(OSError, match="no space left"):
        refresh(spark, locations, EMBEDDER, upkeep=FailingCompactionPolicy())


def test_compacted_file_is_split_across_read_partitions(spark, locations):
    df = spark.range(400_000, numPartitions=1).selectExpr(
        "sha2(CAST(id AS string), 256) AS chunk_key"
    )
    gold = Table(spark, locations.gold).overwrite(df)
    rows_per_partition = collect_sorted_tuples(
        gold.read().groupBy(spark_partition_id()).count(), "count"
    )
    assert gold.file_count == 1 and max(rows_per_partition)[0] < 300_000

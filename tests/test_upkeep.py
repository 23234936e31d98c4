"""Tests that jobs compact small files without sending the whole table through a single task."""

import pytest

from policyloom.jobs import compaction, upsert
from policyloom.jobs.compaction import CompactionPolicy
from policyloom.jobs.gold import migrate_model, recover_embeddings
from policyloom.jobs.locations import Locations
from policyloom.jobs.refresh import refresh
from policyloom.models.embedders import HashingEmbedder
from policyloom.plans import streams
from policyloom.plans.dataset import MERGE_TIMESTAMP, Dataset
from policyloom.scratch import checkpoint_and_count
from policyloom.sources.catalog import TableName
from policyloom.sources.table import Table
from policyloom.streaming import requests
from tests.builders import (
    deliveries,
    get_file_paths,
    capture_job_ids,
    max_avg_shuffle_rows_per_task,
    make_text,
    collect_sorted_tuples,
)

# The target file size is scaled down for the test tables. Each still fits in one file, so one task could rewrite it.
UPKEEP = CompactionPolicy(target_bytes=2**20, max_small_files=4)


@pytest.fixture
def data(spark, datasets) -> Dataset:
    return Dataset(spark, datasets["sample"])


@pytest.fixture
def gold(spark, data, locations, monkeypatch) -> Table:
    monkeypatch.setattr(upsert, "DEFAULT_UPKEEP", UPKEEP)
    return Table(spark, locations.gold).overwrite(
        data["chunk_embeddings"].repartition(8)
    )


def test_recovery_compacts_gold_in_parallel(spark, data, gold, tmp_path):
    rejected = Table(spark, str(tmp_path / "rejected"))
    report = recover_embeddings(
        data["embedding_calls"], data["chunk_history"], gold, rejected, 64
    )
    assert 1 < gold.file_count <= 4
    assert gold.read().select("chunk_key").distinct().count() == report.total_rows


def test_migration_compacts_gold_in_parallel(data, gold):
    report = migrate_model(
        gold, HashingEmbedder(64), ["enc-v1"], MERGE_TIMESTAMP, batch_size=64
    )
    assert 1 < gold.file_count <= 4
    assert (
        data["chunk_embeddings"].select("chunk_key").distinct().count()
        == report.total_rows
    )


def test_request_stream_compacts_answers_in_parallel(
    spark, datasets, data, monkeypatch
):
    original_append = Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, rows, notes: original_append(table, rows.repartition(2), notes),
    )
    monkeypatch.setattr(requests, "DEFAULT_UPKEEP", UPKEEP)
    answers_df = streams.stream_ask_requests(spark, datasets["sample"])
    assert (len(answers_df.inputFiles()), answers_df.count()) == (
        2,
        data["ask_requests"].count(),
    )


def make_refreshed_bronze(spark, locations: Locations) -> Table:
    """Write 2,000 documents to bronze in eight files, run a refresh and return the reopened table."""
    deliveries_df = deliveries(
        spark,
        *[(str(doc_id), make_text(f"word{doc_id}"), 1) for doc_id in range(2_000)],
    )
    Table(spark, locations.bronze).overwrite(deliveries_df.repartition(8))
    refresh(spark, locations, HashingEmbedder(16), batch_size=512, upkeep=UPKEEP)
    return Table(spark, locations.bronze)


def test_catalog_view_has_no_duplicates_after_parallel_compaction(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    name = TableName("shared_merges", "bronze", str(tmp_path / "tables"))
    bronze = make_refreshed_bronze(spark, Locations.under(str(tmp_path), bronze=name))
    assert (bronze.file_count, spark.table(str(name)).count()) == (2, 2_000)


def test_refresh_compacts_bronze_in_parallel(spark, locations):
    bronze = make_refreshed_bronze(spark, locations)
    assert (bronze.file_count, bronze.read().count()) == (2, 2_000)


def make_keyed_df(spark, start: int, stop: int, files: int):
    return spark.range(start, stop, numPartitions=files).selectExpr(
        "sha2(CAST(id AS string), 256) AS key", "id"
    )


@pytest.mark.parametrize("rows", [3_000, 12_000])
def test_upsert_bounds_shuffle_rows_per_task_as_table_grows(
    spark, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(upsert, "DEFAULT_UPKEEP", UPKEEP)
    table = Table(spark, str(tmp_path)).append(make_keyed_df(spark, 0, rows, files=8))
    with capture_job_ids(spark) as job_ids:
        upsert.upsert(
            table,
            checkpoint_and_count(make_keyed_df(spark, rows - 5, rows + 5, files=1)),
            ["key"],
        )
    assert max_avg_shuffle_rows_per_task(spark, job_ids) < 700
    first_keys, second_keys = sorted(
        table.read([path]).toArrow()["key"].to_pylist()
        for path in get_file_paths(table)
    )
    assert first_keys + second_keys == [
        key
        for key, _ in collect_sorted_tuples(make_keyed_df(spark, 0, rows + 5, files=1))
    ]


def test_migration_compacts_small_files_without_rewriting_rest_of_gold(
    spark, data, locations, monkeypatch
):
    monkeypatch.setattr(
        upsert,
        "DEFAULT_UPKEEP",
        CompactionPolicy(target_bytes=2**20, max_small_files=8),
    )
    template_df = (
        data["chunk_embeddings"]
        .drop("chunk_key", "embedding", "embedding_model")
        .limit(1)
    )

    def make_embeddings_df(model: str, start: int, stop: int, files: int):
        columns = (
            "key AS chunk_key",
            "array_repeat(1F, 64) AS embedding",
            f"'{model}' AS embedding_model",
        )
        return (
            make_keyed_df(spark, start, stop, files)
            .selectExpr(*columns)
            .crossJoin(template_df.hint("broadcast"))
        )

    gold = Table(spark, locations.gold).append(
        make_embeddings_df("enc-v2", 0, 6_000, files=6)
    )
    large_files = get_file_paths(gold)
    gold.append(make_embeddings_df("enc-v2", 6_000, 6_003, files=3)).append(
        make_embeddings_df("enc-v1", 6_003, 6_010, files=1)
    )
    report = migrate_model(
        gold, HashingEmbedder(64), ["enc-v1"], MERGE_TIMESTAMP, batch_size=64
    )
    assert large_files < get_file_paths(gold)
    assert (gold.file_count, report.written_rows, report.total_rows) == (7, 7, 6_010)


def make_history_df(spark, num_rows: int):
    return make_keyed_df(spark, 0, num_rows, files=6).selectExpr(
        "*", "id % 3 = 0 AS is_current"
    )


@pytest.mark.parametrize("rows", [4_000, 12_000])
def test_compacting_partitioned_catalog_table_bounds_shuffle_rows_per_task(
    spark, tmp_path, rows
):
    name = TableName("sliced_merges", f"silver_{rows}", str(tmp_path))
    table = Table(spark, name, ["is_current"]).append(make_history_df(spark, rows))
    with capture_job_ids(spark) as job_ids:
        CompactionPolicy(target_bytes=2**20, max_small_files=8).apply(table, ["key"])
    assert max_avg_shuffle_rows_per_task(spark, job_ids) < 700
    keys_per_file = [
        table.read([path]).toArrow()["key"].to_pylist()
        for path in get_file_paths(table)
    ]
    assert len(keys_per_file) <= 4 and all(
        file_keys == sorted(file_keys) for file_keys in keys_per_file
    )
    assert collect_sorted_tuples(spark.table(str(name))) == collect_sorted_tuples(
        make_history_df(spark, rows)
    )


def test_file_count_stays_bounded_when_partitions_are_combined_out_of_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        compaction, "checkpoint", lambda shuffled_df: shuffled_df.repartition(12)
    )
    df = make_keyed_df(spark, 0, 12_000, files=4).selectExpr("*", "id % 4 AS shelf")
    table = Table(spark, str(tmp_path), ["shelf"]).append(df)
    CompactionPolicy(target_bytes=2**20, max_small_files=10).apply(table, ["key"])
    assert table.file_count <= 10 and collect_sorted_tuples(
        table.read()
    ) == collect_sorted_tuples(df)


def test_refresh_compacts_new_deliveries_without_rewriting_older_bronze_files(
    spark, locations
):
    def make_deliveries_df(doc_ids: range, files: int):
        return deliveries(
            spark, *[(str(doc_id), make_text(f"word{doc_id}"), 1) for doc_id in doc_ids]
        ).repartition(files)

    bronze = Table(spark, locations.bronze).overwrite(
        make_deliveries_df(range(1_400), files=3)
    )
    older_files = get_file_paths(bronze)
    bronze.append(make_deliveries_df(range(1_400, 2_000), files=12))
    refresh(
        spark,
        locations,
        HashingEmbedder(16),
        batch_size=512,
        upkeep=CompactionPolicy(2**20, max_small_files=8),
    )
    bronze = Table(spark, locations.bronze)
    assert older_files < get_file_paths(bronze)
    assert (bronze.file_count, bronze.read().count()) == (6, 2_000)


def test_compaction_stays_parallel_near_small_file_limit(spark, tmp_path):
    table = Table(spark, str(tmp_path)).append(make_keyed_df(spark, 0, 5_000, files=5))
    large_files = get_file_paths(table)
    table.append(make_keyed_df(spark, 5_000, 7_400, files=12))
    CompactionPolicy(target_bytes=2**20, max_small_files=8).apply(table, ["key"])
    assert large_files < get_file_paths(table) and table.file_count == 8
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        make_keyed_df(spark, 0, 7_400, files=1)
    )

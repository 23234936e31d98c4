import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from policyloom.jobs import index as index_jobs
from policyloom.jobs.ask import look_up, search_index
from policyloom.jobs.index import IndexLayout, SyncReport, VectorIndex, check_readiness
from policyloom.models.embedders import HashingEmbedder
from policyloom.search.cells import CellOptions
from policyloom.search.ranking import with_num_results
from policyloom.sources.table import Table
from tests.builders import (
    day,
    get_file_paths,
    make_dataframe,
    capture_job_ids,
    collect_sorted_tuples,
)

GOLD_SCHEMA = (
    "chunk_key string, source_file string, category string, embedding_model string, embedding array<float>, "
    "embedded_at timestamp"
)


@pytest.fixture(scope="module")
def gold(spark):
    vectors = np.random.default_rng(1).standard_normal((100, 8)).tolist() + [None]
    rows = [
        (f"k{n}", "a.txt", None, "model", vector, day(1))
        for n, vector in enumerate(vectors)
    ]
    return make_dataframe(spark, rows, GOLD_SCHEMA)


def test_read_cell_matches_its_partition_file(spark, gold, tmp_path, caplog):
    index = VectorIndex(spark, str(tmp_path)).build(gold, 8, IndexLayout(shelf_rows=1))
    assert "1 are left out as unusable" in caplog.text
    assert len(get_file_paths(index.entries)) == len(index.centres) == 10
    (partition_file,) = [
        file for file in get_file_paths(index.entries) if "/shelf=3/" in file
    ]
    assert collect_sorted_tuples(
        index.read_cell(3), "chunk_key"
    ) == collect_sorted_tuples(spark.read.parquet(partition_file), "chunk_key")


def test_build_is_deterministic_for_same_rows_and_seed(spark, gold, tmp_path):
    first = VectorIndex(spark, str(tmp_path / "first")).build(gold.coalesce(1), 8)
    second = VectorIndex(spark, str(tmp_path / "second")).build(gold.repartition(7), 8)
    assert collect_sorted_tuples(first.read()) == collect_sorted_tuples(second.read())
    assert not np.array_equal(
        first.centres, second.build(gold, 8, IndexLayout(CellOptions(seed=1))).centres
    )


def test_sync_applies_only_changed_rows(spark, gold, tmp_path, caplog):
    VectorIndex(spark, str(tmp_path)).build(gold.filter("chunk_key != 'k1'"), 8)
    index = VectorIndex(spark, str(tmp_path))
    reader = VectorIndex(spark, str(tmp_path))
    updated_df = gold.filter("chunk_key != 'k2'").withColumn(
        "category", when(col("chunk_key") == "k3", "hr")
    )

    status_df, check = check_readiness(updated_df, index.read(), 8)
    assert (
        collect_sorted_tuples(status_df) == [(99, 99, 1, 1, 1, False)]
        and not check.passed
    )
    assert (
        "Index readiness FAILED: 99 expected, 99 indexed, 1 missing, 1 stale, 1 orphaned"
        in caplog.text
    )

    assert index.sync(updated_df) == SyncReport(inserted=1, updated=1, deleted=1)
    assert check_readiness(updated_df, index.read(), 8)[1].passed
    assert np.array_equal(index.centres, reader.centres) and (
        "k2",
    ) in collect_sorted_tuples(reader.read(), "chunk_key")
    assert index.sync(updated_df) == SyncReport(0, 0, 0) and index.entries.version == 2


def test_catch_up_tracks_gold_table_versions(spark, gold, tmp_path):
    gold_table = Table(spark, str(tmp_path / "gold")).append(
        gold.filter("chunk_key != 'k1'")
    )
    index = VectorIndex(spark, str(tmp_path / "index")).build(gold, 8)
    assert index.catch_up(gold_table) == SyncReport(0, 0, 1)

    column_updates = {"category": lit("hr"), "embedded_at": lit(day(2))}
    gold_table.append(
        gold.filter("chunk_key IN ('k1', 'k2')").withColumns(column_updates)
    )
    gold_table.merge(
        lambda df: df.filter("chunk_key = 'k3'"),
        lambda df: df.filter("chunk_key != 'k3'"),
    )
    assert index.catch_up(gold_table) == SyncReport(1, 1, 1)
    assert index.catch_up(gold_table) == SyncReport(0, 0, 0)

    # After any other write to the index, catch_up must resync even if the Gold version is unchanged.
    index.sync(gold_table.read().filter("chunk_key != 'k4'"))
    assert index.catch_up(gold_table) == SyncReport(1, 0, 0)
    assert check_readiness(gold_table.read(), index.read(), 8)[1].passed


def test_small_query_batch_scans_only_probed_cells(spark, gold, tmp_path, capsys):
    index = VectorIndex(spark, str(tmp_path)).build(gold, 8, IndexLayout(shelf_rows=1))
    index.sync(gold.filter("chunk_key != 'k1'"))
    query_df = gold.filter("chunk_key = 'k7'").selectExpr(
        "1 AS question_id", "embedding AS query_vector"
    )
    hits_df = index.search(with_num_results(query_df, 1), probes=2)
    hits_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PartitionFilters: .*shelf#\w+ IN \(\d+,\d+\).*\nPushedFilters: .*In\(cell",
        plan,
    )
    assert collect_sorted_tuples(hits_df, "chunk_key", "score") == [("k7", 1.0)]


def test_reader_keeps_centroid_snapshot_after_rebuild(spark, gold, tmp_path):
    centroids = VectorIndex(spark, str(tmp_path)).build(gold, 8).centres
    reader = VectorIndex(spark, str(tmp_path))
    VectorIndex(spark, str(tmp_path)).build(gold, 8, IndexLayout(CellOptions(seed=5)))
    assert np.array_equal(reader.centres, centroids)


def test_small_changes_are_appended_until_compaction(
    spark, gold, tmp_path, monkeypatch
):
    monkeypatch.setattr(index_jobs, "_MAX_PENDING_WRITES", 2)
    index = VectorIndex(spark, str(tmp_path)).build(gold, 8, IndexLayout(shelf_rows=1))
    initial_files = get_file_paths(index.entries)

    def assert_in_sync(source_df, expected_stored_count: int) -> None:
        assert (
            check_readiness(source_df, index.read(), 8)[1].passed
            and index.entries.read().count() == expected_stored_count
        )
        assert dict(
            collect_sorted_tuples(index.read().groupBy("cell").count())
        ) == dict(enumerate(index.cells().sizes))

    relabelled_df = gold.withColumn("category", when(col("chunk_key") == "k3", "hr"))
    for source_df, expected_stored_count in [
        (relabelled_df, 101),
        (gold.filter("chunk_key != 'k3'"), 102),
        (gold, 101),
    ]:
        index.sync(source_df)
        assert_in_sync(source_df, expected_stored_count)
        assert initial_files <= get_file_paths(index.entries)
    index.compact()
    assert_in_sync(gold, 100)


@pytest.mark.parametrize("probing", [{}, {"recall": 0}], ids=["measured", "one cell"])
def test_search_returns_requested_hit_count_when_index_is_stale(
    spark, gold, tmp_path, probing
):
    index = VectorIndex(spark, str(tmp_path)).build(
        gold, 8, IndexLayout(CellOptions(breadth=0.1, least_rows=0, **probing))
    )
    model_col = when(col("chunk_key") == "k7", "newer").otherwise("model")
    remaining_df = gold.filter("chunk_key IN ('k1', 'k2', 'k3', 'k7')")
    remaining_df = remaining_df.withColumns(
        {"chunk": lit("text"), "embedding_model": model_col}
    )
    queries_df = gold.filter("chunk_key IN ('k1', 'k7')").selectExpr(
        "chunk_key AS question_id",
        "embedding AS query_vector",
        "if(chunk_key = 'k1', 1, 3) AS num_results",
    )
    hits_df = search_index(index, remaining_df)(queries_df)
    assert collect_sorted_tuples(hits_df, "question_id", "chunk_key") == [
        ("k1", "k1"),
        ("k7", "k1"),
        ("k7", "k2"),
        ("k7", "k3"),
    ]


def test_lookup_uses_single_scan_within_max_vectors(spark, gold, tmp_path):
    layout = IndexLayout(shelf_rows=1, with_text=True)
    index = VectorIndex(spark, str(tmp_path)).build(
        gold.withColumn("chunk", lit("text")), 8, layout
    )
    with capture_job_ids(spark) as job_ids:
        hits = collect_sorted_tuples(
            look_up(index, HashingEmbedder(8), "leave", 2, max_vectors=40),
            "chunk",
            "vectors_read",
        )
    assert (
        len(hits) == 2
        and hits[0][0] == "text"
        and 0 < hits[0][1] <= 40
        and len(job_ids) <= 2
    )
    assert (
        look_up(index, HashingEmbedder(8), "???").isEmpty()
        and index.entries.version == 1
    )
    with pytest.raises(ValueError, match="num_results"):
        look_up(index, HashingEmbedder(8), "leave", 0)

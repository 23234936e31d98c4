import uuid

import pytest
from pyspark.errors import SparkRuntimeException

from policyloom.errors import ConcurrentWriteError
from policyloom.jobs import compaction
from policyloom.jobs.compaction import CompactionPolicy, compact
from policyloom.jobs.upsert import upsert
from policyloom.scratch import checkpoint_and_count
from policyloom.sources.catalog import TableName
from policyloom.sources.table import Table
from tests.builders import get_file_paths, make_dataframe, collect_sorted_tuples


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table 100%"))


def pairs(spark, *rows):
    return make_dataframe(spark, rows, "key int, value string").coalesce(1)


def test_reading_missing_table_raises(table):
    assert not table.exists
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_its_snapshot_after_overwrite(spark, table):
    for key in range(5):
        table.append(pairs(spark, (key, "old")))
    reader = Table(spark, table.path)
    table.overwrite(pairs(spark, (9, "new")))
    reopened = Table(spark, table.path)
    assert (reopened.version, collect_sorted_tuples(reopened.read())) == (
        6,
        [(9, "new")],
    )
    assert collect_sorted_tuples(reader.read()) == [(key, "old") for key in range(5)]


def test_upsert_rewrites_only_affected_files(spark, table):
    (untouched_file,) = get_file_paths(table.append(pairs(spark, (1, "a"))))
    files_before = get_file_paths(
        table.append(pairs(spark, (2, "b"), (2, "b"), (3, "c")))
    )
    upsert(table, checkpoint_and_count(pairs(spark, (2, None), (4, "d"))), ["key"])
    assert collect_sorted_tuples(table.read()) == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "d"),
    ]
    assert files_before & get_file_paths(table) == {untouched_file}
    assert upsert(table, checkpoint_and_count(pairs(spark)), ["key"]).version == 3


def test_commit_lists_only_replaced_files(spark, table, tmp_path):
    table.append(
        spark.range(40, numPartitions=20).selectExpr("int(id) AS key", "'old' AS value")
    )
    upsert(table, checkpoint_and_count(pairs(spark, (7, "new"))), ["key"])
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        ("new", 1),
        ("old", 39),
    ]
    assert max(tmp_path.glob("*/versions/*.json")).read_text().count(".parquet") == 1
    assert table.file_count == len(get_file_paths(table))


def test_catalog_view_returns_current_table_rows(spark, tmp_path):
    name = TableName(f"schema_{uuid.uuid4().hex}", "pairs", str(tmp_path / "it's 100%"))
    table = Table(spark, name, partition_by=["value"]).append(pairs(spark))
    assert spark.table(str(name)).isEmpty()
    table.append(pairs(spark, (1, "a"), (1, "a"), (2, "b")))
    upsert(
        table,
        checkpoint_and_count(
            make_dataframe(
                spark, [(2, "c", True)], "key int, value string, flag boolean"
            )
        ),
        ["key"],
    )
    expected = [(1, "a", None), (1, "a", None), (2, "c", True)]
    assert (
        collect_sorted_tuples(spark.sql(f"SELECT * FROM {name.schema}.pairs"))
        == expected
    )

    # If the catalog loses the view (e.g. after a restart), opening the table by name recreates it.
    spark.sql(f"DROP VIEW {name}")
    assert Table(spark, TableName(name.schema, "pairs")).path == table.path
    assert collect_sorted_tuples(spark.table(str(name))) == expected


def test_unrelated_view_with_same_name_is_not_replaced(spark, tmp_path):
    name = TableName(f"schema_{uuid.uuid4().hex}", "mine", str(tmp_path))
    name.folder(spark)
    spark.sql(f"CREATE VIEW {name} AS SELECT 1 AS own")
    with pytest.raises(ValueError, match="not one of this library's"):
        Table(spark, name)
    assert collect_sorted_tuples(spark.table(str(name))) == [(1,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(pairs(spark, (1, "a")))
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('lost'), 'x') AS value"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.append(failing_df)
    assert collect_sorted_tuples(Table(spark, table.path).read()) == [(1, "a")]


def test_stale_writer_raises_concurrent_write_error(spark, table):
    table.append(pairs(spark, (1, "a")))
    stale_writer = Table(spark, table.path)
    table.append(pairs(spark, (2, "b")))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(pairs(spark, (3, "c")))
    assert collect_sorted_tuples(Table(spark, table.path).read(), "key") == [(1,), (2,)]


def test_older_files_are_read_with_evolved_schema(spark, table):
    table.append(pairs(spark, (1, "a")), {"first": 1})
    table.append(
        make_dataframe(spark, [(2.5, True)], "key double, flag boolean"), {"second": 2}
    )
    assert collect_sorted_tuples(table.read()) == [(1.0, "a", None), (2.5, None, True)]
    assert table.notes == {"first": 1, "second": 2}


def test_upsert_does_not_modify_adopted_source_files(spark, table, tmp_path):
    source_path = str(tmp_path / "source")
    pairs(spark, (1, "a"), (2, "b")).write.partitionBy("value").parquet(source_path)
    upsert(
        table.adopt(source_path), checkpoint_and_count(pairs(spark, (1, "z"))), ["key"]
    )
    assert collect_sorted_tuples(table.read()) == [(1, "z"), (2, "b")]
    assert collect_sorted_tuples(spark.read.parquet(source_path)) == [
        (1, "a"),
        (2, "b"),
    ]


@pytest.mark.parametrize(("partition_by", "files"), [([], 1), (["value"], 2)])
def test_compaction_preserves_rows_and_reduces_file_count(
    spark, tmp_path, partition_by, files
):
    table = Table(spark, str(tmp_path), partition_by)
    for key in (1, 1, None, 2):
        table.append(pairs(spark, (key, "a"), (key, "b")))
    fragmented_df = table.read()
    report = compact(Table(spark, table.path), ["key"])
    assert (report.files_before, report.files_after) == (
        4 * files,
        files,
    ) and report.bytes_after < report.bytes_before
    compacted = Table(spark, table.path)
    assert collect_sorted_tuples(compacted.read()) == collect_sorted_tuples(
        fragmented_df
    )
    compact(compacted, ["key"])
    assert compacted.version == 5


def test_compaction_skips_files_at_target_size(spark, table):
    table.append(pairs(spark, (1, "a"))).append(pairs(spark, (2, "b")))
    assert (
        compact(table, ["key"], target_bytes=100).files_after == 2
        and table.version == 2
    )


def test_auto_compaction_runs_in_passes_only_above_small_file_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(compaction, "FILES_PER_PASS", 5)
    table.append(spark.range(12, numPartitions=12))
    CompactionPolicy(max_small_files=12).apply(table, ["id"])
    assert table.file_count == 12
    CompactionPolicy(max_small_files=3).apply(table, ["id"])
    assert (table.file_count, table.revision, table.read().count()) == (1, 1, 12)


def make_digest_df(spark, num_rows: int, files: int):
    return spark.range(num_rows, numPartitions=files).selectExpr(
        "sha2(CAST(id AS string), 256) AS key"
    )


def test_auto_compaction_splits_large_rewrite_across_tasks(spark, table):
    table.append(make_digest_df(spark, 12_000, files=12))
    CompactionPolicy(target_bytes=2**20, max_small_files=8).apply(table, ["key"])
    file_dfs = (table.read([path]) for path in get_file_paths(table))
    key_ranges = sorted(
        df.selectExpr("min(key)", "max(key)", "count(*)").first() for df in file_dfs
    )
    assert (
        len(key_ranges) == 4 and max(row_count for *_, row_count in key_ranges) < 6_000
    )
    assert all(
        previous[1] < current[0]
        for previous, current in zip(key_ranges, key_ranges[1:])
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        make_digest_df(spark, 12_000, files=1)
    )


def test_auto_compaction_skips_files_much_larger_than_new_files(spark, table):
    large_files = get_file_paths(table.append(make_digest_df(spark, 12_000, files=4)))
    table.append(make_digest_df(spark, 5, files=5))
    CompactionPolicy(target_bytes=2**20, max_small_files=8).apply(table, ["key"])
    assert large_files < get_file_paths(table) and (
        table.file_count,
        table.read().count(),
    ) == (5, 12_005)

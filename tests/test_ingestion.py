"""Tests for Bronze ingestion. The malformed JSON in these tests is synthetic."""

import os

import pytest

from policyloom.errors import MissingColumnsError
from policyloom.jobs.bronze import BronzeReport, ingest, get_stored_fields
from policyloom.operators import fields
from policyloom.sources.table import Table
from tests.builders import day, make_document, write_landing_file, collect_sorted_tuples


def test_ingests_each_file_once(spark, locations):
    write_landing_file(locations, "one.json", make_document("a", "first"))
    write_landing_file(
        locations, "two.json", [make_document("b", "x"), make_document("b", "x")]
    )
    write_landing_file(locations, "cut.json", '{"content": "cut o')
    write_landing_file(locations, "blank.json", " \n")
    assert ingest(spark, locations, max_files_per_batch=2) == BronzeReport(4, 1, 3, 3)
    version = Table(spark, locations.bronze).version

    write_landing_file(locations, "one.json", make_document("a", "overwritten"))
    assert ingest(spark, locations) == BronzeReport(0, 0, 0, 3)
    assert Table(spark, locations.bronze).version == version

    os.utime(
        write_landing_file(locations, "ancient.json", make_document("c", "old")),
        (0, 10**9),
    )
    assert ingest(spark, locations, "prod", day(2)) == BronzeReport(1, 0, 1, 4)
    bronze_df = Table(spark, locations.bronze).read()
    assert collect_sorted_tuples(bronze_df, "content", "environment") == [
        ("first", "dev"),
        ("old", "prod"),
        ("x", "dev"),
        ("x", "dev"),
    ]
    quarantined_rows = collect_sorted_tuples(
        Table(spark, locations.quarantine).read(), "source_path", "body"
    )
    assert quarantined_rows == [
        (f"file:{locations.landing}/cut.json", '{"content": "cut o')
    ]


def test_quarantines_non_utf8_file(spark, locations):
    write_landing_file(locations, "latin.json", "").write_bytes(
        '{"source_file": "a", "path": "a", "content": "é"}'.encode("latin-1")
    )
    assert ingest(spark, locations) == BronzeReport(files=1, malformed_files=1)


def test_empty_landing_directory_yields_empty_table(spark, locations):
    assert ingest(spark, locations).total_rows == 0
    write_landing_file(locations, "one.json", make_document("a", "text"))
    assert ingest(spark, locations).total_rows == 1


def test_error_lists_all_missing_required_fields(spark, locations):
    write_landing_file(locations, "one.json", {"Content": "wrong case", "path": None})
    with pytest.raises(MissingColumnsError, match="content, source_file"):
        ingest(spark, locations)
    assert not Table(spark, locations.bronze).exists


def test_schema_evolution_preserves_values(spark, locations):
    large_int = 2**60 + 1
    write_landing_file(
        locations,
        "1.json",
        make_document(
            "a", "x", revision=3, years=2, serial=large_int, later=None, dropped=True
        ),
    )
    ingest(spark, locations, now=day(1))
    assert dict(Table(spark, locations.bronze).read().dtypes)["revision"] == "bigint"
    write_landing_file(
        locations,
        "2.json",
        make_document(
            "b",
            "x",
            revision="3b",
            years=2.5,
            serial=0.5,
            later=7,
            steward={"desk": "hr"},
        ),
    )
    ingest(spark, locations, now=day(2))

    bronze_table = Table(spark, locations.bronze)
    select_exprs = [
        "source_file",
        "to_json(revision)",
        "years",
        "to_json(serial)",
        "later",
        "dropped",
        "to_json(steward)",
    ]
    assert collect_sorted_tuples(bronze_table.read(), *select_exprs) == [
        ("a", "3", 2.0, str(large_int), None, True, None),
        ("b", '"3b"', 2.5, "0.5", 7, None, '{"desk":"hr"}'),
    ]
    first_seen_by_field = {
        field.name: field.first_seen_at for field in get_stored_fields(bronze_table)
    }
    assert (first_seen_by_field["later"], first_seen_by_field["steward"]) == (
        day(1).isoformat(),
        day(2).isoformat(),
    )


def test_colliding_field_names_get_unique_columns(spark, locations):
    colliding_fields = {
        "Content": "1",
        "record_id": "2",
        "a.b": "3",
        "a b": "4",
        "": "5",
    }
    write_landing_file(
        locations, "1.json", make_document("a", "text", **colliding_fields)
    )
    ingest(spark, locations)
    select_exprs = [
        "content",
        "length(record_id)",
        "Content_2",
        "record_id_2",
        "a_b_2",
        "a_b",
        "field_",
    ]
    assert collect_sorted_tuples(
        Table(spark, locations.bronze).read(), *select_exprs
    ) == [("text", 64, "1", "2", "3", "4", "5")]


def test_recovers_from_missing_columns_once_valid_document_arrives(spark, locations):
    _, *files_to_delete = (
        write_landing_file(locations, name, {"note": 1})
        for name in ("stays.json", "goes.json", "_goes.json")
    )
    with pytest.raises(MissingColumnsError):
        ingest(spark, locations)
    for file in files_to_delete:
        file.unlink()
    write_landing_file(locations, "good.json", make_document("a", "text"))
    assert ingest(spark, locations).total_rows == 2


def test_ingests_21_million_character_document_without_truncation(spark, locations):
    write_landing_file(locations, "long.json", make_document("a", "word " * 4_200_000))
    assert ingest(spark, locations).malformed_files == 0
    assert collect_sorted_tuples(
        Table(spark, locations.bronze).read(), "length(content)"
    ) == [(21_000_000,)]


def test_ingests_files_with_special_names_once(spark, locations):
    names = [
        "_a.json",
        ".b",
        "a%20b.json",
        "12:00.json",
        "_x=1.json",
        "[c]*.json",
        "deep/_d.json",
    ]
    os.mkdir(f"{locations.landing}/deep")
    os.mkdir(f"{locations.landing}/_staging")
    for name in [*names, ".half-written.tmp", "_staging/e.json"]:
        write_landing_file(locations, name, make_document(name, "text"))
    assert [ingest(spark, locations).added_rows for _ in range(2)] == [len(names), 0]
    bronze_rows = collect_sorted_tuples(
        Table(spark, locations.bronze).read(), "source_file", "source_path"
    )
    assert set(bronze_rows) == {
        (name, f"file:{locations.landing}/{name}") for name in names
    }


def test_preserves_raw_json_text_of_non_string_values(spark, locations):
    json_literals = [
        "1.10",
        "1.1",
        "100.0",
        "1E400",
        "9" * 5000,
        '{"b": [1, 2],\n "a": null}',
        "true",
    ]
    json_objects = (
        f'{{"source_file": {value}, "path": "p", "content": 0, "content": "\\ud800"}}'
        for value in json_literals
    )
    write_landing_file(locations, "1.json", f"[{', '.join(json_objects)}]")
    ingest(spark, locations)
    bronze_rows = collect_sorted_tuples(
        Table(spark, locations.bronze).read(), "source_file", "content"
    )
    assert set(bronze_rows) == {(value, "?") for value in json_literals}


def test_file_with_2001_fields_does_not_block_ingestion(spark, locations):
    write_landing_file(
        locations,
        "wide.json",
        make_document("a", "text", **{f"user_{n}": n for n in range(2001)}),
    )
    write_landing_file(locations, "plain.json", make_document("b", "text"))
    ingest(spark, locations)
    assert collect_sorted_tuples(
        Table(spark, locations.bronze).read(), "source_file", "user_2000"
    ) == [("a", 2000), ("b", None)]


def test_stores_overflow_values_in_other_fields(spark, locations, monkeypatch):
    monkeypatch.setattr(fields, "MAX_COLUMNS", 5)
    monkeypatch.setattr(fields, "MAX_VARIANT_BYTES", 12)
    write_landing_file(
        locations,
        "1.json",
        [
            make_document("a", "x", tags=[1], rare=1),
            make_document("b", "x", tags=["too long"], void=None),
        ],
    )
    ingest(spark, locations, now=day(1))
    bronze_table = Table(spark, locations.bronze)
    assert collect_sorted_tuples(
        bronze_table.read(),
        "to_json(tags)",
        "transform_values(other_fields, (name, value) -> value.text)",
    ) == [
        ("[1]", [("rare", "1")]),
        (None, [("tags", '[\n   "too long"\n  ]'), ("void", None)]),
    ]
    non_null_counts = dict(
        collect_sorted_tuples(
            fields.compute_field_coverage(
                bronze_table.read(), get_stored_fields(bronze_table)
            )
            .groupBy("field_name")
            .sum()
        )
    )
    assert (
        non_null_counts["tags"],
        non_null_counts["rare"],
        non_null_counts["void"],
    ) == (2, 1, 0)


def test_retry_is_idempotent_after_crash_between_quarantine_and_bronze_writes(
    spark, locations, monkeypatch
):
    write_landing_file(locations, "good.json", make_document("a", "text"))
    write_landing_file(locations, "bad.json", "<html>")
    original_append = Table.append

    def fail_bronze_append(table, *args):
        if table.path.endswith("bronze"):
            raise OSError("power cut")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Table, "append", fail_bronze_append)
        ingest(spark, locations)
    assert ingest(spark, locations).total_rows == 1
    assert Table(spark, locations.quarantine).read().count() == 1

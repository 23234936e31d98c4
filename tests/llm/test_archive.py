"""Tests for WARC records and archiving. The pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException, SparkRuntimeException
from pyspark.sql.functions import length

from policyloom.llm import archive, warc
from tests.builders import day, make_dataframe, collect_sorted_tuples
from tests.llm.corpus import documents, in_order

PAGES = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
ROWS = [
    *(
        (n, f"http://example.com/{n}", "<p>hot</p>" if n % 3 else f"<p>{n}</p>")
        for n in range(30, 0, -1)
    ),
    *[
        (40, None, None),
        (41, "", ""),
        (42, "http://example.com/\r\nWARC-Page-ID: 7", WARC_LIKE_PAYLOAD),
        (43, "x", WARC_LIKE_PAYLOAD),
    ],
    *[(44, "long", "ü" * 2_000_000), (45, "twice", "twice"), (45, "twice", "twice")],
    *[(None, "a", "twice"), (None, "b", "b")],
]


def build_expected_listing(
    rows: list[tuple], min_revisit_bytes: int = 0
) -> list[tuple]:
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            {other_id for other_id, _, other in rows if (other or "") == (html or "")}
            - {None},
            default=None,
        )
        type_and_ref = (
            ("revisit", first_id)
            if page_id != first_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return in_order(expected)


def record(
    warc_type: str, block: bytes, content_type: str = "application/http"
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:{warc_type}\r\nContent-Type: {content_type}\r\ncontent-length:  {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize(
    ("rows", "min_revisit_bytes"), [(ROWS, 0), (ROWS, 11), ([], 0)]
)
def test_pages_round_trip_through_archive_and_warc_files(
    spark, tmp_path, rows, min_revisit_bytes
):
    archive_dir = str(tmp_path / "it's an archive")
    export_dir = str(tmp_path / "files")
    archive.archive_pages(
        documents(spark, rows, PAGES), archive_dir, day(1), min_revisit_bytes
    )
    payloads = spark.read.schema("payload binary").parquet(f"{archive_dir}/payloads")
    assert payloads.count() == len({html or "" for _, _, html in rows})
    records = archive.read_records(spark, archive_dir)
    assert collect_sorted_tuples(archive.list_pages(records)) == build_expected_listing(
        rows, min_revisit_bytes
    )

    warc.write_warc_files(records, export_dir)
    assert collect_sorted_tuples(
        warc.read_warc_files(spark, export_dir), "header", "payload"
    ) == collect_sorted_tuples(records, "header", "payload")
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("payloads")
    ]


def test_record_conforms_to_warc_spec(spark, tmp_path):
    archive.archive_pages(
        make_dataframe(spark, [(7, "http://example.com/", "hé")], PAGES),
        str(tmp_path),
        day(2),
    )
    records = archive.read_records(spark, str(tmp_path))
    ((record_bytes, record_id),) = collect_sorted_tuples(
        records.select("record", warc.header_field("WARC-Record-ID"))
    )
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 3\r\n\r\nhé"
    assert record_bytes.decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: 2024-01-02T00:00:00Z\r\n"
        f"WARC-Target-URI: http://example.com/\r\nWARC-Page-ID: 7\r\n"
        f"WARC-Payload-Digest: sha1:{build_expected_listing([(7, '', 'hé')])[0][2]}\r\n"
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block) + 1}\r\n\r\n{block}\r\n\r\n"
    )


@pytest.mark.parametrize("hot_uses", [10**6, 3])
def test_external_records_round_trip_byte_for_byte(spark, tmp_path, hot_uses):
    originals = [
        record("warcinfo", b"software: none\r\n\r\nmore", "text/plain"),
        *(
            record(
                "response",
                b"HTTP/1.0 200 OK\r\nAge: %d\r\n\r\n" % n + bytes(range(256)),
            )
            for n in range(10)
        ),
        record("request", b""),
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    archive_dir = str(tmp_path / "archive")
    archive.archive_records(warc.read_warc_files(spark, str(tmp_path)), archive_dir)
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 3
    rebuilt = collect_sorted_tuples(
        archive.read_records(spark, archive_dir, hot_uses), "position", "record"
    )
    assert sorted(rebuilt) == list(enumerate(originals))


@pytest.mark.parametrize(
    "content", [record("response", b"whole")[:-7], b"not an archive\r\n\r\n"]
)
def test_corrupt_warc_file_raises(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="Damaged WARC record"):
        warc.read_warc_files(spark, str(tmp_path)).count()


def test_digests_are_verified_on_write_and_read(spark, tmp_path, monkeypatch):
    records = make_dataframe(
        spark, [(b"a", b"one"), (b"b", b"two")], "header binary, payload binary"
    )
    archive.archive_records(records, str(tmp_path / "sound"))
    monkeypatch.setattr(
        archive,
        "_address",
        lambda payload: length(payload).cast("string").cast("binary"),
    )
    with pytest.raises(SparkRuntimeException, match="altered payload"):
        archive.read_records(spark, str(tmp_path / "sound")).collect()
    with pytest.raises(Exception, match="Different payloads share the digest"):
        archive.archive_records(records, str(tmp_path / "colliding"))
    assert not (tmp_path / "colliding" / "archive.json").exists()

"""Build and parse WARC (ISO 28500) records, and read and write them as `.warc.gz` files.

A record is stored in two binary columns. `header` is everything before the payload: the WARC fields and,
for an HTTP message, its status line and headers. `payload` is the rest of the record's block.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from policyloom.sources.files import FileStore

# Defined by the standard: the header and record terminator, and the revisit profile for an unchanged payload.
BLANK_LINE = b"\r\n\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark and by RFC 4648.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_FILE_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 8 * 2**20


def sha1_base32(sha1_hex: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to the uppercase base32 used by WARC tools."""
    parts = [
        lpad(conv(substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return translate(concat(*parts), _SPARK_BASE32, _RFC_BASE32)


def record_id(*parts: Column) -> Column:
    """Derive a deterministic UUID URN from `parts`, so that a retried task writes the same record id."""
    digest = sha2(to_json(struct(*parts)), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def compose_header(
    fields: Mapping[str, Column], http_header: Column, payload_bytes: Column
) -> Column:
    """Build the header of an HTTP response record, omitting null fields and escaping line breaks."""
    fields = {
        **fields,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + payload_bytes,
    }

    def escape_newlines(value: Column) -> Column:
        return replace(
            replace(value.cast("string"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A")
        )

    lines = [
        concat(lit(f"{name}: "), escape_newlines(value))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def header_field(name: str) -> Column:
    """Extract a WARC field from the `header` column, or null if it is missing or empty."""
    warc_fields = substring_index(col("header").cast("string"), BLANK_LINE.decode(), 1)
    return nullif(
        regexp_extract(warc_fields, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), lit("")
    )


def record_bytes() -> Column:
    """Serialize the `header` and `payload` columns into a complete record."""
    return concat("header", "payload", lit(BLANK_LINE))


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write one `.warc.gz` file per partition to a new `folder`, using Spark's commit protocol."""
    unterminated_records = records.select(concat("header", "payload").cast("string"))
    unterminated_records.write.text(
        folder, compression="gzip", lineSep=BLANK_LINE.decode()
    )
    store = FileStore(records.sparkSession, folder)
    for name in store.names(folder):
        if name.endswith(".txt.gz"):
            store.move(
                f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt.gz')}.warc.gz"
            )


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in `folder` as records with `file`, `position`, `header` and `payload`.

    A task loads each file's raw bytes in full, then decompresses it record by record. A corrupt file raises an error.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BytesIO(content.as_py())
                records = _parse_records(
                    gzip.open(stream) if path.endswith(".gz") else stream, path
                )
                for position, (header, payload) in enumerate(records):
                    rows.append(
                        {
                            "file": path,
                            "position": position,
                            "header": header,
                            "payload": payload,
                        }
                    )
                    buffered_bytes += len(header) + len(payload)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _FILE_RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _FILE_RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        parse_files, from_arrow_schema(_FILE_RECORD_SCHEMA)
    )


def _parse_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    while fields := stream.readline():
        while not fields.endswith(BLANK_LINE) and (line := stream.readline()):
            fields += line
        length_match = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", fields)
        block = (
            stream.read(int(length_match[1]))
            if length_match and fields.startswith(b"WARC/")
            else None
        )
        if block is None or stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"Damaged WARC record in {path}, before byte {stream.tell()}"
            )
        is_http = (
            re.search(rb"(?i)\r\ncontent-type:[ \t]*application/http", fields)
            and BLANK_LINE in block
        )
        payload_offset = block.index(BLANK_LINE) + len(BLANK_LINE) if is_http else 0
        yield fields + block[:payload_offset], block[payload_offset:]

"""Parse, validate and profile JSON files in the landing zone.

A valid file contains one JSON object or one array of objects; a blank file contains no documents. Files are parsed
with Python's `json` on the executors because Spark's parsers reject long strings and reformat numbers and nested
values. Documents must reach Bronze exactly as written, regardless of size.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    col,
    concat_ws,
    count_if,
    flatten,
    inline,
    lit,
    map_keys,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType

from policyloom.matrices import with_computed_columns

# Fields that must be present in every document. Their values may be null.
REQUIRED_FIELDS = ("content", "path", "source_file")

# Maps each field name to its JSON type and text: the decoded value for strings, the raw JSON for other non-null values.
FIELD_MAP = "map<string, struct<type: string, text: string>>"
_DOCUMENTS_TYPE = pa.list_(
    pa.map_(pa.string(), pa.struct({"type": pa.string(), "text": pa.string()}))
)
_FIELD_COUNTS_TYPE = pa.list_(
    pa.struct(
        {"field_path": pa.string(), "json_type": pa.string(), "occurrences": pa.int64()}
    )
)

_JSON_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}
_JSON_SEPARATORS = re.compile(r"[ \t\r\n,:]*")


def with_documents(files: DataFrame) -> DataFrame:
    """Parse each file's `body` into `documents`, an array of `FIELD_MAP`, and set `body` to null.

    Malformed files keep their `body` and get null `documents`.
    """

    def parse_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        documents = pa.array(
            [_parse_documents(body.as_py()) for body in batch["body"]], _DOCUMENTS_TYPE
        )
        return {
            "documents": documents,
            "body": pc.if_else(documents.is_null(), batch["body"], None),
        }

    return with_computed_columns(
        files,
        {"documents": DataType.fromDDL(f"array<{FIELD_MAP}>"), "body": StringType()},
        parse_batch,
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Classify each file as `ok`, `incomplete`, `malformed` or `empty`, and list its missing required fields."""
    required = array(*map(lit, REQUIRED_FIELDS))
    missing_per_document = transform(
        "documents", lambda fields: array_except(required, map_keys(fields))
    )
    missing = col("gaps")
    incomplete_count = size(F.filter(missing, lambda names: size(names) > 0))
    status = (
        when(missing.isNull(), "malformed")
        .when(size(missing) == 0, "empty")
        .when(incomplete_count > 0, "incomplete")
        .otherwise("ok")
    )
    return (
        with_documents(files.select("file_name", "body"))
        .select("file_name", missing_per_document.alias("gaps"))
        .select(
            "file_name",
            status.alias("status"),
            when(missing.isNull(), 0)
            .otherwise(size(missing))
            .cast("bigint")
            .alias("documents"),
            when(missing.isNull(), 0)
            .otherwise(incomplete_count)
            .cast("bigint")
            .alias("incomplete_documents"),
            concat_ws(",", sort_array(array_distinct(flatten(missing)))).alias(
                "missing_fields"
            ),
        )
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Report counts, first landing time and type conflicts for each field path and JSON type in the valid files."""

    def count_fields(bodies: pa.Array) -> pa.Array:
        counters = (
            Counter(_iter_field_types(_parse_objects(body.as_py()) or []))
            for body in bodies
        )
        return pa.array(
            [
                [(*field, count) for field, count in counter.items()]
                for counter in counters
            ],
            _FIELD_COUNTS_TYPE,
        )

    count_fields_udf = arrow_udf(
        count_fields,
        "array<struct<field_path: string, json_type: string, occurrences: bigint>>",
    )
    field_stats = (
        files.select("landed_at", inline(count_fields_udf("body")))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
        )
    )
    type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("field_path")
    )
    return field_stats.withColumn("conflicting", type_count > 1)


def _make_decoder() -> json.JSONDecoder:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.JSONDecoder(parse_int=float, parse_constant=reject_constant)


def _parse_objects(body: str | None) -> list[dict] | None:
    """Return the JSON objects in `body`, or None if it is null or malformed."""
    if body is None:
        return None
    try:
        value = _make_decoder().decode(body) if body.strip(" \t\r\n") else []
    except (ValueError, RecursionError):
        return None
    values = value if isinstance(value, list) else [value]
    return values if all(isinstance(item, dict) for item in values) else None


def _parse_documents(
    body: str | None,
) -> list[dict[bytes, tuple[str, bytes | None]]] | None:
    if not (objects := _parse_objects(body)):
        return objects
    decoder = _make_decoder()
    root_offset = _JSON_SEPARATORS.match(body).end()
    offsets = (
        [start for _, start, _ in _iter_json_values(decoder, body, root_offset)]
        if body[root_offset] == "["
        else [root_offset]
    )

    def iter_fields(offset: int) -> Iterator[tuple[bytes, tuple[str, bytes | None]]]:
        members = _iter_json_values(decoder, body, offset)
        for (name, _, _), (value, start, end) in zip(members, members):
            text = (
                None
                if value is None
                else _encode_utf8(value if isinstance(value, str) else body[start:end])
            )
            yield _encode_utf8(name), (_JSON_TYPES[type(value)], text)

    return [dict(iter_fields(offset)) for offset in offsets]


def _iter_json_values(
    decoder: json.JSONDecoder, text: str, offset: int
) -> Iterator[tuple[Any, int, int]]:
    """Yield `(value, start, end)` for each item in the valid JSON array or object at `offset`.

    For an object, keys and values alternate.
    """
    end = offset + 1
    while text[start := _JSON_SEPARATORS.match(text, end).end()] not in "]}":
        value, end = decoder.raw_decode(text, start)
        yield value, start, end


def _iter_field_types(objects: list[dict]) -> Iterator[tuple[bytes, str]]:
    stack = [("", members) for members in objects]
    while stack:
        prefix, members = stack.pop()
        for name, value in members.items():
            yield _encode_utf8(prefix + name), _JSON_TYPES[type(value)]
            if isinstance(value, dict):
                stack.append((f"{prefix}{name}.", value))


def _encode_utf8(text: str) -> bytes:
    """Encode `text` as UTF-8, replacing unpaired surrogates with `?`. JSON escapes allow them, but UTF-8 does not."""
    return text.encode(errors="replace")

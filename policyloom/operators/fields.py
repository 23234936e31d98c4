"""Bronze schema evolution: a typed column for every top-level JSON field seen so far."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    lit,
    map_entries,
    map_filter,
    octet_length,
    struct,
    transform,
    try_parse_json,
    when,
)

# Fields read by downstream layers. They are always strings; non-string values are stored as JSON text.
DOCUMENT_FIELDS = ("source_file", "path", "category", "content")

# Columns added to every document at ingestion. `other_fields` holds parsed values not stored in a typed column.
OTHER_FIELDS = "other_fields"
LINEAGE_COLUMNS = ("source_path", "ingested_at", "ingestion_date", "environment")
ADDED_COLUMNS = (OTHER_FIELDS, *LINEAGE_COLUMNS, "record_id", "content_hash")

# Files with dynamic keys would grow the schema without bound, so fields beyond this limit stay in `other_fields`.
MAX_COLUMNS = 4_096

# Spark variants are limited to 128 MB, so oversized values of a variant column also stay in `other_fields`.
MAX_VARIANT_BYTES = 100_000_000

# Type tag for an integer small enough to be represented exactly as both a bigint and a double.
_WHOLE = "whole"
# Matches a floating-point literal with up to 17 digits and up to two exponent digits.
_FITS_DOUBLE = r"^-?(?=.*[.eE])[\d.]{1,18}([eE][+-]?\d\d?)?$"
# Matches numbers that a variant can store without losing precision.
_FITS_VARIANT = rf"{_FITS_DOUBLE}|^-?[\d.]{{1,38}}$"


@dataclass(frozen=True)
class Field:
    """A JSON field with its column name, observed value types and first-seen timestamp."""

    name: str
    column: str
    value_types: Sequence[str] = ()
    first_seen_at: str | None = None

    @property
    def stored_type(self) -> str:
        """The narrowest type that stores all values losslessly. Nested and conflicting types use variant."""
        types = set(self.value_types)
        if self.name in DOCUMENT_FIELDS or not types:
            return "string"
        for numeric_type in ("bigint", "double"):
            if types <= {_WHOLE, numeric_type}:
                return numeric_type
        return types.pop() if len(types) == 1 else "variant"


def infer_field_types(
    documents: DataFrame, known_fields: Sequence[Field] = ()
) -> dict[str, list[str]]:
    """Infer the non-null value types of each key in the `fields` map that gets its own column.

    Document fields and `known_fields` always get a column; the rest are added by frequency up to `MAX_COLUMNS`.
    """
    json_type = col("value.type")
    text = col("value.text")
    int_value = when(text.rlike(r"^-?\d+$"), text.try_cast("bigint"))
    value_type = (
        when(json_type == "null", None)
        .when(json_type.isin("string", "boolean"), json_type)
        .when(
            int_value.isNotNull(),
            when(int_value.between(-(2**53), 2**53), _WHOLE).otherwise("bigint"),
        )
        .when((json_type == "number") & text.rlike(_FITS_DOUBLE), "double")
        .otherwise("variant")
    )
    selected = {*DOCUMENT_FIELDS, *(field.name for field in known_fields)}
    stats = (
        documents.select(explode("fields"))
        .groupBy("key")
        .agg(collect_set(value_type), F.count("*").alias("n"))
    )
    ranked = stats.orderBy(~col("key").isin(selected), desc("n"), "key").limit(
        max(MAX_COLUMNS, len(selected))
    )
    observed = {name: types for name, types, _ in ranked.collect()}
    selected.update(
        [name for name in observed if name not in selected][
            : max(MAX_COLUMNS - len(selected), 0)
        ]
    )
    return {name: types for name, types in observed.items() if name in selected}


def evolve_schema(
    known_fields: Sequence[Field], observed: Mapping[str, Sequence[str]], now: datetime
) -> list[Field]:
    """Merge the `observed` fields and types into `known_fields`, never dropping a field or renaming its column."""
    fields = {field.name: field for field in known_fields}
    for name in sorted(observed):
        if name not in fields:
            existing_columns = [
                *DOCUMENT_FIELDS,
                *ADDED_COLUMNS,
                *(field.column for field in fields.values()),
            ]
            column = (
                name
                if name in DOCUMENT_FIELDS
                else _make_unique_column_name(name, existing_columns)
            )
            fields[name] = Field(name, column, first_seen_at=now.isoformat())
        fields[name] = replace(
            fields[name],
            value_types=sorted({*fields[name].value_types, *observed[name]}),
        )
    return list(fields.values())


def build_field_columns(schema: Sequence[Field]) -> list[Column]:
    """Build typed columns from the `fields` map: all document fields, the rest of `schema`, and `other_fields`."""
    fields = [Field(name, name) for name in DOCUMENT_FIELDS]
    fields += [field for field in schema if field.name not in DOCUMENT_FIELDS]

    def fits_variant(value: Column) -> Column:
        return octet_length(value.text) <= MAX_VARIANT_BYTES

    def cast_field(field: Field) -> Column:
        value = col("fields")[field.name]
        if field.stored_type != "variant":
            return value.text.cast(field.stored_type)
        # Values that Spark cannot parse losslessly are stored as raw JSON strings.
        should_parse = (value.type != "string") & (
            (value.type != "number") | value.text.rlike(_FITS_VARIANT)
        )
        parsed = when(should_parse, try_parse_json(value.text))
        return when(fits_variant(value), coalesce(parsed, value.text.cast("variant")))

    def is_overflow_field(name: Column, value: Column) -> Column:
        variant_names = [
            field.name for field in fields if field.stored_type == "variant"
        ]
        return ~name.isin([field.name for field in fields]) | (
            name.isin(variant_names) & ~fits_variant(value)
        )

    other_fields = map_filter("fields", is_overflow_field).alias(OTHER_FIELDS)
    return [*(cast_field(field).alias(field.column) for field in fields), other_fields]


def compute_field_coverage(bronze: DataFrame, schema: Sequence[Field]) -> DataFrame:
    """Count non-null values (`filled`) per field and ingestion batch, with each field's type and first-seen time.

    Values in `other_fields` report `other_fields` as their type and their batch's `ingested_at` as `first_seen_at`.
    """
    entry_type = "array<struct<field_name: string, stored_type: string, first_seen_at: timestamp, is_filled: boolean>>"
    entries = [
        struct(
            *map(lit, (field.name, field.stored_type, field.first_seen_at)),
            col(field.column).isNotNull(),
        )
        for field in schema
    ]
    overflow = transform(
        map_entries(coalesce(OTHER_FIELDS, create_map())),
        lambda entry: struct(
            entry.key, lit(OTHER_FIELDS), "ingested_at", entry.value.text.isNotNull()
        ),
    )
    return (
        bronze.select(
            "ingested_at",
            inline(concat(array(*entries).cast(entry_type), overflow.cast(entry_type))),
        )
        .groupBy("field_name", "stored_type", "first_seen_at", "ingested_at")
        .agg(count_if("is_filled").alias("filled"))
    )


def _make_unique_column_name(name: str, existing_columns: Collection[str]) -> str:
    """Sanitize `name` into an identifier that does not collide with `existing_columns`, ignoring case."""
    base_name = re.sub(r"\W", "_", name)
    base_name = base_name if base_name[:1].isalpha() else f"field_{base_name}"
    existing_lower = {column.lower() for column in existing_columns}
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    return next(column for column in candidates if column.lower() not in existing_lower)

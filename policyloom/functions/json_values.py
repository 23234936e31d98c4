"""Typed accessors for semi-structured JSON stored as Spark variants.

Accessors return null on a type mismatch, so callers can detect the structure with null checks.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]


def parse_strict(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it contains exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is
    wrapped in a two-element array whose last element must be a sentinel: the hash of the text.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = as_array(
        try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    )
    return evaluate_once(
        wrapped,
        lambda pair: when(
            (size(pair) == 2) & (as_text(get(pair, 1)) == sentinel), get(pair, 0)
        ),
    )


def get_variant(value: Column, path: str) -> Column:
    """Return the variant at `path`: SQL null if it is missing, variant null if it is a JSON null."""
    return try_variant_get(value, path, "variant")


def as_array(value: Column, path: str = "$") -> Column:
    """Return the JSON array at `path` as an array of variants."""
    return try_variant_get(value, path, "array<variant>")


def as_object(value: Column) -> Column:
    """Return a JSON object as a map from field name to variant."""
    return try_variant_get(value, "$", "map<string,variant>")


def as_text(value: Column) -> Column:
    """Return a string's content, or the JSON text of any other value."""
    return try_variant_get(value, "$", "string")


def as_string(value: Column, path: str = "$") -> Column:
    """Return the string at `path`. Unlike a cast, this does not convert numbers or arrays to strings."""
    return when(
        schema_of_variant(get_variant(value, path)) == "STRING",
        try_variant_get(value, path, "string"),
    )

"""Helpers shared by the corpus operators for keying, transforming and filtering document DataFrames."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from policyloom.llm.arrays import SLICE_BYTES, byte_slices, release_memory
from policyloom.operators.skew import broadcast_if_small, top_n_per_key
from policyloom.scratch import checkpoint_and_count

# Sentinel for null IDs, so that they sort last.
MAX_ID = 2**63 - 1

# Spark's Arrow batches default to up to 64 MB, and both the JVM and Python hold several copies off-heap.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"

# Maps a slice of UTF-8 texts to one array per output column.
TextFunction = Callable[[pa.Array], list[pa.Array]]


def encode_utf8(text_col: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def non_null_id(id_col: str) -> Column:
    """Cast an ID column to long, replacing nulls with `MAX_ID`."""
    return coalesce(col(id_col).cast("long"), lit(MAX_ID))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def in_hash_sample(value: Column, fraction: Column | float) -> Column:
    """Return a deterministic predicate that selects approximately `fraction` of the distinct values."""
    return pmod(xxhash64(value), lit(2**48)) < fraction * 2**48


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    schema: str,
    make_text_fn: Callable[[], TextFunction],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, computed from each text, replacing existing columns with the same names.

    `make_text_fn` is called once per task. Only the text column is sent to Python, and no shuffle is needed.
    As a side effect, this sets a small Arrow batch size on the session unless one is already configured.
    """
    result_schema = StructType.fromDDL(schema)
    names = result_schema.names

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text_fn = None
        for texts in batches:
            text_fn = text_fn or make_text_fn()
            results = (
                text_fn(texts[row_slice])
                for row_slice in byte_slices(texts, slice_bytes)
            )
            yield pa.concat_arrays(
                [pa.StructArray.from_arrays(columns, names) for columns in results]
            )
        release_memory()

    conf = docs.sparkSession.conf
    conf.set(_BATCH_BYTES_CONFIG_KEY, conf.get(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES))
    result_col = unique_column_name(docs, "_result")
    # Mark the UDF nondeterministic, or Spark evaluates it again when a downstream filter reads its result.
    text_udf = arrow_udf(compute_columns, result_schema).asNondeterministic()
    result_df = docs.withColumn(result_col, text_udf(encode_utf8(text_col)))
    return result_df.withColumns({name: col(result_col)[name] for name in names}).drop(
        result_col
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key from the ID and text hash, to distinguish documents with null or duplicate IDs."""
    return struct(
        non_null_id(id_col).alias("id"),
        xxhash64(encode_utf8(text_col)).alias("version"),
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select each row's `id`, `row_key` and UTF-8 encoded `text`, dropping all other columns."""
    return docs.select(
        col(id_col), row_key(id_col, text_col), encode_utf8(text_col)
    ).toDF("id", "row_key", "text")


def drop_by_row_key(
    docs: DataFrame, excluded_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Anti-join `docs` against the `row_key` column of `excluded_df`."""
    keys = checkpoint_and_count(excluded_df.select("row_key"))
    key_col = unique_column_name(docs, "_unwanted")
    keys_df = broadcast_if_small(keys.rows.toDF(key_col), keys.count)
    return docs.join(keys_df, row_key(id_col, text_col) == col(key_col), "left_anti")


def select_kept_rows(
    docs: DataFrame, keep_flags_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the rows of `docs` flagged as `kept`, deduplicated by row key.

    `keep_flags_df` has one row (`row_key`, `kept`) per input row. Among rows with the same ID and text,
    the one whose JSON representation sorts first is retained.
    """
    key_stats_df = keep_flags_df.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    affected = checkpoint_and_count(
        key_stats_df.filter("NOT kept OR copies > 1"), repeated=count_if("kept")
    )
    unaffected_df = drop_by_row_key(docs, affected.rows, id_col, text_col)
    if not affected.totals["repeated"]:
        return unaffected_df
    key_col = unique_column_name(docs, "_repeated")
    rank_col = unique_column_name(docs, "_rank")
    duplicate_keys_df = broadcast_if_small(
        affected.rows.filter("kept").select("row_key").toDF(key_col), affected.count
    )
    duplicates_df = docs.join(
        duplicate_keys_df, row_key(id_col, text_col) == col(key_col)
    )
    return unaffected_df.union(
        top_n_per_key(
            duplicates_df, [key_col], [to_json(struct("*"))], 1, rank_col
        ).drop(key_col, rank_col)
    )

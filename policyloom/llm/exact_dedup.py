"""Exact text deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

    folder/buckets/bucket=N   the distinct texts in one key range, each with its retained ID and row count
    folder/directory          each bucket's key prefix and local depth

The directory maps the leading bits of a text's hash key to a bucket, and each bucket is processed by one task.
Hash collisions are resolved by separate chaining and byte comparison, so they do not affect correctness.
Documents are joined back to their index entry on SHA-256, which avoids shuffling the text a second time.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    sha2,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from policyloom.llm.arrays import split_batches
from policyloom.llm.documents import select_kept_rows, select_keyed_texts, encode_utf8
from policyloom.operators.skew import lookup_join
from policyloom.scratch import checkpoint_and_count, create_scratch_folder

BUCKET_BYTES = 32 * 2**20

# Cap the directory at 2**20 slots. Buckets may then exceed their target size, which is safe as tasks stream them.
MAX_DEPTH = 20

_ENTRY = pa.schema(
    {
        "key": pa.int64(),
        "text": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "bucket": pa.int32(),
    }
)
_ENTRY_DDL = "key bigint, text binary, keep_id bigint, group_size bigint, bucket int"
_STORED_DDL = f"{_ENTRY_DDL}, text_sha256 string"
_BATCH_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Directory:
    """Maps each `depth`-bit key prefix to a bucket and stores each bucket's `(prefix, local depth)`."""

    depth: int
    slots: np.ndarray
    buckets: list[tuple[int, int]]

    @classmethod
    def grow(cls, prefix_bytes: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until each fits `capacity`. `prefix_bytes` holds the byte count per maximum-length prefix."""
        max_depth = len(prefix_bytes).bit_length() - 1
        cumulative_bytes = np.concatenate([[0], np.cumsum(prefix_bytes)])
        depth = 0
        slots = np.zeros(1, np.int32)
        buckets = [(0, 0)]
        pending = [0]
        while pending:
            bucket = pending.pop()
            prefix, local_depth = buckets[bucket]
            span = 1 << (max_depth - local_depth)
            if (
                span == 1
                or cumulative_bytes[(prefix + 1) * span]
                - cumulative_bytes[prefix * span]
                <= capacity
            ):
                continue
            if local_depth == depth:
                depth, slots = depth + 1, np.repeat(slots, 2)
            sibling = len(buckets)
            width = 1 << (depth - local_depth - 1)
            buckets[bucket] = (2 * prefix, local_depth + 1)
            buckets.append((2 * prefix + 1, local_depth + 1))
            slots[(2 * prefix + 1) * width : (2 * prefix + 2) * width] = sibling
            pending += [bucket, sibling]
        return cls(depth, slots, buckets)


@dataclass(frozen=True)
class TextIndex:
    """A completed text index stored in `folder`."""

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """Return one row per distinct text: `key`, `text`, `keep_id`, `group_size`, `text_sha256` and `bucket`."""
        return self.spark.read.schema(_STORED_DDL).parquet(f"{self.folder}/buckets")

    def directory(self) -> DataFrame:
        """Return one row per bucket: `bucket`, `prefix` and `local_depth`."""
        return self.spark.read.parquet(f"{self.folder}/directory")


def build_index(
    docs: DataFrame,
    folder: str,
    previous_index: TextIndex | None = None,
    keep: str = "max",
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = 63,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TextIndex:
    """Index the texts in `docs`, merged with `previous_index` if given, and write the result to a new `folder`.

    `keep` selects whether the `"max"` or `"min"` ID is retained among duplicates. Each batch is pre-aggregated
    before the shuffle, so a heavily duplicated text is shuffled once per batch rather than once per row.
    Reducing `key_bits` lengthens the collision chains but does not change the result. The directory is written last.
    """
    if keep not in ("max", "min"):
        raise ValueError(f"keep must be 'max' or 'min', not {keep!r}")
    spark = docs.sparkSession
    doc_entries_df = docs.select(
        encode_utf8(text_col), col(id_col).cast("long"), lit(1).cast("long")
    )
    entries_df = doc_entries_df.toDF("text", "keep_id", "group_size")
    if previous_index is not None:
        entries_df = entries_df.union(
            previous_index.entries().select(*entries_df.columns)
        )
    entries_df = entries_df.withColumn(
        "key", shiftrightunsigned(xxhash64("text"), 64 - key_bits)
    )

    directory = Directory.grow(
        _bytes_per_prefix(entries_df, key_bits, bucket_bytes), bucket_bytes
    )
    slots = directory.slots
    shift = key_bits - directory.depth

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            grouped = pa.table(batch).group_by(["key", "text"], use_threads=False)
            merged = grouped.aggregate([("keep_id", keep), ("group_size", "sum")])
            columns = merged.select(
                ["key", "text", f"keep_id_{keep}", "group_size_sum"]
            ).columns
            yield from pa.table(
                [*columns, slots[np.asarray(merged["key"]) >> shift]], schema=_ENTRY
            ).to_batches()

    partitioned_df = entries_df.mapInArrow(pre_aggregate, _ENTRY_DDL).repartitionById(
        len(directory.buckets), "bucket"
    )
    choose = max if keep == "max" else min
    merged_df = partitioned_df.sortWithinPartitions("key").mapInArrow(
        lambda batches: _merge_bucket_entries(batches, choose), _STORED_DDL
    )
    merged_df.write.partitionBy("bucket").parquet(
        f"{folder}/buckets", compression="zstd"
    )
    prefixes, depths = zip(*directory.buckets)
    directory_table = pa.table(
        {"bucket": range(len(prefixes)), "prefix": prefixes, "local_depth": depths}
    )
    spark.createDataFrame(directory_table).coalesce(1).write.parquet(
        f"{folder}/directory"
    )
    return TextIndex(spark, folder)


def find_duplicates(
    docs: DataFrame,
    index: TextIndex | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key`.

    Texts are compared byte for byte, with null treated as empty. `index` must cover `docs`; by default one is
    built in the shared scratch folder, retaining the highest ID in each duplicate group. A null ID is retained
    only if its group has no other ID. Every copy of a duplicated row counts toward `group_size` and gets the
    same result. Other columns are ignored, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    index = index or build_index(
        docs,
        create_scratch_folder(spark, "text-index"),
        id_col=id_col,
        text_col=text_col,
    )
    hashed_df = (
        select_keyed_texts(docs, id_col, text_col)
        .withColumn("text_sha256", sha2("text", 256))
        .drop("text")
    )
    groups_df = index.entries().select("text_sha256", "keep_id", "group_size")
    joined_df = lookup_join(
        hashed_df, groups_df, "text_sha256", "left", ["id"], counted_in="group_size"
    )
    is_kept = col("id").eqNullSafe(col("keep_id")).alias("kept")
    return joined_df.select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        is_kept,
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate `docs` by text, returning one copy of each row that `find_duplicates` keeps, with all columns."""
    return select_kept_rows(
        docs, find_duplicates(docs, id_col=id_col, text_col=text_col), id_col, text_col
    )


def _bytes_per_prefix(rows: DataFrame, key_bits: int, bucket_bytes: int) -> np.ndarray:
    """Sum the bytes of distinct texts per key prefix, using prefixes long enough to allow for uneven splits."""
    sizes = checkpoint_and_count(
        rows.select("key", length("text").alias("size")).distinct(), size=F.sum("size")
    )
    depth = min(
        ((sizes.totals["size"] or 0) // bucket_bytes).bit_length() + 3,
        key_bits,
        MAX_DEPTH,
    )
    by_prefix = sizes.rows.groupBy(shiftright("key", key_bits - depth).alias("prefix"))
    totals = by_prefix.agg(F.sum("size").alias("size")).toArrow()
    prefix_bytes = np.zeros(2**depth, np.int64)
    prefix_bytes[np.asarray(totals["prefix"])] = np.asarray(totals["size"])
    return prefix_bytes


def _merge_bucket_entries(
    batches: Iterator[pa.RecordBatch], choose: Callable
) -> Iterator[pa.RecordBatch]:
    """Merge one bucket's entries, which must be sorted by key, processing one collision chain at a time."""
    schema = _ENTRY.append(pa.field("text_sha256", pa.string()))
    entries = chain.from_iterable(batch.to_pylist() for batch in split_batches(batches))
    buffer, buffer_bytes = [], 0
    for _, colliding in groupby(entries, itemgetter("key")):
        for entry in _chain(colliding, choose):
            buffer.append(entry)
            buffer_bytes += len(entry["text"]) + 256
        if buffer_bytes >= _BATCH_BYTES // 4:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _chain(colliding: Iterator[dict], choose: Callable) -> list[dict]:
    """Merge entries that share a hash key into one entry per distinct text."""
    distinct_entries: list[dict] = []
    for entry in colliding:
        existing = next(
            (
                candidate
                for candidate in distinct_entries
                if candidate["text"] == entry["text"]
            ),
            None,
        )
        if existing is None:
            distinct_entries.append(
                entry | {"text_sha256": hashlib.sha256(entry["text"]).hexdigest()}
            )
        else:
            existing["group_size"] += entry["group_size"]
            existing["keep_id"] = choose(
                {existing["keep_id"], entry["keep_id"]} - {None}, default=None
            )
    return distinct_entries

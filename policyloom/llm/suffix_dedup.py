"""Exact substring deduplication: use suffix sorting to remove substrings that occur in an earlier document.

A *window* is any `min_bytes` consecutive bytes of a text. Its *anchor* (minimizer) is the minimum hash of its
shorter substrings, so identical windows have identical anchors. Consecutive windows with the same anchor form
a *piece* of text. Bucketing pieces by anchor co-locates all identical windows and gives each bucket a collection
of many short strings, which is the input that column-wise suffix sorting is designed for.

1. Shuffle only the anchors to find those that occur in multiple documents. Only their pieces can be duplicates.
2. In each bucket, build the Burrows-Wheeler transform of the pieces (see `bwt`) to find each window's first document.
   Pieces are deduplicated first, and those that share no window hash with another piece are skipped.
3. Shuffle the duplicate windows back to their documents and remove them.

Documents are hash-partitioned into as many *groups* as there are buckets. A window is identified by its offset
within its group.
"""

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit, pmod, xxhash64

from policyloom.llm import bwt
from policyloom.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    pack_binary,
    run_offsets,
    find_true_runs,
)
from policyloom.llm.documents import MAX_ID, in_hash_sample, encode_utf8
from policyloom.llm.parcels import (
    BLOCK_SCHEMA,
    batch_records,
    serialize_records,
    serialize_to_table,
    build_records,
    deserialize_records,
)
from policyloom.matrices import batch_slices

BUCKET_BYTES = 8 * 2**20

# An anchor with about this many pieces is a hot key. At most the top million are tracked (8 MB of hashes).
HOT_PIECES = 8_192
_MAX_HOT_ANCHORS = 1_000_000
_HOT_SAMPLE_PIECES = 16

# Texts are hashed in chunks that fit in the CPU cache.
_SCAN_BYTES = 2**16
_MAX_PIECE_WINDOWS = 64

_ANCHOR_DTYPE = np.dtype([("bucket", "i4"), ("anchor", "u4"), ("group", "i4")])
_SHARED_ANCHOR_DTYPE = np.dtype([("bucket", "i4"), ("anchor", "u4")])
_DUPLICATE_DTYPE = np.dtype([("bucket", "i4"), ("start", "u4"), ("windows", "u1")])
_RESULT_SCHEMA = "id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = BUCKET_BYTES,
    hot_pieces: int = HOT_PIECES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_bytes`, `n_removed`, removed `spans` (start, exclusive end) and `kept` bytes.

    A byte of the UTF-8 text is removed if it lies within `min_bytes` consecutive bytes that also occur in a
    document with a smaller id. Matches are computed against the original input and never cross document
    boundaries. A span may split a multi-byte character, so `kept` is binary. Null text is treated as empty, and
    a null id sorts last. Rows with the same id, including duplicate rows, are not deduplicated against each other.
    Other columns are ignored, and empty input produces empty output. `bucket_bytes` and `hot_pieces` are tuning
    parameters that do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    spark = docs.sparkSession
    texts_df = docs.select(
        col(id_col).cast("long").alias("id"), encode_utf8(text_col).alias("text")
    )
    total_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    num_buckets = max(
        total_bytes // bucket_bytes + 1, spark.sparkContext.defaultParallelism
    )
    job = _SubstringDedupJob(min_bytes, num_buckets)
    job = replace(job, hot=_estimate_hot_anchors(texts_df, job, hot_pieces))

    keyed_df = texts_df.withColumn(
        "group", pmod(xxhash64("id", "text"), lit(num_buckets)).cast("int")
    )
    num_partitions = min(
        num_buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def group_by_key(key_col: str, df: DataFrame) -> GroupedData:
        # Hash partitioning would cause skew, giving some tasks several times their share of the buckets.
        return df.repartitionById(num_partitions, key_col).groupBy(key_col)

    def cogroup_texts(blocks_df: DataFrame) -> PandasCogroupedOps:
        return group_by_key("group", keyed_df.toDF(*keyed_df.columns)).cogroup(
            group_by_key("bucket", blocks_df)
        )

    anchors_df = keyed_df.mapInArrow(
        lambda batches: serialize_records(job.anchors(batches)), BLOCK_SCHEMA
    )
    shared_anchors_df = group_by_key("bucket", anchors_df).applyInArrow(
        lambda blocks: serialize_to_table(_find_shared_anchors(blocks)), BLOCK_SCHEMA
    )
    pieces_df = cogroup_texts(shared_anchors_df).applyInArrow(
        lambda group, blocks: serialize_to_table(job.pieces(group, blocks)),
        BLOCK_SCHEMA,
    )
    duplicates_df = group_by_key("bucket", pieces_df).applyInArrow(
        lambda blocks: serialize_to_table(job.repeats(blocks)), BLOCK_SCHEMA
    )
    deduped_df = cogroup_texts(duplicates_df).applyInArrow(
        lambda group, blocks: job.cut(group, blocks), _RESULT_SCHEMA
    )
    return deduped_df.withColumnRenamed("id", id_col)


class _Pieces(NamedTuple):
    """Parallel arrays of each piece's offset in the concatenated texts, window count, anchor and text index."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    texts: np.ndarray


@dataclass(frozen=True)
class _SubstringDedupJob:
    """Configuration shared by all tasks, with a method for each deduplication stage."""

    width: int
    buckets: int
    hot: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    @property
    def reach(self) -> int:
        """The maximum number of windows per piece, i.e. how many can share one occurrence of an anchor."""
        return min(self.width * 3 // 5 + 1, _MAX_PIECE_WINDOWS)

    @property
    def piece_type(self) -> np.dtype:
        """The record dtype of a piece. `bytes` is zero-padded, and its last byte stores the window count."""
        bytes_field = ("bytes", "u1", self.width + self.reach)
        return np.dtype(
            [
                ("bucket", "i4"),
                bytes_field,
                ("id", "i8"),
                ("group", "i4"),
                ("start", "u4"),
            ]
        )

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[_Pieces]:
        """Split concatenated texts into pieces. Each window belongs to exactly one piece."""
        for base in range(0, len(data) - self.width + 1, _SCAN_BYTES):
            chunk = data[base : base + _SCAN_BYTES + self.width - 1]
            min_hashes = _sliding_minimum(
                _sliding_hash(chunk, self.width - self.reach + 1), self.reach
            )
            text_starts = (
                offsets[
                    slice(*np.searchsorted(offsets, [base, base + len(min_hashes)]))
                ]
                - base
            )
            boundaries = (
                np.sort(
                    np.concatenate([run_offsets(min_hashes), text_starts]),
                    kind="stable",
                )
                + base
            )
            text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            ends = np.minimum(boundaries[1:], offsets[text_idx + 1] - self.width + 1)
            piece_counts = np.maximum(-((boundaries[:-1] - ends) // self.reach), 0)
            starts = np.repeat(
                boundaries[:-1], piece_counts
            ) + self.reach * concat_ranges(piece_counts)
            window_counts = np.minimum(
                np.repeat(ends, piece_counts) - starts, self.reach
            )
            yield _Pieces(
                starts,
                window_counts,
                mix64(min_hashes[starts - base]),
                np.repeat(text_idx, piece_counts),
            )

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield each document's distinct anchors, truncated to 32 bits, with their buckets.

        Hot anchors are skipped because they are already treated as shared.
        """
        for batch in batches:
            group_ids = np.asarray(batch["group"])
            for _, _, anchors, text_idx in self.scan(*flatten_bytes(batch["text"])):
                order = np.argsort(anchors + text_idx.astype(np.uint64) * GOLDEN_GAMMA)
                unique_idx = np.sort(
                    order[run_offsets(anchors[order], text_idx[order])[:-1]]
                )
                unique_idx = unique_idx[~_isin_sorted(anchors[unique_idx], self.hot)]
                anchors = anchors[unique_idx]
                text_idx = text_idx[unique_idx]
                yield build_records(
                    _ANCHOR_DTYPE,
                    bucket=self._bucket(anchors),
                    anchor=anchors,
                    group=group_ids[text_idx],
                )

    def pieces(self, group: pa.Table, blocks: pa.Table) -> Iterator[np.ndarray]:
        """Yield the group's candidate duplicate pieces, keyed by destination bucket.

        To avoid skew, pieces with hot anchors go to the group's own bucket and are deduplicated there. Only the
        group's first occurrence of each of their windows is also sent to the bucket for that window's hash.
        """
        for pieces in batch_records(self._candidates(group, blocks)):
            is_hot = pieces["bucket"] < 0
            pieces["bucket"][is_hot] = pieces["group"][is_hot]
            yield pieces
            first_occurrences = _find_first_occurrences(pieces[is_hot])
            for batch in batch_slices(len(first_occurrences), 4096):
                yield _find_first_occurrences(
                    self._single_windows(first_occurrences[batch])
                )

    def repeats(self, blocks: pa.Table) -> Iterator[np.ndarray]:
        """Suffix-sort one bucket's distinct pieces and yield runs of duplicate windows, keyed by source group."""
        min_id_table = None
        for pieces in deserialize_records(blocks, self.piece_type):
            batch = pa.table(
                {"bytes": _rows_to_binary(pieces["bytes"]), "id": pieces["id"]}
            )
            min_id_table = _min_id_per_piece(
                batch
                if min_id_table is None
                else pa.concat_tables([min_id_table, batch])
            )
        distinct = min_id_table["bytes"].combine_chunks()
        first_ids = self._first_ids(
            flatten_bytes(distinct)[0].reshape(len(distinct), -1),
            np.asarray(min_id_table["id"]),
        )
        for pieces in deserialize_records(blocks, self.piece_type):
            is_duplicate = (
                first_ids[
                    np.asarray(pc.index_in(_rows_to_binary(pieces["bytes"]), distinct))
                ]
                < pieces["id"][:, None]
            )
            starts, ends = find_true_runs(
                is_duplicate.ravel(),
                np.arange(0, is_duplicate.size, is_duplicate.shape[1]),
            )
            piece_idx, window_idx = np.divmod(starts, is_duplicate.shape[1])
            start = pieces["start"][piece_idx] + window_idx
            yield build_records(
                _DUPLICATE_DTYPE,
                bucket=pieces["group"][piece_idx],
                start=start,
                windows=ends - starts,
            )

    def cut(self, group: pa.Table, blocks: pa.Table) -> pa.Table:
        """Remove the duplicate windows from the group's documents."""
        group, data, offsets = _sort_group(group)
        coverage_deltas = np.zeros(
            len(data) + 1, np.min_scalar_type(-self.width - self.reach)
        )
        for duplicates in deserialize_records(blocks, _DUPLICATE_DTYPE):
            starts = duplicates["start"].astype(np.int64)
            np.add.at(coverage_deltas, starts, coverage_deltas.dtype.type(1))
            np.add.at(
                coverage_deltas,
                starts + duplicates["windows"] + self.width - 1,
                coverage_deltas.dtype.type(-1),
            )
        is_removed = np.cumsum(coverage_deltas[:-1], dtype=coverage_deltas.dtype) != 0
        starts, ends = find_true_runs(is_removed, offsets)
        span_offsets = np.searchsorted(starts, offsets)
        removed_before = lengths_to_offsets(ends - starts)[span_offsets]
        base = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        return pa.table(
            {
                "id": group["id"],
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed_before),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": pack_binary(data[~is_removed], offsets - removed_before),
            }
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.int64) % self.buckets

    def _candidates(self, group: pa.Table, blocks: pa.Table) -> Iterator[np.ndarray]:
        """Yield the pieces whose anchors are shared or hot. Pieces with hot anchors are marked with bucket -1."""
        group, data, offsets = _sort_group(group)
        anchor_batches = [
            records["anchor"]
            for records in deserialize_records(blocks, _SHARED_ANCHOR_DTYPE)
        ]
        shared_anchors = np.sort(
            np.concatenate([np.zeros(0, np.uint32), *anchor_batches])
        )
        doc_ids = np.asarray(group["id"].fill_null(MAX_ID))
        piece_size = self.width + self.reach
        bytes_at = sliding_window_view(
            np.concatenate([data, np.zeros(piece_size, np.uint8)]), piece_size
        )
        for pieces in self.scan(data, offsets):
            is_hot = _isin_sorted(pieces.anchors, self.hot)
            is_candidate = is_hot | _isin_sorted(
                pieces.anchors.astype(np.uint32), shared_anchors
            )
            starts, window_counts, anchors, text_idx = (
                column[is_candidate] for column in pieces
            )
            yield build_records(
                self.piece_type,
                bucket=np.where(is_hot[is_candidate], -1, self._bucket(anchors)),
                bytes=self._trimmed(bytes_at[starts], window_counts),
                id=doc_ids[text_idx],
                group=group["group"][0].as_py(),
                start=starts,
            )

    def _trimmed(
        self, piece_bytes: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        piece_bytes *= np.tri(piece_bytes.shape[1], k=-1, dtype=np.uint8)[
            window_counts + self.width - 1
        ]
        piece_bytes[:, -1] = window_counts
        return piece_bytes

    def _single_windows(self, pieces: np.ndarray) -> np.ndarray:
        """Explode `pieces` into single-window pieces, bucketed by the hash of the full window."""
        window_counts = pieces["bytes"][:, -1].astype(np.int64)
        piece_idx = np.repeat(np.arange(len(pieces)), window_counts)
        window_idx = concat_ranges(window_counts)
        exploded = pieces[piece_idx]
        exploded["start"] += window_idx.astype(np.uint32)
        exploded["bytes"][:, : self.width] = sliding_window_view(
            pieces["bytes"], self.width, axis=1
        )[piece_idx, window_idx]
        self._trimmed(exploded["bytes"], np.ones(len(exploded), np.int64))
        hashes = _sliding_hash(pieces["bytes"].ravel(), self.width)[
            piece_idx * pieces["bytes"].shape[1] + window_idx
        ]
        exploded["bucket"] = self._bucket(mix64(hashes))
        return exploded

    def _first_ids(self, piece_bytes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return, for each window of each piece, the minimum id of any piece containing it. `MAX_ID` pads the rows."""
        window_counts = piece_bytes[:, -1].astype(np.int64)
        first_ids = np.where(
            np.arange(window_counts.max()) < window_counts[:, None],
            doc_ids[:, None],
            MAX_ID,
        )
        overlaps = self._may_overlap(piece_bytes, window_counts)
        if not overlaps.any():
            return first_ids
        piece_bytes = piece_bytes[overlaps, :-1]
        window_counts = window_counts[overlaps]
        doc_ids = doc_ids[overlaps]
        # Use local disk, since the rows are rewritten for every column and no other task reads them.
        with bwt.collection_transform(
            piece_bytes, window_counts + self.width - 1, f"file:{tempfile.gettempdir()}"
        ) as transform:
            classes = bwt.compute_window_classes(transform, window_counts, self.width)
        min_ids = np.full(classes.max() + 2, MAX_ID)
        np.minimum.at(min_ids, classes[classes >= 0], np.repeat(doc_ids, window_counts))
        first_ids[overlaps, : classes.shape[1]] = min_ids[classes]
        return first_ids

    def _may_overlap(
        self, piece_bytes: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pieces that share a window hash with another piece. Hash collisions only add work."""
        # Pack the piece index into the low bits of each window hash, so a single sort makes matches adjacent.
        index_mask = np.uint64(2 ** len(piece_bytes).bit_length() - 1)
        offsets = lengths_to_offsets(window_counts)
        piece_size = piece_bytes.shape[1]
        keys = np.empty(offsets[-1], np.uint64)
        for batch in batch_slices(len(piece_bytes), _SCAN_BYTES // piece_size + 1):
            piece_idx = np.repeat(
                np.arange(len(window_counts[batch])), window_counts[batch]
            )
            hashes = _sliding_hash(piece_bytes[batch].ravel(), self.width)[
                piece_idx * piece_size + concat_ranges(window_counts[batch])
            ]
            keys[offsets[batch.start] :][: len(piece_idx)] = hashes & ~index_mask | (
                piece_idx + batch.start
            ).astype(np.uint64)
        keys.sort()
        is_match = ((keys[1:] ^ keys[:-1]) <= index_mask) & (keys[1:] != keys[:-1])
        overlaps = np.zeros(len(piece_bytes), bool)
        overlaps[keys[1:][is_match] & index_mask] = overlaps[
            keys[:-1][is_match] & index_mask
        ] = True
        return overlaps


def _estimate_hot_anchors(
    texts_df: DataFrame, job: _SubstringDedupJob, hot_pieces: int
) -> np.ndarray:
    """Return the sorted anchors that would cause bucket skew, estimated from a hash-based sample of documents."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_batches = (
            pieces.anchors
            for batch in batches
            for pieces in job.scan(*flatten_bytes(batch["text"]))
        )
        for anchors in batch_records(anchor_batches):
            yield pa.record_batch(
                list(np.unique(anchors.view(np.int64), return_counts=True)),
                ["anchor", "pieces"],
            )

    fraction = min(_HOT_SAMPLE_PIECES / hot_pieces, 1.0)
    counts_df = texts_df.where(in_hash_sample(col("id"), fraction)).mapInArrow(
        count_anchors, "anchor bigint, pieces bigint"
    )
    hot_df = (
        counts_df.groupBy("anchor")
        .agg(F.sum("pieces").alias("pieces"))
        .where(col("pieces") >= hot_pieces * fraction)
    )
    top_anchors_df = (
        hot_df.orderBy(desc("pieces"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
        .select("anchor")
    )
    return np.sort(np.asarray(top_anchors_df.toArrow()["anchor"]).view(np.uint64))


def _find_shared_anchors(blocks: pa.Table) -> Iterator[np.ndarray]:
    """Yield this bucket's anchors that occur more than once, keyed by source group. Hash collisions only add work."""
    pair_batches = [
        batch["anchor"].astype(np.int64) << 31 | batch["group"]
        for batch in deserialize_records(blocks, _ANCHOR_DTYPE)
    ]
    pairs = np.sort(np.concatenate(pair_batches))
    anchor_counts = np.diff(run_offsets(pairs >> 31))
    pairs = pairs[np.repeat(anchor_counts > 1, anchor_counts)]
    pairs = pairs[run_offsets(pairs)[:-1]]
    yield build_records(
        _SHARED_ANCHOR_DTYPE, bucket=pairs & (2**31 - 1), anchor=pairs >> 31
    )


def _sort_group(group: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the sorted group with its text bytes and offsets. The order is deterministic across stages and retries."""
    group = group.sort_by([("id", "ascending"), ("text", "ascending")])
    return group, *flatten_bytes(group["text"].combine_chunks())


def _find_first_occurrences(pieces: np.ndarray) -> np.ndarray:
    """Return the pieces that have the minimum id among those with identical bytes."""
    codes = np.asarray(_rows_to_binary(pieces["bytes"]).dictionary_encode().indices)
    min_ids = np.full(len(pieces), MAX_ID)
    np.minimum.at(min_ids, codes, pieces["id"])
    return pieces[pieces["id"] == min_ids[codes]]


def _min_id_per_piece(pieces: pa.Table) -> pa.Table:
    return (
        pieces.group_by("bytes", use_threads=False)
        .aggregate([("id", "min")])
        .rename_columns({"id_min": "id"})
    )


def _rows_to_binary(rows: np.ndarray) -> pa.Array:
    return pack_binary(rows, np.arange(len(rows) + 1))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _sliding_hash(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a rolling hash of every `window_size` consecutive bytes by repeatedly doubling the covered length."""
    hashes, covered = data.astype(np.uint64), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        hashes = (
            hashes[:-step] * np.uint64(pow(int(GOLDEN_GAMMA), covered, 2**64))
            + hashes[step:]
        )
        covered += step
    return hashes * GOLDEN_GAMMA


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values

"""Serialization of many small fixed-size records into compressed per-bucket blocks for shuffling."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from policyloom.llm.arrays import lengths_to_offsets, run_offsets

BLOCK_SCHEMA = "bucket int, records int, parcel binary"
_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "records": pa.int32(), "parcel": pa.binary()}
)

# Records are serialized and deserialized in batches of about this size.
BATCH_BYTES = 16 * 2**20


def batch_records(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record arrays into non-empty batches of about `BATCH_BYTES`."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array.view(np.uint8))
        buffered_bytes += array.nbytes
        if buffered_bytes >= BATCH_BYTES:
            yield np.concatenate(buffer).view(array.dtype)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer).view(array.dtype)


def serialize_records(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Serialize structured records to compressed columnar blocks (`BLOCK_SCHEMA`). The first field must be `bucket`."""
    codec = pa.Codec("zstd")
    for records in batch_records(arrays):
        order = np.argsort(records["bucket"], kind="stable")
        buckets, *columns = (
            records[name].take(order, axis=0) for name in records.dtype.names
        )
        offsets = run_offsets(buckets)
        blocks = [
            codec.compress(
                b"".join(column[start:stop].tobytes() for column in columns),
                asbytes=True,
            )
            for start, stop in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch(
            [buckets[offsets[:-1]], np.diff(offsets), blocks], schema=_ARROW_SCHEMA
        )


def serialize_to_table(arrays: Iterable[np.ndarray]) -> pa.Table:
    """Wrap `serialize_records` for callers that must return an Arrow table."""
    return pa.Table.from_batches(serialize_records(arrays), _ARROW_SCHEMA)


def deserialize_records(blocks: pa.Table, dtype: np.dtype) -> Iterator[np.ndarray]:
    """Decompress `blocks` and yield their records in batches."""
    codec = pa.Codec("zstd")
    names = dtype.names[1:]
    counts = np.asarray(blocks["records"])
    offsets = lengths_to_offsets([dtype[name].itemsize for name in names]).tolist()
    # Blocks get smaller as the bucket count grows, so fill each column once per batch rather than once per block.
    for first, last in pairwise(
        run_offsets(lengths_to_offsets(counts)[:-1] * dtype.itemsize // BATCH_BYTES)
    ):
        batch = zip(counts[first:last].tolist(), blocks["parcel"][first:last])
        decompressed = [
            (n, codec.decompress(block.as_buffer(), n * offsets[-1], asbytes=True))
            for n, block in batch
        ]
        records = np.zeros(counts[first:last].sum(), dtype)
        for name, (start, stop) in zip(names, pairwise(offsets)):
            records[name] = np.frombuffer(
                b"".join(data[n * start : n * stop] for n, data in decompressed),
                dtype[name],
            )
        yield records


def build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one array or constant per field."""
    records = np.empty(len(fields["bucket"]), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records

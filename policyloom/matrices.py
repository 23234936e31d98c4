"""Convert between Spark vector columns and NumPy matrices inside tasks."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

# Partial sums that total more bytes than this are combined by a shuffle before they are collected.
_COLLECT_BYTES = 64 * 2**20


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to float64 matrix rows. A vector that is not `dimensions` finite numbers becomes a zero row."""
    has_valid_length = pc.equal(pc.list_value_length(vectors), dimensions).fill_null(
        False
    )
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.asarray(has_valid_length)] = np.asarray(
        pc.list_flatten(vectors.filter(has_valid_length))
    ).reshape(-1, dimensions)
    matrix[~np.isfinite(matrix).all(axis=1)] = 0
    return matrix


def to_vectors(matrix: np.ndarray, dtype: type = np.float32) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, np.ascontiguousarray(matrix, dtype).ravel()
    )


def batch_slices(length: int, size: int) -> list[slice]:
    """Split `length` rows into consecutive slices of at most `size` rows."""
    return [slice(start, start + size) for start in range(0, length, size)]


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows stay zero."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def sum_rows_by(
    labels: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by label and return the distinct labels and the sum of each group."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return unique_labels, (
        np.add.reduceat(matrix[order], starts) if len(unique_labels) else matrix
    )


def with_computed_columns(
    rows: DataFrame,
    types: Mapping[str, DataType],
    compute: Callable[[pa.RecordBatch], Mapping[str, pa.Array]],
) -> DataFrame:
    """Add or replace the columns in `types` by applying `compute` to each Arrow batch."""
    passthrough = [field for field in rows.schema if field.name not in types]
    passthrough_names = [field.name for field in passthrough]
    new_names = list(types)

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            computed = compute(batch)
            columns = [batch[name] for name in passthrough_names] + [
                computed[name] for name in new_names
            ]
            yield pa.record_batch(columns, passthrough_names + new_names)

    return rows.mapInArrow(
        add_columns,
        StructType(passthrough + [StructField(*column) for column in types.items()]),
    )


def aggregate_matrix(
    rows: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Sum `rows` into a matrix of fixed `shape`; `accumulate(batch, total)` adds a batch to a task's total in place.

    Training jobs use this for each pass over the data. Partitions are coalesced so that each task reduces
    many rows, and the amount collected is bounded by `shape` rather than the input size.
    """
    num_partitions = 4 * rows.sparkSession.sparkContext.defaultParallelism

    def merge_partials(batch: pa.RecordBatch, total: np.ndarray) -> None:
        labels, sums = sum_rows_by(
            np.asarray(batch["row"]), to_matrix(batch["sums"], shape[1])
        )
        total[labels] += sums

    def compute_partials(
        df: DataFrame, add_batch: Callable[[pa.RecordBatch, np.ndarray], None]
    ) -> DataFrame:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                add_batch(batch, total)
            nonzero_rows = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch(
                {
                    "row": nonzero_rows,
                    "sums": to_vectors(total[nonzero_rows], np.float64),
                }
            )

        return df.mapInArrow(sum_partition, "row bigint, sums array<double>")

    partials = compute_partials(rows.coalesce(num_partitions), accumulate)
    if num_partitions * shape[0] * shape[1] * 8 > _COLLECT_BYTES:
        partials = compute_partials(partials.repartition("row"), merge_partials)
    result = np.zeros(shape)
    for collected in partials.toArrow().to_batches():
        merge_partials(collected, result)
    return result

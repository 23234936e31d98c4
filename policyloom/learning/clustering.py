"""Grouping vectors by direction with k-means (Lloyd, 1982).

MLlib's k-means depends on how the rows happen to be partitioned. Here the same rows and seed give
the same cells on any cluster, so an index can be rebuilt and audited.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import DoubleType, IntegerType

from policyloom.errors import ModelError, require_positive
from policyloom.matrices import (
    batch_slices,
    squared_norms,
    aggregate_matrix,
    sum_rows_by,
    to_matrix,
    normalize_rows,
    with_computed_columns,
)
from policyloom.scratch import Counted

# The cell of a row whose vector is unusable. No search looks there.
NO_CELL = -1

# Cells count as settled once no more than this share of the rows would move.
CONVERGENCE_TOLERANCE = 0.08

# Centres are broadcast, so their number is limited to what fits in this many bytes.
MAX_CENTROID_BYTES = 256 * 2**20

# Unit vectors and centres are snapped to multiples of 1 / _GRID. Their sums and products are then
# exact in double precision, so neither the order of rows nor the size of a batch can change them.
_QUANTIZATION_SCALE = 2.0**20

_TILE_SIZE = 2**16
_HASH_RANGE = 2**62


def max_centroids(dimensions: int) -> int:
    """How many centres fit in `CENTRE_BYTES`."""
    return MAX_CENTROID_BYTES // (8 * dimensions)


def fit_centroids(
    vectors: Counted,
    column: str,
    dimensions: int,
    count: int,
    seed: int = 0,
    tolerance: float | None = CONVERGENCE_TOLERANCE,
    max_passes: int = 50,
) -> np.ndarray:
    """Up to `count` centres, learnt from all the unit-length vectors in `column`.

    Passes go on until at most the share `tolerance` of the rows lies nearer to another cell's mean
    than to its own cell's; `ModelError` is raised if `max_passes` do not get there. Without a tolerance
    there are just two, which gives rough cells. Without a usable vector there is one centre, at the origin.
    """
    require_positive("count", count)
    if count > max_centroids(dimensions):
        raise ValueError(
            f"At most {max_centroids(dimensions)} centres of {dimensions} dimensions can be broadcast"
        )
    centres = sample_unit_vectors(vectors, column, dimensions, count, seed)
    if not len(centres):
        return np.zeros((1, dimensions))
    if tolerance is None:
        for _ in range(2):
            centres, _ = _update_centroids(vectors.rows.select(column), centres, None)
        return centres
    previous = None
    for _ in range(max_passes):
        means, moved = _update_centroids(vectors.rows.select(column), centres, previous)
        if previous is not None and moved <= tolerance:
            return previous
        previous, centres = centres, means
    raise ModelError(f"The cells were still changing after {max_passes} passes")


def count_per_cell(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """How many usable vectors of the one column of `vectors` lie nearest to each centre."""

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        units = normalize_rows(to_matrix(batch[0], centres.shape[1]))
        total[:, 0] += np.bincount(
            nearest_cells(units[units.any(axis=1)], centres)[:, 0],
            minlength=len(centres),
        )

    return aggregate_matrix(vectors, (len(centres), 1), add)[:, 0].astype(np.int64)


def assign_cells(rows: DataFrame, column: str, centres: np.ndarray) -> DataFrame:
    """Add the `cell` of the centre nearest to each unit-length vector, and the `distance` to it."""
    shared = rows.sparkSession.sparkContext.broadcast(centres)

    def place(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        units = normalize_rows(to_matrix(batch[column], shared.value.shape[1]))
        cells = nearest_cells(units, shared.value)[:, 0]
        unusable = ~units.any(axis=1)
        return {
            "cell": pa.array(np.where(unusable, NO_CELL, cells), pa.int32()),
            "distance": pa.array(
                np.sqrt(squared_norms(units - shared.value[cells])), mask=unusable
            ),
        }

    return with_computed_columns(
        rows, {"cell": IntegerType(), "distance": DoubleType()}, place
    )


def nearest_cells(units: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """Inside a task: for each unit vector, its `count` nearest cells, nearest first."""
    count = min(count, len(centres))
    cells = np.empty((len(units), count), np.int32)
    bias = squared_norms(centres) / 2
    for tile in batch_slices(len(units), max(32, _TILE_SIZE // len(centres))):
        farness = -_quantize(units[tile]) @ centres.T
        farness += bias
        if count == 1:
            cells[tile, 0] = farness.argmin(axis=1)
        else:
            near = np.sort(
                np.argpartition(farness, count - 1, axis=1)[:, :count], axis=1
            )
            order = np.argsort(
                np.take_along_axis(farness, near, axis=1), axis=1, kind="stable"
            )
            cells[tile] = np.take_along_axis(near, order, axis=1)
    return cells


def sample_unit_vectors(
    vectors: Counted, column: str, dimensions: int, count: int, seed: int
) -> np.ndarray:
    """The `count` distinct directions with the smallest seeded hashes.

    Only a sliver of the hash range is shuffled. It widens if copies leave too few vectors in it.
    """
    hashed = vectors.rows.select(
        column, pmod(xxhash64(lit(seed), column), lit(_HASH_RANGE)).alias("lot")
    )
    wanted = 2 * count
    share = 2 * wanted / max(vectors.count, 1)
    while True:
        sliver = hashed.filter(col("lot") < int(min(share, 1) * _HASH_RANGE))
        drawn = sliver.distinct().orderBy("lot").limit(wanted).toArrow()[column]
        units = _quantize(normalize_rows(to_matrix(drawn, dimensions)))
        units = units[units.any(axis=1)]
        distinct = units[np.sort(np.unique(units, axis=0, return_index=True)[1])]
        if len(distinct) >= count or len(drawn) == wanted or share >= 1:
            return distinct[:count]
        share *= 32


def _update_centroids(
    vectors: DataFrame, centres: np.ndarray, previous: np.ndarray | None
) -> tuple[np.ndarray, float]:
    """One pass: each cell's mean, and the share of rows whose cell differs from that under `previous`."""
    cell_count, dimensions = centres.shape
    shared = vectors.sparkSession.sparkContext.broadcast((centres, previous))

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        now, before = shared.value
        units = _quantize(normalize_rows(to_matrix(batch[0], dimensions)))
        units = units[units.any(axis=1)]
        cells = nearest_cells(units, now)[:, 0]
        moved = (
            np.zeros(len(cells))
            if before is None
            else cells != nearest_cells(units, before)[:, 0]
        )
        filled, sums = sum_rows_by(
            cells, np.column_stack([units, np.ones(len(cells)), moved])
        )
        total[filled] += sums

    totals = aggregate_matrix(vectors, (cell_count, dimensions + 2), add)
    shared.unpersist()
    sums = totals[:, :dimensions]
    sizes = totals[:, [dimensions]]
    moves = totals[:, -1]
    means = np.where(sizes > 0, _quantize(sums / np.maximum(sizes, 1)), centres)
    return means, moves.sum() / sizes.sum()


def _quantize(matrix: np.ndarray) -> np.ndarray:
    return np.rint(matrix * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE

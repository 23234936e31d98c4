"""Approximate search with an inverted file (IVF) index (Jégou et al., 2011), probing only the nearest cells."""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegerType

from policyloom.errors import require_positive
from policyloom.functions.vectors import is_valid_vector
from policyloom.learning.clustering import (
    CONVERGENCE_TOLERANCE,
    sample_unit_vectors,
    fit_centroids,
    max_centroids,
    nearest_cells,
    assign_cells,
)
from policyloom.matrices import (
    batch_slices,
    to_matrix,
    to_vectors,
    normalize_rows,
    with_computed_columns,
)
from policyloom.scratch import Counted, checkpoint, checkpoint_and_count
from policyloom.search.exact import exact_search, scan_search
from policyloom.search.grid import grid_search, is_in
from policyloom.search.ranking import Ranking

# Probe at least this many rows per requested result, so that requests for thousands of results are still filled.
_ROWS_PER_RESULT = 4

# Build-time recall calibration: the neighbours per question, and the corpus vectors sampled as questions.
_CALIBRATION_RESULTS = 10
_CALIBRATION_QUESTIONS = 512


@dataclass(frozen=True)
class CellOptions:
    """Options for clustering a corpus into cells and choosing how many cells each question probes.

    `count` defaults to at most the square root of the row count, which balances cell selection against scan
    cost. A large corpus gets somewhat fewer cells, because each extra probe adds a shuffled row. `rough` trains
    approximate centroids at a fraction of the cost. A question probes `breadth` times the square root of the cell
    count, or more if sampled corpus vectors need more to reach the target `recall`, and more still until the
    probed cells contain `least_rows` rows. Use `CellIndex.recall_curve` to tune for a given set of questions.
    """

    count: int | None = None
    seed: int = 0
    rough: bool = True
    breadth: float = 1.5
    least_rows: int = 128
    recall: float = 0.97

    def __post_init__(self) -> None:
        if not 0 <= self.recall <= 1:
            raise ValueError(f"recall must be from 0 to 1, not {self.recall}")

    def learn(self, corpus: Counted, dimensions: int) -> np.ndarray:
        """Fit the cell centroids to the `embedding` column of `corpus`."""
        sqrt_rows = math.sqrt(corpus.count)
        count = self.count or max(
            1,
            min(
                math.ceil(min(sqrt_rows, 40 + 0.6 * sqrt_rows)),
                max_centroids(dimensions),
            ),
        )
        return fit_centroids(
            corpus,
            "embedding",
            dimensions,
            count,
            self.seed,
            None if self.rough else CONVERGENCE_TOLERANCE,
        )

    def probes_for(self, corpus: Counted, centroids: np.ndarray) -> int:
        """Return the number of cells to probe, calibrated against an exact search of `corpus`."""
        min_probes = math.ceil(self.breadth * math.sqrt(len(centroids)))
        if min_probes >= len(centroids) or not self.recall:
            return min_probes
        # Use a different seed from training: the vectors that initialized the centroids would overstate recall.
        samples = normalize_rows(
            sample_unit_vectors(
                corpus,
                "embedding",
                centroids.shape[1],
                _CALIBRATION_QUESTIONS,
                self.seed + 1,
            )
        )
        depths = []
        for sample, cells in zip(
            samples,
            _find_neighbour_cells(corpus.rows.select("embedding"), samples, centroids),
        ):
            depths += np.argsort(
                nearest_cells(sample[None], centroids, len(centroids))[0]
            )[cells].tolist()
        return (
            max(
                min_probes, sorted(depths)[math.ceil(self.recall * len(depths)) - 1] + 1
            )
            if depths
            else min_probes
        )


DEFAULT_CELL_OPTIONS = CellOptions()

# A short question shares few words with any chunk, so with bag-of-words vectors its hits span many cells.
WORD_COUNT_CELL_OPTIONS = CellOptions(breadth=3, least_rows=1_500)


@dataclass(frozen=True)
class CellIndex:
    """An IVF index: `entries` labelled with the `cell` of their nearest centroid, and per-cell row counts in `sizes`.

    If `cells_per_shelf` is set, the entries also have a `shelf` partition column that groups that many cells.
    """

    entries: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    probes: int
    least_rows: int = 0
    cells_per_shelf: int | None = None

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        dimensions: int,
        options: CellOptions = DEFAULT_CELL_OPTIONS,
    ) -> "CellIndex":
        """Build an index in the shared scratch folder, for use within this application."""
        checkpointed = checkpoint_and_count(corpus)
        centroids = options.learn(checkpointed, dimensions)
        entries = checkpoint(
            assign_cells(checkpointed.rows, "embedding", centroids).drop("distance")
        )
        sizes = cell_sizes(entries, len(centroids))
        return cls(
            entries,
            centroids,
            sizes,
            options.probes_for(checkpointed, centroids),
            options.least_rows,
        )

    def search(
        self, questions: DataFrame, ranking: Ranking, probes: int | None = None
    ) -> DataFrame:
        """Return hits from each question's `probes` nearest cells, defaulting to the index's own probe count.

        A question probes more cells if those contain too few rows for its `num_results`. Its hits are independent
        of the other questions, scores are exact, and cells that no question probes are not read.
        """
        if ranking.metric != "cosine" or ranking.scope or ranking.one_per:
            raise ValueError(
                "Cells serve plain cosine search; use exact_search for other rankings"
            )
        questions = questions.filter(
            is_valid_vector("query_vector", ranking.dimensions)
        )
        routed_df = self.route(
            questions,
            *((self.probes, self.least_rows) if probes is None else (probes, 0)),
        )
        return grid_search(routed_df, self.entries, ranking, self.sizes, self.holding)

    def look_up(
        self,
        vector: np.ndarray,
        num_results: int,
        ranking: Ranking,
        max_rows: int | None = None,
    ) -> tuple[DataFrame, int]:
        """Return the `search` hits for one vector using a single scan, and the row count of the partitions read.

        Cells that would push that count above `max_rows` are skipped, unless they are needed to fill `num_results`.
        """
        require_positive("num_results", num_results)
        query = pa.table(
            {
                "question_id": [0],
                "query_vector": to_vectors(vector[None]),
                "num_results": [num_results],
            }
        )
        unit_vector = normalize_rows(
            to_matrix(query["query_vector"], ranking.dimensions)
        )
        required_rows = np.array([max(_ROWS_PER_RESULT * num_results, self.least_rows)])
        cell_to_partition = np.arange(len(self.sizes)) // (self.cells_per_shelf or 1)
        unscanned_rows = np.bincount(cell_to_partition, self.sizes).astype(int)
        cells = []
        scanned_rows = 0
        for cell in (
            _select_probe_cells(
                unit_vector, required_rows, self.centres, self.sizes, self.probes
            )[0]
            if unit_vector.any()
            else []
        ):
            extra_rows = int(unscanned_rows[cell_to_partition[cell]])
            if (
                max_rows is None
                or scanned_rows + extra_rows <= max_rows
                or self.sizes[cells].sum() < num_results
            ):
                cells.append(int(cell))
                scanned_rows, unscanned_rows[cell_to_partition[cell]] = (
                    scanned_rows + extra_rows,
                    0,
                )
        probed_df = self.entries.filter(self.holding(cells)).drop("cell", "shelf")
        return (
            scan_search(
                query,
                self.entries.sparkSession.createDataFrame(query),
                probed_df,
                ranking,
            ),
            scanned_rows,
        )

    def holding(self, cells: Collection[int]) -> Column:
        """Build a filter for the entries in `cells` that allows partition pruning on `shelf`."""
        if not self.cells_per_shelf:
            return is_in("cell", cells)
        return is_in("shelf", {cell // self.cells_per_shelf for cell in cells}) & is_in(
            "cell", cells
        )

    def route(
        self, questions: DataFrame, probes: int, min_rows: int | None = None
    ) -> DataFrame:
        """Add the `cells` that each question should probe, nearest first.

        If `min_rows` is given, add cells until they contain at least that many rows and enough for `num_results`.
        """
        require_positive("probes", probes)
        broadcast_index = questions.sparkSession.sparkContext.broadcast(
            (self.centres, self.sizes)
        )

        def select_cells(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            centroids, sizes = broadcast_index.value
            unit_vectors = normalize_rows(
                to_matrix(batch["query_vector"], centroids.shape[1])
            )
            required_rows = _ROWS_PER_RESULT * np.asarray(
                batch["num_results"], np.int64
            )
            required_rows = (
                np.zeros_like(required_rows)
                if min_rows is None
                else np.maximum(required_rows, min_rows)
            )
            return {
                "cells": pa.array(
                    _select_probe_cells(
                        unit_vectors, required_rows, centroids, sizes, probes
                    ),
                    pa.list_(pa.int32()),
                )
            }

        return with_computed_columns(
            questions, {"cells": ArrayType(IntegerType())}, select_cells
        )

    def recall_curve(
        self, questions: DataFrame, ranking: Ranking, probe_counts: Sequence[int]
    ) -> DataFrame:
        """Compute recall and the fraction of rows scanned for each of `probe_counts` and for a full scan (`all`).

        A true hit is found if and only if its cell is probed, so one exact search yields the whole curve.
        """
        questions = questions.filter(
            is_valid_vector("query_vector", ranking.dimensions)
        )
        sizes_df = self.entries.groupBy("cell").agg(F.count("*").alias("rows"))
        routes_df = self.route(questions, max(probe_counts)).select(
            "question_id", posexplode("cells").alias("depth", "cell")
        )
        exact_df = exact_search(
            questions, self.entries.select(*ranking.keys, "embedding", "cell"), ranking
        )
        hits_df = exact_df.join(routes_df, ["question_id", "cell"], "left").select(
            "depth", lit(1).alias("hits")
        )
        probe_sizes_df = routes_df.join(sizes_df, "cell", "left").select(
            "depth", zeroifnull("rows").alias("rows")
        )

        def sum_to_depth(probes: int, column: str) -> Column:
            return zeroifnull(F.sum(when(col("depth") < probes, col(column))))

        corpus_rows = int(self.sizes.sum())
        num_questions = count_if(expr("depth = 0 AND hits IS NULL"))
        exact_hits = F.count("hits")
        points = [
            (str(probes), sum_to_depth(probes, "hits"), sum_to_depth(probes, "rows"))
            for probes in probe_counts
        ]
        curve = [
            struct(
                lit(label).alias("probes"),
                num_questions.alias("questions"),
                exact_hits.alias("exact_hits"),
                when(exact_hits > 0, hits / exact_hits).alias("recall"),
                when(
                    exact_hits > 0, scanned_rows / (num_questions * corpus_rows)
                ).alias("scanned_share"),
            )
            for label, hits, scanned_rows in [
                *points,
                ("all", exact_hits, num_questions * corpus_rows),
            ]
        ]
        curve_df = hits_df.unionByName(probe_sizes_df, allowMissingColumns=True).agg(
            array(*curve).alias("curve")
        )
        return curve_df.select(inline("curve"))


def cell_sizes(entries: DataFrame, num_cells: int) -> np.ndarray:
    """Count the `entries` in each cell, returning an array of length `num_cells`."""
    counts = entries.filter("cell >= 0").groupBy("cell").count().toArrow()
    sizes = np.zeros(num_cells, np.int64)
    sizes[np.asarray(counts["cell"])] = np.asarray(counts["count"])
    return sizes


def _find_neighbour_cells(
    vectors: DataFrame, samples: np.ndarray, centroids: np.ndarray
) -> list[np.ndarray]:
    """Return the cells of the nearest `vectors` to each unit vector in `samples`.

    Exact matches are excluded because they are always found. Each neighbour's rounded score and cell are packed
    into one integer, so tie-breaking does not depend on row order.
    """
    sc = vectors.sparkSession.sparkContext
    broadcast_vectors = sc.broadcast((samples, centroids))
    shape = (len(samples), _CALIBRATION_RESULTS)

    def merge_top_k(*neighbours: np.ndarray) -> np.ndarray:
        return np.partition(
            np.hstack([np.full(shape, -1), *neighbours]), -shape[1], axis=1
        )[:, -shape[1] :]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (query_vectors, cell_centroids), top_k = broadcast_vectors.value, merge_top_k()
        for tile in (
            batch[0][row_slice]
            for batch in batches
            for row_slice in batch_slices(len(batch), 512)
        ):
            unit_vectors = normalize_rows(to_matrix(tile, cell_centroids.shape[1]))
            scores = np.rint(query_vectors @ unit_vectors.T * 10**6 + 10**6)
            is_candidate = (
                scores >= top_k.min(axis=1, keepdims=True) // len(cell_centroids)
            ) & (scores < 2 * 10**6)
            rows = np.flatnonzero(is_candidate.any(axis=0) & unit_vectors.any(axis=1))
            packed = (
                scores[:, rows].astype(np.int64) * len(cell_centroids)
                + nearest_cells(unit_vectors[rows], cell_centroids)[:, 0]
            )
            top_k = merge_top_k(top_k, np.where(is_candidate[:, rows], packed, -1))
        yield pa.record_batch({"best": to_vectors(top_k.reshape(1, -1), np.int64)})

    task_results = (
        vectors.coalesce(4 * sc.defaultParallelism)
        .mapInArrow(scan_partition, "best array<bigint>")
        .toArrow()
    )
    broadcast_vectors.unpersist()
    top_k = merge_top_k(
        *(
            np.asarray(task_top_k.values).reshape(shape)
            for task_top_k in task_results["best"]
        )
    )
    return [neighbours[neighbours >= 0] % len(centroids) for neighbours in top_k]


def _select_probe_cells(
    unit_vectors: np.ndarray,
    required_rows: np.ndarray,
    centroids: np.ndarray,
    sizes: np.ndarray,
    probes: int,
) -> list:
    """Return each unit vector's `probes` nearest cells, plus any more needed to reach its `required_rows`."""
    nearest = nearest_cells(unit_vectors, centroids, probes)
    routes = list(nearest)
    for i in np.flatnonzero(sizes[nearest].sum(axis=1) < required_rows):
        ranked_cells = nearest_cells(unit_vectors[[i]], centroids, len(centroids))[0]
        routes[i] = ranked_cells[
            : np.searchsorted(sizes[ranked_cells].cumsum(), required_rows[i]) + 1
        ]
    return routes

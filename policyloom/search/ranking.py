"""Scoring and top-k ranking of hits, first within each task and then across tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, when
from pyspark.sql.types import DoubleType, StructField, StructType

from policyloom.errors import require_positive
from policyloom.matrices import batch_slices, squared_norms, to_matrix, normalize_rows
from policyloom.operators.skew import GROUP_LIMIT, top_n_per_key
from policyloom.scratch import checkpoint_and_count

METRICS = ("cosine", "dot", "l2")

# Scores are rounded to multiples of 1 / _SCORE_SCALE before comparison, so floating-point error cannot break a tie.
_SCORE_SCALE = 1e6

# Number of questions and rows scored per tile. The 2 MB score matrix fits in the CPU cache.
_TILE_QUESTIONS = 64
_TILE_ROWS = 4_096


@dataclass(frozen=True)
class Ranking:
    """Defines the hit order: by `metric` rounded to six decimals, then by the corpus columns `keys`, ascending.

    If `scope` is set, a question with a non-null value in that column matches only rows with the same value.
    If `one_per` is set, hits are deduplicated on that corpus column, keeping the best row for each value.
    A vector matches nothing if it does not have `dimensions` finite components or is all zeros.
    """

    dimensions: int
    metric: str = "cosine"
    keys: tuple[str, ...] = ("chunk_key",)
    scope: str | None = None
    one_per: str | None = None

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(
                f"metric must be one of {', '.join(METRICS)}, not {self.metric}"
            )

    @property
    def question_columns(self) -> list[str]:
        return [
            "question_id",
            "query_vector",
            "num_results",
            *([self.scope] if self.scope else []),
        ]


def with_num_results(questions: DataFrame, num_results: int) -> DataFrame:
    """Set the same `num_results` for every question."""
    require_positive("num_results", num_results)
    return questions.withColumn("num_results", lit(num_results))


class TopKAccumulator:
    """Tracks the running top-k rows for each question within a task.

    Pairs are scored in matrix tiles and never materialized as rows. Memory holds one tile and the current top-k.
    """

    def __init__(self, questions: pa.Table, ranking: Ranking):
        vectors = to_matrix(questions["query_vector"], ranking.dimensions)
        num_results = np.asarray(questions["num_results"]).astype(np.int64)
        # Each tile is pruned using its largest `num_results`, so sort to keep similar values in the same tile.
        order = np.argsort(num_results, kind="stable")
        valid_idx = order[(vectors.any(axis=1) & (num_results > 0))[order]]
        self._ranking = ranking
        self._questions = questions.take(valid_idx)
        self._vectors = self._scaled(vectors[valid_idx])
        self._wanted = num_results[valid_idx]
        self._floor = np.full(len(self._vectors), np.finfo(float).min)
        self._asker = np.empty(0, np.intp)
        self._merit = np.empty(0)
        self._rows = []

    def offer(self, rows: pa.Table, vectors: np.ndarray) -> None:
        """Score `rows` and update the top-k. The matrix `vectors` holds one vector per row."""
        is_valid = vectors.any(axis=1)
        if not is_valid.all():
            rows = rows.filter(is_valid)
            vectors = vectors[is_valid]
        if len(self._vectors):
            for row_slice in batch_slices(len(rows), _TILE_ROWS):
                self._offer_block(rows[row_slice], self._scaled(vectors[row_slice]))

    def candidates(self) -> list[pa.RecordBatch]:
        """Return the current top-k rows as record batches matching `build_candidate_schema`."""
        if not self._rows:
            return []
        questions = self._questions.select(["question_id", "num_results"]).take(
            self._asker
        )
        names = [*questions.column_names, "merit", *self._rows[0].column_names]
        return pa.table(
            [*questions.columns, pa.array(self._merit), *self._rows[0].columns], names
        ).to_batches()

    def _scaled(self, vectors: np.ndarray) -> np.ndarray:
        return normalize_rows(vectors) if self._ranking.metric == "cosine" else vectors

    def _offer_block(self, rows: pa.Table, vectors: np.ndarray) -> None:
        block = _Block(rows, self._ranking)
        scopes = self._scope_codes(rows)
        question_indices = [self._asker]
        candidate_scores = [self._merit]
        row_indices = []
        for tile in batch_slices(len(self._vectors), _TILE_QUESTIONS):
            scores = _compute_scores(self._ranking.metric, self._vectors[tile], vectors)
            if scopes:
                question_scopes = scopes[0][tile, None]
                row_scopes = scopes[1]
                scores[(question_scopes >= 0) & (question_scopes != row_scopes)] = (
                    -np.inf
                )
            question_idx, row_idx = np.divmod(
                self._contenders(scores, tile, block), len(rows)
            )
            question_indices.append(question_idx + tile.start)
            candidate_scores.append(_round_scores(scores[question_idx, row_idx]))
            row_indices.append(row_idx)
        candidate_rows = pa.concat_tables(
            [*self._rows, rows.take(np.concatenate(row_indices))]
        )
        self._keep_best(
            np.concatenate(question_indices),
            np.concatenate(candidate_scores),
            candidate_rows,
        )

    def _contenders(
        self, scores: np.ndarray, tile: slice, block: "_Block"
    ) -> np.ndarray:
        """Return the flat tile indices of all pairs that could still be hits, with few false positives.

        Each pruning pass is more expensive than the last, and runs only if too many pairs remain.
        """
        max_results = self._wanted[tile].max()
        max_candidates = 4 * max_results * len(scores)
        is_candidate = scores >= self._floor[tile, None]
        if np.count_nonzero(is_candidate) > max_candidates:
            is_candidate &= block.near_top(scores, max_results, slack=2 / _SCORE_SCALE)
        if np.count_nonzero(is_candidate) > max_candidates:
            is_candidate &= block.near_top(block.untied(scores), max_results, slack=0)
        return np.flatnonzero(is_candidate)

    def _keep_best(
        self, question_idx: np.ndarray, scores: np.ndarray, rows: pa.Table
    ) -> None:
        top_idx, rank = _Block(rows, self._ranking).leaders(
            question_idx, scores, self._wanted
        )
        self._asker, self._merit, self._rows = (
            question_idx[top_idx],
            scores[top_idx],
            [rows.take(top_idx)],
        )
        is_kth = rank == self._wanted[self._asker]
        self._floor[self._asker[is_kth]] = self._merit[is_kth] - 1 / _SCORE_SCALE

    def _scope_codes(self, rows: pa.Table) -> list[np.ndarray] | None:
        """Encode question and row scopes as shared integer codes, with -1 for nulls and scopes no question uses."""
        scope = self._ranking.scope
        if not scope:
            return None
        scope_values = self._questions[scope].unique().drop_null()
        return [
            np.asarray(pc.index_in(table[scope], scope_values).fill_null(-1))
            for table in (self._questions, rows)
        ]


class _Block:
    """The integer-encoded tie-break order and `one_per` groups of a block of corpus rows."""

    def __init__(self, rows: pa.Table, ranking: Ranking):
        self._tie_break = np.empty(len(rows), np.intp)
        key_order = pc.sort_indices(rows, [(key, "ascending") for key in ranking.keys])
        self._tie_break[np.asarray(key_order)] = np.arange(len(rows))
        self._group = None
        if ranking.one_per:
            self._group = np.asarray(
                pc.index_in(rows[ranking.one_per], rows[ranking.one_per].unique())
            )

    def near_top(self, scores: np.ndarray, k: int, slack: float) -> np.ndarray:
        """Return a mask that is False for scores known to be more than `slack` below their question's top `k`.

        The maxima of `k` disjoint groups of rows give a lower bound on the score of every hit. Without
        `one_per` any grouping works, and taking strided maxima is far cheaper than ranking the whole tile.
        """
        threshold = -np.inf
        if self._group is None:
            stride = min(16 * k, scores.shape[1])
            maxima = (
                scores[:, : scores.shape[1] // stride * stride]
                .reshape(len(scores), -1, stride)
                .max(axis=1)
            )
        else:
            order = np.argsort(self._group)
            maxima = np.maximum.reduceat(
                scores[:, order],
                np.unique(self._group[order], return_index=True)[1],
                axis=1,
            )
            threshold = maxima[:, self._group]
        if k < maxima.shape[1]:
            threshold = np.maximum(threshold, np.partition(maxima, -k, axis=1)[:, [-k]])
        return scores >= threshold - slack

    def untied(self, scores: np.ndarray) -> np.ndarray:
        """Round the scores, then subtract less than half a rounding step to break ties in key order."""
        return _round_scores(scores) - self._tie_break / (
            2 * _SCORE_SCALE * len(self._tie_break)
        )

    def leaders(
        self, question_idx: np.ndarray, scores: np.ndarray, k: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of each question's top `k` rows, given each row's question index and score."""
        order = np.lexsort((self._tie_break, -scores, question_idx))
        if self._group is not None:
            dedup_keys = question_idx[order] * len(self._group) + self._group[order]
            order = order[np.sort(np.unique(dedup_keys, return_index=True)[1])]
        rank = np.arange(1, len(order) + 1) - np.searchsorted(
            question_idx[order], question_idx[order]
        )
        is_top_k = rank <= k[question_idx[order]]
        return order[is_top_k], rank[is_top_k]


def build_candidate_schema(questions: DataFrame, payload_df: DataFrame) -> StructType:
    """Build the schema of `TopKAccumulator.candidates` for rows with the columns of `payload_df`."""
    question_fields = [questions.schema["question_id"], questions.schema["num_results"]]
    return StructType(
        [*question_fields, StructField("merit", DoubleType()), *payload_df.schema]
    )


def rank_candidates(
    candidates: DataFrame, ranking: Ranking, max_results: int, num_tasks: int = 0
) -> DataFrame:
    """Merge the per-task top-k candidates into ranked hits. `max_results` is an upper bound on `num_results`.

    Questions above Spark's pre-shuffle window group limit are merged separately so they do not slow down the rest.
    If `num_tasks` exceeds the default parallelism, it overrides the session's shuffle partition count for the merge.
    """
    if max_results <= GROUP_LIMIT:
        return _merge_candidates(candidates, ranking, max_results, num_tasks)
    is_small_k = col("num_results") <= GROUP_LIMIT
    checkpointed = checkpoint_and_count(
        candidates, modest=F.max(when(is_small_k, col("num_results")))
    )
    small_k_df = _merge_candidates(
        checkpointed.rows.filter(is_small_k),
        ranking,
        checkpointed.totals["modest"] or 0,
        num_tasks,
    )
    return small_k_df.union(
        _merge_candidates(
            checkpointed.rows.filter(~is_small_k), ranking, max_results, num_tasks
        )
    )


def _merge_candidates(
    candidates: DataFrame, ranking: Ranking, max_results: int, num_tasks: int
) -> DataFrame:
    if num_tasks > candidates.sparkSession.sparkContext.defaultParallelism:
        candidates = candidates.repartition(num_tasks, "question_id")
    order = [desc("merit"), *[asc_nulls_last(key) for key in ranking.keys]]
    if ranking.one_per:
        candidates = top_n_per_key(
            candidates, ["question_id", ranking.one_per], order, 1
        ).drop("_rank")
    ranked = top_n_per_key(
        candidates, ["question_id"], order, max_results, "hit_rank"
    ).filter("hit_rank <= num_results")
    score = F.abs("merit") if ranking.metric == "l2" else col("merit")
    return ranked.select(
        "question_id", "hit_rank", score.alias("score"), *candidates.columns[3:]
    )


def _compute_scores(
    metric: str, query_vectors: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Compute the pairwise score matrix, where higher is better. For cosine, both inputs must be normalized."""
    dot_products = query_vectors @ vectors.T
    if metric != "l2":
        return dot_products
    squared_norm_sums = np.add.outer(
        squared_norms(query_vectors), squared_norms(vectors)
    )
    squared_distances = squared_norm_sums - 2 * dot_products
    # The subtraction suffers catastrophic cancellation for nearly equal vectors, so recompute those directly.
    is_near = squared_distances < 1e-4 * squared_norm_sums
    for i in np.flatnonzero(is_near.any(axis=1)):
        squared_distances[i, is_near[i]] = squared_norms(
            vectors[is_near[i]] - query_vectors[i]
        )
    return -np.sqrt(squared_distances)


def _round_scores(scores: np.ndarray) -> np.ndarray:
    """Round to six decimals, half away from zero as in SQL, with a small tolerance for floating-point error."""
    return (
        np.copysign(np.floor(np.abs(scores) * _SCORE_SCALE + (0.5 + 1e-9)), scores)
        / _SCORE_SCALE
        + 0.0
    )

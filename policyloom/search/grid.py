"""Shuffle-based search: cogroup questions with the corpus rows of their cells, in tasks of bounded size."""

from collections.abc import Callable, Collection, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from policyloom.matrices import to_matrix
from policyloom.operators.skew import GROUP_LIMIT, top_n_per_key
from policyloom.scratch import checkpoint, checkpoint_and_count
from policyloom.search.ranking import (
    Ranking,
    TopKAccumulator,
    build_candidate_schema,
    rank_candidates,
)

# Target number of corpus rows, and of questions, in each cogroup.
GROUP_ROWS = 20_000

# Maximum number of probed cells to list in an IN filter, which lets the scan of a stored index skip the rest.
_LISTED_CELLS = 20_000

_LEAST_TASK_ROWS = 4_000
_MOST_TASK_ROWS = 1_000_000

# Target candidates per ranking task. Their count scales with questions times probes, so it can exceed the input size.
RANKED_ROWS = 250_000

_GROUP = ("cell", "lane", "shard")

# Maps each cell to (question count, entry count).
CellLoads = dict[int, tuple[int, int]]


def is_in(column: str, values: Collection[int]) -> Column:
    """Build an IN predicate on `column` with a single JVM call, regardless of the number of `values`."""
    return (
        expr(f"{column} IN ({', '.join(map(str, sorted(values)))})")
        if values
        else lit(False)
    )


def grid_search(
    questions: DataFrame,
    entries: DataFrame,
    ranking: Ranking,
    sizes: Sequence[int],
    cell_filter: Callable[[Collection[int]], Column] | None = None,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Return each question's exact top-k hits among the `entries` whose `cell` is in the question's `cells`.

    `sizes` holds the entry count of each cell, and `cell_filter` builds a predicate selecting the given cells.
    To handle skew, a large cell's entries are salted into shards and a hot cell's questions into lanes. Every
    lane is paired with every shard of its cell, so no row is missed and every group fits in a task.
    """
    aggregates = {
        "most": F.max("num_results"),
        "mean": avg(greatest("num_results", lit(0))),
    }
    checkpointed = checkpoint_and_count(
        questions.select(*ranking.question_columns, "cells"), **aggregates
    )
    max_results = checkpointed.totals["most"] or 0
    probes = checkpointed.rows.withColumn("cell", explode("cells")).drop("cells")

    loads = {
        cell: (count, int(sizes[cell]))
        for cell, count in _count_by_cell(probes).items()
        if sizes[cell]
    }
    if cell_filter and len(loads) <= _LISTED_CELLS:
        entries = entries.where(cell_filter(loads))
    entries = entries.drop("shelf")
    if max_results <= GROUP_LIMIT and (
        skewed_cells := _find_skewed_cells(loads, group_rows)
    ):
        is_skewed = is_in("cell", skewed_cells)
        pruned_df = checkpoint(
            _limit_duplicate_vectors(entries.where(is_skewed), ranking, max_results)
        )
        entries = entries.where(~is_skewed).unionByName(pruned_df)
        loads |= {
            cell: (loads[cell][0], num_entries)
            for cell, num_entries in _count_by_cell(pruned_df).items()
        }

    payload_df = entries.drop("embedding", "cell")
    payload_columns = payload_df.columns
    schema = build_candidate_schema(questions, payload_df)
    empty_table = to_arrow_schema(schema).empty_table()

    def search_group(group_questions: pa.Table, group_entries: pa.Table) -> pa.Table:
        if not len(group_questions) or not len(group_entries):
            return empty_table
        top_k = TopKAccumulator(group_questions, ranking)
        top_k.offer(
            group_entries.select(payload_columns),
            to_matrix(group_entries["embedding"], ranking.dimensions),
        )
        batches = top_k.candidates()
        return pa.Table.from_batches(batches) if batches else empty_table

    left, right = _split_into_groups(probes, entries, ranking, loads, group_rows)
    candidates = (
        left.groupBy(*_GROUP)
        .cogroup(right.groupBy(*_GROUP))
        .applyInArrow(search_group, schema)
    )
    mean_results = checkpointed.totals["mean"]
    estimated_rows = sum(
        num_questions * min(size, mean_results * ceil(size / group_rows))
        for num_questions, size in loads.values()
    )
    return rank_candidates(
        candidates, ranking, max_results, ceil(estimated_rows / RANKED_ROWS)
    )


def _count_by_cell(rows: DataFrame) -> dict[int, int]:
    """Count rows per cell. The result is safe to collect because it is bounded by the number of centroids."""
    return dict(rows.groupBy("cell").count().collect())


def _find_skewed_cells(loads: CellLoads, group_rows: int) -> list[int]:
    """Return cells far larger than average. The usual cause is duplicate vectors, which clustering cannot split."""
    mean_size = sum(size for _, size in loads.values()) / max(len(loads), 1)
    return [
        cell
        for cell, (_, size) in loads.items()
        if size > max(4 * mean_size, group_rows / 10)
    ]


def _limit_duplicate_vectors(
    entries: DataFrame, ranking: Ranking, max_results: int
) -> DataFrame:
    """Keep the first `max_results` rows per vector, by key. Duplicates always tie, so the rest can never be hits."""
    # Sorting by a 128-bit hash is many times faster than sorting by arrays that are mostly equal.
    hashed_df = entries.withColumns(
        {f"_hash_{seed}": xxhash64(lit(seed), "embedding") for seed in (1, 2)}
    )
    group_keys = [
        "_hash_1",
        "_hash_2",
        "cell",
        *filter(None, [ranking.scope, ranking.one_per]),
    ]
    order = [asc_nulls_last(key) for key in ranking.keys]
    return top_n_per_key(hashed_df, group_keys, order, max_results).select(
        *entries.columns
    )


def _split_into_groups(
    probes: DataFrame,
    entries: DataFrame,
    ranking: Ranking,
    loads: CellLoads,
    group_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Add the `lane` and `shard` salt columns to both sides and co-partition them."""
    spark = probes.sparkSession
    lanes = [ceil(num_questions / group_rows) for num_questions, _ in loads.values()]
    shards = [ceil(num_entries / group_rows) for _, num_entries in loads.values()]
    splits = pa.table(
        [pa.array(column, pa.int32()) for column in (loads, lanes, shards)],
        ["cell", "lanes", "shards"],
    )
    grid = broadcast(spark.createDataFrame(splits))

    def hash_salt(count_column: str, *keys: str) -> Column:
        return pmod(F.hash(*keys), col(count_column))

    def explode_salts(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    left = probes.join(grid, "cell").withColumns(
        {"lane": hash_salt("lanes", "question_id"), "shard": explode_salts("shards")}
    )
    right = entries.join(grid, "cell").withColumns(
        {"lane": explode_salts("lanes"), "shard": hash_salt("shards", *ranking.keys)}
    )

    # Repartition explicitly: Spark sizes tasks by bytes, and would coalesce small but expensive groups into one.
    shuffle_rows = sum(
        num_questions * num_shards + size * num_lanes
        for (num_questions, size), num_lanes, num_shards in zip(
            loads.values(), lanes, shards
        )
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        min(ceil(shuffle_rows / _LEAST_TASK_ROWS), 4 * num_cores),
        ceil(shuffle_rows / _MOST_TASK_ROWS),
        1,
    )
    return tuple(
        df.drop("lanes", "shards").repartition(num_tasks, *_GROUP)
        for df in (left, right)
    )

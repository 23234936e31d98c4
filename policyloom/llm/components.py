"""Connected components over an edge table, and over similar nodes within groups."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from policyloom.llm.arrays import run_offsets
from policyloom.operators.skew import lookup_join
from policyloom.scratch import checkpoint, checkpoint_and_count

# The graph is contracted with joins until it has at most this many edges (16 MB), then solved in a single task.
TASK_LINKS = 1_000_000

# Fraction of a block's capacity used for seed nodes, which are replicated to every block of their group.
_SEED_SHARE = 1 / 16

# Maps the payloads of n nodes to an n-by-n adjacency matrix.
SimilarityFn = Callable[[list[bytes]], np.ndarray]

# Computes a `remoteness` distance per node. A pair can be pruned if its two distances sum to more than 1.
DistanceFn = Callable[[DataFrame], DataFrame]

# Node bit flags: far (`remoteness` above 0.5) and inner (in the largest component of its group).
# Two nodes that share either flag do not need to be compared.
_FAR, _INNER = 1, 2


def connected_components(
    edges_df: DataFrame, max_task_edges: int = TASK_LINKS, _iteration: int = 0
) -> DataFrame:
    """Return `node` and `label` for every endpoint of the edges (`a`, `b`), with one label per connected component.

    Each iteration merges every node into whichever of its neighbours, or itself, has the lowest freshly seeded hash.
    This shrinks any graph, including long chains, by a constant factor (Bögeholz et al., 2020).
    """
    canonical_df = (
        edges_df.filter("a <> b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    edges = checkpoint_and_count(canonical_df)
    if edges.count <= max_task_edges:
        return checkpoint(
            edges.rows.coalesce(1).mapInArrow(
                _compute_local_components, "node bigint, label bigint"
            )
        )

    endpoints = array("a", "b")
    neighbours_df = edges.rows.withColumn("node", explode(endpoints)).withColumn(
        "label", explode(endpoints)
    )
    min_hash_label = min_by("label", xxhash64("label", lit(_iteration))).alias("label")
    labels_df = checkpoint(neighbours_df.groupBy("node").agg(min_hash_label))
    contracted_df = relabel(
        checkpoint(relabel(edges.rows, "a", labels_df, "b")), "b", labels_df, "a"
    )
    return checkpoint(
        relabel(
            labels_df,
            "label",
            connected_components(contracted_df, max_task_edges, _iteration + 1),
            "node",
        )
    )


def relabel(
    rows: DataFrame, node_col: str, labels: DataFrame, salt_col: str
) -> DataFrame:
    """Replace each node in `node_col` with its label, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(col("node").alias(node_col), col("label").alias("_label"))
    joined_df = lookup_join(rows, lookup_df, node_col, "left", [salt_col])
    return joined_df.withColumn(node_col, coalesce("_label", node_col)).select(
        *rows.columns
    )


def find_similar_components(
    members: DataFrame,
    payloads: DataFrame,
    similar: SimilarityFn,
    distance_fn: DistanceFn,
) -> DataFrame:
    """Return the connected components (`node`, `label`) formed by all `similar` pairs that share a group.

    `members` has `group`, `node` and `weight`, the fraction of a task's block that the node's `payload` occupies.
    All pairs are covered without being materialised: each task compares one or two blocks and emits a spanning forest.

    Large groups are hash-partitioned into blocks that share a few seed nodes, so a group of near-duplicates is
    connected in one pass at linear cost. If a group still has several components, a second pass compares pairs of
    blocks. It skips pairs that cannot add an edge: those within the largest component or pruned by `distance_fn`.
    """
    group_aggs = F.count("*").alias("members"), F.sum("weight").alias("load")
    group_stats_df = members.groupBy("group").agg(*group_aggs).filter("members > 1")
    groups = checkpoint_and_count(group_stats_df, split=count_if(col("load") > 1))
    grouped_df = checkpoint(
        lookup_join(
            members, groups.rows, "group", "inner", ["node"], counted_in="members"
        )
    )

    num_blocks = ceil("load")
    is_seed = _hash_bucket(ceil(col("load") / _SEED_SHARE), "seed") == 0
    block_ids = when(is_seed, sequence(lit(0), num_blocks - 1)).otherwise(
        array(_hash_bucket(num_blocks, "block"))
    )
    labels_df = connected_components(
        _forests(grouped_df.withColumn("tiles", block_ids), payloads, similar)
    )
    if not groups.totals["split"]:
        return labels_df

    split_df = checkpoint(
        relabel(
            grouped_df.filter("load > 1").withColumn("label", col("node")),
            "label",
            labels_df,
            "group",
        )
    )
    if (
        split_df.groupBy("group")
        .agg((F.min("label") < F.max("label")).alias("apart"))
        .filter("apart")
        .isEmpty()
    ):
        return labels_df
    reachable_df = distance_fn(split_df.select("node").distinct()).filter(
        "remoteness <= 1"
    )
    candidates_df = checkpoint(
        split_df.join(reachable_df, "node").withColumn(
            "is_far", col("remoteness") > 0.5
        )
    )
    near_load, far_load = (
        F.sum(col("weight") * (col("is_far") == is_far).cast("int"))
        for is_far in (False, True)
    )
    components_df = candidates_df.groupBy("group", "members", "label").agg(
        near_load.alias("near"), far_load.alias("far")
    )
    largest = F.max(struct(col("near") + col("far"), "label", "near", "far")).alias(
        "core"
    )
    loads_df = components_df.groupBy("group", "members").agg(
        largest, F.sum("near").alias("near"), F.sum("far").alias("far")
    )
    remaining_df = lookup_join(
        candidates_df.drop("members"),
        checkpoint(loads_df),
        "group",
        "inner",
        ["node"],
        counted_in="members",
    )
    extra_edges_df = _forests(
        remaining_df.withColumn("tiles", _remaining_tiles()), payloads, similar
    )
    return connected_components(extra_edges_df.union(labels_df))


def _hash_bucket(num_buckets: Column, salt: str) -> Column:
    return pmod(xxhash64("group", "node", lit(salt)), num_buckets)


def _remaining_tiles() -> Column:
    """Return a node's second-pass tiles (block pairs). The low two bits of a block ID hold its nodes' flags."""
    load_exprs = {
        0: "near - core.near",
        _FAR: "far - core.far",
        _INNER: "core.near",
        _INNER | _FAR: "core.far",
    }
    block_counts = {
        flags: ceil(expr(load_expr) - 1e-6) for flags, load_expr in load_exprs.items()
    }
    is_inner = col("label") == col("core.label")
    node_flags = _FAR * col("is_far").cast("int") + _INNER * is_inner.cast("int")
    block_id = (
        4 * _hash_bucket(array(*block_counts.values())[node_flags], "rest") + node_flags
    )
    other_block_ids = [
        when(
            (node_flags.bitwiseAND(flags) == 0) & (count > 0),
            sequence(lit(flags), 4 * count - 1, lit(4)),
        )
        for flags, count in block_counts.items()
    ]
    return transform(
        flatten(array_compact(array(*other_block_ids))),
        lambda other_id: shiftleft(least(block_id, other_id), 32)
        + greatest(block_id, other_id),
    )


def _forests(
    members: DataFrame, payloads: DataFrame, similar: SimilarityFn
) -> DataFrame:
    """Return a spanning forest (`a`, `b`) over the similar nodes of each tile, with fewer edges than nodes."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _align_batches_to_tiles(batches):
            nodes = np.asarray(batch["node"])
            node_payloads = batch["payload"].to_pylist()
            roots = nodes.copy()
            for start, stop in zip(offsets, offsets[1:]):
                pairs = np.nonzero(similar(node_payloads[start:stop]))
                roots[start:stop] = nodes[
                    start + _min_reachable_nodes(*pairs, stop - start)
                ]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    joined_df = members.select("group", "node", "tiles").join(payloads, "node")
    tiled_df = joined_df.select(
        "group", explode("tiles").alias("tile"), "node", "payload"
    )
    return (
        tiled_df.repartition("group", "tile")
        .sortWithinPartitions("group", "tile")
        .mapInArrow(build_edges, "a long, b long")
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries and yield each batch with its tile offsets."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(np.asarray(rows["group"]), np.asarray(rows["tile"]))[:-1]
        yield rows[: offsets[-1]], offsets
        pending = rows[offsets[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if endpoints:
        nodes, indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "label": nodes[
                    _min_reachable_nodes(*indices.reshape(2, -1), len(nodes))
                ],
            }
        )


def _min_reachable_nodes(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node in `0 .. num_nodes - 1` via the edges (`a[i]`, `b[i]`)."""
    roots = np.arange(num_nodes)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        a, b = roots[a], roots[b]
    return roots

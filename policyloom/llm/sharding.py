"""Partition an ordered corpus into shards, minimizing the maximum shard size, using only built-in Spark functions."""

from bisect import bisect_left, bisect_right
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    sha2,
    struct,
    unhex,
)

from policyloom.llm.documents import MAX_ID
from policyloom.llm.ordered import literal_array, search_sorted, with_row_number
from policyloom.operators.skew import lookup_join
from policyloom.scratch import checkpoint

# Each aggregation pass collects at most about 2**17 partial sums and splits a range into at most 2**10 subranges.
_LOOK_BITS = 17
_SPLIT_BITS = 10
# Ranges within this many average-sized groups of a cut point are also split, since cut points move between passes.
_MARGIN_GROUPS = 32


class GroupRange(NamedTuple):
    """A range of consecutive groups from position `first` to `last`. It is atomic if the two are equal."""

    first: int
    last: int
    size: int
    groups: int

    @property
    def atomic(self) -> bool:
        return self.first == self.last


def assign_shards(
    rows: DataFrame, num_shards: int, size: Column, order: Column, group: Column
) -> DataFrame:
    """Add or replace the columns `shard` (0 to `num_shards - 1`) and `slot` (zero-based index within the shard).

    Rows with the same `group` are co-located and positioned at their minimum integer `order`. Shards are
    contiguous in that order, and the maximum shard size is minimal among all such partitionings. A group
    that exceeds the capacity of the other shards gets its own shard, so the rest stay balanced. No shard
    is empty as long as there are enough groups.

    A null `group` is treated as a regular group, a null `order` sorts last, and a null or non-positive `size`
    counts as 1. Groups that tie on order share a shard. Duplicate rows each get their own slot. All input
    columns are shuffled, so select only the ones that the shards need.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    keyed_df = checkpoint(
        rows.select(
            struct("*").alias("row"),
            coalesce(unhex(sha2(group.cast("string"), 256)), lit(b"")).alias("group"),
            greatest(size.cast("long"), lit(1)).alias("size"),
            coalesce(order.cast("long"), lit(MAX_ID)).alias("order"),
        )
    )
    agg_exprs = (
        F.min("order").alias("position"),
        F.sum("size").alias("size"),
        count("*").alias("rows"),
    )
    groups_df = checkpoint(keyed_df.groupBy("group").agg(*agg_exprs))
    joined_df = lookup_join(
        keyed_df, groups_df.drop("size"), "group", "inner", ["order"], counted_in="rows"
    )
    sharded_df = joined_df.withColumn(
        "shard",
        search_sorted(col("position"), _find_shard_starts(groups_df, num_shards)),
    )
    numbered_df = with_row_number(
        sharded_df, "shard", ["position", "group", "order"], "slot"
    )
    input_cols = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select(*input_cols, "shard", "slot")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write `assign_shards` output to `folder/shard=N`. Multiple tasks write each shard, one slot range per task."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _find_shard_starts(groups_df: DataFrame, num_shards: int) -> list[int]:
    """Return the start position of every shard after the first.

    To avoid collecting every group's size, the search runs over range totals and assumes that a range can
    be cut anywhere, which gives a lower bound on the capacity. Ranges that contain a cut point are then split
    in one aggregation, and the search repeats until every cut point falls on a group boundary. At that point
    the lower bound is attained, so the result is optimal.
    """
    ranges = _split(groups_df, [GroupRange(-MAX_ID - 1, MAX_ID, 0, 0)])
    while ranges:
        offsets = [0, *accumulate(group_range.size for group_range in ranges)]
        capacity, greedy_cuts = _find_min_capacity(ranges, offsets, num_shards)
        cuts = _balance_cuts(greedy_cuts, capacity, ranges, offsets)
        ranges_to_split = _splittable_ranges_near_cuts(
            {*greedy_cuts, *cuts} - set(offsets), ranges, offsets
        )
        if len(ranges) < num_shards:
            ranges_to_split = {
                group_range for group_range in ranges if not group_range.atomic
            }
        if not ranges_to_split:
            starts = sorted(
                {bisect_left(offsets, cut) for cut in cuts if 0 < cut < offsets[-1]}
            )
            return [
                ranges[start].first
                for start in _split_largest_shards(starts, offsets, num_shards)
            ]
        ranges = sorted(
            [
                *(set(ranges) - ranges_to_split),
                *_split(groups_df, sorted(ranges_to_split)),
            ]
        )
    return []


def _find_min_capacity(
    ranges: list[GroupRange], offsets: list[int], num_shards: int
) -> tuple[int, list[int]]:
    """Return the minimum capacity at which greedy packing fits all ranges, and the resulting shard end offsets."""
    total_size = offsets[-1]

    def pack_greedily(capacity: int) -> list[int]:
        ends = [0]
        while ends[-1] < total_size and len(ends) <= num_shards:
            end = min(ends[-1] + capacity, total_size)
            range_idx = bisect_right(offsets, end) - 1
            if end < total_size and ranges[range_idx].atomic:
                end = (
                    offsets[range_idx]
                    if offsets[range_idx] > ends[-1]
                    else offsets[range_idx + 1]
                )
            ends.append(end)
        return ends[1:]

    min_capacity = bisect_left(
        range(total_size),
        True,
        lo=1,
        key=lambda cap: pack_greedily(cap)[-1] == total_size,
    )
    return min_capacity, pack_greedily(min_capacity)


def _balance_cuts(
    greedy_cuts: list[int], capacity: int, ranges: list[GroupRange], offsets: list[int]
) -> list[int]:
    """Shift cut points toward even spacing within the capacity, since greedy packing underfills the last shard."""
    ends = [0, *greedy_cuts]
    oversized = [
        (end, end - start) for start, end in pairwise(ends) if end - start > capacity
    ]
    for shard in range(len(ends) - 1, 1, -1):
        end = ends[shard]
        excluded_sizes = [size for shard_end, size in oversized if shard_end <= end]
        target = max(
            end - (end - sum(excluded_sizes)) // max(shard - len(excluded_sizes), 1),
            end - capacity,
        )
        range_idx = min(bisect_right(offsets, target), len(ranges)) - 1
        candidates = (
            offsets[range_idx : range_idx + 2] if ranges[range_idx].atomic else [target]
        )
        nearest = min(
            (cut for cut in candidates if cut >= end - capacity),
            key=lambda cut: abs(cut - target),
        )
        ends[shard - 1] = min(ends[shard - 1], nearest)
    return ends[1:]


def _splittable_ranges_near_cuts(
    cuts: set[int], ranges: list[GroupRange], offsets: list[int]
) -> set[GroupRange]:
    """Return the non-atomic ranges within the margin of any cut point."""
    margin = (
        _MARGIN_GROUPS
        * offsets[-1]
        // sum(group_range.groups for group_range in ranges)
    )
    spans = (
        slice(
            bisect_right(offsets, max(cut - margin, 0)) - 1,
            bisect_right(offsets, cut + margin),
        )
        for cut in cuts
    )
    return {
        group_range
        for span in spans
        for group_range in ranges[span]
        if not group_range.atomic
    }


def _split(groups_df: DataFrame, ranges: list[GroupRange]) -> list[GroupRange]:
    """Split `ranges`, which must be sorted ascending, into subranges and aggregate the groups in each."""
    split_bits = min(max(_LOOK_BITS - len(ranges).bit_length(), 2), _SPLIT_BITS)
    range_ends = literal_array([group_range.last for group_range in ranges])
    shifts = literal_array(
        [
            max((last - first).bit_length() - split_bits, 0)
            for first, last, _, _ in ranges
        ],
        "int",
    )
    position = col("position")
    range_idx = col("stretch")
    indexed_df = groups_df.withColumn(
        "stretch", search_sorted(position, [r.first for r in ranges]) - 1
    )
    subranges = indexed_df.filter(position <= get(range_ends, range_idx)).groupBy(
        range_idx, call_function("shiftright", position, get(shifts, range_idx))
    )
    totals_df = subranges.agg(
        F.min(position), F.max(position), F.sum("size"), count("*")
    )
    return sorted(GroupRange(*row[2:]) for row in totals_df.collect())


def _split_largest_shards(
    starts: list[int], offsets: list[int], num_shards: int
) -> list[int]:
    """Split the largest shards in half until no shard is empty or none can be split. `starts` are range indices."""
    while len(starts) < min(num_shards, len(offsets) - 1) - 1:
        splittable = [
            (low, high)
            for low, high in pairwise([0, *starts, len(offsets) - 1])
            if high - low > 1
        ]
        low, high = max(
            splittable, key=lambda bounds: offsets[bounds[1]] - offsets[bounds[0]]
        )
        starts = sorted(
            [
                *starts,
                bisect_left(
                    offsets, (offsets[low] + offsets[high]) // 2, low + 1, high - 1
                ),
            ]
        )
    return starts

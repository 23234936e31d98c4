import random
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from policyloom.llm import sharding
from policyloom.llm.sharding import GroupRange, assign_shards, write_shards
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import documents

DOCUMENT_SCHEMA = "doc_id bigint, text string, bytes bigint, slot string"


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def minimize_max_size(num_groups: int, num_parts: int) -> int:
        if num_parts == 1 or not num_groups:
            return prefix_sums[num_groups]
        return min(
            max(
                minimize_max_size(split, num_parts - 1),
                prefix_sums[num_groups] - prefix_sums[split],
            )
            for split in range(num_groups)
        )

    return minimize_max_size(len(sizes), num_shards)


def shard(spark, rows: list[tuple], num_shards: int):
    return assign_shards(
        documents(spark, rows, DOCUMENT_SCHEMA),
        num_shards,
        col("bytes"),
        col("doc_id"),
        col("text"),
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 9) | st.integers(1, 300), min_size=1, max_size=40),
    st.integers(1, 9),
)
def test_boundary_search_minimizes_max_shard_size(sizes, num_shards):
    def bisect_ranges(_, group_ranges: list[GroupRange]) -> list[GroupRange]:
        spans = [
            range(max(group_range.first, 0), min(group_range.last + 1, len(sizes)))
            for group_range in group_ranges
        ]
        halves = [
            half
            for span in spans
            for half in (span[: len(span) // 2], span[len(span) // 2 :])
            if half
        ]
        return [
            GroupRange(half[0], half[-1], sum(sizes[n] for n in half), len(half))
            for half in halves
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sharding, "_split", bisect_ranges)
        patch.setattr(sharding, "_MARGIN_GROUPS", 0)
        starts = sharding._find_shard_starts(None, num_shards)
    shard_sizes = [
        sum(sizes[start:stop]) for start, stop in zip([0, *starts], [*starts, None])
    ]
    assert (len(shard_sizes), max(shard_sizes)) == (
        min(num_shards, len(sizes)),
        optimal_max_shard_size(sizes, num_shards),
    ) and min(shard_sizes) > 0


def test_shards_are_contiguous_optimal_and_numbered_without_gaps(spark, tmp_path):
    rng = random.Random(0)
    ids = sorted(rng.sample(range(10**6), 150) + [-(2**63), 2**62])
    rows = [
        (doc_id, f"text {rng.randrange(120)}", rng.randint(1, 99)) for doc_id in ids
    ]
    sharded_df = shard(spark, rows, 7)
    assignments = collect_sorted_tuples(sharded_df, "shard", "slot", "text", "bytes")

    group_sizes = Counter()
    for _, content, size in rows:
        group_sizes[content] += size
    shard_sizes = [
        sum(size for shard_id, _, _, size in assignments if shard_id == target_id)
        for target_id in range(7)
    ]
    assert max(shard_sizes) == optimal_max_shard_size(
        list(group_sizes.values()), 7
    ) and max(shard_sizes) - min(shard_sizes) < max(group_sizes.values())
    assert list(
        dict.fromkeys(content for _, _, content, _ in sorted(assignments))
    ) == list(group_sizes)
    assert len({(shard_id, content) for shard_id, _, content, _ in assignments}) == len(
        group_sizes
    )
    row_counts = Counter(shard_id for shard_id, *_ in assignments)
    assert sorted(row[:2] for row in assignments) == [
        (n, slot) for n in range(7) for slot in range(row_counts[n])
    ]

    write_shards(sharded_df.select("doc_id", "shard", "slot"), str(tmp_path / "shards"))
    assert (
        spark.read.parquet(str(tmp_path / "shards" / "shard=3")).count()
        == row_counts[3]
    )


def test_hot_key_gets_own_shard_and_other_shards_stay_balanced(spark):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n}", 10) for n in range(300)]
    assert collect_sorted_tuples(shard(spark, rows, 6).groupBy("shard").count()) == [
        (0, 100),
        *((n, 40) for n in range(1, 6)),
    ]


def test_assigns_shards_to_all_edge_case_rows(spark):
    rows = [
        (1, None, 5),
        (4, None, None),
        (2, "", 0),
        (3, "x" * 2_000_000, 9),
        *[(3, "tie", 1)] * 2,
        (None, "z", 2),
    ]
    assert collect_sorted_tuples(
        shard(spark, rows, 24), "doc_id", "shard", "slot", "`dotted.name`"
    ) == [
        (1, 0, 0, "extra"),
        (2, 1, 0, "extra"),
        (3, 2, 0, "extra"),
        (3, 2, 1, "extra"),
        (3, 2, 2, "extra"),
        (4, 0, 1, "extra"),
        (None, 3, 0, "extra"),
    ]
    assert shard(spark, [], 3).isEmpty()

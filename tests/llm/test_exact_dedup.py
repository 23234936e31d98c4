import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from policyloom.llm.exact_dedup import (
    Directory,
    build_index,
    drop_exact_duplicates,
    find_duplicates,
)
from policyloom.operators import skew
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import documents, in_order, text

LONG_TEXT = "long " * 500_000
ROWS = [
    *((n, text(n % 40 if n % 3 else 0, 9)) for n in range(150)),
    *[
        (200, None),
        (201, ""),
        (202, " "),
        (203, "é"),
        (204, "e\u0301"),
        (205, "A"),
        (206, "a"),
    ],
    *[
        (None, "A"),
        (None, "nameless"),
        (207, "twice"),
        (207, "twice"),
        (207, "same id"),
    ],
    *[(208, LONG_TEXT + "x"), (209, LONG_TEXT + "y"), (210, LONG_TEXT + "x")],
]
COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(rows: list[tuple], select_keep_id=max) -> list[tuple]:
    expected = []
    for doc_id, content in rows:
        ids = [other_id for other_id, other in rows if (other or "") == (content or "")]
        keep_id = select_keep_id(set(ids) - {None}, default=None)
        expected.append(
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256((content or "").encode()).hexdigest(),
            )
        )
    return in_order(expected)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 9), min_size=32, max_size=32), st.integers(1, 100))
def test_directory_doubles_only_to_split_overflowing_buckets(loads, capacity):
    directory = Directory.grow(np.array(loads), capacity)

    def get_bucket_load(prefix: int, depth: int) -> int:
        return sum(
            size for key, size in enumerate(loads) if key >> (5 - depth) == prefix
        )

    assert directory.depth == max(depth for _, depth in directory.buckets)
    assert len(directory.slots) == 2**directory.depth
    for slot, bucket in enumerate(directory.slots):
        prefix, depth = directory.buckets[bucket]
        assert slot >> (directory.depth - depth) == prefix
        assert get_bucket_load(prefix, depth) <= capacity or depth == 5
        assert depth == 0 or get_bucket_load(prefix // 2, depth - 1) > capacity


def test_find_duplicates_matches_brute_force(spark):
    assert collect_sorted_tuples(
        find_duplicates(documents(spark, ROWS)), *COLUMNS
    ) == brute_force_dedup(ROWS)


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path):
    docs = documents(spark, ROWS)
    index = build_index(docs, str(tmp_path), keep="min", bucket_bytes=300, key_bits=3)
    assert collect_sorted_tuples(
        find_duplicates(docs, index), *COLUMNS
    ) == brute_force_dedup(ROWS, min)
    bucket_entries = index.entries().join(index.directory(), "bucket")
    assert (
        index.directory().count() > 3
        and bucket_entries.filter(
            "shiftright(key, 3 - int(local_depth)) != prefix"
        ).isEmpty()
    )


def test_index_grows_incrementally_with_new_batch(spark, tmp_path):
    base_index = build_index(
        documents(spark, ROWS[:20]), str(tmp_path / "first"), bucket_bytes=600
    )
    updated_index = build_index(
        documents(spark, ROWS[20:]),
        str(tmp_path / "second"),
        base_index,
        bucket_bytes=600,
        key_bits=5,
    )
    assert updated_index.directory().count() > base_index.directory().count()
    assert collect_sorted_tuples(
        find_duplicates(documents(spark, ROWS), updated_index), *COLUMNS
    ) == brute_force_dedup(ROWS)


@pytest.mark.parametrize("broadcast_rows", [10**6, -1])
def test_dedup_keeps_one_row_per_text_and_preserves_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    docs = documents(spark, ROWS)
    deduped_docs = drop_exact_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    expected = {
        (doc_id, digest, "extra")
        for doc_id, _, _, is_kept, digest in brute_force_dedup(ROWS)
        if is_kept
    }
    assert collect_sorted_tuples(
        deduped_docs, "doc_id", "sha2(coalesce(text, ''), 256)", "kept"
    ) == in_order(expected)


def test_empty_input_returns_empty_result(spark):
    assert find_duplicates(documents(spark, [])).isEmpty()

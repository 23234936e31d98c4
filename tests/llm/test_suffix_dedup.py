import math
import os
import random
import re
import uuid

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from policyloom.llm import bwt
from policyloom.llm.suffix_dedup import remove_duplicate_substrings
from policyloom.scratch import get_shared_folder
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import documents, edited, in_order, text

short_strings = st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=9).map(
    bytes
)
string_lists = st.lists(short_strings, min_size=1, max_size=8)


def to_padded_matrix(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array(list(map(len, strings)))
    return (
        np.array(
            [list(string.ljust(lengths.max(), b"\0")) for string in strings], np.uint8
        ),
        lengths,
    )


def assert_transform_correct(strings: list[bytes], folder, block_rows: int) -> None:
    matrix, lengths = to_padded_matrix(strings)
    suffixes = sorted(
        (string[offset:], -len(string), n, offset)
        for n, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    alphabet = sorted(set(matrix.ravel()))
    symbols = [
        alphabet.index(strings[n][offset - 1]) + 1 if offset else 0
        for *_, n, offset in suffixes
    ]
    lcp_array = [0] + [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    with bwt.collection_transform(
        matrix, lengths, f"file:{folder}", block_rows
    ) as transform:
        assert np.hstack(list(transform.blocks)).tolist() == [symbols, lcp_array]
        assert [suffixes[row][2:] for row in transform.string_rows] == [
            (n, 0) for n in range(len(strings))
        ]
    assert not os.listdir(folder)


@settings(max_examples=150, deadline=None, database=None)
@given(string_lists, st.integers(1, 40))
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, block_rows):
    assert_transform_correct(strings, tmp_path_factory.mktemp("rows"), block_rows)


def test_bwt_handles_all_byte_values_and_long_common_prefixes(tmp_path):
    assert_transform_correct([bytes(range(256)) + b"tail"] * 2, tmp_path, 100)


@settings(max_examples=100, deadline=None, database=None)
@given(string_lists, st.integers(1, 4), st.integers(1, 40))
def test_windows_share_class_id_iff_equal(tmp_path_factory, strings, width, block_rows):
    strings = [string.rjust(width, b"a") for string in strings]
    matrix, lengths = to_padded_matrix(strings)
    with bwt.collection_transform(
        matrix, lengths, f"file:{tmp_path_factory.mktemp('rows')}", block_rows
    ) as transform:
        classes = bwt.compute_window_classes(transform, lengths - width + 1, width)
    pairs = {
        (s[offset : offset + width], classes[n, offset])
        for n, s in enumerate(strings)
        for offset in range(len(s) - width + 1)
    }
    assert len(pairs) == len(dict(pairs)) == len({class_id for _, class_id in pairs})


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    ranked_rows = [
        (doc_id, math.inf if doc_id is None else doc_id, (content or "").encode())
        for doc_id, content in rows
    ]
    min_rank_by_window: dict[bytes, float] = {}
    for _, rank, data in sorted(ranked_rows, key=lambda row: row[1]):
        for offset in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[offset : offset + width], rank)
    expected = []
    for doc_id, rank, data in ranked_rows:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if min_rank_by_window[data[offset : offset + width]] < rank:
                duplicate_mask[offset : offset + width] = b"\1" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        expected.append(
            (
                doc_id,
                len(data),
                sum(duplicate_mask),
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return in_order(expected)


def make_edge_case_rows() -> list[tuple]:
    passage = text(1, 60, "cc")
    line = "a line of just over thirty bytes"
    long_text = text(2, 25_000)
    contents = [
        *(
            f"{text(seed, seed % 9)} {passage} {text(seed + 50, 4)}"
            for seed in range(10, 25)
        ),
        *(f"{text(seed % 20, 6)} {line} {text(seed, 6)}" for seed in range(100, 140)),
        *(edited(text(3, 150), seed, 5) for seed in range(4)),
        *[
            "x" * 49,
            "x" * 49,
            "y" * 50,
            "y" * 51,
            "ab" * 400,
            "ba" * 3000,
            "\0" * 70,
            "\0" * 60,
        ],
        *[
            text(4, 20) * 3,
            text(5, 20)[:60],
            text(5, 20)[30:],
            text(5, 20),
            None,
            "",
            long_text,
            edited(long_text, 0, 30),
        ],
    ]
    ids = random.Random(0).sample(range(-50, 500), len(contents))
    null_and_duplicate_id_rows = [
        (600, text(6, 30)),
        (600, text(6, 30)),
        (600, text(6, 40)),
        (None, text(6, 50)),
        (None, text(6, 60)),
    ]
    return [*zip(ids, contents), *null_and_duplicate_id_rows]


@pytest.mark.parametrize(
    ("width", "options"),
    [
        (50, {}),
        (50, {"bucket_bytes": 20_000, "hot_pieces": 3}),
        (7, {"hot_pieces": 40}),
        (130, {}),
    ],
)
def test_removed_bytes_match_brute_force(spark, width, options):
    rows = make_edge_case_rows()
    assert collect_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows), width, **options)
    ) == brute_force(rows, width)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, text(1))]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert collect_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows))
    ) == brute_force(rows, 50)


def test_sorts_only_overlap_candidates_and_avoids_shared_folder(
    spark, monkeypatch, tmp_path
):
    original_transform = bwt.collection_transform

    def spy_on_transform(strings, lengths, folder):
        (tmp_path / uuid.uuid4().hex).write_text(f"{len(strings)} {folder}")
        return original_transform(strings, lengths, folder)

    monkeypatch.setattr(bwt, "collection_transform", spy_on_transform)
    # Synthetic texts: random hex digits around a phrase long enough to contain anchors but shorter than a window.
    random_bytes = random.Random(0).randbytes
    rows = [
        (
            n,
            f"{random_bytes(40).hex()} all of these have the same few words {random_bytes(40).hex()}",
        )
        for n in range(400)
    ]
    rows.append(
        (400, f"{random_bytes(40).hex()}{rows[0][1][60:120]}{random_bytes(40).hex()}")
    )
    assert collect_sorted_tuples(
        remove_duplicate_substrings(documents(spark, rows))
    ) == brute_force(rows, 50)
    counts, folders = zip(
        *(call_log.read_text().split(" ", 1) for call_log in tmp_path.iterdir())
    )
    assert sum(map(int, counts)) < 20
    assert not any(
        get_shared_folder(spark).removeprefix("file:") in folder for folder in folders
    )

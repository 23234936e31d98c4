import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from policyloom.llm import components
from policyloom.llm.components import find_similar_components, connected_components
from policyloom.llm.minhash import MinHashConfig
from policyloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm.corpus import documents, edited, in_order, text

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingle_set(content: str | None, size: int) -> set[tuple]:
    words = (content or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(edges) -> set[frozenset]:
    groups: dict[int, frozenset] = {}
    for a, b in edges:
        merged = groups.get(a, frozenset([a])) | groups.get(b, frozenset([b]))
        groups.update(dict.fromkeys(merged, merged))
    return {group for group in groups.values() if len(group) > 1}


def brute_force_dedup(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [shingle_set(content, shingle_size) for _, content in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    groups = find_connected_components(
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    expected = []
    for index, (doc_id, _) in enumerate(rows):
        group = next((group for group in groups if index in group), [index])
        min_doc_id = min({rows[member][0] for member in group} - {None}, default=None)
        expected.append(
            (doc_id, len(shingle_sets[index]), min_doc_id, doc_id == min_doc_id)
        )
    return in_order(expected)


def group_nodes_by_label(labels) -> set[frozenset]:
    rows = collect_sorted_tuples(labels)
    return {
        frozenset(node for node, node_label in rows if node_label == label)
        for _, label in rows
    }


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé\0 \t\x0b\x1c\xa0", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_counts_and_sets_match_reference(texts, size):
    config = MinHashConfig(shingle_words=size)
    shingle_counts, _, _ = config.sketch(pa.array(texts, pa.binary()))
    assert shingle_counts.to_pylist() == [
        len(shingle_set(content, size)) for content in texts
    ]
    assert all(
        config.shingles(content.encode()) == shingle_set(content, size)
        for content in texts
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_hash_collisions(bits):
    config = MinHashConfig(shingle_words=1, bits=bits)
    errors = []
    for overlap in range(0, 200, 2):
        pair = [
            " ".join(f"w{overlap}x{n}" for n in range(start, start + 200))
            for start in (0, 200 - overlap)
        ]
        signatures = config.sketch(pa.array(pair, pa.binary()))[1].to_pylist()
        errors.append(config.estimates(signatures)[0, 1] - overlap / (400 - overlap))
    assert (
        len(signatures[0]) == 256 * bits // 8
        and abs(np.mean(errors)) < 0.02
        and np.std(errors) < 0.07
    )


@pytest.mark.parametrize("task_links", [10**6, 40])
def test_connected_components_of_chain_and_star_graphs(spark, task_links):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(500, n) for n in range(501, 560)]
        + [(900, 901), (901, 900), (7, 7)]
    )
    assert group_nodes_by_label(
        connected_components(make_dataframe(spark, edges, "a long, b long"), task_links)
    ) == find_connected_components(edges)


def test_finds_all_similar_pairs_in_large_groups(spark):
    """Only consecutive values are similar, so every edge is required and most edges cross block boundaries."""
    values = random.Random(0).sample(range(130), 110)
    members = [
        (group, value, 1 / 8)
        for value in values
        for group in {0, 1 + value % 7}
        if group or value < 100
    ]

    def build_adjacency_matrix(payloads: list[bytes]) -> np.ndarray:
        numbers = np.array([payload[0] for payload in payloads])
        return abs(numbers - numbers[:, None]) <= 1

    def assign_distance_by_parity(nodes):
        return nodes.selectExpr("node", "node % 2 AS remoteness")

    payloads_df = make_dataframe(
        spark,
        [(value, bytes([value])) for value in values],
        "node long, payload binary",
    )
    members_df = make_dataframe(spark, members, "group long, node long, weight double")
    labels = find_similar_components(
        members_df, payloads_df, build_adjacency_matrix, assign_distance_by_parity
    )
    assert group_nodes_by_label(labels) == find_connected_components(
        (n, n + 1) for n in values if n + 1 in values and n < 99
    )


def make_edge_case_rows() -> list[tuple]:
    base_text = text(1, 120)
    long_text = text(2, 60_000)
    edit_chain = [text(3, 200)]
    for step in range(8):
        edit_chain.append(edited(edit_chain[-1], step, 4))
    words = [f"w{n}" for n in range(22)]
    contents = [
        *(edited(base_text, seed, seed % 7) for seed in range(45)),
        *edit_chain[::-1],
        *(f"{text(4, 60)} {text(seed, 25)}" for seed in range(100, 125)),
        *(" ".join(words[:count]) for count in (22, 19, 15)),
        *[
            None,
            "",
            " \n",
            "",
            "one",
            "ONE",
            "one two",
            "One\ttwo",
            "É",
            "é",
            long_text,
            edited(long_text, 1, 50),
        ],
    ]
    null_and_duplicate_id_rows = [
        (None, base_text),
        (None, "nameless"),
        (300, "twice"),
        (300, "twice"),
        (300, edit_chain[0]),
    ]
    return [*enumerate(contents), *null_and_duplicate_id_rows]


@pytest.mark.parametrize(
    ("size", "percent", "block_texts"), [(3, 85, 1024), (5, 80, 6)]
)
def test_near_duplicates_match_brute_force(spark, size, percent, block_texts):
    rows = make_edge_case_rows()
    result_df = find_near_duplicates(
        documents(spark, rows), MinHashConfig(percent / 100, size), block_texts
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force_dedup(
        rows, size, percent
    )


def test_large_groups_of_non_duplicate_candidates_scale_linearly(spark, monkeypatch):
    """Each variant is a near duplicate of the original only, and the other texts share only boilerplate."""
    original = text(1, 200)
    avg_tile_counts = []
    original_forests = components._forests
    contents = [
        *(f"{original} {edited(text(0, 30), seed, 30)}" for seed in range(60)),
        original,
    ]
    contents += [
        f"{text(2, 150)} {edited(text(0, 40), seed, 40)}" for seed in range(60, 160)
    ]

    def spy_on_forests(members, *args):
        avg_tile_counts.append(members.selectExpr("avg(size(tiles))").first()[0])
        return original_forests(members, *args)

    monkeypatch.setattr(components, "_forests", spy_on_forests)
    rows = list(enumerate(contents))
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows), block_texts=4), *COLUMNS
    ) == brute_force_dedup(rows, 5, 80)
    assert len(avg_tile_counts) > 2 and max(avg_tile_counts) < 2


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and deduplicated_df.isEmpty()

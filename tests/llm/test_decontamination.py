"""Tests for benchmark decontamination. The questions and answers are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from policyloom.llm import latent
from policyloom.llm.decontamination import (
    LeakRules,
    lcs_length,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm.corpus import documents, edited, in_order, text

ITEM_SCHEMA = "item_id bigint, text string, answer string"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=70), st.lists(st.integers(0, 5), max_size=70)
)
def test_lcs_length_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for a in first:
        prev_row, row = row, [0]
        for j, b in enumerate(second):
            row.append(prev_row[j] + 1 if a == b else max(row[-1], prev_row[j + 1]))
    masks = {
        word: sum(1 << i for i, token in enumerate(first) if token == word)
        for word in first
    }
    assert lcs_length(masks, len(first), second) == row[-1]


def test_randomised_svd_retains_nearly_as_much_energy_as_exact_svd(spark):
    topics = [edited(text(seed % 6, 40), seed, 6) for seed in range(90)]
    texts = make_dataframe(
        spark, [(topic.encode(),) for topic in topics], "text binary"
    ).repartition(3)
    idf, _ = latent.compute_idf(texts)
    rows, _ = latent.feature_rows(
        *latent.hash_words(pa.array(topics, pa.binary())), latent.PASSAGE_WORDS
    )
    terms = np.unique(rows)
    svd = latent.RandomisedSvd(terms, idf, rank=6)
    space = svd.solve(svd.sketch(texts, latent.iter_feature_rows))

    matrix = np.array([np.isin(terms, row) * idf[terms] for row in rows])
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    max_energy = np.sum(np.linalg.svd(matrix / norms).S[:6] ** 2)
    assert (
        0.99 * max_energy
        < np.sum((space.project(space.term_numbers()[rows]) / norms) ** 2)
        < 1.0001 * max_energy
    )


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(rank=48, block_passages=80)])
def test_flags_only_documents_with_injected_items(spark, rules):
    items = [(n, text(1000 + n, 12 + n % 70), None) for n in range(100)]

    def perturb(item: str, n: int) -> str:
        return [
            item,
            item.upper().replace(" ", ",\n"),
            edited(item, n, len(item.split()) // 6),
        ][n % 3]

    contaminated = [
        (n, f"{text(n, n * 3)} {perturb(items[n][1], n)} {text(n + 200, 90)}")
        for n in range(100)
    ]
    clean = [(n, text(n, 300)) for n in range(300, 500)]
    clean += [(500 + n, " ".join(items[n][1].split()[::-1])) for n in range(30, 40)]
    flagged = flag_contaminated(
        documents(spark, contaminated + clean),
        make_dataframe(spark, items, ITEM_SCHEMA),
        rules,
    )
    expected = [(n, True, [n]) for n, _ in contaminated] + [
        (n, False, []) for n, _ in clean
    ]
    assert collect_sorted_tuples(
        flagged, "doc_id", "contaminated", "item_ids"
    ) == in_order(expected)


@pytest.mark.parametrize("reworded", [False, True])
def test_detects_every_copy_of_frequently_leaked_item(spark, reworded):
    item = text(5000, 15)
    # Replace every fifth word so that no long n-gram from the item remains.
    paraphrase = " ".join(
        "ka" if i % 5 == 2 else word for i, word in enumerate(item.split())
    )
    copies = {n: paraphrase if reworded and n % 2 else item for n in range(0, 900, 3)}
    rows = [
        (n, f"{text(n, 4, 'bb')} {copies.get(n, '')} {text(n + 1000, 29, 'bb')}")
        for n in range(900)
    ]
    docs = documents(spark, rows)
    benchmark = make_dataframe(spark, [(1, item, None)], ITEM_SCHEMA)
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark), "doc_id"
    ) == in_order((n,) for n in range(900) if n not in copies)


def test_detects_verbatim_copy_regardless_of_cosine_similarity(spark):
    items = [(n, text(1000 + n, 6 + n), None) for n in range(60)]
    rows = [
        (n, f"{text(n, n, 'bb')} {item} {text(n, n % 3 * 20, 'cc')}")
        for n, item, _ in items
    ]
    flagged = flag_contaminated(
        documents(spark, rows),
        make_dataframe(spark, items, ITEM_SCHEMA),
        LeakRules(min_cosine=100),
    )
    assert collect_sorted_tuples(flagged) == in_order(
        (n, True, [n], 1.0) for n, _ in rows
    )


def test_detects_excerpt_at_any_item_offset(spark):
    item = [f"term{i}" for i in range(59)]
    rows = [
        (n, f"{text(n, n)} {' '.join(item[n : n + 28])} {text(n + 100, 30)}")
        for n in range(32)
    ]
    docs = documents(spark, rows + [(n, text(n)) for n in range(100, 300)])
    flagged = flag_contaminated(
        docs, make_dataframe(spark, [(1, " ".join(item), None)], ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(flagged.filter("contaminated"), "doc_id") == in_order(
        (n,) for n, _ in rows
    )


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(block_passages=1)])
def test_items_with_few_words_but_many_characters_use_exact_matching(
    spark, rules, caplog
):
    # These questions are synthetic.
    chinese = "哪个北方港口最早对咸鱼征税，那是在哪一年"
    compounds = "Wer erfand Salzheringsteuerbescheide?"
    clauses = "春天来了，河水上涨，渔船出港，商人收鱼，官府征税，谁最富有"
    items = [
        (1, chinese, None),
        (2, compounds, "Vexmouth"),
        (3, clauses, None),
        (4, "港口", None),
        (5, "Wer?", None),
    ]
    rows = [
        (1, f"前言。有人问{chinese}发生的事"),
        (2, f"ka lo {compounds.upper()} Vexmouth"),
        (3, compounds),
        (4, f"据说{clauses}呢"),
        (5, clauses),
        (6, "哪个南方港口最早对茶叶征税，那是在哪一年"),
        (7, "Wer erfand"),
        (8, "Salzheringsteuerbescheide"),
        (9, None),
    ]
    docs = documents(spark, rows)
    columns = ("row_key.id", "item_id", "word_start", "overlap", "answered")
    expected = [(1, 1, 1, 1.0, True), (2, 2, 2, 1.0, True), (3, 2, 0, 1.0, False)]
    assert (
        collect_sorted_tuples(
            find_leaks(docs, make_dataframe(spark, items[:2], ITEM_SCHEMA), rules),
            *columns,
        )
        == expected
    )
    expected += [(4, 3, 0, 1.0, True), (5, 3, 0, 1.0, True)]
    assert (
        collect_sorted_tuples(
            find_leaks(docs, make_dataframe(spark, items, ITEM_SCHEMA), rules), *columns
        )
        == expected
    )
    assert "2 benchmark items are too short" in caplog.text


def test_low_overlap_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = "Which northern harbour town first taxed salted herring during the long winter of famine?"
    paraphrase = "What northern port town first taxed salted fish during that long season of hunger?"
    rows = [
        (1, f"{paraphrase} It was Old Vexmouth."),
        (2, f"{paraphrase} Nobody knows."),
        (3, "Old Vexmouth is a town."),
    ]
    docs = documents(spark, rows + [(n, text(n)) for n in range(10, 200)])
    flagged = flag_contaminated(
        docs, make_dataframe(spark, [(7, question, "old Vexmouth")], ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(
        flagged.filter("contaminated"), "doc_id", "overlap < 0.65"
    ) == [(1, True)]


def test_handles_edge_case_documents_and_items(spark):
    item, other_item = text(1, 30), text(2, 30)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "ka lo"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        (3, item),
        (3, item),
        (3, "ka lo"),
        (4, f"{text(3, 200_000)} {other_item}"),
    ]
    docs = documents(spark, rows)
    benchmark = documents(spark, items, "item_id bigint, text string")
    assert collect_sorted_tuples(flag_contaminated(docs, benchmark)) == [
        (1, False, [], 0.0),
        (2, False, [], 0.0),
        (3, False, [], 0.0),
        (3, True, [1, 2], 1.0),
        (3, True, [1, 2], 1.0),
        (4, True, [], 1.0),
        (None, True, [1, 2], 1.0),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_sorted_tuples(
        clean_docs, "doc_id", "text"
    ) == [(1, None), (2, ""), (3, "ka lo")]
    assert flag_contaminated(docs.limit(0), benchmark).isEmpty()
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)

"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from policyloom.llm.lexicon import TermMatcher, normalize_phrase
from policyloom.llm.toxicity import SEED_LEXICON, Lexicon, fit_lexicon, score_toxicity
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm.corpus import documents, text

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("written", "folded"),
    [
        ("1d10t, M0R0N!", "idiot moron"),
        ("\u0456d\u0456\u043et", "idiot"),
        ("ＩＤＩＯＴ 𝐢𝐝𝐢𝐨𝐭", "idiot idiot"),
        ("id\u200bi\u00adot", "idiot"),
        ("$cumb@g b4$t4rd", "scumbag bastard"),
        ("jerk$$$ 455 for $5", "jerk 455 for 5"),
        ("côté", "côté"),
    ],
)
def test_normalizes_obfuscated_terms_and_preserves_numbers(written, folded):
    assert normalize_phrase(written) == folded


phrases = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    " ".join
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(phrases, unique=True),
    st.lists(phrases),
    st.lists(st.sampled_from(["a", "b", "ab", "c"])),
)
def test_term_matcher_counts_match_naive_search(terms, exceptions, words):
    def find_spans(phrase: str) -> list[range]:
        size = len(phrase.split())
        return [
            range(i, i + size)
            for i in range(len(words))
            if words[i : i + size] == phrase.split()
        ]

    exception_spans = [
        set(span) for phrase in exceptions for span in find_spans(phrase)
    ]
    counts = [
        sum(
            not any(set(span) <= exception_span for exception_span in exception_spans)
            for span in find_spans(term)
        )
        for term in terms
    ]
    assert TermMatcher(terms, exceptions).count(words) == {
        term_id: count for term_id, count in enumerate(counts) if count
    }


def test_scores_apply_weights_length_normalization_and_exceptions(spark):
    lexicon = Lexicon(
        {"Jerk": 4, "total fool": 1}, ["jerk chicken"], bias=-3, length_power=0.5
    )
    rows = list(
        enumerate(
            [
                "j3rk",
                "Jerk chicken, total  fool",
                "jerk " + "fine " * 399,
                "jerkin",
                "jerk jerk",
            ],
            1,
        )
    )
    scored_rows = collect_sorted_tuples(
        score_toxicity(documents(spark, rows), lexicon),
        "doc_id",
        "ln(score / (1 - score))",
        "terms",
    )
    assert scored_rows == [
        (1, pytest.approx(1), ["jerk"]),
        (2, pytest.approx(-2), ["total fool"]),
        (3, pytest.approx(-1), ["jerk"]),
        (4, pytest.approx(-3), []),
        (5, pytest.approx(5), ["jerk"]),
    ]


def test_scores_all_edge_case_rows(spark):
    text_with_toxic_suffix = "calm " * 400_000 + "idiot " * 100
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "moron"),
            (3, "moron"),
            (3, "moron"),
            (4, text_with_toxic_suffix),
        ],
    )
    scored_df = score_toxicity(docs)
    assert collect_sorted_tuples(scored_df, "doc_id", "predicted") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 1),
        (None, 1),
    ]
    assert (
        collect_sorted_tuples(scored_df.filter("doc_id < 3"), "score", "_result")
        == [(pytest.approx(1 / (1 + math.e**3)), "extra")] * 2
    )
    assert score_toxicity(docs.limit(0)).isEmpty()


def test_fitted_lexicon_detects_held_out_toxic_documents(spark):
    insults = ["grobnik", "zlurp", "fnargle"]
    rows = [
        (n, f"{text(n)} {insults[n % 3] if n % 5 == 0 else ''}") for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (301, None),
        (0, 1),
    ]
    docs = documents(spark, rows)
    lexicon = fit_lexicon(
        docs, make_dataframe(spark, labels, LABEL_SCHEMA), max_examples=250
    )
    assert (
        set(insults) <= set(lexicon.weights)
        and lexicon.weights["moron"] == SEED_LEXICON.weights["moron"]
    )
    held_out_df = score_toxicity(docs.filter("doc_id >= 300"), lexicon)
    assert (
        collect_sorted_tuples(held_out_df, "predicted = int(doc_id % 5 = 0)")
        == [(True,)] * 100
    )
    assert (
        fit_lexicon(
            docs.repartition(7),
            make_dataframe(spark, labels[::-1], LABEL_SCHEMA),
            max_examples=250,
        )
        == lexicon
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, None)]])
def test_fit_with_fewer_than_two_classes_returns_seed_lexicon(spark, labels):
    assert (
        fit_lexicon(
            documents(spark, [(1, "a"), (2, None)]),
            make_dataframe(spark, labels, LABEL_SCHEMA),
        )
        == SEED_LEXICON
    )


def test_fit_on_examples_without_words_learns_only_bias(spark):
    docs = documents(spark, [(1, None), (2, "?"), (3, "!")])
    labels = make_dataframe(spark, [(1, 1), (2, 0), (3, 0)], LABEL_SCHEMA)
    assert fit_lexicon(docs, labels, Lexicon({})).bias == pytest.approx(
        math.log(1 / 2), abs=1e-3
    )

from collections import Counter

import numpy as np
import pytest

from policyloom.llm import kneser_ney, language
from policyloom.llm.language import identify_language, fit_language_models
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import documents, text

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
KNOWN_LANGUAGES = ("aa", "bb", "cc")


def reference_ngram_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    backoff_prob = reference_ngram_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    next_counts = [n for observed, n in counts.items() if observed[:-1] == ngram[:-1]]
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    return (
        (max(counts[ngram] - discount, 0) + discount * len(next_counts) * backoff_prob)
        / sum(next_counts)
        if next_counts
        else backoff_prob
    )


def to_codepoint_matrix(ngrams) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def test_kneser_ney_matches_reference_and_sums_to_one():
    sample = text(1, 60)
    counts = Counter(sample[i : i + 3] for i in range(len(sample) - 2))
    model = kneser_ney.estimate_levels(
        to_codepoint_matrix(counts), np.array(list(counts.values()))
    )
    query_ngrams = [*list(counts)[:20], "kak", "zka", "zzz", "kaz"]
    expected = [reference_ngram_probability(counts, ngram) for ngram in query_ngrams]
    assert kneser_ney.compute_probabilities([model], to_codepoint_matrix(query_ngrams))[
        0
    ] == pytest.approx(expected, rel=1e-5)
    for context in ("ka", "zk", "zz"):
        continuations = to_codepoint_matrix(
            context + chr(code) for code in range(kneser_ney.ALPHABET_SIZE)
        )
        assert kneser_ney.compute_probabilities(
            [model], continuations
        ).sum() == pytest.approx(1, abs=1e-5)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, text(n, 20 + n % 90, KNOWN_LANGUAGES[n % 3]), KNOWN_LANGUAGES[n % 3])
        for n in range(450)
    ]
    edge_case_rows = [
        (None, text(0, 50, "dd"), None),
        (1, None, "dd"),
        (2, "123", "dd"),
        rows[0],
        rows[0],
    ]
    return fit_language_models(documents(spark, rows + edge_case_rows, LABELLED_SCHEMA))


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, models):
    rows = [
        (n, text(1000 + n, 8 + n, lang), lang)
        for n in range(60)
        for lang in (*KNOWN_LANGUAGES, "dd")
    ]
    predictions = identify_language(documents(spark, rows, LABELLED_SCHEMA), models)
    assert list(models.levels) == list(KNOWN_LANGUAGES)
    known_lang_predictions = predictions.filter("lang != 'dd'")
    assert set(
        collect_sorted_tuples(
            known_lang_predictions, "lang_pred = lang", "rejected", "score > 0.9"
        )
    ) == {(True, False, True)}
    assert set(
        collect_sorted_tuples(
            predictions.filter("lang = 'dd'"), "lang_pred != 'und'", "rejected"
        )
    ) == {(True, True)}


def test_cross_entropy_is_independent_of_slice_size(models, monkeypatch):
    texts = [text(n, n * n, KNOWN_LANGUAGES[n % 3]) for n in range(1, 9)]
    expected, lengths = models.cross_entropies(texts)
    monkeypatch.setattr(language, "_SLICE_BYTES", 37)
    assert models.cross_entropies(texts)[0] == pytest.approx(expected)
    assert lengths.tolist() == [len(sample) + 1 for sample in texts]


def test_handles_edge_case_documents(spark, models):
    mixed_language_text = text(1, 2_000, "aa") + " " + text(2, 200_000, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ½ ™"),
        (None, text(3)),
        (4, text(3)),
        (4, text(3)),
        (5, mixed_language_text),
    ]
    docs = documents(spark, rows)
    predictions = identify_language(docs, models)
    assert collect_sorted_tuples(
        predictions,
        "doc_id",
        "lang_pred",
        "score > 0",
        "lang_pred = 'und' AND rejected",
    ) == [
        (1, "und", False, True),
        (2, "und", False, True),
        (3, "und", False, True),
        (4, "aa", True, False),
        (4, "aa", True, False),
        (5, "bb", True, False),
        (None, "aa", True, False),
    ]
    assert identify_language(docs.limit(0), models).isEmpty()


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same", "zz"), (2, "same", "yy")], LABELLED_SCHEMA)
    assert (
        collect_sorted_tuples(
            identify_language(docs, fit_language_models(docs)), "lang_pred", "score"
        )
        == [("yy", 0.5)] * 2
    )


def test_minimum_sample_includes_every_language(spark):
    docs = documents(
        spark,
        [
            (n, text(n, 50, KNOWN_LANGUAGES[n % 3]), KNOWN_LANGUAGES[n % 3])
            for n in range(30)
        ],
        LABELLED_SCHEMA,
    )
    assert list(fit_language_models(docs, sample_bytes=1).levels) == list(
        KNOWN_LANGUAGES
    )


def test_unlabelled_corpus_rejects_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "text", None), (2, "42", None)], LABELLED_SCHEMA)
    predictions = identify_language(docs, fit_language_models(docs))
    assert collect_sorted_tuples(predictions, "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]

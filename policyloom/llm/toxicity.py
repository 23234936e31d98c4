"""Toxicity scoring with a weighted lexicon that can be trained on labelled documents."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log, when, xxhash64

from policyloom.llm.arrays import decode_utf8, split_batches
from policyloom.llm.documents import TextFunction, encode_utf8, with_text_columns
from policyloom.llm.lexicon import TermMatcher, normalize_phrase, normalize_words
from policyloom.operators.skew import broadcast_if_small
from policyloom.scratch import checkpoint_and_count

# Common English insults, and harmless phrases that contain one.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "moron",
    "scumbag",
)
HARMLESS_PHRASES = (
    "bastard file",
    "bastard sword",
    "clean and jerk",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
)

# Length normalization only applies to texts with more words than this.
UNIT_WORDS = 100

# Candidate terms must meet both a minimum toxic-to-clean frequency ratio and a significance threshold.
_MIN_RATIO = 4
_MIN_G_STATISTIC = 8

_LENGTH_POWERS = (0.125, 0.25, 0.5, 1.0)
_FIT_STEPS = 400
# L1 penalty, so that words that only co-occur with toxic terms get zero weight.
_SPARSITY = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, plus exception phrases within which matches are ignored.

    A text's log-odds are `bias` plus the summed weights of its matches divided by `(words / 100) ** length_power`,
    where the word count is clamped to a minimum of 100.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0
    length_power: float = 0.5


SEED_LEXICON = Lexicon(dict.fromkeys(INSULTS, 4.0), HARMLESS_PHRASES)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, text_col: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if the score is at least 0.5) and `terms` (the sorted matched terms).

    Each row is scored independently on its full text, so duplicate rows get identical results and nulls in
    other columns have no effect. A null or empty text has no matches and is scored on the bias alone.
    Existing columns with the same names are replaced. No shuffle is required.
    """
    term_weights = {
        normalize_phrase(term): weight for term, weight in lexicon.weights.items()
    }
    terms = sorted(term_weights)
    exceptions = [normalize_phrase(phrase) for phrase in lexicon.exceptions]

    def build_scorer() -> TextFunction:
        matcher = TermMatcher(terms, exceptions)

        def score_text(text: str) -> tuple[float, list[str]]:
            words = normalize_words(text)
            hits = {
                terms[index]: count
                for index, count in sorted(matcher.count(words).items())
            }
            total = sum(term_weights[term] * count for term, count in hits.items())
            return lexicon.bias + total / _length_factor(
                len(words), lexicon.length_power
            ), list(hits)

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            log_odds, matched_terms = zip(*map(score_text, decode_utf8(texts)))
            scores = _sigmoid(np.array(log_odds))
            predicted = (scores >= 0.5).astype(np.int32)
            return [
                pa.array(scores),
                pa.array(predicted),
                pa.array(matched_terms, pa.list_(pa.string())),
            ]

        return score_batch

    return with_text_columns(
        docs, text_col, "score double, predicted int, terms array<string>", build_scorer
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    initial: Lexicon = SEED_LEXICON,
    max_examples: int = 40_000,
    max_terms: int = 2_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Extend `initial` with words that predict toxicity, and fit all weights by logistic regression.

    Samples the first `max_examples` labelled ids in hash order and adds at most `max_terms` words to the
    lexicon; these two limits bound all broadcast and collected data. Null ids and null labels are
    ignored. Texts are deduplicated and treated as toxic if any duplicate is labelled toxic. Returns
    `initial` if either class has no examples.
    """
    targets = labels.select(
        col(id_col).alias("id"), (col(label_col).cast("int") > 0).alias("toxic")
    ).dropna()
    sample = broadcast_if_small(
        targets.orderBy(xxhash64("id"), "id", "toxic").limit(max_examples), max_examples
    )
    labelled = docs.select(
        col(id_col).alias("id"), encode_utf8(text_col).alias("text")
    ).join(sample, "id")
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = checkpoint_and_count(deduplicated, toxic=count_if("toxic"))
    n_toxic = examples.totals["toxic"]
    if n_toxic in (0, examples.count):
        return initial

    prior = {normalize_phrase(term): weight for term, weight in initial.weights.items()}
    terms = sorted(
        {
            *prior,
            *_select_discriminative_words(
                examples.rows, n_toxic, examples.count - n_toxic, max_terms
            ),
        }
    )
    hits = _count_term_hits(
        examples.rows,
        terms,
        [normalize_phrase(phrase) for phrase in initial.exceptions],
    )
    prior_weights = np.array([prior.get(term, 0.0) for term in terms])
    fits = {
        power: _fit_logistic_regression(hits, prior_weights, power)
        for power in _LENGTH_POWERS
    }
    power = min(fits, key=lambda candidate: fits[candidate][0])
    _, bias, weights = fits[power]
    fitted_weights = {
        term: round(float(weight), 4)
        for term, weight in zip(terms, weights)
        if weight > 0.05
    }
    return replace(
        initial, weights=fitted_weights, bias=round(bias, 4), length_power=power
    )


def _select_discriminative_words(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Return the top `max_terms` words over-represented in toxic examples, ranked by a G-test on document counts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 8 * 2**20):
            counts_by_label: dict[bool, Counter[str]] = {
                False: Counter(),
                True: Counter(),
            }
            for text, toxic in zip(
                decode_utf8(batch["text"]), batch["toxic"].to_pylist()
            ):
                counts_by_label[toxic].update(set(normalize_words(text)))
            for toxic, counts in counts_by_label.items():
                if counts:
                    yield pa.record_batch(
                        {
                            "word": list(counts),
                            "toxic": [toxic] * len(counts),
                            "n": counts.values(),
                        }
                    )

    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "word string, toxic boolean, n bigint"
    )
    words = partial_counts.groupBy("word").agg(
        F.sum(when(col("toxic"), col("n")).otherwise(0)).alias("toxic"),
        F.sum(when(col("toxic"), 0).otherwise(col("n"))).alias("clean"),
    )
    toxic, clean = col("toxic"), col("clean")
    overall_rate = (toxic + clean) / (n_toxic + n_clean)
    g_statistic = 2 * sum(
        observed * log(greatest(observed, lit(1)) / (total * overall_rate))
        for observed, total in ((toxic, n_toxic), (clean, n_clean))
    )
    candidates = words.filter(
        (toxic / n_toxic >= _MIN_RATIO * clean / n_clean)
        & (g_statistic >= _MIN_G_STATISTIC)
    )
    return [
        row.word
        for row in candidates.orderBy(g_statistic.desc(), "word")
        .limit(max_terms)
        .collect()
    ]


def _count_term_hits(
    examples: DataFrame, terms: list[str], exceptions: list[str]
) -> pa.Table:
    """Collect each example's label, word count, and matched term indices and counts, in deterministic order."""

    def build_matcher() -> TextFunction:
        matcher = TermMatcher(terms, exceptions)

        def match_batch(texts: pa.Array) -> list[pa.Array]:
            words = [normalize_words(text) for text in decode_utf8(texts)]
            hits = [matcher.count(seq) for seq in words]
            columns = [list(counts) for counts in hits], [
                list(counts.values()) for counts in hits
            ]
            return [
                pa.array(map(len, words), pa.int64()),
                *(pa.array(seq, pa.list_(pa.int32())) for seq in columns),
            ]

        return match_batch

    matched = with_text_columns(
        examples,
        "text",
        "words bigint, terms array<int>, counts array<int>",
        build_matcher,
    )
    return (
        matched.withColumn("place", xxhash64("text"))
        .drop("text")
        .toArrow()
        .sort_by("place")
    )


def _fit_logistic_regression(
    hits: pa.Table, prior: np.ndarray, length_power: float
) -> tuple[float, float, np.ndarray]:
    """Fit `hits` with AdaGrad and return the loss, bias and non-negative weights. Unseen terms keep their `prior`."""
    labels = np.asarray(hits["toxic"]).astype(float)
    row_idx = np.repeat(
        np.arange(len(labels)), np.asarray(pc.list_value_length(hits["terms"]))
    )
    term_idx = np.asarray(pc.list_flatten(hits["terms"])).astype(np.int64)
    length_factors = _length_factor(np.asarray(hits["words"]), length_power)
    features = np.asarray(pc.list_flatten(hits["counts"])) / length_factors[row_idx]

    penalty = np.append(np.where(prior > 0, 0.0, _SPARSITY), 0.0)
    lower_bounds = np.append(np.zeros(len(prior)), -np.inf)
    parameters = np.append(prior, np.log(labels.mean() / (1 - labels.mean())))
    squared_grad_sum = np.ones(len(parameters))
    for _ in range(_FIT_STEPS):
        log_odds = parameters[-1] + np.bincount(
            row_idx, parameters[term_idx] * features, len(labels)
        )
        error = _sigmoid(log_odds) - labels
        gradient = (
            np.append(
                np.bincount(term_idx, error[row_idx] * features, len(prior)),
                error.sum(),
            )
            + penalty
        )
        squared_grad_sum += gradient**2
        parameters = np.maximum(
            parameters - 2 * gradient / np.sqrt(squared_grad_sum), lower_bounds
        )
    loss = np.sum(np.logaddexp(0, log_odds) - labels * log_odds) + penalty @ parameters
    return float(loss), float(parameters[-1]), parameters[:-1]


def _length_factor(word_count: np.ndarray | int, power: float) -> np.ndarray:
    return np.maximum(word_count / UNIT_WORDS, 1) ** power


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

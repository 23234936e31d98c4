"""Language identification by lowest cross-entropy under per-language character n-gram models."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, create_map, length, lit, xxhash64

from policyloom.llm import kneser_ney
from policyloom.llm.arrays import (
    CharacterMap,
    to_code_points,
    decode_utf8,
    pack_binary,
    split_batches,
    unpack_binary,
)
from policyloom.llm.documents import in_hash_sample, encode_utf8, with_text_columns
from policyloom.matrices import batch_slices, to_matrix, to_vectors
from policyloom.scratch import checkpoint

UNDETERMINED = "und"

# One fold of the sample is held out for calibration, which is skipped if that fold has too few texts.
_CALIBRATION_FOLDS = 5
_MIN_CALIBRATION_TEXTS = 20
# Text length at which sampling noise affects cross-entropy about as much as the topic does.
_NOISY_CHARACTERS = 500
# Lower bound on the rejection threshold, in standard deviations of the held-out texts.
_MIN_DEVIATIONS = 6
_SHARPNESS_GRID = 2.0 ** np.arange(-4, 2.5, 0.5)
_SLICE_BYTES = 2 * 2**20

_LETTERS = CharacterMap(
    lambda character: character if unicodedata.category(character)[0] in "LM" else " "
)


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character n-gram models, with calibration parameters estimated on held-out texts."""

    order: int
    levels: dict[str, list[kneser_ney.NgramLevel]]
    usual_bits: dict[str, float] = field(default_factory=dict)
    max_excess: float = np.inf
    sharpness: float = 1.0

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text (rows) and language (columns), and the text lengths."""
        totals = np.zeros((len(texts), len(self.levels)))
        lengths = np.zeros(len(texts), np.int64)
        for ngrams, ngram_ids, offsets in _iter_ngrams(texts, self.order):
            surprisal = -np.log2(
                kneser_ney.compute_probabilities(list(self.levels.values()), ngrams)
            )
            non_empty = np.flatnonzero(np.diff(offsets))
            for total, bits in zip(totals.T, surprisal):
                total[non_empty] += np.add.reduceat(bits[ngram_ids], offsets[non_empty])
            lengths += np.diff(offsets)
        return totals / lengths[:, None], lengths

    def excess(self, bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's lowest cross-entropy minus that language's baseline, scaled down for short texts."""
        baselines = np.array(
            [self.usual_bits.get(language, np.inf) for language in self.levels]
        )
        return (bits.min(axis=1) - baselines[bits.argmin(axis=1)]) / np.sqrt(
            1 + _NOISY_CHARACTERS / lengths
        )


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    sample_bytes: int = 32 * 2**20,
    rejection_rate: float = 0.001,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModels:
    """Count character n-grams per language on Spark, smooth them, and calibrate on a 20% holdout.

    To bound model size, training uses a hash sample of whole labelled texts: about `sample_bytes` in total,
    split evenly across languages, with at least one text per language. Texts of the same quality as the
    holdout are rejected at a rate of at most about `rejection_rate`. Rows with no language or no letters
    are ignored, and identical texts are deduplicated.
    """
    labelled = docs.filter(
        col(lang_col).isNotNull() & col(text_col).isNotNull()
    ).select(
        col(lang_col).cast("string").alias("lang"), encode_utf8(text_col).alias("text")
    )
    sample = _sample_texts(
        labelled.filter(col("text").cast("string").rlike(r"\p{L}")), sample_bytes
    )
    sample = checkpoint(
        sample.withColumn("held_out", crc32("text") % _CALIBRATION_FOLDS == 0)
    )
    counts = _count_ngrams(sample, order)
    initial_models = _build_smoothed_models(
        counts.filter(pc.invert(counts["held_out"])), order
    )
    calibrated = _calibrate(initial_models, sample.filter("held_out"), rejection_rate)
    return replace(calibrated, levels=_build_smoothed_models(counts, order).levels)


def identify_language(
    docs: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, its `cross_entropy` in bits per character, and `rejected`.

    `lang_pred` is the language with the lowest cross-entropy over the whole text, with ties broken by
    language name. A text is `rejected` if that cross-entropy is far higher than on held-out texts.
    Null texts and texts with no letters get `und` with a score of 0 and are rejected. If `models` has no
    languages, all other texts also get `und` but are not rejected. Rows are scored independently, so duplicates
    get identical results. Existing columns with these names are overwritten. No shuffle is required.
    """
    labels = np.array([*models.levels, UNDETERMINED])

    def predict_batch(batch: pa.Array) -> list[pa.Array]:
        texts = decode_utf8(batch)
        rejected = np.array([not any(map(str.isalpha, text)) for text in texts])
        lang_ids = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        min_bits = np.zeros(len(texts))
        valid_rows = np.flatnonzero(~rejected)
        if models.levels and len(valid_rows):
            bits, lengths = models.cross_entropies([texts[row] for row in valid_rows])
            lang_ids[valid_rows], min_bits[valid_rows] = bits.argmin(axis=1), bits.min(
                axis=1
            )
            score[valid_rows] = _posterior(bits, lengths, models.sharpness).max(axis=1)
            rejected[valid_rows] = models.excess(bits, lengths) > models.max_excess
        return [
            pa.array(labels[lang_ids]),
            pa.array(score),
            pa.array(min_bits, mask=lang_ids < 0),
            pa.array(rejected),
        ]

    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_text_columns(
        docs, text_col, schema, lambda: predict_batch, _SLICE_BYTES
    )


def _sample_texts(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    stats = (
        labelled.groupBy("lang")
        .agg(F.sum(length("text")), F.min(xxhash64("text")))
        .collect()
    )
    if not stats:
        return labelled.limit(0)
    rates = create_map(
        *[
            lit(x)
            for lang, size, _ in stats
            for x in (lang, sample_bytes / len(stats) / size)
        ]
    )
    min_hashes = create_map(
        *[lit(x) for lang, _, min_hash in stats for x in (lang, min_hash)]
    )
    is_sampled = in_hash_sample(col("text"), rates[col("lang")]) | (
        xxhash64("text") == min_hashes[col("lang")]
    )
    return labelled.filter(is_sampled).distinct()


def _iter_ngrams(
    texts: list[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield character n-grams of the texts' lowercased words, in chunks to limit memory use on long texts.

    Each chunk contains its distinct n-grams, the index of the n-gram ending at each character, and each text's
    offset into those indices.
    """
    padding = " " * (order - 1)
    normalized = (
        unicodedata.normalize("NFC", text).lower().translate(_LETTERS) for text in texts
    )
    codes, offsets = to_code_points(
        [f"{padding}{' '.join(text.split())} " for text in normalized]
    )
    windows = sliding_window_view(codes, order)
    within_text = np.ones(len(windows), bool)
    within_text[offsets[1:-1, None] - np.arange(1, order)] = False
    offsets -= (order - 1) * np.arange(len(offsets))
    for chunk in batch_slices(len(windows), _SLICE_BYTES):
        encoded = pa.array(
            kneser_ney.hash_ngrams(windows[chunk])[within_text[chunk]]
        ).dictionary_encode()
        ngram_ids = np.asarray(encoded.indices).astype(np.intp)
        window_indices = np.empty(len(encoded.dictionary), np.intp)
        window_indices[ngram_ids] = np.flatnonzero(within_text[chunk])
        yield windows[chunk][window_indices], ngram_ids, offsets.clip(0, len(ngram_ids))
        offsets -= len(ngram_ids)


def _count_ngrams(sample: DataFrame, order: int) -> pa.Table:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 * _SLICE_BYTES):
            groups = (
                pa.table(batch)
                .group_by(["lang", "held_out"], use_threads=False)
                .aggregate([("text", "list")])
            )
            for lang, held_out, texts in zip(
                groups["lang"], groups["held_out"], groups["text_list"]
            ):
                for ngrams, ngram_ids, _ in _iter_ngrams(
                    decode_utf8(texts.values), order
                ):
                    labels = [
                        pa.repeat(label, len(ngrams)) for label in (lang, held_out)
                    ]
                    columns = [
                        *labels,
                        pack_binary(ngrams, np.arange(len(ngrams) + 1)),
                        np.bincount(ngram_ids),
                    ]
                    yield pa.record_batch(columns, ["lang", "held_out", "gram", "n"])

    partial_counts = sample.mapInArrow(
        count_partition, "lang string, held_out boolean, gram binary, n bigint"
    )
    return (
        partial_counts.groupBy("lang", "held_out", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )


def _build_smoothed_models(counts: pa.Table, order: int) -> LanguageModels:
    levels = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], language))
        ngrams = unpack_binary(lang_counts["gram"], np.uint32).reshape(-1, order)
        levels[language] = kneser_ney.estimate_levels(
            ngrams, np.asarray(lang_counts["n"])
        )
    return LanguageModels(order, levels)


def _calibrate(
    models: LanguageModels, held_out: DataFrame, rejection_rate: float
) -> LanguageModels:
    """Estimate baseline cross-entropies, the rejection threshold and score sharpness from held-out texts."""

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        entropies, char_counts = models.cross_entropies(decode_utf8(texts))
        return [to_vectors(entropies, np.float64), pa.array(char_counts)]

    languages = list(models.levels)
    supported = held_out.filter(col("lang").isin(languages))
    scored = (
        with_text_columns(
            supported, "text", "bits array<double>, length bigint", lambda: score_batch
        )
        .drop("text")
        .toArrow()
    )
    if scored.num_rows < _MIN_CALIBRATION_TEXTS:
        return models
    bits = to_matrix(scored["bits"], len(languages))
    lengths = np.asarray(scored["length"])
    rows = np.arange(scored.num_rows)
    labels = np.asarray(pc.index_in(scored["lang"], pa.array(languages)))

    def log_loss(sharpness: float) -> float:
        return round(
            -np.log(_posterior(bits, lengths, sharpness)[rows, labels] + 1e-6).mean(), 9
        )

    baselines = {
        languages[label]: float(np.median(bits[labels == label, label]))
        for label in np.unique(labels)
    }
    excess = replace(models, usual_bits=baselines).excess(bits, lengths)
    excess = np.where(np.isfinite(excess), excess, 0)
    robust_std = 1.4826 * np.median(np.abs(excess))
    threshold = max(
        np.quantile(excess, 1 - rejection_rate, method="higher"),
        _MIN_DEVIATIONS * robust_std,
    )
    sharpness = float(min(_SHARPNESS_GRID, key=log_loss))
    return replace(
        models, usual_bits=baselines, max_excess=float(threshold), sharpness=sharpness
    )


def _posterior(bits: np.ndarray, lengths: np.ndarray, sharpness: float) -> np.ndarray:
    """Return language probabilities. Evidence scales with sqrt(length) because characters are highly correlated."""
    odds = np.exp2(
        -sharpness
        * np.sqrt(lengths)[:, None]
        * (bits - bits.min(axis=1, keepdims=True))
    )
    return odds / odds.sum(axis=1, keepdims=True)

"""A text embedder trained on the corpus using latent semantic analysis (Deerwester et al., 1990)."""

import hashlib
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, lit

from policyloom.errors import require_positive
from policyloom.matrices import aggregate_matrix, to_matrix, to_vectors
from policyloom.models.words import find_words
from policyloom.scratch import Counted
from policyloom.sources.table import Table

# Number of feature hashing buckets. This bounds the model size: 34 MB at 64 dimensions.
NUM_FEATURES = 2**16

# Texts per TF-IDF batch. Each batch uses a dense matrix over only the words it contains.
_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True, eq=False)
class CorpusEmbedder:
    """Embeds a text as the TF-IDF-weighted sum of its in-vocabulary word vectors (`directions`). Case-insensitive.

    Each array has one row per observed feature, ordered by `features`. `marks` holds a Bloom filter of each
    feature's words, used to detect out-of-vocabulary words even when they hash to an observed feature.
    """

    name: str
    features: np.ndarray
    marks: np.ndarray
    rarity: np.ndarray
    directions: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.directions.shape[1]

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        return np.vstack(
            [
                weights @ self.directions[feature_rows]
                for feature_rows, weights in self.weigh(texts)
            ]
        )

    def weigh(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per batch, the model row indices of its known words and L2-normalized TF-IDF weights for each text."""
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE]
            tokens = find_words(batch)
            word_rows = self._rows_of(tokens.words)
            feature_rows = np.unique(word_rows[word_rows >= 0])
            flat_idx = (
                tokens.text * len(feature_rows)
                + np.searchsorted(feature_rows, word_rows)[tokens.word]
            )
            flat_idx, term_counts = np.unique(
                flat_idx[word_rows[tokens.word] >= 0], return_counts=True
            )
            text_idx, feature_idx = np.divmod(flat_idx, max(len(feature_rows), 1))
            tfidf = np.log1p(term_counts) * self.rarity[feature_rows[feature_idx]]
            weights = np.zeros((len(batch), len(feature_rows)))
            weights[text_idx, feature_idx] = (
                tfidf / np.sqrt(np.bincount(text_idx, tfidf**2))[text_idx]
            )
            yield feature_rows, weights

    def _rows_of(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's row index in the model, or -1 if it is out of vocabulary."""
        if not len(self.features):
            return np.full(len(words), -1)
        features, bloom_masks = _hash_words(words)
        rows = np.minimum(
            np.searchsorted(self.features, features), len(self.features) - 1
        )
        return np.where(
            (self.features[rows] == features)
            & (self.marks[rows] & bloom_masks == bloom_masks),
            rows,
            -1,
        )


def fit_embedder(
    texts: Counted,
    column: str,
    dimensions: int = 64,
    passes: int = 2,
    seed: int = 0,
) -> CorpusEmbedder:
    """Fit an embedder on all the texts in `column`, using no external data.

    The word vectors come from the leading singular vectors of the TF-IDF matrix, computed by randomized subspace
    iteration (Halko et al., 2011). Each pass is one Spark job; the full matrix is never materialized.
    """
    require_positive("passes", passes)
    corpus_df = texts.rows.select(coalesce(column, lit("")).alias("text"))
    features, bloom_filters, doc_freqs = map(
        np.asarray, _collect_feature_stats(corpus_df).columns
    )
    initial_vectors = np.random.default_rng(seed).standard_normal(
        (len(features), dimensions)
    )
    model = CorpusEmbedder(
        "unfinished",
        features,
        bloom_filters,
        np.log((texts.count + 1) / doc_freqs),
        initial_vectors,
    )
    for _ in range(passes if len(features) else 0):
        model = replace(model, directions=_run_subspace_iteration(corpus_df, model))
    # Each training run produces its own embedding space, so the model name must distinguish them in the Gold layer.
    return replace(
        model,
        name=f"corpus-{dimensions}-{hashlib.sha256(model.directions.tobytes()).hexdigest()[:8]}",
    )


def save_embedder(model: CorpusEmbedder, spark: SparkSession, path: str) -> None:
    """Save the model as a table with one row per feature."""
    arrow_table = pa.table(
        {
            "feature": model.features,
            "marks": model.marks,
            "rarity": model.rarity,
            "direction": to_vectors(model.directions, np.float64),
        }
    )
    Table(spark, path).overwrite(
        spark.createDataFrame(arrow_table),
        {"name": model.name, "dimensions": model.dimensions},
    )


def load_embedder(spark: SparkSession, path: str) -> CorpusEmbedder:
    """Load a model written by `save_embedder`, ready for use in a refresh."""
    table = Table(spark, path)
    arrow_table = table.read().toArrow().sort_by("feature")
    arrays = (np.asarray(arrow_table[name]) for name in ("feature", "marks", "rarity"))
    return CorpusEmbedder(
        table.notes["name"],
        *arrays,
        to_matrix(arrow_table["direction"], table.notes["dimensions"]),
    )


def _hash_words(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's feature ID and a mask of its two bits in that feature's 64-bit Bloom filter."""
    hashes = np.fromiter(
        (zlib.crc32(word.encode()) for word in words), np.int64, len(words)
    )
    return hashes % NUM_FEATURES, 1 << (hashes >> 26) | 1 << (hashes >> 20 & 63)


def _collect_feature_stats(corpus_df: DataFrame) -> pa.Table:
    """Collect the ID, Bloom filter and document frequency of each observed feature, sorted by ID."""

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = find_words(batch["text"].to_pylist())
            features, bloom_masks = _hash_words(tokens.words)
            bloom_filters = np.zeros(NUM_FEATURES, np.int64)
            np.bitwise_or.at(bloom_filters, features, bloom_masks)
            text_feature_pairs = pa.array(
                tokens.text.astype(np.int64) * NUM_FEATURES + features[tokens.word]
            ).unique()
            observed, doc_freqs = np.unique(
                np.asarray(text_feature_pairs) % NUM_FEATURES, return_counts=True
            )
            yield pa.record_batch(
                {
                    "feature": observed,
                    "marks": bloom_filters[observed],
                    "texts": doc_freqs,
                }
            )

    by_feature = corpus_df.mapInArrow(
        compute_batch_stats, "feature bigint, marks bigint, texts bigint"
    ).groupBy("feature")
    return by_feature.agg(bit_or("marks"), F.sum("texts")).toArrow().sort_by("feature")


def _run_subspace_iteration(corpus_df: DataFrame, model: CorpusEmbedder) -> np.ndarray:
    """Run one iteration: sum the weighted embeddings of the texts containing each word, then orthonormalize."""
    model_bc = corpus_df.sparkSession.sparkContext.broadcast(vars(model))

    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        embedder = CorpusEmbedder(**model_bc.value)
        for feature_rows, weights in embedder.weigh(batch["text"].to_pylist()):
            acc[feature_rows] += weights.T @ (
                weights @ embedder.directions[feature_rows]
            )

    basis, _ = np.linalg.qr(
        aggregate_matrix(corpus_df, model.directions.shape, accumulate)
    )
    model_bc.unpersist()
    # With fewer features than dimensions the basis has too few columns, so pad it with zeros.
    return np.pad(basis, [(0, 0), (0, model.dimensions - basis.shape[1])])

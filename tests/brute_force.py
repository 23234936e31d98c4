"""NumPy reference implementations of the vector operations, used to verify Spark results."""

import hashlib
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_valid_vector(vector: list | None, dim: int = 64) -> bool:
    return bool(
        vector
        and len(vector) == dim
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def searchable(data_dir: str, model: str | None = None) -> dict[str, dict]:
    return filter_searchable_rows(read(data_dir, "chunk_embeddings"), model, 64)


def filter_searchable_rows(
    gold: list[dict], model: str | None, dim: int
) -> dict[str, dict]:
    latest_rows = {
        row["chunk_key"]: row
        for row in sorted(gold, key=lambda row: row["embedded_at"])
    }
    valid_rows = {
        key: row
        for key, row in latest_rows.items()
        if is_valid_vector(row["embedding"], dim)
    }
    return {
        key: row
        for key, row in valid_rows.items()
        if model in (None, row["embedding_model"])
    }


def read_question_vectors(data_dir: str, table: str) -> dict[int, list]:
    return {
        row["question_id"]: row["query_vector"]
        for row in read(data_dir, table)
        if is_valid_vector(row["query_vector"])
    }


def l2_normalize(vectors) -> np.ndarray:
    matrix = np.array(vectors, float)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


class CosineSimilarities:
    """Pairwise cosine similarities between question vectors and corpus vectors."""

    def __init__(self, questions: dict, corpus: dict):
        self._place = {key: index for index, key in enumerate(corpus)}
        self._scores = dict(
            zip(
                questions,
                l2_normalize(list(questions.values()))
                @ l2_normalize(list(corpus.values())).T,
            )
        )

    def of(self, question, key) -> float:
        return self._scores[question][self._place[key]]

    def kth_best(self, question, k: int, without=None) -> float:
        scores = (
            self._scores[question]
            if without is None
            else np.delete(self._scores[question], self._place[without])
        )
        return np.sort(scores)[::-1][:k][-1]


def words(text: str) -> list[str]:
    runs = groupby(text.lower(), lambda char: unicodedata.category(char)[0] in "LN")
    return ["".join(run) for is_word, run in runs if is_word]


def hash_embed(text: str, dimensions: int) -> list[float]:
    counts = [0.0] * dimensions
    for word in words(text):
        counts[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % dimensions] += 1
    return counts


def nearest_centroid_accuracy(unit_vectors: np.ndarray, labels: np.ndarray) -> float:
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [unit_vectors[labels == label].mean(axis=0) for label in unique_labels]
    )
    distances = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2)
    return (
        distances[np.arange(len(unit_vectors)), label_indices]
        <= distances.min(axis=1) + 1e-9
    ).mean()

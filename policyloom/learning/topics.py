"""Topic clustering of user questions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct
from pyspark.sql.types import DoubleType, IntegerType, LongType

from policyloom.functions.vectors import is_valid_vector
from policyloom.learning.clustering import fit_centroids, nearest_cells
from policyloom.matrices import (
    squared_norms,
    aggregate_matrix,
    sum_rows_by,
    to_matrix,
    normalize_rows,
    with_computed_columns,
)
from policyloom.operators.skew import broadcast_if_small
from policyloom.scratch import checkpoint, checkpoint_and_count


def cluster_questions(
    requests_df: DataFrame, dimensions: int, num_topics: int, seed: int = 0
) -> DataFrame:
    """Return each request's `topic`, `topic_size` and `distance` to the topic mean; `is_example` flags the closest."""
    valid_df = requests_df.filter(is_valid_vector("query_vector", dimensions))
    questions = checkpoint_and_count(valid_df.select("question_id", "query_vector"))
    centroids = fit_centroids(
        questions, "query_vector", dimensions, num_topics, seed, tolerance=0.04
    )

    def assign_topics(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        unit_vectors = normalize_rows(to_matrix(batch["query_vector"], dimensions))
        return unit_vectors, nearest_cells(unit_vectors, centroids)[:, 0]

    def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        unit_vectors, topic_ids = assign_topics(batch)
        nonempty_topics, sums = sum_rows_by(
            topic_ids, np.column_stack([unit_vectors, np.ones(len(unit_vectors))])
        )
        acc[nonempty_topics] += sums

    totals = aggregate_matrix(
        questions.rows, (len(centroids), dimensions + 1), accumulate
    )
    sizes = totals[:, -1].astype(np.int64)
    means = totals[:, :-1] / np.maximum(sizes, 1)[:, None]

    def compute_topic_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        unit_vectors, topic_ids = assign_topics(batch)
        distances = np.sqrt(squared_norms(unit_vectors - means[topic_ids]))
        return {
            "topic": pa.array(topic_ids),
            "topic_size": pa.array(sizes[topic_ids]),
            "distance": pa.array(distances),
        }

    column_types = {
        "topic": IntegerType(),
        "topic_size": LongType(),
        "distance": DoubleType(),
    }
    assigned_df = checkpoint(
        with_computed_columns(questions.rows, column_types, compute_topic_columns).drop(
            "query_vector"
        )
    )
    closest_question_id = min_by(
        "question_id", struct(F.round("distance", 6), "question_id")
    )
    examples_df = assigned_df.groupBy("topic").agg(
        closest_question_id.alias("example_id")
    )
    return assigned_df.join(
        broadcast_if_small(examples_df, len(centroids)), "topic"
    ).select(
        *assigned_df.columns,
        (col("question_id") == col("example_id")).alias("is_example")
    )

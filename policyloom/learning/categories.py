"""Predict a document's category from its embeddings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lit,
    nullif,
    pmod,
    substring,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StringType

from policyloom.functions.text import normalize_label
from policyloom.functions.vectors import mean_vector
from policyloom.matrices import (
    batch_slices,
    to_matrix,
    normalize_rows,
    with_computed_columns,
)
from policyloom.operators.skew import top_n_per_key
from policyloom.scratch import Counted, checkpoint, checkpoint_and_count
from policyloom.sources.table import Table

# Record ids are hashes, so ids starting with these hex digits form an unbiased 3/16 sample of the documents.
TEST_DIGITS = ("0", "1", "2")

# Approximate number of labels broadcast per block. Each extra block costs another pass over the documents.
BLOCK_LABELS = 20_000

# Softmax temperature: this difference in cosine similarity gives a confidence ratio of e between two labels.
_TEMPERATURE = 0.1
_ROWS_AT_ONCE = 512


def build_labelled_documents(chunks: DataFrame, dimensions: int) -> DataFrame:
    """Return one row per document with its mean `embedding`, `label` and `subset` (train, test or unlabelled).

    The label is the normalized category of the document's latest chunk.
    """
    embeddings_df = chunks.groupBy("record_id").agg(
        mean_vector("embedding", dimensions).alias("embedding")
    )
    latest_chunks = top_n_per_key(
        chunks, ["record_id"], [desc("embedded_at"), "chunk_key"], 1
    )
    labels_df = latest_chunks.select(
        "record_id", nullif(normalize_label("category"), lit("")).alias("label")
    )
    subset = (
        when(col("label").isNull(), "unlabelled")
        .when(substring("record_id", 1, 1).isin(*TEST_DIGITS), "test")
        .otherwise("train")
    )
    return labels_df.withColumn("subset", subset).join(embeddings_df, "record_id")


@dataclass(frozen=True)
class CategoryModel:
    """A nearest-centroid classifier: each label's centroid is the mean of its documents' embeddings.

    It trains in a single aggregation and, unlike a regression, performs well with few documents per label.
    """

    centroids: Counted
    dimensions: int

    @classmethod
    def learn(cls, documents: DataFrame, dimensions: int) -> "CategoryModel":
        """Fit the model on the `label` and `embedding` columns of `documents`."""
        centroids = documents.groupBy("label").agg(
            mean_vector("embedding", dimensions).alias("centroid")
        )
        return cls(checkpoint_and_count(centroids), dimensions)

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add the `predicted` label and a `confidence` between 0 and 1; both are null if the model has no labels."""
        initial_columns = {
            "predicted": lit(None).cast("string"),
            "_best": lit(0.0),
            "_total": lit(0.0),
        }
        scored_df = documents.withColumns(initial_columns)
        num_blocks = -(-self.centroids.count // BLOCK_LABELS)
        for block_index in range(num_blocks):
            block = self.centroids.rows.filter(
                pmod(xxhash64("label"), lit(num_blocks)) == block_index
            ).toArrow()
            if len(block):
                scored_df = self._weigh(
                    checkpoint(scored_df) if block_index else scored_df,
                    block.sort_by("label"),
                )
        return scored_df.withColumn("confidence", try_divide("_best", "_total")).drop(
            "_best", "_total"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with one row per label."""
        notes = {"dimensions": self.dimensions, "labels": self.centroids.count}
        Table(spark, path).overwrite(self.centroids.rows, notes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryModel":
        """Load a model written by `save`."""
        table = Table(spark, path)
        return cls(
            Counted(table.read(), table.notes["labels"]), table.notes["dimensions"]
        )

    def _weigh(self, scored_df: DataFrame, block: pa.Table) -> DataFrame:
        """Score a block of centroids, updating each document's best label, its softmax weight and the total weight.

        Ties go to the label that sorts first.
        """
        broadcast_centroids = scored_df.sparkSession.sparkContext.broadcast(
            (
                block["label"].combine_chunks(),
                normalize_rows(to_matrix(block["centroid"], self.dimensions)),
            )
        )

        def classify(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            labels, unit_centroids = broadcast_centroids.value
            unit_vectors = normalize_rows(
                to_matrix(batch["embedding"], unit_centroids.shape[1])
            )
            best_indices = np.empty(len(unit_vectors), np.intp)
            max_weights = np.empty(len(unit_vectors))
            weight_sums = np.empty(len(unit_vectors))
            for rows in batch_slices(len(unit_vectors), _ROWS_AT_ONCE):
                weights = np.exp(unit_vectors[rows] @ unit_centroids.T / _TEMPERATURE)
                best_indices[rows], max_weights[rows], weight_sums[rows] = (
                    weights.argmax(axis=1),
                    weights.max(axis=1),
                    weights.sum(axis=1),
                )
            return {
                "_label": labels.take(best_indices),
                "_peak": pa.array(max_weights),
                "_sum": pa.array(weight_sums),
            }

        output_types = {
            "_label": StringType(),
            "_peak": DoubleType(),
            "_sum": DoubleType(),
        }
        updated_columns = {
            "predicted": expr(
                "if(_peak > _best OR _peak = _best AND _label < predicted, _label, predicted)"
            ),
            "_best": greatest("_best", "_peak"),
            "_total": col("_total") + col("_sum"),
        }
        return (
            with_computed_columns(scored_df, output_types, classify)
            .withColumns(updated_columns)
            .drop(*output_types)
        )

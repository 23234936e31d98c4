"""Dimensionality reduction using principal component analysis (PCA)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from policyloom.matrices import (
    squared_norms,
    aggregate_matrix,
    to_matrix,
    to_vectors,
    with_computed_columns,
)
from policyloom.sources.table import Table


@dataclass(frozen=True)
class Projection:
    """A PCA model: the `mean` to subtract and orthonormal principal axes (`directions`), by decreasing variance."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def learn(
        cls, df: DataFrame, column: str, dimensions: int, components: int
    ) -> "Projection":
        """Fit PCA on the valid vectors in `column`, aggregating their outer products, sum and count in one pass."""
        if not 1 <= components <= dimensions:
            raise ValueError(
                f"components must lie between 1 and {dimensions}, not {components}"
            )

        def accumulate(batch: pa.RecordBatch, acc: np.ndarray) -> None:
            vectors = to_matrix(batch[0], dimensions)
            augmented = np.column_stack([vectors, vectors.any(axis=1)])
            acc += augmented.T @ augmented

        sums = aggregate_matrix(
            df.select(column), (dimensions + 1, dimensions + 1), accumulate
        )
        moments = sums / max(sums[-1, -1], 1)
        mean = moments[-1, :-1]
        _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
        directions = eigenvectors.T[::-1][:components]
        # An eigenvector's sign is arbitrary; making its largest-magnitude entry positive keeps runs comparable.
        largest_entries = np.take_along_axis(
            directions, np.abs(directions).argmax(axis=1, keepdims=True), axis=1
        )
        return cls(mean, directions * np.sign(largest_entries))

    def apply(self, df: DataFrame, column: str) -> DataFrame:
        """Replace `column` with its projection (`reduced`) and squared reconstruction error (`residual`)."""
        mean, directions = self.mean, self.directions

        def project_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            centred = to_matrix(batch[column], len(mean)) - mean
            reduced = centred @ directions.T
            return {
                "reduced": to_vectors(reduced),
                "residual": pa.array(squared_norms(centred - reduced @ directions)),
            }

        return with_computed_columns(
            df,
            {"reduced": ArrayType(FloatType()), "residual": DoubleType()},
            project_batch,
        ).drop(column)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the mean as component 0 and the principal axes as components 1 onwards."""
        vectors = np.vstack([self.mean, self.directions])
        arrow_table = pa.table(
            {
                "component": np.arange(len(vectors)),
                "vector": to_vectors(vectors, np.float64),
            }
        )
        Table(spark, path).overwrite(spark.createDataFrame(arrow_table).coalesce(1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Projection":
        """Load a projection written by `save`."""
        vectors = np.array(
            Table(spark, path)
            .read()
            .toArrow()
            .sort_by("component")["vector"]
            .to_pylist()
        )
        return cls(vectors[0], vectors[1:])

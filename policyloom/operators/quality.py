"""Checks that keep bad rows from moving on to the next layer."""

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    when,
)

from policyloom.errors import DataQualityError, MissingColumnsError
from policyloom.functions import vectors

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Check:
    """The outcome of one quality check."""

    name: str
    passed: bool
    finding: str

    def __str__(self) -> str:
        return f"{self.name} {'passed' if self.passed else 'FAILED'}: {self.finding}"

    def report(self) -> "Check":
        """Log the outcome, as an error if the check failed."""
        logger.log(logging.INFO if self.passed else logging.ERROR, "%s", self)
        return self


def enforce(checks: Iterable[Check]) -> None:
    """Raise `DataQualityError`, naming every check that failed."""
    if failed := [str(check) for check in checks if not check.passed]:
        raise DataQualityError("; ".join(failed))


def require_names(
    present: Collection[str], required: Sequence[str], subject: str
) -> None:
    """Raise `MissingColumnsError`, naming all of the `required` names that are not `present`."""
    if missing := [name for name in required if name not in present]:
        raise MissingColumnsError(f"{subject} lacks {', '.join(missing)}")


def require_columns(
    rows: DataFrame, required: Sequence[str], subject: str
) -> DataFrame:
    """Return `rows`, or fail naming every required column that they lack. Case matters; no job runs."""
    require_names(rows.columns, required, subject)
    return rows


def find_duplicate_keys(
    rows: DataFrame, key: str, written_at: str | None = None
) -> DataFrame:
    """Keys that occur more than once, with their `copies` and, given `written_at`, their distinct `writes`."""
    writes = [count_distinct(written_at).alias("writes")] if written_at else []
    return (
        rows.groupBy(key).agg(count("*").alias("copies"), *writes).filter("copies > 1")
    )


def build_uniqueness_check(subject: str, duplicated_keys: int) -> Check:
    """The check that `subject` has no duplicated keys, given their number."""
    return Check(
        f"Unique keys in {subject}",
        duplicated_keys == 0,
        f"{duplicated_keys} duplicated keys",
    )


def check_unique(rows: DataFrame, key: str, subject: str) -> Check:
    """Check that no value of `key` occurs twice."""
    return build_uniqueness_check(subject, find_duplicate_keys(rows, key).count())


def check_embeddings(gold: DataFrame) -> tuple[int, list[Check]]:
    """Count Gold's rows and check it for repeated keys and null vectors, all in one pass."""
    per_key = gold.groupBy("chunk_key").agg(
        count("*").alias("copies"), count_if(col("embedding").isNull()).alias("nulls")
    )
    rows, repeated, nulls = per_key.agg(
        F.sum("copies"), count_if(col("copies") > 1), F.sum("nulls")
    ).first()
    present = Check("Vectors present in Gold", not nulls, f"{nulls or 0} null vectors")
    return rows or 0, [build_uniqueness_check("Gold", repeated), present]


def summarise_vector_quality(gold: DataFrame, dimensions: int) -> DataFrame:
    """Per model, how many vectors are usable and why the others are not. A row counts under its first fault."""
    vector = col("embedding")
    grades = {
        "null_vectors": vector.isNull(),
        "empty_vectors": size(vector) == 0,
        "wrong_length": size(vector) != dimensions,
        "non_finite": ~vectors.is_finite(vector),
        "zero_vectors": vectors.is_zero(vector),
        "usable_vectors": lit(True),
    }
    graded = gold.withColumn(
        "grade", coalesce(*[when(applies, name) for name, applies in grades.items()])
    )
    measured = graded.withColumn(
        "norm", when(col("grade") == "usable_vectors", vectors.norm(vector))
    )
    counts = measured.groupBy("embedding_model").agg(
        count("*").alias("total_rows"),
        *[count_if(col("grade") == name).alias(name) for name in grades],
        F.min("norm").alias("min_norm"),
        F.max("norm").alias("max_norm"),
    )
    return counts.withColumn("passed", col("usable_vectors") == col("total_rows"))

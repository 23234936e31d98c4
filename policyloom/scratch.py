"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from policyloom.sources.files import FileStore


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="policyloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder under the shared folder. It is removed when the application ends."""
    parent = get_shared_folder(spark)
    return FileStore(spark, parent).make_temporary_folder(parent, label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Like `checkpoint`, but write compressed Parquet so that readers benefit from column pruning."""
    path = f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Counted:
    """A checkpointed DataFrame with its row count and any other aggregates observed during the write."""

    rows: DataFrame
    count: int
    totals: dict[str, Any] = field(default_factory=dict)

    def select(self, *columns: str) -> "Counted":
        return Counted(self.rows.select(*columns), self.count, self.totals)


def checkpoint_and_count(rows: DataFrame, **metrics: Column) -> Counted:
    """Checkpoint `rows`, counting them and evaluating the aggregates in `metrics` in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed_df = checkpoint(
        rows.observe(observation, F.count(lit(1)).alias("_rows"), *aggregates)
    )
    observed = dict(observation.get)
    return Counted(checkpointed_df, observed.pop("_rows"), observed)

"""Helpers for building small test inputs."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from policyloom.jobs.locations import Locations
from policyloom.models.embedders import HashingEmbedder
from policyloom.operators.deliveries import with_keys
from policyloom.sources.table import Table

DELIVERY_SCHEMA = "source_file string, path string, category string, content string, source_path string, ingested_at timestamp"


def day(number: int) -> datetime:
    return datetime(2024, 1, number, tzinfo=timezone.utc)


def make_text(word: str, length: int = 120) -> str:
    return (f"{word} " * length)[:length]


def make_document(name: str, content: str | None, **extra_fields) -> dict:
    return {
        "source_file": name,
        "path": f"hr/{name}",
        "category": "hr",
        "content": content,
        **extra_fields,
    }


def deliveries(spark: SparkSession, *rows: tuple[str, str | None, int]) -> DataFrame:
    """Build a deliveries DataFrame with key columns from `(name, content, ingestion day)` tuples."""
    records = [
        (*make_document(name, content).values(), "landing/file.json", day(number))
        for name, content, number in rows
    ]
    return with_keys(make_dataframe(spark, records, DELIVERY_SCHEMA))


def make_dataframe(spark: SparkSession, rows: Sequence, schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so that reading it launches no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def write_landing_file(
    locations: Locations, name: str, body: dict | list | str
) -> Path:
    path = Path(locations.landing, name)
    path.write_text(body if isinstance(body, str) else json.dumps(body, indent=1))
    return path


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given column expressions (all columns by default) as tuples in a deterministic order."""
    table = (rows.selectExpr(*columns) if columns else rows).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=repr)


def get_file_paths(table: Table) -> set[str]:
    return {path for path, _ in collect_sorted_tuples(table.files())}


@contextmanager
def capture_job_ids(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    job_group, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


def max_avg_shuffle_rows_per_task(spark: SparkSession, job_ids: Sequence[int]) -> float:
    """Return the highest average shuffle read record count per task across the stages of the completed jobs."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = map(context.statusStore().lastStageAttempt, stage_ids)
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )


class RecordingEmbedder(HashingEmbedder):
    """Embedder that records each call to disk, since tasks run in separate processes."""

    def __init__(self, folder: Path, dimensions: int = 16):
        super().__init__(dimensions)
        self._folder = folder / f"calls-{uuid.uuid4().hex}"
        self._folder.mkdir()

    def __call__(self, texts: Sequence[str]):
        (self._folder / uuid.uuid4().hex).write_text(json.dumps(texts))
        return super().__call__(texts)

    @property
    def calls(self) -> list[list[str]]:
        return [json.loads(path.read_text()) for path in self._folder.iterdir()]

    @property
    def texts(self) -> list[str]:
        return sorted(text for call in self.calls for text in call)


class UnreachableEmbedder(HashingEmbedder):
    def __call__(self, texts: Sequence[str]):
        raise ConnectionError("no route to the model")

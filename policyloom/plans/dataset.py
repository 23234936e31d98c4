"""Input dataset access and shared settings for plans."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from policyloom.operators.deliveries import BRONZE_COLUMNS, with_keys
from policyloom.operators.quality import require_columns
from policyloom.operators.questions import resolve_questions
from policyloom.operators.worklist import get_searchable_rows
from policyloom.scratch import create_scratch_folder
from policyloom.session import configure
from policyloom.sources.table import Table

# Dimensions of the stored embeddings, and the current and previous embedding models.
DIMENSIONS = 64
SERVING_MODEL = "enc-v2"
RETIRED_MODEL = "enc-v1"

# Vector dimensions in `offline_embeddings`, a Gold table of hashed word counts.
OFFLINE_DIMENSIONS = 128

# Texts per call for embedders that run locally in the Spark task.
LOCAL_BATCH_SIZE = 512

# Default timestamps, fixed so that plan results are reproducible.
MERGE_TIMESTAMP = datetime(2025, 3, 1, tzinfo=timezone.utc)
REFRESH_TIMESTAMP = datetime(2025, 3, 15, tzinfo=timezone.utc)
QUARTER_START = datetime(2024, 7, 1, tzinfo=timezone.utc)
QUARTER_END = datetime(2024, 10, 1, tzinfo=timezone.utc)


class Dataset:
    """A directory of tables, each stored as a `<name>.parquet` file or directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = configure(spark)
        self._data_dir = data_dir.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def bronze(self) -> DataFrame:
        """Return the delivery log with `record_id` and `content_hash` added."""
        required_columns = [
            name for name in BRONZE_COLUMNS if name not in ("record_id", "content_hash")
        ]
        return with_keys(
            require_columns(self["policy_deliveries"], required_columns, "Bronze")
        )

    def searchable(self, in_place: bool = False) -> DataFrame:
        """Return the searchable Gold rows; see `get_searchable_rows`."""
        return get_searchable_rows(
            self["chunk_embeddings"], DIMENSIONS, in_place=in_place
        )

    def questions(self) -> DataFrame:
        """Return the requests with their question text resolved."""
        return resolve_questions(self["ask_requests"], self["question_presets"])


def make_scratch_table(spark: SparkSession, name: str) -> Table:
    """Return a handle to a table in a new scratch folder, without creating the table."""
    return Table(spark, create_scratch_folder(spark, name))

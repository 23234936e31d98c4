"""Ingest JSON files from the landing zone into the append-only Bronze table."""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, explode, lit, zeroifnull

from policyloom.functions.times import utc_now
from policyloom.jobs.locations import Locations
from policyloom.operators.deliveries import with_keys, with_lineage
from policyloom.operators.fields import (
    ADDED_COLUMNS,
    Field,
    evolve_schema,
    build_field_columns,
    infer_field_types,
)
from policyloom.operators.json_files import REQUIRED_FIELDS, with_documents
from policyloom.operators.quality import require_names
from policyloom.scratch import checkpoint_and_count
from policyloom.session import configure
from policyloom.sources.landing import LandingZone
from policyloom.sources.table import Table
from policyloom.streaming.runner import MicroBatch, run_stream

logger = logging.getLogger(__name__)

# Compacted files are sorted by ingestion time so that incremental reads can skip old files.
BRONZE_ORDER = ("ingested_at", "source_path", "record_id")

# Spark assigns at most 32 files to a task, however small, so without coalescing Bronze would get small files too.
_COALESCE_FACTOR = 16


@dataclass
class BronzeReport:
    """File and row counts for one ingestion run, and the resulting Bronze row count."""

    files: int = 0
    malformed_files: int = 0
    added_rows: int = 0
    total_rows: int = 0


@dataclass(frozen=True)
class Arrivals:
    """Ingestion high-water mark and ordering state of Bronze at a given `revision`.

    `latest` is the maximum batch timestamp, as an ISO string. Every batch after revision `in_order_since`
    has a later timestamp than all preceding batches.
    """

    revision: int
    in_order_since: int
    latest: str | None = None

    @classmethod
    def of(cls, bronze: Table) -> "Arrivals":
        """Load the state from `bronze`. No ordering is assumed for rows written outside the ingestion job."""
        stored = cls(
            **bronze.notes.get("arrivals", {"revision": 0, "in_order_since": 0})
        )
        return (
            stored
            if stored.revision == bronze.revision
            else cls(bronze.revision, bronze.revision, stored.latest)
        )

    def after(self, ingested_at: datetime) -> "Arrivals":
        """Return the state after appending a batch with timestamp `ingested_at`."""
        if (
            self.latest
            and ingested_at.timestamp()
            <= datetime.fromisoformat(self.latest).timestamp()
        ):
            return Arrivals(self.revision + 1, self.revision + 1, self.latest)
        return Arrivals(self.revision + 1, self.in_order_since, ingested_at.isoformat())

    def since(self, previous: "Arrivals") -> Column:
        """Return a predicate for Parquet data skipping that matches at least every row added after `previous`."""
        if previous.latest and self.in_order_since <= previous.revision:
            return col("ingested_at") > datetime.fromisoformat(previous.latest)
        return lit(True)


def ingest(
    spark: SparkSession,
    locations: Locations,
    environment: str = "dev",
    now: datetime | None = None,
    max_files_per_batch: int = 200_000,
) -> BronzeReport:
    """Append all documents from unprocessed landing files to Bronze, creating the table if needed.

    Field types are inferred from the new files only and merged into the table's stored
    schema. Malformed files go to the quarantine table. The ingestion timestamp is `now`, defaulting
    to the time of each batch. Raises `MissingColumnsError` while any required field is missing from
    all landed documents, whether ingested or pending.
    """
    report = BronzeReport()
    landing = LandingZone(
        configure(spark), locations.landing, f"{locations.progress}/odd-names"
    )

    def append_batch(batch: MicroBatch) -> None:
        bronze = Table(spark, locations.bronze)
        quarantine = Table(spark, locations.quarantine)
        if batch.has_reached(bronze):
            return
        ingested_at = now or utc_now()
        is_malformed = col("documents").isNull()
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            batch.rows.rdd.getNumPartitions() // _COALESCE_FACTOR,
        )
        # Opening many small files is expensive, so checkpoint to read and parse them only once.
        parsed_files = checkpoint_and_count(
            with_documents(batch.rows.coalesce(num_partitions)),
            malformed=count_if(is_malformed),
            documents=zeroifnull(F.sum(array_size("documents"))),
        )
        documents_df = _explode_documents(parsed_files.rows)
        stored_fields = get_stored_fields(bronze)
        schema = evolve_schema(
            stored_fields, infer_field_types(documents_df, stored_fields), ingested_at
        )
        if parsed_files.totals["documents"] and not (
            field_names := {field.name for field in schema}
        ).issuperset(REQUIRED_FIELDS):
            # Spark replays a failed batch unchanged, so validation must also consider the files still pending.
            pending_fields = infer_field_types(
                _explode_documents(with_documents(landing.read()))
            )
            require_names(
                field_names.union(pending_fields), REQUIRED_FIELDS, "The landed JSON"
            )

        if parsed_files.totals["malformed"] and not batch.has_reached(quarantine):
            malformed_df = parsed_files.rows.filter(is_malformed).select(
                "source_path", "body"
            )
            quarantine.append(
                with_lineage(malformed_df, environment, ingested_at), batch.receipt
            )
        bronze_df = with_keys(
            with_lineage(
                documents_df.select(*build_field_columns(schema), "source_path"),
                environment,
                ingested_at,
            )
        )
        metadata = {
            "fields": [asdict(field) for field in schema],
            "arrivals": asdict(Arrivals.of(bronze).after(ingested_at)),
        }
        bronze.append(bronze_df, batch.receipt | metadata)
        report.files += parsed_files.count
        report.malformed_files += parsed_files.totals["malformed"]
        report.added_rows += parsed_files.totals["documents"]

    stream_df = landing.stream(max_files_per_batch)
    run_stream(stream_df, f"{locations.progress}/bronze", append_batch)
    if not Table(spark, locations.bronze).exists:
        append_batch(
            MicroBatch(spark.createDataFrame([], stream_df.schema), "without files", 0)
        )
    report.total_rows = Table(spark, locations.bronze).read().count()
    logger.info("Ingested %s: %s", locations.landing, report)
    return report


def get_stored_fields(bronze: Table) -> list[Field]:
    """Return the JSON fields stored in Bronze. For externally created tables, assume one field per data column."""
    if "fields" in bronze.notes:
        return [Field(**field) for field in bronze.notes["fields"]]
    columns = (
        [column for column in bronze.schema if column.name not in ADDED_COLUMNS]
        if bronze.exists
        else []
    )
    return [
        Field(column.name, column.name, [column.dataType.simpleString()])
        for column in columns
    ]


def _explode_documents(files_df: DataFrame) -> DataFrame:
    return files_df.select("source_path", explode("documents").alias("fields"))

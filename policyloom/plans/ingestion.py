"""Plans for ingesting and validating landed files and analyzing the Bronze delivery log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from policyloom.jobs.bronze import ingest
from policyloom.jobs.locations import Locations
from policyloom.operators import deliveries, json_files
from policyloom.operators.fields import DOCUMENT_FIELDS
from policyloom.plans.dataset import REFRESH_TIMESTAMP, Dataset
from policyloom.scratch import create_scratch_folder
from policyloom.sources.landing import file_name, write_landing_files
from policyloom.sources.table import Table


def bronze_ingest(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIMESTAMP
) -> DataFrame:
    """Write the archived JSON files to a landing folder, ingest them into a new Bronze table and return its rows."""
    locations = Locations.under(create_scratch_folder(spark, "ingest"))
    write_landing_files(Dataset(spark, data_dir)["landing_files"], locations.landing)
    ingest(spark, locations, now=now)
    columns = [
        *DOCUMENT_FIELDS,
        "record_id",
        "content_hash",
        "environment",
        "ingested_at",
        "ingestion_date",
    ]
    return (
        Table(spark, locations.bronze)
        .read()
        .select(file_name().alias("file_name"), *columns)
    )


def landing_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed file for malformed JSON and missing required fields before ingestion."""
    return json_files.validate_files(Dataset(spark, data_dir)["landing_files"])


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the landed files, including first-seen timestamps and type conflicts."""
    return json_files.profile_fields(Dataset(spark, data_dir)["landing_files"])


def latest_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivery log, keeping the latest delivery of each document."""
    return deliveries.get_latest_versions(Dataset(spark, data_dir).bronze())


def record_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct documents that share a `record_id` and therefore overwrite each other's history."""
    return deliveries.find_record_id_collisions(Dataset(spark, data_dir).bronze())


def late_delivery_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that the next refresh would overwrite with an older, late-arriving revision."""
    return deliveries.find_late_regressions(Dataset(spark, data_dir).bronze())


def approx_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate document counts, version counts and text lengths per category for capacity planning."""
    return deliveries.profile_corpus(Dataset(spark, data_dir).bronze())

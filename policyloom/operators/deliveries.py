"""The delivery log (Bronze): lineage and key columns, deduplication, and data quality reports."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    percentile_approx,
    struct,
    when,
)

from policyloom.functions import keys
from policyloom.functions.text import fill_missing_category
from policyloom.functions.times import SECOND, micros_between, utc_date, whole
from policyloom.operators.skew import latest_per_key

# Delivery columns required by downstream layers.
BRONZE_COLUMNS = (
    "record_id",
    "content_hash",
    "source_file",
    "path",
    "category",
    "content",
    "source_path",
    "ingested_at",
)

# Deliveries are ordered by ingestion time. The source path and hash only break ties within an ingestion batch.
DELIVERY_ORDER = ("ingested_at", "source_path", "content_hash")

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def with_lineage(documents: DataFrame, environment: str, now: datetime) -> DataFrame:
    """Add the lineage columns `ingested_at`, `ingestion_date` and `environment`."""
    timestamped = documents.withColumn("ingested_at", lit(now))
    return timestamped.withColumns(
        {"ingestion_date": utc_date("ingested_at"), "environment": lit(environment)}
    )


def with_keys(documents: DataFrame) -> DataFrame:
    """Add `record_id` and `content_hash`."""
    return documents.withColumns(
        {"record_id": keys.record_id(), "content_hash": keys.content_hash()}
    )


def get_latest_deliveries(bronze: DataFrame) -> DataFrame:
    """Return each document's most recently ingested delivery, even if its content is empty or an old revision."""
    return latest_per_key(bronze, ["record_id"], DELIVERY_ORDER)


def get_latest_versions(bronze: DataFrame) -> DataFrame:
    """Return each document's latest delivery, with counts of its `deliveries` and distinct `versions`."""
    counts = bronze.groupBy("record_id").agg(
        count("*").alias("deliveries"), count_distinct("content_hash").alias("versions")
    )
    return (
        get_latest_deliveries(bronze).select(*BRONZE_COLUMNS).join(counts, "record_id")
    )


def find_record_id_collisions(bronze: DataFrame) -> DataFrame:
    """Find natural keys (`source_file`, `path`) that share a `record_id` with another key or are entirely null."""
    natural_keys = bronze.groupBy("record_id", "source_file", "path").agg(
        count("*").alias("deliveries"),
        count_distinct("content_hash").alias("versions"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    # Window partitions stay small: they are bounded by the number of ways to split the concatenated key in two.
    key_count = count("*").over(Window.partitionBy("record_id"))
    return (
        natural_keys.withColumn("identities", key_count)
        .filter("identities > 1 OR (source_file IS NULL AND path IS NULL)")
        .select(
            "record_id",
            "source_file",
            "path",
            "identities",
            "deliveries",
            "versions",
            "last_ingested_at",
        )
    )


def find_late_regressions(bronze: DataFrame) -> DataFrame:
    """Find documents whose latest delivery is a late-arriving older revision that differs from the newest one."""
    revision = when(col("revised_at").isNotNull(), struct("revised_at", "content_hash"))
    latest = bronze.groupBy("record_id").agg(
        F.max(struct(*DELIVERY_ORDER, "revised_at")).alias("winning"),
        F.max(revision).alias("newest"),
    )
    regressions = latest.filter(
        "winning.revised_at < newest.revised_at AND winning.content_hash != newest.content_hash"
    )
    return regressions.select(
        "record_id",
        col("winning.content_hash").alias("winning_hash"),
        col("winning.revised_at").alias("winning_revised_at"),
        col("newest.content_hash").alias("newest_hash"),
        col("newest.revised_at").alias("newest_revised_at"),
        whole(micros_between("winning.revised_at", "newest.revised_at"), SECOND).alias(
            "seconds_behind"
        ),
    )


def profile_corpus(bronze: DataFrame) -> DataFrame:
    """Estimate document counts, version counts and text lengths per category in one pass with fixed-size sketches."""
    deliveries = bronze.withColumns(
        {"category": fill_missing_category(), "length": length("content")}
    )
    version_key = concat("record_id", "content_hash")
    quantiles = percentile_approx("length", [0.5, 0.95], 1_000)
    return deliveries.groupBy("category").agg(
        count("*").alias("deliveries"),
        hll_sketch_estimate(hll_sketch_agg("record_id", _SKETCH_BITS)).alias(
            "documents"
        ),
        hll_sketch_estimate(hll_sketch_agg(version_key, _SKETCH_BITS)).alias(
            "versions"
        ),
        quantiles[0].alias("median_length"),
        quantiles[1].alias("p95_length"),
        F.max("length").alias("max_length"),
    )

"""A content-addressed archive of WARC records.

    folder/payloads      deduplicated payloads, keyed and bucketed by SHA-256 `digest`
    folder/headers       each record's exact header, with the `digest` of its payload if it has one
    folder/archive.json  the number of buckets; written last, so it also marks the archive as complete

Digests are verified twice: on write, all payloads with the same digest must be byte-identical, and on
read, each payload must still match its digest.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    format_string,
    length,
    lit,
    raise_error,
    sha1,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from policyloom.llm import warc
from policyloom.llm.documents import non_null_id, encode_utf8
from policyloom.operators.skew import HOT_KEYS, ROWS_PER_LANE, lookup_join
from policyloom.scratch import checkpoint
from policyloom.sources.catalog import quote_literal
from policyloom.sources.files import FileStore

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID_FIELD = "WARC-Page-ID"


def archive_records(records: DataFrame, folder: str) -> None:
    """Write `header` and `payload` rows to a new archive in `folder`, storing all other columns with the header.

    Null payloads are treated as empty, and an existing `digest` column is overwritten. Duplicate rows are preserved.
    """
    hashed_df = records.withColumn("payload", encode_utf8("payload")).withColumn(
        "digest", _address(col("payload"))
    )
    _write(hashed_df.drop("payload"), hashed_df.select("digest", "payload"), folder)


def archive_pages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one WARC record per page to a new archive in `folder`. The payload is the UTF-8 HTML, or empty if null.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the lowest ID is a
    `response` and the others are `revisit` records that refer to it. Null IDs sort last, and ties are broken by
    the lowest record ID. Duplicate rows produce duplicate records. A null URL is written as
    `about:blank`. Other columns are ignored, and empty input produces an empty archive.
    """
    payloads_df = pages_df.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        encode_utf8(html_col).alias("payload"),
    )
    payloads_df = payloads_df.withColumn("digest", _address(col("payload")))
    payload_stats_df = payloads_df.withColumns(
        {"sha1": sha1("payload"), "size": length("payload")}
    ).drop("payload")
    metadata_df = checkpoint(
        payload_stats_df.withColumn(
            "record_id", warc.record_id(col("id"), col("url"), col("digest"))
        )
    )
    first_record = F.min(struct(non_null_id("id"), "record_id"))
    originals_df = metadata_df.groupBy("digest").agg(
        first_record["record_id"].alias("original")
    )

    is_revisit = (col("record_id") != col("original")) & (
        col("size") >= min_revisit_bytes
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        _PAGE_ID_FIELD: col("id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), warc.sha1_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, warc.IDENTICAL_PAYLOAD),
        "WARC-Refers-To": when(is_revisit, col("original")),
    }
    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    header = warc.compose_header(
        fields, format_string(_HTTP_HEADER, "size"), stored_bytes
    )
    headers_df = lookup_join(
        metadata_df, originals_df, "digest", "inner", ["record_id"]
    )
    _write(
        headers_df.select(
            header.alias("header"), when(~is_revisit, col("digest")).alias("digest")
        ),
        payloads_df.select("digest", "payload"),
        folder,
    )


def read_records(
    spark: SparkSession, folder: str, hot_uses: int = ROWS_PER_LANE
) -> DataFrame:
    """Read the archived rows with their `header`, `payload` and original bytes (`record`).

    A bucketed join shuffles the headers but not the payloads. Only payloads referenced more than `hot_uses`
    times are replicated across tasks, to mitigate skew. A missing or corrupted payload raises an error.
    """
    headers_df = spark.read.parquet(f"{folder}/headers")
    payloads_df = _read_payloads(spark, folder)
    hot_payloads_df = payloads_df.filter(col("uses") > hot_uses).orderBy(
        desc("uses"), "digest"
    )
    hot_keys_df = checkpoint(hot_payloads_df.select("digest").limit(HOT_KEYS))
    keyed_df = headers_df.select(struct("*").alias("row"), "digest")
    with_digest_df = keyed_df.filter("digest IS NOT NULL")
    joined_df = with_digest_df.join(broadcast(hot_keys_df), "digest", "left_anti").join(
        payloads_df, "digest", "left"
    )
    if not hot_keys_df.isEmpty():
        skewed_df, lookup_df = (
            df.join(broadcast(hot_keys_df), "digest", "left_semi")
            for df in (with_digest_df, payloads_df)
        )
        salted_df = lookup_join(
            skewed_df,
            lookup_df,
            "digest",
            "left",
            ["row.header"],
            rows_per_lane=hot_uses,
            counted_in="uses",
        )
        joined_df = joined_df.unionByName(salted_df)

    error_message = concat(lit("Missing or altered payload "), F.hex("digest"))
    verified_payload = when(
        _address(col("payload")) == col("digest"), col("payload")
    ).otherwise(raise_error(error_message))
    header_only_df = keyed_df.filter("digest IS NULL").select("row", lit(b""))
    records_df = joined_df.select("row", verified_payload.alias("payload")).union(
        header_only_df
    )
    return (
        records_df.select("row.*", "payload")
        .drop("digest")
        .withColumn("record", warc.record_bytes())
    )


def list_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` for `archive_pages` records.

    Sizes and SHA-1 digests are computed from the payloads. A revisit uses the payload of the record it refers to.
    """
    metadata_df = checkpoint(
        records.select(
            warc.header_field(_PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            warc.header_field("WARC-Type").alias("record_type"),
            coalesce(
                warc.header_field("WARC-Refers-To"), warc.header_field("WARC-Record-ID")
            ).alias("original"),
            length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("sha1"),
        )
    )
    responses_df = (
        metadata_df.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "holder")
    )
    pages_df = metadata_df.select("page_id", "record_type", "original")
    return lookup_join(
        pages_df, responses_df.distinct(), "original", "left", ["page_id"]
    ).select(
        "page_id",
        "payload_bytes",
        warc.sha1_base32(col("sha1")).alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("holder")).alias("refers_to"),
    )


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _write(headers_df: DataFrame, payloads_df: DataFrame, folder: str) -> None:
    spark = headers_df.sparkSession
    file_store = FileStore(spark, folder)
    headers_df.write.parquet(f"{folder}/headers", compression="zstd")

    # Each set holds one payload unless digests collide. Partial aggregation also deduplicates before the shuffle.
    deduplicated_df = payloads_df.groupBy("digest").agg(
        collect_set("payload").alias("variants"), count("*").alias("uses")
    )
    collision_error = raise_error(
        concat(lit("Different payloads share the digest "), F.hex("digest"))
    )
    unique_payload = when(size("variants") == 1, col("variants")[0]).otherwise(
        collision_error
    )
    # With one bucket per shuffle partition, the aggregation leaves each bucket in a single task.
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(key)) for key in config_keys)
    with _temp_external_table(spark) as table:
        writer = deduplicated_df.select(
            "digest", unique_payload.alias("payload"), "uses"
        ).write.bucketBy(num_buckets, "digest")
        writer.saveAsTable(
            table,
            "parquet",
            path=file_store.qualified(f"{folder}/payloads"),
            compression="zstd",
        )
    file_store.publish_text(
        f"{folder}/archive.json", json.dumps({"buckets": num_buckets})
    )


def _read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    file_store = FileStore(spark, folder)
    num_buckets = int(
        json.loads(file_store.read_text(f"{folder}/archive.json"))["buckets"]
    )
    location = quote_literal(file_store.qualified(f"{folder}/payloads"))
    with _temp_external_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} (digest binary, payload binary, uses bigint) USING parquet "
            f"CLUSTERED BY (digest) INTO {num_buckets} BUCKETS LOCATION {location}"
        )
        return spark.table(table)


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a name for an external table that is dropped on exit, keeping its files. Spark bucketing needs a table."""
    name = f"payloads_{uuid.uuid4().int}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")

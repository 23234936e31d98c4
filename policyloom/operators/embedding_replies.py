"""Embedding endpoint call logs: parsing replies, recovering vectors and planning retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    exists,
    floor,
    forall,
    inline,
    lit,
    posexplode,
    schema_of_variant,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from policyloom.functions import json_values
from policyloom.functions.vectors import is_valid_vector
from policyloom.operators.chunking import CHUNK_COLUMNS
from policyloom.operators.embedding import GOLD_COLUMNS, TIMEOUT_PATTERN
from policyloom.operators.skew import latest_per_key, lookup_join
from policyloom.session import configure

_DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_embedding_replies(calls: DataFrame) -> DataFrame:
    """Return one row per call and chunk, with the call's `status` and, if it is `ok`, the chunk's `embedding`.

    Vectors are read from `data`, falling back to `predictions`, and matched to chunks by position. The
    other statuses are `call_failed`, `bad_json`, `bad_item` and `count_mismatch`.
    """
    configure(calls.sparkSession)
    reply, vectors = col("reply"), col("vectors")
    items = coalesce(
        json_values.as_array(
            _non_empty_array_or_fallback(reply, "$.data", "$.predictions")
        ),
        F.array(),
    )
    status = (
        when(col("response").isNull(), "call_failed")
        .when(json_values.as_object(reply).isNull(), "bad_json")
        .when(exists(vectors, lambda vector: vector.isNull()), "bad_item")
        .when(size(vectors) != size("chunk_keys"), "count_mismatch")
        .otherwise("ok")
    )
    parsed_calls = (
        latest_per_key(calls, ["call_id"], ["called_at"])
        .withColumn("reply", json_values.parse_strict(col("response")))
        .withColumn("vectors", transform(items, _extract_vector))
        .withColumn("status", status)
    )
    embeddings = when(col("status") == "ok", vectors).otherwise(F.array())
    pairs = arrays_zip(
        col("chunk_keys").alias("chunk_key"), embeddings.alias("embedding")
    )
    return parsed_calls.select("*", posexplode(pairs).alias("item_no", "pair")).select(
        "call_id",
        "item_no",
        "pair.chunk_key",
        "status",
        "pair.embedding",
        "embedding_model",
        "called_at",
    )


def validate_replies(
    replies: DataFrame, live_chunks: DataFrame, dimensions: int
) -> DataFrame:
    """Join parsed `replies` to `live_chunks` and add a `rejection` reason, which is null for usable vectors."""
    joined = lookup_join(
        replies, live_chunks.select(*CHUNK_COLUMNS), "chunk_key", "left", ["call_id"]
    )
    rejection = (
        when(col("status") != "ok", col("status"))
        .when(~is_valid_vector("embedding", dimensions), "unusable_vector")
        .when(col("record_id").isNull(), "chunk_not_live")
    )
    return joined.withColumn("rejection", rejection)


def recover_gold_rows(validated_replies: DataFrame, gold: DataFrame) -> DataFrame:
    """Build Gold upserts from each chunk's latest valid reply, if newer; `action` is `inserted` or `updated`."""
    valid_replies = validated_replies.filter(col("rejection").isNull())
    latest_replies = latest_per_key(
        valid_replies, ["chunk_key"], ["called_at", "call_id", "item_no"]
    )
    gold_timestamps = gold.groupBy("chunk_key").agg(
        F.max("embedded_at").alias("stored_at")
    )
    return (
        latest_replies.join(gold_timestamps, "chunk_key", "left")
        .filter("stored_at IS NULL OR called_at > stored_at")
        .withColumn("embedded_at", col("called_at"))
        .select(
            *GOLD_COLUMNS,
            when(col("stored_at").isNull(), "inserted")
            .otherwise("updated")
            .alias("action"),
        )
    )


def build_retry_batches(calls: DataFrame) -> DataFrame:
    """Split timed-out calls into two `retry` batches; tag other failures `single_timeout` or `other_error`, unsplit."""
    keys = col("chunk_keys")
    mid = floor(size(keys) / 2).cast("int")
    is_timeout = col("error_text").rlike(TIMEOUT_PATTERN)

    def build_batch(number: int, action: str, chunk_keys: Column) -> Column:
        return struct(
            lit(number).alias("piece"),
            lit(action).alias("action"),
            chunk_keys.alias("chunk_keys"),
        )

    split_batches = F.array(
        build_batch(1, "retry", F.slice(keys, 1, mid)),
        build_batch(2, "retry", F.slice(keys, mid + 1, size(keys))),
    )
    batches = (
        when(~is_timeout, F.array(build_batch(0, "other_error", keys)))
        .when(mid == 0, F.array(build_batch(0, "single_timeout", keys)))
        .otherwise(split_batches)
    )
    failed_calls = (
        calls.filter(col("error_text").isNotNull())
        .select("call_id", "chunk_keys", "error_text")
        .distinct()
    )
    return failed_calls.select("call_id", inline(batches)).withColumn(
        "batch_size", size("chunk_keys")
    )


def _non_empty_array_or_fallback(value: Column, path: str, fallback: str) -> Column:
    """Return the variant at `path` if it is a non-empty array, otherwise the variant at `fallback`."""
    has_items = json_values.get_variant(value, f"{path}[0]").isNotNull()
    return when(has_items, json_values.get_variant(value, path)).otherwise(
        json_values.get_variant(value, fallback)
    )


def _extract_vector(item: Column) -> Column:
    """Return the item's vector, or null if it is not a non-empty array of numbers or numeric strings."""

    def parse_floats(array: Column) -> Column:
        # The cast alone would also accept booleans and strings such as "NaN".
        is_numeric = schema_of_variant(array).rlike("^ARRAY<(DECIMAL|DOUBLE|BIGINT)")
        texts = try_variant_get(array, "$", "array<string>")
        is_numeric_text = forall(texts, lambda text: text.rlike(_DECIMAL_NUMBER))
        return when(
            is_numeric | is_numeric_text,
            try_variant_get(array, "$", "array<double>").cast("array<float>"),
        )

    def null_if_incomplete(vector: Column) -> Column:
        return when(
            (size(vector) > 0) & forall(vector, lambda value: value.isNotNull()), vector
        )

    raw_vector = _non_empty_array_or_fallback(item, "$.embedding", "$.embeddings")
    return json_values.evaluate_once(
        json_values.evaluate_once(raw_vector, parse_floats), null_if_incomplete
    )

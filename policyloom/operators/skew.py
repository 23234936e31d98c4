"""Ranking, joins and running aggregates for data with skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from policyloom.scratch import Counted, checkpoint, checkpoint_and_count

# Maximum number of narrow rows (keys and other short values) to broadcast: about 100 MB.
BROADCAST_ROWS = 500_000

# Maximum number of keys to broadcast per batch. Each broadcast is collected on the driver, and batches run indefinitely.
BATCH_BROADCAST_ROWS = 20_000

# Maximum number of 8-byte key hashes to broadcast: about 150 MB as a hash table.
SIEVE_KEYS = 4_000_000

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_LANE = 250_000

# Maximum number of keys to salt. Any key beyond this limit has less than 0.01% of the rows.
HOT_KEYS = 10_000

# By default, Spark applies a window group limit before the shuffle only for limits up to this value.
GROUP_LIMIT = 1_000


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank: str = "_rank",
) -> DataFrame:
    """Return the first `count` rows per key, sorted by `order` and numbered from 1 in the `rank` column.

    Spark plans a filter on `row_number` as a group limit on both sides of the shuffle, so each
    input task sends at most `count` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(col(rank) <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values."""
    return top_n_per_key(rows, keys, [desc(name) for name in order_by], 1).drop("_rank")


def latest_per_key_low_shuffle(
    rows: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `latest_per_key`, shuffling only the key column and the rows with duplicate keys.

    Intended for wide rows with few duplicates. `rows` is scanned three times, once for the key column
    only, so it should be a materialised table.
    """
    duplicate_keys = checkpoint_and_count(
        rows.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.count > BROADCAST_ROWS:
        return latest_per_key(rows, [key], order_by)
    if not duplicate_keys.count:
        return rows
    unique_rows, duplicate_rows = (
        rows.join(broadcast(duplicate_keys.rows), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(latest_per_key(duplicate_rows, [key], order_by)).select(
        *rows.columns
    )


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known row `count` is at most `BROADCAST_ROWS`."""
    return broadcast(keys) if count <= BROADCAST_ROWS else keys


def broadcast_if_small_else_shuffle(keys: DataFrame, count: int) -> DataFrame:
    """Broadcast small inputs to per-batch joins; otherwise force a sort-merge join, regardless of Spark's estimates."""
    return broadcast(keys) if count <= BATCH_BROADCAST_ROWS else keys.hint("merge")


def prefilter_by_key_hash(rows: DataFrame, target_keys: Counted, key: str) -> DataFrame:
    """Prefilter `rows` with a broadcast semi join on key hashes to reduce the input to a later shuffle and exact join.

    Hash collisions can cause false positives. If `target_keys` is too large to broadcast, `rows` is returned unchanged.
    """
    if target_keys.count > SIEVE_KEYS:
        return rows
    hashes = broadcast(target_keys.rows.select(xxhash64(key).alias("_wanted")))
    return rows.join(hashes, xxhash64(key) == col("_wanted"), "left_semi")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    salt_cols: Sequence[str],
    lookup_count: int | None = None,
    keys_like: DataFrame | None = None,
    rows_per_lane: int = ROWS_PER_LANE,
    counted_in: str | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup` with one row per key.

    A narrow lookup whose `lookup_count` is known and small is broadcast. Otherwise, hot keys are
    salted with a hash of `salt_cols`, and only their lookup rows are replicated, once per salt
    bucket. The salt is deterministic, so a retried task assigns rows to the same buckets.
    Hot keys are detected in `rows`, or in `keys_like`, an optional cheaper source with a similar key distribution.
    If the lookup already has per-key row counts, pass that column's name as `counted_in`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if lookup_count is not None and lookup_count <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)

    key_counts = (
        lookup
        if counted_in
        else (rows if keys_like is None else keys_like).groupBy(key).count()
    )
    bucket_counts = key_counts.select(
        key, ceil(col(counted_in or "count") / rows_per_lane).alias("_lanes")
    )
    hot_keys = broadcast(
        bucket_counts.filter("_lanes > 1").orderBy(desc("_lanes"), key).limit(HOT_KEYS)
    )
    num_buckets = coalesce("_lanes", lit(1))
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        "_lane", pmod(xxhash64(*salt_cols), num_buckets)
    )
    salted_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted_rows.drop("_lanes")
        .join(salted_lookup.drop("_lanes"), [key, "_lane"], how)
        .drop("_lane")
    )


def with_running_aggregates(
    rows: DataFrame,
    key: str,
    timestamp_micros: Column,
    greatest: Mapping[str, Column],
    count: str | None = None,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over each key's preceding rows without moving the whole key to one partition.

    `greatest` maps output column names to expressions whose maximum is taken over the preceding rows,
    and `count` names a column for the number of preceding rows. Rows are ordered by `timestamp_micros`,
    with ties broken by `then_by`. Without `then_by`, tied rows do not precede one another.

    Rows are range-partitioned into roughly equal sizes, so a key is split even within a burst of events. One
    window runs within each of a key's partitions, and another over one summary row per partition.
    """
    partitioned = rows.withColumn("_at", timestamp_micros).repartitionByRange(
        key, "_at", *then_by
    )
    with_partition_id = checkpoint(
        partitioned.withColumn("_slice", spark_partition_id())
    )
    partition_stats = with_partition_id.groupBy(key, "_slice").agg(
        F.count("*").alias("_count"),
        *[F.max(value).alias(f"_max_{name}") for name, value in greatest.items()],
    )
    preceding_partitions = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = partition_stats.select(
        key,
        "_slice",
        coalesce(F.sum("_count").over(preceding_partitions), lit(0)).alias("_count"),
        *[
            F.max(f"_max_{name}").over(preceding_partitions).alias(f"_max_{name}")
            for name in greatest
        ],
    )

    window = Window.partitionBy(key, "_slice").orderBy("_at", *then_by)
    preceding_rows = (window.rowsBetween if then_by else window.rangeBetween)(
        Window.unboundedPreceding, -1
    )
    running_cols = [
        F.greatest(F.max(value).over(preceding_rows), f"_max_{name}").alias(name)
        for name, value in greatest.items()
    ]
    if count:
        running_cols.append(
            (F.count("*").over(preceding_rows) + col("_count")).alias(count)
        )
    return with_partition_id.join(prefix_stats, [key, "_slice"]).select(
        *rows.columns, *running_cols
    )


def build_key_range_filter(keys: DataFrame, key: str, low: int, high: int) -> Column:
    """Build a predicate of at most 33 ranges on an integer `key`, covering all `keys` from `low` to `high`.

    Range predicates are pushed down to Parquet statistics, so a table range-partitioned by `key` skips unrelated files.
    """
    ranges = keys.groupBy(shiftright(key, max((high - low).bit_length() - 5, 0))).agg(
        F.min(key), F.max(key)
    )
    return expr(
        " OR ".join(
            f"{key} >= {min_key}L AND {key} <= {max_key}L"
            for _, min_key, max_key in ranges.collect()
        )
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if a scan is too small to keep every core busy. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )

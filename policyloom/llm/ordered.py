"""Search and row numbering over a global ordering, using only Spark built-ins and no single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    last,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    substring,
    when,
)

from policyloom.llm.documents import in_hash_sample
from policyloom.scratch import checkpoint, checkpoint_and_count

# Range boundaries are chosen from a sample of about this many keys per range, truncated to this many bytes.
_KEYS_PER_RANGE = 32
_BOUNDARY_BYTES = 512


def literal_array(
    values: Sequence[int] | Sequence[bytes], element_type: str = "bigint"
) -> Column:
    """Build an array literal with a single `F.expr` call, regardless of its length."""
    literals = (
        f"X'{value.hex()}'" if isinstance(value, bytes) else f"{value}L"
        for value in values
    )
    return expr(f"array({', '.join(literals)})").cast(f"array<{element_type}>")


def search_sorted(
    value: Column,
    sorted_values: Sequence[int] | Sequence[bytes],
    element_type: str = "bigint",
) -> Column:
    """Count the elements of ascending `sorted_values` that are at most `value`, using binary search."""
    constants = literal_array(sorted_values, element_type)
    steps = literal_array(
        [2**power for power in reversed(range(len(sorted_values).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda n, step: when(get(constants, n + step - 1) <= value, n + step).otherwise(
            n
        ),
    )


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join `points` (`key`, `point`) to `prefixes` (`key`, `value`) where the point key starts with the prefix key.

    The strings that start with a prefix form an interval, and any two such intervals are nested or disjoint.
    A sweep line processes points and interval endpoints in sorted order. The running sum of open and close events
    gives the depth of the stack of active prefixes, and each stack level holds the prefix most recently opened at
    that level. The sweep is partitioned into key ranges (`slab`) of roughly equal size. Each interval is replicated
    to every range it overlaps, so ranges are independent. Keys must be unique on each side.
    """
    key = make_valid_utf8("key").cast("binary")
    open_events = prefixes.select(key.alias("key"), lit(1).alias("step"), "value")
    events = checkpoint_and_count(
        open_events.unionByName(
            points.select(key.alias("key"), lit(0).alias("step"), "point"),
            allowMissingColumns=True,
        )
    )
    num_ranges = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = events.rows.filter(
        in_hash_sample(col("key"), _KEYS_PER_RANGE * num_ranges / max(events.count, 1))
    )
    keys = sorted(
        bytes(row[0])
        for row in sampled.select(substring("key", 1, _BOUNDARY_BYTES)).collect()
    )
    boundaries = keys[_KEYS_PER_RANGE::_KEYS_PER_RANGE]

    # Byte 0xFF never occurs in UTF-8, so this sorts after every string that starts with the key.
    upper_bound = concat("key", lit(b"\xff"))
    first_range, last_range = (
        search_sorted(bound, boundaries, "binary")
        for bound in (col("key"), upper_bound)
    )
    range_ids = when(col("step") == 1, sequence(first_range, last_range)).otherwise(
        array(first_range)
    )
    replicated = events.rows.withColumn("slab", explode(range_ids))
    close_events = replicated.filter("step = 1").select(
        "slab", upper_bound.alias("key"), lit(-1).alias("step")
    )

    def running_window(*cols: str) -> Window:
        return (
            Window.partitionBy(*cols)
            .orderBy("key", desc("step"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    with_depth = replicated.unionByName(
        close_events, allowMissingColumns=True
    ).withColumn("height", F.sum("step").over(running_window("slab")))
    levels = sequence(when(col("step") == 1, col("height")).otherwise(1), "height")
    with_levels = with_depth.filter("step >= 0 AND height > 0").withColumn(
        "level", explode(levels)
    )
    active_value = last("value", ignorenulls=True).over(running_window("slab", "level"))
    return (
        with_levels.withColumn("value", active_value)
        .filter("step = 0")
        .select("point", "value")
    )


def with_row_number(
    df: DataFrame, group_col: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group as `output_col`. Intended for a few groups of any size.

    Rows are numbered within range partitions, then offset by the group's row count in earlier partitions.
    The broadcast offset table has at most one row per partition plus one per group.
    """
    partitioned = df.repartitionByRange(group_col, *order_cols).sortWithinPartitions(
        group_col, *order_cols
    )
    indexed = checkpoint(
        partitioned.withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(group_col, "_part").agg(
        count("*").alias("rows"), F.min("_row").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(group_col).orderBy("_part")
    ) - col("rows")
    offsets = broadcast(
        partition_stats.select(
            group_col, "_part", (preceding_rows - col("first")).alias("_shift")
        )
    )
    return indexed.join(offsets, [group_col, "_part"]).select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )

"""Change data feeds computed by diffing two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

# Values of the `change_type` column in a change feed.
INSERT = "insert"
DELETE = "delete"
BEFORE_UPDATE = "update_preimage"
AFTER_UPDATE = "update_postimage"


def join_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two snapshots on `keys` into `old` and `new` structs, null where the key is missing.

    Both snapshots must have one row per key. The structs contain the non-key columns of `old`.
    """
    values = struct(*[name for name in old.columns if name not in keys])
    return old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row changes from `old` to `new`, tagged with a `change_type`. Value comparison is null-safe."""

    def build_change(change_type: str, side: str) -> Column:
        return struct(lit(change_type).alias("change_type"), col(side).alias("values"))

    change_records = (
        when(col("old").isNull(), array(build_change(INSERT, "new")))
        .when(col("new").isNull(), array(build_change(DELETE, "old")))
        .otherwise(
            array(build_change(BEFORE_UPDATE, "old"), build_change(AFTER_UPDATE, "new"))
        )
    )
    changed_rows = join_snapshots(old, new, keys).filter("NOT old <=> new")
    return changed_rows.select(*keys, inline(change_records)).select(
        *keys, "change_type", "values.*"
    )

"""Upsert rows into a table by key."""

from collections.abc import Sequence

from pyspark.sql import Column

from policyloom.jobs.compaction import DEFAULT_UPKEEP
from policyloom.operators.skew import broadcast_if_small
from policyloom.scratch import Counted
from policyloom.sources.table import CommitMetadata, Table


def upsert(
    table: Table,
    updates: Counted,
    keys: Sequence[str],
    notes: CommitMetadata = None,
    cluster_by: Sequence[str] = (),
    among: Column | str = "true",
) -> Table:
    """Upsert `updates`, which must be unique on `keys`. An existing table is left untouched if `updates` is empty.

    Accumulated small files are compacted, sorted by `cluster_by` (default: `keys`). `among` is a predicate
    used for file skipping; every row to be replaced must satisfy it.
    """
    if table.exists and not updates.count:
        return table
    update_keys = broadcast_if_small(updates.rows.select(*keys), updates.count)
    table.merge(
        affected=lambda df: df.filter(among).join(update_keys, list(keys), "left_semi"),
        change=lambda df: df.join(update_keys, list(keys), "left_anti"),
        added=updates.rows,
        notes=notes,
    )
    DEFAULT_UPKEEP.apply(table, cluster_by or keys)
    return table

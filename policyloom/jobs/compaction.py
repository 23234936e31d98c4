"""Small-file compaction for tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from policyloom.errors import require_positive
from policyloom.scratch import checkpoint
from policyloom.sources.table import Table

logger = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20

# Maximum number of files compacted per pass, smallest first.
FILES_PER_PASS = 10_000

# Approximate sort slice size as a fraction of the target size. Output is never split into smaller files than this.
_LEAST_TASK_SHARE = 1 / 32


@dataclass(frozen=True)
class CompactionReport:
    """File count and total size in bytes before and after compaction."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


@dataclass(frozen=True)
class CompactionPolicy:
    """File sizing policy for tables written by jobs. Files under half of `target_bytes` are considered small."""

    target_bytes: int = TARGET_BYTES
    max_small_files: int = 32

    def __post_init__(self) -> None:
        require_positive("target_bytes", self.target_bytes)
        require_positive("max_small_files", self.max_small_files)

    def apply(self, table: Table, cluster_by: Sequence[str]) -> None:
        """If the table has too many small files, compact them up to about the target size, preserving all rows.

        Rows are range-partitioned and sorted by `cluster_by`, so later merges read few files per document. Include
        enough columns to distinguish rows, so that a skewed document is split across files like any other range.
        Other files are untouched, the table stays readable throughout, and each partition keeps at least one file.
        If compacting the files that are much smaller than the rest is sufficient, only those are rewritten.

        Each file is written by one task, so up to half of the small-file budget is used to parallelize the write or
        to skip files larger than all smaller ones combined. Rows are shuffled and sorted in slices whose size does
        not grow with the table; the slices are checkpointed to the shared scratch directory, then coalesced into files.
        """
        partition_columns = table.partition_by
        order = [*table.partition_by, *cluster_by]
        use_slices = True
        while (files_before := table.file_count) > self.max_small_files:
            small_files_df = (
                table.files()
                .filter(2 * col("bytes") < self.target_bytes)
                .orderBy("bytes")
            )
            sizes = dict(small_files_df.limit(FILES_PER_PASS).collect())
            if len(sizes) <= min(self.max_small_files, FILES_PER_PASS - 1):
                return
            # A task whose range spans a partition boundary writes a file in each partition.
            num_boundaries = (
                table.read(sizes).select(*partition_columns).distinct().count() - 1
                if partition_columns
                else 0
            )
            selected_files, max_tasks = _plan_compaction(
                sizes, self.max_small_files, num_boundaries
            )
            num_full_files = (
                sum(sizes[file] for file in selected_files) / self.target_bytes
            )
            parallelism = min(num_full_files / _LEAST_TASK_SHARE, max_tasks)
            num_tasks = int(max(1, num_full_files, parallelism))
            if num_tasks + num_boundaries < len(selected_files):
                slices_per_task = (
                    round(num_full_files / _LEAST_TASK_SHARE / num_tasks)
                    if use_slices
                    else 1
                )
                compacted_df = _range_partition_and_sort(
                    table.read(selected_files), order, num_tasks, slices_per_task
                )
                # Spark would sort a partitioned write by the partition columns only, which may lose the clustering.
                compacted_df = (
                    compacted_df.sortWithinPartitions(*order)
                    if partition_columns
                    else compacted_df
                )
                table.replace_files(selected_files, compacted_df, changes_rows=False)
                # If storage reports block locality, Spark coalesces slices by host, so tasks span more partitions.
                if (
                    slices_per_task > 1
                    and table.file_count
                    > files_before - len(selected_files) + num_tasks + num_boundaries
                ):
                    use_slices = False
                    continue
            if table.file_count >= files_before:
                return


DEFAULT_UPKEEP = CompactionPolicy()


def compact(
    table: Table, cluster_by: Sequence[str], target_bytes: int = TARGET_BYTES
) -> CompactionReport:
    """Compact all of the table's small files using `CompactionPolicy.apply`, and report before and after stats."""

    def get_file_stats() -> tuple[int, int]:
        return table.files().agg(F.count("*"), zeroifnull(F.sum("bytes"))).first()

    stats_before = get_file_stats()
    CompactionPolicy(target_bytes, max_small_files=1).apply(table, cluster_by)
    report = CompactionReport(*stats_before, *get_file_stats())
    logger.info("Compacted %s: %s", table.path, report)
    return report


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[str], num_tasks: int, slices_per_task: int
) -> DataFrame:
    """Split `rows` into `num_tasks` sorted ranges. Each is sorted in slices that its task reads sequentially."""
    sorted_df = rows.repartitionByRange(
        num_tasks * max(slices_per_task, 1), *order
    ).sortWithinPartitions(*order)
    # Without the checkpoint, Spark would fetch and sort all of a range's slices in the task that coalesces them.
    return (
        checkpoint(sorted_df).coalesce(num_tasks) if slices_per_task > 1 else sorted_df
    )


def _plan_compaction(
    sizes: Mapping[str, int], max_files: int, num_boundaries: int
) -> tuple[list[str], int]:
    """Return the files in `sizes` to compact so that at most `max_files` remain, and the maximum task count."""
    file_budget = max(max_files - num_boundaries, 0)
    # Weight the mean by file size so that many tiny files do not skew it.
    weighted_mean_size = sum(size * size for size in sizes.values()) / sum(
        sizes.values()
    )
    tiny_files = [file for file, size in sizes.items() if 2 * size < weighted_mean_size]
    remaining_budget = file_budget - (len(sizes) - len(tiny_files))
    selected_files = _select_files_to_merge(sizes, file_budget // 2)
    if remaining_budget > 1 and 2 * num_boundaries < len(tiny_files) < len(
        selected_files
    ):
        # Reserve half of the remaining budget for later writes, unless a task's output would exceed the weighted mean.
        min_tasks = ceil(sum(sizes[file] for file in tiny_files) / weighted_mean_size)
        return tiny_files, min(max(remaining_budget // 2, min_tasks), remaining_budget)
    return selected_files, file_budget // 2 - (len(sizes) - len(selected_files))


def _select_files_to_merge(sizes: Mapping[str, int], max_skipped: int) -> list[str]:
    """Select files from `sizes`, skipping up to `max_skipped` of the largest if each exceeds the selected total."""
    files = sorted(sizes, key=sizes.get)
    total_bytes = 0
    for count, file in enumerate(files):
        if count >= max(len(files) - max_skipped, 2) and sizes[file] > total_bytes:
            return files[:count]
        total_bytes += sizes[file]
    return files

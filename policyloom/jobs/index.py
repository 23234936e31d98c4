"""Build the persisted vector index, sync it with Gold and search it."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, floor, lit

from policyloom.functions.vectors import is_valid_vector
from policyloom.jobs.compaction import CompactionPolicy
from policyloom.learning.clustering import count_per_cell, assign_cells
from policyloom.matrices import to_matrix, to_vectors
from policyloom.operators import changes
from policyloom.operators.layers import get_index_status
from policyloom.operators.quality import Check
from policyloom.operators.skew import (
    broadcast_if_small_else_shuffle,
    broadcast_if_small,
    latest_per_key,
    prefilter_by_key_hash,
)
from policyloom.operators.worklist import get_latest_embeddings, get_searchable_rows
from policyloom.scratch import Counted, checkpoint, checkpoint_and_count
from policyloom.search.cells import (
    DEFAULT_CELL_OPTIONS,
    CellIndex,
    CellOptions,
    cell_sizes,
)
from policyloom.search.ranking import Ranking
from policyloom.sources.table import CommitMetadata, Table

logger = logging.getLogger(__name__)

# Columns the index copies from Gold.
ENTRY_COLUMNS = ("chunk_key", "source_file", "category", "embedding_model", "embedding")

# The partition that holds pending changes. They are merged into the base partitions once they exceed this
# fraction of the entries, which amortizes the rewrite cost over many changes.
_PENDING_SHELF = -2
_MAX_PENDING_SHARE = 0.25

# Compact the pending partition after this many writes.
_MAX_PENDING_WRITES = 64


@dataclass(frozen=True)
class IndexLayout:
    """Index layout settings: cell options, target rows per partition, and whether entries store the chunk text."""

    cells: CellOptions = DEFAULT_CELL_OPTIONS
    shelf_rows: int = 25_000
    with_text: bool = False

    @property
    def columns(self) -> list[str]:
        return [*ENTRY_COLUMNS, *["chunk"] * self.with_text]


DEFAULT_LAYOUT = IndexLayout()


@dataclass(frozen=True)
class SyncReport:
    """Number of entries inserted, updated and deleted by a sync."""

    inserted: int
    updated: int
    deleted: int


class VectorIndex:
    """An inverted file (IVF) index under `path`: cell centroids plus an `entries` table partitioned by `shelf`.

    Each partition holds one cell, so a cell can be read on its own. Cells too small to justify their own file
    share a partition, sorted by cell. Changes are appended to a separate pending partition and override the
    base partitions until they are merged in (merge-on-read), so always access the entries through `read`.

    The table's commit metadata stores the centroid path, cell sizes and probe count. Searches therefore need
    no extra pass to compute them, and readers always see a consistent snapshot, even during a rebuild.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.entries = Table(spark, f"{path}/entries", partition_by=["shelf"])
        self._centres: np.ndarray | None = None

    @property
    def dimensions(self) -> int:
        return self._notes["dimensions"]

    @property
    def columns(self) -> list[str]:
        """The columns this index copies from Gold."""
        return self._notes["columns"]

    @property
    def centres(self) -> np.ndarray:
        """The centroid matrix, one row per cell, loaded lazily."""
        if self._centres is None:
            reader = self._spark.read.schema("cell int, centre array<double>")
            centroid_table = reader.parquet(
                f"{self._path}/{self._notes['centres']}"
            ).toArrow()
            self._centres = to_matrix(
                centroid_table.sort_by("cell")["centre"], self.dimensions
            )
        return self._centres

    def build(
        self, gold: DataFrame, dimensions: int, layout: IndexLayout = DEFAULT_LAYOUT
    ) -> "VectorIndex":
        """Index Gold's searchable rows and log how many chunks are skipped for having an invalid vector."""
        is_valid = is_valid_vector("embedding", dimensions)
        latest_df = get_latest_embeddings(gold).select(*layout.columns, "embedded_at")
        latest = checkpoint_and_count(latest_df, usable=count_if(is_valid))
        valid_count = latest.totals["usable"]
        level = logging.WARNING if valid_count < latest.count else logging.INFO
        logger.log(
            level,
            "Indexing %d chunks; %d are left out as unusable",
            valid_count,
            latest.count - valid_count,
        )
        return self.load(
            Counted(latest.rows.filter(is_valid), valid_count), dimensions, layout
        )

    def load(
        self, entries: Counted, dimensions: int, layout: IndexLayout = DEFAULT_LAYOUT
    ) -> "VectorIndex":
        """Fit cell centroids to `entries` and write both, overwriting the existing index."""
        centroids = layout.cells.learn(entries, dimensions)
        notes = {
            "centres": f"centres/{uuid.uuid4().hex}",
            "dimensions": dimensions,
            "columns": layout.columns,
            "cells_per_shelf": max(
                1, layout.shelf_rows * len(centroids) // max(entries.count, 1)
            ),
            "cell_sizes": count_per_cell(
                entries.rows.select("embedding"), centroids
            ).tolist(),
            "probes": layout.cells.probes_for(entries, centroids),
            "least_rows": layout.cells.least_rows,
            "pending": [],
            "mirrors": None,
        }
        centroid_table = pa.table(
            {
                "cell": np.arange(len(centroids), dtype=np.int32),
                "centre": to_vectors(centroids, np.float64),
            }
        )
        self._spark.createDataFrame(centroid_table).coalesce(1).write.parquet(
            f"{self._path}/{notes['centres']}"
        )
        assigned_df = assign_cells(entries.rows, "embedding", centroids)
        self.entries.overwrite(
            _assign_partitions(assigned_df, notes["cells_per_shelf"]), notes
        )
        self._centres = centroids
        return self

    def read(self) -> DataFrame:
        """Return the current entries, one per `chunk_key`, with their `cell` and `shelf`."""
        return self._current(broadcast_if_small)

    def read_without_vectors(self) -> DataFrame:
        """Return the current entries without the `embedding` column.

        These rows are cheap to shuffle, so pending keys are broadcast only when there are few of them.
        """
        return self._current(broadcast_if_small_else_shuffle).drop("embedding")

    def read_cell(self, cell: int) -> DataFrame:
        """Return one cell's entries, scanning only its partition and any pending changes."""
        return self.read().filter(self.cells().holding([cell]))

    def cells(self) -> CellIndex:
        """Return a searchable `CellIndex` over the current entries."""
        notes = self._notes
        settings = (
            np.array(notes["cell_sizes"]),
            notes["probes"],
            notes["least_rows"],
            notes["cells_per_shelf"],
        )
        return CellIndex(
            self.read().select(*self.columns, "cell", "shelf"), self.centres, *settings
        )

    def search(
        self,
        questions: DataFrame,
        probes: int | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return approximate cosine matches with their key, source, category and model; see `CellIndex.search`.

        `among` restricts the search to entries that match one of its rows on all its columns. This costs a scan.
        """
        cell_index = self.cells()
        cell_index = replace(cell_index, entries=cell_index.entries.drop("chunk"))
        if among is not None:
            entries = cell_index.entries.join(among, among.columns, "left_semi")
            cell_index = replace(
                cell_index,
                entries=entries,
                sizes=cell_sizes(entries, len(self.centres)),
            )
        return cell_index.search(questions, Ranking(self.dimensions), probes)

    def sync(self, gold: DataFrame, model: str | None = None) -> SyncReport:
        """Sync the entries with Gold's searchable rows, optionally for one `model`, writing only the differences."""
        return self._apply_differences(self.read(), gold, model)

    def catch_up(self, gold: Table) -> SyncReport:
        """Incrementally sync with Gold. Reads no data if Gold is unchanged, and shuffles only changed vectors."""
        if self.mirrors(gold):
            return SyncReport(0, 0, 0)
        index_df = self.read()
        gold_df = gold.read()
        version_columns = ["chunk_key", "embedded_at", "embedding_model"]
        if "embedded_at" in index_df.columns:
            diff_df = changes.diff_snapshots(
                index_df.select(*version_columns),
                get_latest_embeddings(gold_df.select(*version_columns)),
                ["chunk_key"],
            )
            changed_keys = checkpoint_and_count(diff_df.select("chunk_key"))
            index_df = prefilter_by_key_hash(index_df, changed_keys, "chunk_key")
            gold_df = prefilter_by_key_hash(gold_df, changed_keys, "chunk_key")
        report = self._apply_differences(index_df, gold_df, None)
        self.entries.annotate({"mirrors": [gold.path, gold.revision]})
        return report

    def mirrors(self, gold: Table) -> bool:
        """Return whether both the entries and `gold` are unchanged since the last `catch_up`."""
        return self._notes.get("mirrors") == [gold.path, gold.revision]

    def replace(
        self, keys: Counted, entries: DataFrame, notes: CommitMetadata = None
    ) -> None:
        """Delete the entries whose `chunk_key` is in `keys` and insert `entries`, in a single commit."""
        if not keys.count:
            return
        deleted_keys = keys.rows.select("chunk_key")
        assigned_df = checkpoint(assign_cells(entries, "embedding", self.centres))
        unchanged_df = self.read_without_vectors().join(
            broadcast_if_small_else_shuffle(deleted_keys, keys.count),
            "chunk_key",
            "left_anti",
        )
        sizes = cell_sizes(
            unchanged_df.select("cell").union(assigned_df.select("cell")),
            len(self.centres),
        )
        notes = {**(notes or {}), "cell_sizes": sizes.tolist(), "mirrors": None}

        change = assigned_df.withColumn("is_removed", lit(False)).unionByName(
            deleted_keys.withColumn("is_removed", lit(True)), allowMissingColumns=True
        )
        change = change.withColumn("change_no", lit(self.entries.version))
        change = change.withColumn("shelf", lit(_PENDING_SHELF).cast("long"))
        pending_counts = [*self._notes["pending"], keys.count]
        if sum(pending_counts) > _MAX_PENDING_SHARE * sizes.sum():
            self._fold(change, sum(pending_counts), notes)
        elif len(pending_counts) > _MAX_PENDING_WRITES:
            is_pending = col("shelf") == _PENDING_SHELF
            compacted_df = _get_latest_changes(
                self._pending().unionByName(change, allowMissingColumns=True)
            )
            notes["pending"] = [sum(pending_counts)]
            self.entries.merge(
                lambda df: df.filter(is_pending),
                lambda df: df.filter(~is_pending),
                compacted_df,
                notes,
            )
        else:
            self.entries.append(
                _get_latest_changes(change), notes | {"pending": pending_counts}
            )

    def compact(self) -> None:
        """Merge pending changes into the base partitions and compact each partition's small files."""
        if pending_count := sum(self._notes["pending"]):
            self._fold(self._pending().limit(0), pending_count, {})
        else:
            self._merge_files(per_shelf=1)

    @property
    def _notes(self) -> dict:
        if not self.entries.exists:
            raise FileNotFoundError(f"There is no index at {self.entries.path}")
        return self.entries.notes

    def _current(
        self, apply_join_hint: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        stored_df = self.entries.read()
        pending_count = sum(self._notes["pending"])
        base_df = stored_df.filter(col("shelf") != _PENDING_SHELF).drop(
            "change_no", "is_removed"
        )
        if not pending_count:
            return base_df
        pending_keys = apply_join_hint(
            self._pending().select("chunk_key"), pending_count
        )
        return base_df.join(pending_keys, "chunk_key", "left_anti").unionByName(
            self._outcome_of(self._pending())
        )

    def _pending(self) -> DataFrame:
        return self.entries.read().filter(col("shelf") == _PENDING_SHELF)

    def _outcome_of(self, pending: DataFrame) -> DataFrame:
        """Return the entries that remain after applying the `pending` changes, each with its target partition."""
        upserts_df = (
            _get_latest_changes(pending)
            .filter("NOT is_removed")
            .drop("change_no", "is_removed")
        )
        return upserts_df.withColumn(
            "shelf", floor(col("cell") / self._notes["cells_per_shelf"])
        )

    def _fold(self, change: DataFrame, count: int, notes: dict) -> None:
        pending = self._pending().unionByName(change, allowMissingColumns=True)
        keys = broadcast_if_small_else_shuffle(pending.select("chunk_key"), count)
        self.entries.merge(
            affected=lambda df: df.join(keys, "chunk_key", "left_semi"),
            change=lambda df: _rebalance_by_partition(
                df.join(keys, "chunk_key", "left_anti")
            ),
            added=_assign_partitions(
                self._outcome_of(pending), self._notes["cells_per_shelf"]
            ),
            notes=notes | {"pending": []},
        )
        self._merge_files(per_shelf=4)

    def _merge_files(self, per_shelf: int) -> None:
        num_partitions = -(-len(self.centres) // self._notes["cells_per_shelf"]) + 1
        CompactionPolicy(max_small_files=per_shelf * num_partitions).apply(
            self.entries, ["cell", "chunk_key"]
        )

    def _apply_differences(
        self, index_df: DataFrame, gold: DataFrame, model: str | None
    ) -> SyncReport:
        searchable_df = get_searchable_rows(gold, self.dimensions, model)
        diff_df = changes.diff_snapshots(
            index_df.select(*self.columns), searchable_df, ["chunk_key"]
        )
        change_type = col("change_type")
        change_feed = checkpoint_and_count(
            diff_df.filter(change_type != changes.BEFORE_UPDATE).select(
                "chunk_key", change_type
            ),
            inserted=count_if(change_type == changes.INSERT),
            updated=count_if(change_type == changes.AFTER_UPDATE),
            deleted=count_if(change_type == changes.DELETE),
        )
        changed_df = gold.join(
            broadcast_if_small(change_feed.rows.select("chunk_key"), change_feed.count),
            "chunk_key",
            "left_semi",
        )
        self.replace(
            change_feed,
            get_searchable_rows(changed_df, self.dimensions, model).select(
                *self.columns, "embedded_at"
            ),
        )
        report = SyncReport(**change_feed.totals)
        logger.info("Synced %s: %s", self.entries.path, report)
        return report


def check_readiness(
    gold: DataFrame, entries: DataFrame, dimensions: int, model: str | None = None
) -> tuple[DataFrame, Check]:
    """Compare index `entries` with Gold, optionally for one `model`. Returns a row of counts and the reported check."""
    status = checkpoint(
        get_index_status(
            get_searchable_rows(gold, dimensions, model), entries.select(*ENTRY_COLUMNS)
        )
    )
    counts = status.first().asDict()
    is_ready = counts.pop("ready")
    return (
        status,
        Check(
            "Index readiness",
            is_ready,
            ", ".join(f"{n} {name}" for name, n in counts.items()),
        ).report(),
    )


def _get_latest_changes(pending: DataFrame) -> DataFrame:
    """Return the latest change per key. Within a commit, an insert takes precedence over a delete."""
    flagged_df = pending.withColumn("_stays", ~col("is_removed"))
    return latest_per_key(flagged_df, ["chunk_key"], ["change_no", "_stays"]).drop(
        "_stays"
    )


def _assign_partitions(df: DataFrame, cells_per_shelf: int) -> DataFrame:
    """Add the `shelf` partition column and rebalance the entries for writing."""
    return _rebalance_by_partition(
        df.withColumn("shelf", floor(col("cell") / cells_per_shelf))
    )


def _rebalance_by_partition(df: DataFrame) -> DataFrame:
    """Co-locate entries by `shelf` so tasks do not each write to every partition. Skewed partitions are split."""
    return df.hint("rebalance", "shelf").sortWithinPartitions("shelf", "cell")

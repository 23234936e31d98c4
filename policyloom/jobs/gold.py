"""Incrementally sync the stored embeddings (Gold) with the chunk history."""

import logging
from collections.abc import Collection
from dataclasses import astuple, dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from policyloom.errors import require_positive
from policyloom.jobs.journal import checkpointed_embedding
from policyloom.jobs.upsert import upsert
from policyloom.models.embedders import Embedder
from policyloom.operators import worklist
from policyloom.operators.chunking import (
    CHUNK_COLUMNS,
    DEFAULT_CHUNKING,
    ChunkingConfig,
)
from policyloom.operators.embedding import (
    GOLD_COLUMNS,
    embed_chunks,
    with_embedding_metadata,
)
from policyloom.operators.embedding_replies import (
    validate_replies,
    parse_embedding_replies,
    recover_gold_rows,
)
from policyloom.operators.history import (
    current_rows,
    get_live_chunks,
    filter_by_documents,
    with_text,
)
from policyloom.operators.quality import (
    Check,
    check_embeddings,
    find_duplicate_keys,
    require_columns,
)
from policyloom.operators.skew import broadcast_if_small, prefilter_by_key_hash
from policyloom.scratch import Counted, checkpoint_and_count
from policyloom.sources.table import Table, Transform

logger = logging.getLogger(__name__)

# Cluster Gold by these columns so each document spans few files and replacing it rewrites only those files.
GOLD_ORDER = ("record_id", "chunk_key")

_REQUIRED_SILVER_COLUMNS = (*CHUNK_COLUMNS, "valid_from", "is_current")


@dataclass(frozen=True)
class GoldReport:
    """Write metrics for a Gold job, plus the data quality `checks` for the whole table.

    `written` contains at least the `chunk_key`, `record_id` and `embedded_at` of each row the job added.
    Of those rows, `reused_rows` reused a stored vector and the rest were newly embedded.
    """

    written_rows: int
    total_rows: int
    checks: list[Check]
    written: DataFrame = field(repr=False)
    reused_rows: int = 0
    pruned_keys: int = 0


def refresh_gold(
    history: DataFrame,
    gold: Table,
    embedder: Embedder,
    now: datetime,
    batch_size: int = 1,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    replace_other_models: bool = False,
    reuse_vectors: bool = False,
    record_ids: Counted | None = None,
) -> GoldReport:
    """Embed chunks that are new, changed or missing from Gold, replacing the rows of changed documents.

    Creates Gold if it does not exist, unless there is nothing to embed. Deletes and inserts are committed
    atomically, so an embedder failure leaves Gold unchanged; vectors computed so far are checkpointed for the
    next run. Failed checks are reported, not raised; pass them to `quality.enforce` to fail the run.

    With `replace_other_models`, documents embedded by another model count as changed. With `reuse_vectors`,
    a chunk whose text is already in Gold for this model reuses that vector without a model call, and `written`
    includes its `donor_key`. Pass `record_ids` to limit the refresh to those documents when the rest of Gold
    is known to be valid and up to date.
    """
    require_positive("batch_size", batch_size)
    require_columns(history, _REQUIRED_SILVER_COLUMNS, "Silver")
    history = _filter_by_documents(history, record_ids)
    run_count = gold.notes.get("embedding_runs", 0)
    embedding_context = checkpointed_embedding(
        gold.spark,
        f"{gold.path}/unpublished/{run_count}",
        embedder,
        batch_size,
        _make_range_partitioner(embedder),
    )
    commit_metadata = {"embedding_runs": run_count + 1}

    def to_gold_rows(df: DataFrame) -> DataFrame:
        return with_embedding_metadata(df, embedder, now).select(*GOLD_COLUMNS)

    if not gold.exists:
        if with_text(current_rows(history), chunking).isEmpty():
            return _build_report(gold, _empty_gold_df(history), 0)
        with embedding_context as embed:
            gold.overwrite(
                to_gold_rows(
                    embed(get_live_chunks(history, chunking).select(*CHUNK_COLUMNS))
                ),
                commit_metadata,
            )
        return _build_report(gold, gold.read(), None)

    model = embedder.name if replace_other_models else None
    plan = worklist.plan_embedding(
        get_live_chunks(history, chunking),
        _filter_by_documents(gold.read(), record_ids),
        model,
    )
    chunks = plan.with_text(history, chunking).select(*CHUNK_COLUMNS)
    written_df = plan.chunks.rows
    reused_rows = 0
    if reuse_vectors:
        fingerprinted_df = worklist.with_text_fingerprint(chunks)
        matched_df = worklist.with_reusable_embeddings(
            fingerprinted_df, gold.read(), embedder.name, embedder.dimensions
        )
        matched = checkpoint_and_count(matched_df, reused=count("donor_key"))
        written_df = matched.rows
        reused_rows = matched.totals["reused"]
        chunks = written_df.filter("donor_key IS NULL").select(*CHUNK_COLUMNS)
    if plan.chunks.count:
        with embedding_context as embed:
            inserts_df = to_gold_rows(embed(chunks))
            if reused_rows:
                inserts_df = inserts_df.union(
                    to_gold_rows(
                        _make_range_partitioner(None)(
                            written_df.filter("donor_key IS NOT NULL")
                        )
                    )
                )
            gold.merge(
                affected=lambda df: filter_by_documents(
                    df, plan.stale.rows, plan.stale.count
                ),
                change=lambda df: worklist.exclude_documents(
                    df, plan.stale.rows, plan.stale.count
                ),
                added=inserts_df,
                notes=commit_metadata,
            )
    check_filter = col("embedded_at") == now if record_ids else None
    return _build_report(
        gold,
        written_df.withColumn("embedded_at", lit(now)),
        plan.chunks.count,
        reused_rows,
        check_filter,
    )


def catch_up(
    silver: Table,
    changed_ids: Counted | None,
    gold: Table,
    embedder: Embedder,
    now: datetime,
    batch_size: int = 1,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    prune: bool = False,
    replace_other_models: bool = False,
    reuse_vectors: bool = False,
) -> GoldReport:
    """Incrementally update Gold from Silver by running `prune_orphans` (if `prune` is set) and `refresh_gold`.

    `changed_ids` lists the documents in Silver's latest commit, if the caller has just made it. A run that passes its
    checks records both table revisions. If neither has changed, no data is read. If that commit is the only one
    since, only its documents are compared and only new rows are checked. Otherwise both tables are compared in full.
    """

    def build_sync_state(silver_revision: int) -> list:
        settings = [embedder.name, prune, replace_other_models, *astuple(chunking)]
        return [silver.path, silver_revision, gold.revision, *settings]

    last_sync = gold.notes.get("in_step", {})
    history = silver.read()
    if last_sync.get("state") == build_sync_state(silver.revision):
        logger.info("%s is up to date, with %d rows", gold.path, last_sync["rows"])
        return GoldReport(
            0,
            last_sync["rows"],
            [Check(*check) for check in last_sync["checks"]],
            _empty_gold_df(history),
        )

    record_ids = (
        changed_ids
        if last_sync.get("state") == build_sync_state(silver.revision - 1)
        else None
    )
    pruned_count = (
        prune_orphans(history, gold, chunking, record_ids)
        if prune and gold.exists
        else 0
    )
    report = refresh_gold(
        history,
        gold,
        embedder,
        now,
        batch_size,
        chunking,
        replace_other_models,
        reuse_vectors,
        record_ids,
    )
    if gold.exists and all(check.passed for check in report.checks):
        checks = [astuple(check) for check in report.checks]
        gold.annotate(
            {
                "in_step": {
                    "state": build_sync_state(silver.revision),
                    "rows": report.total_rows,
                    "checks": checks,
                }
            }
        )
    return replace(report, pruned_keys=pruned_count)


def prune_orphans(
    history: DataFrame,
    gold: Table,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    record_ids: Counted | None = None,
) -> int:
    """Delete rows whose chunk is no longer live, so that withdrawn text cannot be retrieved.

    Returns the number of chunk keys deleted; nothing is written if there are none. `record_ids` limits
    pruning to those documents.
    """
    live_chunks = get_live_chunks(_filter_by_documents(history, record_ids), chunking)
    orphans = checkpoint_and_count(
        worklist.find_orphan_keys(
            _filter_by_documents(gold.read(), record_ids), live_chunks
        )
    )
    if orphans.count:
        orphan_keys = broadcast_if_small(orphans.rows, orphans.count)
        gold.merge(
            affected=lambda df: df.join(orphan_keys, "chunk_key", "left_semi"),
            change=lambda df: df.join(orphan_keys, "chunk_key", "left_anti"),
        )
    logger.info("Pruned %d chunk keys from %s", orphans.count, gold.path)
    return orphans.count


def migrate_model(
    gold: Table,
    embedder: Embedder,
    retired_models: Collection[str],
    now: datetime,
    batch_size: int = 1,
) -> GoldReport:
    """Re-embed chunks whose latest row has a retired model or an invalid vector; `written` includes their `action`."""
    to_migrate_df = worklist.plan_migration(
        gold.read(), retired_models, embedder.dimensions
    )
    embedded_df = embed_chunks(
        to_migrate_df.select(*CHUNK_COLUMNS, "action"), embedder, now, batch_size
    )
    return _upsert_rows(gold, checkpoint_and_count(embedded_df))


def recover_embeddings(
    calls: DataFrame,
    history: DataFrame,
    gold: Table,
    rejected_table: Table,
    dimensions: int,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
) -> GoldReport:
    """Upsert the vectors that an interrupted run logged in `calls`, without calling the model.

    `written` includes each row's `action`. `rejected_table` is overwritten with the logged items that
    could not be used, each with its `reason`.
    """
    replies = checkpoint_and_count(parse_embedding_replies(calls))
    live_chunks = get_live_chunks(
        prefilter_by_key_hash(history, replies, "chunk_key"), chunking
    )
    validated = checkpoint_and_count(
        validate_replies(replies.rows, live_chunks, dimensions),
        rejected=count("rejection"),
    )
    rejected_df = validated.rows.filter(col("rejection").isNotNull())
    rejected_table.overwrite(
        rejected_df.select(
            "call_id", "item_no", "chunk_key", col("rejection").alias("reason")
        )
    )
    logger.info(
        "Set %d of %d logged vectors aside in %s",
        validated.totals["rejected"],
        validated.count,
        rejected_table.path,
    )
    return _upsert_rows(
        gold, checkpoint_and_count(recover_gold_rows(validated.rows, gold.read()))
    )


def _upsert_rows(gold: Table, updates: Counted) -> GoldReport:
    """Upsert `updates` and deduplicate all other keys in the same commit, keeping the latest row per key."""
    duplicate_keys = checkpoint_and_count(
        find_duplicate_keys(gold.read(), "chunk_key").select("chunk_key")
    )
    duplicates_df = gold.read().join(
        broadcast_if_small(duplicate_keys.rows, duplicate_keys.count),
        "chunk_key",
        "left_semi",
    )
    update_keys = broadcast_if_small(updates.rows.select("chunk_key"), updates.count)
    deduplicated = checkpoint_and_count(
        worklist.get_latest_embeddings(
            duplicates_df.join(update_keys, "chunk_key", "left_anti")
        )
    )
    upserts_df = deduplicated.rows.unionByName(
        updates.rows.select(*GOLD_COLUMNS), allowMissingColumns=True
    )
    upsert(
        gold,
        Counted(upserts_df, deduplicated.count + updates.count),
        ["chunk_key"],
        cluster_by=GOLD_ORDER,
    )
    return _build_report(gold, updates.rows, updates.count)


def _filter_by_documents(df: DataFrame, record_ids: Counted | None) -> DataFrame:
    return (
        filter_by_documents(df, record_ids.rows, record_ids.count) if record_ids else df
    )


def _make_range_partitioner(embedder: Embedder | None) -> Transform:
    """Return a transform that range-partitions and sorts chunks by `GOLD_ORDER`.

    The embedder's `concurrency`, if set, determines the number of partitions.
    """
    num_partitions_arg = filter(None, [getattr(embedder, "concurrency", None)])
    repartition_args = [*num_partitions_arg, *GOLD_ORDER]
    return lambda chunks: chunks.repartitionByRange(
        *repartition_args
    ).sortWithinPartitions(*GOLD_ORDER)


def _empty_gold_df(history: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the Gold schema."""
    embedding_exprs = (
        "CAST(NULL AS array<float>) AS embedding",
        "'' AS embedding_model",
        "valid_from AS embedded_at",
    )
    return history.limit(0).selectExpr(*CHUNK_COLUMNS, *embedding_exprs)


def _build_report(
    gold: Table,
    written_df: DataFrame,
    written_rows: int | None,
    reused_rows: int = 0,
    check_filter: Column | None = None,
) -> GoldReport:
    """Count Gold's rows and run the quality checks, checking only rows that match `check_filter` if given.

    If `written_rows` is None, every row counts as newly written.
    """
    if not gold.exists:
        total_rows, checks = 0, []
    elif check_filter is None:
        total_rows, checks = check_embeddings(gold.read())
    else:
        total_rows, checks = (
            gold.read().count(),
            check_embeddings(gold.read().filter(check_filter))[1],
        )
    written_rows = total_rows if written_rows is None else written_rows
    log_args = reused_rows, written_rows - reused_rows, gold.path, total_rows
    logger.info(
        "Wrote %d reused and %d new vectors to %s, which now holds %d rows", *log_args
    )
    return GoldReport(
        written_rows,
        total_rows,
        [check.report() for check in checks],
        written_df,
        reused_rows,
    )

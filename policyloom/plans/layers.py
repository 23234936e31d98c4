"""End-to-end refresh plans, plus cross-layer quality checks and reports."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when, zeroifnull

from policyloom.jobs.ask import Assistant, search_index
from policyloom.jobs.index import (
    ENTRY_COLUMNS,
    IndexLayout,
    VectorIndex,
    check_readiness,
)
from policyloom.jobs.locations import Locations
from policyloom.jobs.refresh import refresh
from policyloom.jobs.silver import silver_table
from policyloom.models.answerers import ExtractiveAnswerer
from policyloom.models.embedders import HashingEmbedder
from policyloom.operators import layers, quality
from policyloom.operators.history import current_rows
from policyloom.operators.worklist import get_searchable_rows
from policyloom.plans.dataset import (
    DIMENSIONS,
    LOCAL_BATCH_SIZE,
    MERGE_TIMESTAMP,
    OFFLINE_DIMENSIONS,
    REFRESH_TIMESTAMP,
    Dataset,
)
from policyloom.scratch import checkpoint, checkpoint_and_count, create_scratch_folder
from policyloom.search.cells import WORD_COUNT_CELL_OPTIONS
from policyloom.sources.catalog import TableName
from policyloom.sources.landing import write_landing_files
from policyloom.sources.table import Table


def refresh_first_run(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIMESTAMP
) -> DataFrame:
    """Run the initial load from the landing files through Bronze and Silver, and return Gold."""
    locations = Locations.under(create_scratch_folder(spark, "refresh"))
    write_landing_files(Dataset(spark, data_dir)["landing_files"], locations.landing)
    report = refresh(
        spark, locations, HashingEmbedder(), batch_size=LOCAL_BATCH_SIZE, now=now
    )
    gold_table = Table(spark, locations.gold)
    return gold_table.read() if gold_table.exists else report.gold.written


def refresh_incremental(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIMESTAMP
) -> DataFrame:
    """Run an incremental refresh from the landing files, and return row and change counts per document."""
    data = Dataset(spark, data_dir)
    locations = Locations.under(create_scratch_folder(spark, "refresh"))
    _seed_layers(spark, data, locations, "chunk_embeddings")
    silver_before = Table(spark, locations.silver).read()

    embedder = HashingEmbedder(DIMENSIONS)
    report = refresh(
        spark,
        locations,
        embedder,
        batch_size=LOCAL_BATCH_SIZE,
        now=now,
        enforce_checks=False,
    )

    counts = layers.sum_by_key(
        "record_id",
        Table(spark, locations.bronze)
        .read()
        .selectExpr("record_id", "1 AS bronze_rows"),
        silver_before.selectExpr(
            "record_id", "1 AS rows_before", "NOT is_current AS closed_before"
        ),
        Table(spark, locations.silver)
        .read()
        .selectExpr("record_id", "1 AS silver_rows", "is_current AS current_rows"),
        Table(spark, locations.gold).read().selectExpr("record_id", "1 AS gold_rows"),
        report.gold.written.selectExpr("record_id", "1 AS embedded_rows"),
    )
    return counts.selectExpr(
        "record_id",
        "bronze_rows",
        "silver_rows",
        "current_rows",
        "silver_rows - current_rows - closed_before AS closed_rows",
        "silver_rows - rows_before AS opened_rows",
        "gold_rows",
        "embedded_rows",
    )


def refresh_named_tables(
    spark: SparkSession,
    data_dir: str,
    bronze: TableName | None = None,
    silver: TableName | None = None,
    gold: TableName | None = None,
    now: datetime = REFRESH_TIMESTAMP,
) -> DataFrame:
    """Store the layers as catalog tables, and summarise them through the catalog before and after a refresh.

    Layers without a table name default to a new schema stored in the shared scratch folder.
    """
    root = create_scratch_folder(spark, "refresh")
    schema = f"policies_{uuid.uuid4().hex}"
    name_overrides = {"bronze": bronze, "silver": silver, "gold": gold}
    table_names = {
        layer: name or TableName(schema, layer, f"{root}/tables")
        for layer, name in name_overrides.items()
    }
    locations = Locations.under(root, **table_names)
    _seed_layers(spark, Dataset(spark, data_dir), locations, "chunk_embeddings")

    def summarise_tables(stage: str) -> DataFrame:
        tables = (spark.table(str(name)) for name in table_names.values())
        return layers.summarise_layers(*tables, by_category=True).select(
            lit(stage).alias("stage"), "*"
        )

    summary_before = checkpoint(summarise_tables("before"))
    refresh(
        spark,
        locations,
        HashingEmbedder(DIMENSIONS),
        batch_size=LOCAL_BATCH_SIZE,
        now=now,
        enforce_checks=False,
    )
    return summary_before.union(summarise_tables("after"))


def refresh_sync_smoke_test(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIMESTAMP
) -> DataFrame:
    """Refresh the layers, sync the index, check its readiness, and run the question suite against it.

    Each question's row also includes the sync's change counts and the number of index entries after the sync.
    """
    data = Dataset(spark, data_dir)
    embedder = HashingEmbedder(OFFLINE_DIMENSIONS)
    locations = Locations.under(create_scratch_folder(spark, "refresh"))
    _seed_layers(spark, data, locations, "offline_embeddings")
    entries = get_searchable_rows(
        data["offline_embeddings"], OFFLINE_DIMENSIONS, embedder.name
    ).select(*ENTRY_COLUMNS)
    index = VectorIndex(spark, locations.index)
    index.load(
        checkpoint_and_count(entries),
        OFFLINE_DIMENSIONS,
        IndexLayout(WORD_COUNT_CELL_OPTIONS),
    )

    refresh(
        spark,
        locations,
        embedder,
        batch_size=LOCAL_BATCH_SIZE,
        now=now,
        enforce_checks=False,
    )
    gold = Table(spark, locations.gold).read()
    sync_result = index.sync(gold, embedder.name)
    status, _ = check_readiness(gold, index.read(), OFFLINE_DIMENSIONS, embedder.name)

    assistant = Assistant(
        search_index(index, gold),
        OFFLINE_DIMENSIONS,
        ExtractiveAnswerer(),
        embedder,
        LOCAL_BATCH_SIZE,
    )
    counts = {**vars(sync_result), "indexed": status.first().indexed}
    return assistant.run_suite(data["suite_questions"]).answers.select(
        "question_id",
        "status",
        col("passages.chunk_key").alias("chunk_keys"),
        "answer",
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
    )


def pending_work(
    spark: SparkSession, data_dir: str, batch_sizes: tuple[int, ...] = (1, 32)
) -> DataFrame:
    """Estimate the next refresh's changed documents, chunks to embed and model calls without running it."""
    data = Dataset(spark, data_dir)
    return layers.estimate_pending_work(
        data.bronze(),
        data["chunk_history"],
        data["chunk_embeddings"],
        MERGE_TIMESTAMP,
        batch_sizes,
    )


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, documents and versions in Bronze, Silver and Gold."""
    data = Dataset(spark, data_dir)
    return layers.summarise_layers(
        data.bronze(), data["chunk_history"], data["chunk_embeddings"]
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each document across Bronze, Silver, Gold and the index to show where it is out of sync."""
    data = Dataset(spark, data_dir)
    return layers.reconcile_layers(
        data.bronze(),
        data["chunk_history"],
        data["chunk_embeddings"],
        data["index_entries"],
    )


def duplicate_chunk_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report chunk key uniqueness checks for current Silver rows and Gold, and return the duplicate keys."""
    data = Dataset(spark, data_dir)
    silver_duplicates = quality.find_duplicate_keys(
        current_rows(data["chunk_history"]), "chunk_key", "valid_from"
    )
    gold_duplicates = quality.find_duplicate_keys(
        data["chunk_embeddings"], "chunk_key", "embedded_at"
    )
    is_silver = col("layer") == "silver"
    duplicates = checkpoint_and_count(
        silver_duplicates.selectExpr("'silver' AS layer", "*").union(
            gold_duplicates.selectExpr("'gold'", "*")
        ),
        Silver=count_if(is_silver),
        Gold=count_if(~is_silver),
    )
    for layer, duplicate_count in duplicates.totals.items():
        quality.build_uniqueness_check(layer, duplicate_count).report()
    layer_duplicate_count = when(is_silver, duplicates.totals["Silver"]).otherwise(
        duplicates.totals["Gold"]
    )
    return duplicates.rows.withColumn(
        "layer_duplicates", layer_duplicate_count.cast("bigint")
    )


def embedding_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all Gold vectors are usable, and return counts by failure type for each model."""
    model_stats = checkpoint_and_count(
        quality.summarise_vector_quality(
            Dataset(spark, data_dir)["chunk_embeddings"], DIMENSIONS
        ),
        bad=zeroifnull(F.sum(expr("total_rows - usable_vectors"))),
    )
    quality.Check(
        "Usable vectors in Gold",
        not model_stats.totals["bad"],
        f"{model_stats.totals['bad']} bad rows",
    ).report()
    return model_stats.rows


def index_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the index matches Gold and is ready to serve, and return the underlying counts."""
    data = Dataset(spark, data_dir)
    status, _ = check_readiness(
        data["chunk_embeddings"], data["index_entries"], DIMENSIONS
    )
    return status


def _seed_layers(
    spark: SparkSession, data: Dataset, locations: Locations, gold: str
) -> None:
    """Write the pending landing files, and seed each layer with the state from its previous run."""
    write_landing_files(data["landing_files"], locations.landing)
    Table(spark, locations.bronze).overwrite(data.bronze())
    silver_table(spark, locations.silver).adopt(data.path("chunk_history"))
    Table(spark, locations.gold).adopt(data.path(gold))

"""End-to-end refresh from the landing zone through Bronze, Silver and Gold."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from policyloom.errors import require_positive
from policyloom.functions.times import utc_now
from policyloom.jobs import gold as gold_jobs
from policyloom.jobs import silver as silver_jobs
from policyloom.jobs.bronze import BRONZE_ORDER, BronzeReport, ingest
from policyloom.jobs.compaction import DEFAULT_UPKEEP, CompactionPolicy
from policyloom.jobs.gold import GOLD_ORDER, GoldReport
from policyloom.jobs.locations import Locations
from policyloom.jobs.lock import writer_lock
from policyloom.jobs.silver import SILVER_ORDER, SilverReport, silver_table
from policyloom.models.embedders import Embedder
from policyloom.operators.chunking import DEFAULT_CHUNKING, ChunkingConfig
from policyloom.operators.quality import enforce
from policyloom.sources.table import Table


@dataclass(frozen=True)
class RefreshReport:
    """Reports from each stage of a refresh."""

    bronze: BronzeReport
    silver: SilverReport
    gold: GoldReport


def refresh(
    spark: SparkSession,
    locations: Locations,
    embedder: Embedder,
    *,
    environment: str = "dev",
    batch_size: int = 1,
    now: datetime | None = None,
    chunking: ChunkingConfig = DEFAULT_CHUNKING,
    prune: bool = False,
    replace_other_models: bool = False,
    reuse_vectors: bool = False,
    enforce_checks: bool = True,
    upkeep: CompactionPolicy = DEFAULT_UPKEEP,
    lease: timedelta = timedelta(hours=6),
) -> RefreshReport:
    """Ingest new files, merge them into the history and embed the changed chunks.

    Each stage reads the previous stage's table and commits its own atomically. A failed stage stops
    the run, and rerunning resumes from the committed state. `now` overrides the current time.
    `prune` also deletes the vectors of withdrawn text, which otherwise stay retrievable. Finally, each
    layer's small files are compacted according to `upkeep`. See `refresh_gold` for the other options.
    """
    require_positive("batch_size", batch_size)
    with writer_lock(spark, locations.locks, lease):
        bronze_report = ingest(spark, locations, environment, now)

        bronze = Table(spark, locations.bronze)
        silver = silver_table(spark, locations.silver)
        silver_report = silver_jobs.catch_up(bronze, silver, now or utc_now(), chunking)

        gold = Table(spark, locations.gold)
        options = batch_size, chunking, prune, replace_other_models, reuse_vectors
        gold_report = gold_jobs.catch_up(
            silver, silver_report.documents, gold, embedder, now or utc_now(), *options
        )

        # Compaction runs only one task per output file, so compact the layers concurrently.
        with ThreadPoolExecutor() as pool:
            layers = [
                (bronze, BRONZE_ORDER),
                (silver, SILVER_ORDER),
                (gold, GOLD_ORDER),
            ]
            futures = [
                pool.submit(inheritable_thread_target(spark)(upkeep.apply), *layer)
                for layer in layers
            ]
        for future in futures:
            future.result()
    if enforce_checks:
        enforce(gold_report.checks)
    return RefreshReport(bronze_report, silver_report, gold_report)

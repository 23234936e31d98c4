"""Replay stored rows into a streaming job, for backfills or for testing on historical data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from policyloom.errors import require_positive
from policyloom.scratch import create_scratch_folder
from policyloom.sources.files import FileStore


def replay(df: DataFrame, num_batches: int = 3) -> Iterator[DataFrame]:
    """Split `df` into batches, move them into a source folder one by one, and yield a stream over it after each.

    Rows are assigned round-robin, so adjacent rows (including duplicates) go to different batches and arrive
    out of order. A job that processes each yielded stream with the same checkpoint location stops and resumes
    between batches.
    """
    require_positive("drops", num_batches)
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    store = FileStore(spark, folder)
    batched_df = df.withColumn(
        "replay_drop", pmod(monotonically_increasing_id(), lit(num_batches))
    )
    batched_df.write.partitionBy("replay_drop").parquet(f"{folder}/waiting")
    store.make_folder(f"{folder}/arrived")
    for batch_index in range(num_batches):
        staging_path = f"{folder}/waiting/replay_drop={batch_index}"
        target_path = f"{folder}/arrived/{batch_index}"
        if store.exists(staging_path):
            store.move(staging_path, target_path)
        else:
            df.limit(0).write.parquet(target_path)
        yield spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", True
        ).parquet(f"{folder}/arrived")

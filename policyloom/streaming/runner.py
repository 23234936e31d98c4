"""Run streaming queries with exactly-once writes to tables."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from policyloom.sources.table import Table


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a crash, Spark retries the last one with the same batch ID.

    To keep writes idempotent, a handler commits the batch's `receipt` with each table write, and skips
    any table that has already committed the batch.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def receipt(self) -> dict[str, int]:
        """The commit metadata that identifies this batch by stream ID and batch ID."""
        return {f"stream {self.stream_id}": self.number}

    def has_reached(self, table: Table) -> bool:
        """Return whether this batch, or a later one from the same stream, has been committed to `table`."""
        return all(
            table.notes.get(stream_key, -1) >= batch_id
            for stream_key, batch_id in self.receipt.items()
        )


def run_stream(
    stream: DataFrame,
    checkpoint_location: str,
    batch_handler: Callable[[MicroBatch], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Pass each micro-batch to `batch_handler`, resuming from `checkpoint_location`.

    Returns once all available input is processed. With a `trigger_interval` such as `"30 seconds"`, it
    runs until the query is stopped. Exceptions from `batch_handler` are re-raised unwrapped.
    Spark `settings` apply only to this query.
    """
    stream_id: Future[str] = Future()
    handler_errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_handler(MicroBatch(batch_df, stream_id.result(), batch_id))
        except Exception as error:
            handler_errors.append(error)
            raise

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _override_spark_conf(stream.sparkSession, settings or {}):
        query = writer.start()
    stream_id.set_result(str(query.id))
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if handler_errors:
            raise handler_errors[0] from None
        raise
    finally:
        query.stop()


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)

"""Checkpoint embeddings so that a run resuming after a failure calls the model only for the remaining chunks."""

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType

from policyloom.matrices import batch_slices, to_vectors, with_computed_columns
from policyloom.models.embedders import Embedder
from policyloom.operators.embedding import embed_column
from policyloom.sources.files import FileStore, resolve_task_file_system

# How often a task checkpoints its vectors. This limits the model calls lost if the task is killed.
CHECKPOINT_INTERVAL_SECONDS = 30

_CHECKPOINT_SCHEMA = "chunk_key string, embedding array<float>"

PartitionFn = Callable[[DataFrame], DataFrame]


@contextmanager
def checkpointed_embedding(
    spark: SparkSession,
    folder: str,
    embedder: Embedder,
    batch_size: int,
    arrange: PartitionFn,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that adds an `embedding` column to chunks. Write its result inside the `with` block.

    Tasks checkpoint vectors under `folder` as they compute them. If the block fails, the checkpoints remain and a
    later run with the same folder and model reuses them instead of calling the model. If it succeeds, its own
    checkpoints are deleted. `arrange` repartitions the chunks just before the model calls.
    """
    store = FileStore(spark, folder)
    model_hash = hashlib.sha256(
        f"{embedder.name} {embedder.dimensions}".encode()
    ).hexdigest()[:16]
    folder = store.qualified(f"{folder}/{model_hash}")
    checkpoint_paths = [f"{folder}/{name}" for name in store.names(folder)]

    def embed(chunks: DataFrame) -> DataFrame:
        if checkpoint_paths:
            checkpoint_df = (
                spark.read.schema(_CHECKPOINT_SCHEMA)
                .parquet(*checkpoint_paths)
                .dropDuplicates(["chunk_key"])
            )
            chunks = chunks.join(checkpoint_df, "chunk_key", "left")
        output_types = {"embedding": ArrayType(FloatType())}
        return with_computed_columns(
            arrange(chunks),
            output_types,
            lambda batch: _embed_missing(batch, embedder, batch_size, run_folder),
        )

    with store.folder_until_success(folder, "run") as run_folder:
        yield embed


def _embed_missing(
    batch: pa.RecordBatch, embedder: Embedder, batch_size: int, folder: str
) -> dict[str, pa.Array]:
    vectors = np.zeros((len(batch), embedder.dimensions), np.float32)
    has_embedding = np.zeros(len(batch), bool)
    if "embedding" in batch.column_names:
        has_embedding = np.asarray(batch["embedding"].is_valid())
        vectors[has_embedding] = np.asarray(batch["embedding"].flatten()).reshape(
            -1, embedder.dimensions
        )
    missing_indices = np.flatnonzero(~has_embedding)
    texts = batch["chunk"].take(missing_indices)
    saved_offset = 0
    embedded_offset = 0
    next_checkpoint_at = time.monotonic() + CHECKPOINT_INTERVAL_SECONDS
    try:
        for batch_slice in batch_slices(len(missing_indices), batch_size):
            vectors[missing_indices[batch_slice]] = embed_column(
                texts[batch_slice], embedder, batch_size
            )[0]
            embedded_offset = batch_slice.stop
            if time.monotonic() >= next_checkpoint_at:
                _write_checkpoint(
                    batch["chunk_key"],
                    vectors,
                    missing_indices[saved_offset:embedded_offset],
                    folder,
                )
                saved_offset, next_checkpoint_at = (
                    embedded_offset,
                    time.monotonic() + CHECKPOINT_INTERVAL_SECONDS,
                )
    finally:
        _write_checkpoint(
            batch["chunk_key"],
            vectors,
            missing_indices[saved_offset:embedded_offset],
            folder,
        )
    return {"embedding": to_vectors(vectors)}


def _write_checkpoint(
    keys: pa.Array, vectors: np.ndarray, row_indices: np.ndarray, folder: str
) -> None:
    """Write the selected rows to a hidden Parquet file, then rename it so readers never see a partial file."""
    if len(row_indices):
        (file_system, path), file_name = (
            resolve_task_file_system(folder),
            f"{uuid.uuid4().hex}.parquet",
        )
        checkpoint_table = pa.table(
            {
                "chunk_key": keys.take(row_indices),
                "embedding": to_vectors(vectors[row_indices]),
            }
        )
        pq.write_table(checkpoint_table, f"{path}/.{file_name}", filesystem=file_system)
        file_system.move(f"{path}/.{file_name}", f"{path}/{file_name}")

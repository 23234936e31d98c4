"""Distributed text embedding on Spark executors."""

import re
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StringType

from policyloom.errors import ModelError, require_positive
from policyloom.matrices import to_vectors, with_computed_columns
from policyloom.models.embedders import Embedder
from policyloom.operators.chunking import CHUNK_COLUMNS

GOLD_COLUMNS = (*CHUNK_COLUMNS, "embedding", "embedding_model", "embedded_at")

# Matches errors worth retrying with a smaller batch. The pattern is valid in both Python and Spark.
TIMEOUT_PATTERN = "(?i)timeout|timed out"


def embed_texts(
    df: DataFrame,
    text_column: str,
    embedder: Embedder,
    batch_size: int = 1,
    into: str = "embedding",
    trace_calls: bool = False,
) -> DataFrame:
    """Add the embedding of `text_column`, calling `embedder` with up to `batch_size` texts at a time.

    Null text is sent as an empty string. A batch that times out is split in half and retried, down to
    single texts; any other error fails the task. `trace_calls` adds the size of each row's first
    call as `batch_size` and of its successful call as `call_size`.

    The model is called every time the result is evaluated, so write or checkpoint it before reusing it.
    """
    require_positive("batch_size", batch_size)
    types = {into: ArrayType(FloatType())}
    if trace_calls:
        types |= {"batch_size": IntegerType(), "call_size": IntegerType()}

    def embed_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        matrix, sizes = embed_column(batch[text_column], embedder, batch_size)
        return {
            into: to_vectors(matrix),
            "batch_size": pa.array(sizes[:, 0]),
            "call_size": pa.array(sizes[:, 1]),
        }

    return with_computed_columns(
        partition_for_concurrency(embedder, df), types, embed_batch
    )


def partition_for_concurrency(model: object, df: DataFrame) -> DataFrame:
    """Repartition `df` to match the model's `concurrency`, if set."""
    concurrency = getattr(model, "concurrency", None)
    return df.repartition(concurrency) if concurrency else df


def embed_chunks(
    chunks: DataFrame, embedder: Embedder, now: datetime, batch_size: int = 1
) -> DataFrame:
    """Build Gold rows from `chunks` by adding the embedding, model name and timestamp."""
    return with_embedding_metadata(
        embed_texts(chunks, "chunk", embedder, batch_size), embedder, now
    )


def with_embedding_metadata(
    df: DataFrame, embedder: Embedder, now: datetime
) -> DataFrame:
    """Add `embedding_model` and `embedded_at`."""
    return df.withColumns(
        {"embedding_model": lit(embedder.name), "embedded_at": lit(now)}
    )


def embed_questions(
    questions: DataFrame, embedder: Embedder, batch_size: int = 1
) -> DataFrame:
    """Set each question's `query_vector`. Use the same embedder as for the chunks."""
    return embed_texts(
        questions.drop("query_vector"),
        "question",
        embedder,
        batch_size,
        into="query_vector",
    )


def try_embed_questions(
    questions: DataFrame, embedder: Embedder, batch_size: int = 1
) -> DataFrame:
    """Like `embed_questions`, but a question that fails to embed gets a zero vector and an `embedding_error`.

    A failed batch is retried one question at a time to isolate the failures.
    """
    require_positive("batch_size", batch_size)
    types = {"query_vector": ArrayType(FloatType()), "embedding_error": StringType()}

    def embed_with_fallback(
        texts: pa.Array,
    ) -> Iterator[tuple[np.ndarray, list[str | None]]]:
        try:
            yield embed_column(texts, embedder, batch_size)[0], [None] * len(texts)
        except Exception as error:
            if len(texts) == 1:
                yield np.zeros((1, embedder.dimensions)), [repr(error)]
            else:
                for i in range(len(texts)):
                    yield from embed_with_fallback(texts.slice(i, 1))

    def embed_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        text_batches = [
            batch["question"].slice(start, batch_size)
            for start in range(0, len(batch), batch_size)
        ]
        vectors, errors = zip(
            *chain.from_iterable(map(embed_with_fallback, text_batches))
        )
        return dict(
            zip(
                types,
                [to_vectors(np.vstack(vectors)), pa.array(chain(*errors), pa.string())],
            )
        )

    return with_computed_columns(
        partition_for_concurrency(embedder, questions.drop("query_vector")),
        types,
        embed_batch,
    )


def embed_column(
    column: pa.Array, embedder: Embedder, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Embed an Arrow column within a task, returning each text's vector and its first and successful call sizes."""
    texts = column.fill_null("").to_numpy(zero_copy_only=False).tolist()
    matrix = np.empty((len(texts), embedder.dimensions), np.float32)
    sizes = np.empty((len(texts), 2), np.int32)
    offset = 0
    for start in range(0, len(texts), batch_size):
        batch = texts[start : start + batch_size]
        for vectors in _embed_with_split_retry(embedder, batch):
            matrix[offset : offset + len(vectors)] = vectors
            sizes[offset : offset + len(vectors)] = len(batch), len(vectors)
            offset += len(vectors)
    return matrix, sizes


def _embed_with_split_retry(
    embedder: Embedder, texts: Sequence[str]
) -> Iterator[Sequence[Sequence[float]]]:
    """Yield the vectors of each successful call in input order, splitting and retrying batches that time out."""
    pending = [texts]
    while pending:
        batch = pending.pop()
        try:
            vectors = embedder(batch)
        except Exception as error:
            mid = len(batch) // 2
            if mid and (
                isinstance(error, TimeoutError)
                or re.search(TIMEOUT_PATTERN, str(error))
            ):
                pending += [batch[mid:], batch[:mid]]
                continue
            raise
        if len(vectors) != len(batch):
            raise ModelError(
                f"{embedder.name} returned {len(vectors)} vectors for {len(batch)} texts"
            )
        if any(
            vector is None or len(vector) != embedder.dimensions for vector in vectors
        ):
            raise ModelError(
                f"{embedder.name} returned a vector that is not {embedder.dimensions} numbers long"
            )
        yield vectors

"""Exact (brute-force) nearest-neighbour search."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit
from pyspark.sql.types import ArrayType, FloatType

from policyloom.matrices import to_matrix, to_vectors, with_computed_columns
from policyloom.models.embedders import Embedder
from policyloom.operators.embedding import embed_column
from policyloom.scratch import checkpoint_and_count
from policyloom.search.grid import grid_search
from policyloom.search.ranking import (
    Ranking,
    TopKAccumulator,
    build_candidate_schema,
    rank_candidates,
)

# Maximum number of questions to broadcast: 2 MB at 64 dimensions, 128 MB at 4,096.
MAX_BROADCAST_QUESTIONS = 8_192


@dataclass(frozen=True)
class VectorDecoder:
    """Decodes corpus vectors from `column` inside the search task, instead of reading `embedding`.

    Like `embedding`, that column is excluded from the hits.
    """

    column: str
    decode: Callable[[pa.Array], np.ndarray]


def make_embedding_decoder(
    text_column: str, embedder: Embedder, batch_size: int
) -> VectorDecoder:
    """Create a decoder that embeds `text_column` during the scan, for a corpus with no stored vectors."""
    return VectorDecoder(
        text_column,
        lambda texts: embed_column(texts, embedder, batch_size)[0].astype(np.float64),
    )


def exact_search(
    questions: DataFrame,
    corpus: DataFrame,
    ranking: Ranking,
    decoder: VectorDecoder | None = None,
    broadcast_limit: int = MAX_BROADCAST_QUESTIONS,
) -> DataFrame:
    """Return the exact top-k hits for each question.

    Up to `broadcast_limit` questions are broadcast, which avoids shuffling the corpus. Above
    that limit, both sides are shuffled and compared block by block.
    """
    local_questions = collect_if_small(questions, ranking, broadcast_limit)
    if local_questions is not None:
        return scan_search(local_questions, questions, corpus, ranking, decoder)
    if decoder:
        corpus = with_computed_columns(
            corpus,
            {"embedding": ArrayType(FloatType())},
            lambda batch: {
                "embedding": to_vectors(decoder.decode(batch[decoder.column]))
            },
        ).drop(decoder.column)
    # Checkpoint first, so that counting rows to size the blocks does not compute the vectors twice.
    checkpointed = checkpoint_and_count(corpus.withColumn("cell", lit(0)))
    return grid_search(
        questions.withColumn("cells", array(lit(0))),
        checkpointed.rows,
        ranking,
        [checkpointed.count],
    )


def collect_if_small(
    questions: DataFrame, ranking: Ranking, limit: int
) -> pa.Table | None:
    """Collect the questions, or return None if there are more than `limit`. Fetches at most `limit + 1` rows."""
    collected = questions.select(*ranking.question_columns).limit(limit + 1).toArrow()
    return collected if len(collected) <= limit else None


def scan_search(
    local_questions: pa.Table,
    questions: DataFrame,
    corpus: DataFrame,
    ranking: Ranking,
    decoder: VectorDecoder | None = None,
) -> DataFrame:
    """Search by broadcasting `local_questions`, the collected `questions`. Each task emits only its local top-k."""
    broadcast_questions = corpus.sparkSession.sparkContext.broadcast(local_questions)
    decoder = decoder or VectorDecoder(
        "embedding", lambda vectors: to_matrix(vectors, ranking.dimensions)
    )
    payload_df = corpus.drop(decoder.column)
    payload_columns = payload_df.columns

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKAccumulator(broadcast_questions.value, ranking)
        for batch in batches:
            top_k.offer(
                pa.table(batch.select(payload_columns)),
                decoder.decode(batch[decoder.column]),
            )
        yield from top_k.candidates()

    candidates = corpus.mapInArrow(
        scan_partition, build_candidate_schema(questions, payload_df)
    )
    return rank_candidates(
        candidates, ranking, pc.max(local_questions["num_results"]).as_py() or 0
    )

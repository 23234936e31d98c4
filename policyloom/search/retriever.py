"""Vector search over a corpus with no persisted index, and enrichment of search hits."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from policyloom.operators.skew import (
    BROADCAST_ROWS,
    latest_per_key,
    lookup_join,
    prefilter_by_key_hash,
)
from policyloom.scratch import Counted, checkpoint_and_count
from policyloom.search.cells import DEFAULT_CELL_OPTIONS, CellIndex, CellOptions
from policyloom.search.ranking import Ranking


class Retriever:
    """Approximate cosine search over a corpus keyed by the column `key`, using a lazily built cell index.

    The hits for a question do not depend on which other questions are in the batch.
    """

    def __init__(
        self,
        corpus: DataFrame,
        dimensions: int,
        key: str = "chunk_key",
        options: CellOptions = DEFAULT_CELL_OPTIONS,
    ):
        self._corpus = corpus
        self._key = key
        self._ranking = Ranking(dimensions, keys=(key,))
        self._options = options

    def __call__(self, questions: DataFrame) -> DataFrame:
        hits_df = self._index.search(questions, self._ranking)
        details_df = self._corpus.drop("embedding")
        return (
            hits_df
            if details_df.columns == [self._key]
            else with_details(checkpoint_and_count(hits_df), details_df, self._key)
        )

    @cached_property
    def _index(self) -> CellIndex:
        return CellIndex.build(
            self._corpus.select(self._key, "embedding"),
            self._ranking.dimensions,
            self._options,
        )


def with_details(
    hits: Counted,
    details: DataFrame,
    key: str = "chunk_key",
    latest_by: str | None = None,
) -> DataFrame:
    """Join `hits` to the wide columns of `details` that were excluded from the search.

    `details` must be unique on `key` unless `latest_by` is set, in which case the row with the greatest
    `latest_by` is used. Small hit sets are broadcast to avoid shuffling `details`. Large ones use a skew-aware
    join, since a single row may match a large share of the questions.
    """
    if latest_by:
        details = latest_per_key(
            prefilter_by_key_hash(details, hits, key), [key], [latest_by]
        ).drop(latest_by)
    if hits.count <= BROADCAST_ROWS:
        return details.join(broadcast(hits.rows), key)
    return lookup_join(hits.rows, details, key, "inner", ["question_id"])

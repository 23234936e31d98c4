"""Question answering over prepared tables. Gold and the index are never modified."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from policyloom.errors import UnansweredError, require_positive
from policyloom.functions.vectors import is_valid_vector
from policyloom.jobs.index import VectorIndex
from policyloom.models.answerers import AnswerModel
from policyloom.models.embedders import Embedder
from policyloom.operators import answering
from policyloom.operators.answering import Search
from policyloom.operators.embedding import embed_column, try_embed_questions
from policyloom.operators.prompts import DEFAULT_INSTRUCTIONS, PASSAGE_COLUMNS
from policyloom.operators.quality import Check
from policyloom.operators.questions import (
    DEFAULT_PRESET,
    DEFAULT_NUM_RESULTS,
    resolve_questions,
)
from policyloom.operators.worklist import get_latest_embeddings, get_searchable_rows
from policyloom.scratch import Counted, checkpoint, checkpoint_and_count
from policyloom.search.cells import DEFAULT_CELL_OPTIONS, CellOptions
from policyloom.search.exact import exact_search
from policyloom.search.ranking import Ranking, with_num_results
from policyloom.search.retriever import Retriever, with_details

SMOKE_TEST_TOP_K = 5


@dataclass(frozen=True)
class SmokeTestReport:
    """Smoke test results, with one row per question in `answers`."""

    successes: int
    failures: int
    check: Check
    answers: DataFrame = field(repr=False)


def build_passage_search(
    passages_df: DataFrame,
    dimensions: int,
    exact: bool = False,
    cell_options: CellOptions = DEFAULT_CELL_OPTIONS,
) -> Search:
    """Build a search over passages with unique chunk keys: a full scan if `exact`, else a lazily built cell index."""
    if exact:
        return lambda questions_df: exact_search(
            questions_df, passages_df, Ranking(dimensions)
        )
    return Retriever(passages_df, dimensions, options=cell_options)


def build_gold_search(
    gold_df: DataFrame,
    dimensions: int,
    exact: bool = False,
    cell_options: CellOptions = DEFAULT_CELL_OPTIONS,
) -> Search:
    """Wrap `build_passage_search` for a Gold table that may have duplicate keys. Text is fetched only for hits."""
    vectors_df = get_searchable_rows(gold_df, dimensions, in_place=True).select(
        "chunk_key", "embedding"
    )
    search = build_passage_search(vectors_df, dimensions, exact, cell_options)
    details_df = gold_df.select(*PASSAGE_COLUMNS, "embedded_at")
    return lambda questions_df: with_details(
        checkpoint_and_count(search(questions_df)), details_df, latest_by="embedded_at"
    )


def search_index(
    index: VectorIndex, gold_df: DataFrame, probes: int | None = None
) -> Search:
    """Build a search that queries a stored index and fetches the text of each hit from Gold.

    An entry is valid only if `gold_df` still contains its chunk for the same model. Questions that hit stale entries
    are retried against the valid ones, so they get a full result set even when the index lags behind Gold.
    """
    texts_df = gold_df.select(
        "chunk_key", "chunk", "embedded_at", col("embedding_model").alias("gold_model")
    )

    def join_text(hits: Counted) -> DataFrame:
        joined_df = with_details(hits, texts_df, latest_by="embedded_at")
        return joined_df.filter("gold_model = embedding_model").drop("gold_model")

    def search(questions_df: DataFrame) -> DataFrame:
        hits = checkpoint_and_count(index.search(questions_df, probes))
        valid_hits = checkpoint_and_count(join_text(hits))
        if valid_hits.count == hits.count:
            return valid_hits.rows
        retry_ids_df = checkpoint(
            hits.rows.join(
                valid_hits.rows, ["question_id", "hit_rank"], "left_anti"
            ).select("question_id")
        )
        valid_keys_df = get_latest_embeddings(gold_df).select(
            "chunk_key", "embedding_model"
        )
        retry_hits = checkpoint_and_count(
            index.search(
                questions_df.join(retry_ids_df, "question_id", "left_semi"),
                probes,
                valid_keys_df,
            )
        )
        return valid_hits.rows.join(
            retry_ids_df, "question_id", "left_anti"
        ).unionByName(join_text(retry_hits))

    return search


def look_up(
    index: VectorIndex,
    embedder: Embedder,
    question: str,
    num_results: int = DEFAULT_NUM_RESULTS,
    max_vectors: int | None = None,
) -> DataFrame:
    """Return the hits for one question in a single scan of the relevant index partitions, reading no other table.

    Hits include `chunk` if the index was built `with_text`. They always include the `vectors_read` count, which
    exceeds `max_vectors` only if needed to fill the results. A question without words returns no hits.
    """
    require_positive("num_results", num_results)
    (vector,), _ = embed_column(pa.array([question], pa.string()), embedder, 1)
    hits_df, vectors_read = index.cells().look_up(
        vector, num_results, Ranking(index.dimensions), max_vectors
    )
    return hits_df.drop("question_id").withColumn(
        "vectors_read", lit(vectors_read).cast("bigint")
    )


def build_single_query_search(index: VectorIndex) -> Search:
    """Build a search for `Assistant.answer_one` that reads only a few partitions of an index built `with_text`."""

    def search(questions_df: DataFrame) -> DataFrame:
        query, *extra_queries = questions_df.take(2) or [
            Row(question_id=0, query_vector=[], num_results=1)
        ]
        if extra_queries:
            raise ValueError(
                "This search takes one question; use search_index for a table of them"
            )
        hits_df, _ = index.cells().look_up(
            np.array(query.query_vector), query.num_results, Ranking(index.dimensions)
        )
        return hits_df.withColumn("question_id", lit(query.question_id))

    return search


@dataclass(frozen=True)
class Assistant:
    """RAG pipeline that combines retrieval, prompting and an answer model.

    If `embedder` is set, it embeds the question text and must be the same model that embedded the
    chunks. Otherwise, questions must include a `query_vector` column.
    """

    search: Search
    dimensions: int
    model: AnswerModel
    embedder: Embedder | None = None
    batch_size: int = 1
    instructions: str = DEFAULT_INSTRUCTIONS

    def answer(self, questions_df: DataFrame) -> DataFrame:
        """Answer rows of `question_id`, `question` and `num_results`; see `answering.answer_from_hits`."""
        if self.embedder:
            # A zero vector is the correct embedding for a question without words; it just matches nothing.
            questions_df = checkpoint(
                try_embed_questions(questions_df, self.embedder, self.batch_size)
            )
        else:
            error = when(
                ~is_valid_vector("query_vector", self.dimensions),
                "The question has no usable vector",
            )
            questions_df = questions_df.withColumn("embedding_error", error)
        return answering.ask(questions_df, self.search, self.model, self.instructions)

    def answer_requests(
        self, requests_df: DataFrame, presets_df: DataFrame
    ) -> DataFrame:
        """Answer requests, each of which has free text, a `preset` or neither."""
        return self.answer(resolve_questions(requests_df, presets_df))

    def answer_one(
        self,
        presets_df: DataFrame,
        question: str = "",
        preset: str = DEFAULT_PRESET,
        num_results: int = DEFAULT_NUM_RESULTS,
    ) -> DataFrame:
        """Answer one question as a single row. Raises `UnansweredError` if there is no embedding, hit or answer."""
        require_positive("num_results", num_results)
        if not self.embedder:
            raise ValueError("A question given as text needs an embedder")
        row = {
            "question_id": 0,
            "question": question or "",
            "preset": preset or "",
            "num_results": num_results,
        }
        request_df = presets_df.sparkSession.createDataFrame(
            pa.Table.from_pylist([row])
        )
        result = checkpoint_and_count(
            self.answer_requests(request_df, presets_df), error=F.max("error_text")
        )
        if result.totals["error"]:
            raise UnansweredError(result.totals["error"])
        return result.rows

    def run_suite(
        self, questions_df: DataFrame, num_results: int = SMOKE_TEST_TOP_K
    ) -> SmokeTestReport:
        """Answer every question in a smoke test suite before reporting any failures."""
        result = checkpoint_and_count(
            self.answer(with_num_results(questions_df, num_results)),
            successes=count_if(col("status") == answering.OK),
        )
        successes = result.totals["successes"]
        failures = result.count - successes
        check = Check(
            "Smoke test",
            failures == 0,
            f"{successes} questions answered, {failures} failed",
        ).report()
        return SmokeTestReport(successes, failures, check, result.rows)

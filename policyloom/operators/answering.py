"""Batch question answering. A failed question gets an error status and does not affect the others."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from policyloom.errors import ModelError
from policyloom.matrices import batch_slices
from policyloom.models.answerers import AnswerModel, Passage
from policyloom.operators.embedding import partition_for_concurrency
from policyloom.operators.prompts import (
    DEFAULT_INSTRUCTIONS,
    aggregate_passages,
    format_sources,
    with_prompts,
)
from policyloom.session import limit_arrow_batches

# Question statuses, ordered by the pipeline stage that produces them.
BAD_K = "bad_k"
NO_EMBEDDING = "no_embedding"
NO_HITS = "no_hits"
MODEL_ERROR = "model_error"
OK = "ok"

# Prompts and passages use several times more memory as Python objects, so only this many are converted at once.
_MAX_CONCURRENT_CALLS = 128

Search = Callable[[DataFrame], DataFrame]


def ask(
    questions: DataFrame,
    search: Search,
    model: AnswerModel,
    instructions: str = DEFAULT_INSTRUCTIONS,
) -> DataFrame:
    """Retrieve passages for `questions` and answer them; see `answer_from_hits` for the output schema.

    `questions` has `question_id`, `question`, `num_results`, `query_vector` and an `embedding_error`
    that is null if embedding succeeded. `search` receives the valid questions and returns their ranked hits.
    """
    bad_k = when(
        col("num_results") < 1,
        _build_rejection(BAD_K, "The number of results must be at least 1"),
    )
    no_vector = when(
        col("embedding_error").isNotNull(),
        _build_rejection(NO_EMBEDDING, col("embedding_error")),
    )
    validated = questions.withColumn("refusal", coalesce(bad_k, no_vector))
    valid_questions = questions.filter("num_results > 0 AND embedding_error IS NULL")
    return answer_from_hits(validated, search(valid_questions), model, instructions)


def answer_from_hits(
    questions: DataFrame,
    hits: DataFrame,
    model: AnswerModel,
    instructions: str = DEFAULT_INSTRUCTIONS,
) -> DataFrame:
    """Build each question's prompt from its `hits` and send it to `model` as one user message.

    The result has one row per question: `question_id`, `question`, the `passages` used and their
    formatted `sources`, `status`, `answer` and `error_text`. Questions with no hits, or rejected
    by `ask`, skip the model call. The model is called every time the result is evaluated, so write
    it out before reusing it. Also sets a small Arrow batch size unless the session already configures one.
    """
    limit_arrow_batches(questions.sparkSession)
    rejection = col("refusal") if "refusal" in questions.columns else lit(None)
    no_hits = when(
        col("passages").isNull(),
        _build_rejection(NO_HITS, "No passage was found for the question"),
    )
    prompts = with_prompts(
        questions.join(aggregate_passages(hits), "question_id", "left"), instructions
    )
    requests = prompts.select(
        "question_id",
        "question",
        "passages",
        format_sources().alias("sources"),
        coalesce(rejection, no_hits).alias("refusal"),
        "prompt",
    )
    passthrough_fields = [
        field for field in requests.schema if field.name not in ("refusal", "prompt")
    ]
    result_columns = ["status", "answer", "error_text"]

    def answer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            b[row_slice]
            for b in batches
            for row_slice in batch_slices(len(b), _MAX_CONCURRENT_CALLS)
        ):
            results = [
                _generate_answer(model, **row)
                for row in batch.select(["refusal", "prompt", "passages"]).to_pylist()
            ]
            output_batch = batch.drop_columns(["refusal", "prompt"])
            for i, name in enumerate(result_columns):
                output_batch = output_batch.append_column(
                    name, pa.array([row[i] for row in results], pa.string())
                )
            yield output_batch

    schema = StructType(
        passthrough_fields
        + [StructField(name, StringType()) for name in result_columns]
    )
    return partition_for_concurrency(model, requests).mapInArrow(answer_batches, schema)


def _build_rejection(status: str, reason: Column | str) -> Column:
    return struct(lit(status).alias("status"), lit(reason).alias("reason"))


def _generate_answer(
    model: AnswerModel,
    refusal: Mapping[str, str] | None,
    prompt: str,
    passages: Sequence[Passage],
) -> tuple[str, str | None, str | None]:
    """Return the status, answer and error text for one question."""
    if refusal:
        return refusal["status"], None, refusal["reason"]
    try:
        text = model([{"role": "user", "content": prompt}], passages)
        if not text:
            raise ModelError("The answer is empty")
        return OK, text.encode(errors="replace").decode(), None
    except Exception as error:
        return MODEL_ERROR, None, repr(error)

"""Question-answering plans: question resolution, retrieval, prompt building and answer generation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from policyloom.jobs.ask import (
    SMOKE_TEST_TOP_K,
    Assistant,
    build_gold_search,
    search_index,
    build_passage_search,
)
from policyloom.jobs.gold import refresh_gold
from policyloom.jobs.index import VectorIndex
from policyloom.jobs.silver import refresh_silver, silver_table
from policyloom.models.answerers import AnswerModel, ExtractiveAnswerer
from policyloom.models.embedders import HashingEmbedder
from policyloom.operators import prompts
from policyloom.operators.answering import answer_from_hits
from policyloom.operators.embedding import embed_chunks
from policyloom.operators.history import get_live_chunks
from policyloom.operators.quality import enforce
from policyloom.operators.questions import DEFAULT_PRESET, DEFAULT_NUM_RESULTS
from policyloom.plans.dataset import (
    DIMENSIONS,
    LOCAL_BATCH_SIZE,
    MERGE_TIMESTAMP,
    Dataset,
    make_scratch_table,
)
from policyloom.scratch import create_scratch_folder
from policyloom.search.ranking import with_num_results

QUOTE_BEST_PASSAGE = ExtractiveAnswerer()
QUOTE_WITHIN_CONTEXT_LIMIT = ExtractiveAnswerer(context_limit=3_000)


def resolve_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's question from its free text, its preset or the default, and validate `num_results`."""
    return (
        Dataset(spark, data_dir)
        .questions()
        .select("question_id", "question", "origin", "num_results", "accepted")
    )


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each question's served hits as numbered context for the language model."""
    return prompts.assemble_context(Dataset(spark, data_dir)["served_hits"])


def list_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-facing source list for each answer, in rank order."""
    return prompts.list_sources(Dataset(spark, data_dir)["served_hits"])


def build_prompts(
    spark: SparkSession, data_dir: str, instructions: str = prompts.DEFAULT_INSTRUCTIONS
) -> DataFrame:
    """Build a prompt for every request that has a question and served hits."""
    data = Dataset(spark, data_dir)
    questions = data.questions().filter(col("question").isNotNull())
    with_passages = questions.join(
        prompts.aggregate_passages(data["served_hits"]), "question_id"
    )
    return prompts.with_prompts(with_passages, instructions).select(
        "question_id", "prompt_tail", "prompt"
    )


def generate_answers(
    spark: SparkSession, data_dir: str, model: AnswerModel = QUOTE_WITHIN_CONTEXT_LIMIT
) -> DataFrame:
    """Send each request's prompt, built from its served hits, to `model`, and store the answers and failures."""
    data = Dataset(spark, data_dir)
    answers = answer_from_hits(data.questions(), data["served_hits"], model)
    answers_table = make_scratch_table(spark, "answers").overwrite(
        answers.drop("passages")
    )
    return answers_table.read().select("question_id", "status", "answer", "error_text")


def ask_one_question(
    spark: SparkSession,
    data_dir: str,
    question: str = "",
    preset: str = DEFAULT_PRESET,
    num_results: int = DEFAULT_NUM_RESULTS,
    model: AnswerModel = QUOTE_BEST_PASSAGE,
) -> DataFrame:
    """Answer one question from the live chunks, embedded offline, and return a row for each source used."""
    data = Dataset(spark, data_dir)
    embedder = HashingEmbedder()
    chunks = get_live_chunks(data["chunk_history"]).select(*prompts.PASSAGE_COLUMNS)
    gold = embed_chunks(chunks, embedder, MERGE_TIMESTAMP, LOCAL_BATCH_SIZE).select(
        *chunks.columns, "embedding"
    )
    assistant = Assistant(
        build_passage_search(gold, embedder.dimensions, exact=True),
        embedder.dimensions,
        model,
        embedder,
    )
    answer = assistant.answer_one(
        data["question_presets"], question, preset, num_results
    )
    return answer.select("question", "answer", inline("passages")).select(
        col("hit_rank").alias("source_no"),
        "question",
        "chunk_key",
        "source_file",
        "category",
        "score",
        "answer",
    )


def ask_all_requests(
    spark: SparkSession, data_dir: str, model: AnswerModel = QUOTE_BEST_PASSAGE
) -> DataFrame:
    """Answer every request from the stored vectors, and store the answers with their sources."""
    data = Dataset(spark, data_dir)
    return _answer_and_store(
        data,
        Assistant(
            build_gold_search(data["chunk_embeddings"], DIMENSIONS), DIMENSIONS, model
        ),
    )


def ask_through_index(
    spark: SparkSession, data_dir: str, model: AnswerModel = QUOTE_BEST_PASSAGE
) -> DataFrame:
    """Build and store a vector index over Gold, then use it to answer every request, as a running service does."""
    data = Dataset(spark, data_dir)
    gold = data["chunk_embeddings"]
    index = VectorIndex(spark, create_scratch_folder(spark, "index")).build(
        gold, DIMENSIONS
    )
    return _answer_and_store(
        data, Assistant(search_index(index, gold), DIMENSIONS, model)
    )


def smoke_test_suite(
    spark: SparkSession,
    data_dir: str,
    num_results: int = SMOKE_TEST_TOP_K,
    model: AnswerModel = QUOTE_BEST_PASSAGE,
) -> DataFrame:
    """Run the question suite through exact retrieval and answering, and report its successes and failures."""
    data = Dataset(spark, data_dir)
    assistant = Assistant(
        build_gold_search(data["chunk_embeddings"], DIMENSIONS, exact=True),
        DIMENSIONS,
        model,
    )
    report = assistant.run_suite(data["suite_questions"], num_results)
    return report.answers.select(
        "question_id",
        "status",
        col("passages.chunk_key").alias("chunk_keys"),
        "answer",
        lit(report.successes).cast("bigint").alias("successes"),
        lit(report.failures).cast("bigint").alias("failures"),
    )


def refresh_then_ask(
    spark: SparkSession,
    data_dir: str,
    num_results: int = DEFAULT_NUM_RESULTS,
    now: datetime = MERGE_TIMESTAMP,
) -> DataFrame:
    """Refresh the Silver and Gold tables from Bronze, then answer the question suite using the same embedder."""
    data = Dataset(spark, data_dir)
    embedder = HashingEmbedder()
    silver = silver_table(spark, create_scratch_folder(spark, "silver"))
    gold = make_scratch_table(spark, "gold")
    refresh_silver(data.bronze(), silver, now)
    report = refresh_gold(silver.read(), gold, embedder, now, LOCAL_BATCH_SIZE)
    enforce(report.checks)

    # Gold has just passed its uniqueness check, so skip deduplication to avoid a shuffle.
    passages = (gold.read() if gold.exists else report.written).select(
        *prompts.PASSAGE_COLUMNS, "embedding"
    )
    search = build_passage_search(passages, embedder.dimensions, exact=True)
    assistant = Assistant(search, embedder.dimensions, QUOTE_BEST_PASSAGE, embedder)
    return assistant.answer(
        with_num_results(data["suite_questions"], num_results)
    ).selectExpr(
        "question_id",
        "status",
        "passages.chunk_key AS chunk_keys",
        "passages[0].score AS top_score",
        "answer",
    )


def _answer_and_store(data: Dataset, assistant: Assistant) -> DataFrame:
    answers = assistant.answer_requests(data["ask_requests"], data["question_presets"])
    answers_table = make_scratch_table(answers.sparkSession, "answers").overwrite(
        answers
    )
    return answers_table.read().selectExpr(
        "question_id",
        "question",
        "status",
        "passages.chunk_key AS chunk_keys",
        "answer",
    )

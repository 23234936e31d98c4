"""Tests for question answering. The questions and model responses are synthetic test data."""

import sys

import pytest

from policyloom.errors import DataQualityError, UnansweredError
from policyloom.jobs.ask import Assistant, build_passage_search
from policyloom.models.answerers import ExtractiveAnswerer
from policyloom.models.embedders import HashingEmbedder
from policyloom.operators.answering import answer_from_hits
from policyloom.operators.embedding import embed_texts
from policyloom.operators.quality import enforce
from policyloom.search.ranking import with_num_results
from tests.builders import make_dataframe, collect_sorted_tuples

EMBEDDER = HashingEmbedder(64)


@pytest.fixture(scope="module")
def search(spark):
    rows = [
        ("k1", "hotel.txt", None, "hotel {rates} 100%s"),
        ("k2", None, "hr", "leave days"),
    ]
    chunks = make_dataframe(
        spark,
        rows,
        "chunk_key string, source_file string, category string, chunk string",
    )
    return build_passage_search(embed_texts(chunks, "chunk", EMBEDDER), 64, exact=True)


@pytest.fixture(scope="module")
def presets(spark):
    return make_dataframe(
        spark,
        [("leave allowance", "leave?"), ("hotels", "hotel?")],
        "preset string, question string",
    )


def questions(spark, *texts: str):
    return make_dataframe(
        spark, list(enumerate(texts)), "question_id bigint, question string"
    )


def test_sends_full_prompt_as_single_user_message(search, presets):
    assistant = Assistant(
        search,
        64,
        lambda messages, _: repr(messages),
        EMBEDDER,
        instructions="Be brief: 5%d\n",
    )
    prompt = (
        "Be brief: 5%d\nPolicy context:\n"
        "[Source 1]\nsource_file: hotel.txt\ncategory: None\nchunk_key: k1\ntext: hotel {rates} 100%s\n\n"
        "[Source 2]\nsource_file: None\ncategory: hr\nchunk_key: k2\ntext: leave days\n\n"
        "Question:\nHotel %s?\n"
    )
    sources = "- source_file=hotel.txt, category=None, chunk_key=k1\n- source_file=None, category=hr, chunk_key=k2"
    answer_df = assistant.answer_one(presets, " Hotel %s?\n")
    assert collect_sorted_tuples(answer_df, "answer", "sources") == [
        (repr([{"role": "user", "content": prompt}]), sources)
    ]


@pytest.mark.parametrize(
    ("preset", "answer"),
    [("hotels", "hotel {rates} 100%s (hotel.txt)"), ("custom", "leave days (None)")],
)
def test_empty_question_falls_back_to_preset(search, presets, preset, answer):
    assistant = Assistant(search, 64, ExtractiveAnswerer(), EMBEDDER)
    assert assistant.answer_one(presets, preset=preset).first().answer == answer


def test_answer_one_raises_on_failure(search, presets):
    assistant = Assistant(search, 64, lambda messages, passages: "", EMBEDDER)
    with pytest.raises(ValueError, match="num_results"):
        assistant.answer_one(presets, num_results=0)
    with pytest.raises(UnansweredError, match="No passage"):
        assistant.answer_one(presets, "???")
    with pytest.raises(UnansweredError, match="answer is empty"):
        assistant.answer_one(presets, "leave")


def unreliable_answerer(messages, passages):
    question = messages[0]["content"].splitlines()[-1]
    if "crash" in question:
        raise KeyError
    return {"hotel silence": None, "hotel number": 7}.get(question, "Allowed")


def test_failures_are_isolated_per_question(spark, search):
    questions_df = with_num_results(
        questions(
            spark,
            "hotel",
            "hotel crash",
            "hotel silence",
            "hotel number",
            "???",
            "leave",
        ),
        1,
    )
    answers_df = Assistant(search, 64, unreliable_answerer, EMBEDDER).answer(
        questions_df
    )
    assert collect_sorted_tuples(
        answers_df, "question_id", "status", "answer", "length(error_text) > 0"
    ) == [
        (0, "ok", "Allowed", None),
        (1, "model_error", None, True),
        (2, "model_error", None, True),
        (3, "model_error", None, True),
        (4, "no_hits", None, True),
        (5, "ok", "Allowed", None),
    ]


class RejectingEmbedder(HashingEmbedder):
    def __call__(self, texts):
        return [
            [] if "refuse" in text else vector
            for text, vector in zip(texts, super().__call__(texts))
        ]


def test_embedding_failures_are_isolated_per_question(spark, search, presets):
    assistant = Assistant(
        search, 64, ExtractiveAnswerer(), RejectingEmbedder(64), batch_size=3
    )
    answers_df = assistant.answer(
        with_num_results(
            questions(spark, "hotel", "refuse", "leave", "leave").coalesce(1), 1
        )
    )
    assert collect_sorted_tuples(answers_df, "question_id", "status") == [
        (0, "ok"),
        (1, "no_embedding"),
        (2, "ok"),
        (3, "ok"),
    ]
    with pytest.raises(UnansweredError, match="not 64 numbers long"):
        assistant.answer_one(presets, "refuse")


def test_suite_runs_all_questions_before_failing(spark, search):
    assistant = Assistant(search, 64, unreliable_answerer, EMBEDDER)
    assert assistant.run_suite(questions(spark, "hotel", "leave")).check.passed
    report = assistant.run_suite(questions(spark, "hotel crash", "leave", "hotel"))
    assert (report.successes, report.failures, report.answers.count()) == (2, 1, 3)
    with pytest.raises(DataQualityError, match="2 questions answered, 1 failed"):
        enforce([report.check])


def test_task_limits_prompts_materialized_as_python_objects(spark):
    class AllocationCounter:
        concurrency = 1

        def __call__(self, messages, passages):
            return str(sys.getallocatedblocks())

    # The last question follows a full batch, so it measures the task's baseline allocations without one in memory.
    questions_df = spark.range(10_001).selectExpr(
        "id AS question_id", "'why?' AS question"
    )
    text_exprs = [
        f"'text' AS {name}"
        for name in ("source_file", "category", "chunk_key", "chunk")
    ]
    hits_df = questions_df.selectExpr(
        "question_id", "explode(sequence(1, 3)) AS hit_rank", *text_exprs
    )
    block_counts = [
        count
        for (count,) in collect_sorted_tuples(
            answer_from_hits(questions_df, hits_df, AllocationCounter()),
            "CAST(answer AS int)",
        )
    ]
    assert (
        len(block_counts) == 10_001 and max(block_counts) - min(block_counts) < 50_000
    )

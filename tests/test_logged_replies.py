"""Tests for parsing logged model responses. All responses are synthetic."""

from pyspark.sql.functions import col

from policyloom.operators.answer_replies import verdict, with_answers
from policyloom.operators.embedding_replies import parse_embedding_replies
from tests.builders import day, make_dataframe, collect_sorted_tuples

CALL_SCHEMA = "call_id bigint, called_at timestamp, embedding_model string, chunk_keys array<string>, response string"


def test_parses_embedding_response_formats(spark):
    expected = {
        '{"data": [{"embedding": [1, 2.5, -1e2]}]}': ("ok", [1.0, 2.5, -100.0]),
        '{"data": [], "predictions": [{"embeddings": [1, 2]}]}': ("ok", [1.0, 2.0]),
        '{"data": [{"embedding": [], "embeddings": ["1.5", 2]}]}': ("ok", [1.5, 2.0]),
        '{"predictions": [[1, 2]]}': ("bad_item", None),
        '{"data": [{"embeddings": []}]}': ("bad_item", None),
        '{"data": [{"embedding": [1, "two"]}]}': ("bad_item", None),
        '{"data": [{"embedding": [1, true]}]}': ("bad_item", None),
        '{"data": [{"embedding": [1, null]}]}': ("bad_item", None),
        '{"data": [{"embedding": ["Infinity"]}]}': ("bad_item", None),
        '{"data": [{"embedding": [[1]]}]}': ("bad_item", None),
        '{"data": [{"embeddings": "[1]"}]}': ("bad_item", None),
        '{"data": [{"embedding": [1]}, {"embedding": [2]}]}': ("count_mismatch", None),
        "{}": ("count_mismatch", None),
        "[]": ("bad_json", None),
        '{"data": [{"embedd': ("bad_json", None),
        None: ("call_failed", None),
    }
    calls_df = make_dataframe(
        spark,
        [
            (n, day(1), "model", ["key"], response)
            for n, response in enumerate(expected)
        ],
        CALL_SCHEMA,
    )
    parsed_rows = sorted(parse_embedding_replies(calls_df).collect())
    assert [(row.status, row.embedding) for row in parsed_rows] == list(
        expected.values()
    )


def test_parses_answer_response_formats(spark):
    content_parts = '[{"type": "other", "text": "x"}, "y", {"type": "text", "text": "a"}, {"type": "text", "text": "b"}]'
    expected = {
        '{"choices": [{"message": {"content": " yes"}}]}': ("ok", " yes"),
        '{"choices": [{"message": {"content": ' + content_parts + "}}]}": ("ok", "ab"),
        '{"choices": [], "predictions": ["yes"]}': ("ok", "yes"),
        '{"predictions": [{"content": "", "text": "t", "generated_text": "g"}]}': (
            "ok",
            "t",
        ),
        '{"choices": [{"message": {"content": ""}}], "predictions": ["yes"]}': (
            "empty",
            None,
        ),
        '{"choices": [{"text": "yes"}]}': ("unsupported", None),
        '{"predictions": [7]}': ("unsupported", None),
        None: ("call_failed", None),
    }
    rows = [(n, n, day(1), response) for n, response in enumerate(expected)]
    responses_df = make_dataframe(
        spark,
        rows,
        "reply_id bigint, question_id bigint, replied_at timestamp, response string",
    )
    assert [
        (row.status, row.answer) for row in sorted(with_answers(responses_df).collect())
    ] == list(expected.values())


def test_verdict_matches_whole_phrase_at_start_of_answer(spark):
    expected = {
        "**NOT ALLOWED**: see a.txt": "not allowed",
        "1. Allowed": "allowed",
        "not found": "not found",
        "Conditionally, yes": "none",
        "It is allowed": "none",
    }
    answers_df = make_dataframe(
        spark, [(answer,) for answer in expected], "answer string"
    )
    assert (
        dict(
            collect_sorted_tuples(
                answers_df.withColumn("verdict", verdict(col("answer")))
            )
        )
        == expected
    )

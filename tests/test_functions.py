import math
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, struct, to_json

from policyloom.functions import json_values, keys, text, times, vectors
from policyloom.operators.chunking import ChunkingConfig, explode_chunks
from policyloom.operators.deliveries import with_keys
from tests.builders import make_dataframe


def evaluate_expression(spark, data_type: str, values: list, expression) -> list:
    df = make_dataframe(spark, list(enumerate(values)), f"place int, value {data_type}")
    return (
        df.select("place", expression(col("value")))
        .toArrow()
        .sort_by("place")[1]
        .to_pylist()
    )


def test_keys_match_known_hashes(spark):
    rows = [
        ("a.txt", "hr/a.txt", "hello", "hr", 0),
        ("a.txt", "hr/a.txt", "hello", None, 0),
    ]
    schema = "source_file string, path string, content string, category string, chunk_index int"
    keyed_df = with_keys(make_dataframe(spark, rows, schema))
    labelled, unlabelled = keyed_df.withColumn("chunk_key", keys.chunk_key()).collect()
    assert (
        labelled.record_id
        == "a0e5686e88ba0a47aa6129a2059238f8f951c9cd34cc627df324d463c354ac2a"
    )
    assert (
        labelled.content_hash
        == "34f737fe20c4916c7d8e5b219d17772524993bb5af2d5a050d8ff45b768cd8d5"
    )
    assert (
        labelled.chunk_key
        == "305de00c585c3392e5931584f854dbbeb8353f15b602d6f8346e074f32efcd33"
    )
    assert (
        unlabelled.content_hash
        == "2cf24dba5fb0a30e26e83b2ac5b9e29e1b161e5c1fa7425e73043362938b9824"
    )


def test_chunk_lengths_at_boundaries(spark):
    expected = {
        0: [],
        50: [],
        51: [51],
        450: [450],
        451: [451, 51],
        500: [500, 100],
        851: [500, 451, 51],
    }
    chunks_per_text = evaluate_expression(
        spark, "string", ["🧳" * length for length in expected], ChunkingConfig().chunks
    )
    assert [list(map(len, chunks)) for chunks in chunks_per_text] == list(
        expected.values()
    )


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.text("ab\r\n 🧳é\u0301", max_size=40), min_size=5, max_size=30),
    st.integers(1, 9),
    st.data(),
)
def test_chunks_match_python_slices(spark, texts, size, data):
    config = ChunkingConfig(
        size, data.draw(st.integers(0, size - 1)), data.draw(st.integers(0, size - 1))
    )

    def build_chunk_summary(value):
        length = F.length(value)
        return struct(
            config.chunks(value), config.count(length), config.uncovered(length)
        )

    for input_text, actual in zip(
        texts, evaluate_expression(spark, "string", texts, build_chunk_summary)
    ):
        starts = [
            start
            for start in range(0, len(input_text), config.step)
            if len(input_text) - start > config.min_chars
        ]
        covered = {
            offset
            for start in starts
            for offset in range(start, min(start + size, len(input_text)))
        }
        expected = [
            [input_text[start : start + size] for start in starts],
            len(starts),
            len(input_text) - len(covered),
        ]
        assert list(actual.values()) == expected


def test_long_text_is_chunked_without_truncation(spark):
    long_text_df = spark.range(1).select(repeat(lit("a🧳"), 2_000_000).alias("text"))
    assert explode_chunks(long_text_df, "text").agg(
        count("*"), F.sum("chunk_length")
    ).first() == (10_000, 4_999_900)


@pytest.mark.parametrize("arguments", [(500, -1), (500, 500), (0, 0), (50, 0, 50)])
def test_rejects_invalid_chunking_config(arguments):
    with pytest.raises(ValueError):
        ChunkingConfig(*arguments)


def test_strips_unicode_whitespace(spark):
    values = ["\u00a0\t a  b\u3000\r\n", "\u2028\x85", "\u200bx", None]
    assert evaluate_expression(spark, "string", values, text.strip_white_space) == [
        "a  b",
        "",
        "\u200bx",
        None,
    ]


def test_dates_are_utc_and_times_are_floored(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, 59, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 12, tzinfo=timezone.utc),
    ]
    assert evaluate_expression(spark, "timestamp", timestamps, times.utc_date) == [
        date(2024, 3, 1),
        date(1969, 12, 31),
    ]
    assert evaluate_expression(
        spark,
        "bigint",
        [1_999_999, -1],
        lambda micros: times.whole(micros, times.SECOND),
    ) == [1, -1]


def test_only_complete_finite_nonzero_vectors_are_valid(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    results = evaluate_expression(
        spark,
        "array<float>",
        [[0.0, -1.0], *invalid_vectors],
        lambda _: vectors.is_valid_vector("value", 2),
    )
    assert results == [True] + [False] * len(invalid_vectors)


def test_parse_strict_requires_exactly_one_json_value(spark):
    valid_json = {
        ' {"a": 1}\n': '{"a":1}',
        '{"a": 1, "a": 2}': '{"a":2}',
        "[]": "[]",
        "null": "null",
    }
    # Synthetic examples of malformed JSON.
    malformed_json = [
        "",
        "{} x",
        "{}{}",
        "{}]",
        "{},{}",
        "{},1]",
        "{'a': 1}",
        "[1,]",
        '{"a": NaN}',
        '"open',
        None,
    ]
    parsed = evaluate_expression(
        spark,
        "string",
        [*valid_json, *malformed_json],
        lambda value: to_json(json_values.parse_strict(value)),
    )
    assert parsed == [*valid_json.values()] + [None] * len(malformed_json)

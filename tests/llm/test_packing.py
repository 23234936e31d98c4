import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from policyloom.llm.packing import (
    DEFAULT_COSTS,
    best_fit,
    pack_documents,
    build_token_sequences,
)
from policyloom.llm.tokens import SPLIT_PATTERN, Tokenizer
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import documents, in_order, text

COSTS = {32: 40, 64: 70, 256: 300}


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def plain_tokens(tokenizer):
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda content: [
        *encoding.encode_ordinary(content or ""),
        tokenizer.end_of_text,
    ]


def test_encoder_and_cached_counter_match_tiktoken(tokenizer, plain_tokens):
    encode = tokenizer.encoder()
    count_tokens = tokenizer.counter()

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.text("the's  \n\t|<>.1é中\xa0\u2003😀", max_size=30),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tiktoken(texts):
        expected = list(map(plain_tokens, texts))
        batch = pa.array(texts, pa.binary())
        assert encode(batch).to_pylist() == expected and count_tokens(
            batch
        ).tolist() == list(map(len, expected))

    assert_matches_tiktoken()


def test_very_long_word_round_trips(tokenizer):
    word = pa.array(["x" + "中" * 100_000 + " " * 100_000], pa.binary())
    (tokens,), bytes_by_token = tokenizer.encoder()(word).to_pylist(), {
        rank: token_bytes for token_bytes, rank in tokenizer.ranks.items()
    }
    assert b"".join(map(bytes_by_token.get, tokens[:-1])) == word[
        0
    ].as_py() and tokenizer.counter()(word) == len(tokens)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 256) | st.integers(1, 40)))
def test_best_fit_selects_tightest_bin_and_lowest_cost_length(sizes):
    sizes.sort(reverse=True)
    bins, offsets, lengths = best_fit(sizes, COSTS)
    capacities, loads = [], []
    for size, bin_id, offset in zip(sizes, bins, offsets):
        remaining_capacities = [
            capacity - load
            for capacity, load in zip(capacities, loads)
            if capacity - load >= size
        ]
        if not remaining_capacities:
            capacities, loads = [*capacities, 64 if size <= 64 else 256], [*loads, 0]
        assert offset == loads[bin_id] and capacities[bin_id] - offset == min(
            remaining_capacities, default=capacities[-1]
        )
        loads[bin_id] += size
    assert lengths == [
        min(length for length in COSTS if length >= load) for load in loads
    ]


def test_best_fit_opens_intermediate_length_and_shrinks_last_bin():
    bins, offsets, lengths = best_fit([5000, 3000, 1500, 500, 300], DEFAULT_COSTS)
    assert (bins, offsets, lengths) == (
        [0, 0, 1, 1, 2],
        [0, 5000, 0, 1500, 0],
        [8192, 2048, 512],
    )


def test_packed_sequences_preserve_all_tokens(spark, tokenizer, plain_tokens):
    rows = [(n, text(n, n * n % 97)) for n in range(60)]
    rows += [
        (70, None),
        (71, ""),
        (None, "nameless"),
        (72, "twice"),
        (72, "twice"),
        (72, "tie"),
        (73, text(1, 30_000)),
    ]
    docs = documents(spark, rows)
    placements = pack_documents(docs, tokenizer, COSTS, pool_pieces=150)
    sequences = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            build_token_sequences(docs, placements, tokenizer)
        )
    }
    placement_rows = collect_sorted_tuples(placements.drop("row_key"))

    actual = [
        (doc_id, start, sequences[sequence_id][0][offset : offset + size])
        for doc_id, start, size, sequence_id, _, offset in placement_rows
    ]
    tokenized_docs = [(doc_id, plain_tokens(content)) for doc_id, content in rows]
    expected = [
        (doc_id, start, tokens[start : start + 256])
        for doc_id, tokens in tokenized_docs
        for start in range(0, len(tokens), 256)
    ]
    assert in_order(actual) == in_order(expected)
    assert all(
        len(sequences[sequence_id][0]) == length
        for *_, sequence_id, length, _ in placement_rows
    )
    packed_token_count = sum(sum(sizes) for _, sizes in sequences.values())
    assert packed_token_count > 0.98 * sum(
        len(tokens) for tokens, _ in sequences.values()
    )
    assert (
        collect_sorted_tuples(
            pack_documents(docs.repartition(5), tokenizer, COSTS, pool_pieces=150).drop(
                "row_key"
            )
        )
        == placement_rows
    )


def test_empty_input_returns_no_sequences(spark, tokenizer):
    docs = documents(spark, [])
    assert build_token_sequences(
        docs, pack_documents(docs, tokenizer), tokenizer
    ).isEmpty()

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from policyloom.errors import ModelError
from policyloom.models.embedders import HashingEmbedder
from policyloom.operators.embedding import embed_column, embed_texts
from tests import brute_force
from tests.builders import make_dataframe, collect_sorted_tuples


class ScriptedEmbedder:
    """Fake embedder that embeds each text as its length and raises `error` for batches larger than `limit`."""

    name, dimensions = "scripted", 1

    def __init__(self, limit: int, error: Exception):
        self.limit = limit
        self.error = error
        self.call_sizes = []

    def __call__(self, texts):
        self.call_sizes.append(len(texts))
        if len(texts) > self.limit:
            raise self.error
        return [[len(text)] for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
@example(["ΟΔΟΣ.Α İx snake_case e\u0301 ½ \x00\x1f", "", " "] * 4)
@example([""] * 9)
def test_hashing_embedder_counts_alphanumeric_tokens(texts):
    assert HashingEmbedder(32)(texts).tolist() == [
        brute_force.hash_embed(text, 32) for text in texts
    ]


@pytest.mark.parametrize(
    "error",
    [RuntimeError("Request Timed Out"), OSError("GATEWAY_TIMEOUT"), TimeoutError()],
)
def test_timed_out_batches_are_split_and_retried_in_order(error):
    embedder = ScriptedEmbedder(2, error)
    embeddings, batch_sizes = embed_column(
        pa.array([None, "a", "bb", "ccc", "dddd", "eeeee"]), embedder, batch_size=5
    )
    assert embedder.call_sizes == [5, 2, 3, 1, 2, 1]
    assert embeddings.ravel().tolist() == [0, 1, 2, 3, 4, 5]
    assert batch_sizes.tolist() == [[5, 2], [5, 2], [5, 1], [5, 2], [5, 2], [1, 1]]


@pytest.mark.parametrize(
    ("message", "call_sizes"), [("quota time-out", [2]), ("timeout", [2, 1])]
)
def test_non_retryable_errors_and_persistent_timeouts_are_raised(message, call_sizes):
    embedder = ScriptedEmbedder(0, RuntimeError(message))
    with pytest.raises(RuntimeError, match=message):
        embed_column(pa.array(["a", "b"]), embedder, batch_size=2)
    assert embedder.call_sizes == call_sizes


@pytest.mark.parametrize(
    "vectors", [[[1.0]], [[1.0]] * 3, [[1.0], []], [[1.0], None], np.ones((2, 2))]
)
def test_rejects_embeddings_with_invalid_shape(vectors):
    class InvalidShapeEmbedder:
        name, dimensions = "careless", 1

        def __call__(self, texts):
            return vectors

    with pytest.raises(ModelError):
        embed_column(pa.array(["a", "b"]), InvalidShapeEmbedder(), batch_size=2)


@pytest.mark.parametrize(("batch_size", "partitions"), [(1, 1), (3, 4), (100, 2)])
def test_embeddings_are_independent_of_batch_size_and_partitioning(
    spark, batch_size, partitions
):
    texts = [None, "", *(f"Word {number} wörd" for number in range(30))]
    df = make_dataframe(spark, [(text,) for text in texts], "text string").repartition(
        partitions
    )
    expected = sorted(
        ((text, brute_force.hash_embed(text or "", 8)) for text in texts), key=repr
    )
    assert (
        collect_sorted_tuples(embed_texts(df, "text", HashingEmbedder(8), batch_size))
        == expected
    )

"""Tests for the HTTP model clients with the network mocked. The responses, URL and token are synthetic."""

import io
import json
import urllib.error
import urllib.request

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from policyloom.errors import ModelError
from policyloom.models.hosted import Endpoint, HostedAnswerer, HostedEmbedder
from policyloom.operators.answer_replies import extract_answer_text
from policyloom.operators.embedding import embed_texts
from policyloom.plans import asking, embeddings
from tests.awkward_tables import ANSWER_REPLIES
from tests.builders import make_dataframe, collect_sorted_tuples

URL = "https://models.invalid/embed"


def mock_http_responses(
    monkeypatch, *outcomes: int | Exception
) -> list[urllib.request.Request]:
    """Mock urlopen with a sequence of HTTP statuses or exceptions and return the list of captured requests."""
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if isinstance(outcomes[len(requests) - 1], Exception):
            raise outcomes[len(requests) - 1]
        if outcomes[len(requests) - 1] != 200:
            raise urllib.error.HTTPError(
                URL, outcomes[len(requests) - 1], "refused", {}, io.BytesIO()
            )
        return io.BytesIO(b'{"fine": true}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return requests


def test_retries_transient_http_errors_with_bearer_token(monkeypatch):
    monkeypatch.setenv("MODEL_TOKEN", "made-up")
    requests = mock_http_responses(monkeypatch, 429, 503, 200)
    assert Endpoint(URL, "MODEL_TOKEN", first_pause_seconds=0)({"input": ["é"]}) == {
        "fine": True
    }
    assert (json.loads(requests[2].data), requests[2].get_header("Authorization")) == (
        {"input": ["é"]},
        "Bearer made-up",
    )


def test_retries_connection_errors(monkeypatch):
    connection_errors = [
        urllib.error.URLError(ConnectionRefusedError()),
        ConnectionResetError(),
    ]
    mock_http_responses(monkeypatch, *connection_errors, 200)
    assert Endpoint(URL, first_pause_seconds=0)({}) == {"fine": True}
    mock_http_responses(monkeypatch, *connection_errors)
    with pytest.raises(ConnectionResetError):
        Endpoint(URL, attempts=2, first_pause_seconds=0)({})


@pytest.mark.parametrize(
    ("statuses", "error"),
    [
        ([401], urllib.error.HTTPError),
        ([429, 429], urllib.error.HTTPError),
        ([504], TimeoutError),
    ],
)
def test_raises_on_non_retryable_status_or_exhausted_retries(
    monkeypatch, statuses, error
):
    requests = mock_http_responses(monkeypatch, *statuses)
    with pytest.raises(error):
        Endpoint(URL, attempts=2, first_pause_seconds=0)({})
    assert len(requests) == len(statuses)


@pytest.mark.parametrize(
    ("reply", "vectors"),
    [
        ({"data": [{"embedding": [1, 2]}, {"embedding": [3, 4]}]}, [[1, 2], [3, 4]]),
        ({"data": [], "predictions": [{"embeddings": [1, 2]}]}, [[1, 2]]),
        ({"data": [{"embedding": [], "embeddings": ["1.5"]}]}, [[1.5]]),
    ],
)
def test_parses_vectors_from_supported_response_formats(reply, vectors):
    assert HostedEmbedder("model", 2, lambda body: reply)(["text"]) == vectors


@pytest.mark.parametrize(
    "reply", [{}, [], {"predictions": [[1, 2]]}, {"data": [{"embeddings": []}]}]
)
def test_rejects_responses_without_vectors(reply):
    with pytest.raises(ModelError):
        HostedEmbedder("model", 2, lambda body: reply)(["text"])


def test_client_and_log_parser_extract_same_answers(spark):
    def parse_with_client(response: str | None) -> str | None:
        try:
            return (
                HostedAnswerer("model", lambda body: json.loads(response or ""))([], [])
                or ""
            )
        except (ModelError, json.JSONDecodeError):
            return None

    responses_df = make_dataframe(
        spark, [(response,) for response in ANSWER_REPLIES], "response string"
    )
    parser_answers = dict(
        collect_sorted_tuples(
            responses_df.withColumn("text", extract_answer_text(col("response")))
        )
    )
    assert parser_answers == {
        response: parse_with_client(response) for response in ANSWER_REPLIES
    }


def test_gold_build_succeeds_when_large_batches_time_out(spark, datasets):
    def fake_endpoint(body):
        if len(body["input"]) > 2:
            raise TimeoutError
        return {"data": [{"embedding": [len(text), 1]} for text in body["input"]]}

    gold_df = embeddings.gold_first_build(
        spark,
        datasets["awkward"],
        HostedEmbedder("remote", 2, fake_endpoint),
        batch_size=16,
    )
    assert set(
        collect_sorted_tuples(
            gold_df, "embedding_model", "embedding[0] = length(chunk)"
        )
    ) == {("remote", True)}


def test_concurrency_sets_embedding_partition_count(spark):
    def fake_endpoint(body):
        return {"data": [{"embedding": [TaskContext.get().partitionId()]}]}

    texts_df = spark.range(40, numPartitions=10).selectExpr("string(id) AS text")
    embedded_df = embed_texts(
        texts_df, "text", HostedEmbedder("remote", 1, fake_endpoint, concurrency=3)
    )
    assert set(collect_sorted_tuples(embedded_df, "embedding[0]")) == {(0,), (1,), (2,)}


def test_answers_requests_via_chat_endpoint(spark, datasets):
    def fake_endpoint(body):
        (message,) = body["messages"]
        return {
            "choices": [
                {"message": {"content": f"{message['role']}: {message['content']}"}}
            ]
        }

    answers_df = asking.ask_all_requests(
        spark, datasets["awkward"], HostedAnswerer("remote", fake_endpoint)
    ).filter("status = 'ok'")
    echo_checks = collect_sorted_tuples(
        answers_df,
        "startswith(answer, 'user: ')",
        "endswith(answer, 'Question:\\n' || question || '\\n')",
    )
    assert set(echo_checks) == {(True, True)}

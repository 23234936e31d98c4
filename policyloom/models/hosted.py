"""Clients for embedding and chat models served over HTTP with JSON bodies.

A client's `concurrency` sets the number of tasks that call it, which caps the number of in-flight requests.
If it is unset, Spark chooses the number of tasks based on the data size.
"""

import http.client
import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from policyloom.errors import ModelError, require_positive
from policyloom.models.answerers import Message, Passage

# Retryable HTTP statuses: Too Many Requests, Bad Gateway and Service Unavailable.
_BUSY_STATUSES = (429, 502, 503)

# HTTP timeout statuses. These are not retried here because the embedding operator retries with smaller batches.
_TIMEOUT_STATUSES = (408, 504)

# Fields of a "predictions" item that may contain the answer, in priority order.
PREDICTION_TEXT_FIELDS = ("content", "text", "generated_text")

RequestFn = Callable[[Mapping[str, Any]], Any]


@dataclass(frozen=True)
class Endpoint:
    """Posts a JSON body to `url` and returns the decoded response.

    `token_variable` names an executor environment variable that contains a bearer token, so the
    token itself never appears in a Spark plan or log. Retryable HTTP statuses and connection errors
    are retried with exponential backoff.
    """

    url: str
    token_variable: str | None = None
    timeout_seconds: float = 60.0
    attempts: int = 4
    first_pause_seconds: float = 1.0

    def __post_init__(self) -> None:
        require_positive("attempts", self.attempts)

    def __call__(self, body: Mapping[str, Any]) -> Any:
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.token_variable:
            request.add_unredirected_header(
                "Authorization", f"Bearer {os.environ[self.token_variable]}"
            )
        for attempt in range(1, self.attempts + 1):
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return json.load(response)
            except urllib.error.HTTPError as exc:
                if exc.code in _TIMEOUT_STATUSES:
                    raise TimeoutError(f"{self.url} timed out") from exc
                if exc.code not in _BUSY_STATUSES or attempt == self.attempts:
                    raise
            except (urllib.error.URLError, ConnectionError, http.client.HTTPException):
                if attempt == self.attempts:
                    raise
            time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))


@dataclass(frozen=True)
class HostedEmbedder:
    """An embedder backed by an endpoint that returns vectors under `data` or `predictions`."""

    name: str
    dimensions: int
    send: RequestFn
    concurrency: int | None = None

    def __call__(self, texts: Sequence[str]) -> list[list[float]]:
        match self.send({"model": self.name, "input": list(texts)}):
            case {"data": [_, *_] as items} | {"predictions": [*items]}:
                return [_extract_vector(item) for item in items]
        raise ModelError(f"{self.name} replied without vectors")


@dataclass(frozen=True)
class HostedAnswerer:
    """An answer model backed by an endpoint that returns answers under `choices` or `predictions`."""

    name: str
    send: RequestFn
    concurrency: int | None = None

    def __call__(
        self, messages: Sequence[Message], passages: Sequence[Passage]
    ) -> str | None:
        match self.send({"model": self.name, "messages": list(messages)}):
            case {"choices": [choice, *_]}:
                return _extract_choice_text(choice)
            case {"predictions": [str(text), *_]}:
                return text
            case {"predictions": [dict(fields), *_]}:
                texts = map(fields.get, PREDICTION_TEXT_FIELDS)
                return next(
                    (text for text in texts if text and isinstance(text, str)), None
                )
        raise ModelError(f"{self.name} replied in an unknown shape")


def _extract_vector(item: Any) -> list[float]:
    match item:
        case {"embedding": [_, *_] as vector} | {"embeddings": [_, *_] as vector}:
            return list(map(float, vector))
    raise ModelError("An item of the reply holds no vector")


def _extract_choice_text(choice: Any) -> str | None:
    match choice:
        case {"message": {"content": str() | None as text}}:
            return text
        case {"message": {"content": [*parts]}}:
            return "".join(map(_extract_part_text, parts))
    raise ModelError("The reply's first choice holds no message")


def _extract_part_text(part: Any) -> str:
    match part:
        case {"type": "text", "text": str(text)}:
            return text
    return ""

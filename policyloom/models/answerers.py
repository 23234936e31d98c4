"""Answer models turn a prompt into an answer."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from policyloom.errors import ModelError

Message = Mapping[str, str]
Passage = Mapping[str, Any]


class AnswerModel(Protocol):
    """Anything picklable that answers one chat. It is called inside tasks.

    `messages` holds the prompt as a single user message. `passages` are the hits quoted in that
    prompt, best first, for models that take their grounding documents as separate fields.
    """

    def __call__(
        self, messages: Sequence[Message], passages: Sequence[Passage]
    ) -> str | None: ...


@dataclass(frozen=True)
class ExtractiveAnswerer:
    """Answers with the best passage and its source file, so that the ask flow runs without a language model.

    With `context_limit` it refuses, as a real model would, passages that total more code points than that.
    """

    context_limit: int | None = None

    def __call__(self, messages: Sequence[Message], passages: Sequence[Passage]) -> str:
        length = sum(len(passage["chunk"]) for passage in passages)
        if self.context_limit is not None and length > self.context_limit:
            raise ModelError(
                f"The passages hold {length} characters; the limit is {self.context_limit}"
            )
        return "{chunk} ({source_file})".format_map(passages[0])

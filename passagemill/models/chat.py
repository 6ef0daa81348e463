"""Answer models and judges: interfaces, an HTTP client and offline stubs.

The stubs only exercise the pipeline. Their answers and scores do not reflect quality.
"""

import json
import os
import urllib.request
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from passagemill.defaults import BATCH_CONTEXT_CHARS, METRICS
from passagemill.models.templates import JUDGE_TEMPLATE
from passagemill.models.words import words

Transport = Callable[[str, dict[str, str], bytes, float], bytes]


class ChatModel(Protocol):
    """Replies to a prompt. Calls to a ``hosted`` model are rate-limited by default."""

    name: str
    hosted: bool

    def complete(
        self,
        prompt: str,
        max_tokens: int | None = None,
        temperature: float | None = None,
    ) -> str:
        """Return the completion for a single user message. Raises if the call fails."""


class Judge(Protocol):
    """Scores an answer against the context that was retrieved for its question."""

    name: str
    hosted: bool

    def assess(self, question: str, context: str, answer: str) -> str:
        """Return '- Metric: D/5' score lines and an explanation. Raises if the call fails."""


def post(url: str, headers: dict[str, str], body: bytes, timeout: float) -> bytes:
    """Send one HTTP POST and return the response body."""
    request = urllib.request.Request(url, body, method="POST")
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class HostedChatModel:
    """A model served by a chat-completions endpoint, either remote or local to the executors.

    The API key is read on the executor from the environment variable named by ``key_variable``, so
    it never appears in a query plan or a saved table. If the variable is unset, no key is sent.
    """

    base_url: str
    name: str
    key_variable: str = "CHAT_API_KEY"
    timeout: float = 120.0
    transport: Transport = post
    hosted: bool = True

    def complete(
        self,
        prompt: str,
        max_tokens: int | None = None,
        temperature: float | None = None,
    ) -> str:
        options = {"max_tokens": max_tokens, "temperature": temperature}
        request = {
            "model": self.name,
            "messages": [{"role": "user", "content": prompt}],
            **{option: value for option, value in options.items() if value is not None},
        }
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.key_variable, "").strip():
            headers["Authorization"] = f"Bearer {api_key}"
        url = f"{self.base_url.rstrip('/')}/chat/completions"
        response = json.loads(
            self.transport(url, headers, json.dumps(request).encode(), self.timeout)
        )
        if not response.get("choices"):
            raise RuntimeError(
                f"no completion in the reply: {response.get('error', response)}"
            )
        return response["choices"][0]["message"]["content"]


class ChatJudge:
    """A judge that sends the rendered scoring prompt to a chat model, with the model's defaults."""

    def __init__(self, model: ChatModel, template: str = JUDGE_TEMPLATE):
        self.name = f"{model.name}/prompt-{zlib.crc32(template.encode()):08x}"
        self.hosted = model.hosted
        self.model = model
        self.template = template

    def assess(self, question: str, context: str, answer: str) -> str:
        prompt = self.template.format(question=question, context=context, answer=answer)
        return self.model.complete(prompt)


@dataclass(frozen=True)
class EchoModel:
    """Stub with a small context window that echoes its prompt, counting code points as tokens."""

    max_prompt_chars: int = BATCH_CONTEXT_CHARS
    name: str = "stand-in:echo"
    hosted: bool = False

    def complete(
        self,
        prompt: str,
        max_tokens: int | None = None,
        temperature: float | None = None,
    ) -> str:
        if len(prompt) > self.max_prompt_chars:
            raise ValueError("prompt too long")
        return prompt[:max_tokens]


@dataclass(frozen=True)
class QuotingModel:
    """Stub that quotes the context passage, if any, sharing the most words with the question."""

    name: str = "stand-in:quoting"
    hosted: bool = False

    def complete(
        self,
        prompt: str,
        max_tokens: int | None = None,
        temperature: float | None = None,
    ) -> str:
        context, _, question = prompt.partition("Context:\n")[2].rpartition(
            "\n\nQuestion:\n"
        )
        if not context.strip():
            return "I have no sources on this question."
        question_terms = set(words(question))
        best_passage = max(
            context.split("\n\n"),
            key=lambda text: len(question_terms.intersection(words(text))),
        )
        return " ".join(best_passage.split()[:max_tokens])


@dataclass(frozen=True)
class OverlapJudge:
    """Stub that scores an answer by its word overlap with the context and the question."""

    name: str = "stand-in:word-overlap"
    hosted: bool = False

    def assess(self, question: str, context: str, answer: str) -> str:
        answer_words = words(answer)
        if not answer_words:
            raise ValueError("the answer has no words")
        answer_terms = set(answer_words)
        context_terms = set(words(context))
        question_terms = set(words(question))
        n_supported = len(answer_terms & context_terms)
        ratios = (
            (n_supported, len(answer_terms)),
            (len(answer_terms & (context_terms | question_terms)), len(answer_terms)),
            (len(answer_terms & question_terms), max(1, len(question_terms))),
            (len(answer_terms), len(answer_words)),
            (n_supported, len(answer_terms)),
        )
        lines = [
            f"- {metric}: {1 + 4 * numerator // denominator}/5"
            for metric, (numerator, denominator) in zip(METRICS, ratios, strict=True)
        ]
        explanation = f"Explanation: {n_supported} of {len(answer_terms)} words occur in the context."
        return "\n".join([*lines, "", explanation])

"""Fake models that record their calls and fail on demand."""

import json
import time
import uuid
from dataclasses import dataclass
from pathlib import Path

from passagemill.models.encoders import HashingEncoder, ModelUnavailable


@dataclass
class CallLog:
    """Call log shared across Python workers, stored as one file per call."""

    folder: Path

    def __post_init__(self):
        self.folder.mkdir()

    def add(self, **call):
        (self.folder / uuid.uuid4().hex).write_text(
            json.dumps({"at": time.time(), **call})
        )

    def __len__(self):
        return len(list(self.folder.iterdir()))

    def calls(self) -> list[dict]:
        records = [json.loads(path.read_text()) for path in self.folder.iterdir()]
        return sorted(records, key=lambda call: call["at"])


class FailingEncoder(HashingEncoder):
    """Encoder that fails on texts containing 'poison' and aborts the job on the ``fatal`` text."""

    def __init__(self, log: CallLog, fatal: str | None = None):
        super().__init__(dim=8)
        self.log = log
        self.fatal = fatal

    def encode(self, texts):
        if self.fatal in texts:
            raise ModelUnavailable("the model went away")
        self.log.add(texts=list(texts))
        if any("poison" in text for text in texts):
            raise ValueError("cannot encode this")
        return super().encode(texts)


@dataclass
class RecordingModel:
    """Fake completion and judge model that raises if a prompt or answer contains ``fails_on``."""

    log: CallLog
    fails_on: str | None = None
    name: str = "recording"
    hosted: bool = False

    def complete(self, prompt, max_tokens=None, temperature=None):
        self.log.add(prompt=prompt, max_tokens=max_tokens, temperature=temperature)
        self._maybe_fail(prompt)
        return f"\n reply {uuid.uuid4().hex}\xa0"

    def assess(self, question, context, answer):
        self.log.add(question=question, context=context, answer=answer)
        self._maybe_fail(answer)
        return "- Overall: 4/5"

    def _maybe_fail(self, text):
        if self.fails_on and self.fails_on in text:
            raise RuntimeError("boom")


def crash_after(write):
    """Wrap ``write`` to simulate a job crash right after it completes."""

    def write_then_raise(*args):
        write(*args)
        raise OSError("stopped on purpose")

    return write_then_raise

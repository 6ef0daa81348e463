"""Text encoders: the interface, an offline baseline and adapters for pretrained models."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from typing import TYPE_CHECKING, Protocol

import numpy as np
from pyspark import SparkFiles

from passagemill.defaults import DIMENSION, SENTENCE_MODEL
from passagemill.kernels.vectors import normalize_rows
from passagemill.models.words import WordHasher

if TYPE_CHECKING:
    from onnxruntime import InferenceSession
    from tokenizers import Tokenizer

# Tokens reserved per window for special tokens and words that tokenize differently once split.
_TOKEN_MARGIN = 8


class Encoder(Protocol):
    """Encodes texts as vectors. Instances are pickled and sent to each Python worker once.

    ``name`` identifies the vector space: vectors of differently named encoders are never compared.
    """

    name: str
    dim: int

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row of ``dim`` values per text, independent of the rest of the batch."""


class HashingEncoder:
    """Offline baseline encoder that builds word count vectors with feature hashing."""

    def __init__(self, dim: int = DIMENSION):
        self.name = f"stand-in:word-counts-{dim}"
        self.dim = dim
        self._hashes = WordHasher()

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        text_idx, hashes = self._hashes.of_texts(texts)
        counts = np.bincount(
            text_idx * self.dim + hashes % self.dim, minlength=len(texts) * self.dim
        )
        return counts.reshape(len(texts), self.dim)


class ModelUnavailable(RuntimeError):
    """Raised when a model is broken or fails to load. Unlike per-text errors, it fails the job."""


class SentenceTransformerEncoder:
    """Adapter for a ``sentence-transformers`` model. The package must be installed on executors.

    The package truncates input at the model's maximum sequence length, so longer texts are encoded
    in chunks. The result is the normalized mean of the chunk embeddings, weighted by token count.
    """

    def __init__(self, model: str = SENTENCE_MODEL, dim: int = DIMENSION):
        self.name = model
        self.dim = dim
        self._model = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_model": None}

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        if self._model is None:
            try:
                from sentence_transformers import SentenceTransformer

                self._model = SentenceTransformer(self.name)
            except Exception as error:
                raise ModelUnavailable(f"Cannot load {self.name}: {error}") from error
        text_idx, token_counts, chunks = zip(*self._pieces(texts), strict=True)
        vectors = self._model.encode(
            list(chunks), batch_size=len(texts), show_progress_bar=False
        )
        sums = np.zeros((len(texts), vectors.shape[1]))
        np.add.at(sums, list(text_idx), vectors * np.array(token_counts)[:, None])
        return normalize_rows(sums)

    def _pieces(self, texts: Sequence[str]) -> Iterator[tuple[int, int, str]]:
        """Yield ``(text index, token count, chunk text)`` for every chunk of every text."""
        options = {
            "add_special_tokens": False,
            "return_offsets_mapping": True,
            "verbose": False,
        }
        offsets = self._model.tokenizer(list(texts), **options)["offset_mapping"]
        window = self._model.max_seq_length - _TOKEN_MARGIN
        for text_idx, (text, tokens) in enumerate(zip(texts, offsets, strict=True)):
            boundaries = [0, *(start for start, _ in tokens[window::window]), len(text)]
            for i, (start, end) in enumerate(pairwise(boundaries)):
                yield text_idx, max(1, min(window, len(tokens) - i * window)), text[
                    start:end
                ]


class OnnxEncoder:
    """Adapter for an ONNX sentence model that returns mean-pooled, L2-normalized embeddings.

    ``folder`` contains ``model.onnx`` and ``tokenizer.json``. It is either a path accessible to all
    executors or the name of a folder distributed with ``--archives`` or ``SparkContext.addFile``.
    Texts longer than ``window`` tokens are pooled across multiple windows.

    The encoder name is a content hash of the two files, so it does not depend on their location.
    """

    def __init__(self, folder: str, dim: int = DIMENSION, window: int = 256):
        self.dim = dim
        self.folder = folder
        self.window = window
        self._runtime = None

    @cached_property
    def name(self) -> str:
        content_hash = hashlib.sha256()
        for filename in ("model.onnx", "tokenizer.json"):
            with open(self._file(filename), "rb") as file:
                content_hash.update(hashlib.file_digest(file, "sha256").digest())
        return f"onnx:{content_hash.hexdigest()[:16]}"

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_runtime": None}

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        if self._runtime is None:
            self._runtime = self._load()
        tokenizer, session = self._runtime
        windows = [
            (i, window.ids)
            for i, encoding in enumerate(tokenizer.encode_batch(list(texts)))
            for window in (encoding, *encoding.overflowing)
        ]
        sums = np.zeros((len(texts), self.dim))
        for start in range(0, len(windows), len(texts)):
            text_idx, token_ids = zip(*windows[start : start + len(texts)], strict=True)
            np.add.at(sums, list(text_idx), self._sum_token_vectors(session, token_ids))
        return normalize_rows(sums)

    @staticmethod
    def _sum_token_vectors(
        session: InferenceSession, token_ids: Sequence[list[int]]
    ) -> np.ndarray:
        lengths = np.array([len(ids) for ids in token_ids])
        mask = np.arange(max(1, lengths.max())) < lengths[:, None]
        padded = np.zeros(mask.shape, np.int64)
        padded[mask] = np.concatenate(token_ids)
        inputs = {
            "input_ids": padded,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(padded),
        }
        outputs = session.run(
            None, {node.name: inputs[node.name] for node in session.get_inputs()}
        )
        return (outputs[0] * mask[:, :, None]).sum(axis=1)

    def _load(self) -> tuple[Tokenizer, InferenceSession]:
        try:
            import onnxruntime
            import tokenizers

            tokenizer = tokenizers.Tokenizer.from_file(self._file("tokenizer.json"))
            tokenizer.no_padding()
            tokenizer.enable_truncation(self.window)
            options = onnxruntime.SessionOptions()
            # Spark sets this variable to the number of cores that a task may use.
            options.intra_op_num_threads = int(os.environ.get("OMP_NUM_THREADS", "1"))
            return tokenizer, onnxruntime.InferenceSession(
                self._file("model.onnx"), options
            )
        except Exception as error:
            raise ModelUnavailable(f"Cannot load {self.folder}: {error}") from error

    def _file(self, filename: str) -> str:
        folder = (
            self.folder if os.path.isdir(self.folder) else SparkFiles.get(self.folder)
        )
        return os.path.join(folder, filename)

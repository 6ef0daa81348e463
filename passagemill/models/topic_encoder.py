"""An encoder trained on a corpus, for clusters that cannot load a pretrained model."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from passagemill.defaults import DIMENSION
from passagemill.kernels.vectors import normalize_rows
from passagemill.models.words import WordHasher

# Weight of the lexical features relative to the topic features, which have weight 1.
_LEXICAL_WEIGHT = 0.7


@dataclass(frozen=True)
class TermWeights:
    """A sparse TF-IDF matrix with one L2-normalized row per text."""

    n_texts: int
    texts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def project(self, topics: np.ndarray) -> np.ndarray:
        """Return the dot product of each topic (one weight per term) with every text."""
        nonempty_rows, row_starts = np.unique(self.texts, return_index=True)
        products = np.zeros((len(topics), self.n_texts), np.float32)
        for row, topic in zip(products, topics, strict=True):
            row[nonempty_rows] = np.add.reduceat(
                self.weights * topic.take(self.terms), row_starts
            )
        return products


def compute_tfidf_weights(
    n_texts: int, text_idx: np.ndarray, terms: np.ndarray, idf: np.ndarray
) -> TermWeights:
    """Compute TF-IDF weights from the text index and term index of each word occurrence."""
    pairs, counts = np.unique(text_idx * len(idf) + terms, return_counts=True)
    row_idx, terms = np.divmod(pairs, len(idf))
    weights = np.log1p(counts) * idf[terms]
    norms = np.sqrt(np.bincount(row_idx, weights**2, n_texts))
    return TermWeights(
        n_texts, row_idx, terms, (weights / norms[row_idx]).astype(np.float32)
    )


class TopicEncoder:
    """Encodes texts using latent topics and signed feature hashing of their TF-IDF weights.

    Topic features match texts on the same subject that share few words; hashed features keep rare
    and unseen words searchable. The arrays are fitted by ``operators.topics.fit_topic_encoder``.
    Texts with at least one word map to unit vectors, all others to the zero vector.
    """

    def __init__(self, idf: np.ndarray, topics: np.ndarray, dim: int = DIMENSION):
        fingerprint = hashlib.sha256(idf.tobytes() + topics.tobytes()).hexdigest()
        self.name = f"topics-{dim}-{fingerprint[:16]}"
        self.dim = dim
        self.idf = idf
        self.topics = topics
        self._hashes = WordHasher()

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        text_idx, hashes = self._hashes.of_texts(texts)
        tfidf = compute_tfidf_weights(
            len(texts), text_idx, hashes % len(self.idf), self.idf
        )
        latent = np.ascontiguousarray(tfidf.project(self.topics).T, np.float64)
        lexical = self._hash_terms(tfidf, self.dim - len(self.topics))
        return normalize_rows(
            np.hstack(
                [normalize_rows(latent), _LEXICAL_WEIGHT * normalize_rows(lexical)]
            )
        )

    def _hash_terms(self, tfidf: TermWeights, n_buckets: int) -> np.ndarray:
        quotient, bucket = np.divmod(tfidf.terms, n_buckets)
        # Vary the factor slightly per term so that colliding terms do not cancel exactly.
        factor = np.where(quotient % 2, -1, 1) * (
            1 + 0.01 * tfidf.terms / len(self.idf)
        )
        flat_idx = tfidf.texts * n_buckets + bucket
        sums = np.bincount(flat_idx, factor * tfidf.weights, tfidf.n_texts * n_buckets)
        return sums.reshape(tfidf.n_texts, n_buckets)

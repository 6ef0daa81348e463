"""Train a text encoder using latent semantic analysis.

The leading singular vectors of the TF-IDF matrix are computed by randomized subspace iteration
(Halko, Martinsson and Tropp, 2011). Words are hashed to a fixed number of terms, so the model size
is independent of the corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from passagemill.defaults import DIMENSION
from passagemill.functions.text import has_word, strip_text
from passagemill.models.topic_encoder import TopicEncoder, compute_tfidf_weights
from passagemill.models.words import WordHasher
from passagemill.plans.sizing import share
from passagemill.plans.training import TrainingSet

_NUM_TERMS = 1 << 16
# Eigenvalues at or below this fraction of the largest are rounding noise, e.g. in a tiny corpus.
_MIN_TOPIC_EIGENVALUE = 1e-10


def distinct_texts(chunks: DataFrame) -> DataFrame:
    """Return the distinct stripped ``chunk`` values that contain at least one word."""
    return (
        chunks.where(has_word("chunk"))
        .select(strip_text("chunk").alias("chunk"))
        .distinct()
    )


def fit_topic_encoder(
    texts: DataFrame,
    n_topics: int = 64,
    n_iter: int = 2,
    seed: int = 0,
    dim: int = DIMENSION,
) -> TopicEncoder:
    """Fit an encoder on the ``chunk`` column, with one pass for IDF and one per iteration."""

    @arrow_udf("array<int>")
    def hash_terms(column: pa.Array) -> pa.Array:
        doc_ids, hashes = WordHasher().of_texts(column.to_pylist())
        offsets = np.searchsorted(doc_ids, np.arange(len(column) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, (hashes % _NUM_TERMS).astype(np.int32))

    with TrainingSet(texts.select(hash_terms("chunk").alias("terms"))) as data:
        idf = _compute_idf(data)
        topics = np.random.default_rng(seed).standard_normal(
            (n_topics, _NUM_TERMS), np.float32
        )
        for _ in range(n_iter):
            topics = _orthonormalize(_multiply_by_gram_matrix(data, idf, topics))
    return TopicEncoder(idf, topics, dim)


def _flatten_term_occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    terms = batch["terms"]
    return np.asarray(terms.value_parent_indices()), np.asarray(terms.flatten())


def _compute_idf(data: TrainingSet) -> np.ndarray:
    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        doc_ids, terms = _flatten_term_occurrences(batch)
        acc[:-1] += np.bincount(
            np.unique(doc_ids * _NUM_TERMS + terms) % _NUM_TERMS, minlength=_NUM_TERMS
        )
        acc[-1] += len(batch)

    counts = data.add_up(accumulate, (_NUM_TERMS + 1,))
    return np.log((counts[-1] + 1) / (counts[:-1] + 0.5)).astype(np.float32)


def _multiply_by_gram_matrix(
    data: TrainingSet, idf: np.ndarray, topics: np.ndarray
) -> np.ndarray:
    """Compute ``topics @ X.T @ X``, where X is the TF-IDF matrix of all texts."""
    get_params = share(data.rows.sparkSession, (idf, topics))

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        term_idf, components = get_params()
        tfidf = compute_tfidf_weights(
            len(batch), *_flatten_term_occurrences(batch), term_idf
        )
        for sums, projection in zip(acc, tfidf.project(components), strict=True):
            sums += np.bincount(
                tfidf.terms, projection.take(tfidf.texts) * tfidf.weights, _NUM_TERMS
            )

    return data.add_up(accumulate, topics.shape, np.float32)


def _orthonormalize(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(rows @ rows.T)
    eigenvalues[eigenvalues <= _MIN_TOPIC_EIGENVALUE * eigenvalues.max()] = np.inf
    return ((eigenvectors / np.sqrt(eigenvalues)).T @ rows).astype(np.float32)

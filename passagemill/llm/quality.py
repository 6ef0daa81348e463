"""A document quality classifier: kernel ridge regression on text statistics, then calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so fitting needs
only sums that each partition computes independently. All labelled rows are used, without sampling.
"""

from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, pmod, stddev_pop, xxhash64

from passagemill.llm.arrays import Ragged, blockwise_udf
from passagemill.llm.corpus import temp_column_name
from passagemill.llm.stored import Stored
from passagemill.llm.text_statistics import STATISTICS, text_statistics
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import repartition_if_small
from passagemill.plans.training import TrainingSet
from passagemill.sources.tables import read_arrays, write_arrays

MIN_SCORE = 0.3
_NUM_FOLDS = 3
_SCORE_BINS = np.linspace(-0.5, 1.5, 401)
_MAX_Z_SCORE = 4.0
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters for standardisation, Fourier features, regression and calibration."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.means) / self.deviations
        angles = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE) @ self.frequencies
        fourier_features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([fourier_features, np.ones(len(fourier_features))])

    def score(self, texts: pa.Array) -> pa.Array:
        raw_scores = self.features(text_statistics(texts)) @ self.weights
        return pa.array(np.interp(raw_scores, self.knots, self.chances).round(6))

    def save(self, spark: SparkSession, path: str) -> None:
        write_arrays(
            spark,
            path,
            **{field.name: getattr(self, field.name) for field in fields(self)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls(**read_arrays(spark, path))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    n_frequencies: int = 192,
    bandwidth: float = 1.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a binary classifier that predicts ``labels`` from the document text alone.

    The kernel width is ``bandwidth`` standard deviations in all statistics at once. Calibration
    uses out-of-fold scores, with identical texts assigned to the same fold to avoid leakage.

    Null ids and labels other than 0 and 1 are ignored, and an id with both labels gets a label of
    0.5. With only one class, every score equals that class; with no labels, every score is 0.5.
    """
    label = col(label_column).cast("double")
    valid_labels = labels.where(label.isin(0, 1))
    valid_labels = valid_labels.groupBy(
        col(id_column).try_cast(docs.schema[id_column].dataType).alias("id")
    )
    valid_labels = valid_labels.agg(
        ((F.min(label) + F.max(label)) / 2).alias("label")
    ).dropna()
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    examples = repartition_if_small(Stored(valid_labels).fetch(texts, "id")).select(
        "label",
        pmod(xxhash64("text"), lit(_NUM_FOLDS)).alias("fold"),
        blockwise_udf(_compute_statistics_array, "array<double>")("text").alias(
            "statistics"
        ),
    )
    frequencies = np.random.default_rng(seed).normal(
        size=(len(STATISTICS), n_frequencies)
    )
    frequencies /= bandwidth * np.sqrt(len(STATISTICS))
    with TrainingSet(materialize(examples)) as training:
        unfitted = np.zeros(0)
        model = QualityModel(
            *_compute_mean_and_std(training), frequencies, unfitted, unfitted, unfitted
        )
        fold_grams = _compute_normal_equations(training, model)
        fold_weights = np.stack(
            [
                _solve_ridge(fold_grams.sum(axis=0) - gram, penalty)
                for gram in fold_grams
            ]
        )
        knots, probabilities = _fit_calibration(training, model, fold_weights)
    return replace(
        model,
        weights=_solve_ridge(fold_grams.sum(axis=0), penalty),
        knots=knots,
        chances=probabilities,
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add each full text's probability of label 1. Rows are independent; null scores as empty."""
    return repartition_if_small(docs).withColumn(
        output_column, blockwise_udf(model.score, "double")(col(text_column))
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    score_column = temp_column_name()
    scored = score_quality(docs, model, text_column, score_column)
    return scored.where(col(score_column) >= min_score).drop(score_column)


def isotonic_means(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``sums / counts`` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(size), total / count) for total, count, size in pools]
    )


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    offsets = len(STATISTICS) * np.arange(len(texts) + 1)
    return Ragged(text_statistics(texts).ravel(), offsets).to_lists()


def _split_training_batch(batch: pa.RecordBatch) -> list[tuple[np.ndarray, ...]]:
    """Split a batch into ``(statistics, labels, folds)`` chunks to bound feature matrix memory."""
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    columns = statistics, batch["label"].to_numpy(), batch["fold"].to_numpy()
    starts = range(0, len(batch), _BATCH_ROWS)
    return [
        tuple(column[start : start + _BATCH_ROWS] for column in columns)
        for start in starts
    ]


def _compute_mean_and_std(training: TrainingSet) -> tuple[np.ndarray, np.ndarray]:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = training.rows.agg(
        array(*map(avg, columns)), array(*map(stddev_pop, columns))
    )
    means, stddevs = np.nan_to_num(np.array(moments.first(), float))
    return means, np.maximum(stddevs, 0.01)


def _compute_normal_equations(training: TrainingSet, model: QualityModel) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label as the last column."""

    def update_grams(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for statistics, labels, folds in _split_training_batch(batch):
            rows = np.column_stack([model.features(statistics), labels])
            for fold in range(_NUM_FOLDS):
                fold_rows = rows[folds == fold]
                acc[fold] += fold_rows.T @ fold_rows

    size = 2 * model.frequencies.shape[1] + 2
    return training.add_up(update_grams, (_NUM_FOLDS, size, size))


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    ridge = penalty * np.eye(len(gram) - 1)
    return np.linalg.solve(gram[:-1, :-1] + ridge, gram[:-1, -1])


def _fit_calibration(
    training: TrainingSet, model: QualityModel, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return raw score knots and calibrated probabilities from an out-of-fold score histogram."""

    def update_histogram(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for statistics, labels, folds in _split_training_batch(batch):
            raw_scores = (model.features(statistics) * fold_weights[folds]).sum(axis=1)
            values = np.column_stack([np.ones(len(raw_scores)), labels, raw_scores])
            np.add.at(acc, np.searchsorted(_SCORE_BINS, raw_scores), values)

    histogram = training.add_up(update_histogram, (len(_SCORE_BINS) + 1, 3))
    counts, positives, score_sums = histogram[histogram[:, 0] > 0].T
    if not len(counts):
        return np.zeros(1), np.full(1, 0.5)
    return score_sums / counts, isotonic_means(positives, counts)

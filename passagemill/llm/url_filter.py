"""Allow or block URLs by rule, falling back to character language models when no rule matches.

All row-level processing uses built-in Spark functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    md5,
    pmod,
    regexp_extract,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from passagemill.functions.binding import materialize_column
from passagemill.llm.corpus import temp_column_name
from passagemill.llm.stored import Stored
from passagemill.plans.scratch import materialize
from passagemill.plans.skew import skew_join

ALLOW, BLOCK = "allow", "block"
_VERDICTS = (ALLOW, BLOCK)
_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_CALIBRATION_FOLDS = 5
_NEWTON_STEPS = 50


class UrlRule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Markov models of allowed and blocked URLs, with a calibration from log ratio to log odds.

    ``grams`` holds per-verdict counts of n-grams of up to ``order`` + 1 characters. ``contexts``
    holds the total and distinct counts of the characters that follow each context.
    """

    grams: DataFrame
    contexts: DataFrame
    order: int
    slope: float = 1.0
    intercept: float = 0.0


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the columns of ``apply_rules`` and ``score_urls``, with a ``verdict`` for every row.

    A URL that matches no rule is allowed if its ``allow_chance`` is at least ``min_probability``.
    If no ``model`` is given, one is fitted on the URLs labeled by the rules. Identical URLs get
    identical results, and a null URL is treated as an empty string.
    """
    labeled_df = apply_rules(pages, rules, url_column)
    scored_df = score_urls(
        labeled_df, model or fit_url_model(labeled_df, url_column), url_column
    )
    prediction = when(col("allow_chance") >= min_probability, ALLOW).otherwise(BLOCK)
    return scored_df.withColumn("verdict", coalesce("verdict", prediction))


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``.
    """
    url = coalesce(col(url_column), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rule_expr = verdict_expr = when(lit(False), lit(""))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}")
        is_match &= col("path").startswith(rule.path)
        rule_expr = rule_expr.when(is_match, rule.host + rule.path)
        verdict_expr = verdict_expr.when(is_match, rule.verdict)
    parsed_df = pages.withColumns({"host": host, "path": path})
    return parsed_df.withColumns({"rule": rule_expr, "verdict": verdict_expr})


def fit_url_model(
    pages: DataFrame,
    url_column: str = "url",
    verdict_column: str = "verdict",
    order: int = 4,
) -> UrlModel:
    """Fit a model on all distinct URLs whose verdict is ``allow`` or ``block``.

    N-grams are counted on 80% of the URLs, and the other 20% are held out for calibration. If the
    holdout set is empty, every URL gets a probability of 0.5.
    """
    examples = pages.select(
        _url_or_empty(url_column), col(verdict_column).alias("verdict")
    )
    examples = materialize(examples.where(col("verdict").isin(*_VERDICTS)).distinct())
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0

    max_order_counts = _explode_ngrams(examples.where(~is_holdout), order).groupBy(
        "gram"
    )
    max_order_counts = max_order_counts.agg(
        *(count_if(col("verdict") == v).alias(v) for v in _VERDICTS)
    )
    ngram_counts = _explode_suffixes(max_order_counts, order).groupBy("suffix")
    ngram_counts = Stored(
        ngram_counts.agg(*(F.sum(v).alias(v) for v in _VERDICTS))
    ).side
    context_counts = ngram_counts.groupBy(_suffix_context()).agg(
        *(F.sum(v).alias(f"{v}_total") for v in _VERDICTS),
        *(count_if(col(v) > 0).alias(f"{v}_kinds") for v in _VERDICTS),
    )
    model = UrlModel(ngram_counts, Stored(context_counts).side, order)

    holdout_df = score_urls(examples.where(is_holdout), model)
    bins = holdout_df.groupBy(F.round("log_ratio", 2), col("verdict") == ALLOW).count()
    slope, intercept = _fit_logistic_regression(
        np.array(sorted(bins.collect()), float).reshape(-1, 3)
    )
    return replace(model, slope=slope, intercept=intercept)


def score_urls(pages: DataFrame, model: UrlModel, url_column: str = "url") -> DataFrame:
    """Add ``log_ratio`` and its calibrated probability, ``allow_chance``.

    ``log_ratio`` is the full URL's log-likelihood under the allow model minus that under the block
    model, averaged per character. Each distinct URL and n-gram is scored only once.
    """
    join_key = temp_column_name()
    ratio_column = temp_column_name()
    urls = materialize(pages.select(_url_or_empty(url_column)).distinct())
    ngrams = _explode_ngrams(urls.withColumn(join_key, unhex(md5("url"))), model.order)
    ngram_ratios = Stored(
        _compute_ngram_log_ratios(ngrams.select("gram").distinct(), model)
    ).side
    url_ratios = skew_join(ngrams, ngram_ratios, "gram").groupBy(join_key)
    url_ratios = Stored(
        url_ratios.agg(F.round(avg("log_ratio"), 6).alias(ratio_column))
    )
    scored_df = skew_join(
        pages.withColumn(join_key, unhex(md5(_url_or_empty(url_column)))),
        url_ratios.side,
        join_key,
    )
    probability = F.round(
        1 / (1 + exp(-model.slope * col(ratio_column) - model.intercept)), 6
    )
    return scored_df.withColumns(
        {"log_ratio": col(ratio_column), "allow_chance": probability}
    ).drop(join_key, ratio_column)


def _url_or_empty(url_column: str) -> Column:
    return coalesce(col(url_column), lit("")).alias("url")


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Replace ``url`` with one row per (``order`` + 1)-gram, padded with start and end markers."""
    characters = split(concat(lit(_START * order), "url", lit(_END)), "")
    df = urls.withColumn("characters", materialize_column(characters)).drop("url")
    df = df.withColumn("place", explode(sequence(lit(1), size("characters") - order)))
    ngram = concat(*(col("characters")[col("place") - 1 + i] for i in range(order + 1)))
    return df.withColumn("gram", ngram).drop("characters", "place")


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    df = ngrams.withColumn("size", explode(sequence(lit(1), lit(order + 1))))
    return df.withColumn("suffix", right("gram", col("size")))


def _suffix_context() -> Column:
    return left("suffix", length("suffix") - 1).alias("context")


def _compute_ngram_log_ratios(ngrams: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the log-likelihood ratio of each n-gram's last character, with Witten-Bell smoothing.

    Each observed context is interpolated with the next lower-order estimate, so the effective order
    depends on the training data.
    """
    levels = _explode_suffixes(ngrams, model.order).withColumn(
        "context", _suffix_context()
    )
    levels = skew_join(
        skew_join(levels, model.grams, "suffix"), model.contexts, "context"
    ).fillna(0)
    count_columns = [
        f"{verdict}{suffix}"
        for verdict in _VERDICTS
        for suffix in ("", "_total", "_kinds")
    ]
    sorted_levels = sort_array(collect_list(struct("size", *count_columns))).alias(
        "levels"
    )

    def log_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            total = level[f"{verdict}_total"]
            n_distinct = level[f"{verdict}_kinds"]
            smoothed = try_divide(
                level[verdict] + n_distinct * lower_order_prob, total + n_distinct
            )
            return coalesce(smoothed, lower_order_prob)

        return log(aggregate("levels", lit(1 / _ALPHABET_SIZE), interpolate))

    log_ratio = (log_probability(ALLOW) - log_probability(BLOCK)).alias("log_ratio")
    return levels.groupBy("gram").agg(sorted_levels).select("gram", log_ratio)


def _fit_logistic_regression(bins: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept to ``(ratio, label, count)`` rows, with a standard normal prior."""
    ratios, labels, counts = bins.T
    features = np.column_stack([ratios, np.ones(len(bins))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + weights
        hessian = features.T * (counts * probs * (1 - probs)) @ features + np.eye(2)
        weights -= np.linalg.solve(hessian, gradient)
    return float(weights[0]), float(weights[1])

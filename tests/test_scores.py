"""Tests for score parsing and statistics. The judge verdicts are synthetic."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, map_entries, when

from passagemill.defaults import CRITERIA, METRICS
from passagemill.functions.verdicts import (
    compare_verdicts,
    overall_score,
    parse_verdict_scores,
)
from passagemill.operators import statistics
from passagemill.operators.sketches import find_frequent_questions, profile_chunks
from passagemill.queries import contexts, corpus, scores
from passagemill.queries.rules_sql import score_pairs
from passagemill.queries.scores_sql import PARSED_SCORES
from passagemill.sources.tables import read_table
from tests.comparison import evaluate_column_function, collect_sorted_rows, run_sql

EXPECTED_SCORES_BY_RESPONSE = {
    "- Relevance: 4/5  \r\n  - Accuracy: 0/5\n\nExplanation: ok": {
        "Relevance": 4,
        "Accuracy": 0,
    },
    "- Overall: 1/5\n- Clarity: 9/5\n- Overall: 3/50": {"Overall": 3, "Clarity": 9},
    "- Qualità: 2/5\x85\x1f- Overall: 5/5\x1f- Clarity: 1/5": {
        "Qualità": 2,
        "Overall": 5,
    },
    "- Overall: 4.5/5\n- Overall: 10/5\n- Overall: 4 / 5\n-  Overall: 4/5": {},
    "- **Overall**: 4/5\n* Overall: 4/5\n- Overall score: 3/5\nsee - Overall: 1/5": {},
    "Evaluation error:\ntimeout": {},
    None: {},
}


def test_duplicate_metric_keeps_first_position_and_last_score(spark):
    parsed_scores = evaluate_column_function(
        spark,
        lambda text: map_entries(parse_verdict_scores(text)),
        list(EXPECTED_SCORES_BY_RESPONSE),
    )
    assert parsed_scores == [
        list(expected.items()) for expected in EXPECTED_SCORES_BY_RESPONSE.values()
    ]
    overall_scores = evaluate_column_function(
        spark, overall_score, list(EXPECTED_SCORES_BY_RESPONSE)
    )
    assert overall_scores == [
        expected.get("Overall") for expected in EXPECTED_SCORES_BY_RESPONSE.values()
    ]


def test_baseline_verdict_determines_compared_metrics(spark):
    def compare_with_grounded(text):
        grounded_scores = parse_verdict_scores(lit("- Relevance: 4/5\n- Overall: 4/5"))
        return compare_verdicts(parse_verdict_scores(text), grounded_scores)

    comparisons = evaluate_column_function(
        spark, compare_with_grounded, ["- Relevance: 2/5\n- Clarity: 5/5", "none"]
    )
    assert comparisons == [[("Relevance", 2, 4), ("Clarity", 5, 0)], []]


def test_judge_weights_match_numpy_least_squares(spark, any_dir):
    scores_pdf = run_sql(PARSED_SCORES, any_dir).to_pandas()
    pivoted_pdf = scores_pdf.pivot(index="answer_id", columns="metric", values="score")[
        list(METRICS)
    ].dropna()
    design_matrix = np.column_stack(
        [np.ones(len(pivoted_pdf)), pivoted_pdf[list(CRITERIA)]]
    )
    weights, [sum_squared_errors], _, _ = np.linalg.lstsq(
        design_matrix, pivoted_pdf["Overall"]
    )

    fit_by_term = {
        row.term: row for row in scores.fit_judge_weights(spark, any_dir).collect()
    }

    assert [
        fit_by_term[term].weight for term in ("intercept", *CRITERIA)
    ] == pytest.approx(weights)
    [(n_verdicts, rmse)] = {(row.n_verdicts, row.rmse) for row in fit_by_term.values()}
    assert (n_verdicts, rmse) == (
        len(pivoted_pdf),
        pytest.approx(math.sqrt(sum_squared_errors / len(pivoted_pdf))),
    )


@pytest.mark.parametrize("n_verdicts", [0, 20])
def test_judge_weights_are_null_when_fit_is_rank_deficient(spark, n_verdicts):
    rows = [
        (n, "\n".join(f"- {metric}: {n % 5}/5" for metric in METRICS))
        for n in range(n_verdicts)
    ]
    judged_df = spark.createDataFrame(rows, "answer_id bigint, evaluation string")
    weights_df = statistics.fit_judge_weights(judged_df).drop("term")
    assert collect_sorted_rows(weights_df) == [(None, n_verdicts, None)] * 5


def test_bootstrap_interval_matches_numpy_resampling(spark, any_dir):
    pairs_pdf = run_sql(score_pairs(), any_dir).to_pandas()
    intervals = scores.bootstrap_lift(spark, any_dir).collect()
    assert sorted(row.metric for row in intervals) == sorted(set(pairs_pdf["metric"]))
    for row in intervals:
        lifts = pairs_pdf["lift"][pairs_pdf["metric"] == row.metric].to_numpy()
        assert (row.n_pairs, row.mean_lift) == (len(lifts), pytest.approx(lifts.mean()))
        assert lifts.min() <= row.low <= row.high <= lifts.max()
        if len(lifts) >= 20:
            means = (
                np.random.default_rng(0)
                .choice(lifts, (20_000, len(lifts)))
                .mean(axis=1)
            )
            expected = np.quantile(means, [0.025, 0.975])
            assert [row.low, row.high] == pytest.approx(expected, abs=0.4 * means.std())


def test_bootstrap_depends_on_seed_but_not_partitioning(spark, tables_dir):
    judged_df = read_table(spark, tables_dir, "judged_answers")
    first_run = collect_sorted_rows(statistics.bootstrap_lift(judged_df, seed=1))
    assert (
        collect_sorted_rows(statistics.bootstrap_lift(judged_df.repartition(5), seed=1))
        == first_run
    )
    assert (
        collect_sorted_rows(statistics.bootstrap_lift(judged_df, seed=2)) != first_run
    )


def test_approx_chunk_profile_is_close_to_exact_statistics(spark, any_dir):
    chunks_pdf = pd.read_parquet(f"{any_dir}/chunks.parquet").fillna(
        {"chunk": "", "year": ""}
    )
    chunks_by_year = dict(list(chunks_pdf[chunks_pdf["chunk"] != ""].groupby("year")))
    profile = corpus.approx_chunk_profile(spark, any_dir).collect()
    assert sorted(row.year for row in profile) == sorted(chunks_by_year)
    for row in profile:
        year_pdf = chunks_by_year[row.year]
        assert row.n_chunks == len(year_pdf)
        exact_counts = [year_pdf["id"].nunique(), year_pdf["chunk"].nunique()]
        assert [row.n_papers, row.n_texts] == pytest.approx(exact_counts, rel=0.05)
        lengths = year_pdf["chunk"].str.len()
        for quantile, estimate in ((0.5, row.median_chars), (0.99, row.p99_chars)):
            assert estimate in set(lengths)
            assert (lengths < estimate).mean() - 0.01 <= quantile
            assert quantile <= (lengths <= estimate).mean() + 0.01


def test_approx_distinct_counts_stay_accurate_beyond_sketch_capacity(spark):
    columns = ("string(id div 4) as id", "string(id) as chunk", "'' as year")
    chunks_df = spark.range(400_000).selectExpr(*columns)
    [row] = profile_chunks(chunks_df).collect()
    assert [row.n_papers, row.n_texts] == pytest.approx([100_000, 400_000], rel=0.05)


def test_frequent_questions_normalize_case_and_whitespace(spark, any_dir):
    texts = pd.read_parquet(f"{any_dir}/question_log.parquet")["question"].dropna()
    counts = Counter(" ".join(text.lower().split()) for text in texts if text.strip())
    assert counts.total() <= 200, "with so few asks, every question is frequent"
    expected = sorted((text, count, counts.total()) for text, count in counts.items())
    assert (
        sorted(collect_sorted_rows(contexts.approx_frequent_questions(spark, any_dir)))
        == expected
    )


def test_frequent_questions_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    question = (
        when(bucket < 5, "just enough")
        .when(bucket < 8, "too rare")
        .when(bucket < 341, "hot")
    )
    unique_question = col("id").cast("string")
    requests_df = spark.range(300_000).select(
        question.otherwise(unique_question).alias("question")
    )
    counts_by_question = {
        row.question: row.n_asks
        for row in find_frequent_questions(requests_df).collect()
    }
    assert counts_by_question == pytest.approx(
        {"just enough": 1500, "hot": 99_900}, abs=300
    )

"""Test encoder comparison, question selection and judge agreement on synthetic data."""

from types import SimpleNamespace

import numpy as np
import pytest

from passagemill.models.encoders import HashingEncoder
from passagemill.operators import validation
from passagemill.queries import validation as queries
from passagemill.queries.answering_sql import WORD_OVERLAP_SCORES
from passagemill.queries.rules_sql import normalize_whitespace, usable
from passagemill.queries.scores_sql import PARSED_SCORES
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.fakes import CallLog, FailingEncoder


def test_title_matching_distinguishes_encoders(spark, tmp_path):
    valid_rows = [
        (word, f"About {word} {word}")
        for word in ("graphs", "proofs", "trees", "poison")
    ]
    edge_cases = [
        (None, "No title"),
        ("???", "No title"),
        ("No text", None),
        *valid_rows * 5,
    ]
    chunks = spark.createDataFrame(
        valid_rows + edge_cases, "title string, chunk string"
    )
    zero_encoder = SimpleNamespace(
        name="blind", dim=2, encode=lambda texts: np.zeros((len(texts), 2))
    )
    encoders = [
        HashingEncoder(),
        zero_encoder,
        FailingEncoder(CallLog(tmp_path / "calls")),
    ]

    metrics = {
        row[0]: row[1:]
        for row in validation.compare_encoders(chunks, encoders).collect()
    }

    assert metrics[encoders[0].name] == pytest.approx((4, 1, 2 / 5**0.5, 0))
    assert metrics["blind"] == (4, 0.5, 0, 0)
    assert (
        metrics[encoders[2].name][0] == 2
    ), "the two trials with 'poison' are left out"


def test_learned_encoder_outperforms_hashing_on_held_out_titles(spark, tables_dir):
    hashing_metrics, learned_metrics = collect_sorted_rows(
        queries.compare_encoders(spark, tables_dir)
    )
    assert hashing_metrics[0] == HashingEncoder().name
    assert 0.5 < hashing_metrics[2] < learned_metrics[2]


def test_selects_question_nearest_each_topic_centroid(spark):
    def make_questions(id_col, *rows):
        rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
        schema = f"{id_col} bigint, question string, query_vector array<float>"
        return spark.createDataFrame(rows_with_ids, schema)

    east = [
        ("off east", [1.0, 0.1]),
        *[("east", [2.0, 0.0])] * 2,
        ("off east", [1.0, -0.1]),
    ]
    west = [
        ("off west", [-1.0, 0.1]),
        ("off west", [-1.0, -0.1]),
        ("west", [-1.0, 0.0]),
    ]
    invalid = [(" ", [1.0, 0.0]), ("zero", [0.0, 0.0]), ("none", None)]
    requests = make_questions("ask_id", *east, *west, *invalid)
    questions = make_questions("question_id", *east, *invalid)

    selected = validation.select_evaluation_questions(
        requests, questions, n_topics=2, dim=2
    )

    assert collect_sorted_rows(selected.drop("topic")) == [
        (1, "east", 4, 4),
        (6, "west", 3, 0),
    ]


def test_topics_cover_all_searchable_requests(spark, odd_dir):
    topics = queries.select_evaluation_questions(spark, odd_dir)
    expected_sql = f"""
        select count(*) as total from question_log
        where {usable("query_vector")} and {normalize_whitespace("question")} <> ''"""
    assert_matches_sql(topics.selectExpr("sum(n_asks) as total"), expected_sql, odd_dir)


def test_weighted_kappa_matches_confusion_matrix_definition(spark):
    def make_scores(values):
        rows = [(n, "Overall", int(value)) for n, value in enumerate(values)] + [
            (0, "Clarity", 5)
        ]
        return spark.createDataFrame(rows, "answer_id bigint, metric string, score int")

    rng = np.random.default_rng(0)
    scores_a = rng.integers(0, 5, 200)
    scores_b = np.clip(scores_a + rng.integers(-1, 3, 200), 0, 4)
    observed = np.histogram2d(scores_a, scores_b, range(6))[0] / 200
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0))
    weights = np.subtract.outer(range(5), range(5)) ** 2
    kappa = 1 - (weights * observed).sum() / (weights * expected).sum()

    clarity, overall = collect_sorted_rows(
        validation.judge_agreement(make_scores(scores_a), make_scores([*scores_b, 1]))
    )

    assert clarity == ("Clarity", 1, 1, 0, None)
    assert overall[1:] == pytest.approx(
        (200, np.trace(observed), (scores_b - scores_a).mean(), kappa)
    )


def test_agreement_joins_stored_and_recomputed_overall_scores(spark, odd_dir):
    expected_sql = f"""
        select count(*) as n_pairs, avg(overall - score) as mean_shift
        from ({PARSED_SCORES}) join ({WORD_OVERLAP_SCORES}) using (answer_id)
        where metric = 'Overall' and not failed"""
    agreement = queries.judge_agreement(spark, odd_dir)
    assert_matches_sql(agreement.where("metric = 'Overall'"), expected_sql, odd_dir)

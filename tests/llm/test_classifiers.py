"""Tests for the quality classifier and the URL filter. All URLs are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from passagemill.llm import queries
from passagemill.llm.quality import QualityModel, fit_quality_model
from passagemill.llm.url_filter import UrlRule, filter_urls, fit_url_model, score_urls
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents_df,
    random_text,
    random_words,
)

PAGES_SCHEMA = "page_id bigint, url string"


def test_quality_model_is_accurate_on_held_out_documents(spark, tables_dir):
    labels = queries.read_table(spark, tables_dir, "labels")
    held_out = (
        queries.quality_scores(spark, tables_dir)
        .where("held_out")
        .join(labels, "doc_id")
    )
    score, predicted, label = np.array(
        held_out.select("score", "predicted", "quality").collect()
    ).T
    assert predicted[label == 1].mean() >= 0.95 and predicted[label == 0].mean() <= 0.2
    assert np.mean((score - label) ** 2) < label.var() / 3


def test_held_out_labels_do_not_leak_and_reloaded_model_scores_match(
    spark, tables_dir, tmp_path
):
    labels, docs = (
        queries.read_table(spark, tables_dir, name) for name in ("labels", "documents")
    )
    flipped = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    queries.train_quality_model(docs, str(tmp_path)).save(spark, f"{tmp_path}/model")
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    texts = docs.toArrow()["text"].chunk(0)
    assert np.allclose(
        loaded.score(texts), queries.train_quality_model(docs, tables_dir).score(texts)
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1), (1, 1), (2, None), (None, 0)], 1.0), ([(0, 0), (0, 1)], 0.5)],
    ids=["none", "one_class", "conflict"],
)
def test_uninformative_labels_give_constant_score(spark, labels, score):
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    model = fit_quality_model(
        make_documents_df(spark, [random_text(0, 50), None, "x"]), labels
    )
    assert (
        model.score(pa.array([None, "", random_text(1, 80)])).to_pylist() == [score] * 3
    )


def test_longest_matching_rule_applies_and_every_url_gets_a_verdict(spark):
    expected = {
        "http://A.com/x?q=/en/": ("a.com", "/x", "com/", "allow"),
        "https://m.Example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://net/fr/\nb://c.com/": ("net", "/fr/\nb://c.com/", "net/fr/", "block"),
        "http://É.net/FR/": ("É.net", "/FR/", None),
        "http://a.com?x/": ("a.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "a.com/" + "é" * 100_000: ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = spark.createDataFrame(list(enumerate(expected)), PAGES_SCHEMA)
    pages = pages.withColumns({name: lit(7) for name in ("host", "verdict", "gram")})
    for row in collect_sorted_by_id(filter_urls(pages.union(pages), queries.URL_RULES)):
        expected_fields = expected[row.url]
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(expected_fields)
        ] == expected_fields
        assert (
            row.verdict in ("allow", "block")
            and 0 <= row.allow_chance <= 1
            and row.gram == 7
        )
    assert filter_urls(pages.limit(0), queries.URL_RULES).count() == 0


@pytest.mark.usefixtures("nothing_fits")
def test_unmatched_urls_are_classified_like_similar_rule_matched_urls(spark):
    good = [
        f"https://{word}.{{}}/articles/{random_text(word, 1)}"
        for word in random_words("good", 120)
    ]
    bad = [f"https://win{n * 7919}.{{}}/cgi?id={n**3}&ref=0" for n in range(120)]
    urls = [url.format("edu") for url in good[:90]] + [
        url.format("biz") for url in bad[:90]
    ]
    urls += [url.format("org") for url in good[90:] + bad[90:]]
    pages = spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA)
    classified = filter_urls(pages, [UrlRule("allow", "edu"), UrlRule("block", "biz")])
    assert [row.verdict for row in collect_sorted_by_id(classified)[180:]] == [
        "allow"
    ] * 30 + ["block"] * 30
    assert (
        "EvalPython" not in classified._jdf.queryExecution().executedPlan().toString()
    )


def test_log_ratio_matches_reference_witten_bell_models(spark):
    rows = [
        (url, ("allow", "block")[n % 2])
        for n, url in enumerate(sorted(set(random_words(0, 80))))
    ]
    pages = spark.createDataFrame(rows, "url string, verdict string")
    train_rows = pages.where("pmod(xxhash64(url), 5) != 0").collect()

    def trigrams(url):
        return [f"\x02\x02{url}\x03"[i : i + 3] for i in range(len(url) + 1)]

    def log_likelihood(url, verdict):
        class_grams = [
            gram
            for row in train_rows
            if row.verdict == verdict
            for gram in trigrams(row.url)
        ]
        total = 0.0
        for gram in trigrams(url):
            prob = 1 / 256
            for start in (2, 1, 0):
                if counts := Counter(
                    other[2] for other in class_grams if other[start:2] == gram[start:2]
                ):
                    prob = (counts[gram[2]] + len(counts) * prob) / (
                        counts.total() + len(counts)
                    )
            total += math.log(prob)
        return total / (len(url) + 1)

    for row in score_urls(pages, fit_url_model(pages, order=2)).collect():
        expected_ratio = log_likelihood(row.url, "allow") - log_likelihood(
            row.url, "block"
        )
        assert row.log_ratio == pytest.approx(expected_ratio, abs=1e-6)

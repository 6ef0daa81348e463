"""Tests for the queries against their reference SQL, plus an end-to-end pipeline test."""

import pyarrow as pa
import pytest

import corpus_pipeline
from passagemill.llm import queries, queries_sql
from tests.comparison import assert_matches_sql, column

EXPECTED_SQL = {
    queries.top_inner_products: queries_sql.TOP_INNER_PRODUCTS,
    queries.near_dedup: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.secret_report: queries_sql.SECRET_COUNTS,
    queries.license_report: queries_sql.LICENSE_NAME_POSITIONS,
    queries.url_verdicts: queries_sql.URL_RULE_MATCHES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_sample_tables(spark, tables_dir, query):
    assert_matches_sql(query(spark, tables_dir), EXPECTED_SQL[query], tables_dir)


def test_pipeline_applies_every_stage(spark, tables_dir, tmp_path):
    tokens = (
        corpus_pipeline.run(spark, tables_dir, str(tmp_path))
        .toArrow()
        .sort_by("doc_id")
    )

    docs = queries.read_table(spark, tables_dir, "documents")
    stages = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    all_ids, quality_ids, line_dedup_ids, near_dedup_ids, clean_ids = (
        set(column(s, "doc_id")) for s in [docs, *stages]
    )
    assert all_ids > quality_ids > line_dedup_ids >= near_dedup_ids > clean_ids and len(
        clean_ids
    ) > 0.6 * len(all_ids)

    clean_docs = stages[-1].toArrow().sort_by("doc_id")
    texts = clean_docs["text"].to_pylist()
    lines = [line for text in texts for line in text.split("\n") if line.strip()]
    items = column(queries.read_table(spark, tables_dir, "benchmark"), "text")
    assert len(lines) == len(set(lines)) and not any(
        i in text for i in items for text in texts
    )
    assert clean_docs["n_chars"].to_pylist() == list(map(len, texts))
    decoded = queries.read_vocabulary().decode(tokens["token_ids"].combine_chunks())
    assert decoded.cast(pa.string()).to_pylist() == texts

"""Check every query that can be expressed in SQL against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from passagemill.queries import (
    answering,
    answering_sql,
    collection,
    collection_sql,
    contexts,
    contexts_sql,
    corpus,
    corpus_sql,
    dump,
    dump_sql,
    embedding,
    embedding_sql,
    indexes,
    indexes_sql,
    scores,
    scores_sql,
    search,
    search_sql,
    streams,
    streams_sql,
    validation,
    validation_sql,
)
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import write_edge_case_tables

EXPECTED_SQL = {
    dump.filter_dump: dump_sql.FILTERED_DUMP,
    dump.convert_dump: dump_sql.TYPED_RECORDS,
    dump.chunk_dump: dump_sql.DUMP_CHUNKS,
    dump.profile_dump_keys: dump_sql.DUMP_KEY_PROFILE,
    dump.audit_dump_lines: dump_sql.DUMP_LINE_OUTCOMES,
    corpus.normalize_papers: corpus_sql.NORMALIZED_PAPERS,
    corpus.split_sentences: corpus_sql.SENTENCES,
    corpus.chunk_papers: corpus_sql.PAPER_CHUNKS,
    corpus.stage_counts: corpus_sql.STAGE_COUNTS,
    corpus.chunk_size_sweep: corpus_sql.CHUNK_SIZE_STATS,
    corpus.split_corpus_by_category: corpus_sql.CATEGORY_COUNTS,
    embedding.embed_chunks: embedding_sql.EMBEDDED_CHUNKS,
    embedding.embed_questions: embedding_sql.EMBEDDED_QUESTIONS,
    embedding.pending_chunks: embedding_sql.PENDING_CHUNKS,
    embedding.validate_embedded: embedding_sql.EMBEDDING_ERRORS,
    collection.load_collection: collection_sql.LOADED_RECORDS,
    collection.index_corpus: collection_sql.INDEXED_PASSAGES,
    collection.describe_collection: collection_sql.COLLECTION_HEALTH,
    collection.reconcile_stages: collection_sql.STAGE_RECONCILIATION,
    collection.upsert_points: collection_sql.UPSERT_ACTIONS,
    collection.reload_collection: collection_sql.RELOAD_ACTIONS,
    collection.compact_collection: collection_sql.DUPLICATE_GROUPS,
    collection.export_collection: collection_sql.EXPORTED_VALUES,
    collection.plan_reindex: collection_sql.REINDEX_ACTIONS,
    collection.reembed_collection: collection_sql.REEMBEDDED_POINTS,
    search.search_collection: search_sql.FIRST_QUESTION_NEIGHBOURS,
    search.knn_join: search_sql.QUESTION_NEIGHBOURS,
    search.replay_logged_searches: search_sql.REPLAYED_SEARCHES,
    search.search_documents: search_sql.DOCUMENT_NEIGHBOURS,
    search.search_recent_papers: search_sql.RECENT_NEIGHBOURS,
    search.search_distinct_papers: search_sql.NEAREST_PAPERS,
    search.search_hybrid: search_sql.FUSED_HITS,
    search.score_retrieval: search_sql.TITLE_SEARCH_SCORES,
    search.rescore_hits: search_sql.RESCORED_HITS,
    search.retrieval_drift: search_sql.RETRIEVAL_DRIFT,
    search.retrieval_depth_sweep: search_sql.RETRIEVAL_DEPTH_STATS,
    contexts.merge_shard_hits: contexts_sql.MERGED_HITS,
    contexts.build_contexts: contexts_sql.REQUEST_CONTEXTS,
    contexts.collect_references: contexts_sql.REQUEST_REFERENCES,
    contexts.context_cut_report: contexts_sql.TRUNCATED_PASSAGES,
    contexts.paper_retrieval_counts: contexts_sql.PAPER_HIT_COUNTS,
    contexts.build_answer_prompts: contexts_sql.ANSWER_PROMPTS,
    contexts.build_judge_prompts: contexts_sql.JUDGE_PROMPTS,
    answering.ask_questions: answering_sql.CITED_CONTEXTS,
    answering.evaluate_batch: answering_sql.BATCH_CONTEXTS,
    answering.evaluate_corpus: answering_sql.CORPUS_CONTEXTS,
    answering.compare_evaluation_runs: answering_sql.RUN_COMPARISON,
    answering.generate_answers: answering_sql.ECHOED_ANSWERS,
    answering.judge_answers: answering_sql.WORD_OVERLAP_SCORES,
    scores.parse_scores: scores_sql.PARSED_SCORES,
    scores.compare_scores: scores_sql.SCORE_COMPARISON,
    scores.audit_verdicts: scores_sql.VERDICT_ERRORS,
    scores.score_summary: scores_sql.MEAN_SCORES,
    scores.arm_win_rates: scores_sql.WIN_RATES,
    scores.assemble_results: scores_sql.NESTED_RESULTS,
    scores.resume_evaluation: scores_sql.PENDING_CALLS,
    scores.attribute_answers: scores_sql.ANSWER_ATTRIBUTION,
    scores.summarize_reports: scores_sql.REPORT_SCORES,
    scores.report_regressions: scores_sql.REPORT_REGRESSIONS,
    scores.repeated_question_spread: scores_sql.OVERALL_SCORE_VARIABILITY,
    scores.lift_by_topic: scores_sql.TOPIC_LIFTS,
    scores.calibrate_context_benefit: scores_sql.BENEFIT_CURVE,
    validation.length_adjusted_lift: validation_sql.LENGTH_ADJUSTED_LIFTS,
    indexes.build_ann_index: indexes_sql.CELL_MEMBERS,
    indexes.probe_search: indexes_sql.PROBED_NEIGHBOURS,
    indexes.ann_recall_sweep: indexes_sql.RECALL_BY_PROBES,
    indexes.update_ann_index: indexes_sql.CELL_REASSIGNMENTS,
    indexes.sync_ann_index: indexes_sql.SYNC_ACTIONS,
    streams.stream_chunk_dump: streams_sql.CHUNKS_BY_LINE,
    streams.stream_index_papers: streams_sql.LATEST_PASSAGES,
    streams.stream_upsert_points: collection_sql.POINTS_AFTER_WRITES,
    streams.stream_answer_questions: streams_sql.SERVED_CONTEXTS,
    streams.stream_standing_questions: streams_sql.TOP_PASSAGES,
    streams.stream_pair_verdicts: streams_sql.VERDICT_PAIRS,
    streams.stream_daily_scores: streams_sql.DAILY_SCORES,
    streams.stream_failure_bursts: streams_sql.FAILURE_BURSTS,
    streams.stream_unanswered_questions: streams_sql.UNANSWERED_REQUESTS,
}
# Streaming queries are checked against the edge-case rows in their own tests, per micro-batch.
BATCH_QUERIES = [
    query for query in EXPECTED_SQL if query.__module__ != streams.__name__
]
SEARCH_QUERIES = [
    query
    for query in EXPECTED_SQL
    if query.__module__ in (search.__name__, indexes.__name__)
]


def name_of(query):
    return query.__name__


def run_queries_concurrently(request, spark, data_dir):
    """Run the selected queries concurrently on Spark and DuckDB, as a single query leaves most cores idle."""

    def compute_actual_and_expected(query):
        expected = run_sql(EXPECTED_SQL[query], data_dir)
        return query(spark, data_dir).select(*expected.column_names).toArrow(), expected

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    queries = [test.callspec.params["query"] for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(compute_actual_and_expected, query) for query in queries
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, tables_dir):
    return run_queries_concurrently(request, spark, tables_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir, lowest_limits):
    low_limit_session = spark.newSession()
    for name, value in lowest_limits.items():
        low_limit_session.conf.set(name, str(value))
    return run_queries_concurrently(request, low_limit_session, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), empty=("points", "documents")
    )
    return run_queries_concurrently(request, spark, data_dir)


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=name_of)
def test_matches_sql_on_sample_tables(sample_results, query):
    assert_same_rows(*sample_results[query].result())


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=name_of)
def test_matches_sql_on_edge_cases_with_minimum_size_limits(odd_results, query):
    assert_same_rows(*odd_results[query].result())


@pytest.mark.parametrize("query", SEARCH_QUERIES, ids=name_of)
def test_matches_sql_on_empty_collection(empty_results, query):
    assert_same_rows(*empty_results[query].result())

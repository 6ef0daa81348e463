"""Per-task and driver memory use in a search does not grow with the number of queries."""

import numpy as np
import pyarrow as pa
import pytest

from passagemill.jobs.retriever import Retriever
from passagemill.kernels.vectors import to_lists
from passagemill.operators import neighbours, retrieval
from passagemill.plans.sizing import BROADCAST_BYTES, TILE_ROWS
from passagemill.plans.tiles import one_grid
from passagemill.queries import (
    answering,
    indexes,
    indexes_sql,
    search,
    search_sql,
    streams,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.measuring import task_figures


def test_multi_cell_self_join_shuffles_each_vector_once_per_side(spark, configure):
    vectors = np.random.default_rng(0).normal(size=(400, 384))
    ids = np.arange(400)
    table = pa.table(
        {"point_id": ids, "vector": to_lists(vectors), "cell_id": ids % 20}
    )
    points = spark.createDataFrame(table)
    queries = points.selectExpr(
        "point_id question_id", "vector query_vector", "sequence(0L, 14L) cells"
    )
    expected = collect_sorted_rows(neighbours.nearest(queries, points, by_cell=True))
    configure({BROADCAST_BYTES: 0, TILE_ROWS: 40})

    with task_figures(spark) as metrics:
        assert (
            collect_sorted_rows(neighbours.nearest(queries, points, by_cell=True))
            == expected
        )
    assert 0 < metrics.shuffled < 6 * vectors.nbytes


@pytest.fixture
def small_tiles(configure, monkeypatch):
    """Force the large-search path and fail if a broadcast exceeds one tile of queries."""

    def broadcast_with_limit(session, queries, original_share=neighbours.share):
        assert len(queries) <= 64
        return original_share(session, queries)

    configure({TILE_ROWS: 64})
    monkeypatch.setattr(neighbours, "_MOST_HITS_IN_ONE_STEP", 0)
    monkeypatch.setattr(neighbours, "share", broadcast_with_limit)


@pytest.mark.usefixtures("small_tiles")
def test_replay_limits_queries_per_task(spark, tables_dir):
    replayed = search.replay_logged_searches(spark, tables_dir)
    assert_matches_sql(replayed, search_sql.REPLAYED_SEARCHES, tables_dir)


def test_streaming_micro_batch_limits_queries_per_task(spark, tables_dir, request):
    expected = collect_sorted_rows(streams.stream_answer_questions(spark, tables_dir))
    request.getfixturevalue("small_tiles")
    assert (
        collect_sorted_rows(streams.stream_answer_questions(spark, tables_dir))
        == expected
    )


@pytest.mark.parametrize("n_titles", [200_000, 1_200_000])
def test_scored_pairs_per_task_are_bounded(spark, n_titles):
    n_points = 4 * n_titles
    layout = one_grid(spark.range(n_titles), n_titles, spark.range(n_points), n_points)
    query_blocks, point_blocks = layout.blocks
    assert n_titles / query_blocks * n_points / point_blocks <= 2**31


def test_ann_join_limits_queries_collected_per_round(spark, tables_dir, request):
    expected = collect_sorted_rows(indexes.ann_join(spark, tables_dir))
    request.getfixturevalue("small_tiles")
    assert collect_sorted_rows(indexes.ann_join(spark, tables_dir)) == expected


@pytest.mark.usefixtures("small_tiles")
def test_probe_search_limits_queries_per_task(spark, tables_dir):
    hits = indexes.probe_search(spark, tables_dir)
    assert_matches_sql(hits, indexes_sql.PROBED_NEIGHBOURS, tables_dir)


def test_indexed_evaluation_limits_collected_queries(spark, tables_dir, request):
    expected = collect_sorted_rows(answering.evaluate_through_index(spark, tables_dir))
    request.getfixturevalue("small_tiles")
    assert (
        collect_sorted_rows(answering.evaluate_through_index(spark, tables_dir))
        == expected
    )


def test_rescoring_avoids_sort_merge_joins(
    spark, tables_dir, configure, monkeypatch, capsys
):
    def explain_and_add_row_number(
        df, *args, original_with_row_number=retrieval.with_row_number
    ):
        df.explain()
        return original_with_row_number(df, *args)

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(retrieval, "with_row_number", explain_and_add_row_number)
    assert_matches_sql(
        search.rescore_hits(spark, tables_dir), search_sql.RESCORED_HITS, tables_dir
    )
    plan = capsys.readouterr().out
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


@pytest.fixture
def streamed_points(spark, configure, monkeypatch):
    """Return points spanning several tiles, and fail if a worker receives an oversized batch."""
    vectors = np.random.default_rng(0).normal(size=(4000, 384))
    ids = np.arange(4000)
    table = pa.table(
        {"point_id": ids, "vector": to_lists(vectors), "cell_id": ids % 20}
    )
    points = spark.createDataFrame(table)

    def map_with_size_check(df, func, schema, map_in_arrow=type(points).mapInArrow):
        def check_batch_size(batch):
            if "points" in batch.schema.names and batch[:-1].nbytes > 3_000_000:
                raise MemoryError(
                    f"{len(batch)} runs of {batch.nbytes} bytes came at once"
                )
            return batch

        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    configure({TILE_ROWS: 500})
    monkeypatch.setattr(type(points), "mapInArrow", map_with_size_check)
    return points


def test_tile_points_stream_to_workers_in_bounded_batches(streamed_points):
    queries = streamed_points.selectExpr("point_id question_id", "vector query_vector")
    hits = neighbours.nearest(queries, streamed_points)
    assert hits.where("rank = 1 AND point_id = question_id").count() == 4000


def test_bulk_retrieval_streams_points_in_bounded_batches(streamed_points):
    points = streamed_points.selectExpr(
        "*", "named_struct('chunk', string(point_id)) payload"
    )
    requests = streamed_points.selectExpr("point_id ask_id", "vector query_vector")
    result = Retriever(points).retrieve(requests, "ask_id", fields=["chunk"])
    assert (
        result.where(
            "size(passages) = 7 AND passages[0].chunk = string(ask_id)"
        ).count()
        == 4000
    )

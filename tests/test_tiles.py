"""Search strategies for large query sets return the same hits as the single scan for small sets."""

import pytest
from pyspark.sql.functions import array, col, count, sequence, when

from passagemill.defaults import DIMENSION, TOP_K
from passagemill.kernels.scan import SearchSpec
from passagemill.operators import neighbours
from passagemill.operators.cells import Cells
from passagemill.operators.hits import rank_hits
from passagemill.operators.retrieval import knn_join
from passagemill.plans import tiles
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import TILE_ROWS
from passagemill.sources.tables import read_tables
from tests.comparison import collect_sorted_rows


def count_points_per_cell(entries):
    return entries.groupBy("cell_id").agg(count("*").alias("n_points"))


def test_duplicate_queries_are_searched_once_and_all_return_hits(
    spark, odd_dir, monkeypatch
):
    questions, points = read_tables(spark, odd_dir, "questions", "points")
    expected = collect_sorted_rows(knn_join(questions, points))
    broadcast_vectors = []
    original_share = neighbours.share

    def record_broadcast(session, queries):
        broadcast_vectors.extend(map(repr, queries["query_vector"].to_pylist()))
        return original_share(session, queries)

    monkeypatch.setattr(neighbours, "_MOST_HITS_IN_ONE_STEP", 0)
    monkeypatch.setattr(neighbours, "share", record_broadcast)

    assert collect_sorted_rows(knn_join(questions, points)) == expected
    assert 0 < len(broadcast_vectors) == len(set(broadcast_vectors))


@pytest.mark.parametrize("per_cell", [False, True], ids=["one_grid", "grid_per_cell"])
def test_both_layouts_return_the_same_hits(spark, odd_dir, configure, per_cell):
    questions, points, centroids = read_tables(
        spark, odd_dir, "questions", "points", "index_cells"
    )
    cells = Cells(centroids)
    queries = materialize(cells.probe(questions.drop("question"), "question_id", 3))
    entries = materialize(
        cells.assign(points.drop("payload")).drop("similarity").dropna()
    )
    expected = neighbours.nearest(queries, entries, by_cell=True)
    configure({TILE_ROWS: 5, "spark.sql.execution.arrow.maxRecordsPerBatch": 4})

    if per_cell:
        layout = tiles.grid_per_cell(queries, entries, count_points_per_cell(entries))
    else:
        layout = tiles.one_grid(queries, queries.count(), entries, entries.count())
    spec = SearchSpec(TOP_K, DIMENSION, ("question_id",), ("point_id",), by_cell=True)
    candidates = tiles.score_tiles(layout, spec, expected.drop("rank").schema)

    assert collect_sorted_rows(rank_hits(candidates)) == collect_sorted_rows(expected)


@pytest.mark.parametrize(("n_probe", "n_grids"), [(1, 100), (100, 1)])
def test_chooses_layout_with_lower_shuffle_cost(spark, monkeypatch, n_probe, n_grids):
    monkeypatch.setattr(tiles, "core_count", lambda _: 8)
    first_cell = (col("id") * n_probe) % 100
    queries = spark.range(1000).withColumn(
        "cells", sequence(first_cell, first_cell + n_probe - 1)
    )
    points = spark.range(1000).withColumn("cell_id", col("id") % 100)
    layout = tiles.choose_layout(queries, 1000, points, by_cell=True)
    assert layout.points.select("_grid").distinct().count() == n_grids


def test_skewed_cell_is_split_into_blocks_by_size(spark, configure):
    configure({TILE_ROWS: 100})
    cell_id = when(col("id") < 1000, 0).otherwise(1 + col("id") % 50)
    queries = spark.range(3000).withColumn("cells", array(cell_id))
    points = spark.range(3000).withColumn("cell_id", cell_id)
    layout = tiles.grid_per_cell(queries, points, count_points_per_cell(points))
    block_counts = layout.points.select(
        col("cell_id") == 0, "_query_blocks", "_point_blocks"
    )
    assert collect_sorted_rows(block_counts.distinct()) == [
        (False, 1, 1),
        (True, 10, 10),
    ]

"""Tests for the physical plan properties that jobs rely on at scale."""

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, row_number, sequence, struct, when

from passagemill.jobs.indexes import build_ann_index, index_cells
from passagemill.models.encoders import HashingEncoder
from passagemill.operators.cells import Cells, probe_search
from passagemill.operators.corpus import chunk_papers, filter_category
from passagemill.operators.dump import filter_well_typed_papers
from passagemill.operators.embedding import embed_chunks, embed_chunks_as_lines
from passagemill.operators.retrieval import knn_join
from passagemill.plans.instalments import instalments
from passagemill.plans.key_filter import KeyBloomFilter, estimate_false_positive_rate
from passagemill.plans.scratch import new_scratch_path, get_scratch_root
from passagemill.plans.sizing import core_count
from passagemill.plans.skew import skew_join, with_lag, with_row_number
from passagemill.plans.training import TrainingSet
from passagemill.queries import contexts, search
from passagemill.sources.cell_index import CellIndex
from passagemill.sources.tables import read_table, read_tables
from tests.comparison import column, collect_sorted_rows


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark, n_rows):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 997)
    return spark.range(0, n_rows, 1, 8).select(key.alias("key"), "id")


def test_chunking_runs_in_jvm_without_shuffle(spark, tables_dir):
    plan = plan_of(
        chunk_papers(filter_category(read_table(spark, tables_dir, "papers")))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "StringContains(categories,cs.AI)" in plan
    assert plan.count("split(") == 1


def test_dump_lines_are_parsed_once(spark, tables_dir):
    papers_df = filter_well_typed_papers(read_table(spark, tables_dir, "dump_lines"))
    assert plan_of(chunk_papers(filter_category(papers_df))).count("parseJson") == 1


def test_chunks_are_encoded_once(spark, tables_dir):
    chunks_df = read_table(spark, tables_dir, "chunks")
    encoder = HashingEncoder()
    lines_df = embed_chunks_as_lines(
        chunks_df, encoder, 64, spark.sparkContext.accumulator(0)
    )
    for plan in map(plan_of, [embed_chunks(chunks_df, encoder), lines_df]):
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_small_query_set_is_searched_without_shuffling_points(spark, tables_dir):
    plan = plan_of(knn_join(*read_tables(spark, tables_dir, "questions", "points")))
    downstream_plan, upstream_plan = plan.split("MapInArrow")
    assert "Exchange" not in upstream_plan and "Join" not in plan
    assert (
        downstream_plan.count("Exchange") == 1
        and "Partial" in downstream_plan.split("Exchange")[1]
    )


@pytest.mark.usefixtures("nothing_fits")
def test_large_query_set_is_searched_in_blocks_without_broadcast(spark, odd_dir):
    plan = plan_of(search.replay_logged_searches(spark, odd_dir))
    assert "_point_block" in plan and "Exchange" in plan.split("MapInArrow")[1]
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_knn_join_does_not_shuffle_payloads_for_thousands_of_questions(
    spark, tables_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    questions_df, points_df = read_tables(spark, tables_dir, "questions", "points")
    exploded_ids = explode(
        sequence(15 * col("question_id"), 15 * col("question_id") + 14)
    )
    plan = plan_of(
        knn_join(questions_df.withColumn("question_id", exploded_ids), points_df)
    )
    plan_above_payload_scan = plan[: plan.index("FileScan parquet")].rpartition(
        "BroadcastHashJoin"
    )
    assert (
        plan_above_payload_scan[1]
        and "Exchange hashpartitioning" not in plan_above_payload_scan[2]
    )


def test_payload_scan_uses_predicate_pushdown_and_column_pruning(spark, tables_dir):
    recent_papers_plan = plan_of(search.search_recent_papers(spark, tables_dir))
    assert "GreaterThanOrEqual(payload.year,2022)" in recent_papers_plan
    assert "payload:struct<id:string,year:string>" in recent_papers_plan
    contexts_plan = plan_of(contexts.build_contexts(spark, tables_dir))
    assert "struct<point_id:string,payload:struct<chunk:string>>" in contexts_plan


def test_probe_search_prunes_partitions_to_probed_cell(spark, odd_dir, tmp_path):
    points_df, centroids_df = read_tables(spark, odd_dir, "points", "index_cells")
    build_ann_index(points_df, Cells(centroids_df), str(tmp_path))
    index = CellIndex.open(spark, str(tmp_path))
    query_df = centroids_df.where("cell_id = 33").toDF("query", "query_vector")
    plan = plan_of(
        probe_search(query_df, index.entries(), index_cells(index), "query", n_probe=1)
    )
    assert "= 33)" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = make_skewed_df(spark, 100_000)
    joined_df = skew_join(
        skewed_df, skewed_df.groupBy("key").count().where("count > 1"), "key", how=how
    )
    aggregated_df = joined_df.groupBy("key").agg(F.max(struct("*")))
    assert len(aggregated_df.collect()) == 997
    assert "skew=true" in plan_of(aggregated_df)


@pytest.mark.usefixtures("nothing_fits")
def test_skew_aware_windows_match_standard_windows(spark):
    skewed_df = make_skewed_df(spark, 5000)
    window = Window.partitionBy("key").orderBy("id")
    numbered_df = with_row_number(skewed_df, "key", ["id"], "result")
    lagged_df = with_lag(skewed_df, "key", ["id"], ["id"], "result")
    assert "_slice" in plan_of(numbered_df) and "_slice" in plan_of(lagged_df)
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        skewed_df.withColumn("result", row_number().over(window))
    )
    assert collect_sorted_rows(lagged_df) == collect_sorted_rows(
        skewed_df.withColumn("result", lag(struct("id")).over(window))
    )


@pytest.mark.usefixtures("nothing_fits")
def test_large_arrays_are_summed_via_shuffle(spark):
    def accumulate_batch(acc, batch):
        acc[batch["id"].to_numpy() % 10 * 20_000] += 1

    with TrainingSet(spark.range(0, 1000, 1, 4)) as training_set:
        total = training_set.add_up(accumulate_batch, (200_000,))
    assert total[::20_000].tolist() == [100] * 10 and total.sum() == 1000


def test_batches_cover_each_row_once_with_one_partition_per_core(spark):
    batches = list(instalments(spark.range(1000), "id", 400))
    assert sorted(
        row_id for batch_df in batches for row_id in column(batch_df, "id")
    ) == list(range(1000))
    assert [batch_df.rdd.getNumPartitions() for batch_df in batches] == [
        core_count(spark)
    ] * 3


def test_batch_size_is_preserved_when_split_requires_multiple_writes(
    spark, monkeypatch
):
    monkeypatch.setattr("passagemill.plans.instalments._FOLDERS_PER_SPLIT", 2)
    batches = [
        column(batch_df, "id") for batch_df in instalments(spark.range(1000), "id", 200)
    ]
    assert sorted(row_id for batch in batches for row_id in batch) == list(range(1000))
    assert len(batches) == 5 and max(map(len, batches)) < 250


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "label").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_does_not_fall_back_to_local_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS key", "id AS _word", "0 AS _bits"
    )
    bloom_filter = KeyBloomFilter(df.where("_word % 10 = 0"), ["key"], 2000)
    matched_ids, unmatched_ids = (
        column(apply_filter(df), "_word")
        for apply_filter in (bloom_filter.passing, bloom_filter.failing)
    )
    assert sorted([*matched_ids, *unmatched_ids]) == list(range(20_000))
    assert set(matched_ids) >= set(range(0, 20_000, 10)) and len(matched_ids) < 2300
    assert (
        estimate_false_positive_rate(0)
        == 0
        < estimate_false_positive_rate(2000)
        < 0.01
        < estimate_false_positive_rate(10**8)
    )

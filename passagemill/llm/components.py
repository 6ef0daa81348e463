"""Distributed and in-memory connected components."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from passagemill.llm.stored import ROWS_PER_TASK, Stored
from passagemill.plans.skew import skew_join


def connected_components(
    edges_df: DataFrame, edges_per_task: int = ROWS_PER_TASK
) -> Stored:
    """Given pairs of ids, map each ``child`` to its ``parent``, the minimum id in its component.

    The minimum ids themselves get no row. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., 2014), which takes about log n rounds. Each step is a min
    aggregation and a join, so no task collects the neighbours of a high-degree node. Before each
    round, every task contracts its local edges into stars, which eliminates most of the rounds.
    """
    edges_df = edges_df.toDF("child", "parent").where("child != parent")
    contract_partition = partial(_contract_edges, most_edges=edges_per_task)
    while True:
        edges = Stored(edges_df)
        n_partitions = max(1, math.ceil(edges.count / edges_per_task))
        edges = Stored(
            edges.rows.coalesce(n_partitions)
            .mapInArrow(contract_partition, edges_df.schema)
            .distinct()
        )
        if _is_star_forest(edges.rows):
            return edges
        edges_df = _small_star(_large_star(edges.rows))


def _contract_edges(
    batches: Iterable[pa.RecordBatch], most_edges: int
) -> Iterator[pa.RecordBatch]:
    def contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
        ids, endpoints = np.unique(np.stack(edges.columns), return_inverse=True)
        roots = ids[merge_labels(np.arange(len(ids)), *endpoints)]
        return pa.record_batch(
            {"child": ids[ids != roots], "parent": roots[ids != roots]}
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most_edges:
            yield contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield contract_to_stars(pa.concat_batches(buffer))


def _min_parents(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("child").alias(join_key)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    joined_df = skew_join(edges_df, _min_parents(edges_df, "parent"), "parent")
    return joined_df.select("child", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = skew_join(
        edges_df, _min_parents(edges_df, "child"), "child", how="inner"
    )
    new_child = when(col("parent") == col("lowest"), col("child")).otherwise(
        col("parent")
    )
    return joined_df.select(new_child.alias("child"), col("lowest").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(posexplode(array("child", "parent")))
    degrees_df = endpoints_df.groupBy("col").agg(
        count("*").alias("degree"), F.min("pos").alias("role")
    )
    return degrees_df.where("degree > 1 AND role = 0").count() == 0


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each ``left``/``right`` index pair, labelling them by minimum index."""
    while (unmerged := labels[left] != labels[right]).any():
        left, right = left[unmerged], right[unmerged]
        roots = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels

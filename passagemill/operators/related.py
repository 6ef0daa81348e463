"""Find similar papers to extend a list of references."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from passagemill.defaults import DIMENSION, TOP_K
from passagemill.operators.cells import DEFAULT_RECALL, ann_join
from passagemill.operators.clustering import train_search_cells
from passagemill.operators.vector_sums import sum_unit_vectors
from passagemill.plans.scratch import materialize


def compute_paper_vectors(points: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Sum the points' unit vectors into one ``vector`` per non-empty paper ``id``."""
    paper_points = points.select("payload.id", "vector").where(col("id") != "")
    return sum_unit_vectors(paper_points, "id", dim).select(
        "id", col("total").alias("vector")
    )


def find_related_papers(
    points: DataFrame,
    k: int = TOP_K,
    recall: float = DEFAULT_RECALL,
    seed: int = 0,
    dim: int = DIMENSION,
) -> DataFrame:
    """Find each paper's approximate ``k`` nearest other papers using a paper-level cell index."""
    papers = materialize(compute_paper_vectors(points, dim))
    paper_points = papers.toDF("point_id", "vector")
    queries = papers.toDF("id", "query_vector")
    cells = train_search_cells(paper_points, seed, dim)
    entries = materialize(cells.assign(paper_points).sortWithinPartitions("cell_id"))

    # Every paper matches itself, so fetch one extra hit and raise the recall target to offset it.
    recall_with_self = (k * recall + 1) / (k + 1)
    hits = ann_join(queries, entries, cells, "id", k + 1, recall_with_self)
    rank = row_number().over(Window.partitionBy("id").orderBy("rank"))
    related = hits.where(col("id") != col("point_id")).withColumn("rank", rank)
    return related.where(col("rank") <= k).withColumnRenamed("point_id", "related_id")

"""Queries that build, tune and search cell-based (IVF) indexes, and that compress vectors."""

from pyspark.sql import DataFrame, SparkSession

from passagemill.functions.vectors import cosine_similarity
from passagemill.jobs import indexes
from passagemill.operators import cells as cell_search
from passagemill.operators import clustering, related
from passagemill.operators.cells import Cells
from passagemill.operators.quantization import decode_vectors, search_codes
from passagemill.plans.scratch import new_scratch_path
from passagemill.plans.sizing import repartition_if_small
from passagemill.plans.skew import skew_join
from passagemill.sources.cell_index import CellIndex
from passagemill.sources.tables import read_table, read_tables, write_table

_KMEANS_ITERATIONS = 10


def build_ann_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build an index from the given centroids and return each point's cell and cell size."""
    entries = _build_scratch_index(
        _read_vectors(spark, tables_dir), _read_index_cells(spark, tables_dir)
    ).entries()
    return skew_join(entries.drop("vector"), cell_search.cell_sizes(entries), "cell_id")


def probe_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each logged request's nearest neighbours by probing only its nearest cells."""
    requests = read_table(spark, tables_dir, "question_log")
    cells = _read_index_cells(spark, tables_dir)
    entries = cells.assign(_read_vectors(spark, tables_dir)).sortWithinPartitions(
        "cell_id"
    )
    return cell_search.probe_search(
        repartition_if_small(requests), entries, cells, "ask_id"
    )


def ann_recall_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure recall and the fraction of the collection scanned for several probe counts."""
    questions = read_table(spark, tables_dir, "questions")
    cells = _read_index_cells(spark, tables_dir)
    entries = cells.assign(_read_vectors(spark, tables_dir))
    return cell_search.recall_by_probes(questions, entries, cells, "question_id")


def update_ann_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the pending writes to a stored index and report the cell reassignments."""
    index = _build_scratch_index(
        _read_vectors(spark, tables_dir), _read_index_cells(spark, tables_dir)
    )
    return indexes.update_ann_index(
        index, read_table(spark, tables_dir, "point_writes")
    )


def sync_ann_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync a stale index with the collection and report the action taken for each point."""
    entries, centroids = read_tables(spark, tables_dir, "index_entries", "index_cells")
    index = indexes.copy_index(entries, centroids, new_scratch_path(spark, "index"))
    return indexes.sync_ann_index(index, _read_vectors(spark, tables_dir))


def refine_index_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the centroids with ten k-means iterations and save them with per-cell fit metrics."""
    centroids = read_table(spark, tables_dir, "index_cells")
    refined = clustering.refine_cells(
        _read_vectors(spark, tables_dir), centroids, _KMEANS_ITERATIONS
    )
    return write_table(refined.drop("total"), new_scratch_path(spark, "centres"))


def train_ann_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train an index on the collection and return each point's cell and centroid similarity."""
    points = _read_vectors(spark, tables_dir)
    centroids = clustering.train_cells(points)
    entries = _build_scratch_index(points, Cells(centroids)).entries()
    similarity = cosine_similarity("vector", "total", rounded=False).alias("similarity")
    members = skew_join(entries, centroids.select("cell_id", "total"), "cell_id")
    return members.select("point_id", "cell_id", similarity)


def ann_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and store an index, then find each logged request's approximate nearest neighbours."""
    requests = read_table(spark, tables_dir, "question_log")
    points = _read_vectors(spark, tables_dir)
    cells = clustering.train_search_cells(points)
    entries = _build_scratch_index(points, cells).entries()
    return cell_search.ann_join(
        repartition_if_small(requests), entries, cells, "ask_id"
    )


def related_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each paper's most similar papers by approximate search, to extend a reference list."""
    return related.find_related_papers(
        repartition_if_small(read_table(spark, tables_dir, "points"))
    )


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantize vectors to 1/16 of their size and return the stored codes and decoded vectors."""
    points = _read_vectors(spark, tables_dir)
    codec, codes = indexes.compress_vectors(points, new_scratch_path(spark, "codes"))
    return decode_vectors(codes, codec).select(
        "point_id", "code", "decoded", "squared_error"
    )


def search_compressed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each question's approximate nearest neighbours, shortlisted by quantized codes."""
    index = _build_scratch_index(
        _read_vectors(spark, tables_dir), _read_index_cells(spark, tables_dir)
    )
    entries = index.entries().drop("similarity")
    codec, codes = indexes.compress_vectors(entries, new_scratch_path(spark, "codes"))
    return search_codes(
        read_table(spark, tables_dir, "questions"), codes, codec, entries
    )


def _read_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, tables_dir, "points").select("point_id", "vector")
    )


def _read_index_cells(spark: SparkSession, tables_dir: str) -> Cells:
    return Cells(read_table(spark, tables_dir, "index_cells"))


def _build_scratch_index(points: DataFrame, cells: Cells) -> CellIndex:
    path = new_scratch_path(points.sparkSession, "index")
    indexes.build_ann_index(points, cells, path)
    return CellIndex.open(points.sparkSession, path)

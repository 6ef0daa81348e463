"""Exact top-k maximum inner product search over quantised vectors, using a bit-sliced index."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
)

from passagemill.llm.arrays import Ragged, blocks, concat_ranges
from passagemill.llm.bit_slices import BitSlices
from passagemill.plans.scratch import materialize
from passagemill.plans.sizing import BROADCAST_BYTES, core_count, get_size_limit

_INDEX_SCHEMA = "ids array<bigint>, lows array<bigint>, slices binary"
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_QUERY_BYTES = 64


def quantise(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """Return ``(id, vector)`` with each component x quantised to floor(scale * x).

    Drops rows with a null id, a null vector, or a null or non-finite component.
    """
    df = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    is_valid = col("id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    quantised = transform("vector", lambda x: floor(x * scale))
    return df.where(is_valid).withColumn("vector", quantised)


def build_index(vectors: DataFrame) -> DataFrame:
    """Build a bit-sliced index of quantised vectors, with one row per block.

    No shuffle is required, and the index can be saved for reuse.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[block] for batch in batches for block in blocks(batch["vector"])
        ):
            index = BitSlices.of(
                chunk["id"].to_numpy(), _to_padded_matrix(chunk["vector"], 1)
            )
            yield pa.record_batch(
                {
                    "ids": [index.ids],
                    "lows": [index.lows],
                    "slices": [index.slices.tobytes()],
                }
            )

    return vectors.select("id", "vector").mapInArrow(index_partition, _INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = False,
    block_queries: int = 256,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each quantised query's top k inner products.

    Ties are broken by ascending id, and shorter vectors are zero-padded. Duplicate index rows are
    separate candidates, while queries are deduplicated by id, keeping the greatest vector. A score
    that overflows 64 bits raises an error.

    Every query block is joined with every index block, and each pair emits its top k rows per
    query. Queries are broadcast if they fit; otherwise both sides are partitioned over a grid.
    """
    queries = materialize(queries.groupBy("id").agg(F.max("vector").alias("vector")))
    n_queries, size_bytes = queries.agg(
        count("*"), F.sum(_QUERY_BYTES + 8 * size("vector"))
    ).first()
    n_blocks = max(1, math.ceil(n_queries / block_queries))
    can_broadcast = (size_bytes or 0) <= get_size_limit(
        index.sparkSession, BROADCAST_BYTES
    )
    n_shards = 1 if can_broadcast else core_count(index.sparkSession)

    query_blocks = queries.groupBy(pmod(F.hash("id"), lit(n_blocks)).alias("block"))
    query_blocks = query_blocks.agg(
        collect_list(struct("id", "vector")).alias("queries")
    )
    query_blocks = query_blocks.withColumn(
        "lane", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    index_blocks = index.withColumn("lane", pmod(F.hash(col("ids")[0]), lit(n_shards)))
    index_blocks = index_blocks.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    tiles = index_blocks.join(
        broadcast(query_blocks) if can_broadcast else query_blocks.hint("merge"),
        ["block", "lane"],
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (tile for batch in batches for tile in batch.to_struct_array()):
            ids = tile["ids"].values.to_numpy()
            lows = tile["lows"].values.to_numpy()
            slices = np.frombuffer(tile["slices"].as_py(), "<u8")
            block = BitSlices(
                ids, lows, slices.reshape(-1, len(lows), math.ceil(len(ids) / 64))
            )
            query_ids, vectors = tile["queries"].values.flatten()
            query_ids = query_ids.to_numpy()
            weights = _to_padded_matrix(vectors, len(lows))[:, : len(lows)]
            query_idx, vec_ids, scores = block.top(
                weights, k, query_ids if skip_own_id else None
            ).T
            yield pa.record_batch(
                {"query_id": query_ids[query_idx], "vec_id": vec_ids, "score": scores}
            )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    hits = tiles.mapInArrow(search_partition, _HITS_SCHEMA).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return hits.where(col("rank") <= k)


def _to_padded_matrix(vectors: pa.Array, min_width: int) -> np.ndarray:
    rows = Ragged.of_lists(vectors)
    matrix = np.zeros((len(vectors), rows.lengths.max(initial=min_width)), np.int64)
    matrix[rows.owners, concat_ranges(0, rows.lengths)] = rows.values
    return matrix

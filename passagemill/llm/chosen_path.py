"""Candidate generation for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each node of a random tree samples a few MinHash signature positions and partitions its documents
into child nodes by the hash value at each one. A pair with similarity s lands in the same child
with probability s, so with more than 1 / threshold samples per node, pairs above the threshold tend
to stay together while the others are separated. Small nodes are compared by brute force.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    getbit,
    lit,
    when,
    xxhash64,
)

from passagemill.llm.arrays import HASH_MULTIPLIER, Ragged, blocks, mix64, concat_ranges
from passagemill.llm.components import merge_labels
from passagemill.llm.groups import map_groups, open_tiles
from passagemill.llm.stored import Stored
from passagemill.plans.skew import skew_join

SIGNATURE_SIZE = 128
# Computing node sizes requires a shuffle, so each step expands the paths by about this factor first.
_GROWTH_PER_STEP = 4
_DEFAULT_DEPTH = 9
_SKETCH_BITS = 32
_GROUPS_SCHEMA = "doc_id bigint, n_paths bigint, leader bigint"


def minhash_signatures(token_sets: Ragged) -> np.ndarray:
    """Compute each set's MinHash signature, with 16 bits per hash function. Empty sets get zeros."""
    hash_params = mix64(
        np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64) * HASH_MULTIPLIER
    ).view(np.uint32)
    tokens = token_sets.values.astype(np.uint32)
    non_empty = np.flatnonzero(token_sets.lengths)
    signatures = np.zeros((len(token_sets.lengths), SIGNATURE_SIZE), np.int16)
    for position, (salt, multiplier) in enumerate(hash_params.reshape(-1, 2)):
        hashes = (tokens ^ salt) * (multiplier | 1)
        signatures[non_empty, position] = np.minimum.reduceat(
            hashes, token_sets.offsets[non_empty]
        )
    return signatures


@dataclass(frozen=True)
class ChosenPaths:
    """Groups pairs with similarity of at least ``threshold``, with probability ``recall``."""

    threshold: float
    recall: float
    node_size: int
    seed: int

    def groups(self, signatures_df: DataFrame) -> DataFrame:
        """Return candidate groups of ``(doc_id, signature)`` rows, each keyed by its ``leader``.

        ``n_paths`` counts the paths that put a member in the group, and is highest for the most
        representative members. Deeper trees lose more pairs, so trees are added until there are
        enough for the depth actually reached on this corpus.
        """
        leaf_dfs, n_trees, depth = [], 0, _DEFAULT_DEPTH
        while n_trees < (n_required := self.trees_needed(depth)):
            new_leaf_dfs, new_depth = self._grow(
                signatures_df, range(n_trees, n_required)
            )
            leaf_dfs = [*leaf_dfs, *new_leaf_dfs]
            n_trees = n_required
            depth = max(depth, new_depth)
        members = reduce(DataFrame.unionByName, leaf_dfs).groupBy(
            "leader", "crowded", "doc_id"
        )
        members = Stored(members.agg(F.sum("n_paths").alias("n_paths"))).rows
        tile_columns = {
            "group": col("leader"),
            "weight": lit(1 / self.node_size),
            "open": lit(True),
        }
        tiles_df = open_tiles(
            members.where("NOT crowded").withColumns(tile_columns), col("doc_id")
        )
        tile_signatures_df = Stored(tiles_df.select("tile", "doc_id", "n_paths")).fetch(
            signatures_df, "doc_id"
        )
        groups_df = map_groups(
            tile_signatures_df,
            ["tile", "doc_id"],
            "signature",
            self._compare,
            _GROUPS_SCHEMA,
        )
        return groups_df.unionByName(members.where("crowded").drop("crowded"))

    def trees_needed(self, depth: int) -> int:
        """Return the number of trees needed to retain a pair at the threshold for ``depth`` levels."""
        if not (min_matches := self.least_agreement()):
            raise ValueError(
                f"Signatures cannot tell a similarity as low as {self.threshold}"
            )
        match_rate = np.arange(min_matches, SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        extra_sample_prob, n_samples = math.modf(self._mean_picks())
        miss_prob = np.zeros_like(match_rate)
        for _ in range(depth):
            branch_miss_prob = 1 - match_rate * (1 - miss_prob)
            miss_prob = branch_miss_prob**n_samples * (
                1 - extra_sample_prob + extra_sample_prob * branch_miss_prob
            )
        match_pmf = self._agreement_chances()[min_matches:]
        n_trees = 1
        while match_pmf @ miss_prob**n_trees > (1 - self.recall) / 2:
            n_trees += 1
        return n_trees

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature positions for a candidate pair."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances()), (1 - self.recall) / 2)
        )

    def _mean_picks(self) -> float:
        """Return the mean samples per node needed to retain a borderline pair at any depth."""
        return SIGNATURE_SIZE / self.least_agreement()

    def _levels_per_step(self) -> int:
        return max(1, int(math.log(_GROWTH_PER_STEP, max(self._mean_picks(), 1.2))))

    def _agreement_chances(self) -> np.ndarray:
        n, p = SIGNATURE_SIZE, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _grow(
        self, signatures_df: DataFrame, tree_ids: range
    ) -> tuple[list[DataFrame], int]:
        """Build the trees and return leaf members, keyed by the leaf's minimum id, and the max depth.

        A leaf is either small, or oversized (``crowded``) but so homogeneous that splitting would
        only duplicate it.
        """
        roots = array(*(xxhash64(lit(self.seed), lit(tree_id)) for tree_id in tree_ids))
        frontier_df = signatures_df.withColumn("nodes", roots)
        leaf_dfs = []
        depth = 0
        while True:
            members = self._shared_nodes(self._branch(frontier_df))
            depth += self._levels_per_step()
            if not members.counts["crowded"]:
                return [*leaf_dfs, members.rows], depth
            nodes_to_split = Stored(self._mixed_nodes(members.rows.where("crowded")))
            leaf_dfs.append(
                skew_join(members.rows, nodes_to_split.side, "node", how="left_anti")
            )
            if not nodes_to_split.count:
                return leaf_dfs, depth
            active_docs = skew_join(
                members.rows, nodes_to_split.side, "node", how="left_semi"
            ).groupBy("doc_id")
            active_docs = Stored(
                active_docs.agg(collect_list("node").alias("nodes")), "nodes"
            )
            frontier_df = active_docs.fetch(signatures_df, "doc_id")

    def _shared_nodes(self, level_df: DataFrame) -> Stored:
        """Return the members of nodes that have more than one member.

        Different trees repeatedly group the same few documents, so small nodes with the same
        minimum id are merged.
        """
        sizes_df = level_df.groupBy("node").agg(
            count("*").alias("n"), F.min("doc_id").alias("leader")
        )
        members = skew_join(level_df, sizes_df.where("n > 1"), "node", how="inner")
        is_oversized = col("n") > self.node_size
        node = when(is_oversized, col("node")).otherwise(col("leader")).alias("node")
        members = members.groupBy(
            node, is_oversized.alias("crowded"), "leader", "doc_id", "sketch"
        )
        return Stored(members.agg(count("*").alias("n_paths")), crowded=col("crowded"))

    def _branch(self, members_df: DataFrame) -> DataFrame:
        """Return the nodes each document reaches in one step, with its 1-bit MinHash ``sketch``."""
        mean_samples = self._mean_picks()
        n_levels = self._levels_per_step()

        def expand_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[block]
                for batch in batches
                for block in blocks(batch["signature"])
            ):
                signatures = _to_signature_matrix(chunk["signature"]).astype(np.uint64)
                sketches = np.packbits(signatures[:, :_SKETCH_BITS] & 1).view(np.int32)
                start_nodes = Ragged.of_lists(chunk["nodes"])
                nodes = start_nodes.values.astype(np.uint64)
                rows = start_nodes.owners
                for _ in range(n_levels):
                    n_samples = (mean_samples + (nodes >> 11) / 2**53).astype(np.int64)
                    samples = mix64(
                        np.repeat(nodes, n_samples)
                        + concat_ranges(1, n_samples).astype(np.uint64)
                        * HASH_MULTIPLIER
                    )
                    rows = np.repeat(rows, n_samples)
                    nodes = mix64(samples ^ signatures[rows, samples % SIGNATURE_SIZE])
                columns = [
                    nodes.view(np.int64),
                    chunk["doc_id"].take(rows),
                    sketches[rows],
                ]
                yield pa.record_batch(columns, names=["node", "doc_id", "sketch"])

        members_df = members_df.select("doc_id", "signature", "nodes")
        return members_df.mapInArrow(
            expand_paths, "node bigint, doc_id bigint, sketch int"
        )

    def _mixed_nodes(self, members_df: DataFrame) -> DataFrame:
        """Return the nodes whose members are, on average, too dissimilar to be candidates.

        With each sketch bit mapped to +1 or -1, its squared mean estimates the mean similarity.
        """
        signs = (getbit("sketch", lit(bit)) * 2 - 1 for bit in range(_SKETCH_BITS))
        similarity = sum(avg(sign) ** 2 for sign in signs) / _SKETCH_BITS
        nodes_df = members_df.groupBy("node").agg(similarity.alias("similarity"))
        return nodes_df.where(col("similarity") * self._mean_picks() < 1).select("node")

    def _compare(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compare signatures within each tile and label each connected component by its first id."""
        tiles = batch["tile"].to_numpy()
        signatures = _to_signature_matrix(batch["signature"])
        labels = np.arange(len(tiles))
        rows = np.arange(len(tiles))
        min_matches = self.least_agreement()
        for lag in range(1, len(tiles)):
            rows = rows[(rows >= lag) & (tiles[rows] == tiles[rows - lag])]
            if not len(rows):
                break
            unmerged = rows[labels[rows] != labels[rows - lag]]
            similar = unmerged[
                (signatures[unmerged] == signatures[unmerged - lag]).sum(axis=1)
                >= min_matches
            ]
            labels = merge_labels(labels, similar, similar - lag)
        has_match = np.bincount(labels)[labels] > 1
        members = batch.select(["doc_id", "n_paths"])
        return members.append_column("leader", batch["doc_id"].take(labels)).filter(
            has_match
        )


def _to_signature_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, SIGNATURE_SIZE)

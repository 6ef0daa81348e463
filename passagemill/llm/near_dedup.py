"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct

from passagemill.llm.arrays import (
    Ragged,
    blocks,
    mix64,
    run_starts,
    shingle_hashes,
    word_hashes,
)
from passagemill.llm.chosen_path import SIGNATURE_SIZE, ChosenPaths, minhash_signatures
from passagemill.llm.components import connected_components, merge_labels
from passagemill.llm.corpus import Corpus, temp_column_name
from passagemill.llm.groups import map_groups, open_tiles, pivot_tiles
from passagemill.llm.stored import Stored
from passagemill.plans.scratch import working_table
from passagemill.plans.sizing import repartition_if_small
from passagemill.plans.skew import skew_join

_BLOCK_SHINGLES = 500_000
_MATRIX_COLUMNS = 8192
_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, signature array<smallint>"
)
_CONFIRMED_SCHEMA = "group bigint, doc_id bigint, weight double, crowded boolean, root bigint, open boolean"


def cluster_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: float,
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id`` and ``kept`` columns.

    A cluster is a connected component of the similarity graph. Its ``component_id`` is its smallest
    document id, and that document is marked ``kept``. A null, empty or blank text has no shingles
    and forms a singleton cluster. Rows excluded from the corpus (see ``Corpus``) are kept, with
    nulls in the other two columns. ``options`` are passed to ``link_texts``.
    """
    corpus = Corpus(docs, id_column, text_column)
    columns = {name: corpus.result(name) for name in ("n_shingles", "component_id")}
    is_kept = coalesce(corpus.result("component_id") == col(id_column), lit(True))
    return corpus.attach(
        link_texts(corpus.texts, **options), {**columns, "kept": is_kept}
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: float,
) -> DataFrame:
    """Return the rows ``cluster_near_duplicates`` keeps, unchanged. Repeated rows appear once."""
    corpus = Corpus(docs, id_column, text_column)
    component_column = temp_column_name()
    duplicates = Stored(
        link_texts(corpus.texts, **options).rows.where("doc_id != component_id")
    )
    flagged = corpus.attach(
        duplicates, {component_column: corpus.result("component_id")}, distinct=True
    )
    return flagged.where(col(component_column).isNull()).drop(component_column)


def link_texts(
    texts: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    node_size: int = 256,
    block_size: int = 128,
    seed: int = 0,
) -> Stored:
    """Return ``(doc_id, n_shingles, component_id)`` for ``(doc_id, text)`` rows with unique ids.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. Each text becomes a set of
    64-bit hashes of its ``shingle_words``-word shingles; a shorter text is a single shingle. Two
    sets are linked if their Jaccard similarity is at least ``threshold``.

    Identical sets are deduplicated first. Chosen-path trees then split the rest into nodes of at
    most ``node_size`` members, finding a pair at the threshold with probability ``recall``. Every
    link is verified on the full sets, ``block_size`` documents at a time, so there are no false
    positives. Tasks emit one row per member rather than one per pair.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    sketch_fn = partial(_compute_sketches, shingle_words=shingle_words)
    with working_table(
        repartition_if_small(texts).mapInArrow(sketch_fn, _SKETCH_SCHEMA)
    ) as sketches:
        by_sketch = sketches.where("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles", "signature"
        )
        weight = greatest(lit(1 / block_size), col("n_shingles") / _BLOCK_SHINGLES)
        unique_sets = by_sketch.agg(
            F.min("doc_id").alias("doc_id"), weight.alias("weight")
        )
        unique_sets = Stored(unique_sets, "signature").rows
        paths = ChosenPaths(threshold, recall, node_size, seed)
        members = _merge_candidate_groups(
            paths.groups(unique_sets.select("doc_id", "signature"))
        ).side
        members = Stored(
            skew_join(
                members, unique_sets.select("doc_id", "weight"), "doc_id", how="inner"
            )
        )
        components = connected_components(
            _verify_candidates(members.rows, texts, shingle_words, threshold)
        )
        canonical_ids = unique_sets.select("fingerprint", col("doc_id").alias("child"))
        clusters = skew_join(
            sketches, skew_join(canonical_ids, components.side, "child"), "fingerprint"
        )
        component_id = coalesce("parent", "child", "doc_id").alias("component_id")
        return Stored(clusters.select("doc_id", "n_shingles", component_id))


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    chunks = [
        shingle_hashes(word_hashes(texts[block]), shingle_words).distinct()
        for block in blocks(texts)
    ]
    values, lengths = zip(
        *((chunk.values, chunk.lengths) for chunk in chunks), strict=True
    )
    return Ragged.of_lengths(np.concatenate(values), np.concatenate(lengths))


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (batch[block] for batch in batches for block in blocks(batch["text"])):
        sets = _build_shingle_sets(chunk["text"], shingle_words)
        row_offsets = np.arange(len(chunk) + 1)
        checksums = np.column_stack(
            [sets.sums(), sets._replace(values=mix64(sets.values)).sums()]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sets.lengths,
                "fingerprint": Ragged(checksums.ravel(), 2 * row_offsets).to_binary(),
                "signature": Ragged(
                    minhash_signatures(sets).ravel(), SIGNATURE_SIZE * row_offsets
                ).to_lists(),
            }
        )


def _merge_candidate_groups(groups: DataFrame) -> Stored:
    """Merge groups of the same documents from different trees, so each text is shuffled once.

    Each group is reassigned as a whole to the smallest leader of any group containing its leader.
    """
    candidates = Stored(groups).rows
    leader_to_group = candidates.groupBy(col("doc_id").alias("leader")).agg(
        F.min("leader").alias("group")
    )
    regrouped = skew_join(candidates, leader_to_group, "leader").groupBy(
        "group", "doc_id"
    )
    return Stored(regrouped.agg(F.sum("n_paths").alias("n_paths")))


def _verify_candidates(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return edges giving each group the same connected components as an all-pairs comparison."""
    link_fn = partial(
        _link_within_tiles,
        shingle_words=shingle_words,
        threshold=Fraction(str(threshold)),
    )

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tiles = Stored(tiles).fetch(texts, "doc_id")
        return map_groups(tiles, ["tile", "doc_id"], "text", link_fn, _CONFIRMED_SCHEMA)

    pivot_order = struct((-col("n_paths")).alias("rank"), "doc_id")
    first_pass = Stored(
        verify_tiles(pivot_tiles(members, pivot_order)), open=expr("crowded AND open")
    )
    verified = first_pass.rows
    if first_pass.counts["open"]:
        tiles = open_tiles(
            first_pass.rows.where("crowded").drop("root").distinct(), col("doc_id")
        )
        verified = verified.unionByName(
            verify_tiles(tiles.withColumn("is_pivot", lit(False)))
        )
    return verified.select("doc_id", "root")


def _link_within_tiles(
    batch: pa.RecordBatch, shingle_words: int, threshold: Fraction
) -> pa.RecordBatch:
    """Find each member's ``root`` in its tile, marking it ``open`` if not connected to the pivot."""
    sets = _build_shingle_sets(batch["text"], shingle_words)
    labels = np.arange(len(batch))
    ratio = threshold.limit_denominator(1 << 20)
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(batch["tile"].to_numpy())), len(batch)]
    ):
        tile = sets.take(np.arange(start, end))
        intersection = _intersection_sizes(tile)
        union = tile.lengths[:, None] + tile.lengths - intersection
        similar_pairs = np.nonzero(
            ratio.denominator * intersection >= ratio.numerator * union
        )
        labels[start:end] = start + merge_labels(np.arange(end - start), *similar_pairs)
    reaches_pivot = np.isin(
        labels, labels[batch["is_pivot"].to_numpy(zero_copy_only=False)]
    )
    result = batch.select(["group", "doc_id", "weight", "crowded"])
    result = result.append_column("root", batch["doc_id"].take(labels))
    return result.append_column("open", pa.array(~reaches_pivot))


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes by blockwise multiplication of the incidence matrix."""
    order = np.argsort(sets.values, kind="stable")
    is_first = run_starts(sets.values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    sizes = np.zeros((len(sets.lengths),) * 2, np.int64)
    block_starts = np.flatnonzero(run_starts(columns // _MATRIX_COLUMNS))
    for start, end in pairwise([*block_starts, len(rows)]):
        block_columns = columns[start:end] - columns[start]
        incidence = np.zeros((len(sizes), block_columns[-1] + 1), np.float32)
        incidence[rows[start:end], block_columns] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes

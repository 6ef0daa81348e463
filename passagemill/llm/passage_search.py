"""Find long passages that are exact or near duplicates of text in an earlier document."""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from passagemill.llm.arrays import (
    Ragged,
    blocks,
    concat_ranges,
    run_starts,
    shingle_hashes,
    to_utf8_bytes,
    word_bounds,
    word_hashes,
)
from passagemill.llm.compact_windows import compact_windows, find_shared_passages
from passagemill.llm.gains import SourceIndex
from passagemill.llm.groups import replicate_across_tiles, map_groups
from passagemill.llm.probes import generate_probes
from passagemill.llm.shared_keys import Columns, shared_keys
from passagemill.llm.stored import Stored
from passagemill.plans.scratch import working_table
from passagemill.plans.sizing import repartition_if_small
from passagemill.plans.skew import skew_join

PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "similarity": pa.float64(),
    }
)
_PASSAGES_SCHEMA = (
    "doc_id bigint, start int, end int, source_id bigint, similarity double"
)
_PARTS_SCHEMA = "doc_id bigint, origin int, text string"
_GROUPS_SCHEMA = "doc_id bigint, origin int, start int, end int, groups array<bigint>"
_PART = ["doc_id", "origin"]
_SOURCE = ["source_id", "source_origin"]
_WINDOW_COLUMNS = [*_PART, "key", "first", "last", *_SOURCE, "n"]
_TOKEN_COLUMNS = [*_PART, "place", "source_id", "group", "n"]
_BYTES_PER_WORD = 8
_INITIAL_SOURCE_LIMIT = 8
_BLOCK_BYTES = 4 << 20
# Small enough that the arrays built from one block of text fit in the CPU cache.
_CACHE_BLOCK_BYTES = 1 << 17
_MATCH_TYPE = pa.struct([("doc_id", pa.int64()), *PASSAGE_TYPE, ("origin", pa.int32())])


@dataclass(frozen=True)
class PassageSearch:
    """Find passages of ``min_words`` or more words that also occur in a document with a smaller id.

    Tokens are shingles of ``shingle_words`` words, built as in ``near_dedup``. Two passages match
    if their tokens have a Jaccard similarity of at least ``threshold``.

    For each of ``hashes`` hash functions, every compact window is joined to the first document with
    the same min-hash, so a passage in a million documents yields a million links rather than all
    pairs. Two texts are compared when windows from ``votes`` functions overlap and point to the
    same source. Long texts are split into overlapping parts of ``part_words`` words, keyed by word
    offset (``origin``), so a widely quoted book is not shuffled in full to each quoting document.

    The first document may share only the min-hash shingle with the passage. A window not yet
    covered by a match is therefore checked against the other earlier documents with that min-hash,
    until it is covered or no candidates remain. A candidate is skipped only if it lacks the tokens
    for a match (see ``generate_probes``) or, after the first few, if it cannot add coverage (see
    ``SourceIndex``). Every exact duplicate is found; a near duplicate is missed only if it shares
    too few min-hashes with its source.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    votes: int = 2
    part_words: int = 8192

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "A shingle must fit in a passage, and the votes in the hashes"
            )

    @property
    def _min_tokens(self) -> int:
        return self.min_words - self.shingle_words + 1

    def passages(self, texts: DataFrame) -> DataFrame:
        """Return one row per duplicate passage, with its range as word offsets.

        ``texts`` must contain ``(doc_id, text)`` rows with unique ids.
        """
        is_long = octet_length("text") > _BYTES_PER_WORD * self.part_words
        short_texts = (
            repartition_if_small(texts)
            .where(~is_long)
            .select("doc_id", lit(0).alias("origin"), "text")
        )
        with working_table(
            texts.where(is_long).mapInArrow(self._parts, _PARTS_SCHEMA)
        ) as split_texts:
            parts = short_texts.union(split_texts)
            n_words = (
                texts.agg(F.sum(octet_length("text"))).first()[0] or 0
            ) / _BYTES_PER_WORD
            n_windows = 2 * self.hashes * n_words / (self._min_tokens + 1)
            with shared_keys(
                parts, self._windows, n_windows, _WINDOW_COLUMNS
            ) as windows:
                shared_windows = windows.rows()
                pairs = Stored(
                    self._candidates(shared_windows.where("doc_id != source_id"))
                )
                matches = Stored(self._verify(pairs, parts)).rows
                unresolved = Stored(
                    self._left_over(shared_windows, pairs.rows, matches), "firsts"
                )
            if unresolved.count:
                with self._other_holders(unresolved, parts, matches) as (
                    probes,
                    postings,
                ):
                    matches = self._try_holders(
                        probes, postings, pairs.rows, matches, parts
                    )
            return matches.drop("origin")

    def _parts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts so that each span of ``min_words`` words lies in exactly one part."""
        for doc in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            text = to_utf8_bytes(doc["text"])
            starts, ends = word_bounds(text)
            origins = np.arange(
                0, len(ends) - self.min_words + 1, self.part_words, dtype=np.int32
            )
            last_words = (
                np.minimum(origins + self.part_words + self.min_words - 1, len(ends))
                - 1
            )
            spans = map(slice, starts.values[origins], ends[last_words])
            parts = pa.array(
                [text.values[span].tobytes() for span in spans], pa.binary()
            )
            columns = [
                pa.repeat(doc["doc_id"][0], len(parts)),
                origins,
                parts.view(pa.string()),
            ]
            yield pa.record_batch(columns, names=[*_PART, "text"])

    def _tokens(self, texts: pa.Array) -> Ragged:
        values, lengths = [], []
        for block in blocks(texts, _CACHE_BLOCK_BYTES):
            words = word_hashes(texts[block])
            has_min_words = words.lengths >= self.min_words
            eligible_hashes = words.values[np.repeat(has_min_words, words.lengths)]
            words = Ragged.of_lengths(eligible_hashes, words.lengths * has_min_words)
            shingles = shingle_hashes(words, self.shingle_words)
            values.append(shingles.values)
            lengths.append(shingles.lengths)
        return Ragged.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def _windows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield compact windows keyed by min-hash: even for the first hash function, else odd."""
        for chunk in (
            batch[block] for batch in batches for block in blocks(batch["text"])
        ):
            tokens = self._tokens(chunk["text"])
            for hash_index in range(self.hashes):
                rows, hashes, firsts, lasts = compact_windows(
                    tokens, self._min_tokens, hash_index
                )
                yield {
                    **{name: chunk[name].to_numpy()[rows] for name in _PART},
                    "key": hashes.view(np.int64) << 1 | (hash_index > 0),
                    "fresh": np.ones(len(rows), bool),
                    "first": firsts,
                    "last": lasts,
                }

    def _candidates(self, links: DataFrame) -> DataFrame:
        """Return candidate pairs where ``votes`` linked windows overlap (an interval join).

        Windows from one hash function never overlap. With starts and ends sorted independently, v
        windows overlap if and only if some start is no later than the end v - 1 positions before it.
        """
        sorted_bounds = (
            sort_array(collect_list(name)).alias(name) for name in ("first", "last")
        )
        pairs = links.groupBy(*_PART, *_SOURCE).agg(*sorted_bounds)
        shifted_starts = F.slice("first", self.votes, size("first"))
        overlaps = zip_with(shifted_starts, "last", lambda first, last: first <= last)
        return pairs.where(array_contains(overlaps, True)).select(*_PART, *_SOURCE)

    def _verify(self, pairs: Stored, parts: DataFrame) -> DataFrame:
        """Return each pair's matching passages, with the ``origin`` of the part containing them."""

        def compare_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            text_chunks = (
                batch[block] for batch in batches for block in blocks(batch["text"])
            )
            for pair_batch in (
                chunk[block]
                for chunk in text_chunks
                for block in blocks(chunk["source"])
            ):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(list(self._shared(pair_batch)), _MATCH_TYPE)
                )

        targets = pairs.thin_out(parts, *_PART)
        sources = pairs.fetch(parts.toDF(*_SOURCE, "source"), *_SOURCE)
        text_pairs = skew_join(sources, targets.hint("merge"), *_PART, how="inner")
        return text_pairs.mapInArrow(compare_pairs, f"{_PASSAGES_SCHEMA}, origin int")

    def _shared(self, pairs: pa.RecordBatch) -> Iterator[tuple]:
        texts = pa.concat_arrays([pairs["text"], pairs["source"]]).dictionary_encode()
        tokens = self._tokens(texts.dictionary)
        indices = texts.indices.to_numpy().reshape(2, -1)
        pair_keys = zip(
            *(pairs[name].to_pylist() for name in (*_PART, "source_id")), strict=True
        )
        for row, (doc_id, origin, source_id) in enumerate(pair_keys):
            pair_tokens = map(tokens.row, indices[:, row])
            for start, end, similarity in find_shared_passages(
                *pair_tokens, self._min_tokens, self.threshold
            ):
                end += self.shingle_words - 1
                yield doc_id, origin + start, origin + end, source_id, similarity, origin

    def _left_over(
        self, shared_windows: DataFrame, pairs: DataFrame, matches: DataFrame
    ) -> DataFrame:
        """Collect, for each part, the windows whose key may still lead to a duplicate.

        A key qualifies if it has an uncovered window and an earlier source not yet compared.
        """
        word_range = {"start": col("first"), "end": col("last") + self.min_words}
        uncovered = _filter_uncovered_rows(
            shared_windows.where("doc_id != source_id").withColumns(word_range), matches
        )
        uncovered = skew_join(
            uncovered, pairs.withColumn("compared", lit(True)), *pairs.columns
        )
        keys = Stored(
            uncovered.where("n > 2 OR compared IS NULL").select("key").distinct()
        )
        windows = keys.fetch(
            shared_windows.select(*_PART, "key", "first", "last"), "key"
        )
        return windows.groupBy(*_PART).agg(
            sort_array(collect_list("first")).alias("firsts"),
            sort_array(collect_list("last")).alias("lasts"),
        )

    @contextmanager
    def _other_holders(
        self, unresolved: Stored, parts: DataFrame, matches: DataFrame
    ) -> Iterator[tuple[Stored, DataFrame]]:
        """Yield probes (spans and ``groups`` to search) and postings (the parts in each ``group``).

        Tokens that occur in the same parts form one group, so a shared passage is looked up once.
        """
        span = array_max("lasts") - array_min("firsts") + 2 * self._min_tokens
        max_tokens = F.sum(least(span, 3 * self._min_tokens * size("firsts")))
        texts = unresolved.fetch(parts, *_PART)
        n_tokens = unresolved.rows.agg(max_tokens).first()[0]
        with ExitStack() as stack:
            with shared_keys(
                texts, self._tokens_around, n_tokens, _TOKEN_COLUMNS
            ) as tokens:
                groups = stack.enter_context(
                    working_table(tokens.map(self._groups, _GROUPS_SCHEMA))
                )
            probes = Stored(
                _filter_uncovered_rows(groups.where(isnotnull("start")), matches),
                "groups",
            )
            yield probes, _explode_groups(groups.where(isnull("start")))

    def _tokens_around(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield tokens in and near the windows, marking first occurrences in a part as ``fresh``.

        The margin captures the ends of a passage when a window starts or ends in edited words.
        """
        margin = self._min_tokens // 2
        for chunk in (
            batch[block] for batch in batches for block in blocks(batch["text"])
        ):
            tokens = self._tokens(chunk["text"])
            firsts = Ragged.of_lists(chunk["firsts"])
            starts = np.maximum(firsts.values - margin, 0)
            ends = Ragged.of_lists(chunk["lasts"]).values + self._min_tokens + margin
            counts = np.minimum(ends, tokens.lengths[firsts.owners]) - starts
            in_range = np.zeros(len(tokens.values), bool)
            in_range[concat_ranges(tokens.offsets[firsts.owners] + starts, counts)] = (
                True
            )
            rows, keys = tokens.owners[in_range], tokens.values[in_range].view(np.int64)
            is_first = np.zeros(len(keys), bool)
            is_first[np.unique(keys + rows, return_index=True)[1]] = True
            yield {
                **{name: chunk[name].to_numpy()[rows] for name in _PART},
                "key": keys,
                "place": np.flatnonzero(in_range) - tokens.offsets[rows],
                "fresh": is_first,
            }

    def _groups(self, tokens: Columns) -> Iterator[pa.RecordBatch]:
        """Yield each part's probes with word ranges, plus a null-range row of all its groups."""
        order = np.lexsort([tokens[name] for name in ("place", "origin", "doc_id")])
        ids, origins, positions, source_ids, groups, counts = (
            tokens[name][order] for name in _TOKEN_COLUMNS
        )
        offsets = np.append(
            np.flatnonzero(run_starts(ids) | run_starts(origins)), len(ids)
        )
        part_groups = Ragged(groups, offsets).distinct()
        records = [
            (offset, None, None, part_groups.row(part))
            for part, offset in enumerate(offsets[:-1])
        ]
        repeated = Ragged(np.arange(len(ids)), offsets).where(ids != source_ids)
        for part in np.flatnonzero(
            repeated.lengths >= self.threshold * self._min_tokens
        ):
            token_columns = (
                column[repeated.row(part)] for column in (positions, groups, counts)
            )
            for probe_groups, start, end in generate_probes(
                *token_columns, self._min_tokens, self.threshold
            ):
                records.append(
                    (offsets[part], start, end + self.shingle_words - 1, probe_groups)
                )
        rows, starts, ends, group_lists = map(list, zip(*records, strict=True))
        spans = pa.array(starts, pa.int32()), pa.array(ends, pa.int32())
        group_lists = Ragged.of_lengths(
            np.concatenate(group_lists), [len(x) for x in group_lists]
        ).to_lists()
        names = [*_PART, "start", "end", "groups"]
        yield pa.record_batch(
            [ids[rows], origins[rows], *spans, group_lists], names=names
        )

    def _try_holders(
        self,
        probes: Stored,
        postings: DataFrame,
        compared: DataFrame,
        matches: DataFrame,
        parts: DataFrame,
    ) -> DataFrame:
        """Extend ``matches`` using each probe's earliest sources, then all if still uncovered."""
        if not probes.count:
            return matches
        lookups = _explode_groups(probes.rows)
        postings = Stored(lookups.select("group").distinct()).thin_out(
            postings, "group"
        )
        # Filtering on rank lets each task shuffle only its local top rows for each group.
        rank = row_number().over(Window.partitionBy("group").orderBy(*_PART))
        top_postings = Stored(
            postings.withColumn("rank", rank).where(
                f"rank <= {_INITIAL_SOURCE_LIMIT + 1}"
            )
        )
        initial_sources = top_postings.side.where(
            col("rank") <= _INITIAL_SOURCE_LIMIT
        ).toDF("group", *_SOURCE, "rank")
        pairs = skew_join(lookups, initial_sources, "group", how="inner")
        pairs = pairs.where("source_id < doc_id").select(*_PART, *_SOURCE).distinct()
        pairs = Stored(skew_join(pairs, compared, *compared.columns, how="left_anti"))
        if pairs.count:
            matches = matches.union(Stored(self._verify(pairs, parts)).rows)
        pending = _explode_groups(_filter_uncovered_rows(probes.rows, matches))
        pending = Stored(
            skew_join(pending, top_postings.side, "group", *_PART, how="left_anti")
        )
        if not pending.count:
            return matches
        members = _group_pending_parts(
            pending.rows, postings, top_postings.side.where("rank = 1"), matches
        )
        weights = parts.select(
            *_PART, (octet_length("text") / _BLOCK_BYTES).alias("weight")
        )
        members = Stored(Stored(members, "spans").fetch(weights, *_PART)).rows
        tiles = replicate_across_tiles(members, struct(*_PART)).select(
            "tile", "open", *_PART, "spans"
        )
        tiles = Stored(tiles, "spans").fetch(parts, *_PART)
        sort_keys = ["tile", "open", *_PART]
        schema = f"{_PASSAGES_SCHEMA}, origin int"
        return matches.union(
            Stored(map_groups(tiles, sort_keys, "text", self._cut_more, schema)).rows
        )

    def _cut_more(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        starts = np.flatnonzero(run_starts(batch["tile"].to_numpy())).tolist()
        tiles = (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
        matches = [passage for tile in tiles for passage in self._gains(tile)]
        return pa.RecordBatch.from_struct_array(pa.array(matches, _MATCH_TYPE))

    def _gains(self, tile: pa.RecordBatch) -> Iterator[tuple]:
        """Yield passages that cover new words of an ``open`` part. Source rows must come first."""
        n_sources = len(tile) - tile["open"].true_count
        if not n_sources:
            return
        sources = tile[:n_sources]
        targets = tile[n_sources:]
        source_tokens = self._tokens(sources["text"])
        source_ids = sources["doc_id"].to_numpy()
        index = SourceIndex(
            source_tokens, self._min_tokens, self.shingle_words, self.threshold
        )
        for chunk in (targets[block] for block in blocks(targets["text"])):
            tokens = self._tokens(chunk["text"])
            for row, part in enumerate(chunk.select([*_PART, "spans"]).to_pylist()):
                doc_id, origin, spans = part.values()
                uncovered = np.ones(len(tokens.row(row)) + self.shingle_words - 1, bool)
                for span in spans or []:
                    uncovered[span["start"] : span["end"]] = False
                n_earlier = int(np.searchsorted(source_ids, doc_id))
                for source_row in index.promising(
                    tokens.row(row), uncovered, n_earlier
                ):
                    pair_tokens = tokens.row(row), source_tokens.row(source_row)
                    matches = find_shared_passages(
                        *pair_tokens, self._min_tokens, self.threshold
                    )
                    for start, end, similarity in matches:
                        end += self.shingle_words - 1
                        if uncovered[start:end].any():
                            uncovered[start:end] = False
                            span = origin + start, origin + end
                            yield doc_id, *span, source_ids[
                                source_row
                            ], similarity, origin


def _group_pending_parts(
    pending: DataFrame, postings: DataFrame, leaders: DataFrame, matches: DataFrame
) -> DataFrame:
    """Assign each pending part, marked ``open``, to one ``group`` with all its candidate sources.

    Parts are grouped by their earliest candidate, so near duplicates are colocated and share sources.
    """
    leaders = leaders.select("group", struct(*_PART).alias("leader"))
    lookups = skew_join(pending.select("group", *_PART), leaders, "group", how="inner")
    cluster_key = xxhash64(F.min("leader")).alias("circle")
    targets = lookups.groupBy(*_PART).agg(
        cluster_key, collect_set("group").alias("groups")
    )
    probed_groups = targets.select("circle", "doc_id", explode("groups").alias("group"))
    probed_groups = probed_groups.groupBy("circle", "group").agg(
        F.max("doc_id").alias("last_id")
    )
    sources = skew_join(postings, probed_groups, "group", how="inner").where(
        "doc_id < last_id"
    )
    sources = sources.select("circle", *_PART).distinct().withColumn("open", lit(False))
    targets = skew_join(targets.drop("groups"), _collect_covered_spans(matches), *_PART)
    members = targets.withColumn("open", lit(True)).unionByName(
        sources, allowMissingColumns=True
    )
    spans = coalesce("spans", array()).alias("spans")
    return members.select(col("circle").alias("group"), "open", *_PART, spans)


def _explode_groups(rows: DataFrame) -> DataFrame:
    return rows.select(explode("groups").alias("group"), *_PART)


def _filter_uncovered_rows(rows: DataFrame, passages: DataFrame) -> DataFrame:
    """Return rows whose part-relative word range ``[start, end)`` is not fully in ``passages``."""

    def extend_coverage(acc: Column, span: Column) -> Column:
        return when(span["start"] <= acc, greatest(acc, span["end"])).otherwise(acc)

    covered_end = coalesce(aggregate("spans", col("start"), extend_coverage), "start")
    return (
        skew_join(rows, _collect_covered_spans(passages), *_PART)
        .where(covered_end < col("end"))
        .drop("spans")
    )


def _collect_covered_spans(passages: DataFrame) -> DataFrame:
    """Collect each part's passages as sorted ``spans`` of part-relative word offsets."""
    span = struct(
        *((col(name) - col("origin")).alias(name) for name in ("start", "end"))
    )
    return passages.groupBy(*_PART).agg(sort_array(collect_set(span)).alias("spans"))

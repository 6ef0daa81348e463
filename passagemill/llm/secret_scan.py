"""Credential scanning with a trigram index, using only built-in Spark functions."""

from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    get,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from passagemill.functions.binding import let, materialize_column
from passagemill.llm.corpus import temp_column_name
from passagemill.llm.stored import Stored
from passagemill.llm.trigram_query import MATCH_ALL, Query, trigram_query
from passagemill.plans.sizing import repartition_if_small
from passagemill.plans.skew import skew_join


class Rule(NamedTuple):
    """A secret detection rule. ``pattern`` is a Java regex that must not match the empty string.

    A match counts only if its capture ``group`` has at least ``min_chars`` characters.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


# Password and key assignments, cloud access key ids, and long hexadecimal keys.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_chars=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials identified by a documented prefix or format.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
    ),
)

# Each posting is a bitmap over a block of 64 document ids.
_BLOCK_BITS = 6


def build_trigram_index(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    trigrams: Collection[str] | None = None,
) -> DataFrame:
    """Build an inverted index ``(trigram, block, bitmap)`` over the lowercased texts' bytes.

    If ``trigrams`` is given, only those are indexed. A frequent trigram has one row per block of
    ids, which avoids hot keys. A saved index of all trigrams can be reused with any set of rules.
    """
    block, bit = _posting_block_and_bit(id_column)
    text_bytes = lower(text_column).cast("binary")
    texts = repartition_if_small(docs).select(
        block.alias("block"),
        bit.alias("bit"),
        materialize_column(text_bytes).alias("data"),
    )
    positions = texts.where(length("data") >= 3).select(
        "*", explode(sequence(lit(1), length("data") - 2)).alias("place")
    )
    postings = positions.withColumn("trigram", substring("data", col("place"), lit(3)))
    if trigrams is not None:
        postings = postings.where(col("trigram").cast("string").isin(sorted(trigrams)))
    return postings.groupBy("trigram", "block").agg(bit_or("bit").alias("bitmap"))


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: Sequence[Rule] = GENERIC_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every match in the text.

    Matches are leftmost and do not overlap within a rule. They are ordered by start and then rule.
    Offsets are in characters, with ``end`` exclusive. A rule runs only on the documents whose
    postings satisfy its trigram query, or on all documents if it has no required trigram. If no
    ``index`` of these documents is given, one is built for the trigrams that the rules need.

    Null and empty texts have no secrets. Rows with null or duplicate integer ids share a posting
    bit, but each is verified against its own text.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = set().union(*(query.trigrams() for query in queries))
    if index is None:
        index = build_trigram_index(docs, id_column, text_column, trigrams)
    join_key = temp_column_name()
    bitmaps = temp_column_name()
    block, bit = _posting_block_and_bit(id_column)
    candidates = Stored(
        _candidates(index, queries, trigrams).toDF(join_key, bitmaps), bitmaps
    ).side
    joined = skew_join(
        repartition_if_small(docs).withColumn(join_key, block), candidates, join_key
    )

    span_arrays = [
        F.array().cast("array<struct<start:int,rule:int,end:int,kind:string>>")
    ]
    for rule_id, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        is_candidate = col(bitmaps)[rule_id].bitwiseAND(bit) != 0
        spans = _find_match_spans(col(text_column), rule, rule_id)
        span_arrays.append(
            coalesce(
                spans if query == MATCH_ALL else when(is_candidate, spans), F.array()
            )
        )
    secrets = transform(
        sort_array(concat(*span_arrays)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return joined.withColumn("secrets", materialize_column(secrets)).drop(
        join_key, bitmaps
    )


def _posting_block_and_bit(id_column: str) -> tuple[Column, Column]:
    doc_id = coalesce(col(id_column).cast("bigint"), lit(0))
    offset = pmod(doc_id, lit(1 << _BLOCK_BITS)).cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), offset)
    return shiftright(doc_id, _BLOCK_BITS), bit


def _candidates(
    index: DataFrame, queries: Sequence[Query], trigrams: set[str]
) -> DataFrame:
    """Compute each rule's candidate bitmap per block by combining postings with AND and OR."""

    def evaluate(term: Query | str) -> Column:
        if isinstance(term, str):
            return coalesce(col("postings")[term], lit(0))
        operands = [evaluate(subterm) for subterm in term.terms] or [lit(0)]
        return reduce(
            Column.bitwiseAND if term.needs_all else Column.bitwiseOR, operands
        )

    filtered = index.where(
        col("trigram").isin([trigram.encode() for trigram in sorted(trigrams)])
    )
    entries = collect_list(struct(col("trigram").cast("string"), "bitmap"))
    postings = filtered.groupBy("block").agg(
        map_from_entries(entries).alias("postings")
    )
    bitmaps = F.array(*map(evaluate, queries)).cast("array<bigint>")
    candidates = postings.select("block", materialize_column(bitmaps).alias("bitmaps"))
    return candidates.where(exists("bitmaps", lambda bitmap: bitmap != 0))


def _find_match_spans(text: Column, rule: Rule, rule_id: int) -> Column:
    """Return a rule's match spans, deriving offsets from the lengths of the matches and gaps."""
    pattern = lit(rule.pattern)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = _prefix_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))
        captures = (
            regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        zipped = arrays_zip(
            matches.alias("match"), ends.alias("end"), captures.alias("value")
        )
        spans = transform(
            F.filter(zipped, lambda m: length(m["value"]) >= rule.min_chars),
            lambda m: struct(
                (m["end"] - length(m["match"])).alias("start"),
                lit(rule_id).alias("rule"),
                m["end"].alias("end"),
                lit(rule.kind).alias("kind"),
            ),
        )
        return when(size(matches) > 0, spans)

    return let(regexp_extract_all(text, pattern, 0), build_spans)


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array with an O(n log n) Hillis-Steele scan."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return let(
        values,
        lambda array: aggregate(
            sequence(lit(0), log2(size(array)).cast("int")), array, add_shifted
        ),
    )

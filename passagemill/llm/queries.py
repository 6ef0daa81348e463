"""Queries that run the training-data operators on a directory of Parquet tables.

Each query applies one operator with its defaults to a whole table and returns a compact report.
"""

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from passagemill.llm import bpe, quality
from passagemill.llm.arrays import Ragged, blockwise_udf
from passagemill.llm.decontamination import mark_leaks
from passagemill.llm.license_scan import LICENSE_NAMES, scan_licenses
from passagemill.llm.line_dedup import dedup_lines
from passagemill.llm.near_dedup import cluster_near_duplicates
from passagemill.llm.secret_scan import GENERIC_RULES, scan_secrets
from passagemill.llm.substring_dedup import dedup_substrings
from passagemill.llm.top_k_search import build_index, quantise, search_index
from passagemill.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from passagemill.plans.sizing import share

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
_DIGESTS_SCHEMA = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,000-token byte-level BPE vocabulary, by default from ``TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return bpe.Vocabulary.read(os.path.join(vocabulary_dir, VOCABULARY_FILE))


def train_quality_model(docs: DataFrame, tables_dir: str) -> quality.QualityModel:
    """Train a quality model on the documents' labels, excluding the 20% holdout set."""
    labels = read_table(docs.sparkSession, tables_dir, "labels")
    return quality.fit_quality_model(docs, labels.where(~_is_held_out()))


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantised inner product."""
    vectors = quantise(read_table(spark, tables_dir, "embeddings"))
    return search_index(
        build_index(vectors), vectors.where("id % 100 = 0"), skip_own_id=True
    )


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove long passages that appear in earlier documents and report their locations."""
    deduped = dedup_substrings(_read_document_texts(spark, tables_dir))
    count = size("passages")
    source_ids = sort_array(array_distinct("passages.source_id"))
    summary = {
        "n_passages": count,
        "has_repeats": count > 0,
        "source_doc_ids": source_ids,
    }
    return deduped.withColumns(summary)


def token_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = read_vocabulary(tokenizer_dir)
    get_vocabulary = share(spark, vocabulary)
    digest_udf = blockwise_udf(
        lambda ids: _compute_digests(ids, get_vocabulary().decode(ids)),
        _DIGESTS_SCHEMA,
        fusable=True,
    )
    encoded = bpe.encode(_read_document_texts(spark, tables_dir), vocabulary)
    digests = encoded.select("doc_id", digest_udf("token_ids").alias("digests"))
    return digests.select("doc_id", inline(array("digests")))


def near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents on four-word shingles and flag the ones to keep."""
    return cluster_near_duplicates(
        _read_document_texts(spark, tables_dir), shingle_words=4
    ).drop("text")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's secrets, with counts and a digest of the generic-rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(_read_document_texts(spark, tables_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their positions."""
    marked = mark_leaks(
        _read_document_texts(spark, tables_dir),
        read_table(spark, tables_dir, "benchmark"),
    )
    count = size("leaks")
    return marked.withColumns({"n_items": count, "contaminated": count > 0}).drop(
        "text"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of high quality, predicted label and holdout flag."""
    docs = _read_document_texts(spark, tables_dir)
    scored = quality.score_quality(docs, train_quality_model(docs, tables_dir))
    predicted = (F.col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's licence labels. The base columns cover exact name matches only.

    The score is the best notice's similarity (1 - edits / phrase length), or 0 if none matched.
    """

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    names = [notice.phrase for notice in LICENSE_NAMES]
    exact_matches = F.filter(
        "notices", lambda m: (m["edits"] == 0) & m["phrase"].isin(names)
    )
    similarities = transform("notices", lambda m: 1 - m["edits"] / length(m["phrase"]))
    return scan_licenses(_read_document_texts(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("bigint").alias("n_base"),
        array_min(exact_matches["word"]).alias("first_word"),
        array_max(exact_matches["word"]).alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "notices",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back on similarity to rule-matched URLs."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line and report the number removed per document."""
    return dedup_lines(_read_document_texts(spark, tables_dir))


def _read_document_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(F.col("doc_id").cast("string")) % 5 == 0


def _compute_digests(token_ids: pa.Array, decoded: pa.Array) -> pa.Array:
    ids = Ragged.of_lists(token_ids)
    packed = Ragged(ids.values.astype("<u4"), ids.offsets).to_binary()
    hashes = (
        [sha256(data).hexdigest() for data in col.to_pylist()]
        for col in (packed, decoded)
    )
    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return pa.StructArray.from_arrays([ids.lengths, *hashes], names)

"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the session, the previous stage's output and the input table directory.
Its output is checkpointed to Parquet and read back, so a failure recomputes at most one stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, length, size, split

from passagemill.llm import bpe
from passagemill.llm.decontamination import drop_contaminated
from passagemill.llm.line_dedup import drop_repeated_lines
from passagemill.llm.near_dedup import drop_near_duplicates
from passagemill.llm.quality import drop_low_quality
from passagemill.llm.queries import train_quality_model, read_table, read_vocabulary
from passagemill.plans.scratch import new_scratch_path
from passagemill.session import build_session

# A benchmark line of this length (about 13 words) is enough on its own to indicate contamination.
MIN_DEDUP_LINE_CHARS = 80


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first, and drop documents left empty."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or a long line from one.

    Lines are matched individually because line dedup may already have removed the rest of the item.
    """
    items = read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    lines = items.withColumn("text", explode(split("text", "\n")))
    return drop_contaminated(
        docs, items.union(lines.where(length("text") >= MIN_DEDUP_LINE_CHARS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with BPE token ids and a token count."""
    encoded_df = bpe.encode(docs, read_vocabulary()).drop("text")
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to a new directory."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the stages' outputs")
    arguments = parser.parse_args()
    session = build_session(
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    print(run(session, arguments.tables, arguments.output).count(), "documents encoded")

"""Streaming ingestion jobs that keep passages and collections up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from passagemill.defaults import CATEGORY
from passagemill.jobs.maintenance import replace_papers, upsert_points
from passagemill.models.encoders import Encoder
from passagemill.operators.corpus import (
    chunk_papers,
    get_latest_records,
    filter_category,
)
from passagemill.operators.dump import (
    prefilter_lines_by_category,
    filter_well_typed_papers,
)
from passagemill.sources.collection import Collection
from passagemill.streaming.runner import StreamRun


def chunk_dump_stream(
    lines_df: DataFrame, output_path: str, run: StreamRun, category: str = CATEGORY
) -> StreamingQuery:
    """Chunk one category's papers from incoming dump lines and append to Parquet exactly once.

    Columns other than ``line`` are carried over to each passage.
    """
    papers_df = filter_category(
        filter_well_typed_papers(prefilter_lines_by_category(lines_df, category)),
        category,
    )
    chunks_df = chunk_papers(papers_df, keep=lines_df.drop("line").columns)
    return run.writer(chunks_df).format("parquet").start(output_path)


def index_papers_stream(
    papers_df: DataFrame,
    collection: Collection,
    encoder: Encoder,
    run: StreamRun,
    category: str = CATEGORY,
) -> StreamingQuery:
    """Sync the collection with the passages of each incoming paper's latest record.

    The stream's state holds the latest record per id, so late-arriving older revisions are ignored.
    """
    collection.require_space(encoder.dim, encoder.name)
    return run.for_each_batch(
        get_latest_records(papers_df),
        lambda batch_df: replace_papers(collection, batch_df, encoder, category),
        "update",
    )


def upsert_points_stream(
    writes_df: DataFrame, collection: Collection, run: StreamRun
) -> StreamingQuery:
    """Upsert incoming writes. Each point stores its latest write, so the stream is stateless."""
    return run.for_each_batch(
        writes_df, lambda batch_df: upsert_points(collection, batch_df)
    )

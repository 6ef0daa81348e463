"""Checkpoint, trigger and watermark configuration for starting streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamRun:
    """Run settings for a streaming query. Its checkpoint and state are stored under ``folder``.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Without one, it
    processes the available data and terminates, which suits a scheduled job.

    By default, deduplication keeps every key in state. A ``max_lateness`` such as '7 days' sets a
    watermark that evicts older keys, at the cost of dropping rows that arrive later than that.
    """

    folder: str
    interval: str | None = None
    max_lateness: str | None = None

    def writer(
        self, stream_df: DataFrame, output_mode: str = "append"
    ) -> DataStreamWriter:
        """Return a writer with the checkpoint, output mode and trigger set, but no sink."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.outputMode(output_mode).trigger(**trigger)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the stream with an idempotent batch function as its sink."""
        return (
            self.writer(stream_df, output_mode)
            .foreachBatch(lambda df, _: batch_fn(df))
            .start()
        )

    def drop_repeats(
        self, stream_df: DataFrame, key_cols: Sequence[str], event_time_col: str
    ) -> DataFrame:
        """Deduplicate the stream on ``key_cols``, plus the event time when a watermark is set."""
        if self.max_lateness is None:
            return stream_df.dropDuplicates(list(key_cols))
        watermarked_df = stream_df.withWatermark(event_time_col, self.max_lateness)
        return watermarked_df.dropDuplicates([*key_cols, event_time_col])

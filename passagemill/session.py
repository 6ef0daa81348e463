"""SparkSession factory with the recommended settings for passagemill jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Rows contain hundreds of floats, so use smaller batches that fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Speculative execution would repeat a task's model calls and incur their cost twice.
    "spark.speculation": "false",
    # No stream drops late rows, so state is unbounded. Use RocksDB to keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, applying ``overrides`` on top of the recommended settings."""
    conf = SparkConf().setAppName("passagemill")
    conf.setAll(list({**RECOMMENDED_SETTINGS, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()

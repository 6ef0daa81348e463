"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = 2 << 20


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="passagemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_run_dir(spark: SparkSession, run_dir: str | None) -> str:
    """Return the directory for resumable run state: ``run_dir`` if set, or a new scratch path."""
    return run_dir.rstrip("/") if run_dir else new_scratch_path(spark, "run")


@contextmanager
def working_table(
    rows: DataFrame, *partition_by: str, compression: str | None = None
) -> Iterator[DataFrame]:
    """Stage the rows as Parquet in a new scratch directory that is deleted on context exit.

    Unlike a checkpoint, the table is compressed and supports column and partition pruning.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "working")
    with eager_shuffle_cleanup(spark):
        rows.write.parquet(
            staging_dir, partitionBy=list(partition_by) or None, compression=compression
        )
    try:
        yield spark.read.schema(rows.schema).parquet(staging_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as a query built and run in this context finishes.

    Otherwise they remain until garbage collection runs on the driver.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP, "true")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python in this context to a few MB, regardless of row width.

    Both the JVM and the Python worker retain off-heap buffers sized for their largest batch.
    """
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def whole_file_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Read each file as its own partition in this context, provided it fits in one.

    Otherwise Spark divides a few small files into splits, most of which contain no row group.
    """
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return _override_conf(spark, "spark.sql.files.openCostInBytes", max_partition_bytes)


def codegen_reuse(spark: SparkSession) -> AbstractContextManager[None]:
    """Reuse compiled code across equivalent branches of a large union run in this context."""
    return _override_conf(spark, "spark.sql.codegen.useIdInClassName", "false")


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows, truncating lineage so that later reads avoid recomputation."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()

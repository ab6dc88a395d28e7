"""Session helpers: the shared checkpoint folder and recommended settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast of
# small sides, skew-join splitting, partition coalescing) and UTC time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Keeps the state of streaming deduplication on disk rather than in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Remove checkpoint files once the DataFrames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def _configured_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir`` as the session sets it; when unset, a folder in
    the warehouse, which like the checkpoint folder is shared storage."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder RDD checkpoints go to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(_configured_root(spark))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for a job's tables and stream checkpoints, under the shared
    checkpoint folder."""
    return f"{_configured_root(spark).rstrip('/')}/tabtext/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, on any file system Spark reads; none if it doesn't exist."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in system.listStatus(target)] if system.exists(target) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step; an existing one is an error."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(target):
        raise FileExistsError(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder, so values
    computed once (ids, sort positions) are not recomputed differently after
    an executor is lost."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

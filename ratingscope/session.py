"""Session defaults and the shared folder for materialised intermediate results."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "ratingscope", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Cluster deployments normally pass their own settings through spark-submit; these
    are defaults only for keys nobody set.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (distinct rows seen so far) can outgrow executor memory;
        # RocksDB keeps it on local disk with checkpointed snapshots.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``, if any."""
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf and context is not None:
        context.setCheckpointDir(conf)
        return context.getCheckpointDir()
    return conf or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh temporary one only when none is configured.

    The fallback is meant for single-machine runs such as tests; clusters set
    ``spark.checkpoint.dir`` to shared storage.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratingscope-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove an intermediate of this run when the session's JVM ends."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    files.create(spark._jvm.org.apache.hadoop.fs.Path(target, ".keep"), True).close()
    files.deleteOnExit(target)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers and cut its lineage.

    With a shared checkpoint folder configured, the rows are written there as Parquet
    (one computation; the files survive the loss of the executors that computed them)
    and read back, so later scans are columnar and column-pruned.  Without one, they
    are persisted to memory and local disk instead.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        path = os.path.join(folder, "ratingscope-materialized", uuid.uuid4().hex)
        _delete_at_exit(spark, path)
        df.write.mode("append").parquet(path)
        return spark.read.parquet(path)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.count()
    return persisted

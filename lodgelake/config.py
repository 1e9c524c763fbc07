"""Session-level settings and the shared working folder."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from shuffle
# statistics (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions.  The RocksDB state store keeps streaming
# de-duplication state off the JVM heap; changelog checkpointing makes each micro-batch
# commit write only the changed keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, checkpoints and stream state below it.
    On a cluster the setting must name shared storage; only a local-mode session
    without the setting gets a fresh local folder, so that tests run unconfigured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="lodgelake-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared root for one run of one job."""
    return f"{shared_root(spark)}/lodgelake/{name}-{uuid.uuid4().hex[:12]}"


def lists_many_files(job: Callable) -> Callable:
    """Let ``job``, whose first argument is the session, list its folders and files in a few tasks per core.

    Spark would start a task for each of up to 10,000 paths, which takes far longer than the listing.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **options):
        before = spark.conf.get(setting)
        spark.conf.set(setting, min(int(before), 4 * spark.sparkContext.defaultParallelism))
        try:
            return job(spark, *args, **options)
        finally:
            spark.conf.set(setting, before)
    return run

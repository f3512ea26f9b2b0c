"""Session helpers: a tuned SparkSession, the shared checkpoint folder and fresh work folders."""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on. AQE re-plans joins and coalesces small shuffles at
#: runtime; skew-join splitting keeps a hot thread key from stalling one task.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (one entry per unique pair) lives in RocksDB on local disk with
    # checkpointed changes, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pairmill",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or set on the SparkContext) is used as
    is. Only a local-mode session without one gets a private folder; a cluster session
    without a shared folder is an error, since a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pairmill-ckpt-"))
    return sc.getCheckpointDir()


#: Input bytes per initial shuffle partition. A job
#: whose input is known (a listing's file sizes) starts its shuffles with about one
#: partition per GiB of input; adaptive execution then merges partitions that come out
#: small and splits skewed ones, but never splits a partition that is simply too big.
INPUT_BYTES_PER_PARTITION = 1 << 30
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def initial_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Initial shuffle partition count for ``input_bytes`` of input, at least the cluster's parallelism."""
    wanted = math.ceil(max(input_bytes, 0) / INPUT_BYTES_PER_PARTITION)
    return max(wanted, spark.sparkContext.defaultParallelism, 1)


@contextmanager
def shuffles_sized_for(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Within the block, start shuffles with partitions sized for ``input_bytes``.

    A count the user set (``spark.sql.adaptive.coalescePartitions.initialPartitionNum``)
    is kept; otherwise one is set for the block and removed afterwards, so later jobs
    of the session are not affected.
    """
    if spark.conf.get(INITIAL_PARTITIONS, None):
        yield
        return
    spark.conf.set(INITIAL_PARTITIONS, str(initial_partitions(spark, input_bytes)))
    try:
        yield
    finally:
        spark.conf.unset(INITIAL_PARTITIONS)


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which jobs place their own outputs and stream state."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/"))


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared root, unique to this call."""
    return f"{shared_root(spark)}/pairmill-{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint location and read it back.

    The table outlives the executors that computed it, is computed once however often it
    is read, and tells the planner its true size, so small ones are broadcast and large
    ones are not.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that did not start with it on their path.

    The package folder is zipped once per SparkContext into a fresh folder below the
    shared root and added with ``addPyFile``; Spark then distributes it to every
    executor, including ones that join later.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = shared_root(spark)
    if "://" in root and not root.startswith("file:"):
        # On a cluster with shared storage the package is installed with the job's
        # Python environment (or passed with --py-files); nothing to ship from here.
        _SHIPPED.add(key)
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target_dir = fresh_dir(spark, "pyfiles")
    local_dir = target_dir[len("file:"):] if target_dir.startswith("file:") else target_dir
    os.makedirs(local_dir, exist_ok=True)
    archive = shutil.make_archive(os.path.join(local_dir, "pairmill"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)

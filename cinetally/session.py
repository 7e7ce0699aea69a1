"""Session helpers: a tuned SparkSession and run folders on shared storage."""

from __future__ import annotations

import math
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries and adaptive execution,
# which coalesces small shuffle partitions, splits skewed join partitions and
# turns a join into a broadcast only after measuring the small side.  Spark
# deletes the files of a checkpoint once nothing refers to it, so iterative
# jobs do not leave one copy per round in the shared checkpoint folder.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cinetally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor sees, so an unset value
    is an error there.  In local mode an unset value is replaced by a fresh
    temporary folder, which is what tests need.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="cinetally-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


@contextmanager
def fixed_partitions(spark: SparkSession) -> Iterator[int]:
    """Run queries without adaptive execution, all shuffles having the number of partitions given.

    Checkpointed tables then keep their layout, so joins on the column they
    are laid out by move none of their rows.  It pays where the same large
    table is joined again and again.
    """
    shuffles, adaptive = "spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled"
    before = {key: spark.conf.get(key) for key in (shuffles, adaptive)}
    partitions = spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or before[shuffles]
    spark.conf.set(shuffles, partitions)
    spark.conf.set(adaptive, "false")
    try:
        yield int(partitions)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/cinetally-runs/{name}-{uuid.uuid4().hex}"


def new_attempt_dir(folder: str) -> str:
    """A fresh path inside ``folder`` for one attempt at writing a table; later attempts sort after earlier ones."""
    return f"{folder.rstrip('/')}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex}"


def newest_committed(spark: SparkSession, folder: str) -> str:
    """The latest attempt inside ``folder`` that was written to its end."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/attempt-*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    if not len(found):
        raise FileNotFoundError(f"no finished attempt in {folder}")
    return max(status.getPath().getParent().toString() for status in found)


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under ``paths`` (files, folders or globs), from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        pattern = jvm.org.apache.hadoop.fs.Path(path)
        fs = pattern.getFileSystem(conf)
        for status in fs.globStatus(pattern) or []:
            total += fs.getContentSummary(status.getPath()).getLength()
    return total


SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024


def size_shuffles(spark: SparkSession, *paths: str, expansion: float = 4.0,
                  partition_bytes: int = SHUFFLE_PARTITION_BYTES) -> int:
    """Start adaptive execution from enough shuffle partitions for the input under ``paths``.

    Adaptive execution merges small shuffle partitions into ``partition_bytes``
    but never splits a large one (skewed joins aside), so the initial number
    must suit the largest shuffle: the input size times ``expansion``
    (decompression and unnesting make rows larger than their Parquet bytes)
    over ``partition_bytes``.  It never goes below ``spark.sql.shuffle.partitions``.
    Returns the number set.
    """
    wanted = math.ceil(input_bytes(spark, *paths) * expansion / partition_bytes)
    partitions = max(wanted, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
    return partitions

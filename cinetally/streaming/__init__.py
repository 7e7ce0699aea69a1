"""Continuously running jobs on Structured Streaming.

Each ``start_*`` function starts one streaming query and returns it.  The
checkpoint folder records which input was processed together with the
operator state, so a stopped query restarts where it left off without losing
or re-applying input.  Keyed results are kept as tables of changes
(:mod:`cinetally.streaming.keyed_table`); append-only results use Spark's
exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Set with the provider, unless the session has a value of its own.
ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already names a state store.

    Spark's default provider holds every key of every stateful operator in
    executor memory.  The state here (event ids seen within the lateness
    bound, the deciding event of every (movie, user), running counts, open
    windows) grows with the stream, so it goes to RocksDB on local disk, and
    changelog checkpointing uploads only each batch's changes.  Its rows are
    not counted, as that looks up every key once more on each write; so a
    query's progress gives 0 as ``numRowsTotal``.  A query keeps the provider
    its checkpoint was started with.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
        for key, value in ROCKSDB_CONF.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)


def start_query(spark: SparkSession, writer: DataStreamWriter, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` from ``checkpoint``; the default trigger processes what is there, then stops."""
    use_disk_state(spark)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()

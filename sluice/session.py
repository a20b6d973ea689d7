"""Spark session settings the jobs rely on, and where durable scratch data lives."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes. Times are compared in UTC, adaptive execution
# re-plans joins and coalesces small shuffle partitions at runtime, and
# streaming state lives in RocksDB so it can exceed executor heap.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch saves what it changed, not a copy of the whole state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "sluice",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, written intermediate tables and key-value store
    files go below it, never to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


# Every state partition is opened and saved in every micro-batch, even if nothing in it
# changed, so a new stream gets this many per core instead of all shuffle partitions.
STATE_PARTITIONS_PER_CORE = 3


@contextmanager
def stream_settings(spark: SparkSession, **more: str) -> Iterator[None]:
    """Settings for the streaming queries that are started inside, on any session.

    A query copies the session's settings when it starts, so they are put back
    afterwards. A stream that goes on from a checkpoint keeps its number of state partitions.
    """
    settings = {key: value for key, value in DEFAULT_CONF.items() if ".stateStore." in key} | more
    shuffles = "spark.sql.shuffle.partitions"
    settings[shuffles] = str(min(int(spark.conf.get(shuffles)),
                                 STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism))
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

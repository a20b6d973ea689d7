"""Key-value sinks: a hash of counters and expiring alert keys.

Writes are absolute values (a count, an alert), never increments, so
replaying a micro-batch leaves the store unchanged. Before writing, each
batch is reduced to one row per key, so the store sees one write per key.

Two stores share that contract:

* :class:`TableKeyValueStore` keeps every batch's writes as a parquet table
  under a shared folder (one folder per checkpoint and batch id, written once)
  and reads the store back as the last write per key. It runs anywhere Spark runs.
* :class:`RedisKeyValueStore` pipelines ``HSET`` / ``SET ... EX`` per
  partition with one client per task. It needs the ``redis`` client package
  on the executors.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.files import write_once


class TableKeyValueStore:
    """A key-value store kept as versioned parquet writes under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, records: DataFrame, batch_id: int, ttl_s: int | None = None,
              checkpoint: str = "") -> None:
        """Write ``records`` (``name``, ``field``, ``value``) as batch ``batch_id``.

        A batch is written once per ``checkpoint``, the folder that its stream
        counts batches in. A stream with a new checkpoint updates the store.
        """
        out = records.select("name", "field", "value").withColumn("written_at", F.current_timestamp())
        expires = (F.current_timestamp() + F.make_interval(secs=F.lit(ttl_s))
                   if ttl_s else F.lit(None).cast("timestamp"))
        out = out.withColumn("expires_at", expires)
        run = hashlib.sha256(checkpoint.encode()).hexdigest()
        write_once(out, f"{self.root}/run={run}/batch_id={batch_id}")

    def read(self, at=None) -> DataFrame:
        """The store's contents: the last write per (name, field), unexpired at ``at``."""
        writes = self.spark.read.parquet(self.root)
        last = writes.groupBy("name", "field").agg(
            F.max_by(F.struct("value", "expires_at"), F.struct("written_at", "batch_id")).alias("w"))
        now = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
        live = F.col("w.expires_at").isNull() | (F.col("w.expires_at") > now)
        return last.where(live).select("name", "field", F.col("w.value").alias("value"),
                                       F.col("w.expires_at").alias("expires_at"))


class RedisKeyValueStore:
    """Writes to Redis, one pipelined client per partition."""

    def __init__(self, host: str, port: int = 6379, password: str | None = None):
        self.host, self.port, self.password = host, port, password

    def write(self, records: DataFrame, batch_id: int, ttl_s: int | None = None,
              checkpoint: str = "") -> None:
        host, port, password = self.host, self.port, self.password

        def send(rows):
            import redis
            client = redis.Redis(host=host, port=port, password=password)
            pipe = client.pipeline(transaction=False)
            for r in rows:
                if r["name"] is None:
                    if ttl_s:
                        pipe.set(r["field"], r["value"], ex=ttl_s)
                    else:
                        pipe.set(r["field"], r["value"])
                else:
                    pipe.hset(r["name"], r["field"], r["value"])
            pipe.execute()
            client.close()

        records.select("name", "field", "value").foreachPartition(send)


def hash_records(df: DataFrame, name: str, field: str, value: str) -> DataFrame:
    """Rows of one hash: ``HSET name field value``, null fields and values skipped."""
    return (df.where(F.col(field).isNotNull() & F.col(value).isNotNull())
            .select(F.lit(name).alias("name"), F.col(field).cast("string").alias("field"),
                    F.col(value).cast("string").alias("value")))


def key_records(df: DataFrame, key: str, value: str) -> DataFrame:
    """Plain keys: ``SET key value`` (``name`` is null), null keys and values skipped."""
    return (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
            .select(F.lit(None).cast("string").alias("name"), F.col(key).alias("field"),
                    F.col(value).alias("value")))

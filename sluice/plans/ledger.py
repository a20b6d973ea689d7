"""Jobs over the change logs of the hot and cold order tables.

Each function takes ``(spark, tables_dir)`` and reads ``hot_order_cdc`` and
``cold_order_cdc``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import expiry as X
from sluice.operators import ledger as L
from sluice.operators.change_topic import decode_changes, first_changes, rejected_messages
from sluice.schemas import CHANGE_LOG_SCHEMA
from sluice.session import checkpoint_root
from sluice.sources.tables import read_cdc, read_topic

HOT, COLD = "hot_order_cdc", "cold_order_cdc"


def _logs(spark: SparkSession, tables_dir: str, with_ts: bool = False) -> DataFrame:
    cols = ["pos", "op", "before", "after"] + (["ts_ms"] if with_ts else [])
    hot = read_cdc(spark, tables_dir, HOT).select(*cols)
    cold = read_cdc(spark, tables_dir, COLD).select(*cols)
    return L.union_sources(hot, cold)


def _filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.drop_hot_deletes(L.change_events(_logs(spark, tables_dir)))


def _with_state_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.per_order(_filtered(spark, tables_dir), L.with_state_time)


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.per_order(_filtered(spark, tables_dir), L.merged_changes)


def _deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.per_order(_filtered(spark, tables_dir),
                       lambda events, bucket: L.deltas(L.merged_changes(events, bucket)))


def cdc_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both logs as one changelog with +I, -U, +U and -D rows."""
    return L.changelog(_logs(spark, tables_dir))


def order_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed INSERT / UPDATE / DELETE events from both logs, before-images dropped."""
    return L.change_events(_logs(spark, tables_dir))


def hot_delete_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events without the hot table's deletes."""
    return _filtered(spark, tables_dir)


def stale_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes skipped because their update time is older than the order's state."""
    return (_with_state_time(spark, tables_dir).where(F.col("stale"))
            .select("pos", "src", "id", "update_time", "state_update_time"))


def fresh_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that pass the staleness check."""
    return (_with_state_time(spark, tables_dir).where(~F.col("stale"))
            .select(*L.EVENT_COLUMNS))


def order_state_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order's merged state after each applied change."""
    return L.state_trace(_merged(spark, tables_dir))


def order_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final merged state per order id."""
    trace = order_state_trace(spark, tables_dir)
    last = trace.groupBy("id").agg(F.max_by(F.struct(*L.STATE_FIELDS), F.col("pos")).alias("s"))
    return last.select("id", *[F.col(f"s.{f}").alias(f) for f in L.STATE_FIELDS])


def channel_ledger_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed per-channel deltas from each order's status changes."""
    return _deltas(spark, tables_dir).drop("transition")


def order_completion_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation-to-finish time of each counted PROCESSING -> SUCCESS completion."""
    return (_deltas(spark, tables_dir).where(F.col("transition") == "completion")
            .select("pos", "id", "channel", "latency_ms"))


def channel_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-channel totals of successful amount, success count and completion latency."""
    return L.channel_totals(_deltas(spark, tables_dir))


def channel_totals_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The channel's running totals after each delta, in log order."""
    return L.channel_running_totals(_deltas(spark, tables_dir))


def channel_ledger_with_expiry(spark: SparkSession, tables_dir: str,
                               ttl_ms: int = X.TTL_MS) -> DataFrame:
    """The channel ledger with order state expiring ``ttl_ms`` after its last write."""
    events = L.drop_hot_deletes(_events_with_ts(spark, tables_dir))
    return L.channel_totals(X.expiring_deltas(events, ttl_ms))


def _events_with_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.change_events(_logs(spark, tables_dir, with_ts=True), extra=("ts_ms",))


def order_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contents of the hot and cold tables after upserting their logs."""
    return L.table_snapshot(order_change_events(spark, tables_dir))


def ledger_labelled_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's event, delta and agg streams as one labelled record stream."""
    events = order_change_events(spark, tables_dir)
    delta_rows = channel_ledger_deltas(spark, tables_dir)
    aggs = channel_totals_trace(spark, tables_dir)
    return (L.labelled_records("event", events)
            .unionByName(L.labelled_records("delta", delta_rows))
            .unionByName(L.labelled_records("agg", aggs)))


def change_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change log held in the topic of JSON change messages.

    Each message is decoded once, into a table below the shared checkpoint folder.
    From there the changes are written as a hot and a cold change log, and the
    messages that fail to decode as a quarantine table. The result reads both logs back.
    """
    run = f"{checkpoint_root(spark)}/change_topic/{uuid.uuid4().hex}"
    topic = read_topic(spark, tables_dir, "order_cdc_messages")
    # Only messages that fail to decode are still needed as they were sent.
    decode_changes(topic).withColumn("value", F.when(~F.col("valid"), F.col("value"))).write.parquet(f"{run}/decoded")
    decoded = spark.read.parquet(f"{run}/decoded")
    first_changes(decoded).write.partitionBy("src").parquet(f"{run}/changes")
    rejected_messages(decoded).select(*topic.columns).write.parquet(f"{run}/quarantine")
    columns = ["pos", "src", "op", "ts_ms", "before", "after"]
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(f"{run}/changes").select(*columns)

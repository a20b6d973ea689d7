"""Ingest audits: what landed from the topics and the change logs.

Both audits are single aggregations per (source, partition or operation),
with exact distinct counts computed by a first aggregation on the message or
log-position key rather than ``countDistinct`` over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import decode as D
from sluice.operators.ledger import KNOWN_STATUSES
from sluice.plans.orders_sql import ORDER_DECODE_SQL
from sluice.plans.risk_sql import PAYMENT_DECODE_SQL
from sluice.sources.tables import read_cdc, read_topic


def _topic_audit(topic: DataFrame, decoded: DataFrame, name: str) -> DataFrame:
    # One row per message with its copy count and validity; copies are identical.
    per_message = decoded.groupBy("kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("kafka_ts").alias("kafka_ts"),
        F.first("valid").alias("valid"))
    return per_message.groupBy("kafka_partition").agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.min("kafka_ts").alias("first_ts"),
        F.max("kafka_ts").alias("last_ts"),
    ).select(F.lit(name).alias("topic"), "kafka_partition", "row_count", "messages",
             (F.col("row_count") - F.col("messages")).alias("redelivered"), "invalid",
             "min_offset", "max_offset", "first_ts", "last_ts")


def topic_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and partition: rows, messages, copies, undecodable messages, ranges."""
    orders = read_topic(spark, tables_dir, "order_messages")
    payments = read_topic(spark, tables_dir, "payment_messages")
    o = _topic_audit(orders, D.decode_orders(orders).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "valid"), "orders")
    p = _topic_audit(payments, D.decode_payments(payments).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "valid"), "payments")
    return o.unionByName(p)


def _cdc_audit(log: DataFrame, src: str) -> DataFrame:
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    status = image.getField("status")
    unknown = ~F.coalesce(status.isin(*KNOWN_STATUSES), F.lit(False))
    per_change = log.groupBy("op", "pos").agg(
        F.count(F.lit(1)).alias("copies"), F.min("ts_ms").alias("ts_min"),
        F.max("ts_ms").alias("ts_max"), F.max(unknown.cast("int")).alias("unknown"))
    return per_change.groupBy("op").agg(
        F.sum("copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("changes"),
        F.min("pos").alias("min_pos"), F.max("pos").alias("max_pos"),
        F.min("ts_min").alias("first_ts"), F.max("ts_max").alias("last_ts"),
        F.sum("unknown").cast("bigint").alias("unknown_status"),
    ).select(F.lit(src).alias("src"), "op", "row_count", "changes",
             (F.col("row_count") - F.col("changes")).alias("repeated"),
             "min_pos", "max_pos", "first_ts", "last_ts", "unknown_status")


def cdc_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and operation: rows, distinct changes, repeats, ranges, unknown statuses."""
    hot = read_cdc(spark, tables_dir, "hot_order_cdc")
    cold = read_cdc(spark, tables_dir, "cold_order_cdc")
    return _cdc_audit(hot, "hot").unionByName(_cdc_audit(cold, "cold"))


TOPIC_INGEST_AUDIT_SQL = f"""
WITH od AS ({ORDER_DECODE_SQL}), pd AS ({PAYMENT_DECODE_SQL}),
bad AS (
  SELECT 'orders' AS topic, kafka_partition, count(*) FILTER (WHERE NOT valid) AS invalid
  FROM od GROUP BY kafka_partition
  UNION ALL
  SELECT 'payments', kafka_partition, count(*) FILTER (WHERE NOT valid) FROM pd
  GROUP BY kafka_partition
),
o AS (
  SELECT 'orders' AS topic, kafka_partition, count(*) AS row_count,
         count(DISTINCT kafka_offset) AS messages, min(kafka_offset) AS min_offset,
         max(kafka_offset) AS max_offset, min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
  FROM order_messages GROUP BY kafka_partition
  UNION ALL
  SELECT 'payments', kafka_partition, count(*), count(DISTINCT kafka_offset), min(kafka_offset),
         max(kafka_offset), min(kafka_ts), max(kafka_ts)
  FROM payment_messages GROUP BY kafka_partition
)
SELECT topic, kafka_partition, row_count, messages, row_count - messages AS redelivered,
       invalid, min_offset, max_offset, first_ts, last_ts FROM o JOIN bad USING (topic, kafka_partition)
"""

CDC_INGEST_AUDIT_SQL = """
WITH l AS (
  SELECT 'hot' AS src, * FROM hot_order_cdc UNION ALL SELECT 'cold', * FROM cold_order_cdc
), d AS (SELECT DISTINCT ON (src, pos) * FROM l)
SELECT a.src, a.op, a.row_count, a.changes, a.row_count - a.changes AS repeated, a.min_pos,
       a.max_pos, a.first_ts, a.last_ts, b.unknown_status
FROM (SELECT src, op, count(*) AS row_count, count(DISTINCT pos) AS changes, min(pos) AS min_pos,
             max(pos) AS max_pos, min(ts_ms) AS first_ts, max(ts_ms) AS last_ts
      FROM l GROUP BY src, op) a
JOIN (SELECT src, op, count(*) FILTER (WHERE NOT coalesce(
          (CASE WHEN op = 'd' THEN "before" ELSE "after" END).status
              IN ('PROCESSING', 'SUCCESS', 'FAILED'), false)) AS unknown_status
      FROM d GROUP BY src, op) b USING (src, op)
"""

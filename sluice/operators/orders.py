"""Order operators: the export lines, the positive filter, fan-out and totals.

Arrival order of order messages is (kafka_ts, kafka_partition, kafka_offset).
Running totals follow it; final totals are plain aggregates with map-side
partial aggregation, which keeps the hot user's share off a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.scan import Scan, running_scan
from sluice.functions.text import java_number_text, join_line

ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]

# Default width of the arrival-time buckets that split hot keys in running scans.
ARRIVAL_BUCKET_MS = 60_000
# A user holding at least this share of all orders is split into arrival-time
# buckets; other users keep the single-shuffle running window.
HOT_SHARE = 0.001


def arrival_bucket(bucket_ms: int = ARRIVAL_BUCKET_MS):
    """Bucket of the arrival time; it never decreases along arrival order."""
    return F.floor(F.unix_millis(F.col("kafka_ts")) / F.lit(bucket_ms)).cast("bigint")


def export_lines(orders: DataFrame) -> DataFrame:
    """``province,amount,ts`` per order, printed as the order export job writes it."""
    line = join_line(F.col("province"), java_number_text(F.col("amount")), F.col("ts"))
    return orders.select("kafka_partition", "kafka_offset", line.alias("line"))


def positive_amount():
    """True when the amount is strictly above zero (NaN is not)."""
    return (F.col("amount") > 0) & ~F.isnan("amount")


def positive(orders: DataFrame) -> DataFrame:
    """Orders whose amount is strictly above zero."""
    return orders.where(positive_amount())


def fan_out(orders: DataFrame) -> DataFrame:
    """Two events per order: a user order and a province sale, tagged by ``kind``.

    One ``inline`` over a two-element array: a single pass, no union.
    """
    null_s = F.lit(None).cast("string")
    user_event = F.struct(F.lit("user_order").alias("kind"), F.col("order_id"), F.col("user_id"),
                          null_s.alias("province"), F.col("amount"), F.col("ts"))
    province_event = F.struct(F.lit("province_gmv").alias("kind"), null_s.alias("order_id"),
                              null_s.alias("user_id"), F.col("province"), F.col("amount"),
                              F.col("ts"))
    return orders.select("kafka_partition", "kafka_offset",
                         F.inline(F.array(user_event, province_event)))


def user_totals(orders: DataFrame) -> DataFrame:
    """Final order count and amount per user (null is its own user)."""
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_num"),
                                         F.sum("amount").alias("amount"))


def province_totals(orders: DataFrame) -> DataFrame:
    """Final GMV per province, provinces compared exactly as text."""
    return orders.groupBy("province").agg(F.sum("amount").alias("gmv"))


def user_running_totals(orders: DataFrame, bucket_ms: int | None = ARRIVAL_BUCKET_MS,
                        hot_share: float | None = HOT_SHARE) -> DataFrame:
    """Per order, the user's running order count and amount in arrival order."""
    scans = [Scan("order_num", "count", F.lit(1)), Scan("running_amount", "sum", F.col("amount"))]
    bucket = arrival_bucket(bucket_ms) if bucket_ms else None
    return running_scan(orders, ["user_id"], ARRIVAL, scans, bucket, hot_share)


def province_running_gmv(orders: DataFrame, bucket_ms: int | None = ARRIVAL_BUCKET_MS
                         ) -> DataFrame:
    """Per order, its province's running GMV in arrival order.

    Provinces are few and each is large, so all take the two-level scan.
    """
    scans = [Scan("gmv", "sum", F.col("amount"))]
    bucket = arrival_bucket(bucket_ms) if bucket_ms else None
    return running_scan(orders, ["province"], ARRIVAL, scans, bucket)


def total_lines(user_trace: DataFrame, province_trace: DataFrame) -> DataFrame:
    """The two text outputs of the totals job as one frame with a ``kind`` column."""
    users = user_trace.select(
        F.lit("user_order").alias("kind"), "kafka_partition", "kafka_offset",
        join_line(F.col("user_id"), F.col("order_num"),
                  java_number_text(F.col("running_amount"))).alias("line"))
    provinces = province_trace.select(
        F.lit("province_gmv").alias("kind"), "kafka_partition", "kafka_offset",
        join_line(F.col("province"), java_number_text(F.col("gmv"))).alias("line"))
    return users.unionByName(provinces)


def keyed_json_records(orders: DataFrame, carried: list[str] = ()) -> DataFrame:
    """Orders as topic records: key is the user id, value the order as JSON.

    Nulls are written as JSON null so every record has all five fields. The
    ``carried`` columns come first.
    """
    value = F.to_json(F.struct(F.col("order_id").alias("orderId"), F.col("user_id").alias("userId"),
                               F.col("province"), F.col("amount"), F.col("ts")),
                      {"ignoreNullFields": "false"})
    return orders.select(*carried, F.col("user_id").alias("msg_key"), value.alias("value"))

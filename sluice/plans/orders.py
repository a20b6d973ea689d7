"""Jobs over the order topic.

Each function takes ``(spark, tables_dir)``, reads ``order_messages`` from the
folder, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import decode as D
from sluice.operators import orders as O
from sluice.operators import skew as S
from sluice.sources.tables import read_topic

ORDER_TOPIC = "order_messages"


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, ORDER_TOPIC)


def _positive(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return D.valid_orders(_topic(spark, tables_dir), columns, where=O.positive_amount())


def order_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order message decoded against the order schema, marked valid or not."""
    return D.order_decode_table(_topic(spark, tables_dir))


def order_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order messages that fail to decode, with their raw key and value."""
    return D.quarantine(D.decode_orders(_topic(spark, tables_dir)))


def order_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``province,amount,ts`` text line per valid order message."""
    cols = ["kafka_partition", "kafka_offset", "province", "amount", "ts"]
    return O.export_lines(D.valid_orders(_topic(spark, tables_dir), cols))


def positive_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders with an amount above zero."""
    cols = ["kafka_partition", "kafka_offset", "order_id", "user_id", "province", "amount", "ts"]
    return _positive(spark, tables_dir, cols)


def order_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-order event and a province-sale event per positive order."""
    return O.fan_out(positive_orders(spark, tables_dir))


def user_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final order count and amount per user over positive orders."""
    return O.user_totals(_positive(spark, tables_dir,
                                   ["kafka_partition", "kafka_offset", "user_id", "amount"]))


def province_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final GMV per province over positive orders."""
    return O.province_totals(_positive(spark, tables_dir,
                                       ["kafka_partition", "kafka_offset", "province", "amount"]))


def user_order_totals_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per positive order, the user's running count and amount in arrival order."""
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "user_id", "amount"]
    trace = O.user_running_totals(_positive(spark, tables_dir, cols))
    return trace.select("kafka_partition", "kafka_offset", "user_id", "order_num",
                        F.col("running_amount").alias("amount"))


def province_gmv_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per positive order, its province's running GMV in arrival order."""
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "province", "amount"]
    trace = O.province_running_gmv(_positive(spark, tables_dir, cols))
    return trace.select("kafka_partition", "kafka_offset", "province", "gmv")


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both text outputs of the running-totals job: user_order and province_gmv lines."""
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "user_id", "province", "amount"]
    orders = _positive(spark, tables_dir, cols)
    return O.total_lines(O.user_running_totals(orders), O.province_running_gmv(orders))


def order_republish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders as keyed JSON topic records."""
    cols = ["kafka_partition", "kafka_offset", *D.ORDER_FIELDS]
    return O.keyed_json_records(D.valid_orders(_topic(spark, tables_dir), cols))


def hot_key_salting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salt bucket per valid order: hashed from the order id for the hot user, else 0."""
    cols = ["kafka_partition", "kafka_offset", "user_id", "order_id"]
    return S.salt_hot_keys(D.valid_orders(_topic(spark, tables_dir), cols))


def salted_partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count per (user, salt bucket)."""
    return S.salted_partial_counts(hot_key_salting(spark, tables_dir))


def skewed_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True order count per user, computed through the salted two-stage count."""
    cols = ["kafka_partition", "kafka_offset", "user_id", "order_id"]
    return S.skew_safe_counts(D.valid_orders(_topic(spark, tables_dir), cols))


def skewed_order_counts_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The over-counted per-user numbers of a running-count-then-sum salted pipeline."""
    cols = ["kafka_partition", "kafka_offset", "user_id", "order_id"]
    return S.counts_as_published(D.valid_orders(_topic(spark, tables_dir), cols))


def hot_key_candidates(spark: SparkSession, tables_dir: str, share_min: float = 0.01
                       ) -> DataFrame:
    """Users sending at least ``share_min`` of all valid order messages."""
    cols = ["kafka_partition", "kafka_offset", "user_id"]
    return S.heavy_users(D.valid_orders(_topic(spark, tables_dir), cols), share_min)


def hot_key_candidates_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy users from one bounded-memory sketch pass over valid order messages."""
    cols = ["kafka_partition", "kafka_offset", "user_id"]
    return S.heavy_users_approx(D.valid_orders(_topic(spark, tables_dir), cols))

"""Jobs over the payment topic: windows, late data, alerts and alert views.

Each function takes ``(spark, tables_dir)`` and reads ``payment_messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import decode as D
from sluice.operators import risk as R
from sluice.sources.tables import read_topic

PAYMENT_TOPIC = "payment_messages"
_PAIR_COLS = ["kafka_partition", "kafka_offset", "user_id", "event_time", "amount",
              "amount", "amount_exact"]


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, PAYMENT_TOPIC)


def _payments(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return D.valid_payments(_topic(spark, tables_dir), columns)


def _on_time_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["kafka_ts", *_PAIR_COLS]
    seen = R.with_max_seen(_payments(spark, tables_dir, cols))
    return R.assign_windows(seen).where(~R.late_flag())


def _complete_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.window_totals(R.assign_windows(_payments(spark, tables_dir, _PAIR_COLS)))


def payment_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment message decoded against the payment schema, marked valid or not."""
    return D.payment_decode_table(_topic(spark, tables_dir))


def payment_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment messages that fail to decode, with their raw key and value."""
    return D.quarantine(D.decode_payments(_topic(spark, tables_dir)))


def payment_window_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid payment in the two 10 s windows, sliding by 5 s, that contain it."""
    pairs = R.assign_windows(_payments(spark, tables_dir, _PAIR_COLS))
    return pairs.select("kafka_partition", "kafka_offset", "user_id", "event_time", "amount",
                        "window_start", "window_end")


def payment_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and sum per user and sliding window over the complete replay."""
    return R.totals_view(_complete_totals(spark, tables_dir))


def payment_tumbling_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and sum per user and 10 s tumbling window."""
    pairs = R.assign_windows(_payments(spark, tables_dir, _PAIR_COLS), R.WINDOW_MS, R.WINDOW_MS)
    return R.totals_view(R.window_totals(pairs))


def late_payment_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(payment, window) pairs the watermark rule drops, with the event time already seen."""
    cols = ["kafka_ts", *_PAIR_COLS]
    seen = R.with_max_seen(_payments(spark, tables_dir, cols))
    return R.assign_windows(seen).where(R.late_flag()).select(
        "kafka_partition", "kafka_offset", "user_id", "event_time", "window_start", "window_end",
        "max_seen")


def payment_window_totals_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window totals over the pairs that survive the late-data rule."""
    return R.totals_view(R.window_totals(_on_time_pairs(spark, tables_dir)))


def frequency_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RULE_1: at least three payments in one window."""
    return R.risk_alerts(_complete_totals(spark, tables_dir), [R.frequency_rule()])


def amount_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RULE_2: window sum strictly above 5000."""
    return R.risk_alerts(_complete_totals(spark, tables_dir), [R.amount_rule()])


def risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both rules over every window of the complete replay."""
    return R.risk_alerts(_complete_totals(spark, tables_dir))


def risk_alerts_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both rules over the windows left after late payments are dropped."""
    return R.risk_alerts(R.window_totals(_on_time_pairs(spark, tables_dir)))


def latest_alert_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert a last-write-wins store ends with per user, over the complete replay."""
    return R.latest_alert_per_user(risk_alerts(spark, tables_dir))


def risk_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: windows raising each rule, first and last flagged times."""
    return R.risk_users(risk_alerts(spark, tables_dir))


def payment_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final contents of the expiring alert store: latest on-time alert per user."""
    return R.alert_records(R.latest_alert_per_user(risk_alerts_on_time(spark, tables_dir)))


def payment_stream_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of event-time health: volume, event-time range, watermark, late data."""
    decoded = D.payment_decode_table(_topic(spark, tables_dir))
    base = decoded.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("valid")).alias("payments"),
        F.min(F.when(F.col("valid"), F.col("event_time"))).alias("min_event_time"),
        F.max(F.when(F.col("valid"), F.col("event_time"))).alias("max_event_time"))
    cols = ["kafka_ts", *_PAIR_COLS]
    seen = R.with_max_seen(_payments(spark, tables_dir, cols))
    dropped = (R.assign_windows(seen).where(R.late_flag())
               .groupBy("kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("n")))
    late = dropped.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("late_pairs"),
                       F.count(F.lit(1)).alias("late_payments"))
    return base.select(
        "messages", "invalid", "payments", "min_event_time", "max_event_time",
        F.try_subtract("max_event_time", F.lit(R.DELAY_MS + 1)).alias("final_watermark"),
        late.select("late_pairs").scalar().alias("late_pairs"),
        late.select("late_payments").scalar().alias("late_payments"))


def orders_under_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders placed while a payment risk alert was live for their user, for review before fulfilment."""
    columns = ["kafka_partition", "kafka_offset", "order_id", "user_id", "province", "amount", "ts"]
    orders = D.valid_orders(read_topic(spark, tables_dir, "order_messages"), columns)
    return R.orders_under_alert(orders, risk_alerts(spark, tables_dir))

"""Landing the order topic: one read and one decode feed everything that other jobs start from.

Below the output folder lie

- ``orders``: the typed orders,
- ``quarantine``: messages that fail to decode, with their raw key and value,
- ``topic``: the orders as JSON records keyed by user, each user's in order,
- ``hours``: what each micro-batch took in, per partition and hour.

Every message reaches exactly one of orders and quarantine, once, however late it
is read and however often it is delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.operators import decode as D
from sluice.operators import orders as O
from sluice.sinks.files import in_key_order, publish_topic, write_once
from sluice.streaming.jobs import replayed_orders, run_folder, start

# Coordinates of messages taken in are kept in one folder per partition and this many
# offsets. A micro-batch reads only the folders of its own offsets, so what it reads
# does not grow with the topic.
OFFSETS_PER_FOLDER = 1_000_000
SEEN = "kafka_partition int, kafka_offset bigint, batch_id bigint"
HOUR_KEY = ["kafka_partition", "hour"]


def _first_deliveries(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """One row per message that no micro-batch before ``batch_id`` took in.

    The batch's own coordinates are written first, so all folders that it reads
    exist. A replayed batch writes them again, which changes nothing.
    """
    folder = F.concat_ws("-", "kafka_partition", F.floor(F.col("kafka_offset") / OFFSETS_PER_FOLDER).cast("bigint"))
    keys = batch.select(*D.MESSAGE_KEY, F.lit(batch_id).cast("bigint").alias("batch_id"), folder.alias("offsets"))
    folders = [row["offsets"] for row in keys.select("offsets").distinct().collect()]
    messages = D.distinct_messages(batch)
    if not folders:
        return messages
    keys.distinct().repartition("offsets").write.mode("append").partitionBy("offsets").parquet(seen_path)
    before = (batch.sparkSession.read.schema(SEEN).parquet(*[f"{seen_path}/offsets={name}" for name in folders])
              .where(F.col("batch_id") < batch_id).select(*D.MESSAGE_KEY))
    return messages.join(before, D.MESSAGE_KEY, "left_anti")


def _hours(rows: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows read, and orders and failures among new messages, per partition and hour of arrival."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("kafka_ts") / 3600) * 3600).alias("hour")
    # A missing ts decodes as 0.
    order_ts = F.when(F.col("valid") & (F.col("ts") != 0), F.col("ts"))
    read = rows.groupBy("kafka_partition", hour).agg(F.count(F.lit(1)).alias("row_count"))
    taken = messages.groupBy("kafka_partition", hour).agg(
        F.count_if("valid").alias("orders"), F.count_if(~F.col("valid")).alias("quarantined"),
        F.min(order_ts).alias("first_ts"), F.max(order_ts).alias("last_ts"))
    return read.join(taken, HOUR_KEY, "left").fillna(0, ["orders", "quarantined"])


def order_intake_stream(spark: SparkSession, source: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = False, servers: str | None = None,
                        topic: str = "orders_by_user") -> StreamingQuery:
    """Stream the order topic into the tables and the keyed topic below ``out_path``.

    A replayed micro-batch finds what it has written and adds the rest. If a job
    ends while Spark commits a write, that write's rows may lie there twice; all
    outputs carry the message's coordinates, and :func:`read_messages` and
    :func:`intake_hours` count such rows once. With ``servers``, each micro-batch's
    records also go to the Kafka ``topic``, again if the batch is replayed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        messages = _first_deliveries(batch, batch_id, f"{checkpoint}/seen").persist()
        orders = messages.where("valid").select(*D.MESSAGE_KEY, "kafka_ts", *D.ORDER_FIELDS)
        records = in_key_order(O.keyed_json_records(orders, D.MESSAGE_KEY), "msg_key", D.MESSAGE_KEY)
        failed = messages.where("not valid").select(*D.MESSAGE_KEY, "kafka_ts", "msg_key", "value", "error")
        for name, rows in (("orders", orders), ("quarantine", failed),
                           ("topic", records), ("hours", _hours(batch, messages))):
            write_once(rows, f"{out_path}/{name}/batch_id={batch_id}")
        if servers:
            publish_topic(records, topic, servers)
        messages.unpersist()
        batch.unpersist()

    decoded = D.decode_orders(source).withColumn("value", F.when(~F.col("valid"), F.col("value")))
    return start(spark, decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def read_messages(spark: SparkSession, out_path: str, name: str) -> DataFrame:
    """The landed ``orders``, ``quarantine`` or ``topic``, one row per message."""
    return D.distinct_messages(spark.read.parquet(f"{out_path}/{name}")).drop("batch_id")


def intake_hours(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows, orders, failures and the orders' time range, per partition and hour of arrival."""
    return (spark.read.parquet(f"{out_path}/hours").dropDuplicates(["batch_id", *HOUR_KEY]).groupBy(*HOUR_KEY)
            .agg(*[F.sum(name).alias(name) for name in ("row_count", "orders", "quarantined")],
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))


def order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the order topic to its end and report each partition's intake per hour."""
    run = run_folder(spark, "order_intake")
    order_intake_stream(spark, replayed_orders(spark, tables_dir, run), f"{run}/out", f"{run}/checkpoint",
                        available_now=True).awaitTermination()
    return intake_hours(spark, f"{run}/out")

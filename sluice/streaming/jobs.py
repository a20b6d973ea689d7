"""Structured Streaming forms of the jobs.

Each job reads a topic (Kafka on a cluster, or landed topic files replayed
from a folder), reuses the batch operators for decoding and shaping, keeps
its offsets and state in a checkpoint under ``spark.checkpoint.dir``, and
writes through an idempotent sink, so a restarted query neither loses nor
repeats output.

``stage_replay`` turns a landed table into a replay folder: one file per
arrival-time slice, written in arrival order, so a file source with
``maxFilesPerTrigger=1`` replays it as successive micro-batches.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.text import java_number_text, join_line
from sluice.operators import decode as D
from sluice.operators import orders as O
from sluice.operators import risk as R
from sluice.session import checkpoint_root, stream_settings
from sluice.sinks.files import hour_of, write_once
from sluice.sinks.kv import TableKeyValueStore, hash_records, key_records
from sluice.sources.streams import read_topic_stream
from sluice.sources.tables import read_topic

# Checkpoint interval of the continuously running jobs.
TRIGGER = "5 seconds"
# How long a message is remembered after it was read, to recognise redelivered
# copies. It runs on arrival here, so a lagging partition loses nothing.
DEDUP_DELAY = "24 hours"
ALERT_TTL_S = 24 * 3600
# Event times beyond this, in milliseconds from 1970, are no timestamps; they have no window.
MAX_MILLIS = 9_000_000_000_000_000


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def stage_replay(df: DataFrame, path: str, slices: int = 8, time_col: str = "kafka_ts",
                 files_per_slice: int = 1) -> str:
    """Write ``df`` under ``path`` as ``slices`` appends in ascending ``time_col``.

    Slices cover equal time ranges; each append lands after the previous one,
    so file modification order is arrival order. Each slice is written by
    ``files_per_slice`` tasks; reading that many files per trigger replays one
    slice per micro-batch.
    """
    millis = F.unix_millis(F.col(time_col))
    bounds = df.agg(F.min(millis).alias("lo"), F.max(millis).alias("hi")).first()
    if bounds["lo"] is None:
        df.limit(0).write.mode("append").parquet(path)
        return path
    lo, hi = bounds["lo"], bounds["hi"]
    width = max(1, (hi - lo) // slices + 1)
    for i in range(slices):
        part = df.where((millis >= lo + i * width) & (millis < lo + (i + 1) * width))
        part.repartition(files_per_slice).write.mode("append").parquet(path)
    return path


def _decoded_payments(stream: DataFrame) -> DataFrame:
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "user_id", "event_time", "amount",
            "amount_exact"]
    # Observing the rows keeps the filter from being pushed into the decoding, which would
    # parse each message again for every field.
    decoded = D.decode_payments(stream).select(*cols, "valid").observe(
        "payments", F.count_if("valid").alias("payments"),
        F.min("event_time").alias("min_event_time"), F.max("event_time").alias("max_event_time"))
    return decoded.where(F.col("valid")).select(*cols)


def windowed_payment_totals(stream: DataFrame, delay: str = "5 seconds",
                            size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Streaming count and exact sum per user and sliding event-time window.

    The watermark trails the largest event time seen by ``delay``; Spark drops
    rows for windows the watermark has closed and evicts their state.
    A late payment still counts in its windows that are open: copies are dropped
    before the watermark applies, by a state that keeps every message's
    coordinates. Each micro-batch's
    volume and event-time range are observed as the ``payments`` metrics.
    """
    timed = (_decoded_payments(stream)
             .withColumn("event_ts", F.when(F.col("event_time").between(-MAX_MILLIS, MAX_MILLIS),
                                            F.timestamp_millis(F.col("event_time"))))
             .dropDuplicates(D.MESSAGE_KEY)
             .withWatermark("event_ts", delay))
    return timed.groupBy("user_id", F.window("event_ts", size, slide).alias("w")).agg(
        *R.total_columns())


def _write_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("batch_id", F.lit(batch_id)), f"{path}/batch_id={batch_id}")
    return write


def latest_versions(path: str, spark: SparkSession, keys: list[str]) -> DataFrame:
    """The last written version of each key across all micro-batch outputs."""
    updates = spark.read.parquet(path)
    cols = [c for c in updates.columns if c != "batch_id"]
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in cols])


def payment_risk_stream(spark: SparkSession, tables_dir: str, slices: int = 4,
                        timeout_s: int = 600) -> DataFrame:
    """Risk alerts as a live stream computes them, with Spark's own watermark.

    The payment topic is replayed in arrival order as ``slices`` micro-batches.
    Window totals are written in update mode (each micro-batch's changed
    windows, written once per batch id, so replays do not duplicate);
    the final totals are the last version of each window.
    """
    run = run_folder(spark, "payment_risk_stream")
    files = spark.sparkContext.defaultParallelism
    source = stage_replay(read_topic(spark, tables_dir, "payment_messages", spread=False),
                          f"{run}/source", slices, files_per_slice=files)
    totals = windowed_payment_totals(read_topic_stream(spark, source,
                                                       max_files_per_trigger=files))
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", f"{run}/checkpoint")
              .foreachBatch(_write_updates(f"{run}/totals")))
    query = start(spark, writer, available_now=True)
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("payment risk replay did not finish in time")
    final = latest_versions(f"{run}/totals", spark, ["user_id", "w"]).select(
        "user_id", F.unix_millis(F.col("w.start")).alias("window_start"),
        F.unix_millis(F.col("w.end")).alias("window_end"), "payment_count", "amount_exact_sum",
        "amount_rest_sum")
    return R.risk_alerts(final)


def stream_metrics(query: StreamingQuery) -> list[dict]:
    """Per micro-batch event-time health of a payment stream.

    Payments and event-time range come from the observed ``payments`` metrics;
    the watermark and the rows dropped as late from the query's progress.
    """
    out = []
    for entry in query.recentProgress:
        progress = json.loads(entry.json) if hasattr(entry, "json") else entry
        observed = (progress.get("observedMetrics") or {}).get("payments") or {}
        dropped = sum(op.get("numRowsDroppedByWatermark", 0)
                      for op in progress.get("stateOperators", []))
        out.append({"batch_id": progress.get("batchId"),
                    "payments": observed.get("payments"),
                    "min_event_time": observed.get("min_event_time"),
                    "max_event_time": observed.get("max_event_time"),
                    "watermark": (progress.get("eventTime") or {}).get("watermark"),
                    "late_rows_dropped": dropped})
    return out


def start(spark: SparkSession, writer, available_now: bool, **settings: str) -> StreamingQuery:
    """Start a job: to the end of what is there now, or for good at the checkpoint interval."""
    trigger = {"availableNow": True} if available_now else {"processingTime": TRIGGER}
    with stream_settings(spark, **settings):
        return writer.trigger(**trigger).start()


# For jobs that write nothing when time passes without messages: a micro-batch without
# input would only go through the whole state again.
ONLY_WITH_INPUT = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def _decoded_orders(stream: DataFrame, fields: list[str]) -> DataFrame:
    """Order rows with the decoded ``fields``; a copy read within the delay after its original is dropped."""
    cols = ["kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value", *fields, "valid", "error"]
    # Only messages that fail to decode are still needed as they were sent.
    return (D.decode_orders(stream).select(*cols)
            .withColumn("value", F.when(~F.col("valid"), F.col("value")))
            .withColumn("read_at", F.current_timestamp()).withWatermark("read_at", DEDUP_DELAY)
            .dropDuplicatesWithinWatermark(D.MESSAGE_KEY).drop("read_at"))


def _quarantine_record():
    """A message that failed to decode, as JSON with its raw key and value."""
    return F.to_json(F.struct("kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "value",
                              "error"), {"ignoreNullFields": "false"})


def order_export_stream(spark: SparkSession, source: DataFrame, out_path: str,
                        checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Stream export lines to ``out_path/kind=gmv/hour=.../*.txt``.

    Messages that fail to decode go to ``kind=quarantine`` as JSON records with
    their raw key and value. The file sink's log makes the output exactly-once
    across restarts from ``checkpoint``.
    """
    decoded = _decoded_orders(source, ["province", "amount", "ts"])
    line = join_line(F.col("province"), java_number_text(F.col("amount")), F.col("ts"))
    raw = _quarantine_record()
    out = decoded.select(
        F.when(F.col("valid"), F.lit("gmv")).otherwise(F.lit("quarantine")).alias("kind"),
        hour_of().alias("hour"),
        F.when(F.col("valid"), line).otherwise(raw).alias("line"))
    writer = (out.writeStream.format("text").partitionBy("kind", "hour")
              .option("checkpointLocation", checkpoint).option("path", out_path)
              .outputMode("append"))
    return start(spark, writer, available_now, **ONLY_WITH_INPUT)


# Totals of all keys are written again every so many micro-batches; the batches between
# add those of changed keys, so opening totals are read from this many batches at most.
FULL_TOTALS_EVERY = 50
TOTALS = "kind string, key string, order_num bigint, amount double, batch_id bigint"
LINE_BREAK = "\n"


def _opening_totals(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Each user's and province's totals after all micro-batches before ``batch_id``."""
    if not batch_id:
        return spark.createDataFrame([], TOTALS).drop("batch_id")
    first = (batch_id - 1) // FULL_TOTALS_EVERY * FULL_TOTALS_EVERY
    written = spark.read.schema(TOTALS).parquet(path).where(F.col("batch_id").between(first, batch_id - 1))
    return (written.groupBy("kind", "key").agg(F.max_by(F.struct("order_num", "amount"), "batch_id").alias("t"))
            .select("kind", "key", "t.*"))


def _from_opening(trace: DataFrame, opening: DataFrame, kind: str, key: str, amount: str) -> DataFrame:
    """Add a key's opening totals to its running totals within the micro-batch."""
    before = opening.where(F.col("kind") == kind).select(
        "key", F.col("order_num").alias("_num"), F.col("amount").alias("_amount"))
    out = trace.join(before, F.col(key).eqNullSafe(F.col("key")), "left").withColumn(
        amount, F.col(amount) + F.coalesce("_amount", F.lit(0.0)))
    if "order_num" in trace.columns:
        out = out.withColumn("order_num", F.col("order_num") + F.coalesce("_num", F.lit(0)))
    return out.select(*trace.columns)


def _closing_totals(orders: DataFrame, opening: DataFrame, every_key: bool) -> DataFrame:
    """The totals after a micro-batch, of its own keys or of ``every_key`` so far."""
    keys = F.inline(F.array(F.struct(F.lit("user_order").alias("kind"), F.col("user_id").alias("key")),
                            F.struct(F.lit("province_gmv").alias("kind"), F.col("province").alias("key"))))
    added = orders.select("amount", keys).groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"))
    o, n = opening.alias("o"), added.alias("n")
    same = (F.col("o.kind") == F.col("n.kind")) & F.col("o.key").eqNullSafe(F.col("n.key"))
    return n.join(o, same, "full" if every_key else "left").select(
        F.coalesce("n.kind", "o.kind").alias("kind"), F.coalesce("n.key", "o.key").alias("key"),
        (F.coalesce("o.order_num", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("order_num"),
        (F.coalesce("o.amount", F.lit(0.0)) + F.coalesce("a", F.lit(0.0))).alias("amount"))


def order_totals_stream(spark: SparkSession, source: DataFrame, out_path: str,
                        checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Stream running user and province totals to two text folders.

    Each micro-batch is read and decoded once. Its lines continue the totals that
    the batches before left in ``checkpoint``, and go to
    ``out_path/kind=user_order`` and ``out_path/kind=province_gmv``; messages that
    fail to decode go to ``kind=quarantine`` with their raw value. Within a batch
    the running totals are windows over the orders, split by arrival time for users
    and provinces with many. A replayed batch leaves written output alone, so a
    restart continues with the same totals.
    """
    totals_path = f"{checkpoint}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        orders = batch.where(F.col("valid") & O.positive_amount()).select(
            "kafka_partition", "kafka_offset", "kafka_ts", "user_id", "province", "amount")
        opening = _opening_totals(batch.sparkSession, totals_path, batch_id).persist()
        users = _from_opening(O.user_running_totals(orders), opening, "user_order", "user_id", "running_amount")
        provinces = _from_opening(O.province_running_gmv(orders), opening, "province_gmv", "province", "gmv")
        lines = O.total_lines(users, provinces)
        for kind in ("user_order", "province_gmv"):
            write_once(lines.where(F.col("kind") == kind).select("line"), f"{out_path}/kind={kind}/batch_id={batch_id}", "text")
        write_once(batch.where(~F.col("valid")).select(_quarantine_record()),
                   f"{out_path}/kind=quarantine/batch_id={batch_id}", "text")
        write_once(_closing_totals(orders, opening, batch_id % FULL_TOTALS_EVERY == 0), f"{totals_path}/batch_id={batch_id}")
        opening.unpersist()
        batch.unpersist()

    writer = (_decoded_orders(source, ["user_id", "province", "amount"]).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return start(spark, writer, available_now, **ONLY_WITH_INPUT)


def written_order_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """The lines of both text folders, taken apart: ``kind, group_key, order_num, amount``."""
    def lines(kind: str, pattern: str, number: int | None, amount: int) -> DataFrame:
        text = spark.read.schema("line string").option("lineSep", LINE_BREAK).text(f"{out_path}/kind={kind}/*")
        part = lambda group: F.regexp_extract("line", pattern, group)
        return text.select(F.lit(kind).alias("kind"), part(1).alias("group_key"),
                           (part(number) if number else F.lit(None)).cast("bigint").alias("order_num"),
                           part(amount).cast("double").alias("amount"))
    return lines("user_order", r"(?s)^(.*),([^,]*),([^,]*)$", 2, 3).unionByName(
        lines("province_gmv", r"(?s)^(.*),([^,]*)$", None, 2))


def skewed_order_counts_stream(spark: SparkSession, source: DataFrame, store: TableKeyValueStore,
                               checkpoint: str, available_now: bool = False,
                               hash_name: str = "order_cnt") -> StreamingQuery:
    """Keep ``HSET order_cnt <user> <count>`` up to date from the order stream.

    The streaming count aggregates partially before its shuffle, so the hot
    user's rows reach its state as one partial count per task. Each batch
    writes the changed users' absolute counts, so a replayed batch rewrites
    the same values.
    """
    valid = _decoded_orders(source, ["user_id"]).where(F.col("valid"))
    # A hash field has a name, so a null user counts as "null".
    counts = valid.groupBy(F.coalesce("user_id", F.lit("null")).alias("user_id")).agg(
        F.count(F.lit(1)).alias("order_count"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.write(hash_records(batch, hash_name, "user_id", "order_count"), batch_id,
                    checkpoint=checkpoint)

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return start(spark, writer, available_now, **ONLY_WITH_INPUT)


def payment_alerts_stream(spark: SparkSession, source: DataFrame, store: TableKeyValueStore,
                          checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Fire risk alerts as windows close and set ``risk::<user>`` with a 24 h expiry.

    Windows are emitted once the watermark (max event time - 5 s) passes their
    end; late payments for closed windows are dropped by Spark. Within a batch
    the latest window per user wins, RULE_2 over RULE_1, as later writes would.
    """
    totals = windowed_payment_totals(source).select(
        "user_id", F.unix_millis(F.col("w.start")).alias("window_start"),
        F.unix_millis(F.col("w.end")).alias("window_end"), "payment_count", "amount_exact_sum",
        "amount_rest_sum")

    def publish(batch: DataFrame, batch_id: int) -> None:
        alerts = R.alert_records(R.latest_alert_per_user(R.risk_alerts(batch)))
        store.write(key_records(alerts, "kv_key", "value"), batch_id, ttl_s=ALERT_TTL_S,
                    checkpoint=checkpoint)

    writer = (totals.writeStream.outputMode("append").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return start(spark, writer, available_now)


def replayed_orders(spark: SparkSession, tables_dir: str, run: str, slices: int = 4) -> DataFrame:
    """The order topic as a stream of ``slices`` micro-batches, in arrival order."""
    files = spark.sparkContext.defaultParallelism
    source = stage_replay(read_topic(spark, tables_dir, "order_messages", spread=False), f"{run}/source",
                          slices, files_per_slice=files)
    return read_topic_stream(spark, source, max_files_per_trigger=files)


def exported_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the order export over the landed topic to its end and read its lines back."""
    run = run_folder(spark, "order_export")
    order_export_stream(spark, replayed_orders(spark, tables_dir, run), f"{run}/out", f"{run}/checkpoint",
                        available_now=True).awaitTermination()
    return spark.read.schema("value string").text(f"{run}/out/kind=gmv").select(F.col("value").alias("line"))


def streamed_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the running totals over the landed topic to its end and read both text folders back."""
    run = run_folder(spark, "order_totals")
    order_totals_stream(spark, replayed_orders(spark, tables_dir, run), f"{run}/out", f"{run}/checkpoint",
                        available_now=True).awaitTermination()
    return written_order_totals(spark, f"{run}/out")

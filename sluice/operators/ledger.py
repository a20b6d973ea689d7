"""Channel ledger: change logs of the hot and cold order tables -> per-channel totals.

Both tables share one log server, so ``pos`` orders the changes of both. An
order keeps its id when it moves from hot to cold, and the ledger keeps one
state per id across both tables.

The per-order replay is expressed with running scans by ``id`` in ``pos``
order (one shuffle by ``id`` for ordinary orders; orders holding a large
share of the log take the two-level scan in position ranges):

* staleness: a change is stale when its ``update_time`` is strictly before the
  state's. A merged non-null ``update_time`` is never below the state's, so
  the state's value is the running maximum over earlier changes (stale ones
  never raise it) - an exclusive running ``max``;
* merge: each field keeps its latest non-null value over merged changes -
  ``last(ignorenulls)`` over a running frame; the state before the change is
  the same frame ending one row earlier;
* deltas: a ``when`` chain over (old status, new status).

Channels are few and skewed, so channel totals use partial aggregation and
the running channel totals use the two-level scan for large channels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.scan import Scan, running_scan, split_hot_keys
from sluice.schemas import ORDER_ROW_FIELDS

PROCESSING, SUCCESS, FAILED = "PROCESSING", "SUCCESS", "FAILED"
KNOWN_STATUSES = (PROCESSING, SUCCESS, FAILED)
STATE_FIELDS = ["channel", "amount", "status", "create_time", "finish_time", "update_time"]
EVENT_COLUMNS = ["pos", "src", "op_type", *ORDER_ROW_FIELDS]

# Width of the log-position ranges that split a hot key's running scans.
POS_BUCKET = 1 << 24
# An order or channel holding at least this share of all rows is split into
# log-position ranges; below it, a key fits the single-shuffle window.
HOT_SHARE = 0.001


def tag_and_dedupe(changes: DataFrame, src: str) -> DataFrame:
    """Tag one table's log with ``src``; repeated log rows (same pos) count once.

    Rows with the same ``pos`` are identical repeats, so ``distinct`` (a hash
    aggregate on the row) keeps one of each.
    """
    return changes.distinct().withColumn("src", F.lit(src))


def union_sources(hot: DataFrame, cold: DataFrame) -> DataFrame:
    """Both logs as one, each row tagged with the table it came from."""
    return tag_and_dedupe(hot, "hot").unionByName(tag_and_dedupe(cold, "cold"))


def _image(kind: str, image: str, cond: Column) -> Column:
    fields = [F.col(f"{image}.{f}").alias(f) for f in ORDER_ROW_FIELDS]
    return F.when(cond & F.col(image).isNotNull(), F.struct(F.lit(kind).alias("k"), *fields))


def changelog(logs: DataFrame) -> DataFrame:
    """Row kinds ``+I``, ``-U``, ``+U``, ``-D``: snapshot reads and inserts give +I,
    updates give a before and an after row, deletes give -D. Null images give no row."""
    op = F.col("op")
    images = F.array_compact(F.array(
        _image("+I", "after", op.isin("r", "c")),
        _image("-U", "before", op == "u"),
        _image("+U", "after", op == "u"),
        _image("-D", "before", op == "d")))
    out = logs.select(F.col("pos").alias("seq"), "src", F.inline(images))
    return out.select("seq", "src", F.col("k").alias("row_kind"), *ORDER_ROW_FIELDS)


def change_events(logs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed order changes, before-images dropped: INSERT, UPDATE or DELETE with its image.

    ``extra`` log columns (such as the capture time) are carried along.
    """
    op = F.col("op")
    op_type = (F.when(op.isin("r", "c"), F.lit("INSERT")).when(op == "u", F.lit("UPDATE"))
               .when(op == "d", F.lit("DELETE")))
    image = F.when(op == "d", F.col("before")).otherwise(F.col("after"))
    events = logs.select("pos", "src", op_type.alias("op_type"), image.alias("img"), *extra)
    events = events.where(F.col("op_type").isNotNull() & F.col("img").isNotNull())
    return events.select("pos", "src", "op_type", *[F.col(f"img.{f}").alias(f)
                                                    for f in ORDER_ROW_FIELDS], *extra)


def drop_hot_deletes(events: DataFrame) -> DataFrame:
    """Ignore deletes from the hot table: moving an order to cold retracts nothing."""
    hot_delete = (F.lower(F.col("src")) == F.lit("hot")) & (F.col("op_type") == F.lit("DELETE"))
    return events.where(~F.coalesce(hot_delete, F.lit(False)))


def _pos_bucket(pos_bucket: int | None):
    return F.floor(F.col("pos") / F.lit(pos_bucket)).cast("bigint") if pos_bucket else None


def per_order(events: DataFrame, step, pos_bucket: int | None = POS_BUCKET,
              hot_share: float | None = HOT_SHARE) -> DataFrame:
    """Run a per-order pipeline ``step(df, bucket)``, splitting hot orders once.

    Orders holding at least ``hot_share`` of all changes (at most
    ``1 / hot_share`` of them) run the pipeline with scans in log-position
    ranges; all other orders run it with single windows over one shuffle by
    ``id``. The split happens once, at the top, so the pipeline is not
    re-evaluated per scan.
    """
    if not hot_share:
        return step(events, None)
    hot, cold = split_hot_keys(events, ["id"], hot_share)
    return step(cold, None).unionByName(step(hot, _pos_bucket(pos_bucket)))


def with_state_time(events: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Add ``state_update_time`` (the state's time on arrival) and ``stale``.

    An exclusive running maximum of ``update_time`` per order, in log order;
    with ``bucket`` it is scanned in log-position ranges.
    """
    scans = [Scan("state_update_time", "max", F.col("update_time"), inclusive=False)]
    out = running_scan(events, ["id"], ["pos"], scans, bucket)
    stale = F.coalesce(F.col("update_time") < F.col("state_update_time"), F.lit(False))
    return out.withColumn("stale", stale)


def merge_state(fresh: DataFrame, bucket: Column | None = None) -> DataFrame:
    """The merged state after each fresh change, and the old status and amount.

    Each field keeps its latest non-null value (an inclusive running ``last``);
    the old status and amount are the same scan ending one change earlier.
    """
    scans = [Scan(f"new_{f}", "last", F.col(f)) for f in STATE_FIELDS]
    scans += [Scan("old_status", "last", F.col("status"), inclusive=False),
              Scan("old_amount_raw", "last", F.col("amount"), inclusive=False)]
    base = fresh.select("pos", "src", "op_type", "id", *STATE_FIELDS)
    out = running_scan(base, ["id"], ["pos"], scans, bucket)
    out = out.select("pos", "src", "op_type", "id", *[f"new_{f}" for f in STATE_FIELDS],
                     "old_status", "old_amount_raw")
    zero = F.lit(0).cast("decimal(18,2)")
    return (out.withColumn("new_amount", F.coalesce(F.col("new_amount"), zero))
            .withColumn("old_amount", F.coalesce(F.col("old_amount_raw"), zero))
            .drop("old_amount_raw"))


def merged_changes(events: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Staleness check, then state merge: the merged state of each applied change."""
    fresh = with_state_time(events, bucket).where(~F.col("stale"))
    return merge_state(fresh, bucket)


def state_trace(merged: DataFrame) -> DataFrame:
    """The state columns of each merged change."""
    return merged.select("pos", "id", *[F.col(f"new_{f}").alias(f) for f in STATE_FIELDS])


def deltas(merged: DataFrame) -> DataFrame:
    """At most one signed per-channel delta per merged change.

    old null or FAILED -> SUCCESS: +amount, +1; PROCESSING -> SUCCESS: the same
    plus completion latency; SUCCESS -> FAILED: -old amount, -1; SUCCESS ->
    SUCCESS: the amount change alone, if not zero. Other pairs give no row.
    """
    old, new = F.col("old_status"), F.col("new_status")
    amt, old_amt = F.col("new_amount"), F.col("old_amount")
    first_success = (old.isNull() | (old == F.lit(FAILED))) & (new == F.lit(SUCCESS))
    completion = (old == F.lit(PROCESSING)) & (new == F.lit(SUCCESS))
    failure = (old == F.lit(SUCCESS)) & (new == F.lit(FAILED))
    correction = (old == F.lit(SUCCESS)) & (new == F.lit(SUCCESS)) & (amt != old_amt)
    latency = F.expr("timestampdiff(MILLISECOND, new_create_time, new_finish_time)")
    kind = (F.when(first_success, F.lit("first_success")).when(completion, F.lit("completion"))
            .when(failure, F.lit("failure")).when(correction, F.lit("correction")))
    d = merged.withColumn("transition", kind).where(F.col("transition").isNotNull())
    t = F.col("transition")
    amount_delta = (F.when(t.isin("first_success", "completion"), amt)
                    .when(t == "failure", -old_amt).otherwise(amt - old_amt))
    success_delta = (F.when(t.isin("first_success", "completion"), F.lit(1))
                     .when(t == "failure", F.lit(-1)))
    latency_ms = F.when(t == "completion", latency)
    return d.select(
        "pos", "id", F.col("new_channel").alias("channel"),
        amount_delta.cast("decimal(18,2)").alias("amount_delta"),
        success_delta.cast("bigint").alias("success_delta"),
        latency_ms.cast("bigint").alias("latency_ms"),
        F.when(latency_ms.isNotNull(), F.lit(1)).cast("bigint").alias("latency_count"),
        "transition")


def avg_latency(total: str, count: str) -> Column:
    """``total / count`` rounded half away from zero to 2 decimals; 0 when count <= 0.

    Computed exactly with integer division: hundredths = (|t| * 200 + n) div (2n).
    """
    t, n = f"CAST({total} AS DECIMAL(38,0))", f"CAST({count} AS DECIMAL(38,0))"
    return F.expr(
        f"CASE WHEN {count} > 0 THEN CAST("
        f"(CASE WHEN {total} < 0 THEN -1 ELSE 1 END)"
        f" * CAST(((abs({t}) * 200 + {n}) div (2 * {n})) AS DECIMAL(22,0)) * 0.01"
        f" AS DECIMAL(22,2)) ELSE CAST(0 AS DECIMAL(22,2)) END")


def channel_totals(delta_rows: DataFrame) -> DataFrame:
    """Per channel: sums of the four measures from 0, skipping nulls, and the average."""
    agg = delta_rows.groupBy("channel").agg(
        F.coalesce(F.sum("amount_delta"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.coalesce(F.sum("success_delta"), F.lit(0)).cast("bigint").alias("success_count"),
        F.coalesce(F.sum("latency_ms"), F.lit(0)).cast("bigint").alias("total_latency_ms"),
        F.coalesce(F.sum("latency_count"), F.lit(0)).cast("bigint").alias("latency_count"))
    return agg.withColumn("avg_latency_ms",
                          avg_latency("total_latency_ms", "latency_count"))


def channel_running_totals(delta_rows: DataFrame, pos_bucket: int | None = POS_BUCKET
                           ) -> DataFrame:
    """The channel's totals after each delta, in log order."""
    scans = [Scan("total_amount", "sum", F.col("amount_delta"), cast="decimal(28,2)"),
             Scan("success_count", "sum", F.col("success_delta"), cast="bigint"),
             Scan("total_latency_ms", "sum", F.col("latency_ms"), cast="bigint"),
             Scan("latency_count", "sum", F.col("latency_count"), cast="bigint")]
    bucket = F.floor(F.col("pos") / F.lit(pos_bucket)).cast("bigint") if pos_bucket else None
    trace = running_scan(delta_rows.select("pos", "channel", "amount_delta", "success_delta",
                                           "latency_ms", "latency_count"),
                         ["channel"], ["pos"], scans, bucket)
    zero = {"total_amount": F.lit(0).cast("decimal(28,2)")}
    out = trace.select(
        "pos", "channel",
        F.coalesce(F.col("total_amount"), zero["total_amount"]).alias("total_amount"),
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("success_count", "total_latency_ms", "latency_count")])
    return out.withColumn("avg_latency_ms",
                          avg_latency("total_latency_ms", "latency_count"))


def table_snapshot(events: DataFrame) -> DataFrame:
    """Current rows of each table: the last change per (src, id), unless it is a delete."""
    last = events.groupBy("src", "id").agg(
        F.max_by(F.struct("op_type", *ORDER_ROW_FIELDS), F.col("pos")).alias("r"))
    return (last.where(F.col("r.op_type") != F.lit("DELETE"))
            .select("src", *[F.col(f"r.{f}").alias(f) for f in ORDER_ROW_FIELDS]))


def labelled_records(stream: str, df: DataFrame) -> DataFrame:
    """One monitoring record per row: the label, its pos and the other columns as JSON."""
    fields = [c for c in df.columns if c != "pos"]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false",
                                           "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
                                           "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"})
    return df.select(F.lit(stream).alias("stream"), "pos", record.alias("record"))

"""Small hand-checked cases for each job, derived from the jobs' stated rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import collect, topic
from sluice.operators import decode as D
from sluice.operators import ledger as L
from sluice.operators import orders as O
from sluice.operators import skew as S


def _orders(spark, rows):
    values = [{"orderId": o, "userId": u, "province": p, "amount": a, "ts": t}
              for o, u, p, a, t in rows]
    return D.valid_orders(topic(spark, values))


def test_export_lines(spark):
    orders = _orders(spark, [("77", "ann", "yn", 0.25, 1741000000123), ("78", None, "", -3.0, 0),
                             ("79", "bo", None, 1e7, 5)])
    lines = [r["line"] for r in collect(O.export_lines(orders), "kafka_offset")]
    assert lines == ["yn,0.25,1741000000123", ",-3.0,0", "null,1.0E7,5"]


def test_running_totals(spark):
    data = [("ann", "yn", 8.0), ("bo", "hl", 0.0), ("ann", "hl", 0.5), ("cy", "yn", -4.0),
            ("bo", "yn", 16.0), ("ann", "yn", 32.0), ("cy", "hl", 1.25)]
    rows = [(str(i), u, p, a, 1741000000000 + i * 1000) for i, (u, p, a) in enumerate(data)]
    orders = O.positive(_orders(spark, rows))
    expected_users = ["ann,1,8.0", "ann,2,8.5", "bo,1,16.0", "ann,3,40.5", "cy,1,1.25"]
    expected_prov = ["yn,8.0", "hl,0.5", "yn,24.0", "yn,56.0", "hl,1.75"]
    for bucket_ms in (None, 2000):
        lines = O.total_lines(O.user_running_totals(orders, bucket_ms),
                              O.province_running_gmv(orders, bucket_ms))
        got = collect(lines, "kafka_offset")
        assert [r["line"] for r in got if r["kind"] == "user_order"] == expected_users
        assert [r["line"] for r in got if r["kind"] == "province_gmv"] == expected_prov


def test_skewed_counts_true_and_as_written(spark):
    rows = [("100001", "1"), ("100002", "1"), ("100003", "1"), ("100003", "1"),
            ("200001", "2"), ("200002", "2"), ("200003", "2"), ("300001", "3")]
    orders = _orders(spark, [(o, u, "gd", 100.0, 1) for o, u in rows])
    true = {r["user_id"]: r["order_count"] for r in collect(S.skew_safe_counts(orders))}
    assert true == {"1": 4, "2": 3, "3": 1}
    written = {r["user_id"]: r["order_count"] for r in collect(S.counts_as_published(orders))}
    assert written == {"1": 5, "2": 6, "3": 1}


def _payments(spark, rows):
    base = 1710000000000
    values = [{"userId": u, "amount": a, "ip": "10.0.0.1", "country": "CN", "eventTime": base + t}
              for u, t, a in rows]
    return D.valid_payments(topic(spark, values))


def _event(pos, src, op, id_, channel, amount, status, create, finish, update):
    t = lambda s: None if s is None else dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    amt = None if amount is None else Decimal(amount).quantize(Decimal("0.01"))
    return (pos, src, op, id_, channel, amt, status, t(create), t(finish), t(update))


LEDGER_CASE = [
    _event(1, "hot", "INSERT", 1, "A", 100, "PROCESSING", 0, None, 0),
    _event(3, "hot", "UPDATE", 1, "A", 100, "SUCCESS", 0, 3, 3),
    _event(4, "hot", "UPDATE", 1, None, 120, None, None, None, 5),
    _event(5, "hot", "UPDATE", 1, "A", 100, "PROCESSING", 0, None, 1),
    _event(6, "cold", "INSERT", 1, "A", 120, "SUCCESS", 0, 3, 5),
    _event(7, "hot", "DELETE", 1, "A", 120, "SUCCESS", 0, 3, 5),
    _event(8, "cold", "UPDATE", 1, "A", 999, "FAILED", 0, 3, 8),
    _event(9, "cold", "UPDATE", 1, "A", 130, "SUCCESS", 0, 3, 9),
    _event(10, "cold", "DELETE", 1, "A", 130, "SUCCESS", 0, 3, 9),
    _event(11, "cold", "INSERT", 2, "B", 50, "SUCCESS", 0, 2, 2),
    _event(12, "cold", "UPDATE", 2, "B", 50, "PROCESSING", 0, 2, 3),
    _event(13, "cold", "UPDATE", 2, "B", 50, "SUCCESS", 0, 4, 4),
    _event(14, "hot", "INSERT", 3, "C", 70, "CREATED", 0, None, 0),
    _event(15, "hot", "UPDATE", 3, "C", 70, "SUCCESS", 0, 1, 1),
    _event(16, "hot", "UPDATE", 3, "C", 70, "FAILED", 0, 1, 2),
    _event(17, "hot", "UPDATE", 1, "B", 140, "SUCCESS", 0, 3, None),
]

EVENT_DDL = ("pos bigint, src string, op_type string, id bigint, channel string, "
             "amount decimal(18,2), status string, create_time timestamp_ntz, "
             "finish_time timestamp_ntz, update_time timestamp_ntz")


def _ledger_deltas(spark):
    events = spark.createDataFrame(LEDGER_CASE, EVENT_DDL)
    timed = L.with_state_time(L.drop_hot_deletes(events))
    return L.deltas(L.merge_state(timed.where(~F.col("stale"))))


def test_ledger_deltas_and_totals(spark):
    deltas = _ledger_deltas(spark)
    got = [(r["pos"], r["channel"], float(r["amount_delta"]), r["success_delta"], r["latency_ms"])
           for r in collect(deltas, "pos")]
    assert got == [(3, "A", 100.0, 1, 3000), (4, "A", 20.0, None, None),
                   (8, "A", -120.0, -1, None), (9, "A", 130.0, 1, None),
                   (11, "B", 50.0, 1, None), (13, "B", 50.0, 1, 4000),
                   (16, "C", -70.0, -1, None), (17, "B", 10.0, None, None)]
    totals = {r["channel"]: (str(r["total_amount"]), r["success_count"], r["total_latency_ms"],
                             r["latency_count"], str(r["avg_latency_ms"]))
              for r in collect(L.channel_totals(deltas))}
    assert totals == {"A": ("130.00", 1, 3000, 1, "3000.00"),
                      "B": ("110.00", 2, 4000, 1, "4000.00"),
                      "C": ("-70.00", -1, 0, 0, "0.00")}


def test_scan_forms_agree(spark):
    """Single window, two-level scan and the hot-key split give the same running values."""
    from sluice.functions.scan import Scan, running_scan
    # Made-up rows: key "h" holds most of them, plus a null key and a rare key.
    rows = [("h", i, float(i % 7)) for i in range(60)] + [(None, 100 + i, 1.5) for i in range(5)]
    rows += [("r", 200, None), ("r", 201, 2.0)]
    df = spark.createDataFrame(rows, "k string, seq bigint, v double")
    scans = [Scan("n", "count", F.lit(1)), Scan("s", "sum", F.col("v")),
             Scan("m", "max", F.col("v"), inclusive=False), Scan("l", "last", F.col("v"))]
    bucket = F.floor(F.col("seq") / 8).cast("bigint")
    forms = [running_scan(df, ["k"], ["seq"], scans),
             running_scan(df, ["k"], ["seq"], scans, bucket),
             running_scan(df, ["k"], ["seq"], scans, bucket, hot_share=0.5)]
    results = [collect(f, "seq") for f in forms]
    assert results[0] == results[1] == results[2]


def test_ledger_two_level_scan_matches(spark):
    events = L.drop_hot_deletes(spark.createDataFrame(LEDGER_CASE, EVENT_DDL))
    split = L.per_order(events, lambda df, b: L.deltas(L.merged_changes(df, b)),
                        pos_bucket=4, hot_share=0.3)
    plain = _ledger_deltas(spark)
    assert collect(split, "pos") == collect(plain, "pos")

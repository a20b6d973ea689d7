"""Queries without expected-result SQL, checked by their laws, a brute-force model or a round trip."""

from __future__ import annotations

import collections
import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle_compare import duck
from helpers import tables_dir
from sluice.operators import ledger as L
from sluice.plans import ledger, orders, orders_sql, risk
from sluice.plans.ledger_sql import HOT_DELETE_FILTER_SQL
from sluice.streaming import jobs


def java_double(x: float) -> str:
    """Java's Double.toString, built from Python's shortest round-trip digits."""
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)
    sign, digits, exp = Decimal(repr(abs(x))).normalize().as_tuple()
    text = "".join(map(str, digits))
    exp10 = len(text) + exp - 1
    return f"{'-' if x < 0 else ''}{text[0]}.{text[1:] or '0'}E{exp10}"


def test_java_double_known_cases():
    assert [java_double(v) for v in (100.5, 200.0, -3.0, 0.0, 1e7, 12345678.9, 0.001)] == [
        "100.5", "200.0", "-3.0", "0.0", "1.0E7", "1.23456789E7", "0.001"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_export_lines_match_decoded_orders(spark, sf):
    d = tables_dir(sf)
    decoded = duck(d).execute(orders_sql.POSITIVE_ORDERS_SQL.replace(
        "WHERE valid AND amount > 0", "WHERE valid")).fetchall()
    want = collections.Counter(
        f"{'null' if p is None else p},{java_double(a)},{t}" for _, _, _, _, p, a, t in decoded)
    got = collections.Counter(r["line"] for r in orders.order_export(spark, d).collect())
    assert got == want


def test_order_totals_lines_match_traces(spark, medium_dir):
    lines = orders.order_totals(spark, medium_dir)
    users = {(r["kafka_partition"], r["kafka_offset"]): r
             for r in orders.user_order_totals_trace(spark, medium_dir).collect()}
    provinces = {(r["kafka_partition"], r["kafka_offset"]): r
                 for r in orders.province_gmv_trace(spark, medium_dir).collect()}
    for r in lines.collect():
        key = (r["kafka_partition"], r["kafka_offset"])
        if r["kind"] == "user_order":
            u = users[key]
            assert r["line"] == (f"{'null' if u['user_id'] is None else u['user_id']},"
                                 f"{u['order_num']},{java_double(u['amount'])}")
        else:
            p = provinces[key]
            assert r["line"] == (f"{'null' if p['province'] is None else p['province']},"
                                 f"{java_double(p['gmv'])}")


def test_salting_laws(spark, medium_dir):
    salted = orders.hot_key_salting(spark, medium_dir).collect()
    hot = [r for r in salted if r["user_id"] == "1"]
    assert all(r["salt"] == 0 for r in salted if r["user_id"] != "1")
    assert all(0 <= r["salt"] < 16 for r in hot)
    by_order = collections.defaultdict(set)
    for r in hot:
        by_order[r["order_id"]].add(r["salt"])
    assert all(len(s) == 1 for s in by_order.values())
    ids = {o: next(iter(s)) for o, s in by_order.items()}
    if len(ids) >= 1000:
        share = collections.Counter(ids.values())
        even = len(ids) / 16
        assert all(even / 2 <= share.get(b, 0) <= 2 * even for b in range(16))


def test_partial_counts_add_up(spark, medium_dir):
    partial = orders.salted_partial_counts(spark, medium_dir).collect()
    totals = {r["user_id"]: r["order_count"]
              for r in orders.skewed_order_counts(spark, medium_dir).collect()}
    sums = collections.Counter()
    rows_per_user = collections.Counter()
    for r in partial:
        sums["null" if r["user_id"] is None else r["user_id"]] += r["partial_count"]
        rows_per_user[r["user_id"]] += 1
        if r["user_id"] != "1":
            assert r["salt"] == 0
    assert dict(sums) == totals
    assert all(n == 1 for u, n in rows_per_user.items() if u != "1")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_heavy_users_within_bounds(spark, sf):
    d = tables_dir(sf)
    exact = {r["user_id"]: r["order_count"]
             for r in orders.skewed_order_counts(spark, d).collect()}
    n = sum(exact.values())
    got = {r["user_id"]: r for r in orders.hot_key_candidates_approx(spark, d).collect()}
    for user, c in exact.items():
        if c >= 0.02 * n:
            assert user in got
        if c < 0.005 * n:
            assert user not in got
    for user, r in got.items():
        assert abs(r["order_count"] - exact[user]) <= 0.005 * n
        assert r["share"] == pytest.approx(r["order_count"] / n)


def test_republished_records_decode_back(spark, medium_dir):
    records = orders.order_republish(spark, medium_dir).collect()
    decoded = orders.order_decode(spark, medium_dir).where(F.col("valid")).collect()
    want = collections.Counter((r["user_id"], r["order_id"], r["user_id"], r["province"],
                                r["amount"], r["ts"]) for r in decoded)
    got = collections.Counter()
    for r in records:
        v = json.loads(r["value"])
        assert set(v) == {"orderId", "userId", "province", "amount", "ts"}
        assert isinstance(v["ts"], int)
        got[(r["msg_key"], v["orderId"], v["userId"], v["province"], float(v["amount"]),
             v["ts"])] += 1
    assert got == want


def test_labelled_streams_carry_their_rows(spark, small_dir):
    labelled = ledger.ledger_labelled_streams(spark, small_dir)
    counts = {r["stream"]: r["count"] for r in labelled.groupBy("stream").count().collect()}
    assert counts == {"event": ledger.order_change_events(spark, small_dir).count(),
                      "delta": ledger.channel_ledger_deltas(spark, small_dir).count(),
                      "agg": ledger.channel_totals_trace(spark, small_dir).count()}
    deltas = {r["pos"]: r for r in ledger.channel_ledger_deltas(spark, small_dir).collect()}
    for r in labelled.where(F.col("stream") == "delta").collect():
        rec = json.loads(r["record"])
        d = deltas[r["pos"]]
        assert set(rec) == {"id", "channel", "amount_delta", "success_delta", "latency_ms",
                            "latency_count"}
        assert Decimal(str(rec["amount_delta"])) == d["amount_delta"]
        assert rec["latency_ms"] == d["latency_ms"]


def _sequential_ledger(rows, ttl_ms):
    """A plain sequential model of the expiring ledger over the filtered changes."""
    state, last_write = {}, {}
    totals = collections.defaultdict(lambda: [Decimal(0), 0, 0, 0])
    initial = {"channel": None, "amount": Decimal(0), "status": None, "create_time": None,
               "finish_time": None, "update_time": None}
    for r in sorted(rows, key=lambda r: r["pos"]):
        key, ts = r["id"], r["ts_ms"]
        if key in last_write and ts - last_write[key] >= ttl_ms:
            del state[key], last_write[key]
        st = state.get(key, initial)
        if r["update_time"] is not None and st["update_time"] is not None \
                and r["update_time"] < st["update_time"]:
            continue
        old_status, old_amount = st["status"], st["amount"]
        st = {f: (r[f] if r[f] is not None else st[f]) for f in st}
        state[key], last_write[key] = st, ts
        new, amt = st["status"], st["amount"]
        delta = None
        if new == "SUCCESS" and old_status in (None, "FAILED"):
            delta = (amt, 1, 0, 0)
        elif new == "SUCCESS" and old_status == "PROCESSING":
            delta = (amt, 1, 0, 0)
            if st["create_time"] is not None and st["finish_time"] is not None:
                ms = (st["finish_time"] - st["create_time"]) // dt.timedelta(milliseconds=1)
                delta = (amt, 1, ms, 1)
        elif old_status == "SUCCESS" and new == "FAILED":
            delta = (-old_amount, -1, 0, 0)
        elif old_status == "SUCCESS" and new == "SUCCESS" and amt != old_amount:
            delta = (amt - old_amount, 0, 0, 0)
        if delta is not None:
            t = totals[st["channel"]]
            for i, v in enumerate(delta):
                t[i] += v
    return {c: tuple(v) for c, v in totals.items()}


@pytest.mark.parametrize("ttl_days", [7, 1])
def test_expiring_ledger_matches_sequential_model(spark, small_dir, ttl_days):
    ttl_ms = ttl_days * 86_400_000
    sql = HOT_DELETE_FILTER_SQL.replace(
        "SELECT pos, src, op_type, id, channel, amount, status, create_time, finish_time, "
        "update_time FROM filtered",
        "SELECT *, epoch_ms(ts_ms) AS ts_ms FROM filtered")
    cur = duck(small_dir).execute(sql)
    names = [c[0] for c in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    want = _sequential_ledger(rows, ttl_ms)
    got = {r["channel"]: (r["total_amount"], r["success_count"], r["total_latency_ms"],
                          r["latency_count"])
           for r in ledger.channel_ledger_with_expiry(spark, small_dir, ttl_ms).collect()}
    assert got == want


def test_payment_risk_stream_runs(spark, small_dir):
    alerts = jobs.payment_risk_stream(spark, small_dir, slices=3)
    rows = alerts.collect()
    assert set(alerts.columns) == {"user_id", "rule_code", "rule_name", "window_start",
                                   "window_end", "detail"}
    assert all(r["window_end"] - r["window_start"] == 10_000 for r in rows)
    complete = {(r["user_id"], r["window_start"], r["rule_code"])
                for r in risk.risk_alerts(spark, small_dir).collect()}
    # A live stream can only drop late payments, so its RULE_1 alerts are a subset.
    assert {(r["user_id"], r["window_start"], r["rule_code"]) for r in rows
            if r["rule_code"] == "RULE_1"} <= complete


def test_stale_changes_never_change_state(spark, small_dir):
    stale = {r["pos"] for r in ledger.stale_order_changes(spark, small_dir).collect()}
    trace = {r["pos"] for r in ledger.order_state_trace(spark, small_dir).collect()}
    filtered = {r["pos"] for r in ledger.hot_delete_filter(spark, small_dir).collect()}
    assert stale.isdisjoint(trace) and stale | trace == filtered
    assert L.KNOWN_STATUSES == ("PROCESSING", "SUCCESS", "FAILED")

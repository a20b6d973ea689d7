"""Messages at the edges: text after the JSON, extreme amounts and times, change messages, lagging partitions."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sluice.operators import decode as D
from sluice.operators import skew as S
from sluice.sources.tables import read_topic
from sluice.streaming import jobs
from helpers import collect, topic

ORDER = '{"orderId":"1","userId":"u","province":"gd","amount":1,"ts":2}'


def test_text_after_the_object_makes_a_message_invalid(spark):
    values = [ORDER, f" {ORDER}\n", ORDER + "}", f"{ORDER} {ORDER}", f"{ORDER},{ORDER}", ORDER + "x", f'{ORDER},"#end#"]', "[1]", "", None]
    rows = collect(D.order_decode_table(topic(spark, values)), "kafka_offset")
    assert [r["valid"] for r in rows] == [True, True] + [False] * 8


def payments(spark, pairs):
    return D.valid_payments(topic(spark, [{"userId": "u", "amount": a, "eventTime": t} for a, t in pairs]))


def test_last_value_of_a_repeated_key_counts(spark):
    rows = collect(D.order_decode_table(topic(spark, [ORDER[:-1] + ',"ts":3}'])))
    assert [(r["valid"], r["ts"]) for r in rows] == [(True, 3)]


def test_null_user_is_counted_under_a_name(spark):
    orders = spark.createDataFrame([(None, "1"), ("null", "2"), ("1", "3")], "user_id string, order_id string")
    assert sorted(map(tuple, S.skew_safe_counts(orders).collect())) == [("1", 1), ("null", 2)]


def test_heavy_null_user_appears_once(spark):
    users = spark.createDataFrame([(None,)] * 40 + [("a",)] * 60, "user_id string")
    assert sorted((r.user_id or "", r.order_count) for r in S.heavy_users_approx(users).collect()) == [("", 40), ("a", 60)]


def change(pos, op="u", **fields):
    row = {"id": 7, "channel": "app", "amount": "90.12", "status": "SUCCESS", "create_time": 1_000, "finish_time": None, "coupon": "x"}
    message = {"before": row if op == "d" else None, "after": None if op == "d" else row | fields,
               "source": {"table": "hot_order", "pos": pos}, "op": op, "ts_ms": 1741000000123}
    return message


@pytest.mark.parametrize("decode, table", [(jobs._decoded_payments, "payment_messages")])
def test_filters_do_not_repeat_the_parse(spark, small_dir, decode, table):
    decoded = decode(read_topic(spark, small_dir, table, spread=False))
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    # One parse is written twice: in the check that it is whole, and as its result.
    assert 1 <= plan.lower().count("parsejson") <= 2

"""Every query that has expected-result SQL returns what the SQL states, on two table sets."""

from __future__ import annotations

import pytest

from oracle_compare import compare, duck
from helpers import tables_dir
from sluice.plans import audit, ledger, ledger_sql, orders, orders_sql, risk, risk_sql

CASES = {
    "order_decode": (orders.order_decode, orders_sql.ORDER_DECODE_SQL,
                     ["kafka_partition", "kafka_offset"]),
    "order_quarantine": (orders.order_quarantine, orders_sql.ORDER_QUARANTINE_SQL,
                         ["kafka_partition", "kafka_offset"]),
    "positive_orders": (orders.positive_orders, orders_sql.POSITIVE_ORDERS_SQL,
                        ["kafka_partition", "kafka_offset"]),
    "order_fan_out": (orders.order_fan_out, orders_sql.ORDER_FAN_OUT_SQL,
                      ["kafka_partition", "kafka_offset", "kind"]),
    "user_order_totals": (orders.user_order_totals, orders_sql.USER_ORDER_TOTALS_SQL, ["user_id"]),
    "user_order_totals_trace": (orders.user_order_totals_trace,
                                orders_sql.USER_ORDER_TOTALS_TRACE_SQL,
                                ["kafka_partition", "kafka_offset"]),
    "province_gmv": (orders.province_gmv, orders_sql.PROVINCE_GMV_SQL, ["province"]),
    "province_gmv_trace": (orders.province_gmv_trace, orders_sql.PROVINCE_GMV_TRACE_SQL,
                           ["kafka_partition", "kafka_offset"]),
    "skewed_order_counts": (orders.skewed_order_counts, orders_sql.SKEWED_ORDER_COUNTS_SQL,
                            ["user_id"]),
    "skewed_order_counts_as_written": (orders.skewed_order_counts_as_written,
                                       orders_sql.SKEWED_ORDER_COUNTS_AS_WRITTEN_SQL, ["user_id"]),
    "hot_key_candidates": (orders.hot_key_candidates, orders_sql.HOT_KEY_CANDIDATES_SQL,
                           ["user_id"]),
    "payment_decode": (risk.payment_decode, risk_sql.PAYMENT_DECODE_SQL,
                       ["kafka_partition", "kafka_offset"]),
    "payment_window_assignment": (risk.payment_window_assignment,
                                  risk_sql.PAYMENT_WINDOW_ASSIGNMENT_SQL,
                                  ["kafka_partition", "kafka_offset", "window_start"]),
    "payment_window_totals": (risk.payment_window_totals, risk_sql.PAYMENT_WINDOW_TOTALS_SQL,
                              ["user_id", "window_start"]),
    "payment_tumbling_totals": (risk.payment_tumbling_totals, risk_sql.PAYMENT_TUMBLING_TOTALS_SQL,
                                ["user_id", "window_start"]),
    "late_payment_drops": (risk.late_payment_drops, risk_sql.LATE_PAYMENT_DROPS_SQL,
                           ["kafka_partition", "kafka_offset", "window_start"]),
    "payment_window_totals_on_time": (risk.payment_window_totals_on_time,
                                      risk_sql.PAYMENT_WINDOW_TOTALS_ON_TIME_SQL,
                                      ["user_id", "window_start"]),
    "frequency_alerts": (risk.frequency_alerts, risk_sql.FREQUENCY_ALERTS_SQL,
                         ["user_id", "window_start"]),
    "amount_alerts": (risk.amount_alerts, risk_sql.AMOUNT_ALERTS_SQL, ["user_id", "window_start"]),
    "risk_alerts": (risk.risk_alerts, risk_sql.RISK_ALERTS_SQL,
                    ["user_id", "window_start", "rule_code"]),
    "risk_alerts_on_time": (risk.risk_alerts_on_time, risk_sql.RISK_ALERTS_ON_TIME_SQL,
                            ["user_id", "window_start", "rule_code"]),
    "latest_alert_per_user": (risk.latest_alert_per_user, risk_sql.LATEST_ALERT_PER_USER_SQL,
                              ["user_id"]),
    "risk_users": (risk.risk_users, risk_sql.RISK_USERS_SQL, ["user_id"]),
    "payment_risk": (risk.payment_risk, risk_sql.PAYMENT_RISK_SQL, ["kv_key"]),
    "payment_stream_metrics": (risk.payment_stream_metrics, risk_sql.PAYMENT_STREAM_METRICS_SQL,
                               None),
    "topic_ingest_audit": (audit.topic_ingest_audit, audit.TOPIC_INGEST_AUDIT_SQL,
                           ["topic", "kafka_partition"]),
    "cdc_ingest_audit": (audit.cdc_ingest_audit, audit.CDC_INGEST_AUDIT_SQL, ["src", "op"]),
    "cdc_changelog": (ledger.cdc_changelog, ledger_sql.CDC_CHANGELOG_SQL, ["seq", "row_kind"]),
    "order_change_events": (ledger.order_change_events, ledger_sql.ORDER_CHANGE_EVENTS_SQL,
                            ["pos"]),
    "hot_delete_filter": (ledger.hot_delete_filter, ledger_sql.HOT_DELETE_FILTER_SQL, ["pos"]),
    "stale_order_changes": (ledger.stale_order_changes, ledger_sql.STALE_ORDER_CHANGES_SQL,
                            ["pos"]),
    "fresh_order_changes": (ledger.fresh_order_changes, ledger_sql.FRESH_ORDER_CHANGES_SQL,
                            ["pos"]),
    "order_state_trace": (ledger.order_state_trace, ledger_sql.ORDER_STATE_TRACE_SQL, ["pos"]),
    "order_state": (ledger.order_state, ledger_sql.ORDER_STATE_SQL, ["id"]),
    "channel_ledger_deltas": (ledger.channel_ledger_deltas, ledger_sql.CHANNEL_LEDGER_DELTAS_SQL,
                              ["pos"]),
    "order_completion_latency": (ledger.order_completion_latency,
                                 ledger_sql.ORDER_COMPLETION_LATENCY_SQL, ["pos"]),
    "channel_ledger": (ledger.channel_ledger, ledger_sql.CHANNEL_LEDGER_SQL, ["channel"]),
    "channel_totals_trace": (ledger.channel_totals_trace, ledger_sql.CHANNEL_TOTALS_TRACE_SQL,
                             ["pos"]),
    "order_table_snapshot": (ledger.order_table_snapshot, ledger_sql.ORDER_TABLE_SNAPSHOT_SQL,
                             ["src", "id"]),
}

JSON_COLUMNS = {"payment_risk": ("value",)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, sf):
    run, sql, keys = CASES[name]
    d = tables_dir(sf)
    compare(run(spark, d), duck(d), sql, keys, json_cols=JSON_COLUMNS.get(name, ()))

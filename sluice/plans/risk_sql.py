"""DuckDB SQL stating what the payment jobs return."""

_PAYMENT_DECODE_EXACT_SQL = r"""
WITH m AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, kafka_ts, value
  FROM payment_messages
), v AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS v1 FROM m
), j AS (
  SELECT *, CASE WHEN json_type(v1) = 'OBJECT' THEN v1 END AS jv FROM v
), t AS (
  SELECT *,
    CASE WHEN jv IS NOT NULL THEN json_keys(jv) END AS ks,
    CASE WHEN jv IS NOT NULL THEN json_type(jv, '$.userId') END AS t_user,
    CASE WHEN jv IS NOT NULL THEN json_type(jv, '$.ip') END AS t_ip,
    CASE WHEN jv IS NOT NULL THEN json_type(jv, '$.country') END AS t_country,
    CASE WHEN jv IS NOT NULL THEN json_type(jv, '$.amount') END AS t_amount,
    CASE WHEN jv IS NOT NULL THEN json_type(jv, '$.eventTime') END AS t_et,
    CASE WHEN jv IS NOT NULL THEN json_extract_string(jv, '$.userId') END AS s_user,
    CASE WHEN jv IS NOT NULL THEN json_extract_string(jv, '$.ip') END AS s_ip,
    CASE WHEN jv IS NOT NULL THEN json_extract_string(jv, '$.country') END AS s_country,
    CASE WHEN jv IS NOT NULL THEN json_extract_string(jv, '$.amount') END AS s_amount,
    CASE WHEN jv IS NOT NULL THEN json_extract_string(jv, '$.eventTime') END AS s_et
  FROM j
), c AS (
  SELECT *, jv IS NOT NULL
    AND len(ks) = len(list_distinct(ks))
    AND len(list_filter(ks, lambda k: k NOT IN ('userId', 'amount', 'ip', 'country', 'eventTime'))) = 0
    AND coalesce(t_user IN ('VARCHAR', 'NULL'), true)
    AND coalesce(t_ip IN ('VARCHAR', 'NULL'), true)
    AND coalesce(t_country IN ('VARCHAR', 'NULL'), true)
    AND coalesce(t_amount IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
        OR (t_amount = 'VARCHAR' AND regexp_full_match(s_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')), true)
    AND coalesce((t_et IN ('UBIGINT', 'BIGINT') AND TRY_CAST(s_et AS BIGINT) IS NOT NULL)
        OR t_et = 'NULL'
        OR (t_et = 'VARCHAR' AND regexp_full_match(s_et, '[+-]?[0-9]+')
            AND TRY_CAST(s_et AS BIGINT) IS NOT NULL), true) AS ok
  FROM t
)
SELECT kafka_partition, kafka_offset, kafka_ts,
  CASE WHEN ok AND t_user = 'VARCHAR' THEN s_user END AS user_id,
  CASE WHEN ok THEN CASE WHEN t_amount IS NULL OR t_amount = 'NULL' THEN 0.0
                         ELSE CAST(s_amount AS DOUBLE) END END AS amount,
  CASE WHEN ok AND t_ip = 'VARCHAR' THEN s_ip END AS ip,
  CASE WHEN ok AND t_country = 'VARCHAR' THEN s_country END AS country,
  CASE WHEN ok THEN CASE WHEN t_et IS NULL OR t_et = 'NULL' THEN 0
                         ELSE CAST(s_et AS BIGINT) END END AS event_time,
  ok AS valid,
  CASE WHEN ok THEN NULL ELSE 'invalid' END AS error,
  CASE WHEN ok THEN CASE WHEN t_amount IS NULL OR t_amount = 'NULL' THEN CAST(0 AS DECIMAL(30, 8))
                         ELSE CAST(s_amount AS DECIMAL(30, 8)) END END AS amount_exact
FROM c
"""

PAYMENT_DECODE_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_ts, user_id, amount, ip, country, event_time, valid, error
FROM ({_PAYMENT_DECODE_EXACT_SQL})
"""

_PAYMENTS = f"WITH d AS ({_PAYMENT_DECODE_EXACT_SQL}), p AS (SELECT * FROM d WHERE valid) "

_PAIRS = _PAYMENTS + """,
s AS (SELECT *, event_time - ((event_time % 5000) + 5000) % 5000 AS last_start FROM p),
pairs AS (
  SELECT *, last_start - 5000 AS window_start FROM s
  UNION ALL SELECT *, last_start AS window_start FROM s
)
"""

PAYMENT_WINDOW_ASSIGNMENT_SQL = _PAIRS + """
SELECT kafka_partition, kafka_offset, user_id, event_time, amount,
       window_start, window_start + 10000 AS window_end FROM pairs
"""

_TOTALS = _PAIRS + """,
totals AS (
  SELECT user_id, window_start, window_start + 10000 AS window_end, count(*) AS payment_count,
         sum(amount_exact) AS exact_sum
  FROM pairs GROUP BY user_id, window_start
)
"""

PAYMENT_WINDOW_TOTALS_SQL = _TOTALS + """
SELECT user_id, window_start, window_end, payment_count, CAST(exact_sum AS DOUBLE) AS amount_sum
FROM totals
"""

PAYMENT_TUMBLING_TOTALS_SQL = _PAYMENTS + """
SELECT user_id, event_time - ((event_time % 10000) + 10000) % 10000 AS window_start,
       event_time - ((event_time % 10000) + 10000) % 10000 + 10000 AS window_end,
       count(*) AS payment_count, CAST(sum(amount_exact) AS DOUBLE) AS amount_sum
FROM p GROUP BY 1, 2, 3
"""

_SEEN = _PAIRS + """,
seen AS (
  SELECT kafka_partition, kafka_offset, max(event_time) OVER (
      ORDER BY kafka_ts, kafka_partition, kafka_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
  FROM p
),
flagged AS (
  SELECT pairs.*, pairs.window_start + 10000 AS window_end, seen.max_seen,
         coalesce(pairs.window_start + 10000 <= seen.max_seen - 5000, false) AS late
  FROM pairs JOIN seen USING (kafka_partition, kafka_offset)
)
"""

LATE_PAYMENT_DROPS_SQL = _SEEN + """
SELECT kafka_partition, kafka_offset, user_id, event_time, window_start, window_end, max_seen
FROM flagged WHERE late
"""

_ON_TIME_TOTALS = _SEEN + """,
totals AS (
  SELECT user_id, window_start, window_end, count(*) AS payment_count,
         sum(amount_exact) AS exact_sum
  FROM flagged WHERE NOT late GROUP BY user_id, window_start, window_end
)
"""

PAYMENT_WINDOW_TOTALS_ON_TIME_SQL = _ON_TIME_TOTALS + """
SELECT user_id, window_start, window_end, payment_count, CAST(exact_sum AS DOUBLE) AS amount_sum
FROM totals
"""

_RULES = """
SELECT user_id, 'RULE_1' AS rule_code, '10秒内支付次数>=3' AS rule_name, window_start, window_end,
       'count=' || payment_count AS detail
FROM totals WHERE payment_count >= 3
UNION ALL
SELECT user_id, 'RULE_2', '10秒内总金额>5000', window_start, window_end,
       'amountSum=' || CAST(CAST(exact_sum AS DOUBLE) AS VARCHAR)
FROM totals WHERE exact_sum > 5000
"""

FREQUENCY_ALERTS_SQL = _TOTALS + """
SELECT user_id, 'RULE_1' AS rule_code, '10秒内支付次数>=3' AS rule_name, window_start, window_end,
       'count=' || payment_count AS detail
FROM totals WHERE payment_count >= 3
"""

AMOUNT_ALERTS_SQL = _TOTALS + """
SELECT user_id, 'RULE_2' AS rule_code, '10秒内总金额>5000' AS rule_name, window_start, window_end,
       'amountSum=' || CAST(CAST(exact_sum AS DOUBLE) AS VARCHAR) AS detail
FROM totals WHERE exact_sum > 5000
"""

RISK_ALERTS_SQL = _TOTALS + _RULES

RISK_ALERTS_ON_TIME_SQL = _ON_TIME_TOTALS + _RULES

_LATEST = """
SELECT user_id, rule_code, rule_name, window_start, window_end, detail FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY window_end DESC, CASE WHEN rule_code = 'RULE_2' THEN 2 ELSE 1 END DESC) AS rn
  FROM alerts) WHERE rn = 1
"""

LATEST_ALERT_PER_USER_SQL = f"WITH alerts AS ({RISK_ALERTS_SQL}) " + _LATEST

RISK_USERS_SQL = f"""WITH alerts AS ({RISK_ALERTS_SQL})
SELECT user_id, count(*) FILTER (WHERE rule_code = 'RULE_1') AS rule1_windows,
       count(*) FILTER (WHERE rule_code = 'RULE_2') AS rule2_windows,
       min(window_start) AS first_window_start, max(window_end) AS last_window_end
FROM alerts GROUP BY user_id
"""

PAYMENT_RISK_SQL = f"""WITH alerts AS ({RISK_ALERTS_ON_TIME_SQL}), latest AS ({_LATEST})
SELECT 'risk::' || coalesce(user_id, 'null') AS kv_key, user_id, rule_code, window_start,
       window_end,
       json_object('userId', user_id, 'ruleCode', rule_code, 'ruleName', rule_name,
                   'windowStart', window_start, 'windowEnd', window_end, 'detail', detail) AS value
FROM latest
"""

PAYMENT_STREAM_METRICS_SQL = _SEEN + """
SELECT (SELECT count(*) FROM d) AS messages,
       (SELECT count(*) FROM d WHERE NOT valid) AS invalid,
       (SELECT count(*) FROM p) AS payments,
       (SELECT min(event_time) FROM p) AS min_event_time,
       (SELECT max(event_time) FROM p) AS max_event_time,
       (SELECT max(event_time) - 5001 FROM p) AS final_watermark,
       (SELECT count(*) FROM flagged WHERE late) AS late_pairs,
       (SELECT count(DISTINCT (kafka_partition, kafka_offset)) FROM flagged WHERE late)
           AS late_payments
"""

"""DuckDB SQL stating what the order jobs return.

Each constant reads the landed tables as views named after them and is
self-contained. The test suite runs them and compares with the Spark plans.
Money is compared within a tolerance; error wording is not compared.
"""

ORDER_DECODE_SQL = r"""
WITH m AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, kafka_ts, value
  FROM order_messages
), v AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS v1 FROM m
), j AS (
  SELECT *, CASE WHEN json_type(v1) = 'OBJECT' THEN v1 END AS jv FROM v
), t AS (
  SELECT *,
    CASE WHEN jv IS NOT NULL THEN json_keys(jv) END AS ks,
    CASE WHEN jv IS NOT NULL THEN json_type(jv, '$.orderId') END AS t_order,
    CASE WHEN jv IS NOT NULL THEN json_type(jv, '$.userId') END AS t_user,
    CASE WHEN jv IS NOT NULL THEN json_type(jv, '$.province') END AS t_prov,
    CASE WHEN jv IS NOT NULL THEN json_type(jv, '$.amount') END AS t_amount,
    CASE WHEN jv IS NOT NULL THEN json_type(jv, '$.ts') END AS t_ts,
    CASE WHEN jv IS NOT NULL THEN json_extract_string(jv, '$.orderId') END AS s_order,
    CASE WHEN jv IS NOT NULL THEN json_extract_string(jv, '$.userId') END AS s_user,
    CASE WHEN jv IS NOT NULL THEN json_extract_string(jv, '$.province') END AS s_prov,
    CASE WHEN jv IS NOT NULL THEN json_extract_string(jv, '$.amount') END AS s_amount,
    CASE WHEN jv IS NOT NULL THEN json_extract_string(jv, '$.ts') END AS s_ts
  FROM j
), c AS (
  SELECT *, jv IS NOT NULL
    AND len(ks) = len(list_distinct(ks))
    AND len(list_filter(ks, lambda k: k NOT IN ('orderId', 'userId', 'province', 'amount', 'ts'))) = 0
    AND coalesce(t_order IN ('VARCHAR', 'NULL'), true)
    AND coalesce(t_user IN ('VARCHAR', 'NULL'), true)
    AND coalesce(t_prov IN ('VARCHAR', 'NULL'), true)
    AND coalesce(t_amount IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
        OR (t_amount = 'VARCHAR' AND regexp_full_match(s_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')), true)
    AND coalesce((t_ts IN ('UBIGINT', 'BIGINT') AND TRY_CAST(s_ts AS BIGINT) IS NOT NULL)
        OR t_ts = 'NULL'
        OR (t_ts = 'VARCHAR' AND regexp_full_match(s_ts, '[+-]?[0-9]+')
            AND TRY_CAST(s_ts AS BIGINT) IS NOT NULL), true) AS ok
  FROM t
)
SELECT kafka_partition, kafka_offset, kafka_ts,
  CASE WHEN ok AND t_order = 'VARCHAR' THEN s_order END AS order_id,
  CASE WHEN ok AND t_user = 'VARCHAR' THEN s_user END AS user_id,
  CASE WHEN ok AND t_prov = 'VARCHAR' THEN s_prov END AS province,
  CASE WHEN ok THEN CASE WHEN t_amount IS NULL OR t_amount = 'NULL' THEN 0.0
                         ELSE CAST(s_amount AS DOUBLE) END END AS amount,
  CASE WHEN ok THEN CASE WHEN t_ts IS NULL OR t_ts = 'NULL' THEN 0
                         ELSE CAST(s_ts AS BIGINT) END END AS ts,
  ok AS valid,
  CASE WHEN ok THEN NULL ELSE 'invalid' END AS error
FROM c
"""

_VALID = f"WITH d AS ({ORDER_DECODE_SQL}) "

ORDER_QUARANTINE_SQL = f"""
WITH d AS ({ORDER_DECODE_SQL}),
m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM order_messages)
SELECT m.kafka_partition, m.kafka_offset, m.kafka_ts, m.msg_key, m.value, d.error
FROM m JOIN d USING (kafka_partition, kafka_offset) WHERE NOT d.valid
"""

POSITIVE_ORDERS_SQL = _VALID + """
SELECT kafka_partition, kafka_offset, order_id, user_id, province, amount, ts
FROM d WHERE valid AND amount > 0
"""

ORDER_FAN_OUT_SQL = f"""
WITH p AS ({POSITIVE_ORDERS_SQL})
SELECT kafka_partition, kafka_offset, 'user_order' AS kind, order_id, user_id,
       CAST(NULL AS VARCHAR) AS province, amount, ts FROM p
UNION ALL
SELECT kafka_partition, kafka_offset, 'province_gmv', NULL, NULL, province, amount, ts FROM p
"""

USER_ORDER_TOTALS_SQL = f"""
WITH p AS ({POSITIVE_ORDERS_SQL})
SELECT user_id, count(*) AS order_num, sum(amount) AS amount FROM p GROUP BY user_id
"""

PROVINCE_GMV_SQL = f"""
WITH p AS ({POSITIVE_ORDERS_SQL})
SELECT province, sum(amount) AS gmv FROM p GROUP BY province
"""

_ARRIVAL_POSITIVE = _VALID + """, p AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, user_id, province, amount FROM d
  WHERE valid AND amount > 0)
"""

USER_ORDER_TOTALS_TRACE_SQL = _ARRIVAL_POSITIVE + """
SELECT kafka_partition, kafka_offset, user_id,
  count(*) OVER w AS order_num, sum(amount) OVER w AS amount
FROM p WINDOW w AS (PARTITION BY user_id ORDER BY kafka_ts, kafka_partition, kafka_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PROVINCE_GMV_TRACE_SQL = _ARRIVAL_POSITIVE + """
SELECT kafka_partition, kafka_offset, province, sum(amount) OVER w AS gmv
FROM p WINDOW w AS (PARTITION BY province ORDER BY kafka_ts, kafka_partition, kafka_offset
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SKEWED_ORDER_COUNTS_SQL = _VALID + """
SELECT coalesce(user_id, 'null') AS user_id, count(*) AS order_count FROM d WHERE valid GROUP BY 1
"""

SKEWED_ORDER_COUNTS_AS_WRITTEN_SQL = _VALID + """,
g AS (
  SELECT user_id, CASE WHEN user_id = '1' THEN order_id END AS salt_key, count(*) AS m
  FROM d WHERE valid GROUP BY 1, 2
)
SELECT coalesce(split_part(user_id, '_', 1), 'null') AS user_id,
       CAST(sum(m * (m + 1) // 2) AS BIGINT) AS order_count
FROM g GROUP BY 1
"""

HOT_KEY_CANDIDATES_SQL = _VALID + """,
c AS (SELECT user_id, count(*) AS order_count FROM d WHERE valid GROUP BY user_id),
n AS (SELECT count(*) AS n FROM d WHERE valid)
SELECT user_id, order_count, order_count / n AS share FROM c, n
WHERE order_count >= 0.01 * n
"""

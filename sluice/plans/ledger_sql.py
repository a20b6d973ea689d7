"""DuckDB SQL stating what the ledger jobs return."""

_LOGS = """
logs AS (
  SELECT * FROM (SELECT DISTINCT ON (pos) 'hot' AS src, pos, op, ts_ms, "before", "after"
                 FROM hot_order_cdc)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT ON (pos) 'cold' AS src, pos, op, ts_ms, "before", "after"
                 FROM cold_order_cdc)
)"""

_FIELDS = "id, channel, amount, status, create_time, finish_time, update_time"


def _image(img: str) -> str:
    return ", ".join(f"{img}.{f} AS {f}" for f in _FIELDS.split(", "))


CDC_CHANGELOG_SQL = f"""WITH {_LOGS}
SELECT pos AS seq, src, '+I' AS row_kind, {_image('"after"')} FROM logs
  WHERE op IN ('r', 'c') AND "after" IS NOT NULL
UNION ALL SELECT pos, src, '-U', {_image('"before"')} FROM logs WHERE op = 'u' AND "before" IS NOT NULL
UNION ALL SELECT pos, src, '+U', {_image('"after"')} FROM logs WHERE op = 'u' AND "after" IS NOT NULL
UNION ALL SELECT pos, src, '-D', {_image('"before"')} FROM logs WHERE op = 'd' AND "before" IS NOT NULL
"""

_EVENTS = f"""{_LOGS},
events AS (
  SELECT pos, src, op_type, {_image('img')}, ts_ms FROM (
    SELECT pos, src, ts_ms,
      CASE WHEN op IN ('r', 'c') THEN 'INSERT' WHEN op = 'u' THEN 'UPDATE'
           WHEN op = 'd' THEN 'DELETE' END AS op_type,
      CASE WHEN op = 'd' THEN "before" ELSE "after" END AS img
    FROM logs)
  WHERE op_type IS NOT NULL AND img IS NOT NULL
),
filtered AS (
  SELECT * FROM events WHERE NOT coalesce(lower(src) = 'hot' AND op_type = 'DELETE', false)
),
timed AS (
  SELECT *, max(update_time) OVER (PARTITION BY id ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS state_update_time
  FROM filtered
),
fresh AS (
  SELECT * FROM timed WHERE NOT coalesce(update_time < state_update_time, false)
),
merged AS (
  SELECT pos, id,
    last_value(channel IGNORE NULLS) OVER w AS channel,
    coalesce(last_value(amount IGNORE NULLS) OVER w, 0) AS amount,
    last_value(status IGNORE NULLS) OVER w AS status,
    last_value(create_time IGNORE NULLS) OVER w AS create_time,
    last_value(finish_time IGNORE NULLS) OVER w AS finish_time,
    last_value(update_time IGNORE NULLS) OVER w AS update_time,
    last_value(status IGNORE NULLS) OVER wb AS old_status,
    coalesce(last_value(amount IGNORE NULLS) OVER wb, 0) AS old_amount
  FROM fresh
  WINDOW w AS (PARTITION BY id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wb AS (PARTITION BY id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
classified AS (
  SELECT *, CASE
      WHEN (old_status IS NULL OR old_status = 'FAILED') AND status = 'SUCCESS' THEN 'first'
      WHEN old_status = 'PROCESSING' AND status = 'SUCCESS' THEN 'completion'
      WHEN old_status = 'SUCCESS' AND status = 'FAILED' THEN 'failure'
      WHEN old_status = 'SUCCESS' AND status = 'SUCCESS' AND amount <> old_amount THEN 'correction'
    END AS transition
  FROM merged
),
deltas AS (
  SELECT pos, id, channel,
    CAST(CASE WHEN transition IN ('first', 'completion') THEN amount
              WHEN transition = 'failure' THEN -old_amount ELSE amount - old_amount END
         AS DECIMAL(18, 2)) AS amount_delta,
    CAST(CASE WHEN transition IN ('first', 'completion') THEN 1
              WHEN transition = 'failure' THEN -1 END AS BIGINT) AS success_delta,
    CASE WHEN transition = 'completion' THEN date_diff('millisecond', create_time, finish_time)
         END AS latency_ms,
    CASE WHEN transition = 'completion' AND create_time IS NOT NULL AND finish_time IS NOT NULL
         THEN CAST(1 AS BIGINT) END AS latency_count,
    transition
  FROM classified WHERE transition IS NOT NULL
)"""


def _avg(total: str, count: str) -> str:
    return (f"CASE WHEN {count} > 0 THEN CAST((CASE WHEN {total} < 0 THEN -1 ELSE 1 END) * "
            f"((abs(CAST({total} AS HUGEINT)) * 200 + {count}) // (2 * {count})) / 100.0 "
            f"AS DECIMAL(22, 2)) ELSE CAST(0 AS DECIMAL(22, 2)) END")


ORDER_CHANGE_EVENTS_SQL = f"WITH {_EVENTS} SELECT pos, src, op_type, {_FIELDS} FROM events"

HOT_DELETE_FILTER_SQL = f"WITH {_EVENTS} SELECT pos, src, op_type, {_FIELDS} FROM filtered"

STALE_ORDER_CHANGES_SQL = f"""WITH {_EVENTS}
SELECT pos, src, id, update_time, state_update_time FROM timed
WHERE coalesce(update_time < state_update_time, false)
"""

FRESH_ORDER_CHANGES_SQL = f"WITH {_EVENTS} SELECT pos, src, op_type, {_FIELDS} FROM fresh"

ORDER_STATE_TRACE_SQL = f"WITH {_EVENTS} SELECT pos, {_FIELDS} FROM merged"

ORDER_STATE_SQL = f"""WITH {_EVENTS}
SELECT {_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY pos DESC) AS rn FROM merged)
WHERE rn = 1
"""

CHANNEL_LEDGER_DELTAS_SQL = f"""WITH {_EVENTS}
SELECT pos, id, channel, amount_delta, success_delta, latency_ms, latency_count FROM deltas
"""

ORDER_COMPLETION_LATENCY_SQL = f"""WITH {_EVENTS}
SELECT pos, id, channel, latency_ms FROM deltas WHERE transition = 'completion'
"""

CHANNEL_LEDGER_SQL = f"""WITH {_EVENTS},
totals AS (
  SELECT channel,
    CAST(coalesce(sum(amount_delta), 0) AS DECIMAL(28, 2)) AS total_amount,
    CAST(coalesce(sum(success_delta), 0) AS BIGINT) AS success_count,
    CAST(coalesce(sum(latency_ms), 0) AS BIGINT) AS total_latency_ms,
    CAST(coalesce(sum(latency_count), 0) AS BIGINT) AS latency_count
  FROM deltas GROUP BY channel
)
SELECT *, {_avg('total_latency_ms', 'latency_count')} AS avg_latency_ms FROM totals
"""

CHANNEL_TOTALS_TRACE_SQL = f"""WITH {_EVENTS},
running AS (
  SELECT pos, channel,
    CAST(coalesce(sum(amount_delta) OVER w, 0) AS DECIMAL(28, 2)) AS total_amount,
    CAST(coalesce(sum(success_delta) OVER w, 0) AS BIGINT) AS success_count,
    CAST(coalesce(sum(latency_ms) OVER w, 0) AS BIGINT) AS total_latency_ms,
    CAST(coalesce(sum(latency_count) OVER w, 0) AS BIGINT) AS latency_count
  FROM deltas
  WINDOW w AS (PARTITION BY channel ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, {_avg('total_latency_ms', 'latency_count')} AS avg_latency_ms FROM running
"""

ORDER_TABLE_SNAPSHOT_SQL = f"""WITH {_EVENTS}
SELECT src, {_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY src, id ORDER BY pos DESC) AS rn FROM events)
WHERE rn = 1 AND op_type <> 'DELETE'
"""

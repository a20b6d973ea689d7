"""Compare a Spark result with a DuckDB query over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb
import pandas as pd

TABLES = ["order_messages", "payment_messages", "hot_order_cdc", "cold_order_cdc"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(timespec="milliseconds")
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame) -> list[dict]:
    out = []
    for rec in df.to_dict("records"):
        out.append({k: _norm(v) for k, v in rec.items()})
    return out


def _same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row: dict, keys: list[str]):
    return tuple((row[k] is None, "" if row[k] is None else str(row[k])) for k in keys)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, keys: list[str] | None = None,
            null_only: tuple[str, ...] = ("error",), json_cols: tuple[str, ...] = ()) -> None:
    """Assert the Spark frame and the SQL give the same rows (numbers within tolerance)."""
    got = rows(spark_df.toPandas())
    want = rows(con.execute(sql).df())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(con.execute(sql).df().columns), "columns differ"
    keys = keys or cols
    for side in (got, want):
        for r in side:
            for c in null_only:
                if c in r:
                    r[c] = r[c] is None
            for c in json_cols:
                if r.get(c) is not None:
                    r[c] = json.dumps(json.loads(r[c]), sort_keys=True)
    got.sort(key=lambda r: _key(r, keys))
    want.sort(key=lambda r: _key(r, keys))
    for g, w in zip(got, want):
        for c in cols:
            assert _same(g[c], w[c]), f"column {c}: {g[c]!r} != {w[c]!r} in {g} vs {w}"

"""Running (prefix) aggregates that stay balanced when one key is hot.

A plain running window, ``Window.partitionBy(key).orderBy(seq)``, sends every
row of a key to one task. When one user, province or channel holds a large
share of all rows, that task holds the same share of the data. The two-level
scan below splits each key into ordered buckets (time or log-position ranges):

1. a running aggregate inside each (key, bucket), partitioned on both;
2. one total per (key, bucket), with map-side partial aggregation;
3. the running aggregate of those totals over earlier buckets of the key
   (a table of keys x buckets, far smaller than the input);
4. an equi-join of 1 and 3 on (key, bucket), combining the two values.

The result equals the single-level scan for associative measures: sums,
counts, maxima and "last non-null value". Null keys form their own group.
``bucket`` must never decrease along ``order`` within a key.

With a ``hot_share``, only the keys that hold at least that share of all
rows are bucketed; every other key keeps the single window and its one
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("sum", "count", "max", "last")


@dataclass(frozen=True)
class Scan:
    """One running measure.

    ``kind`` is ``sum``, ``count`` (non-null values), ``max`` or ``last``
    (latest non-null value along the order). ``inclusive`` includes the current
    row; otherwise the measure covers strictly earlier rows. ``cast`` fixes the
    output type.
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True
    cast: str | T.DataType | None = None


def _frame(window, inclusive: bool):
    return window.rowsBetween(Window.unboundedPreceding,
                              Window.currentRow if inclusive else -1)


def _window_value(scan: Scan, window) -> Column:
    w = _frame(window, scan.inclusive)
    if scan.kind == "sum":
        return F.sum(scan.expr).over(w)
    if scan.kind == "count":
        return F.count(scan.expr).over(w)
    if scan.kind == "max":
        return F.max(scan.expr).over(w)
    if scan.kind == "last":
        return F.last(scan.expr, ignorenulls=True).over(w)
    raise ValueError(f"unknown scan kind {scan.kind!r}")


def _finish(scan: Scan, col: Column) -> Column:
    if scan.kind == "count":
        col = F.coalesce(col, F.lit(0).cast("bigint"))
    if scan.cast is not None:
        col = col.cast(scan.cast)
    return col.alias(scan.name)


def _key_default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    return F.lit(0).cast(dtype)


def split_hot_keys(df: DataFrame, keys: list[str], hot_share: float
                   ) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of hot keys and the rest.

    A key is hot when it holds at least ``hot_share`` of all rows, so there are
    at most ``1 / hot_share`` hot keys: the hot-key table has a proven size
    bound and is broadcast to both semi- and anti-joins (null keys compare
    equal). The total is a scalar subquery; the per-key counts aggregate
    partially before their shuffle.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    hot = counts.where(F.col("__rows") >= F.lit(hot_share) * total).select(
        *[F.col(k).alias(f"__hot_{k}") for k in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"__hot_{k}")) for k in keys]
    hot_keys = F.broadcast(hot)
    return df.join(hot_keys, cond, "left_semi"), df.join(hot_keys, cond, "left_anti")


def running_scan(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan],
                 bucket: Column | None = None, hot_share: float | None = None) -> DataFrame:
    """Add one column per scan: its running value along ``order`` within ``keys``.

    A scan named like an input column replaces it.

    With ``bucket`` None this is a single running window. With a bucket
    expression it is the two-level scan described in the module docstring.
    With ``hot_share`` as well, only keys holding at least that share of the
    rows take the two-level scan; all other keys take the single window, which
    needs one shuffle.
    """
    for s in scans:
        if s.kind not in KINDS:
            raise ValueError(f"unknown scan kind {s.kind!r}")
    if bucket is not None and hot_share and keys:
        hot, cold = split_hot_keys(df, keys, hot_share)
        return (running_scan(cold, keys, order, scans)
                .unionByName(running_scan(hot, keys, order, scans, bucket)))
    order_cols = [F.col(c) for c in order]
    names = {s.name for s in scans}
    original = [F.col(c) for c in df.columns if c not in names]
    if bucket is None:
        window = Window.partitionBy(*keys).orderBy(*order_cols)
        return df.select(*original, *[_finish(s, _window_value(s, window)) for s in scans])

    dtypes = {f.name: f.dataType for f in df.schema.fields}
    enc = []
    base = df
    for i, k in enumerate(keys):
        base = (base.withColumn(f"__key{i}", F.coalesce(F.col(k), _key_default(dtypes[k])))
                .withColumn(f"__null{i}", F.col(k).isNull()))
        enc += [f"__key{i}", f"__null{i}"]
    base = base.withColumn("__bucket", bucket)
    group = enc + ["__bucket"]

    measures = [f"__m{j}" for j in range(len(scans))]
    base = base.select("*", *[s.expr.alias(m) for s, m in zip(scans, measures)])

    local_window = Window.partitionBy(*group).orderBy(*order_cols)
    local_scans = [Scan(f"__local{j}", s.kind, F.col(m), s.inclusive)
                   for j, (s, m) in enumerate(zip(scans, measures))]
    local = base.select("*", *[_window_value(s, local_window).alias(s.name) for s in local_scans])

    totals = []
    for j, (s, m) in enumerate(zip(scans, measures)):
        col = F.col(m)
        if s.kind == "sum":
            agg = F.sum(col)
        elif s.kind == "count":
            agg = F.count(col)
        elif s.kind == "max":
            agg = F.max(col)
        else:
            agg = F.max_by(col, F.when(col.isNotNull(), F.struct(*order_cols)))
        totals.append(agg.alias(f"__total{j}"))
    bucket_totals = base.groupBy(*group).agg(*totals)

    earlier = (Window.partitionBy(*enc).orderBy("__bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    prefix_cols = []
    for j, s in enumerate(scans):
        t = F.col(f"__total{j}")
        if s.kind in ("sum", "count"):
            p = F.sum(t).over(earlier)
        elif s.kind == "max":
            p = F.max(t).over(earlier)
        else:
            p = F.last(t, ignorenulls=True).over(earlier)
        prefix_cols.append(p.alias(f"__prefix{j}"))
    prefix = bucket_totals.select(*group, *prefix_cols)

    joined = local.join(prefix, on=group, how="inner")
    out = []
    for j, s in enumerate(scans):
        loc, pre = F.col(f"__local{j}"), F.col(f"__prefix{j}")
        if s.kind == "sum":
            val = F.when(loc.isNull() & pre.isNull(), F.lit(None)).otherwise(
                F.coalesce(pre, F.lit(0)) + F.coalesce(loc, F.lit(0)))
        elif s.kind == "count":
            val = F.coalesce(pre, F.lit(0)) + loc
        elif s.kind == "max":
            val = F.greatest(pre, loc)
        else:
            val = F.coalesce(loc, pre)
        out.append(_finish(s, val))
    return joined.select(*original, *out)

"""Counting per user when one user sends a large share of all orders.

``count`` and ``sum`` are decomposable, so Spark's map-side partial
aggregation already keeps the hot user's rows off a single reducer. Salting
still matters for the key-value publishing job, which spreads the hot user's
updates over ``buckets`` state keys, and for any non-decomposable measure; the
salt is a deterministic hash of the order id, bounded by ``buckets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_USERS = ("1",)
DEFAULT_BUCKETS = 16


def salt_hot_keys(orders: DataFrame, hot_users=DEFAULT_HOT_USERS,
                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``salt``: a bucket in [0, buckets) from the order id for hot users, else 0.

    xxhash64 is stable across runs and machines, so equal order ids always
    share a bucket, and it spreads distinct ids evenly.
    """
    hot = F.col("user_id").isin(*hot_users)
    salt = F.when(hot, F.pmod(F.xxhash64(F.col("order_id")), F.lit(buckets))).otherwise(0)
    return orders.withColumn("salt", salt.cast("int"))


def salted_partial_counts(salted: DataFrame) -> DataFrame:
    """Stage one: message count per (user, salt)."""
    return salted.groupBy("user_id", "salt").agg(F.count(F.lit(1)).alias("partial_count"))


def combine_partial_counts(partials: DataFrame) -> DataFrame:
    """Stage two: add each user's partial counts into its true count."""
    return partials.groupBy("user_id").agg(
        F.sum("partial_count").cast("bigint").alias("order_count"))


def skew_safe_counts(orders: DataFrame, hot_users=DEFAULT_HOT_USERS,
                     buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """True order count per user through the two salted stages.

    The counts are kept under a text name each, so a null user counts as ``null``.
    """
    orders = orders.withColumn("user_id", F.coalesce("user_id", F.lit("null")))
    return combine_partial_counts(salted_partial_counts(salt_hot_keys(orders, hot_users, buckets)))


def counts_as_published(orders: DataFrame, hot_users=DEFAULT_HOT_USERS) -> DataFrame:
    """The over-counted numbers a running-count-then-sum pipeline publishes.

    Stage one emits running counts 1..m per salted key and stage two adds them
    all, so a salted key with m orders contributes m(m+1)/2. The hot user is
    salted by its order id; user ids are reported up to their first underscore.
    """
    salt_key = F.when(F.col("user_id").isin(*hot_users), F.col("order_id"))
    groups = orders.groupBy("user_id", salt_key.alias("salt_key")).agg(
        F.count(F.lit(1)).alias("m"))
    reported = F.coalesce(F.substring_index(F.col("user_id"), "_", 1), F.lit("null"))
    contribution = (F.col("m") * (F.col("m") + 1)) / 2
    return groups.groupBy(reported.alias("user_id")).agg(
        F.sum(contribution.cast("bigint")).cast("bigint").alias("order_count"))


def heavy_users(orders: DataFrame, share_min: float = 0.01) -> DataFrame:
    """Users sending at least ``share_min`` of all messages, with exact counts.

    The total is a scalar subquery, not a join.
    """
    total = orders.select(F.count(F.lit(1))).scalar()
    counts = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_count"))
    return (counts.where(F.col("order_count") >= F.lit(share_min) * total)
            .select("user_id", "order_count",
                    (F.col("order_count") / total).cast("double").alias("share")))


def heavy_users_approx(orders: DataFrame, threshold: float = 0.01, max_tracked: int = 10_000,
                       k: int | None = None) -> DataFrame:
    """Heavy users from one bounded-memory pass, using the ``approx_top_k`` sketch.

    The frequent-items sketch keeps at most ``max_tracked`` counters per
    partition and merges them; its count error is at most about
    ``3.5 / max_tracked`` of the total (0.00035 N by default). Null users are
    counted exactly in the same pass. Users whose estimate reaches
    ``threshold * N`` are returned, so with the default every user above 2% of
    the messages is found and none below 0.5% is.
    """
    # At most 1 / threshold users can reach it; the sketch reports a few times as many.
    k = k or min(max_tracked, max(400, int(4 / threshold)))
    summary = orders.agg(
        F.expr(f"approx_top_k(user_id, {k}, {max_tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("user_id").isNull()).alias("n_null"))
    tracked = summary.select("n", F.inline("top")).select(
        F.col("item").cast("string").alias("user_id"), F.col("count").cast("bigint").alias("c"), "n"
    ).where(F.col("user_id").isNotNull())
    nulls = summary.select(F.lit(None).cast("string").alias("user_id"),
                           F.col("n_null").alias("c"), "n")
    both = tracked.unionByName(nulls)
    return (both.where((F.col("c") > 0) & (F.col("c") >= F.lit(threshold) * F.col("n")))
            .select("user_id", F.col("c").alias("order_count"),
                    (F.col("c") / F.col("n")).cast("double").alias("share")))

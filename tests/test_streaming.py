"""Streaming jobs give the batch answers on a replay, and resume without repeating."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from sluice.sinks.kv import TableKeyValueStore
from sluice.sources.tables import read_topic
from sluice.streaming import jobs


def _replay(spark, tables_dir, table, slices=4):
    folder = tempfile.mkdtemp(prefix="replay-")
    return jobs.stage_replay(read_topic(spark, tables_dir, table, spread=False),
                             os.path.join(folder, "source"), slices), folder


def _run(query):
    query.awaitTermination(300)
    assert not query.isActive


def _numbers(line):
    return [float(x) if x not in ("null",) else x for x in line.split(",")[1:]]


def _total_rows(rows):
    return sorted((r.kind, r.group_key, r.order_num or 0, round(r.amount, 4)) for r in rows)


def test_replayed_batch_leaves_store_unchanged(spark):
    from sluice.sinks.kv import hash_records

    folder = tempfile.mkdtemp(prefix="kv-")
    store = TableKeyValueStore(spark, os.path.join(folder, "kv"))
    counts = spark.createDataFrame([("u1", 3), ("u2", 5), (None, 1)], "user_id string, n bigint")
    for _ in range(2):
        store.write(hash_records(counts, "order_cnt", "user_id", "n"), batch_id=0)
    rows = sorted((r["field"], r["value"]) for r in store.read().collect())
    assert rows == [("u1", "3"), ("u2", "5")]
    assert spark.read.parquet(os.path.join(folder, "kv")).count() == 2


def test_new_checkpoint_updates_existing_store(spark):
    from sluice.sinks.kv import hash_records

    store = TableKeyValueStore(spark, os.path.join(tempfile.mkdtemp(prefix="kv-"), "kv"))
    for checkpoint, batch_id, count in (("a", 0, 3), ("a", 1, 4), ("b", 0, 9)):
        counts = spark.createDataFrame([("u1", count)], "user_id string, n bigint")
        store.write(hash_records(counts, "order_cnt", "user_id", "n"), batch_id, checkpoint=checkpoint)
    assert [(r["field"], r["value"]) for r in store.read().collect()] == [("u1", "9")]


def test_upsert_needs_the_version_before(spark):
    from sluice.sinks.tables import read_version, upsert_version

    path = os.path.join(tempfile.mkdtemp(prefix="versions-"), "table")
    changes = spark.createDataFrame([(1, "a", False), (2, "b", False)], "id int, v string, deleted boolean")
    upsert_version(spark, changes, path, ["id"], 0)
    upsert_version(spark, changes.where("id = 2").withColumn("deleted", F.lit(True)), path, ["id"], 1)
    assert [tuple(r) for r in read_version(spark, path, 1).collect()] == [(1, "a")]
    with pytest.raises(FileNotFoundError):
        upsert_version(spark, changes, path, ["id"], 3)

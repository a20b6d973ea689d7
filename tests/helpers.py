"""Builders for small hand-made inputs, and the folders of landed test tables."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession

from sluice.schemas import TOPIC_SCHEMA

BASE_TS = dt.datetime(2025, 3, 3, 0, 0, 0)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def topic(spark: SparkSession, values: list, partition: int = 0, step_ms: int = 1000,
          keys: list | None = None) -> DataFrame:
    """A topic of the given values, one partition, in arrival order one ``step_ms`` apart."""
    rows = []
    for i, v in enumerate(values):
        text = v if (v is None or isinstance(v, str)) else json.dumps(v)
        key = keys[i] if keys else None
        rows.append((partition, i, BASE_TS + dt.timedelta(milliseconds=i * step_ms), key, text))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def collect(df: DataFrame, *order: str) -> list[dict]:
    rows = df.orderBy(*order).collect() if order else df.collect()
    return [r.asDict() for r in rows]

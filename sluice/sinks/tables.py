"""Keyed tables kept current by upserts, as versioned copy-on-write folders.

Version ``n`` of a table lives in ``<path>/version=<n>``. An upsert reads
version ``n - 1``, drops the rows whose keys changed (an anti-join, null keys
equal), adds the new rows of keys that were not deleted, and writes version
``n`` once; replaying micro-batch ``n`` finds version ``n`` committed and
leaves it as it is. With a table format that supports MERGE on the cluster, the same
upsert is one MERGE statement; this form needs only parquet.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.files import path_missing, write_once


def _version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={version}"


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame | None:
    """Version ``version`` of the table, or None if it was never written."""
    try:
        return spark.read.parquet(_version_path(path, version))
    except AnalysisException as error:
        if not path_missing(error):
            raise
        return None


def upsert_version(spark: SparkSession, changes: DataFrame, path: str, keys: list[str],
                   version: int, deleted: str = "deleted") -> DataFrame:
    """Write version ``version``: the previous version with ``changes`` applied.

    ``changes`` has one row per changed key with the new row and a boolean
    ``deleted`` column; deleted keys are removed, others replaced. Versions
    start at 0. A later one whose predecessor is missing is an error, since it
    would lose the table's other rows.
    """
    rows = changes.where(~F.col(deleted)).drop(deleted)
    previous = read_version(spark, path, version - 1) if version > 0 else None
    if version > 0 and previous is None:
        raise FileNotFoundError(f"{_version_path(path, version - 1)} is missing")
    if previous is None:
        table = rows
    else:
        changed = changes.select(*[F.col(k).alias(f"__changed_{k}") for k in keys])
        cond = [F.col(k).eqNullSafe(F.col(f"__changed_{k}")) for k in keys]
        table = previous.join(changed, cond, "left_anti").unionByName(rows)
    write_once(table, _version_path(path, version))
    return spark.read.parquet(_version_path(path, version))

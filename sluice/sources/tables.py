"""Batch readers for the landed tables, always with their fixed schema.

A table ``name`` lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
parts). Reading with an explicit schema keeps the parquet scan vectorized and
lets Catalyst prune columns and push filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.schemas import CDC_SCHEMA, TABLES, TOPIC_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known landed tables with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def spread_small_input(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread an input that has fewer scan splits than the cluster has cores.

    JSON decoding is CPU-bound. A large input already arrives in many splits
    and is left alone (no extra shuffle); a table stored as one or two row
    groups would otherwise be decoded by one or two tasks.
    """
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's own splits.
        return df
    return df.repartition(cores) if splits < cores else df


def read_topic(spark: SparkSession, tables_dir: str, topic_table: str,
               spread: bool = True) -> DataFrame:
    """A landed Kafka topic: partition, offset, broker time, key and value."""
    df = spark.read.schema(TOPIC_SCHEMA).parquet(table_path(tables_dir, topic_table))
    return spread_small_input(spark, df) if spread else df


def read_cdc(spark: SparkSession, tables_dir: str, cdc_table: str) -> DataFrame:
    """A landed change log: position, operation, capture time, before and after."""
    return spark.read.schema(CDC_SCHEMA).parquet(table_path(tables_dir, cdc_table))

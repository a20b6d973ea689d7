"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sluice.session import checkpoint_root


# Where the tables written by this process lie, as long as someone refers to them.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder path below ``spark.checkpoint.dir``.

    Where that setting is missing, a local session gets a temporary folder; a
    cluster session raises, since executors would not share such a folder.
    """
    try:
        root = checkpoint_root(spark)
    except ValueError:
        if not spark.conf.get("spark.master", "").startswith("local["):
            raise
        root = tempfile.gettempdir()
    return f"{root}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch folder and read it back."""
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned; nothing may read them any more."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` followed by the columns that ``fields`` declares."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])

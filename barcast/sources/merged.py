"""Merged tables kept as a sequence of immutable snapshots.

Each merge writes a complete new snapshot folder (``snapshot=<n>``) and
readers take the newest one, so a reader never sees a half-written merge and
a failed merge leaves the previous snapshot in place. The newest snapshot is
the one with the highest number that has Spark's ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def snapshots(spark: SparkSession, path: str, committed: bool = True) -> list[int]:
    """Snapshot numbers of the table at ``path``, ascending: the committed
    ones, or with ``committed=False`` every folder, including any left by a
    merge that failed before committing."""
    fs, root, jvm = _hadoop_fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("snapshot="):
            continue
        if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_merged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest snapshot, or an empty table with ``schema``."""
    found = snapshots(spark, path)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/snapshot={found[-1]}")


def write_merged(merged: DataFrame, path: str) -> int:
    """Write ``merged`` as the next snapshot and return its number. Numbers
    skip folders of failed merges, which readers never see."""
    found = snapshots(merged.sparkSession, path, committed=False)
    number = (found[-1] + 1) if found else 1
    merged.write.mode("errorifexists").parquet(f"{path}/snapshot={number}")
    return number

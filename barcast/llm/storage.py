"""Intermediate tables in the folder that driver and executors share."""

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from barcast.session import shared_dir

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def store(table: DataFrame, name: str) -> DataFrame:
    """Writes a table below ``spark.checkpoint.dir`` and returns it read back.

    Later steps start from the files, so a lost executor costs at most the
    tasks of one step, and random or unordered steps aren't run twice.
    """
    spark = table.sparkSession
    path = f"{shared_dir(spark)}/barcast-llm/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    stored = spark.read.schema(table.schema).parquet(path)
    _folders[stored] = path
    return stored


def discard(*tables: DataFrame) -> None:
    """Deletes tables that :func:`store` returned, once nothing reads them any more.

    Spark deletes the shuffle files of finished steps when the driver's memory is
    collected, which a large heap delays until disks are full; so that is done too.
    """
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
    if tables:
        tables[0].sparkSession._jvm.System.gc()

"""Session helpers: a UTC session for tools and tests, and scratch folders.

Jobs never assume the caller's time zone, ANSI mode or shuffle partition
count; every time expression in ``barcast.functions`` is written so that its
result does not depend on the session time zone.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(app_name: str = "barcast", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for.

    AQE stays on so joins whose small side turns out to be small at run time
    become broadcast joins, skewed shuffle partitions are split, and small
    shuffle partitions are coalesced. Streaming state (the alignment join and
    the minute windows) lives in RocksDB, off the JVM heap, with changelog
    checkpointing so each micro-batch uploads only what changed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the time of a block."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). Only a
    local-mode session without the setting gets a fresh temporary folder, as
    in tests.
    """
    base = _configured_checkpoint_dir(spark)
    if base:
        try:
            context_dir = spark.sparkContext.getCheckpointDir()
        except Exception:
            context_dir = None
        if not context_dir:
            # DataFrame.checkpoint() needs the context's folder too.
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "their checkpoints and intermediate tables")
    base = tempfile.mkdtemp(prefix="barcast-")
    spark.sparkContext.setCheckpointDir(base)
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/barcast/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path

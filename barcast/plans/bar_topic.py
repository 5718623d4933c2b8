"""Jobs over the bar topic: decode, validate, lateness, merge, select."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast import schemas
from barcast.operators import bars, messages
from barcast.session import new_run_dir
from barcast.sources import tables
from barcast.sources.merged import read_merged, write_merged

DEFAULT_SYMBOLS = ("ZQ9XK",)


def read_bar_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.BAR_MESSAGES).select("msg_id", "published_at", "value")


def decode_bar_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded to typed bar columns, bad fields null."""
    return messages.decode_bar_messages(read_bar_messages(spark, tables_dir))


def validate_bar_messages(spark: SparkSession, tables_dir: str,
                          quarantine_path: str | None = None) -> DataFrame:
    """Classify every message; write the defective ones, with their original
    value and status, to the quarantine table. Returns ``msg_id, status``.

    Messages are decoded once: the classification is written partitioned by
    status, keeping ``value`` only on defective rows, and the quarantine
    table is copied from the non-ok partitions alone.
    """
    classified = messages.message_status(read_bar_messages(spark, tables_dir))
    run_dir = new_run_dir(spark, "validate")
    staged = f"{run_dir}/statuses"
    (classified.select("msg_id", "published_at",
                       F.when(F.col("status") != "ok", F.col("value")).alias("value"), "status")
     .write.mode("errorifexists").partitionBy("status").parquet(staged))
    result = spark.read.parquet(staged)
    quarantine_path = quarantine_path or f"{run_dir}/quarantine"
    (result.where(F.col("status") != "ok").select("msg_id", "published_at", "status", "value")
     .write.mode("append").parquet(quarantine_path))
    return result.select("msg_id", "status")


def late_arrival_report(spark: SparkSession, tables_dir: str, delay_seconds: int = 600) -> DataFrame:
    """How far each message's bar time lags the newest bar time published
    before it, and whether that exceeds the watermark delay."""
    decoded = decode_bar_messages(spark, tables_dir)
    return messages.late_arrival_report(decoded, delay_seconds)


def upsert_bar_table(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge all decoded messages into the bar table at ``table_path`` (a new
    one by default) and return the merged table."""
    table_path = table_path or new_run_dir(spark, "bar-table")
    decoded = decode_bar_messages(spark, tables_dir)
    existing = read_merged(spark, table_path, schemas.BAR_TABLE)
    write_merged(bars.merge_bars(decoded, existing), table_path)
    return read_merged(spark, table_path, schemas.BAR_TABLE)


def daily_bars(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """The merged bars rolled up to one bar per symbol and trading day."""
    return bars.daily_bars(upsert_bar_table(spark, tables_dir, table_path))


def filter_symbols(spark: SparkSession, tables_dir: str,
                   symbols: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """Decoded bars of the given symbols, by exact text match."""
    decoded = decode_bar_messages(spark, tables_dir)
    return messages.filter_symbols(decoded, symbols).select("msg_id", "symbol", "bar_ts", "close")

"""The input tables, stored as ``<tables_dir>/<name>.parquet``.

Callers select only the columns they use so Catalyst prunes the scan; filters
on typed columns are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BAR_MESSAGES = "bar_messages"
QUOTE_FEEDS = "quote_feeds"
QUOTE_RESPONSES = "quote_responses"
PRICE_HISTORY = "price_history"
MODEL_REGISTRY = "model_registry"
SYMBOL_LOCATIONS = "symbol_locations"
FORECAST_DOCS = "forecast_docs"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))

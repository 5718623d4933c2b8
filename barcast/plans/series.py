"""Jobs over one price series per symbol, merged from every source of bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast import schemas
from barcast.functions.times import utc_date
from barcast.operators import bars, elastic_net, ingest, scoring
from barcast.plans import bar_topic, dashboard, forecasting, ingestion, training
from barcast.session import new_run_dir
from barcast.sources.merged import read_merged, write_merged


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed bars of history lines, API responses and the topic."""
    history = training.parse_history_csv(spark, tables_dir)
    responses = ingest.typed_bars(ingestion.flatten_responses(spark, tables_dir))
    messages = bar_topic.decode_bar_messages(spark, tables_dir)
    columns = [f.name for f in schemas.PRICE_SERIES.fields]
    every = [
        history.withColumns({"bar_ts": F.timestamp_seconds("time_s"), "source": F.lit("history"),
                             "source_id": F.col("line_id"), "received_at": F.lit(None).cast("timestamp")}),
        responses.withColumns({"source": F.lit("response"), "source_id": F.col("response_id"),
                               "received_at": F.col("fetched_at")}),
        messages.withColumns({"source": F.lit("message"), "source_id": F.col("msg_id"),
                              "received_at": F.col("published_at")}),
    ]
    history, responses, messages = [part.select(*columns) for part in every]
    return history.unionByName(responses).unionByName(messages)


def merge_bar_sources(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the complete bars of all sources into the price series at ``table_path`` (a
    new one by default): per symbol and bar time the version received last."""
    table_path = table_path or new_run_dir(spark, "price-series")
    existing = read_merged(spark, table_path, schemas.PRICE_SERIES)
    write_merged(bars.merge_sources(_candidates(spark, tables_dir).unionByName(existing)), table_path)
    return read_merged(spark, table_path, schemas.PRICE_SERIES)


def walk_forward(series: DataFrame, step: dt.timedelta = scoring.BAR_INTERVAL, min_rows: int = 2) -> DataFrame:
    """Per symbol and date, the error that a model trained on all earlier dates would
    have had in forecasting the next close (``rmse``), and that of repeating the last
    close (``naive_rmse``).

    All models come from one moments row per symbol and date, so no bar is read again
    for a later date and years of history cost one pass.
    """
    later = series.select("symbol", (F.col("bar_ts") - F.lit(step)).alias("bar_ts"), F.col("close").alias("label"))
    examples = series.select("symbol", "bar_ts", *schemas.FEATURES).join(later, ["symbol", "bar_ts"])
    missed = F.col("close") - F.col("label")
    daily = examples.groupBy("symbol", utc_date(F.col("bar_ts") + F.lit(step)).alias("bar_date")).agg(
        *elastic_net.moment_columns(schemas.FEATURES, "label", prefix="test_"),
        F.sqrt(F.avg(missed * missed)).alias("naive_rmse"))
    moments = elastic_net.earlier_moments(daily, len(schemas.FEATURES)).where(F.col("n") >= min_rows)
    keys = ["symbol", "bar_date", "n", "test_n", "naive_rmse"]
    return elastic_net.errors_from_moments(moments, schemas.FEATURES, keys).select(
        "symbol", "bar_date", F.col("n").alias("n_train"), F.col("test_n").alias("n_test"), "rmse", "naive_rmse")


def walk_forward_backtest(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Replay the past day by day over the merged series: train each symbol's model on
    all earlier days, then forecast the day."""
    return walk_forward(merge_bar_sources(spark, tables_dir, table_path))


def fill_missing_documents(spark: SparkSession, tables_dir: str, documents_path: str | None = None,
                           table_path: str | None = None) -> DataFrame:
    """Catch up after an outage: forecast every bar of the merged series and append the
    documents that the index lacks. Existing documents stay as they are."""
    series = merge_bar_sources(spark, tables_dir, table_path)
    scored = scoring.score_by_symbol(series, forecasting.latest_models(spark, tables_dir), "source_id")
    locations = forecasting.read_locations(spark, tables_dir)
    index = dashboard.read_forecast_docs(spark, tables_dir).select("symbol", "original_timestamp", "location")
    return forecasting.write_documents(
        spark, lambda at: scoring.missing_documents(scored, locations, index, "source_id", at),
        documents_path, reused=scored)

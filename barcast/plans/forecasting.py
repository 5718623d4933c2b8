"""Forecast jobs: models, scoring, alignment and forecast documents."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import scoring
from barcast.plans import bar_topic
from barcast.session import new_run_dir, shared_dir
from barcast.sources import tables
from barcast.sources.documents import append_documents, read_documents


def latest_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol text, its newest usable registry model, coefficients split out."""
    registry = tables.read_table(spark, tables_dir, tables.MODEL_REGISTRY)
    return scoring.latest_models(registry)


def read_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.SYMBOL_LOCATIONS).select("symbol", "location")


def score_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded bar scored with its own symbol's latest model."""
    decoded = bar_topic.decode_bar_messages(spark, tables_dir)
    return scoring.score_by_symbol(decoded, latest_models(spark, tables_dir))


def align_previous_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored bar with the forecast made by its symbol's bar one
    interval (5 minutes) earlier.

    The scored bars feed both sides of the self-join, so they are
    checkpointed (written under the shared ``spark.checkpoint.dir``) and the
    messages are decoded once; the checkpoint also cuts the lineage.
    """
    shared_dir(spark)
    scored = score_by_symbol(spark, tables_dir).checkpoint(eager=True)
    return scoring.align_previous_forecast(scored)


def run_time() -> dt.datetime:
    """The run's processing time, truncated to the milliseconds documents keep."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def write_documents(spark: SparkSession, docs_of, documents_path: str | None,
                    reused: DataFrame | None = None) -> DataFrame:
    """Append the documents of one run and return exactly those documents.

    ``docs_of(processed_at)`` builds the documents with one fixed processing
    time for the run; the appended rows are read back from the run's own
    partition, so nothing is computed again.
    ``reused`` (the scored bars, read by both sides of the alignment
    self-join) is persisted for the write, so the messages are decoded and
    scored once; lost cached blocks are recomputed from lineage.
    """
    documents_path = documents_path or f"{new_run_dir(spark, 'documents')}/stocks"
    processed = run_time()
    docs = docs_of(F.lit(processed).cast("timestamp"))
    if reused is not None:
        reused.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run = append_documents(docs, documents_path)
    finally:
        if reused is not None:
            reused.unpersist()
    return read_documents(spark, documents_path, run)


def _documents_of_bars(spark: SparkSession, tables_dir: str, bars: DataFrame, id_col: str,
                       documents_path: str | None) -> DataFrame:
    scored = scoring.score_by_symbol(bars, latest_models(spark, tables_dir), id_col)
    locations = read_locations(spark, tables_dir)
    return write_documents(
        spark, lambda at: scoring.documents_from_scored(scored, locations, id_col, processed_at=at),
        documents_path, reused=scored)


def forecast_documents(spark: SparkSession, tables_dir: str,
                       documents_path: str | None = None) -> DataFrame:
    """Bar messages to forecast documents: score, pair with the forecast made
    one bar earlier, fan out to locations, append to the document table."""
    decoded = bar_topic.decode_bar_messages(spark, tables_dir)
    return _documents_of_bars(spark, tables_dir, decoded, "msg_id", documents_path)


def daily_forecast_skill(spark: SparkSession, tables_dir: str,
                         bar_table_path: str | None = None) -> DataFrame:
    """Per symbol and day, whether the forecasts beat repeating the last close:
    a falling ``skill`` shows that a model needs retraining."""
    merged = bar_topic.upsert_bar_table(spark, tables_dir, bar_table_path)
    return scoring.daily_skill(scoring.score_by_symbol(merged, latest_models(spark, tables_dir)))


def forecast_from_bar_table(spark: SparkSession, tables_dir: str,
                            documents_path: str | None = None,
                            bar_table_path: str | None = None) -> DataFrame:
    """Forecast documents from the merged bar table: one final version per
    bar instead of every raw message."""
    merged = bar_topic.upsert_bar_table(spark, tables_dir, bar_table_path)
    return _documents_of_bars(spark, tables_dir, merged, "msg_id", documents_path)


def feed_forecast_documents(spark: SparkSession, tables_dir: str,
                            documents_path: str | None = None,
                            topic_path: str | None = None) -> DataFrame:
    """From collector batches to documents: publish the cleaned records as
    bar messages, decode them as the scoring job does, score, align with the
    earlier forecast, add locations and append the documents."""
    from barcast.operators.messages import decode_bar_messages
    from barcast.plans.ingestion import publish_feed_batches

    published = publish_feed_batches(spark, tables_dir, topic_path)
    decoded = decode_bar_messages(published.select("msg_id", "published_at", "value"))
    return _documents_of_bars(spark, tables_dir, decoded, "msg_id", documents_path)


def backfill_forecast_documents(spark: SparkSession, tables_dir: str,
                                documents_path: str | None = None) -> DataFrame:
    """Forecast documents for the history period, from history lines."""
    from barcast.plans.training import parse_history_csv

    typed = parse_history_csv(spark, tables_dir).where(F.col("time_s").isNotNull())
    bars = typed.withColumn("bar_ts", F.timestamp_seconds("time_s"))
    return _documents_of_bars(spark, tables_dir, bars, "line_id", documents_path)

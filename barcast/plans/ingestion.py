"""Ingestion jobs: collector batches and API responses to bar messages,
the replay timeline, history CSV export and the response bar table.

Publishing writes the rows once to the topic folder, with the JSON message
in ``value`` beside the row's columns and ``msg_id``/``published_at`` as the
bar topic carries them; consumers of the topic read ``value`` only (the
column is pruned from the scan), and the job's result is read back from the
same files instead of being recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast import schemas
from barcast.functions.messages import message_id
from barcast.operators import bars, ingest
from barcast.plans import bar_topic
from barcast.session import new_run_dir
from barcast.sources import files, tables
from barcast.sources.merged import read_merged, write_merged


def _publish(rows: DataFrame, id_col: str, pos_col: str, topic_path: str) -> DataFrame:
    """Append bar messages to the topic as a run of their own, and return only
    that run's rows."""
    published = rows.select(
        "*",
        message_id(F.col(id_col), F.col(pos_col)).alias("msg_id"),
        F.current_timestamp().alias("published_at"),
        F.encode(ingest.bar_messages_of(rows), "UTF-8").alias("value"))
    run_path = f"{topic_path}/run={uuid.uuid4().hex}"
    published.write.parquet(run_path)
    return rows.sparkSession.read.parquet(run_path)


def publish_feed_batches(spark: SparkSession, tables_dir: str, topic_path: str | None = None,
                         source_tz: str = "UTC") -> DataFrame:
    """Publish the records of all posted batches and return the messages of
    this run with the records' columns; see :func:`ingest_feed_batches`."""
    topic_path = topic_path or f"{new_run_dir(spark, 'feed-topic')}/bar_topic"
    feeds = tables.read_table(spark, tables_dir, tables.QUOTE_FEEDS).select("batch_id", "body")
    records = ingest.unpack_feed_batches(feeds, source_tz)
    return _publish(records, "batch_id", "record_pos", topic_path)


def ingest_feed_batches(spark: SparkSession, tables_dir: str, topic_path: str | None = None,
                        source_tz: str = "UTC") -> DataFrame:
    """Unpack posted record batches, rename the numbered fields, parse the
    event time (wall time of ``source_tz``) and publish one bar message per
    record. Returns the records of this run, whatever the topic holds."""
    published = publish_feed_batches(spark, tables_dir, topic_path, source_tz)
    return published.select(*ingest.FEED_COLUMNS)


def extract_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event-time parse of every collector record."""
    feeds = tables.read_table(spark, tables_dir, tables.QUOTE_FEEDS).select("batch_id", "body")
    return ingest.extract_event_time(ingest.unpack_feed_batches(feeds))


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.QUOTE_RESPONSES) \
        .select("response_id", "file_name", "fetched_at", "body")


def flatten_responses(spark: SparkSession, tables_dir: str, source_tz: str = "UTC") -> DataFrame:
    return ingest.flatten_responses(read_responses(spark, tables_dir), source_tz)


def ingest_quote_responses(spark: SparkSession, tables_dir: str, topic_path: str | None = None,
                           source_tz: str = "UTC") -> DataFrame:
    """Flatten landed API responses to bars (bar times as wall time of
    ``source_tz``) and publish them as bar messages."""
    topic_path = topic_path or f"{new_run_dir(spark, 'response-topic')}/bar_topic"
    flat = flatten_responses(spark, tables_dir, source_tz)
    return _publish(flat, "response_id", "entry_pos", topic_path).select(*ingest.FLAT_RESPONSE_COLUMNS)


def time_of_day_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay slot (HHMM) of every flattened API bar."""
    return ingest.time_of_day_key(flatten_responses(spark, tables_dir))


def group_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay timeline: bars of all symbols per time-of-day slot."""
    return ingest.group_timeline(flatten_responses(spark, tables_dir))


def group_timeline_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay timeline per date and time-of-day slot."""
    return ingest.group_timeline(flatten_responses(spark, tables_dir), by_date=True)


def export_history_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Land API bars as headered history CSV, one folder per symbol, and
    return the rows as read back from the written files."""
    path = path or f"{new_run_dir(spark, 'history-csv')}/history"
    rows = ingest.history_rows(flatten_responses(spark, tables_dir))
    files.write_history_csv(rows, path)
    back = files.read_history_csv(spark, path)
    return back.select(F.regexp_replace("file_name", r"_history\.csv$", "").alias("symbol"),
                       *schemas.HISTORY_CSV_COLUMNS)


def upsert_response_bars(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge typed API bars into the response bar table (latest fetch wins)."""
    table_path = table_path or new_run_dir(spark, "response-bars")
    typed = ingest.typed_bars(flatten_responses(spark, tables_dir))
    existing = read_merged(spark, table_path, schemas.RESPONSE_BAR_TABLE)
    write_merged(bars.merge_response_bars(typed, existing), table_path)
    return read_merged(spark, table_path, schemas.RESPONSE_BAR_TABLE)


def republish_missing_bars(spark: SparkSession, tables_dir: str, topic_path: str | None = None) -> DataFrame:
    """Check the bar topic against the landed API responses, and publish again the bars
    that it lacks or holds in an older version. Returns the status of every API bar."""
    run_dir = new_run_dir(spark, "republish")
    columns = ["symbol", "bar_ts", "fetched_at", "response_id", "entry_pos", *schemas.BAR_FIELDS]
    timed = flatten_responses(spark, tables_dir).where(F.col("bar_ts").isNotNull())
    api_bars = bars.latest_version(timed, ["symbol", "bar_ts"], ["fetched_at", "response_id"], columns)
    compared = ingest.compare_with_topic(api_bars, bar_topic.upsert_bar_table(spark, tables_dir))
    compared.write.parquet(f"{run_dir}/statuses")
    compared = spark.read.parquet(f"{run_dir}/statuses")
    wanted = compared.where(F.col("status").isin("missing", "newer")).drop("msg_id", "status")
    _publish(wanted, "response_id", "entry_pos", topic_path or f"{run_dir}/bar_topic")
    return compared.select("symbol", "bar_ts", "status", "response_id", "msg_id")


def replay_responses_to_feed(spark: SparkSession, tables_dir: str, feeds_path: str | None = None) -> DataFrame:
    """Replay landed API responses into the collector: one batch of raw records per bar
    time over all symbols, posted in time order, which :func:`ingest_feed_batches` reads."""
    feeds_path = feeds_path or f"{new_run_dir(spark, 'replay')}/quote_feeds.parquet"
    records = ingest.replay_records(flatten_responses(spark, tables_dir))
    (ingest.record_batches(records)
     .select("batch_id", F.current_timestamp().alias("received_at"), F.lit("replay").alias("source"), "body")
     .orderBy("batch_id").write.mode("append").parquet(feeds_path))
    return records

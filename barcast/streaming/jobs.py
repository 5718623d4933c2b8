"""Streaming jobs. Each starts a query on a checkpoint, waits for it to
finish the available input (``availableNow``) and returns what its sink
holds, read as a batch table."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast import schemas
from barcast.functions.messages import encode_bar_message, message_id
from barcast.operators import bars, ingest, messages, scoring
from barcast.plans.forecasting import latest_models
from barcast.session import new_run_dir, setting
from barcast.sources import tables
from barcast.sources.broadcast import maybe_broadcast
from barcast.sources.documents import append_documents, ensure_document_table, read_documents
from barcast.sources.merged import read_merged, write_merged
from barcast.sources.models import path_exists
from barcast.streaming.topics import read_bar_topic, read_feed_batches, read_response_files

WATERMARK = "10 minutes"
BAR_INTERVAL = dt.timedelta(minutes=5)
CLOSING_TIME = "2900-01-01 00:00:00"


class StreamRun:
    """Folders of one streaming run: sink(s) and checkpoint.

    A sink and its checkpoint belong together, as a checkpoint used with another
    sink would skip input; so both are given or neither."""

    def __init__(self, spark: SparkSession, name: str, sink: str | None = None,
                 checkpoint: str | None = None):
        if (sink is None) != (checkpoint is None):
            raise ValueError("give both the sink and its checkpoint, or neither")
        base = new_run_dir(spark, f"stream-{name}") if sink is None else None
        self.sink = sink or f"{base}/sink"
        self.checkpoint = checkpoint or f"{base}/checkpoint"


def _run(writer, trigger: dict | None, state_partitions: int | None = None) -> None:
    """Start and wait. ``state_partitions`` fixes the number of state (and
    shuffle) partitions of a new query; it is recorded in the checkpoint at
    the first start and kept on restarts, so choose it for the data the
    stream will grow to. The session setting is restored once the query has
    started (a running query works on its own copy of the session)."""
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if state_partitions:
        spark = SparkSession.getActiveSession()
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
        try:
            query = writer.start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    else:
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, run: StreamRun, trigger: dict | None, partition_by=None,
               output_mode: str = "append", state_partitions: int | None = None) -> None:
    writer = (df.writeStream.format("parquet").outputMode(output_mode)
              .option("path", run.sink).option("checkpointLocation", run.checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run(writer, trigger, state_partitions)


def _static_models(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Latest models written once when the query starts; the stream joins
    this snapshot, so registry changes take effect on restart."""
    path = f"{path}/start-{uuid.uuid4().hex[:12]}"
    latest_models(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return maybe_broadcast(spark.read.parquet(path))


def _static_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    locs = tables.read_table(spark, tables_dir, tables.SYMBOL_LOCATIONS).select("symbol", "location")
    return maybe_broadcast(locs.where(F.col("symbol").isNotNull()))


def read_bar_table_stream(spark: SparkSession, bars_path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The decoded bar table written by :func:`stream_decode_bars`, as a
    stream. Downstream streams that use the bars more than once (both sides
    of the alignment join) read these columns instead of parsing the topic's
    JSON again."""
    reader = spark.readStream.schema(schemas.DECODED_BAR)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(bars_path)


def _decoded(spark, tables_dir, topic_path, max_files_per_trigger, bars_path=None):
    if bars_path:
        return read_bar_table_stream(spark, bars_path, max_files_per_trigger)
    return messages.decode_bar_messages(_topic(spark, tables_dir, topic_path, max_files_per_trigger))


def _topic(spark, tables_dir, topic_path, max_files_per_trigger):
    return read_bar_topic(spark, topic_path or tables.table_path(tables_dir, tables.BAR_MESSAGES),
                          max_files_per_trigger=max_files_per_trigger)


def stream_decode_bars(spark: SparkSession, tables_dir: str, sink: str | None = None,
                       checkpoint: str | None = None, topic_path: str | None = None,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Decode the bar topic as a stream into a bar table (append, exactly once)."""
    run = StreamRun(spark, "decode", sink, checkpoint)
    decoded = messages.decode_bar_messages(_topic(spark, tables_dir, topic_path, max_files_per_trigger))
    _file_sink(decoded, run, trigger)
    return spark.read.schema(schemas.DECODED_BAR).parquet(run.sink)


def stream_validate_messages(spark: SparkSession, tables_dir: str, sink: str | None = None,
                             checkpoint: str | None = None, topic_path: str | None = None,
                             max_files_per_trigger: int | None = None,
                             trigger: dict | None = None) -> DataFrame:
    """Classify streamed messages; defective ones go to a quarantine sink.

    Each micro-batch writes both outputs under its batch id with overwrite,
    so a replayed batch rewrites the same files instead of adding copies.
    """
    run = StreamRun(spark, "validate", sink, checkpoint)
    classified = messages.message_status(_topic(spark, tables_dir, topic_path, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("msg_id", "status").write.mode("overwrite") \
            .parquet(f"{run.sink}/statuses/batch={batch_id}")
        batch.where(F.col("status") != "ok").select("msg_id", "published_at", "status", "value") \
            .write.mode("overwrite").parquet(f"{run.sink}/quarantine/batch={batch_id}")

    _run(classified.writeStream.foreachBatch(write_batch).option("checkpointLocation", run.checkpoint),
         trigger)
    return spark.read.parquet(f"{run.sink}/statuses").select("msg_id", "status")


def read_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/quarantine").select("msg_id", "published_at", "status", "value")


def _scored_stream(spark, tables_dir, run, topic_path, max_files_per_trigger):
    models = _static_models(spark, tables_dir, f"{run.checkpoint}-models")
    decoded = messages.decode_bar_messages(_topic(spark, tables_dir, topic_path, max_files_per_trigger))
    usable = decoded.where(F.col("symbol").isNotNull() & F.col("bar_ts").isNotNull())
    joined = usable.join(models.drop("version"), "symbol")
    return joined.select("msg_id", "symbol", "bar_ts", "close", "model_id",
                         scoring.linear_forecast().alias("forecast"))


def stream_score(spark: SparkSession, tables_dir: str, sink: str | None = None,
                 checkpoint: str | None = None, topic_path: str | None = None,
                 max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Score streamed bars with per-symbol models loaded once at start."""
    run = StreamRun(spark, "score", sink, checkpoint)
    _file_sink(_scored_stream(spark, tables_dir, run, topic_path, max_files_per_trigger), run, trigger)
    return spark.read.parquet(run.sink)


def stream_join_locations(spark: SparkSession, tables_dir: str, sink: str | None = None,
                          checkpoint: str | None = None, topic_path: str | None = None,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Streamed scored bars repeated once per location of their symbol."""
    run = StreamRun(spark, "locations", sink, checkpoint)
    scored = _scored_stream(spark, tables_dir, run, topic_path, max_files_per_trigger)
    located = scored.join(_static_locations(spark, tables_dir), "symbol") \
        .select("msg_id", "symbol", "bar_ts", "location", "close", "forecast")
    _file_sink(located, run, trigger)
    return spark.read.parquet(run.sink)


def align_stream(scored: DataFrame, watermark: str = WATERMARK,
                 step: dt.timedelta = BAR_INTERVAL) -> DataFrame:
    """Stateful stream form of the previous-forecast pairing.

    A watermarked left outer stream-stream join of the scored bars with the
    scored bars shifted forward by ``step`` (the shift happens before the
    right side's watermark). Matches are emitted at once; a bar without a
    match is emitted with a null prediction once the watermark passes it.
    Bars behind the watermark are dropped on both sides.
    """
    left = scored.withWatermark("bar_ts", watermark)
    right = (scored.select(F.col("symbol").alias("_p_symbol"),
                           (F.col("bar_ts") + F.lit(step)).alias("_p_ts"),
                           F.col("msg_id").alias("prev_msg_id"),
                           F.col("forecast").alias("prediction"))
             .withWatermark("_p_ts", watermark))
    cond = (F.col("symbol") == F.col("_p_symbol")) & (F.col("bar_ts") == F.col("_p_ts"))
    return left.join(right, cond, "leftOuter") \
        .select("msg_id", "symbol", "bar_ts", "close", "prev_msg_id", "prediction")


def stream_align_forecast(spark: SparkSession, tables_dir: str, sink: str | None = None,
                          checkpoint: str | None = None, topic_path: str | None = None,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None,
                          watermark: str = WATERMARK,
                          state_partitions: int | None = None) -> DataFrame:
    """The previous-forecast pairing on the bar stream (watermarked join)."""
    run = StreamRun(spark, "align", sink, checkpoint)
    scored = _scored_stream(spark, tables_dir, run, topic_path, max_files_per_trigger)
    _file_sink(align_stream(scored, watermark), run, trigger, state_partitions=state_partitions)
    return spark.read.parquet(run.sink)


def close_bar_topic(spark: SparkSession, tables_dir: str, topic_path: str) -> None:
    """End a finite bar topic: publish a bar far in the future, for a symbol with a model.

    It moves the watermark past every real bar, so the next run of an aligning stream
    releases all bars that wait for a forecast. The bar itself keeps waiting and gives no
    row. Bars published after it are dropped as late."""
    symbol = latest_models(spark, tables_dir).where(F.col("symbol").isNotNull()).agg(F.min("symbol").alias("symbol"))
    price = F.lit("0")
    value = encode_bar_message(F.lit(CLOSING_TIME).cast("timestamp"), price, price, price, price, price, F.col("symbol"))
    symbol.select(F.lit(-1).cast("long").alias("msg_id"), F.current_timestamp().alias("published_at"),
                  F.encode(value, "UTF-8").alias("value")).write.mode("append").parquet(topic_path)


def stream_drop_late(spark: SparkSession, tables_dir: str, sink: str | None = None,
                     checkpoint: str | None = None, topic_path: str | None = None,
                     max_files_per_trigger: int | None = None, trigger: dict | None = None,
                     watermark: str = WATERMARK,
                     state_partitions: int | None = None) -> DataFrame:
    """The aligned stream with bars behind the event-time watermark dropped
    on both join sides; returns the rows that got through. The number of
    dropped rows is reported by the query's progress
    (``numRowsDroppedByWatermark``)."""
    return stream_align_forecast(spark, tables_dir, sink, checkpoint, topic_path,
                                 max_files_per_trigger, trigger, watermark, state_partitions)


def _documents_stream(spark, tables_dir, run, decoded, watermark):
    models = _static_models(spark, tables_dir, f"{run.checkpoint}-models")
    usable = decoded.where(F.col("symbol").isNotNull() & F.col("bar_ts").isNotNull())
    scored = usable.join(models.drop("version"), "symbol").select(
        "msg_id", "symbol", "bar_ts", "close", "model_id", scoring.linear_forecast().alias("forecast"))
    aligned = scoring.document_fields(align_stream(scored, watermark))
    located = aligned.join(_static_locations(spark, tables_dir), "symbol")
    return located.withColumn("processed_at", F.current_timestamp())


def _stream_name(spark: SparkSession, run: StreamRun) -> str:
    """A name that stays with the checkpoint, made at the stream's first batch."""
    path = f"{run.checkpoint}-name"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(f"stream-{uuid.uuid4().hex}",)], "name string") \
            .write.mode("overwrite").parquet(path)
    return spark.read.schema("name string").parquet(path).first()["name"]


def _as_documents(located: DataFrame) -> DataFrame:
    return scoring.to_documents(located, F.col("processed_at"))


def stream_forecast_documents(spark: SparkSession, tables_dir: str, sink: str | None = None,
                              checkpoint: str | None = None, topic_path: str | None = None,
                              max_files_per_trigger: int | None = None, trigger: dict | None = None,
                              watermark: str = WATERMARK,
                              state_partitions: int | None = None,
                              bars_path: str | None = None) -> DataFrame:
    """The forecast job on the bar topic as a stream: decode, score, align
    with a watermark on both sides, add locations, append documents to the table
    at ``sink``, which batch jobs may share. Returns all documents in it.

    With ``bars_path`` the stream reads the decoded bar table written by
    :func:`stream_decode_bars` instead of the topic, so the JSON is parsed
    once upstream rather than once per join side."""
    run = StreamRun(spark, "documents", sink, checkpoint)
    decoded = _decoded(spark, tables_dir, topic_path, max_files_per_trigger, bars_path)
    docs = _as_documents(_documents_stream(spark, tables_dir, run, decoded, watermark))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark turns adaptive execution off in streams with state. Without it the write isn't
        # rebalanced, and each state partition leaves a small file for every date.
        with setting(batch.sparkSession, "spark.sql.adaptive.enabled", "true"):
            append_documents(batch, run.sink, run=f"{_stream_name(batch.sparkSession, run)}-{batch_id}")

    _run(docs.writeStream.foreachBatch(append_batch).option("checkpointLocation", run.checkpoint),
         trigger, state_partitions)
    ensure_document_table(spark, run.sink)
    return read_documents(spark, run.sink)


def stream_minute_series(spark: SparkSession, tables_dir: str, sink: str | None = None,
                         checkpoint: str | None = None, topic_path: str | None = None,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None,
                         watermark: str = WATERMARK,
                         state_partitions: int | None = None,
                         bars_path: str | None = None) -> DataFrame:
    """Per-minute latest real and predicted values kept current as aligned
    documents stream in: one-minute tumbling windows of bar time, emitted
    when the watermark closes them."""
    run = StreamRun(spark, "minute-series", sink, checkpoint)
    decoded = _decoded(spark, tables_dir, topic_path, max_files_per_trigger, bars_path)
    located = _documents_stream(spark, tables_dir, run, decoded, watermark)
    real = F.max(F.struct("processed_at", "bar_ts", "close")).getField("close")
    predicted = F.max(F.when(F.col("prediction").isNotNull(),
                             F.struct("processed_at", "bar_ts", "prediction"))).getField("prediction")
    series = (located.groupBy("symbol", F.window("bar_ts", "1 minute"))
              .agg(real.alias("real"), predicted.alias("predicted"))
              .select("symbol", F.col("window.start").alias("minute"), "real", "predicted"))
    _file_sink(series, run, trigger, state_partitions=state_partitions)
    return spark.read.parquet(run.sink)


def _publish_records(records: DataFrame) -> DataFrame:
    return records.select(
        "*",
        message_id(F.col("batch_id"), F.col("record_pos")).alias("msg_id"),
        F.current_timestamp().alias("published_at"),
        F.encode(ingest.bar_messages_of(records), "UTF-8").alias("value"))


def stream_ingest_feeds(spark: SparkSession, tables_dir: str, sink: str | None = None,
                        checkpoint: str | None = None, feeds_path: str | None = None,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Collector batches as a stream, published as bar messages to a topic
    folder (the sink), one per record."""
    run = StreamRun(spark, "ingest-feeds", sink, checkpoint)
    feeds = read_feed_batches(spark, feeds_path or tables.table_path(tables_dir, tables.QUOTE_FEEDS),
                              max_files_per_trigger)
    _file_sink(_publish_records(ingest.unpack_feed_batches(feeds)), run, trigger)
    return spark.read.parquet(run.sink).select(*ingest.FEED_COLUMNS)


def stream_response_files(spark: SparkSession, landing_path: str, sink: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """API response files picked up as they land, each once, and their bars published
    as bar messages to a topic folder (the sink). Returns all bars published so far."""
    run = StreamRun(spark, "response-files", sink, checkpoint)
    responses = read_response_files(spark, landing_path, max_files_per_trigger)
    flat = ingest.flatten_responses(responses, keep=("file_name", "file_path"))
    published = flat.select(
        "*", F.xxhash64("file_path", "entry_pos").alias("msg_id"), F.current_timestamp().alias("published_at"),
        F.encode(ingest.bar_messages_of(flat), "UTF-8").alias("value"))
    # Spark lists the new files with a task for each, up to 10,000; a few per core do.
    tasks = str(4 * spark.sparkContext.defaultParallelism)
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", tasks):
        _file_sink(published, run, trigger)
    return spark.read.parquet(run.sink).select("file_name", "symbol", "bar_ts", *schemas.BAR_FIELDS)


def stream_feed_to_documents(spark: SparkSession, tables_dir: str, sink: str | None = None,
                             checkpoint: str | None = None, feeds_path: str | None = None,
                             max_files_per_trigger: int | None = None, trigger: dict | None = None,
                             watermark: str = WATERMARK,
                             state_partitions: int | None = None) -> DataFrame:
    """The deployed chain: collector batches to bar messages (one query, a
    topic folder), then the streaming forecast job on that topic. The topic and
    the progress of both queries are kept below ``checkpoint``, so a later call
    goes on where the last one stopped."""
    run = StreamRun(spark, "feed-documents", sink, checkpoint)
    topic = f"{run.checkpoint}/bar_topic"
    stream_ingest_feeds(spark, tables_dir, topic, f"{run.checkpoint}/ingest",
                        feeds_path, max_files_per_trigger, trigger)
    return stream_forecast_documents(spark, tables_dir, run.sink,
                                     f"{run.checkpoint}/documents", topic, max_files_per_trigger,
                                     trigger, watermark, state_partitions)


def stream_upsert_bars(spark: SparkSession, tables_dir: str, table_path: str | None = None,
                       checkpoint: str | None = None, topic_path: str | None = None,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Merge every micro-batch of decoded bar messages into the bar table.

    The merge keeps, per (symbol, bar_ts), the latest published version; it
    is idempotent, so a replayed micro-batch changes nothing.
    """
    run = StreamRun(spark, "upsert", table_path, checkpoint)
    decoded = messages.decode_bar_messages(_topic(spark, tables_dir, topic_path, max_files_per_trigger))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        existing = read_merged(batch.sparkSession, run.sink, schemas.BAR_TABLE)
        write_merged(bars.merge_bars(batch, existing), run.sink)

    _run(decoded.writeStream.foreachBatch(merge_batch).option("checkpointLocation", run.checkpoint),
         trigger)
    return read_merged(spark, run.sink, schemas.BAR_TABLE)

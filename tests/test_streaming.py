"""Streams equal their batch form, survive restarts, and apply the
watermark as staged arrivals show."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barcast.operators import messages
from barcast.streaming import jobs

T0 = dt.datetime(2025, 6, 2, 10, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def message(msg_id, minutes, close, symbol="AAA"):
    seconds = at(minutes).replace(tzinfo=dt.timezone.utc).timestamp()
    value = json.dumps({"@timestamp": seconds, "open": str(close), "high": str(close), "low": str(close),
                        "close": str(close), "volume": "1", "symbol": symbol}).encode()
    return (msg_id, at(0), value)


@pytest.fixture()
def model_tables(spark, tmp_path):
    tables = tmp_path / "tables"
    spark.createDataFrame([(1, "AAA", 1, 1.0, [0.0, 0.0, 0.0, 1.0], ["open", "high", "low", "close"], at(0))],
                          "model_id long, symbol string, version int, intercept double, "
                          "coefficients array<double>, feature_names array<string>, created_at timestamp") \
        .write.parquet(str(tables / "model_registry.parquet"))
    spark.createDataFrame([("AAA", "9q9hr")], "symbol string, location string") \
        .write.parquet(str(tables / "symbol_locations.parquet"))
    return str(tables)


def land(spark, path, rows):
    spark.createDataFrame(rows, "msg_id long, published_at timestamp, value binary") \
        .coalesce(1).write.mode("append").parquet(path)


def test_staged_arrivals_follow_the_watermark(spark, tmp_path, model_tables):
    topic, sink, ckpt = str(tmp_path / "topic"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    runs = [[(1, 0), (2, 5), (3, 15)], [(4, 40)], [(5, 20), (6, 45)], [(7, 55)], [(8, 120)]]
    out = None
    for run in runs:
        land(spark, topic, [message(i, m, 100.0 + m) for i, m in run])
        out = jobs.stream_align_forecast(spark, model_tables, sink, ckpt, topic_path=topic,
                                         watermark="10 minutes")
    got = {r.bar_ts: r.prediction for r in out.collect()}
    assert got == {at(0): None, at(5): 101.0, at(15): None, at(45): 141.0, at(40): None, at(55): None}


def test_stream_decode_equals_batch_across_restarts(spark, tmp_path, tables_root):
    import os
    source = os.path.join(tables_root, "sf0.001", "bar_messages.parquet")
    msgs = spark.read.parquet(source).select("msg_id", "published_at", "value")
    topic, sink, ckpt = str(tmp_path / "topic"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for lo, hi in ((0, 500), (500, 1000), (1000, 10 ** 12)):
        msgs.where((F.col("msg_id") >= lo) & (F.col("msg_id") < hi)).coalesce(1) \
            .write.mode("append").parquet(topic)
        out = jobs.stream_decode_bars(spark, "unused", sink, ckpt, topic_path=topic, max_files_per_trigger=1)
    out = jobs.stream_decode_bars(spark, "unused", sink, ckpt, topic_path=topic)
    batch = messages.decode_bar_messages(msgs)
    assert out.count() == batch.count() == out.select("msg_id").distinct().count()
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0


def test_stream_upsert_replay_changes_nothing(spark, tmp_path, tables_root):
    import os
    from barcast.operators import bars
    source = os.path.join(tables_root, "sf0.001", "bar_messages.parquet")
    msgs = spark.read.parquet(source).select("msg_id", "published_at", "value")
    topic, table, ckpt = str(tmp_path / "topic"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    msgs.where("msg_id % 2 = 0").coalesce(1).write.mode("append").parquet(topic)
    msgs.where("msg_id % 2 = 1").coalesce(1).write.mode("append").parquet(topic)
    out = jobs.stream_upsert_bars(spark, "unused", table, ckpt, topic_path=topic, max_files_per_trigger=1)
    expect = bars.merge_bars(messages.decode_bar_messages(msgs))
    assert out.exceptAll(expect).count() == 0 and expect.exceptAll(out).count() == 0
    replay = jobs.stream_upsert_bars(spark, "unused", table, str(tmp_path / "ckpt2"), topic_path=topic)
    assert replay.exceptAll(expect).count() == 0 and expect.exceptAll(replay).count() == 0


def test_minute_series_takes_the_last_processed_revision(spark, tmp_path, model_tables):
    topic, sink, ckpt = str(tmp_path / "topic"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    runs = [[message(1, 0, 100.0)],
            [message(2, 0, 105.0), message(3, 5, 110.0)],
            [message(4, 120, 200.0)]]
    out = None
    for rows in runs:
        land(spark, topic, rows)
        out = jobs.stream_minute_series(spark, model_tables, sink, ckpt, topic_path=topic)
    got = {r.minute: (r.real, r.predicted) for r in out.collect()}
    # The model forecasts close + 1; the 10:05 bar pairs with both 10:00 versions.
    assert got[at(0)] == (105.0, None)
    assert got[at(5)] == (110.0, 106.0)
    assert at(120) not in got


def test_state_partitions_apply_to_the_query_only(spark, tmp_path, model_tables):
    topic = str(tmp_path / "topic")
    land(spark, topic, [message(1, 0, 100.0), message(2, 5, 101.0), message(3, 60, 102.0)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = jobs.stream_align_forecast(spark, model_tables, str(tmp_path / "sink"), str(tmp_path / "ckpt"),
                                     topic_path=topic, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert {r.bar_ts: r.prediction for r in out.collect()} == {at(0): None, at(5): 101.0}
    import os
    parts = [n for n in os.listdir(tmp_path / "ckpt" / "state" / "0") if n.isdigit()]
    assert sorted(parts) == ["0", "1", "2"]


def test_forecast_stream_from_decoded_bar_table(spark, tmp_path, tables_root):
    import os
    tables_dir = os.path.join(tables_root, "sf0.001")
    bars = str(tmp_path / "bars")
    jobs.stream_decode_bars(spark, tables_dir, bars, str(tmp_path / "ckpt-bars"))
    from_topic = jobs.stream_forecast_documents(spark, tables_dir, str(tmp_path / "a"), str(tmp_path / "ca"))
    from_bars = jobs.stream_forecast_documents(spark, tables_dir, str(tmp_path / "b"), str(tmp_path / "cb"),
                                               bars_path=bars)
    left = from_topic.drop("processing_timestamp")
    right = from_bars.drop("processing_timestamp")
    assert left.count() == right.count() > 0
    assert left.exceptAll(right).count() == 0


def test_forecast_stream_equals_batch_but_for_bars_inside_the_watermark(spark, tmp_path, tables_root):
    import os
    from barcast.plans import forecasting
    tables_dir = os.path.join(tables_root, "sf0.001")
    streamed = jobs.stream_forecast_documents(spark, tables_dir, str(tmp_path / "s"), str(tmp_path / "c"))
    batch = forecasting.forecast_documents(spark, tables_dir, str(tmp_path / "b"))
    s = streamed.drop("processing_timestamp")
    b = batch.drop("processing_timestamp")
    assert s.exceptAll(b).count() == 0
    held = b.exceptAll(s)
    newest = b.agg(F.max("original_timestamp")).first()[0]
    limit = (dt.datetime.strptime(newest, "%Y-%m-%dT%H:%M:%S.%fZ") - dt.timedelta(minutes=10)) \
        .strftime("%Y-%m-%dT%H:%M:%S.000Z")
    assert held.where(F.col("prediction").isNotNull() | (F.col("original_timestamp") < limit)).count() == 0


def test_feed_stream_goes_on_from_its_checkpoint(spark, tmp_path, tables_root):
    import os
    tables_dir = os.path.join(tables_root, "sf0.001")
    args = spark, tables_dir, str(tmp_path / "docs"), str(tmp_path / "checkpoint")
    first = jobs.stream_feed_to_documents(*args).count()
    assert jobs.stream_feed_to_documents(*args).count() == first > 0


def test_a_sink_needs_its_checkpoint(spark, tmp_path, tables_root):
    import pytest
    for only in ({"sink": str(tmp_path / "s")}, {"checkpoint": str(tmp_path / "c")}):
        with pytest.raises(ValueError):
            jobs.stream_decode_bars(spark, tables_root, **only)


def test_streamed_documents_of_a_date_share_a_file(spark, tmp_path, model_tables):
    topic, sink = str(tmp_path / "topic"), tmp_path / "sink"
    land(spark, topic, [message(i, 5 * i + 1440 * day, 100.0) for day in range(3) for i in range(12)])
    documents = jobs.stream_forecast_documents(spark, model_tables, str(sink), str(tmp_path / "ckpt"), topic_path=topic)
    assert documents.where("prediction is not null").count() == 33
    for run in sink.glob("run=*"):
        assert all(len(list(date.glob("*.parquet"))) == 1 for date in run.glob("bar_date=*"))

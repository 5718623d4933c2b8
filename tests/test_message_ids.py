"""Records of batches and responses are published whatever the size of their ids."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barcast.functions.messages import message_id
from barcast.plans import forecasting, ingestion
from barcast.streaming import jobs

LARGE = 2 ** 62
T0 = dt.datetime(2025, 6, 2, 10, 0)


@pytest.fixture()
def tables(spark, tmp_path):
    """Made-up tables with two bars of one symbol, in batches and responses with large ids."""
    root = str(tmp_path / "tables")
    prices = {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"}
    times = ["2025-06-02 10:00:00", "2025-06-02 10:05:00"]
    batches = [(LARGE + i, T0, "made up", json.dumps([{**prices, "symbol": "AAA", "event_time": t}])) for i, t in enumerate(times)]
    series = json.dumps({"Time Series (5min)": {t: prices for t in times}})
    written = {
        "quote_feeds": (batches, "batch_id long, received_at timestamp, source string, body string"),
        "quote_responses": ([(LARGE, "AAA_1.json", T0, series)],
                            "response_id long, file_name string, fetched_at timestamp, body string"),
        "bar_messages": ([], "msg_id long, published_at timestamp, value binary"),
        "model_registry": ([(1, "AAA", 1, 1.0, [0.0, 0.0, 0.0, 1.0], T0)], "model_id long, symbol string, version int, "
                           "intercept double, coefficients array<double>, created_at timestamp"),
        "symbol_locations": ([("AAA", "9q9hr")], "symbol string, location string")}
    for name, (rows, schema) in written.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_ids_rise_in_publish_order_and_are_never_shared(spark):
    records = [(1, 0), (1, 999_999), (1, 1_000_000), (2, 0), (LARGE, 0), (LARGE, 1), (LARGE + 1, 0)]
    rows = spark.createDataFrame(records, "id long, pos int").select(message_id(F.col("id"), F.col("pos"))).collect()
    ids = [r[0] for r in rows]
    assert len(set(ids)) == len(ids) and [ids[0], ids[1], ids[3]] == [1_000_000, 1_999_999, 2_000_000]


def test_batches_with_large_ids_are_published(spark, tables):
    assert {r.batch_id for r in ingestion.ingest_feed_batches(spark, tables).collect()} == {LARGE, LARGE + 1}


def test_documents_of_batches_with_large_ids(spark, tables):
    documents = forecasting.feed_forecast_documents(spark, tables).orderBy("original_timestamp").collect()
    assert [d.prediction for d in documents] == [None, 2.0]


def test_responses_with_large_ids_are_published(spark, tables):
    assert ingestion.ingest_quote_responses(spark, tables).count() == 2


def test_missing_bars_of_responses_with_large_ids_are_published(spark, tables, tmp_path):
    topic = str(tmp_path / "topic")
    assert [r.status for r in ingestion.republish_missing_bars(spark, tables, topic).collect()] == ["missing"] * 2
    assert spark.read.parquet(topic).select("msg_id").distinct().count() == 2


def test_streamed_batches_with_large_ids_are_published(spark, tables):
    assert jobs.stream_ingest_feeds(spark, tables).count() == 2


def test_streamed_documents_of_batches_with_large_ids(spark, tables):
    assert [d.prediction for d in jobs.stream_feed_to_documents(spark, tables).collect()] == [2.0]

"""Jobs that compare, replay or gather what was landed: each result is checked by
feeding it to the job that reads it."""

import os

import pytest
from pyspark.sql import functions as F

from barcast import schemas
from barcast.operators import ingest
from barcast.plans import ingestion
from barcast.streaming import jobs


@pytest.fixture()
def odd(tables_root):
    return os.path.join(tables_root, "odd")


def same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_nothing_is_missing_once_bars_are_republished(spark, odd, tmp_path):
    topic, tables = str(tmp_path / "topic"), str(tmp_path / "tables")
    first = ingestion.republish_missing_bars(spark, odd, topic).cache()
    wanted = first.where("status in ('missing', 'newer')")
    messages = spark.read.option("recursiveFileLookup", "true").parquet(topic).select("msg_id", "published_at", "value")
    assert messages.count() == wanted.count() > 0
    spark.read.parquet(f"{odd}/quote_responses.parquet").write.parquet(f"{tables}/quote_responses.parquet")
    spark.read.parquet(f"{odd}/bar_messages.parquet").select(messages.columns).union(messages) \
        .write.parquet(f"{tables}/bar_messages.parquet")
    again = ingestion.republish_missing_bars(spark, tables)
    assert again.where("status in ('missing', 'newer')").isEmpty() and again.count() == first.count()


def test_status_of_bars_against_the_topic(spark):
    api = spark.createDataFrame(
        [("A", i, 5, 1, 0, close, "1", "1", "1", volume) for i, (close, volume) in
         enumerate([("1", "2"), ("1", "2"), ("1", "2"), ("1", "2"), ("x", "2"), ("NaN", "2"), ("1", None), ("1.0", "2")])],
        "symbol string, bar_ts int, fetched_at int, response_id long, entry_pos int, open string, high string, "
        "low string, close string, volume string")
    held = [(0, 9, 1.0), (1, 4, 3.0), (2, 5, float("nan")), (7, 9, 1.0)]
    topic = spark.createDataFrame([("A", t, 7, at, price, 1.0, 1.0, 1.0, 2) for t, at, price in held],
                                  "symbol string, bar_ts int, msg_id long, published_at int, open double, high double, "
                                  "low double, close double, volume int")
    found = ingest.compare_with_topic(api, topic).orderBy("bar_ts").collect()
    assert [r.status for r in found] == ["same", "newer", "older", "missing", *["incomplete"] * 3, "same"]


def test_replayed_batches_give_every_bar_back(spark, odd, tmp_path):
    feeds = str(tmp_path / "feeds")
    replayed = ingestion.replay_responses_to_feed(spark, odd, feeds)
    posted = spark.read.parquet(feeds)
    back = ingest.unpack_feed_batches(posted)
    columns = ["bar_ts", "record_pos", "symbol", "event_time", *schemas.BAR_FIELDS]
    assert same(back.select(columns), replayed.select(columns))
    assert posted.count() == replayed.select("bar_ts").distinct().count() > 0


def test_response_files_are_read_once_between_runs(spark, odd, tmp_path):
    responses = spark.read.parquet(f"{odd}/quote_responses.parquet").orderBy("response_id").limit(12)
    run = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    rows = responses.select("response_id", "file_name", "body").collect()
    for part in (rows[:5], rows[5:]):
        for number, name, body in part:
            folder = tmp_path / "landing" / str(number)
            folder.mkdir(parents=True)
            (folder / name).write_text(body.replace("},", "},\n"), newline="")
        published = jobs.stream_response_files(spark, *run)
    columns = ["symbol", "bar_ts", *schemas.BAR_FIELDS]
    assert same(published.select(columns), ingest.flatten_responses(responses).select(columns))
    assert jobs.stream_response_files(spark, *run).count() == published.count() > 0
    assert spark.read.parquet(run[1]).where(F.col("value").isNull()).isEmpty()

"""Hand-built cases: labels, alignment, interpolation, bad input, merges."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barcast import schemas
from barcast.operators import bars, history, ingest, messages, reports, scoring

T0 = dt.datetime(2025, 6, 2, 10, 0)


def ts(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def bar_message(seconds, close, symbol="AAA", **extra):
    body = {"@timestamp": seconds, "open": str(close), "high": str(close), "low": str(close),
            "close": str(close), "volume": "100", "symbol": symbol}
    body.update(extra)
    return json.dumps(body).encode()


def epoch(t):
    return t.replace(tzinfo=dt.timezone.utc).timestamp()


def messages_df(spark, rows):
    return spark.createDataFrame(
        [(i + 1, ts(0), value) for i, value in enumerate(rows)],
        "msg_id long, published_at timestamp, value binary")


def test_decode_keeps_fields_and_nulls_bad_ones(spark):
    rows = [
        bar_message(epoch(ts(0)), 100.0),
        b'{"@timestamp": "1748858400.0", "open": "1", "high": "1", "low": "1", "close": "1", "symbol": "AAA"}',
        b'{"@timestamp": 1748858400.0, "open": "1.5", "clo',
        bar_message(epoch(ts(5)), 1.0, volume="12.7"),
        bar_message(epoch(ts(5)), 1.0, volume="3000000000"),
        bar_message(epoch(ts(5)), 1.0, symbol=" aaa "),
        b'{"@timestamp": 1748858400.0, "open": "NaN", "high": "x", "low": "", "volume": "7"}',
        b"[1, 2]",
    ]
    out = {r.msg_id: r for r in messages.decode_bar_messages(messages_df(spark, rows)).collect()}
    assert out[1].symbol == "AAA" and out[1].bar_ts == ts(0) and out[1].close == 100.0
    assert out[2].bar_ts is None and out[2].symbol == "AAA" and out[2].close == 1.0
    assert all(out[3][c] is None for c in ("symbol", "bar_ts", "open", "close", "volume"))
    assert out[4].volume is None and out[5].volume is None
    assert out[6].symbol == " aaa "
    assert out[7].open != out[7].open and out[7].high is None and out[7].low is None
    assert out[7].symbol is None and out[7].volume == 7
    assert out[8].symbol is None and out[8].bar_ts is None
    status = dict(messages.message_status(messages_df(spark, rows)).select("msg_id", "status").collect())
    assert status == {1: "ok", 2: "no_time", 3: "malformed", 4: "bad_volume", 5: "bad_volume",
                      6: "ok", 7: "no_symbol", 8: "malformed"}


def test_worked_example_alignment_and_documents(spark):
    # One symbol, 5-minute step, a model forecasting close + 1; no 10:10 bar.
    bars_df = spark.createDataFrame(
        [(1, "AAA", ts(0), 100.0), (2, "AAA", ts(5), 102.0), (3, "AAA", ts(15), 101.0)],
        "msg_id long, symbol string, bar_ts timestamp, close double") \
        .withColumns({"open": F.lit(0.0), "high": F.lit(0.0), "low": F.lit(0.0)})
    models = spark.createDataFrame([("AAA", 7, 1, 1.0, 0.0, 0.0, 0.0, 1.0)],
                                   "symbol string, model_id long, version int, intercept double, "
                                   "c_open double, c_high double, c_low double, c_close double")
    scored = scoring.score_by_symbol(bars_df, models)
    aligned = {r.msg_id: r.prediction for r in scoring.align_previous_forecast(scored).collect()}
    assert aligned == {1: None, 2: 101.0, 3: None}
    locations = spark.createDataFrame([("AAA", "9q9hr"), ("AAA", "9yzvk"), ("AAA", "u2edh"), ("BBB", "c23pj")],
                                      "symbol string, location string")
    docs = scoring.forecast_documents(bars_df, models, locations,
                                      processed_at=F.lit(ts(20)).cast("timestamp")).collect()
    assert len(docs) == 9
    d = [r for r in docs if r.original_timestamp == "2025-06-02T10:05:00.000Z"]
    assert len(d) == 3 and all(r.difference == -1.0 for r in d)
    assert {r.processing_timestamp for r in docs} == {"2025-06-02T10:20:00.000Z"}


def test_repeated_bars_pair_m_by_n(spark):
    rows = [(1, "A", ts(0), 1.0), (2, "A", ts(0), 2.0), (3, "A", ts(5), 3.0), (4, "A", ts(5), 4.0)]
    scored = spark.createDataFrame(rows, "msg_id long, symbol string, bar_ts timestamp, forecast double") \
        .withColumn("close", F.col("forecast"))
    out = scoring.align_previous_forecast(scored).where(F.col("bar_ts") == ts(5)).collect()
    assert len(out) == 4


def test_labels_previous_and_next(spark):
    lines = spark.createDataFrame(
        [(1, "AAA_history.csv", "2025-06-02 10:00:00", "100", "100", "100", "100", "1"),
         (2, "AAA_history.csv", "2025-06-02 10:05:00", "102", "102", "102", "102", "1"),
         (3, "AAA_history.csv", "2025-06-03 10:15:00", "101", "101", "101", "101", "1"),
         (4, "AAA_history.csv", "2025-06-03 10:20:00", "x", "1", "1", "1", "1"),
         (5, "AAA_history.csv", "2025-13-03 10:20:00", "5", "5", "5", "5", "1")],
        "line_id long, file_name string, time string, open string, high string, low string, "
        "close string, volume string")
    typed = history.type_history(lines)
    prev = {r.line_id: r.label for r in history.label_examples(typed, "previous").collect()}
    nxt = {r.line_id: r.label for r in history.label_examples(typed, "next").collect()}
    assert prev == {2: 100.0, 3: 102.0}
    assert nxt == {1: 102.0, 2: 101.0}


def test_interpolation_fills_inner_minutes(spark):
    rows = [("A", ts(0), 100.0, None), ("A", ts(5), 102.0, 1.0)]
    typed = spark.createDataFrame(
        [(f"d{i}", "stocks", s, t, "9q9hr", c, p, ts(30), None) for i, (s, t, c, p) in enumerate(rows)],
        "doc_id string, index_name string, symbol string, bar_ts timestamp, location string, "
        "close double, prediction double, processed_at timestamp, difference double")
    filled = reports.fill_empty_buckets(typed, ts(0), ts(6))
    assert filled.count() == 7
    out = {r.minute: r for r in reports.interpolate_gaps(filled).collect()}
    assert [round(out[ts(m)].real, 9) for m in range(1, 5)] == [100.4, 100.8, 101.2, 101.6]
    assert all(out[ts(m)].real_filled for m in range(1, 5))
    assert out[ts(6)].real is None and not out[ts(6)].real_filled
    assert out[ts(2)].predicted is None and not out[ts(2)].predicted_filled


def test_geohash_cell_centres(spark):
    df = spark.createDataFrame([("A", "9q9hr"), ("A", "u09tg"), ("A", "abc"), ("A", ""), ("A", None)],
                               "symbol string, location string")
    out = {r.location: r for r in reports.decode_locations(df).collect()}
    assert round(out["9q9hr"].lat, 5) == 37.33154 and round(out["9q9hr"].lon, 5) == -122.01416
    assert round(out["u09tg"].lat, 5) == 48.84521 and round(out["u09tg"].lon, 5) == 2.26318
    assert not out["abc"].valid and out["abc"].lat is None
    assert not out[""].valid and not out[None].valid


def test_viewport_wraps_longitudes(spark):
    points = spark.createDataFrame([("a", 10.0, 170.0), ("b", 10.0, -170.0), ("c", 10.0, 0.0)],
                                   "doc_id string, lat double, lon double")
    kept = {r.doc_id for r in reports.filter_map_bounds(points, 0, 20, 160, 200).collect()}
    assert kept == {"a", "b"}


def test_merge_is_idempotent_and_batch_free(spark):
    rows = [(1, ts(0), "A", ts(0), 1.0), (2, ts(1), "A", ts(0), 2.0), (3, ts(1), "A", ts(5), None),
            (4, ts(1), "A", ts(0), 3.0)]
    decoded = spark.createDataFrame(rows, "msg_id long, published_at timestamp, symbol string, "
                                          "bar_ts timestamp, close double") \
        .withColumns({"open": F.lit(1.0), "high": F.lit(1.0), "low": F.lit(1.0),
                      "volume": F.lit(1).cast("int")})
    once = bars.merge_bars(decoded)
    twice = bars.merge_bars(decoded, once)
    split = bars.merge_bars(decoded.where("msg_id > 2"), bars.merge_bars(decoded.where("msg_id <= 2")))
    expect = sorted(tuple(r) for r in once.collect())
    assert sorted(tuple(r) for r in twice.collect()) == expect
    assert sorted(tuple(r) for r in split.collect()) == expect
    assert {r.bar_ts: r.msg_id for r in once.collect()} == {ts(0): 4, ts(5): 3}


def test_split_depends_only_on_seed_symbol_time(spark):
    df = spark.range(5000).select(F.lit("S").alias("symbol"), (F.col("id") * 300).alias("time_s"))
    flags = df.select(history.split_flag(7, F.col("symbol"), F.col("time_s")).alias("t"))
    share = flags.where("t").count() / 5000
    assert 0.17 <= share <= 0.23
    again = df.repartition(7).select("time_s", history.split_flag(7, F.col("symbol"), F.col("time_s")).alias("t"))
    first = dict(df.select("time_s", history.split_flag(7, F.col("symbol"), F.col("time_s"))).collect())
    assert dict(again.collect()) == first


def test_feed_records_unpack_and_event_time(spark):
    body = json.dumps([
        {"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": "1.5", "5. volume": "9",
         "symbol": "AAA", "event_time": "2025-06-02 10:00:00"},
        {"1. open": "1", "2. high": "2", "3. low": "0.5", "4. close": "x",
         "symbol": " aaa", "event_time": "2025-06-02  10:00:00"},
        {"symbol": "B", "event_time": "2025-06-02T10:00:00"},
    ])
    feeds = spark.createDataFrame([(1, body), (2, body), (3, "[{\"1. open\""), (4, "[]")],
                                  "batch_id long, body string")
    recs = ingest.unpack_feed_batches(feeds).orderBy("batch_id", "record_pos").collect()
    assert len(recs) == 6
    assert recs[0].bar_ts == ts(0) and recs[0].open == "1" and recs[0].volume == "9"
    assert recs[1].bar_ts is None and recs[1].volume is None and recs[1].symbol == " aaa"
    assert recs[2].bar_ts is None


def test_response_flatten_uses_file_symbol(spark):
    body = json.dumps({"Meta Data": {"2. Symbol": "aaa"}, "Time Series (5min)": {
        "2025-06-02 10:05:00": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1"},
        "2025-06-02 10:00:00": {"1. open": "2", "2. high": "2", "3. low": "2", "4. close": "2",
                                "5. volume": "5"}}})
    responses = spark.createDataFrame(
        [(1, "AAA_20250602T100500_1.json", ts(6), body),
         (2, "AAA_20250602T101000_2.json", ts(11), json.dumps({"Note": "limit"}))],
        "response_id long, file_name string, fetched_at timestamp, body string")
    flat = ingest.flatten_responses(responses).collect()
    assert len(flat) == 2 and {r.symbol for r in flat} == {"AAA"}
    assert {r.bar_ts: r.volume for r in flat} == {ts(5): None, ts(0): "5"}
    slots = {r.slot for r in ingest.time_of_day_key(ingest.flatten_responses(responses)).collect()}
    assert slots == {1000, 1005}


def test_latest_models_rules(spark):
    reg = spark.createDataFrame(
        [(1, "A", 1, 0.0, [1.0, 2.0, 3.0, 4.0], ts(0)), (2, "A", 2, 0.0, [1.0, 2.0, 3.0], ts(1)),
         (3, "A", 2, 0.0, [1.0, None, 3.0, 4.0], ts(2)), (4, "a", 1, 0.0, [1.0, 1.0, 1.0, 1.0], ts(0)),
         (5, "B", 1, 0.0, [1.0, 1.0, 1.0, 1.0], ts(0)), (6, "B", 1, 0.0, [1.0, 1.0, 1.0, 1.0], ts(0))],
        "model_id long, symbol string, version int, intercept double, coefficients array<double>, "
        "created_at timestamp")
    out = {r.symbol: r.model_id for r in scoring.latest_models(reg).collect()}
    assert out == {"A": 1, "a": 4, "B": 6}


def test_scale_difference_range_and_ties(spark):
    docs = spark.createDataFrame([("a", 0.0), ("b", 1.0), ("c", None)], "doc_id string, difference double")
    out = {r.doc_id: r.scaled for r in reports.scale_difference(docs).collect()}
    assert out == {"a": 1.0, "b": 0.0, "c": None}
    same = spark.createDataFrame([("a", 2.0), ("b", 2.0)], "doc_id string, difference double")
    assert {r.scaled for r in reports.scale_difference(same).collect()} == {0.5}


def test_schemas_are_seven_documents_fields():
    assert schemas.DOCUMENT_COLUMNS == ("symbol", "original_timestamp", "location", "close",
                                         "prediction", "processing_timestamp", "difference")


def test_chunked_running_max_equals_brute_force(spark):
    import random
    from barcast.operators.ordered import running_max_before
    rng = random.Random(5)
    ids = rng.sample(range(1, 400), 120)
    rows = [(i, ts(rng.randint(0, 500))) for i in ids]
    df = spark.createDataFrame(rows, "msg_id long, bar_ts timestamp")
    got = {r.msg_id: r.running_max for r in running_max_before(df, "msg_id", "bar_ts", "running_max",
                                                              chunk_size=7).collect()}
    ordered = sorted(rows)
    expect, best = {}, None
    for i, t in ordered:
        expect[i] = best
        best = t if best is None or t > best else best
    assert got == expect


def test_chunked_labels_equal_one_window(spark):
    import random
    from pyspark.sql import Window
    from barcast.operators.ordered import neighbour_value
    rng = random.Random(9)
    rows = [(i, rng.choice(["A", "B", "C"]), rng.randint(0, 40) * 3600 * 6, float(rng.randint(1, 9)))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id long, symbol string, t long, v double")
    order = [F.col("t"), F.col("v"), F.col("id")]
    for direction, fn in (("previous", F.lag), ("next", F.lead)):
        got = neighbour_value(df, ["symbol"], F.floor(F.col("t") / 86400), order, F.col("v"), "n", direction)
        expect = df.withColumn("n", fn("v").over(Window.partitionBy("symbol").orderBy(*order)))
        assert sorted(map(tuple, got.select("id", "n").collect())) == \
            sorted(map(tuple, expect.select("id", "n").collect()))


def test_source_time_zone_converts_exchange_wall_time(spark):
    from barcast.functions.times import parse_bar_time
    df = spark.createDataFrame([("2025-06-09 09:30:00",), ("2025-01-09 09:30:00",), ("bad",)], "t string")
    out = [r.ts for r in df.select(parse_bar_time(F.col("t"), "US/Eastern").alias("ts")).collect()]
    assert out == [dt.datetime(2025, 6, 9, 13, 30), dt.datetime(2025, 1, 9, 14, 30), None]
    utc = [r.ts for r in df.select(parse_bar_time(F.col("t")).alias("ts")).collect()]
    assert utc[0] == dt.datetime(2025, 6, 9, 9, 30)


def test_every_copy_of_a_bar_is_paired(spark):
    # Made-up copies: 40 republishes of one bar at 10:00 and 3 bars at 10:05.
    rows = [(i, "A", ts(0), float(i)) for i in range(40)] + [(100 + i, "A", ts(5), 1.0) for i in range(3)] \
        + [(200, "B", ts(5), 2.0)]
    scored = spark.createDataFrame(rows, "msg_id long, symbol string, bar_ts timestamp, forecast double") \
        .withColumn("close", F.col("forecast"))
    pairs = {(r.msg_id, r.prev_msg_id) for r in scoring.align_previous_forecast(scored).collect()}
    expected = {(i, None) for i in range(40)} | {(200, None)}
    assert pairs == expected | {(100 + i, j) for i in range(3) for j in range(40)}


def test_one_bad_message_spoils_only_itself(spark):
    # Made up: bytes that are not UTF-8, epoch nanoseconds, Java type suffixes.
    rows = [b'{"symbol": "\xff\xfe"}', bar_message(epoch(ts(0)) * 1e9, 1.0),
            bar_message(epoch(ts(0)), 2.0).replace(b'"close": "2.0"', b'"close": "1d"'),
            bar_message(epoch(ts(5)), 3.0)]
    got = messages.decode_bar_messages(messages_df(spark, rows)).orderBy("msg_id").collect()
    assert got[0].symbol is None and got[0].bar_ts is None
    assert got[1].bar_ts is None and got[1].close == 1.0
    assert got[2].close is None and got[2].low == 2.0
    assert got[3].close == 3.0 and got[3].bar_ts == ts(5)


def test_only_arrays_of_records_are_unpacked(spark):
    feeds = spark.createDataFrame([(1, '{"symbol": "A"}'), (2, ' [null, {"symbol": "B"}]')],
                                  "batch_id long, body string")
    got = ingest.unpack_feed_batches(feeds).collect()
    assert [(r.batch_id, r.record_pos, r.symbol) for r in got] == [(2, 1, "B")]


def test_each_publishing_run_returns_its_own_rows(spark, tmp_path):
    from barcast.plans import ingestion
    body = json.dumps([{"symbol": "A", "event_time": "2025-06-02 10:00:00"}])
    spark.createDataFrame([(1, body)], "batch_id long, body string") \
        .write.parquet(str(tmp_path / "quote_feeds.parquet"))
    for _ in range(2):
        run = ingestion.ingest_feed_batches(spark, str(tmp_path), str(tmp_path / "topic"))
        assert run.count() == 1
    assert spark.read.parquet(str(tmp_path / "topic")).count() == 2


BAR = ('"open": "1", "high": "2", "low": "1", "close": "2", "volume": "3", "symbol": "A"')


@pytest.mark.parametrize("text, decodes", [
    ('{"@timestamp": 0, %s}' % BAR, True),
    (' {"@timestamp": 0, %s} \n' % BAR, True),
    ('{"@timestamp": 0, "note": "a } b", %s}' % BAR, True),
    ('{"@timestamp": 0, "extra": {"@timestamp": "q"}, %s}' % BAR, True),
    ('{"@timestamp": 0, %s}garbage' % BAR, False),
    ('{"@timestamp": 0, %s}{"@timestamp": 0, %s}' % (BAR, BAR), False),
    ('{"@timestamp": 0, %s}, 5' % BAR, False),
    (('{"@timestamp": 0, %s}' % BAR).replace('"', "'"), False),
])
def test_only_one_strict_json_object_is_a_message(spark, text, decodes):
    rows = spark.createDataFrame([(1, None, bytearray(text.encode()))], "msg_id long, published_at timestamp, value binary")
    row = messages.decode_bar_messages(rows).first()
    assert (row.symbol, row.bar_ts is not None, row.close) == (("A", True, 2.0) if decodes else (None, False, None))
    assert messages.message_status(rows).first().status == ("ok" if decodes else "malformed")


@pytest.mark.parametrize("after, quote, rows", [("", '"', 1), (" ", '"', 1), ("junk", '"', 0), ("[]", '"', 0), ("", "'", 0)])
def test_bodies_with_more_than_one_json_value_give_no_rows(spark, after, quote, rows):
    record = '{"1. open": "1", "symbol": "A", "event_time": "2025-06-02 10:00:00"}'
    feed = f"[{record}]".replace('"', quote) + after
    series = ('{"Time Series (5min)": {"2025-06-02 10:00:00": %s}}' % record).replace('"', quote) + after
    feeds = spark.createDataFrame([(1, feed)], "batch_id long, body string")
    responses = spark.createDataFrame([(1, "A_x.json", None, series)],
                                      "response_id long, file_name string, fetched_at timestamp, body string")
    assert ingest.unpack_feed_batches(feeds).count() == rows
    assert ingest.flatten_responses(responses).count() == rows

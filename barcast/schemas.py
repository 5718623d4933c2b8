"""Schemas of the messages, records, tables and documents the jobs exchange."""

from pyspark.sql import types as T

# A bar message on the topic: event time as epoch seconds (a JSON number),
# prices and volume as text, and the symbol.
BAR_MESSAGE = T.StructType([
    T.StructField("@timestamp", T.DoubleType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("symbol", T.StringType()),
])

# Field names of one quote record as the API and the collector deliver it.
QUOTE_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
BAR_FIELDS = ("open", "high", "low", "close", "volume")

QUOTE_VALUES = T.StructType([T.StructField(name, T.StringType()) for name in QUOTE_FIELDS])

# A raw collector record: the five numbered fields, symbol and event time.
FEED_RECORD = T.StructType(
    [T.StructField(name, T.StringType()) for name in QUOTE_FIELDS]
    + [T.StructField("symbol", T.StringType()), T.StructField("event_time", T.StringType())])

FEED_BODY = T.ArrayType(FEED_RECORD)

# A landed API response: the metadata object and the series keyed by bar time.
QUOTE_RESPONSE = T.StructType([
    T.StructField("Meta Data", T.MapType(T.StringType(), T.StringType())),
    T.StructField("Time Series (5min)", T.MapType(T.StringType(), QUOTE_VALUES)),
])

# Typed bar as produced by decoding a bar message.
DECODED_BAR = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.IntegerType()),
])

# The merged bar table: one final version per (symbol, bar_ts).
BAR_TABLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.IntegerType()),
])

# Bars merged from API responses: the latest fetch wins.
RESPONSE_BAR_TABLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.IntegerType()),
])

# Bars merged from history, API responses and the topic: the version received last.
PRICE_SERIES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

# The history CSV layout the training job reads (all text on disk).
HISTORY_CSV_COLUMNS = ("time", "open", "high", "low", "close", "volume")
HISTORY_CSV_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in HISTORY_CSV_COLUMNS])

# The seven-field forecast document.
DOCUMENT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("original_timestamp", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("processing_timestamp", T.StringType()),
    T.StructField("difference", T.DoubleType()),
])

DOCUMENT_COLUMNS = tuple(f.name for f in DOCUMENT.fields)

# A per-symbol model table row.
MODEL_TABLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("rmse", T.DoubleType()),
])

FEATURES = ("open", "high", "low", "close")

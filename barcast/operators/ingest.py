"""Ingestion: collector record batches and landed API responses to bars.

Both feeds end as bar messages (JSON with ``@timestamp`` as epoch seconds,
the five values as text and the symbol) so the scoring job consumes one
format whatever the origin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast import schemas
from barcast.functions.json_text import STRICT_JSON, is_one_value
from barcast.functions.messages import encode_bar_message
from barcast.functions.numbers import text_to_double, text_to_int32
from barcast.functions.times import (bar_time_text, parse_bar_time, time_of_day_slot,
                                     utc_date)

FEED_COLUMNS = ("batch_id", "record_pos", "symbol", "event_time", "bar_ts",
                "open", "high", "low", "close", "volume")
FLAT_RESPONSE_COLUMNS = ("response_id", "symbol", "bar_ts", "open", "high", "low", "close", "volume")


def _renamed_values(record: F.Column) -> list[F.Column]:
    return [record.getField(src).alias(dst) for src, dst in zip(schemas.QUOTE_FIELDS, schemas.BAR_FIELDS)]


def unpack_feed_batches(feeds: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """One row per record of each body that is a JSON array of objects.

    ``record_pos`` is the 0-based position; the numbered fields are renamed
    to bare names and kept as text; ``bar_ts`` is the event time when it is
    exactly ``yyyy-MM-dd HH:mm:ss`` (records whose time does not parse keep a
    null time; ``source_tz`` names the zone of the event-time text).
    Reposted batches give their records again; a bare object and null elements
    are no records.
    """
    is_array = F.col("body").rlike(r"^\s*\[")  # from_json also takes a bare object
    records = F.when(is_array & is_one_value(F.col("body")),
                     F.from_json(F.col("body"), schemas.FEED_BODY, STRICT_JSON))
    exploded = (feeds.select("batch_id", F.posexplode(records).alias("record_pos", "r"))
                .where(F.col("r").isNotNull()))
    r = F.col("r")
    return exploded.select(
        "batch_id", F.col("record_pos").cast("int").alias("record_pos"),
        r.getField("symbol").alias("symbol"),
        r.getField("event_time").alias("event_time"),
        parse_bar_time(r.getField("event_time"), source_tz).alias("bar_ts"),
        *_renamed_values(r))


def extract_event_time(records: DataFrame) -> DataFrame:
    """Event-time parsing result per record: ``bar_ts`` and whether it parsed."""
    return records.select("batch_id", "record_pos", "event_time",
                          parse_bar_time(F.col("event_time")).alias("bar_ts"),
                          parse_bar_time(F.col("event_time")).isNotNull().alias("ok"))


def flatten_responses(responses: DataFrame, source_tz: str = "UTC",
                      keep: Sequence[str] = ("response_id", "fetched_at")) -> DataFrame:
    """One row per entry of each response's ``Time Series (5min)`` object.

    The symbol is the requested one, from the file name up to its first
    ``_``; ``Meta Data`` is ignored. Bodies that are not JSON or carry no
    series (error notes) give no rows. Values stay text; ``entry_pos`` is
    the entry's 0-based position in the series; ``source_tz`` names the
    zone of the bar-time keys and ``keep`` the response's columns to repeat.
    """
    parsed = F.when(is_one_value(F.col("body")),
                    F.from_json(F.col("body"), schemas.QUOTE_RESPONSE, STRICT_JSON))
    exploded = responses.select(
        *keep, F.substring_index(F.col("file_name"), "_", 1).alias("symbol"),
        F.posexplode(parsed.getField("Time Series (5min)")).alias("entry_pos", "bar_time", "v"))
    v = F.col("v")
    return exploded.select(
        *keep, "symbol", "entry_pos",
        parse_bar_time(F.col("bar_time"), source_tz).alias("bar_ts"),
        *_renamed_values(v))


def bar_messages_of(rows: DataFrame) -> F.Column:
    """The bar message (JSON text) of rows with text values and ``bar_ts``."""
    return encode_bar_message(F.col("bar_ts"), F.col("open"), F.col("high"), F.col("low"),
                              F.col("close"), F.col("volume"), F.col("symbol"))


def typed_bars(rows: DataFrame) -> DataFrame:
    """Type text bar values: prices as doubles (NaN kept), volume as int32."""
    return rows.withColumns({
        "open": text_to_double(F.col("open")),
        "high": text_to_double(F.col("high")),
        "low": text_to_double(F.col("low")),
        "close": text_to_double(F.col("close")),
        "volume": text_to_int32(F.col("volume")),
    })


def time_of_day_key(flat: DataFrame) -> DataFrame:
    """The replay slot of each bar: hour x 100 + minute, the date ignored."""
    return (flat.where(F.col("bar_ts").isNotNull())
            .select("response_id", "bar_ts", time_of_day_slot(F.col("bar_ts")).alias("slot")))


TIMELINE_RECORD_FIELDS = ("symbol", "event_time", "open", "high", "low", "close", "volume")


def group_timeline(flat: DataFrame, by_date: bool = False) -> DataFrame:
    """The replay timeline: all symbols' bars grouped per time-of-day slot
    (or per date and slot with ``by_date``), slots ranked ascending.

    Records within a slot are ordered by symbol, response, then bar time
    descending (response order). Keyed by slot alone, bars of different
    dates share a slot, so a slot's list grows with the number of dates;
    ``by_date=True`` bounds each list by one slot of one date.
    """
    timed = flat.where(F.col("bar_ts").isNotNull())
    keys = ["slot"]
    timed = timed.withColumn("slot", time_of_day_slot(F.col("bar_ts")))
    if by_date:
        timed = timed.withColumn("bar_date", utc_date(F.col("bar_ts")))
        keys = ["bar_date", "slot"]
    entry = F.struct(
        F.col("symbol").alias("_k1"), F.col("response_id").alias("_k2"),
        (-F.unix_micros("bar_ts")).alias("_k3"),
        F.col("symbol"), bar_time_text(F.col("bar_ts")).alias("event_time"),
        F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("volume"))
    grouped = timed.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    records = F.transform("_entries", lambda e: F.struct(*[e.getField(f).alias(f) for f in TIMELINE_RECORD_FIELDS]))
    # Rank on the small key table only, so no record list moves to one task;
    # adaptive execution broadcasts the ranks when their measured size allows.
    ranks = _ascending_ranks(grouped.select(*keys), keys)
    ranked = grouped.join(ranks, keys)
    return ranked.select(*keys, "rank", F.size("_entries").cast("long").alias("n_records"),
                         records.alias("records"))


def _ascending_ranks(key_table: DataFrame, keys: list[str]) -> DataFrame:
    """1-based position of each distinct key in ascending key order.

    Slots alone (at most 1,440) are ranked in one window. Keyed by date and
    slot, slots are ranked within each date and offset by the number of keys
    on earlier dates, taken from a per-date table (one row per date), so no
    window spans every key.
    """
    if len(keys) == 1:
        return key_table.withColumn("rank", F.row_number().over(Window.orderBy(*keys)).cast("int"))
    outer, inner = keys[0], keys[1:]
    within = key_table.withColumn("_r", F.row_number().over(Window.partitionBy(outer).orderBy(*inner)))
    offsets = (key_table.groupBy(outer).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(
                   Window.orderBy(outer).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(outer, "_before"))
    return (within.join(offsets, outer)
            .select(*keys, (F.col("_r") + F.col("_before")).cast("int").alias("rank")))


def history_rows(flat: DataFrame) -> DataFrame:
    """Rows of the history CSV layout for API bars with a bar time: the time
    as ``yyyy-MM-dd HH:mm:ss`` and the five values as their original text."""
    return (flat.where(F.col("bar_ts").isNotNull())
            .select("symbol", bar_time_text(F.col("bar_ts")).alias("time"),
                    "open", "high", "low", "close", "volume"))


def replay_records(flat: DataFrame) -> DataFrame:
    """Bars with a time as collector records: ``record_pos`` is the place in the batch of
    their bar time, by symbol and then response."""
    batch = Window.partitionBy("bar_ts").orderBy("symbol", "response_id", "entry_pos")
    return flat.where(F.col("bar_ts").isNotNull()).select(
        "bar_ts", (F.row_number().over(batch) - 1).alias("record_pos"), "response_id", "symbol",
        bar_time_text(F.col("bar_ts")).alias("event_time"), *schemas.BAR_FIELDS)


def record_batches(records: DataFrame) -> DataFrame:
    """One collector batch per bar time: ``batch_id`` (rising with the time) and ``body``,
    the records as a JSON array without their null fields."""
    record = F.struct(*[F.col(c).alias(name) for c, name in zip(schemas.BAR_FIELDS, schemas.QUOTE_FIELDS)],
                      "symbol", "event_time")
    ordered = F.sort_array(F.collect_list(F.struct("record_pos", record.alias("record"))))
    return records.groupBy(F.unix_seconds("bar_ts").alias("batch_id")).agg(
        F.to_json(F.transform(ordered, lambda r: r["record"])).alias("body"))


def compare_with_topic(api_bars: DataFrame, topic_bars: DataFrame) -> DataFrame:
    """API bars (values as text) with ``status`` against the bar table of the topic:
    ``incomplete``, ``missing`` there, ``same``, ``newer`` than there or ``older``."""
    values = schemas.BAR_FIELDS
    held = topic_bars.select("symbol", "bar_ts", "msg_id", "published_at", *[F.col(c).alias(f"topic_{c}") for c in values])
    typed = {c: text_to_double(F.col(c)) for c in values[:4]} | {"volume": text_to_int32(F.col("volume"))}
    incomplete, same = typed["volume"].isNull(), F.lit(True)
    for name in values[:4]:
        incomplete = incomplete | typed[name].isNull() | F.isnan(typed[name])
    for name in values:
        same = same & F.coalesce(typed[name] == F.col(f"topic_{name}"), F.lit(False))
    status = (F.when(incomplete, "incomplete").when(F.col("msg_id").isNull(), "missing").when(same, "same")
              .when(F.col("fetched_at") > F.col("published_at"), "newer").otherwise("older"))
    return api_bars.join(held, ["symbol", "bar_ts"], "left").select(*api_bars.columns, "msg_id", status.alias("status"))

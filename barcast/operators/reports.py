"""Dashboard data over the document index: time ranges, per-minute series,
gap filling, axis bounds, error colour scaling, map points and tiles.

Every operator works on typed documents (see :func:`typed_documents`): the
two clocks as timestamps (``bar_ts``, ``processed_at``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions import geo
from barcast.functions.times import day_index, minute_start, parse_doc_time
from barcast.operators.ordered import nearest_known

CLOCKS = {"bar": "bar_ts", "processing": "processed_at"}
INDEX_COLUMNS = ("doc_id", "index_name", "symbol", "bar_ts", "location", "close",
                 "prediction", "processed_at", "difference")


def typed_documents(docs: DataFrame) -> DataFrame:
    """Both clock texts read as UTC timestamps with milliseconds (null when
    they do not parse); other columns unchanged. Nothing is deduplicated."""
    return docs.select(
        "doc_id", "index_name", "symbol",
        parse_doc_time(F.col("original_timestamp")).alias("bar_ts"),
        "location", "close", "prediction",
        parse_doc_time(F.col("processing_timestamp")).alias("processed_at"),
        "difference")


def dedupe_documents(docs: DataFrame) -> DataFrame:
    """Collapse copies written by retried runs, keeping the first copy.

    Copies agree on symbol, bar time text, location, close and prediction
    (nulls equal). The kept copy has the earliest processing time, ties to the
    smallest ``doc_id``. An aggregate, so a huge group of copies is combined
    map-side instead of landing whole in one task.
    """
    keys = ["symbol", "original_timestamp", "location", "close", "prediction"]
    first = F.min(F.struct("processing_timestamp", "doc_id", "difference")).alias("_k")
    grouped = docs.groupBy(*keys).agg(first, F.count(F.lit(1)).alias("n_copies"))
    return grouped.select(
        F.col("_k.doc_id").alias("doc_id"), "symbol", "original_timestamp", "location", "close",
        "prediction", F.col("_k.processing_timestamp").alias("processing_timestamp"),
        F.col("_k.difference").alias("difference"), "n_copies")


def utc_instant(t: dt.datetime) -> Column:
    """A timestamp literal; a naive datetime is taken as UTC wall time."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return F.lit(t).cast("timestamp")


def in_range(ts: Column, t0: dt.datetime, t1: dt.datetime) -> Column:
    """``t0 <= ts <= t1``; naive bounds are taken as UTC."""
    return ts.between(utc_instant(t0), utc_instant(t1))


def filter_time_range(typed: DataFrame, clock: str, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """Documents whose ``clock`` ('bar' or 'processing') lies in [t0, t1]."""
    col = CLOCKS[clock]
    return typed.where(in_range(F.col(col), t0, t1)).withColumn("clock_ts", F.col(col))


def match_symbol(docs: DataFrame, q: str) -> DataFrame:
    """Documents whose symbol equals ``q`` ignoring case (spaces count)."""
    return docs.where(F.lower(F.col("symbol")) == F.lower(F.lit(q)))


def minute_histogram(typed: DataFrame, clock: str, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """Documents per one-minute bucket of ``clock`` within [t0, t1]."""
    ranged = filter_time_range(typed, clock, t0, t1)
    return (ranged.groupBy(minute_start(F.col("clock_ts")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("n_docs")))


def last_value_by_bucket(typed: DataFrame) -> DataFrame:
    """Latest close ("real") and latest non-null prediction ("predicted") per
    symbol and minute of bar time; latest means last processed, ties to the
    later bar time, then the larger close, then the larger prediction."""
    timed = typed.where(F.col("bar_ts").isNotNull()).withColumn("minute", minute_start(F.col("bar_ts")))
    real = F.max(F.struct("processed_at", "bar_ts", "close")).getField("close")
    predicted = F.max(F.when(F.col("prediction").isNotNull(),
                             F.struct("processed_at", "bar_ts", "close", "prediction"))).getField("prediction")
    return timed.groupBy("symbol", "minute").agg(real.alias("real"), predicted.alias("predicted"))


def minute_spine(symbols: DataFrame, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """Every UTC minute from the minute of t0 to the minute of t1 for each
    symbol row, generated day by day so no single array spans the range."""
    m0 = minute_start(utc_instant(t0))
    m1 = minute_start(utc_instant(t1))
    days = symbols.select(
        "symbol", F.explode(F.sequence(day_index(m0), day_index(m1))).alias("_day"))
    day_start = F.timestamp_seconds(F.col("_day") * 86400)
    lo = F.greatest(m0, day_start)
    hi = F.least(m1, F.timestamp_seconds(F.col("_day") * 86400 + 86340))
    return (days.repartition("symbol", "_day")
            .select("symbol", F.explode(F.sequence(F.floor(F.unix_seconds(lo) / 60),
                                                   F.floor(F.unix_seconds(hi) / 60))).alias("_m"))
            .select("symbol", F.timestamp_seconds(F.col("_m") * 60).alias("minute")))


def fill_empty_buckets(typed: DataFrame, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """Latest values per minute over [t0, t1] with every minute present for
    each symbol having a document in range; empty minutes carry nulls."""
    ranged = typed.where(in_range(F.col("bar_ts"), t0, t1))
    values = last_value_by_bucket(ranged)
    symbols = ranged.select("symbol").distinct()
    spine = minute_spine(symbols, t0, t1)
    return spine.join(values, ["symbol", "minute"], "left").select("symbol", "minute", "real", "predicted")


def _filled(name: str) -> tuple[Column, Column]:
    p_pos, p_val = F.col(f"_{name}_prev_pos"), F.col(f"_{name}_prev_val")
    n_pos, n_val = F.col(f"_{name}_next_pos"), F.col(f"_{name}_next_val")
    gap = F.col(name).isNull() & p_val.isNotNull() & n_val.isNotNull()
    line = p_val + (n_val - p_val) * (F.col("_pos") - p_pos) / (n_pos - p_pos)
    return F.when(gap, line).otherwise(F.col(name)), gap


def interpolate_gaps(filled: DataFrame) -> DataFrame:
    """Fill null minutes of ``real`` and ``predicted`` separately by the
    straight line, by time, between the nearest known minutes before and
    after; leading and trailing nulls stay. Flags mark filled values.

    The neighbour search runs per (symbol, day) with a carry across days,
    for both series in one pass."""
    staged = filled.withColumn("_pos", F.unix_seconds(F.col("minute")))
    near = nearest_known(staged, ["symbol"], day_index(F.col("minute")), "_pos", ["real", "predicted"])
    real, real_gap = _filled("real")
    predicted, predicted_gap = _filled("predicted")
    return near.select("symbol", "minute", real.alias("real"), predicted.alias("predicted"),
                       real_gap.alias("real_filled"), predicted_gap.alias("predicted_filled"))


def series_bounds(filled: DataFrame) -> DataFrame:
    """Least and greatest non-null real or predicted value per symbol."""
    return filled.groupBy("symbol").agg(
        F.least(F.min("real"), F.min("predicted")).alias("y_min"),
        F.greatest(F.max("real"), F.max("predicted")).alias("y_max"))


def scale_difference(docs: DataFrame) -> DataFrame:
    """Add ``scaled``: the error mapped to [0, 1] over the robust range
    [max(min, mu - 3 sigma), min(max, mu + 3 sigma)], clamped and inverted;
    0.5 for an empty range, null for a null error.

    The range comes from one global aggregate (four numbers, fetched once
    when the plan is built), so the per-document step is a projection with
    no join.
    """
    d = F.col("difference")
    row = docs.agg(F.min(d).alias("mn"), F.max(d).alias("mx"),
                   F.avg(d).alias("mu"), F.stddev_pop(d).alias("sd")).first()
    if row["mn"] is None:
        lo = hi = F.lit(None).cast("double")
    else:
        lo = F.lit(max(row["mn"], row["mu"] - 3 * row["sd"]))
        hi = F.lit(min(row["mx"], row["mu"] + 3 * row["sd"]))
    ratio = (d - lo) / (hi - lo)
    clamped = F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0))
    scaled = (F.when(d.isNull(), F.lit(None).cast("double"))
              .when(hi == lo, F.lit(0.5))
              .otherwise(F.lit(1.0) - clamped))
    return docs.withColumn("scaled", scaled)


def with_points(docs: DataFrame) -> DataFrame:
    """Add the geohash cell centre (``lat``, ``lon``); invalid geohashes are
    left out."""
    return (geo.with_geohash_cell(docs, "location", "_cell").where(F.col("_cell").isNotNull())
            .withColumn("lat", F.col("_cell.lat")).withColumn("lon", F.col("_cell.lon"))
            .drop("_cell"))


def filter_map_bounds(points: DataFrame, south: float, north: float, west: float,
                      east: float) -> DataFrame:
    """Points inside the viewport, longitudes wrapping around the globe."""
    return points.where(geo.in_viewport(F.col("lat"), F.col("lon"), south, north, west, east))


def with_tiles(points: DataFrame, zoom: int) -> DataFrame:
    z = F.lit(zoom)
    return points.select("*", z.cast("int").alias("tile_z"),
                         geo.tile_x(F.col("lon"), z).alias("tile_x"),
                         geo.tile_y(F.col("lat"), z).alias("tile_y"))


def map_tile_counts(points: DataFrame, zoom: int) -> DataFrame:
    """Documents per map tile at ``zoom`` with their mean non-null error."""
    tiled = with_tiles(points, zoom)
    return (tiled.groupBy(F.col("tile_z").alias("z"), F.col("tile_x").alias("x"), F.col("tile_y").alias("y"))
            .agg(F.count(F.lit(1)).alias("n_docs"), F.avg("difference").alias("mean_difference")))


def forecast_error_by_symbol(deduped: DataFrame) -> DataFrame:
    """Per symbol: documents, scored documents, mean, RMS and mean absolute error."""
    d = F.col("difference")
    return deduped.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(d).alias("n_scored"),
        F.avg(d).alias("mean_difference"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg(F.abs(d)).alias("mae"))


def decode_locations(locations: DataFrame) -> DataFrame:
    """Each location row with a symbol, its geohash validity, cell centre and bounds."""
    located = locations.where(F.col("symbol").isNotNull()).select("symbol", "location")
    return (geo.with_geohash_cell(located, "location", "_c")
            .select("symbol", "location", geo.geohash_valid(F.col("location")).alias("valid"),
                    *[F.col(f"_c.{f}").alias(f) for f in geo.CELL_FIELDS]))


def assign_map_tile(decoded_locations: DataFrame, zoom: int) -> DataFrame:
    """Web Mercator tile of each valid decoded location at ``zoom``."""
    z = F.lit(zoom)
    return (decoded_locations.where(F.col("valid"))
            .select("symbol", "location", z.cast("int").alias("z"),
                    geo.tile_x(F.col("lon"), z).alias("x"), geo.tile_y(F.col("lat"), z).alias("y")))


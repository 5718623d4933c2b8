"""Dashboard jobs over the document index: the real-versus-predicted
series, the error map and their building blocks.

Time-range parameters default to the whole bar-time extent of the index, so
the jobs cover every document unless a range is given; naive datetimes are
taken as UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions import geo
from barcast.operators import reports
from barcast.sources import tables

# Default dashboard parameters: the symbol whose series is charted, the map
# zoom, and a whole-world viewport.
DEFAULT_SYMBOL = "zq9xk"
DEFAULT_ZOOM = 3
WORLD = (-90.0, 90.0, -180.0, 180.0)
# The saved view of the error map: south, north, west, east, and its zoom.
SAVED_VIEW = (-66.51326, 85.05113, -270.0, 360.0)
SAVED_ZOOM = 1


def read_forecast_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, tables.FORECAST_DOCS)


def read_document_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All document indexes as one table with both clocks typed."""
    return reports.typed_documents(read_forecast_docs(spark, tables_dir))


def extent(typed: DataFrame, clock: str = "bar") -> tuple[dt.datetime, dt.datetime]:
    """The earliest and latest value of a clock (one small aggregate), as
    UTC-aware datetimes."""
    col = reports.CLOCKS[clock]
    row = typed.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    # Collected timestamps are naive wall times of this process's zone.
    lo = row["lo"].astimezone(dt.timezone.utc) if row["lo"] else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    hi = row["hi"].astimezone(dt.timezone.utc) if row["hi"] else lo
    return lo, hi


def _range(typed, clock, t0, t1):
    if t0 is None or t1 is None:
        lo, hi = extent(typed, clock)
        t0 = lo if t0 is None else t0
        t1 = hi if t1 is None else t1
    return t0, t1


def dedupe_document_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with retried copies removed, the first copy kept."""
    return reports.dedupe_documents(read_forecast_docs(spark, tables_dir))


def filter_time_range(spark: SparkSession, tables_dir: str, clock: str = "bar",
                      t0: dt.datetime | None = None, t1: dt.datetime | None = None) -> DataFrame:
    """Documents with ``clock`` ('bar' or 'processing') in [t0, t1]."""
    typed = read_document_index(spark, tables_dir)
    t0, t1 = _range(typed, clock, t0, t1)
    return reports.filter_time_range(typed, clock, t0, t1).select("doc_id", "clock_ts")


def match_symbol(spark: SparkSession, tables_dir: str, q: str = DEFAULT_SYMBOL) -> DataFrame:
    """Documents of symbol ``q``, matched ignoring case."""
    return reports.match_symbol(read_forecast_docs(spark, tables_dir), q).select("doc_id", "symbol")


def minute_histogram(spark: SparkSession, tables_dir: str, clock: str = "bar",
                     t0: dt.datetime | None = None, t1: dt.datetime | None = None) -> DataFrame:
    """Documents per one-minute bucket of a clock within [t0, t1]."""
    typed = read_document_index(spark, tables_dir)
    t0, t1 = _range(typed, clock, t0, t1)
    return reports.minute_histogram(typed, clock, t0, t1)


def last_value_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest close and latest forecast per symbol and minute of bar time."""
    return reports.last_value_by_bucket(read_document_index(spark, tables_dir))


def fill_empty_buckets(spark: SparkSession, tables_dir: str, t0: dt.datetime | None = None,
                       t1: dt.datetime | None = None) -> DataFrame:
    """Per-minute latest values with every minute of [t0, t1] present."""
    typed = read_document_index(spark, tables_dir)
    t0, t1 = _range(typed, "bar", t0, t1)
    return reports.fill_empty_buckets(typed, t0, t1)


def interpolate_gaps(spark: SparkSession, tables_dir: str, t0: dt.datetime | None = None,
                     t1: dt.datetime | None = None) -> DataFrame:
    """The filled per-minute series with gaps interpolated linearly."""
    return reports.interpolate_gaps(fill_empty_buckets(spark, tables_dir, t0, t1))


def series_bounds(spark: SparkSession, tables_dir: str, t0: dt.datetime | None = None,
                  t1: dt.datetime | None = None) -> DataFrame:
    """Per symbol, the value range of its per-minute series over [t0, t1]."""
    return reports.series_bounds(fill_empty_buckets(spark, tables_dir, t0, t1))


def real_vs_predicted(spark: SparkSession, tables_dir: str, q: str = DEFAULT_SYMBOL,
                      t0: dt.datetime | None = None, t1: dt.datetime | None = None) -> DataFrame:
    """Per-minute real and predicted series of symbol ``q`` (any case) over
    [t0, t1], empty minutes filled by linear interpolation."""
    typed = reports.match_symbol(read_document_index(spark, tables_dir), q)
    t0, t1 = _range(typed, "bar", t0, t1)
    return reports.interpolate_gaps(reports.fill_empty_buckets(typed, t0, t1))


def scale_difference(spark: SparkSession, tables_dir: str, t0: dt.datetime | None = None,
                     t1: dt.datetime | None = None) -> DataFrame:
    """Each document in [t0, t1] with its error scaled to the colour ramp."""
    typed = read_document_index(spark, tables_dir)
    t0, t1 = _range(typed, "bar", t0, t1)
    ranged = typed.where(reports.in_range(F.col("bar_ts"), t0, t1))
    return reports.scale_difference(ranged).select("doc_id", "difference", "scaled")


def filter_map_bounds(spark: SparkSession, tables_dir: str, south: float = WORLD[0],
                      north: float = WORLD[1], west: float = WORLD[2],
                      east: float = WORLD[3]) -> DataFrame:
    """Documents whose geohash point lies in the viewport."""
    points = reports.with_points(read_forecast_docs(spark, tables_dir))
    return reports.filter_map_bounds(points, south, north, west, east).select("doc_id", "lat", "lon")


def difference_map(spark: SparkSession, tables_dir: str, t0: dt.datetime | None = None,
                   t1: dt.datetime | None = None, south: float = WORLD[0], north: float = WORLD[1],
                   west: float = WORLD[2], east: float = WORLD[3], zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """Map points in the time range and viewport with the scaled error and tile."""
    typed = read_document_index(spark, tables_dir)
    t0, t1 = _range(typed, "bar", t0, t1)
    ranged = typed.where(reports.in_range(F.col("bar_ts"), t0, t1))
    points = reports.filter_map_bounds(reports.with_points(ranged), south, north, west, east)
    scaled = reports.with_tiles(reports.scale_difference(points), zoom)
    return scaled.select("doc_id", "symbol", "location", "lat", "lon", "difference", "scaled",
                         "tile_z", "tile_x", "tile_y")


def difference_map_viewport(spark: SparkSession, tables_dir: str, south: float = SAVED_VIEW[0],
                            north: float = SAVED_VIEW[1], west: float = SAVED_VIEW[2],
                            east: float = SAVED_VIEW[3], zoom: int = SAVED_ZOOM) -> DataFrame:
    """The error map in a view that may be wider than the world, so that ``copies`` of a
    point show. Each document is one row and counts once for the colour range."""
    points = reports.with_points(read_forecast_docs(spark, tables_dir))
    shown = (points.withColumn("copies", geo.copies_in_view(F.col("lon"), west, east))
             .where(F.col("lat").between(south, north) & (F.col("copies") > 0)))
    return reports.with_tiles(reports.scale_difference(shown), zoom).select(
        "doc_id", "symbol", "location", "lat", "lon", "copies", "difference", "scaled",
        "tile_z", "tile_x", "tile_y")


def map_tile_counts(spark: SparkSession, tables_dir: str, t0: dt.datetime | None = None,
                    t1: dt.datetime | None = None, zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """Documents and mean error per map tile at ``zoom``."""
    typed = read_document_index(spark, tables_dir)
    t0, t1 = _range(typed, "bar", t0, t1)
    ranged = typed.where(reports.in_range(F.col("bar_ts"), t0, t1))
    return reports.map_tile_counts(reports.with_points(ranged), zoom)


def forecast_error_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error per symbol over the index, retried copies removed."""
    return reports.forecast_error_by_symbol(dedupe_document_index(spark, tables_dir))


def decode_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location row decoded to its geohash cell, invalid ones marked."""
    locations = tables.read_table(spark, tables_dir, tables.SYMBOL_LOCATIONS)
    return reports.decode_locations(locations)


def assign_map_tile(spark: SparkSession, tables_dir: str, zoom: int = DEFAULT_ZOOM) -> DataFrame:
    """The Web Mercator tile of every valid location at ``zoom``."""
    return reports.assign_map_tile(decode_locations(spark, tables_dir), zoom)

"""The merged bar table: one final version per (symbol, bar time)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast import schemas
from barcast.functions.times import utc_date
from barcast.operators.history import complete_rows


def latest_version(candidates: DataFrame, keys: list[str], rank: list[str],
                   columns: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest ``rank`` tuple.

    An aggregate (not a window) so it combines map-side: repeats of a hot
    bar shrink before the shuffle. ``max`` of a struct compares its fields
    in order, so the rank fields come first and the rest only break
    exact-rank ties deterministically.
    """
    rest = [c for c in columns if c not in keys and c not in rank]
    best = F.max(F.struct(*[F.col(c) for c in rank + rest])).alias("_best")
    merged = candidates.groupBy(*keys).agg(best)
    return merged.select(*keys, *[F.col("_best").getField(c).alias(c) for c in rank + rest]) \
        .select(*columns)


def merge_bars(decoded: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge decoded bar messages into bar-table rows.

    Candidates are messages with a symbol and a bar time plus the existing
    rows; the winner per ``(symbol, bar_ts)`` is the latest ``published_at``,
    ties to the higher ``msg_id``. Null or NaN prices do not disqualify.
    The rule is idempotent and order-free, so replays and batch splits give
    the same table.
    """
    columns = [f.name for f in schemas.BAR_TABLE.fields]
    candidates = decoded.where(F.col("symbol").isNotNull() & F.col("bar_ts").isNotNull()).select(*columns)
    if existing is not None:
        candidates = candidates.unionByName(existing.select(*columns))
    return latest_version(candidates, ["symbol", "bar_ts"], ["published_at", "msg_id"], columns)


def merge_response_bars(flat_typed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge typed API bars: the version from the latest fetch wins, ties to
    the higher ``response_id``."""
    columns = [f.name for f in schemas.RESPONSE_BAR_TABLE.fields]
    candidates = flat_typed.where(F.col("bar_ts").isNotNull()).select(*columns)
    if existing is not None:
        candidates = candidates.unionByName(existing.select(*columns))
    return latest_version(candidates, ["symbol", "bar_ts"], ["fetched_at", "response_id"], columns)


def merge_sources(candidates: DataFrame) -> DataFrame:
    """One complete bar per symbol and time, from any source: the one received last.

    Bars of history files have no ``received_at`` and count as received before all
    others. Ties go to the topic before API responses, then to the higher
    ``source_id``. Bars without all four prices never replace a complete one.
    Merging again, or in several batches of any order, gives the same table.
    """
    columns = [f.name for f in schemas.PRICE_SERIES.fields]
    trust = F.array_position(F.array(*map(F.lit, ("history", "response", "message"))), F.col("source"))
    complete = complete_rows(candidates, "bar_ts").where(F.col("symbol").isNotNull()).withColumn("trust", trust)
    return latest_version(complete, ["symbol", "bar_ts"], ["received_at", "trust", "source_id"],
                          [*columns, "trust"]).select(*columns)


def daily_bars(bars: DataFrame) -> DataFrame:
    """One open, high, low, close and volume bar per symbol and UTC day, from
    bars with one row per symbol and time. Bars without all four prices are left
    out; missing volumes add nothing."""
    for name in schemas.FEATURES:
        bars = bars.where(F.col(name).isNotNull() & ~F.isnan(name))
    return bars.groupBy("symbol", utc_date(F.col("bar_ts")).alias("bar_date")).agg(
        F.min_by("open", "bar_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_bars"))

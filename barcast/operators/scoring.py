"""Scoring: route bars to their symbol's model, pair each bar with the
forecast made one interval earlier, fan out to locations, make documents.

Models are rows of a table, so a new symbol is data, not code: one join to
the (size-checked, broadcast) model table scores every symbol at once,
instead of one filtered branch per symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast import schemas
from barcast.functions.times import doc_time_text, utc_date
from barcast.operators.bars import latest_version
from barcast.sources.broadcast import join_small

MODEL_COLUMNS = ("symbol", "model_id", "version", "intercept", "c_open", "c_high", "c_low", "c_close")
BAR_INTERVAL = dt.timedelta(minutes=5)


def latest_models(registry: DataFrame) -> DataFrame:
    """The model to score with for each symbol text: its newest usable entry.

    Usable means exactly four non-null coefficients (open, high, low, close).
    Newest is the highest version, then the later ``created_at``, then the
    higher ``model_id``.
    """
    coef = F.col("coefficients")
    usable = (F.size(coef) == 4) & F.forall(coef, lambda c: c.isNotNull())
    rows = registry.where(usable).select(
        "symbol", "model_id", "version", "created_at", "intercept",
        *[coef.getItem(i).alias(f"c_{name}") for i, name in enumerate(schemas.FEATURES)])
    best = latest_version(rows, ["symbol"], ["version", "created_at", "model_id"],
                          ["symbol", "version", "created_at", "model_id", "intercept",
                           "c_open", "c_high", "c_low", "c_close"])
    return best.select(*MODEL_COLUMNS)


def linear_forecast(prefix: str = "c_", intercept: str = "intercept") -> Column:
    """intercept + c_open open + c_high high + c_low low + c_close close,
    summed in that order; null with any null price, NaN with any NaN."""
    total = F.col(intercept)
    for name in schemas.FEATURES:
        total = total + F.col(f"{prefix}{name}") * F.col(name)
    return total


def score_by_symbol(bars: DataFrame, models: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Score each bar with its own symbol's model (exact symbol match).

    Bars without a symbol, a bar time or a model are dropped; a bar with a
    null or NaN price keeps a null or NaN forecast. Returns
    ``id, symbol, bar_ts, close, model_id, forecast`` plus the prices.
    """
    usable = bars.where(F.col("symbol").isNotNull() & F.col("bar_ts").isNotNull())
    joined = join_small(usable, models.select(*MODEL_COLUMNS).drop("version"), "symbol")
    return joined.select(id_col, "symbol", "bar_ts", "close", "model_id",
                         linear_forecast().alias("forecast"))


def align_previous_forecast(scored: DataFrame, step: dt.timedelta = BAR_INTERVAL,
                            id_col: str = "msg_id") -> DataFrame:
    """Pair every scored bar with the forecast of each bar of its symbol
    exactly ``step`` earlier (left outer equi-join on symbol and shifted
    time). Gaps give null; m bars at t and n at t - step give m x n rows.

    The join is on ``(symbol, bar_ts)``, so even a symbol holding a third of
    the bars spreads over many shuffle partitions. A bar republished so often
    that its copies are a large share of the data makes its partition skewed;
    adaptive execution splits the current side of such a partition.
    """
    earlier = scored.select(
        F.col("symbol").alias("_p_symbol"),
        (F.col("bar_ts") + F.lit(step)).alias("_p_ts"),
        F.col(id_col).alias(f"prev_{id_col}"),
        F.col("forecast").alias("prediction"))
    same = (F.col("symbol") == F.col("_p_symbol")) & (F.col("bar_ts") == F.col("_p_ts"))
    return scored.join(earlier, same, "left").select(
        id_col, "symbol", "bar_ts", "close", f"prev_{id_col}", "prediction")


def daily_skill(scored: DataFrame, step: dt.timedelta = BAR_INTERVAL) -> DataFrame:
    """Errors of the forecasts and of the naive forecast, the last close, per
    symbol and UTC day, for scored bars with one row per symbol and time.

    ``skill`` is 1 for perfect forecasts, 0 for ones as good as the naive one and
    null if that one is perfect. Bars after a gap or without numbers don't count.
    """
    earlier = scored.select("symbol", (F.col("bar_ts") + F.lit(step)).alias("bar_ts"),
                            F.col("forecast").alias("prediction"), F.col("close").alias("naive"))
    pairs = scored.select("symbol", "bar_ts", "close").join(earlier, ["symbol", "bar_ts"])
    for name in ("close", "prediction", "naive"):
        pairs = pairs.where(F.col(name).isNotNull() & ~F.isnan(name))

    def rmse(name: str) -> Column:
        return F.sqrt(F.avg((F.col(name) - F.col("close")) * (F.col(name) - F.col("close"))))

    daily = pairs.groupBy("symbol", utc_date(F.col("bar_ts")).alias("bar_date")).agg(
        F.count("*").alias("n_bars"), rmse("prediction").alias("rmse"), rmse("naive").alias("naive_rmse"))
    return daily.withColumn(
        "skill", F.when(F.col("naive_rmse") != 0, 1 - F.col("rmse") / F.col("naive_rmse")))


def attach_locations(rows: DataFrame, locations: DataFrame) -> DataFrame:
    """Repeat each row once per location row of exactly its symbol; rows of
    symbols without a location are dropped, repeated locations repeat."""
    locs = locations.where(F.col("symbol").isNotNull()).select("symbol", "location")
    return join_small(rows, locs, "symbol")


def missing_documents(scored: DataFrame, locations: DataFrame, index: DataFrame, id_col: str,
                      processed_at: Column) -> DataFrame:
    """Documents of scored bars, one per bar and distinct location, that ``index`` lacks:
    none there has the same symbol, bar time and location, whatever its values."""
    places = locations.where(F.col("location").isNotNull()).distinct()
    documents = documents_from_scored(scored, places, id_col, processed_at=processed_at)
    return documents.join(index, ["symbol", "original_timestamp", "location"], "left_anti")


def document_fields(aligned: DataFrame) -> DataFrame:
    """Per-bar document fields: the bar time text and the difference (the
    bar time itself is kept for event-time operators downstream).

    Computed before the location fan-out, so each bar's text is built once
    rather than once per location."""
    return aligned.select(
        "symbol", "bar_ts",
        doc_time_text(F.col("bar_ts")).alias("original_timestamp"),
        "close", "prediction",
        (F.col("prediction") - F.col("close")).alias("difference"))


def to_documents(rows: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """The seven-field documents of located rows carrying
    :func:`document_fields`.

    ``processed_at`` defaults to the run's current timestamp (one value per
    query or micro-batch); pass a column to fix it.
    """
    processed = processed_at if processed_at is not None else F.current_timestamp()
    return rows.select(
        "symbol", "original_timestamp", "location", "close", "prediction",
        doc_time_text(processed).alias("processing_timestamp"), "difference")


def forecast_documents(bars: DataFrame, models: DataFrame, locations: DataFrame,
                       id_col: str = "msg_id", step: dt.timedelta = BAR_INTERVAL,
                       processed_at: Column | None = None) -> DataFrame:
    """Bars -> scored -> aligned with the earlier forecast -> located -> documents.

    The alignment runs before the location fan-out so the self-join handles
    bars, not bars times locations.
    """
    return documents_from_scored(score_by_symbol(bars, models, id_col), locations, id_col, step,
                                 processed_at)


def documents_from_scored(scored: DataFrame, locations: DataFrame, id_col: str = "msg_id",
                          step: dt.timedelta = BAR_INTERVAL,
                          processed_at: Column | None = None) -> DataFrame:
    """Scored bars -> aligned with the earlier forecast -> located -> documents."""
    aligned = align_previous_forecast(scored, step, id_col)
    located = attach_locations(document_fields(aligned), locations)
    return to_documents(located, processed_at)

"""History lines to typed bars and labelled training examples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions.numbers import text_to_double, text_to_int32
from barcast.functions.times import parse_bar_time
from barcast.operators.ordered import neighbour_value

PRICES = ("open", "high", "low", "close")
EXAMPLE_COLUMNS = ("line_id", "symbol", "time_s", "open", "high", "low", "close", "label")


def type_history(lines: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """History CSV lines with the fixed typed schema: the symbol from the
    file name, the time as whole epoch seconds (null unless exactly
    ``yyyy-MM-dd HH:mm:ss`` and valid; read as wall time of ``source_tz``),
    prices as doubles, volume as int32."""
    return lines.select(
        "line_id",
        F.regexp_replace(F.col("file_name"), r"_history\.csv$", "").alias("symbol"),
        F.unix_seconds(parse_bar_time(F.col("time"), source_tz)).alias("time_s"),
        *[text_to_double(F.col(c)).alias(c) for c in PRICES],
        text_to_int32(F.col("volume")).alias("volume"))


def complete_rows(typed: DataFrame, time_col: str = "time_s") -> DataFrame:
    """Rows with a time and four non-null, non-NaN prices."""
    cond = F.col(time_col).isNotNull()
    for c in PRICES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return typed.where(cond)


def label_examples(typed: DataFrame, label: str = "previous", id_col: str = "line_id",
                   time_col: str = "time_s", tie_columns=("open", "high", "low", "close", "volume")) -> DataFrame:
    """Training examples: features open, high, low, close and a label.

    ``label="previous"`` labels each row with the previous row's close (the
    look-back label existing models were trained with); ``"next"`` with the
    next row's close, the forecasting target. Rows are ordered per symbol by time, then the
    tie columns (nulls first), then ``id_col``; labels cross time gaps. The
    row without a neighbour is dropped.

    The ordered scan runs per (symbol, day) with a carry across days, so a
    symbol with most of the history does not end up in one task.
    """
    rows = complete_rows(typed, time_col)
    order = [F.col(time_col), *[F.col(c) for c in tie_columns], F.col(id_col)]
    chunk = F.floor(F.col(time_col) / 86400)
    labelled = neighbour_value(rows, ["symbol"], chunk, order, F.col("close"), "label", label)
    return labelled.where(F.col("label").isNotNull())


def split_flag(seed: int, symbol: F.Column, time_s: F.Column, test_percent: int = 20) -> F.Column:
    """True for the test side: an md5 hash of ``(seed, symbol, time_s)``
    below ``test_percent`` of its range. Depends only on those three values,
    so every partitioning and every rerun agree, and repeated lines of one
    bar go to the same side."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), symbol, time_s.cast("string")))
    bucket = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(100))
    return bucket < F.lit(test_percent)

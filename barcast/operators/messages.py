"""Bar-topic messages: decode, validate, measure lateness, select symbols."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.functions import messages as msg
from barcast.operators.ordered import running_max_before

DECODED_COLUMNS = ("msg_id", "published_at", "symbol", "bar_ts",
                   "open", "high", "low", "close", "volume")

# Message checks in the order they are applied; the first failing one names
# the message's status.
STATUSES = ("malformed", "no_symbol", "no_time", "bad_price", "bad_volume", "ok")


def decode_bar_messages(messages: DataFrame) -> DataFrame:
    """Bytes -> typed bar columns; bad fields become null.

    A value that is not a JSON object gives nulls in every column but
    ``msg_id`` and ``published_at``. Revisions and repeats stay separate.
    """
    parsed = messages.select("msg_id", "published_at",
                             msg.parse_bar_message(msg.message_text(F.col("value"))).alias("_m"))
    fields = msg.decoded_fields(F.col("_m"))
    return parsed.select("msg_id", "published_at",
                         *[fields[c].alias(c) for c in DECODED_COLUMNS[2:]])


def message_status(messages: DataFrame) -> DataFrame:
    """Decode and classify each message by its first defect.

    Keeps the original ``value`` so defective messages can be quarantined.
    """
    parsed = messages.select("msg_id", "published_at", "value",
                             msg.parse_bar_message(msg.message_text(F.col("value"))).alias("_m"))
    fields = msg.decoded_fields(F.col("_m"))
    prices = [fields[c] for c in ("open", "high", "low", "close")]
    bad_price = F.lit(False)
    for p in prices:
        bad_price = bad_price | p.isNull() | F.isnan(p)
    status = (F.when(~msg.is_json_object(F.col("_m")), "malformed")
              .when(fields["symbol"].isNull() | (fields["symbol"] == ""), "no_symbol")
              .when(fields["bar_ts"].isNull(), "no_time")
              .when(bad_price, "bad_price")
              .when(fields["volume"].isNull(), "bad_volume")
              .otherwise("ok"))
    return parsed.select("msg_id", "published_at", "value", status.alias("status"))


def validate_bar_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(statuses, quarantine)``: ``msg_id, status`` for every message
    and ``msg_id, published_at, status, value`` for the non-ok ones."""
    classified = message_status(messages)
    statuses = classified.select("msg_id", "status")
    quarantine = classified.where(F.col("status") != "ok").select("msg_id", "published_at", "status", "value")
    return statuses, quarantine


def late_arrival_report(decoded: DataFrame, delay_seconds: int = 600,
                        chunk_size: int = 250_000) -> DataFrame:
    """Lateness of each message's bar time behind the newest bar time
    already published (all symbols), in publish (``msg_id``) order.

    ``late`` marks messages more than ``delay_seconds`` behind: the ones an
    event-time watermark with that delay would drop.
    """
    timed = decoded.where(F.col("bar_ts").isNotNull()).select("msg_id", "bar_ts")
    with_max = running_max_before(timed, "msg_id", "bar_ts", "running_max", chunk_size)
    lag_s = F.unix_seconds("running_max") - F.unix_seconds("bar_ts")
    lateness = F.when(lag_s > 0, lag_s).otherwise(F.lit(0)).cast("long")
    return with_max.select("msg_id", "bar_ts", "running_max", lateness.alias("lateness_s"),
                           (lateness > delay_seconds).alias("late"))


def filter_symbols(decoded: DataFrame, symbols: Iterable[str]) -> DataFrame:
    """Rows whose symbol equals one of ``symbols`` exactly (case and spaces count)."""
    return decoded.where(F.col("symbol").isin(list(symbols)))

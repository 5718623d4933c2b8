"""Time parsing, formatting and bucketing that ignore the session time zone.

Bar times are exchange wall-clock times written as if they were UTC, so every
parse and render here is pinned to UTC through epoch arithmetic or explicit
zone offsets rather than the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms used on the wire and in the document index.
BAR_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DOC_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def parse_bar_time(text: Column, source_tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as wall time of ``source_tz`` (UTC by
    default, the convention of the bar feeds); null unless the text has
    exactly that shape (one space, two-digit fields) and is a valid calendar
    time. Another zone, such as ``US/Eastern`` for exchange wall times,
    converts to the true instant."""
    as_utc = F.when(
        text.rlike(BAR_TIME_REGEX),
        F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ")))
    return as_utc if source_tz == "UTC" else F.to_utc_timestamp(as_utc, source_tz)


def parse_doc_time(text: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` read as UTC with milliseconds."""
    return F.when(
        text.rlike(DOC_TIME_REGEX),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Fractional epoch seconds to a timestamp; null for null and for numbers
    that no timestamp can hold, such as epoch nanoseconds."""
    return F.timestamp_micros(F.round(seconds * F.lit(1e6)).try_cast("long"))


def _parts(ts: Column):
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000))
    rest = micros - day * F.lit(86_400_000_000)
    return micros, day, rest


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _clock_text(ts: Column, sep: str, millis: bool, zulu: bool) -> Column:
    _, day, rest = _parts(ts)
    secs = F.floor(rest / F.lit(MICROS_PER_SECOND))
    pieces = [
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit(sep),
        _two(F.floor(secs / 3600)), F.lit(":"),
        _two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"),
        _two(F.pmod(secs, F.lit(60))),
    ]
    if millis:
        pieces += [F.lit("."), F.lpad(F.floor(F.pmod(rest, F.lit(MICROS_PER_SECOND)) / 1000)
                                      .cast("string"), 3, "0")]
    if zulu:
        pieces.append(F.lit("Z"))
    return F.when(ts.isNotNull(), F.concat(*pieces))


def bar_time_text(ts: Column) -> Column:
    """Render as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return _clock_text(ts, " ", millis=False, zulu=False)


def doc_time_text(ts: Column) -> Column:
    """Render as ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` in UTC, the document format."""
    return _clock_text(ts, "T", millis=True, zulu=True)


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * 60)


def time_of_day_slot(ts: Column) -> Column:
    """Hour x 100 + minute of the UTC wall time: 09:30 gives 930."""
    sod = F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_SECOND)), F.lit(SECONDS_PER_DAY))
    return (F.floor(sod / 3600) * 100 + F.floor(F.pmod(sod, F.lit(3600)) / 60)).cast("int")


def whole_epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp."""
    return F.unix_seconds(ts)


def day_index(ts: Column) -> Column:
    """Days since the epoch (UTC), the chunk key for per-symbol ordered scans."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("long")

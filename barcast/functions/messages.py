"""Encoding and decoding of bar messages (UTF-8 JSON objects)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast import schemas
from barcast.functions.json_text import STRICT_JSON, is_one_value
from barcast.functions.numbers import text_to_double, text_to_int32
from barcast.functions.times import epoch_to_timestamp, whole_epoch_seconds


def message_text(value: Column) -> Column:
    """The message bytes as UTF-8 text; null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


CORRUPT_FIELD = "_corrupt"
QUOTED_TIME_FIELD = "_quoted_time"
WHOLE_FIELD = "_whole"
# Every field is read as text, so only JSON that is not an object lands in
# the corrupt-record column (a typed field would also flag type mismatches).
_PARSE_SCHEMA = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in schemas.BAR_MESSAGE.fields]
    + [T.StructField(CORRUPT_FIELD, T.StringType())])
# ``@timestamp`` written as a JSON string (a quoted number) is not a time.
_QUOTED_TIME_REGEX = r'"@timestamp"\s*:\s*"'

# In a flat object nothing but white space follows a closing brace, save in texts.
_AFTER_BRACE_REGEX = r"\}\s*\S"

_PARSE_OPTIONS = STRICT_JSON | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}


def parse_bar_message(text: Column) -> Column:
    """Parse a message text once into a struct of its fields.

    Select the result into a column of its own and read fields from that
    column in a later ``select``: Spark then keeps one JSON parse per message
    instead of one per extracted field.
    """
    # The costlier tests only run for the few messages that could fail them.
    time_kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$['@timestamp']", "variant"))
    quoted = F.when(text.rlike(_QUOTED_TIME_REGEX), F.coalesce(time_kind == "STRING", F.lit(True)))
    whole = F.when(text.rlike(_AFTER_BRACE_REGEX), is_one_value(text))
    return F.struct(F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("j"),
                    F.coalesce(quoted, F.lit(False)).alias(QUOTED_TIME_FIELD),
                    F.coalesce(whole, F.lit(True)).alias(WHOLE_FIELD))


def is_json_object(parsed: Column) -> Column:
    """True when the parsed text was a JSON object."""
    j = parsed.getField("j")
    return j.isNotNull() & j.getField(CORRUPT_FIELD).isNull() & parsed.getField(WHOLE_FIELD)


def decoded_fields(parsed: Column) -> dict[str, Column]:
    """Typed bar fields of a parsed message (see :func:`parse_bar_message`).

    ``bar_ts`` comes from ``@timestamp`` only when it is a JSON number (a
    quoted number gives null); prices follow :func:`text_to_double` and volume
    :func:`text_to_int32`; the symbol is kept exactly as written. Anything
    that is not a JSON object gives nulls.
    """
    obj = is_json_object(parsed)

    def field(name: str) -> Column:
        return F.when(obj, parsed.getField("j").getField(name))

    numeric_time = F.when(~parsed.getField(QUOTED_TIME_FIELD), field("@timestamp").try_cast("double"))
    return {
        "symbol": field("symbol"),
        "bar_ts": epoch_to_timestamp(numeric_time),
        "open": text_to_double(field("open")),
        "high": text_to_double(field("high")),
        "low": text_to_double(field("low")),
        "close": text_to_double(field("close")),
        "volume": text_to_int32(field("volume")),
    }


# Ids of published records: the batch or response id times this factor plus the
# record's position in it, so ids rise in publish order.
MESSAGE_ID_FACTOR = 1_000_000


def message_id(source_id: Column, position: Column) -> Column:
    """The message id of a record, from the id of its batch or response and its position there.

    Where the id times the factor exceeds a long, or the position the factor, it is a
    hash of both: still the record's own, but without an order."""
    rising = F.try_add(F.try_multiply(source_id, F.lit(MESSAGE_ID_FACTOR)), position)
    return F.coalesce(F.when(position < MESSAGE_ID_FACTOR, rising), F.xxhash64(source_id, position))


def encode_bar_message(bar_ts: Column, open_: Column, high: Column, low: Column,
                       close: Column, volume: Column, symbol: Column) -> Column:
    """JSON bar message: ``@timestamp`` as epoch seconds (a number; left out
    when null), the five values as text and the symbol."""
    return F.to_json(F.struct(
        whole_epoch_seconds(bar_ts).cast("double").alias("@timestamp"),
        open_.alias("open"), high.alias("high"), low.alias("low"),
        close.alias("close"), volume.alias("volume"), symbol.alias("symbol")))

"""Text-to-number rules applied to wire values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER_REGEX = r"^[+-]?[0-9]+$"
TYPE_SUFFIX_REGEX = r"[0-9.][dDfF]\s*$"


def text_to_double(text: Column) -> Column:
    """A number's text as a double: ``NaN`` gives NaN; empty or non-numeric
    text gives null, also with a Java type suffix (``1d``, ``1.5f``).
    Independent of the session's ANSI mode."""
    return F.when(~text.rlike(TYPE_SUFFIX_REGEX), text.try_cast("double"))


def text_to_int32(text: Column) -> Column:
    """A whole number's text as a 32-bit int; null for fractions (``12.7``),
    values outside -2^31 .. 2^31-1 and anything non-numeric."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(WHOLE_NUMBER_REGEX), trimmed.try_cast("int"))

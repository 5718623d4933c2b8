"""JSON texts read strictly: Spark's parser by default also takes single quotes and
bare ``NaN``, and ignores whatever follows the first value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else; never null.

    As the first of two elements of an array, only a single value leaves two."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))

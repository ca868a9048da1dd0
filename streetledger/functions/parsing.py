"""Strict parsing of string values from the source.

Spark's casts accept whitespace, exponents, 'NaN' and dates without a time. The source never emits
these, so they indicate corrupt data and are treated as malformed.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, when

INTEGER = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
TIMESTAMP = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"
)

_PATTERNS_BY_TYPE = {
    "int": INTEGER,
    "bigint": INTEGER,
    "double": DECIMAL_PATTERN,
    "timestamp_ntz": TIMESTAMP,
}


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator so predicate pushdown cannot duplicate it in later filters."""
    return explode(array(value))


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a string as the given Spark type, returning null if it is empty, malformed or out of range."""
    if data_type == "string":
        return when(text != "", text)
    value = text.try_cast(data_type)
    is_valid = text.rlike(_PATTERNS_BY_TYPE[data_type])
    if data_type == "double":
        is_valid &= F.abs(value) < math.inf
    return when(is_valid, value)

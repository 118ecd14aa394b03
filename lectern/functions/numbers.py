"""Expressions that parse numbers from strings. Invalid input returns null and never fails a job.

Spark's casts also accept exponents, ``NaN`` and surrounding tabs, so the format is validated first.
The integer part is limited to nine digits, which keeps every value within the 32-bit integer range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]{1,9}(\.[0-9]+)? *\z"


def whole_number(text: Column) -> Column:
    """Parse an optionally signed integer of one to nine digits, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def decimal_number(text: Column) -> Column:
    """Parse a double in the :func:`whole_number` format with an optional fractional part."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def whole_part(text: Column) -> Column:
    """Parse the integer part of a :func:`decimal_number`, so ``'72.9'`` returns 72."""
    return F.when(
        text.rlike(_DECIMAL_PATTERN), F.substring_index(text, ".", 1).try_cast("int")
    )

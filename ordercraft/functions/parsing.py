"""Typing of feed text.

Feeds deliver every field as text.  Numbers are typed only when the text is a
plain number: ``' 8'``, ``'7.0'``, ``'$12.50'`` or ``'1,299.00'`` are not, and
become NULL, exactly as a strict CSV reader with a typed schema would treat
them.  The patterns are checked before casting because Spark's cast trims
white space and would accept ``' 8'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus and digits, nothing else (``\z`` also refuses a trailing newline).
INT_TEXT = r"^-?[0-9]+\z"
# A plain decimal number with an optional minus: ``12``, ``12.5``, ``12.``, ``.5``.
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The one non-numeric spelling a feed uses for a missing price.
NAN_TEXT = "NaN"


def blank_to_null(text: Column) -> Column:
    """Empty text counts as missing; white space is content and is kept."""
    return F.when(text != "", text)


def parse_int32(text: Column) -> Column:
    """Text of an optional minus and digits within 32-bit range as int, else NULL."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """A plain decimal number as double, ``NaN`` as NaN, anything else NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")).when(
        text == NAN_TEXT, F.lit(float("nan"))
    )

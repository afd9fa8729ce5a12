"""Exact money arithmetic.

Prices are typed as double, but sums of money are taken in decimal so that the
result does not depend on the order rows are added in, then rounded half up to
cents.  A double converts to decimal through its shortest decimal spelling, so
``20.68`` stays exactly ``20.68``.  NaN and infinities have no value and are
skipped.  Amounts too large for the decimal type are added as doubles beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Amounts below this are added exactly, with 15 decimals.  Times a 32-bit quantity they fill 38 digits,
# the most that Spark's decimals hold.
EXACT_BELOW = 1e12
EXACT_TYPE = "decimal(27,15)"


def sum_money(amount: Column, qty: Column | None = None) -> Column:
    """The sum of a double amount, each times ``qty`` if given: a struct of an exact part and the too large amounts."""
    size = F.abs(amount)
    exact = F.when(size < EXACT_BELOW, amount.try_cast(EXACT_TYPE))
    large = F.when((size >= EXACT_BELOW) & (size < float("inf")), amount)
    if qty is not None:
        exact, large = qty.cast("decimal(10,0)") * exact, qty * large
    return F.struct(F.sum(exact).alias("exact"), F.sum(large).alias("large"))


def sum_totals(total: Column, window: WindowSpec | None = None) -> Column:
    """The sum of results of :func:`sum_money`, per group or over a window."""
    parts = {part: F.sum(total[part]) for part in ("exact", "large")}
    return F.struct(*[(value.over(window) if window else value).alias(part) for part, value in parts.items()])


def _added(exact: Column, large: Column) -> Column:
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def unrounded(total: Column) -> Column:
    """A result of :func:`sum_money` as double; NULL if there was nothing to add."""
    return _added(total["exact"].cast("double"), total["large"])


def cents(total: Column) -> Column:
    """A result of :func:`sum_money` rounded half up (away from zero) to 2 places, as double."""
    return _added(F.round(total["exact"], 2).cast("double"), total["large"])

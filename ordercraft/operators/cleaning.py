"""Typing and row screening of order feed records."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.parsing import blank_to_null, parse_int32, parse_price
from ordercraft.schema import DATETIME_SENTINEL, OPTIONAL_FIELDS, ORDER_FIELDS

# Fields typed as 32-bit integers by both cleaners.
INT_FIELDS: tuple[str, ...] = ("order_id", "customer_id", "product_id", "qty")


def typed_field(name: str, *, txn_id_as_int: bool) -> Column:
    """One feed field typed by the cleaning rules: empty text is NULL, numbers are strict."""
    text = blank_to_null(F.col(name))
    if name in INT_FIELDS or (txn_id_as_int and name == "payment_txn_id"):
        return parse_int32(text).alias(name)
    if name == "price":
        return parse_price(text).alias(name)
    return text.alias(name)


def type_order_fields(raw: DataFrame, *, txn_id_as_int: bool, keep: Iterable[str] = ()) -> DataFrame:
    """Type the 16 feed fields; columns named in ``keep`` pass through unchanged.

    The order cleaner reads the payment transaction id as an int, so a feed whose
    ids exceed 32 bits loses those rows there; the product sales cleaner keeps
    it as text.
    """
    cols = [typed_field(name, txn_id_as_int=txn_id_as_int) for name in ORDER_FIELDS]
    return raw.select(*cols, *[F.col(k) for k in keep])


def complete_condition(columns: Iterable[str], *, nan_is_missing: bool = False) -> Column:
    """True when every named column holds a value (and, optionally, price is not NaN)."""
    cond = None
    for name in columns:
        if name in OPTIONAL_FIELDS:
            continue
        test = F.col(name).isNotNull()
        cond = test if cond is None else cond & test
    if nan_is_missing:
        cond = cond & ~F.isnan(F.col("price"))
    return cond


def drop_incomplete(df: DataFrame, *, nan_is_missing: bool = False) -> DataFrame:
    """Drop rows missing any feed field but ``failure_reason``; ``isNotNull`` tests push into scans."""
    present = [name for name in ORDER_FIELDS if name in df.columns]
    return df.filter(complete_condition(present, nan_is_missing=nan_is_missing))


def drop_blank_fields(raw: DataFrame) -> DataFrame:
    """Drop raw feed rows with a required field missing or empty, before any typing.

    These tests are on the stored text columns, so Spark pushes them into the
    Parquet scan (``IsNotNull``, ``Not(EqualTo(..., ''))``), where row groups
    can be skipped from their statistics; typing then only has to reject
    numbers that do not parse.
    """
    cond = None
    for name in ORDER_FIELDS:
        if name in OPTIONAL_FIELDS:
            continue
        test = F.col(name).isNotNull() & (F.col(name) != "")
        cond = test if cond is None else cond & test
    return raw.filter(cond)


def drop_sentinel(df: DataFrame, column: str = "datetime", value: str = DATETIME_SENTINEL) -> DataFrame:
    """Drop rows whose column holds the placeholder value (a NULL fails the test too)."""
    return df.filter(F.col(column) != value)


def split_part(text: Column, separator: str, index: int) -> Column:
    """The 0-based ``index``-th part of text split at every occurrence of ``separator``; NULL if absent."""
    return F.get(F.split(text, re.escape(separator), -1), index)

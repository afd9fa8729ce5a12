"""Repair of raw order CSV lines written without reliable quoting.

The feed's writers forgot to quote some values, so a line is repaired as
text: quotes are removed, comma-bearing country names are rewritten, the line
is split at every comma, and a category that was split in two is glued back.
Every step is a native string or array expression, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordercraft.schema import DATETIME_SENTINEL

# Comma-bearing country names and their comma-free spellings, in the order they are tried.
# Only the first rule whose name occurs applies, to its first occurrence; the character
# after the name (the field separator, if any) is replaced by the comma ending the new name.
COUNTRY_REWRITES: tuple[tuple[str, str], ...] = (
    ("Bonaire, Sint Eustatius, and Saba", "Bonaire Sint Eustatius and Saba,"),
    ("Korea, South", "South Korea,"),
    ("Korea, North", "North Korea,"),
)

FIELD_COUNT = 16
# 0-based positions: the category that an unquoted comma splits in two, and the timestamp.
CATEGORY_AT = 5
DATETIME_AT = 9


def strip_quotes(line: Column) -> Column:
    """Remove every double quote."""
    return F.translate(line, '"', "")


def rewrite_country(line: Column) -> Column:
    """Apply the first country rewrite whose name occurs in the line, once."""
    expr = None
    for old, new in COUNTRY_REWRITES:
        pattern = r"(?s)^(.*?)\Q" + old + r"\E.?"
        replaced = F.regexp_replace(line, pattern, "$1" + new)
        test = line.contains(old)
        expr = F.when(test, replaced) if expr is None else expr.when(test, replaced)
    return expr.otherwise(line)


def split_fields(line: Column) -> Column:
    """Split at every comma, keeping empty fields, also trailing ones."""
    return F.split(line, ",", -1)


def merge_overflow(fields: Column, at: int = CATEGORY_AT, width: int = FIELD_COUNT) -> Column:
    """With more than ``width`` fields, append field ``at + 1`` to field ``at`` (no separator), once."""
    merged = F.concat(
        F.slice(fields, 1, at),
        F.array(F.concat(F.get(fields, at), F.get(fields, at + 1))),
        F.slice(fields, at + 3, F.size(fields) - (at + 2)),
    )
    return F.when(F.size(fields) > width, merged).otherwise(fields)


def repaired_fields(line: Column) -> Column:
    """The field array of a raw line after quote removal, country rewrite, split and merge."""
    return merge_overflow(split_fields(rewrite_country(strip_quotes(line))))


def datetime_parts(fields: Column) -> Column:
    """The timestamp field split at single spaces."""
    return F.split(F.get(fields, DATETIME_AT), " ", -1)


def time_parts(fields: Column) -> Column:
    """The time part of the timestamp split at colons; NULL when the timestamp has no time."""
    return F.split(F.get(datetime_parts(fields), 1), ":", -1)


def rejection_check(fields: Column) -> Column:
    """The first check a repaired record fails, or NULL when it passes them all.

    ``width``: not exactly 16 fields; ``sentinel``: the timestamp is the
    placeholder; ``blank_field``: one of the first 15 fields is empty (white
    space counts as content); ``bad_datetime``: the timestamp has no time part
    of at least three colon-separated parts.
    """
    blank = F.array_contains(F.slice(fields, 1, FIELD_COUNT - 1), "")
    times = time_parts(fields)
    return (
        F.when(F.size(fields) != FIELD_COUNT, F.lit("width"))
        .when(F.get(fields, DATETIME_AT) == DATETIME_SENTINEL, F.lit("sentinel"))
        .when(blank, F.lit("blank_field"))
        .when(times.isNull() | (F.size(times) < 3), F.lit("bad_datetime"))
    )


def joined_output(fields: Column) -> Column:
    """The 19-field output line: the date in place of the timestamp, then hour, minute and second."""
    out = F.concat(
        F.slice(fields, 1, DATETIME_AT),
        F.array(F.get(datetime_parts(fields), 0)),
        F.slice(fields, DATETIME_AT + 2, FIELD_COUNT - DATETIME_AT - 1),
        F.slice(time_parts(fields), 1, 3),
    )
    return F.array_join(out, ",")

"""Joins of generated rows to small dimension tables, and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _size_in_bytes(text: str) -> int:
    """A Spark size setting such as ``10485760b``, ``10m`` or ``-1`` in bytes."""
    text = text.strip().lower()
    units = {"b": 1, "k": 2**10, "kb": 2**10, "m": 2**20, "mb": 2**20, "g": 2**30, "gb": 2**30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].lstrip("-").isdigit():
            return int(text[: -len(suffix)]) * units[suffix]
    return int(text)


def measured_bytes(df: DataFrame) -> int:
    """The size of ``df``'s rows as JSON text, in bytes: one small aggregation job."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0]
    return int(size or 0)


def join_dimension(
    fact: DataFrame, dim: DataFrame, on: str | Sequence[str], limit_bytes: int | None = None
) -> DataFrame:
    """Inner-join ``dim`` to ``fact``, broadcasting ``dim`` only when its measured size fits.

    The dimension's size is measured, not estimated, against ``limit_bytes``
    (by default the session's broadcast threshold).  Beyond it the join is a
    regular shuffle join, which adaptive execution can still split when keys
    are skewed.
    """
    threshold = limit_bytes
    if threshold is None:
        threshold = _size_in_bytes(fact.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b"))
    if 0 < threshold and measured_bytes(dim) <= threshold:
        dim = F.broadcast(dim)
    return fact.join(dim, on, "inner")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, idx_col: str = "idx") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered ``0 .. k-1`` in ``idx_col``.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most ``k`` rows per task, so only ``k`` rows ever meet in one place; the
    numbering window then runs over those ``k`` rows.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(idx_col, (F.row_number().over(Window.orderBy(*order_by)) - 1).cast("int"))

"""Approximate and heavy-hitter aggregates that stay bounded under skew.

All three are mergeable partial aggregates: each task folds its rows into a
fixed-size state per group (a HyperLogLog++ sketch, a quantile summary, a
count), and only those states cross the shuffle.  A key holding a third of
all rows therefore costs one state per task, never a third of the data in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (16,384 registers per group).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, by: Sequence[str], column: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """An estimate of distinct ``column`` values per group (HyperLogLog++, ``rsd`` relative error)."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).alias(out))


def approx_quantiles_by(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: dict[str, float],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per group, values of ``column`` at the given quantiles, each a value that occurs in the group."""
    probs = list(quantiles.values())
    sketch = F.percentile_approx(column, probs, accuracy).alias("_q")
    grouped = df.groupBy(*by).agg(sketch)
    return grouped.select(*by, *[F.get(F.col("_q"), i).alias(name) for i, name in enumerate(quantiles)])


def frequent_items(df: DataFrame, column: str, min_share: float, out: str = "rows") -> DataFrame:
    """Values of ``column`` held by at least ``min_share`` of all rows, with their row counts.

    Counts are exact: a grouped count combines rows per task before the
    shuffle, so its cost is one row per distinct value and task.  The total is
    a scalar subquery summing those same counts, so Spark reuses the grouped
    count's shuffle instead of scanning the input again.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(out))
    total = counts.agg(F.sum(out))
    # The share is a decimal literal, so a count of exactly that share compares exactly.
    return counts.filter(F.col(out) >= F.lit(Decimal(repr(min_share))) * total.scalar())

"""Three-sigma screening: global bounds, a filter, flags and iterative clipping.

Bounds are global statistics of a column, so any plan needs them before it
can test a row.  They are computed by one aggregation job (partial
aggregates per task, one row per task shuffled) whose few numbers come back
as literals; the filter is then a second, plain pass with no join.  Scalar
subqueries would keep the plan lazy, but Spark re-runs one per reference of
a bound, rescanning the input each time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.session import reliable_checkpoint


def _mean(column: str) -> Column:
    low, high = F.min(column).cast("double"), F.max(column).cast("double")
    return F.least(F.greatest(F.avg(column), low), high)


def sigma_bounds(df: DataFrame, columns: Sequence[str], k: float = 3.0) -> DataFrame:
    """One row: per column the mean, sample standard deviation and ``mean -/+ k`` deviations.

    With one row the deviation and bounds are NULL; with none, every column is NULL.
    The mean is kept within the smallest and largest value, which rounding could take it out of:
    equal values then have exactly their own value as mean and none breaks the bounds.
    """
    stats = df.agg(*[e for c in columns for e in (_mean(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_stddev"))])
    out = []
    for c in columns:
        mean, sd = F.col(f"{c}_mean"), F.col(f"{c}_stddev")
        out += [mean, sd, (mean - F.lit(k) * sd).alias(f"{c}_lower"), (mean + F.lit(k) * sd).alias(f"{c}_upper")]
    return stats.select(*out)


def _bound_tests(df: DataFrame, columns: Sequence[str], k: float) -> dict[str, Column]:
    """Per column, a test that is true when the value lies within its bounds (or the deviation is NULL)."""
    bounds = sigma_bounds(df, columns, k).first()
    tests = {}
    for c in columns:
        lower, upper = bounds[f"{c}_lower"], bounds[f"{c}_upper"]
        tests[c] = F.lit(True) if lower is None else F.col(c).between(F.lit(lower), F.lit(upper))
    return tests


def drop_sigma_outliers(df: DataFrame, columns: Sequence[str], k: float = 3.0) -> DataFrame:
    """Keep rows within every column's bounds, all taken from ``df`` in one round; bounds inclusive."""
    tests = _bound_tests(df, columns, k)
    cond = None
    for t in tests.values():
        cond = t if cond is None else cond & t
    return df.filter(cond)


def flag_sigma_outliers(df: DataFrame, columns: Sequence[str], k: float = 3.0) -> DataFrame:
    """Rows breaking at least one column's bounds, with a ``<column>_outlier`` flag per column."""
    tests = _bound_tests(df, columns, k)
    flagged = df.withColumns({f"{c}_outlier": ~t for c, t in tests.items()})
    cond = None
    for c in columns:
        flag = F.col(f"{c}_outlier")
        cond = flag if cond is None else cond | flag
    return flagged.filter(cond)


def _moments(values: DataFrame, column: str, pivot: float) -> tuple[int, float, float]:
    """Row count, mean and sum of squared deviations of ``column`` over a table of (value, row count).

    Differences from a pivot near most values are summed, which loses no digits to large sums and cannot overflow.
    """
    off, rows = F.col(column) - F.lit(pivot), F.col("_rows")
    n, total, squares, low, high = values.agg(
        F.sum(rows), F.sum(rows * off), F.sum(rows * off * off), F.min(column), F.max(column)
    ).first()
    if not n:
        return 0, 0.0, 0.0
    return n, min(max(pivot + total / n, low), high), max(squares - total * total / n, 0.0)


def clip_bounds_until_stable(df: DataFrame, column: str, k: float = 3.0) -> tuple[float, float] | None:
    """The final bounds of repeated three-sigma clipping of one column, or None if no round applies.

    A round computes the mean and sample deviation of the rows kept so far and
    keeps values within ``mean -/+ k`` deviations.  Rounds repeat until one
    removes nothing or fewer than two rows remain.  Because every round keeps
    an interval of values, the kept rows are always those within the latest
    bounds, so a round is one aggregation over the table of distinct values
    and their row counts.  That table is checkpointed once (it is no larger
    than the number of distinct values); each round then runs one small job
    returning a few sums, from which the driver derives the next bounds.  The first
    round takes its bounds from :func:`sigma_bounds`, so it keeps what
    :func:`drop_sigma_outliers` keeps, to the last digit.
    """
    values = reliable_checkpoint(df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows")))
    x = F.col(column)
    lower = upper = None
    previous = None
    pivot = values.agg(F.percentile_approx(column, 0.5, 1000)).first()[0] or 0.0
    while True:
        current = values if lower is None else values.filter(x.between(F.lit(lower), F.lit(upper)))
        n, mean, squares = _moments(current, column, float(pivot))
        if n == previous or n < 2:
            # The last round removed nothing, or too few rows remain for a deviation.
            break
        if lower is None:
            bounds = sigma_bounds(df, [column], k).first()
            new_lower, new_upper = bounds[f"{column}_lower"], bounds[f"{column}_upper"]
        else:
            sd = math.sqrt(squares / (n - 1))
            new_lower, new_upper = mean - k * sd, mean + k * sd
        # Rows kept so far lie within the earlier bounds, so the kept interval is the intersection.
        if lower is not None:
            new_lower, new_upper = max(lower, new_lower), min(upper, new_upper)
        lower, upper, previous = new_lower, new_upper, n
    return None if lower is None else (lower, upper)


def sigma_clip_until_stable(df: DataFrame, column: str, k: float = 3.0) -> DataFrame:
    """Rows left after repeating three-sigma clipping of ``column`` until it removes nothing."""
    bounds = clip_bounds_until_stable(df, column, k)
    if bounds is None:
        return df
    return df.filter(F.col(column).between(F.lit(bounds[0]), F.lit(bounds[1])))

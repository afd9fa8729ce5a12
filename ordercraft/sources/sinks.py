"""Writers of job results.

Spark's CSV writer trims white space around values by default; the jobs keep
it, since ``'Couch '`` and ``'Couch'`` are different categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordercraft.sources.feeds import CSV_OPTIONS

_WRITE_OPTIONS = {
    "sep": CSV_OPTIONS["sep"],
    "quote": CSV_OPTIONS["quote"],
    "escape": CSV_OPTIONS["escape"],
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, *, header: bool, mode: str = "errorifexists") -> None:
    """Write a folder of CSV parts; ``mode`` is a Spark save mode (``overwrite``, ``errorifexists``, ...)."""
    df.write.mode(mode).options(**_WRITE_OPTIONS).option("header", header).csv(path)


def write_lines(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write the single string column of ``df`` as a folder of text parts, one value per line, no header."""
    df.write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> None:
    """Write Parquet, optionally one folder per value of ``partition_by``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

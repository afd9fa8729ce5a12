"""Naming DataFrames for Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql`` against it.

    The SQL is planned by the same optimizer as the DataFrame API, so a report
    written in SQL gets the same pruning, pushdown and partial aggregation.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)

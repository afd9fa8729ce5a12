"""Access to a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ordercraft.schema import ORDER_FIELDS


# Scans with fewer splits than this are small (at most a few row groups) and cheap to redistribute.
SMALL_SCAN_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a small scan over all cores before CPU-heavy per-row work.

    A table stored as one or a few row groups is read by as many tasks; its
    rows are then spread over the cluster at the cost of one small shuffle.
    Any larger table is already read by many tasks and is returned as it is,
    with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < min(cores, SMALL_SCAN_SPLITS):
        return df.repartition(cores)
    return df


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
    *,
    spread_rows: bool = False,
) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; naming columns prunes the scan to them."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    df = df if columns is None else df.select(*columns)
    return spread(df) if spread_rows else df


def order_feed(spark: SparkSession, tables_dir: str, *, with_source: bool = False) -> DataFrame:
    """The 16 text fields of the delivered order records, optionally with their source file."""
    cols = list(ORDER_FIELDS) + (["source_file"] if with_source else [])
    return read_table(spark, tables_dir, "shop_orders", cols)

"""Intermediate tables in the shared checkpoint folder, and joins against lists of measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.session import scratch_folder

# A list of ids is broadcast up to this many rows (16 bytes each, so at most about 64 MB).
BROADCAST_ROWS = 4_000_000


def documents_table(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet to a new folder under ``spark.checkpoint.dir`` and read back.

    The rows are computed once; whatever reads them later survives the loss of any executor.
    The folder stays, because the returned DataFrame is lazy: clear the checkpoint folder
    between jobs as for Spark's own checkpoints.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored narrow table for broadcasting if it is counted to be small; else leave it to a shuffled join."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

"""Gap-free row numbers in a sort order, computed without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Instead the rows are range-partitioned on the sort key and sorted within each
partition; each row's position in its partition is known locally, and a table
of partition sizes (one row per partition, so its size is bounded by the
partition count, not the data) gives each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.session import reliable_checkpoint

# Rows that callers of `number_in_ranges` should put in one range at most.
ROWS_IN_RANGE = 65_536


def number_in_ranges(df: DataFrame, row_range: Column, order_by: Sequence[str | Column], id_col: str = "id", start: int = 1) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start + 1, ...`` by ``row_range``, then ``order_by``, with no gaps.

    Nothing is computed before the plan runs and nothing is written.  ``row_range`` splits the rows
    into ranges of at most some ``ROWS_IN_RANGE`` rows, each numbered in one task; the sizes of all
    ranges are broadcast (16 bytes each).  The order key must be unique within a range.
    """
    ranged = df.withColumn("_range", row_range)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    nth = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    numbered = ranged.withColumn("_nth", nth).join(F.broadcast(offsets), "_range")
    return numbered.withColumn(id_col, F.col("_offset") + F.col("_nth") + (start - 1)).drop("_range", "_offset", "_nth")


_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start + 1, ...`` in ``order_by`` order, with no gaps.

    The order key should be unique; ties are numbered in an arbitrary but
    fixed order.  The positioned rows are checkpointed, so the numbering is
    computed once and a lost executor cannot renumber a partition.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = reliable_checkpoint(
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    )
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _POSITION_BITS)
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, F.lit(start) + F.col("_offset") + position).drop("_part", "_mid", "_offset")

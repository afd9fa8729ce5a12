"""Readers of delivered files.

Feed files are CSV without a reliable header; fields are bound by position
to an explicit 16-column text schema (no inference pass over the data), and
typing is left to the jobs so that one typing rule applies to every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.operators.dimensions import join_dimension
from ordercraft.schema import feed_schema
from ordercraft.session import reliable_checkpoint

# CSV dialect of the feeds: comma separated, double quotes, a quote inside a quoted value doubled.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_order_feed(spark: SparkSession, path: str, *, header: bool = False) -> DataFrame:
    """Order feed CSV files bound by position to the 16 text fields, with each row's ``source_file``.

    Short records are padded with NULL and long ones cut to 16 fields.  White
    space around values is kept: it is part of the delivered text.
    """
    reader = spark.read.schema(feed_schema()).options(**CSV_OPTIONS).option("header", header)
    return reader.csv(path).withColumn("source_file", F.col("_metadata.file_path"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path`` (column ``line``); no header or quote handling."""
    return spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"))


# The split table has one small row per file split (about 1 M rows for 100 TB in 128 MB
# splits); broadcasting it up to this measured size avoids shuffling every line.
SPLIT_TABLE_BROADCAST_BYTES = 256 * 2**20


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their file and 1-based line number, for files of any size.

    Files are read in splits as usual, so a file holding a third of all lines
    is still spread over many tasks.  A line belongs to the split it starts
    in, and a split's lines are read in order by one task, so a line's number
    is the count of lines in the file's earlier splits plus its position in
    its own split.  The per-split counts form a table with one row per split;
    it is checkpointed and joined back, broadcast when its measured size is
    within ``SPLIT_TABLE_BROADCAST_BYTES``.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = lines.groupBy("source_file", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = reliable_checkpoint(
        splits.select("source_file", "_split", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    )
    numbered = join_dimension(lines, offsets, ["source_file", "_split"], limit_bytes=SPLIT_TABLE_BROADCAST_BYTES)
    line_no = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return numbered.select("source_file", line_no.cast("int").alias("line_no"), "line")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, column types inferred from all rows.

    Inference is an extra pass over the files.  A sample would not do: one that
    holds only whole prices makes the column an integer and every other price null.
    """
    return spark.read.options(**CSV_OPTIONS).csv(path, header=True, inferSchema=True)


def read_csv_columns(spark: SparkSession, path: str, positions: dict[int, str], *, header: bool = False) -> DataFrame:
    """Pick columns of a CSV lookup list by 0-based position, as text, under the given names.

    With ``header=False`` a header line, if any, is read as data, which suits
    lists whose first line must count like any other.
    """
    df = spark.read.options(**CSV_OPTIONS).csv(path, header=header)
    return df.select(*[F.col(df.columns[i]).alias(name) for i, name in sorted(positions.items())])

"""Continuous cleaning of arriving order files, restartable without loss or duplication.

Each job reads new files incrementally from a landing folder, applies exactly
the batch plan to each micro-batch, and writes through a sink that commits
once per batch.  Progress (files seen, batches committed, aggregation state)
lives in the checkpoint folder, so a stopped or failed job resumes after the
last committed batch: no file is processed twice and none is skipped.

* Row-wise jobs (line repair, order cleaning, product sales cleaning) append
  to a file sink, whose commit log makes a re-run batch replace, not repeat,
  its output.
* The sales report keeps running totals per (category, country) in the state
  store and writes the whole report, one row per group, as a new version with
  every batch.  Readers take the newest complete version.  No watermark is
  needed: state is one row per group, and late orders simply add to theirs.

``max_files_per_trigger`` bounds each micro-batch, so a backlog of files is
worked off in batches of steady size instead of one huge batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordercraft.plans.lines import repair_order_lines
from ordercraft.plans.orders import clean_orders
from ordercraft.plans.product_sales import clean_product_sales, sales_report
from ordercraft.schema import feed_schema
from ordercraft.sources.feeds import CSV_OPTIONS
from ordercraft.sources.folders import exists, remove_folder, subfolders

DEFAULT_FILES_PER_TRIGGER = 100

# Spark forgets files a week older than the newest one it has seen, and would then skip those that
# arrive late.  No delivery is this late, so every file is read; the stream remembers the name of each
# file ever read, so move read files out of the landing folder once their number slows its listing.
OLDEST_DELIVERY = "36500d"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def stream_order_feed(
    spark: SparkSession,
    landing_path: str,
    *,
    header: bool = False,
    file_format: str = "csv",
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """New order feed files under ``landing_path`` as a stream, bound by position to the 16 text fields."""
    reader = spark.readStream.schema(feed_schema())
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", OLDEST_DELIVERY)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS).option("header", header)
    return reader.format(file_format).load(landing_path)


def stream_lines(spark: SparkSession, landing_path: str, *, max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """New files under ``landing_path`` as a stream of plain lines (column ``line``)."""
    reader = spark.readStream.format("text")
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", OLDEST_DELIVERY)
    return reader.load(landing_path).select(F.col("value").alias("line"))


def start_repair_order_lines(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Repair lines of arriving files and append them to a text folder."""
    repaired = repair_order_lines(stream_lines(spark, landing_path, max_files_per_trigger=max_files_per_trigger))
    writer = repaired.writeStream.format("text").outputMode("append").option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start(output_path)


def start_clean_orders(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    header: bool = False,
    file_format: str = "csv",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Clean arriving feed files into the 20-column order table (Parquet, appended)."""
    feed = stream_order_feed(
        spark, landing_path, header=header, file_format=file_format, max_files_per_trigger=max_files_per_trigger
    )
    cleaned = clean_orders(feed)
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start(output_path)


def start_clean_product_sales(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    header: bool = False,
    file_format: str = "csv",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Clean and recode arriving feed files into the product sales table (Parquet, appended)."""
    feed = stream_order_feed(
        spark, landing_path, header=header, file_format=file_format, max_files_per_trigger=max_files_per_trigger
    )
    sales = clean_product_sales(feed)
    writer = sales.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    return _trigger(writer, available_now, interval).start(output_path)


# The newest versions of the report that a running job keeps, so that a reader can finish with an older one.
REPORT_VERSIONS = 3

# The running totals are one row per group, so a few partitions hold them.  Each task of a batch reports to the
# driver on every partition of the state: that traffic grows with the square of their number, in every batch.
STATE_PARTITIONS = 16

REPORT_SCHEMA = "Category string, country string, Sales double, Units_Sold bigint"


def _publish(report_path: str):
    """Write each batch's whole report as a new version, and remove old ones that this run has written."""
    written: list[str] = []

    def write(report: DataFrame, batch_id: int) -> None:
        # A batch run again after a failure has the same totals, in a folder of its own.
        version = f"{report_path}/version={batch_id}-{uuid.uuid4().hex[:8]}"
        report.write.parquet(version)
        written.append(version)
        if len(written) > REPORT_VERSIONS:
            remove_folder(report.sparkSession, written.pop(0))

    return write


@contextmanager
def _few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """A stream started inside gets few state partitions; one restarted keeps those in its checkpoint."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_sales_by_category_country(
    spark: SparkSession,
    landing_path: str,
    report_path: str,
    checkpoint_path: str,
    *,
    header: bool = False,
    file_format: str = "csv",
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Keep the per-category-and-country sales report current as feed files arrive.

    Running totals are the exact price sum and the row count per group.  A report
    folder belongs to one checkpoint folder; :func:`read_sales_report` reads it.
    """
    feed = stream_order_feed(
        spark, landing_path, header=header, file_format=file_format, max_files_per_trigger=max_files_per_trigger
    )
    report = sales_report(clean_product_sales(feed), by_country=True)
    writer = report.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path)
    with _few_state_partitions(spark):
        return _trigger(writer.foreachBatch(_publish(report_path)), available_now, interval).start()


def _batch_of(version: str) -> int:
    return int(version.removeprefix("version=").split("-")[0])


def read_sales_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The current report: its newest version that was written to the end; empty before the first."""
    versions = [name for name in subfolders(spark, report_path) if name.startswith("version=")]
    for version in sorted(versions, key=_batch_of, reverse=True):
        path = f"{report_path}/{version}"
        if exists(spark, f"{path}/_SUCCESS"):
            return spark.read.schema(REPORT_SCHEMA).parquet(path)
    return spark.createDataFrame([], REPORT_SCHEMA)

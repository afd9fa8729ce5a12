"""Batch jobs from delivered files to written results.

Each job reads its inputs, runs one of the plans and writes the result to a new
folder.  No job writes to an existing one, so a rerun can neither replace
published figures nor repeat rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ordercraft.plans.catalogue import write_priced_catalogue
from ordercraft.plans.line_records import lines_without_record, load_order_lines
from ordercraft.plans.lines import rejected_lines, repair_order_lines
from ordercraft.plans.orders import clean_orders
from ordercraft.plans.outliers import clean_product_sales_no_outliers
from ordercraft.plans.product_sales import clean_product_sales, sales_reports
from ordercraft.plans.quality import rejected_orders
from ordercraft.plans.synthetic import DEFAULT_SEED, generate_orders_from_lists
from ordercraft.sources.feeds import read_csv_columns, read_csv_inferred, read_lines, read_numbered_lines, read_order_feed
from ordercraft.sources.folders import exists
from ordercraft.sources.sinks import write_csv, write_lines, write_table


def run_clean_orders(spark: SparkSession, feed_path: str, output_path: str, *, header: bool = False) -> None:
    """Feed files to the 20-column order reporting table, as CSV with a header; fails if the output exists."""
    cleaned = clean_orders(read_order_feed(spark, feed_path, header=header))
    write_csv(cleaned, output_path, header=True)


def run_clean_product_sales(
    spark: SparkSession, feed_path: str, output_path: str, *, header: bool = False, remove_outliers: bool = False
) -> None:
    """Feed files to the product sales table, as CSV with a header; fails if the output exists."""
    sales = clean_product_sales(read_order_feed(spark, feed_path, header=header))
    if remove_outliers:
        sales = clean_product_sales_no_outliers(sales)
    write_csv(sales, output_path, header=True, mode="errorifexists")


def run_sales_report(spark: SparkSession, sales_path: str, by_category_path: str, by_country_path: str) -> None:
    """Cleaned product sales (CSV with header, types inferred) to both sales reports, as CSV without header.

    Both reports come from one aggregation of the rows.  Neither is written if the output of one exists.
    """
    for path in (by_category_path, by_country_path):
        if exists(spark, path):
            raise FileExistsError(path)
    by_category, by_country = sales_reports(read_csv_inferred(spark, sales_path))
    write_csv(by_category, by_category_path, header=False, mode="errorifexists")
    write_csv(by_country, by_country_path, header=False, mode="errorifexists")


def run_quarantine_rejected_orders(spark: SparkSession, feed_path: str, quarantine_path: str, *, header: bool = False) -> None:
    """Write the feed rows the product sales cleaner drops, unchanged, into a new quarantine folder, split by reason."""
    rejected = rejected_orders(read_order_feed(spark, feed_path, header=header))
    write_table(rejected, quarantine_path, partition_by=("reason",))


def run_repair_order_lines(spark: SparkSession, lines_path: str, output_path: str) -> None:
    """Raw order files, read as plain lines, to a text folder of repaired lines; fails if it exists."""
    repaired = repair_order_lines(read_lines(spark, lines_path))
    write_lines(repaired, output_path, mode="errorifexists")


def run_quarantine_rejected_lines(spark: SparkSession, lines_path: str, quarantine_path: str) -> None:
    """Write the raw lines repair drops, with file, line number and reason, into a new quarantine folder."""
    rejected = rejected_lines(read_numbered_lines(spark, lines_path))
    write_table(rejected, quarantine_path, partition_by=("reason",))


def run_load_order_lines(spark: SparkSession, lines_path: str, records_path: str, aside_path: str) -> None:
    """Raw order files to order records, and the lines that hold none to a second new folder (both Parquet)."""
    for path in (records_path, aside_path):
        if exists(spark, path):
            raise FileExistsError(path)
    lines = read_numbered_lines(spark, lines_path)
    write_table(load_order_lines(lines), records_path)
    write_table(lines_without_record(lines), aside_path)


def run_price_catalogue(spark: SparkSession, catalogue_path: str, products_path: str, unpriced_path: str) -> None:
    """The catalogue export (Parquet) to priced, numbered products, setting unpriced listings aside."""
    write_priced_catalogue(spark.read.parquet(catalogue_path), products_path, unpriced_path)


def run_generate_orders(
    spark: SparkSession,
    given_names_path: str,
    surnames_path: str,
    cities_path: str,
    catalogue_path: str,
    output_path: str,
    *,
    orders: int,
    end: dt.date,
    seed: int = DEFAULT_SEED,
) -> None:
    """CSV lists to synthetic orders, as CSV with a header; fails if the output exists.

    Name lists hold a rank and a name, city lists the city, country and population in their 1st, 5th and
    10th columns, and the catalogue export the name, main category and price text in its 2nd, 3rd and
    10th.  Only the catalogue's first line is taken for a header.
    """
    given_names, surnames = (
        read_csv_columns(spark, path, {0: "name_rank", 1: "name"}) for path in (given_names_path, surnames_path)
    )
    cities = read_csv_columns(spark, cities_path, {0: "city", 4: "country", 9: "population"})
    catalogue = read_csv_columns(spark, catalogue_path, {1: "name", 2: "main_category", 9: "actual_price"})
    catalogue = catalogue.withColumn("catalogue_row", F.monotonically_increasing_id())
    generated = generate_orders_from_lists(given_names, surnames, catalogue, cities, orders, end=end, seed=seed)
    # The header of delivered order files ends with this name.
    write_csv(generated.withColumnRenamed("failure_reason", "failure reason"), output_path, header=True)

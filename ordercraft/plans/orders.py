"""Order cleaning into the reporting table, and the reports built on it.

The order cleaner types the feed (the payment transaction id as a 32-bit
int), drops rows with a missing field but ``failure_reason`` or the
placeholder datetime, and derives ``date``, ``time``, ``hour``, the two parts
of the category label and the line ``total``.  NaN prices are kept.

All reports here are single-pass aggregations: each task combines its rows
per group before the shuffle, so the reseller account that holds a tenth of
all orders costs one partial row per task, not a tenth of the data in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.money import cents, sum_money
from ordercraft.operators.cleaning import drop_blank_fields, drop_incomplete, drop_sentinel, split_part, type_order_fields
from ordercraft.plans.sql_fragments import CLEAN_ORDERS_SQL, MONEY_SQL_TYPE
from ordercraft.plans.tables import order_feed
from ordercraft.schema import CLEAN_ORDER_COLUMNS


def hour_of(time: Column) -> Column:
    """The text of ``time`` before its first colon."""
    return split_part(time, ":", 0)


def line_total() -> Column:
    """Quantity times price of an order row."""
    return F.col("qty") * F.col("price")


def derive_report_columns(typed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Add date, time, hour, the two category parts and the line total; drop their sources.

    ``date`` and ``time`` are the parts of ``datetime`` around the first single
    space, ``hour`` the text of ``time`` before its first colon.  The category
    splits at commas without trimming, so the second part keeps its leading
    space, and is NULL without a comma.
    """
    time = split_part(F.col("datetime"), " ", 1)
    return typed.withColumns(
        {
            "date": split_part(F.col("datetime"), " ", 0),
            "time": time,
            "hour": hour_of(time),
            "product_category_1": split_part(F.col("product_category"), ",", 0),
            "product_category_2": split_part(F.col("product_category"), ",", 1),
            "total": line_total(),
        }
    ).select(*CLEAN_ORDER_COLUMNS, *keep)


def clean_orders(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """The 20-column order reporting table; one row per kept feed record, repeats included.

    Columns named in ``keep`` follow unchanged.
    """
    present = drop_sentinel(drop_blank_fields(raw))
    typed = type_order_fields(present, txn_id_as_int=True, keep=keep)
    return derive_report_columns(drop_incomplete(typed), keep)


def clean_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20-column order reporting table cleaned from ``shop_orders``."""
    return clean_orders(order_feed(spark, tables_dir))


def _revenue(orders: DataFrame) -> F.Column:
    """Exact sum of qty times price over rows with a numeric price, in cents; 0 when there are none."""
    return F.coalesce(cents(sum_money(F.col("price"), F.col("qty"))), F.lit(0.0))


def daily_sales(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per order date (not per file arrival)."""
    return orders.groupBy("date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("qty").cast("bigint")).alias("units"),
        _revenue(orders).alias("revenue"),
    )


def daily_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per order date over the orders cleaned from ``shop_orders``."""
    return daily_sales(clean_orders_from_tables(spark, tables_dir))


def sales_by_customer(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per customer id; name variants of one id fall together."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("qty").cast("bigint")).alias("units"),
        _revenue(orders).alias("revenue"),
    )


def sales_by_customer_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per customer over the orders cleaned from ``shop_orders``."""
    return sales_by_customer(clean_orders_from_tables(spark, tables_dir))


def hourly_order_counts(orders: DataFrame) -> DataFrame:
    """Order rows per hour-of-day text; rows without a time part form the NULL group."""
    return orders.groupBy("hour").agg(F.count(F.lit(1)).alias("orders"))


def hourly_order_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows per hour-of-day text over the orders cleaned from ``shop_orders``."""
    return hourly_order_counts(clean_orders_from_tables(spark, tables_dir))


def split_order_categories(orders: DataFrame) -> DataFrame:
    """Order rows per pair of category parts, as the order cleaner splits the label."""
    return orders.groupBy("product_category_1", "product_category_2").agg(F.count(F.lit(1)).alias("orders"))


def split_order_categories_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows per pair of category parts over the orders cleaned from ``shop_orders``."""
    return split_order_categories(clean_orders_from_tables(spark, tables_dir))


def payment_failures_by_site(orders: DataFrame) -> DataFrame:
    """Orders, failed payments (exactly ``N``) and failure rate per shop site and payment type."""
    failed = F.count(F.when(F.col("payment_txn_success") == "N", F.lit(1)))
    return (
        orders.groupBy("ecommerce_website_name", "payment_type")
        .agg(F.count(F.lit(1)).alias("orders"), failed.alias("failed"))
        .withColumn("failure_rate", F.col("failed") / F.col("orders"))
    )


def payment_failures_by_site_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment failure counts and rates per site and payment type, from ``shop_orders``."""
    return payment_failures_by_site(clean_orders_from_tables(spark, tables_dir))


def failure_reason_counts(orders: DataFrame) -> DataFrame:
    """Failed payments per failure reason; a missing reason is one NULL group."""
    failed = orders.filter(F.col("payment_txn_success") == "N")
    return failed.groupBy("failure_reason").agg(F.count(F.lit(1)).alias("rows"))


def failure_reason_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed payments per failure reason over the orders cleaned from ``shop_orders``."""
    return failure_reason_counts(clean_orders_from_tables(spark, tables_dir))


# Reference SQL for the jobs above, over DuckDB views named like the tables.
CLEAN_ORDERS_REFERENCE_SQL = CLEAN_ORDERS_SQL

REVENUE_SQL = (
    f"CAST(ROUND(COALESCE(SUM(CAST(qty AS DECIMAL(10,0)) * "
    f"CASE WHEN isnan(price) THEN NULL ELSE CAST(price AS {MONEY_SQL_TYPE}) END), 0), 2) AS DOUBLE)"
)

DAILY_SALES_SQL = (
    f"SELECT date, COUNT(*) AS orders, CAST(SUM(qty) AS BIGINT) AS units, {REVENUE_SQL} AS revenue "
    f"FROM ({CLEAN_ORDERS_SQL}) o GROUP BY date"
)

SALES_BY_CUSTOMER_SQL = (
    f"SELECT customer_id, COUNT(*) AS orders, CAST(SUM(qty) AS BIGINT) AS units, {REVENUE_SQL} AS revenue "
    f"FROM ({CLEAN_ORDERS_SQL}) o GROUP BY customer_id"
)

HOURLY_ORDER_COUNTS_SQL = f"SELECT hour, COUNT(*) AS orders FROM ({CLEAN_ORDERS_SQL}) o GROUP BY hour"

SPLIT_ORDER_CATEGORIES_SQL = (
    "SELECT product_category_1, product_category_2, COUNT(*) AS orders "
    f"FROM ({CLEAN_ORDERS_SQL}) o GROUP BY product_category_1, product_category_2"
)

PAYMENT_FAILURES_BY_SITE_SQL = (
    "SELECT ecommerce_website_name, payment_type, COUNT(*) AS orders, "
    "COUNT(*) FILTER (WHERE payment_txn_success = 'N') AS failed, "
    "CAST(COUNT(*) FILTER (WHERE payment_txn_success = 'N') AS DOUBLE) / COUNT(*) AS failure_rate "
    f"FROM ({CLEAN_ORDERS_SQL}) o GROUP BY ecommerce_website_name, payment_type"
)

FAILURE_REASON_COUNTS_SQL = (
    f"SELECT failure_reason, COUNT(*) AS rows FROM ({CLEAN_ORDERS_SQL}) o "
    "WHERE payment_txn_success = 'N' GROUP BY failure_reason"
)

"""Approximate answers over the cleaned orders and product sales, and the repeated-record report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.operators.duplicates import repeated_records
from ordercraft.operators.sketches import approx_distinct_by, approx_quantiles_by, frequent_items
from ordercraft.plans.orders import clean_orders_from_tables
from ordercraft.plans.product_sales import clean_product_sales_from_tables
from ordercraft.plans.sql_fragments import CLEAN_ORDERS_SQL
from ordercraft.plans.tables import order_feed
from ordercraft.schema import ORDER_FIELDS

# Quantiles of the price report, by output column.
PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Share of all orders that makes a customer frequent.
FREQUENT_SHARE = 0.01


def distinct_customers_by_country(orders: DataFrame) -> DataFrame:
    """Estimated distinct customer ids per country, within about 1% (HyperLogLog++)."""
    return approx_distinct_by(orders, ["country"], "customer_id", "customers")


def distinct_customers_by_country_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per country over the orders cleaned from ``shop_orders``."""
    return distinct_customers_by_country(clean_orders_from_tables(spark, tables_dir))


def price_quantiles_by_category(sales: DataFrame) -> DataFrame:
    """Price quartiles and 99th percentile per category, each within 0.01% of the group's rows in rank."""
    by_category = sales.withColumnRenamed("product_category", "Category")
    return approx_quantiles_by(by_category, ["Category"], "price", PRICE_QUANTILES)


def price_quantiles_by_category_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price quartiles and 99th percentile per category over the product sales cleaned from ``shop_orders``."""
    return price_quantiles_by_category(clean_product_sales_from_tables(spark, tables_dir))


def frequent_customers(orders: DataFrame, min_share: float = FREQUENT_SHARE) -> DataFrame:
    """Customers holding at least ``min_share`` of all order rows, with their order counts."""
    return frequent_items(orders, "customer_id", min_share, out="orders")


def frequent_customers_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with at least 1% of the orders cleaned from ``shop_orders``."""
    return frequent_customers(clean_orders_from_tables(spark, tables_dir))


def repeated_order_rows(feed: DataFrame) -> DataFrame:
    """Order records delivered more than once, in a file or across files, with copy and file counts."""
    return repeated_records(feed, ORDER_FIELDS, "source_file")


def repeated_order_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once in ``shop_orders``, with copy and file counts."""
    return repeated_order_rows(order_feed(spark, tables_dir, with_source=True))


# Reference SQL (exact answers), over DuckDB views named like the tables.
FREQUENT_CUSTOMERS_SQL = (
    f"SELECT customer_id, COUNT(*) AS orders FROM ({CLEAN_ORDERS_SQL}) o GROUP BY customer_id "
    f"HAVING COUNT(*) >= {FREQUENT_SHARE} * (SELECT COUNT(*) FROM ({CLEAN_ORDERS_SQL}) a)"
)

REPEATED_ORDER_ROWS_SQL = (
    "SELECT "
    + ", ".join(ORDER_FIELDS)
    + ", COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files FROM shop_orders GROUP BY ALL HAVING COUNT(*) > 1"
)

DISTINCT_CUSTOMERS_BY_COUNTRY_EXACT_SQL = (
    f"SELECT country, COUNT(DISTINCT customer_id) AS customers FROM ({CLEAN_ORDERS_SQL}) o GROUP BY country"
)

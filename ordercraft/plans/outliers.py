"""Outlier screening of the product sales: bounds, filtered tables, flags and reports.

The product sales cleaner computes three-sigma bounds of quantity and price
but never applies them; these jobs apply them.  Both bounds come from the same
cleaned rows in one round, so removing quantity outliers does not move the
price bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.operators.outliers import drop_sigma_outliers, flag_sigma_outliers, sigma_bounds, sigma_clip_until_stable
from ordercraft.plans.product_sales import clean_product_sales_from_tables, sales_report
from ordercraft.plans.sql_fragments import CLEAN_PRODUCT_SALES_SQL, MONEY_SQL_TYPE

SCREENED_COLUMNS = ("qty", "price")


def order_sigma_bounds_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample deviation and three-sigma bounds of qty and price over the cleaned product sales."""
    return sigma_bounds(clean_product_sales_from_tables(spark, tables_dir), SCREENED_COLUMNS)


def clean_product_sales_no_outliers(sales: DataFrame, k: float = 3.0) -> DataFrame:
    """Product sales within the quantity and the price bounds, both from ``sales``."""
    return drop_sigma_outliers(sales, SCREENED_COLUMNS, k)


def clean_product_sales_no_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sales from ``shop_orders`` without three-sigma qty and price outliers."""
    return clean_product_sales_no_outliers(clean_product_sales_from_tables(spark, tables_dir))


def order_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned product sales rows outside the quantity or price bounds, flagged per bound."""
    return flag_sigma_outliers(clean_product_sales_from_tables(spark, tables_dir), SCREENED_COLUMNS)


def sales_by_category_no_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-category sales report over product sales without outliers, from ``shop_orders``."""
    return sales_report(clean_product_sales_no_outliers_from_tables(spark, tables_dir))


def sales_by_category_country_no_outliers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-category-and-country sales report without outliers, from ``shop_orders``."""
    return sales_report(clean_product_sales_no_outliers_from_tables(spark, tables_dir), by_country=True)


def sigma_clip_until_stable_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned product sales after repeated three-sigma clipping of price."""
    return sigma_clip_until_stable(clean_product_sales_from_tables(spark, tables_dir), "price")


# Reference SQL for the jobs above, over DuckDB views named like the tables.
_STATS_SQL = (
    "SELECT AVG(qty) AS qm, STDDEV_SAMP(qty) AS qs, AVG(price) AS pm, STDDEV_SAMP(price) AS ps "
    f"FROM ({CLEAN_PRODUCT_SALES_SQL}) c"
)

ORDER_SIGMA_BOUNDS_SQL = (
    "SELECT qm AS qty_mean, qs AS qty_stddev, qm - 3 * qs AS qty_lower, qm + 3 * qs AS qty_upper, "
    "pm AS price_mean, ps AS price_stddev, pm - 3 * ps AS price_lower, pm + 3 * ps AS price_upper "
    f"FROM ({_STATS_SQL}) s"
)

_FLAGS_SQL = (
    "SELECT c.*, COALESCE(NOT (qty BETWEEN qm - 3 * qs AND qm + 3 * qs), FALSE) AS qty_outlier, "
    "COALESCE(NOT (price BETWEEN pm - 3 * ps AND pm + 3 * ps), FALSE) AS price_outlier "
    f"FROM ({CLEAN_PRODUCT_SALES_SQL}) c, ({_STATS_SQL}) s"
)

CLEAN_PRODUCT_SALES_NO_OUTLIERS_SQL = (
    "SELECT order_id, product_id, product_name, product_category, qty, price, datetime, country "
    f"FROM ({_FLAGS_SQL}) f WHERE NOT qty_outlier AND NOT price_outlier"
)

ORDER_OUTLIERS_SQL = f"SELECT * FROM ({_FLAGS_SQL}) f WHERE qty_outlier OR price_outlier"

SALES_BY_CATEGORY_NO_OUTLIERS_SQL = (
    f"SELECT product_category AS Category, CAST(ROUND(SUM(CAST(price AS {MONEY_SQL_TYPE})), 2) AS DOUBLE) AS Sales, "
    f"COUNT(order_id) AS Units_Sold FROM ({CLEAN_PRODUCT_SALES_NO_OUTLIERS_SQL}) s GROUP BY product_category"
)

SALES_BY_CATEGORY_COUNTRY_NO_OUTLIERS_SQL = (
    f"SELECT product_category AS Category, country, "
    f"CAST(ROUND(SUM(CAST(price AS {MONEY_SQL_TYPE})), 2) AS DOUBLE) AS Sales, "
    f"COUNT(order_id) AS Units_Sold FROM ({CLEAN_PRODUCT_SALES_NO_OUTLIERS_SQL}) s GROUP BY product_category, country"
)

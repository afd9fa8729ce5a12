"""Product sales cleaning and the sales report.

The product sales cleaner types the feed, drops incomplete, NaN-priced and
sentinel-dated rows, keeps the eight product columns and recodes category
labels into four product groups.  The sales report sums price and counts order
rows per category, and per category and country.

Plan shape: one Parquet scan pruned to the needed columns, with the text-level
tests (field present and non-empty, datetime not the placeholder) pushed into
it; typing, filtering and recoding fuse into a single whole-stage-codegen
stage.  The reports add one partial aggregation per
task before a shuffle of at most one row per group and task, so a hot category
or country costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.functions.categories import CATEGORY_GROUPS, recode_category
from ordercraft.functions.money import cents, sum_money, sum_totals, unrounded
from ordercraft.operators.cleaning import drop_blank_fields, drop_incomplete, drop_sentinel, type_order_fields
from ordercraft.plans.sql_fragments import CLEAN_PRODUCT_SALES_SQL, MONEY_SQL_TYPE, PRODUCT_SALES_KEPT_SQL, RECODE_SQL
from ordercraft.plans.tables import order_feed
from ordercraft.schema import PRODUCT_SALES_COLUMNS
from ordercraft.session import reliable_checkpoint
from ordercraft.sources.views import query_view


def product_sales_rows(raw: DataFrame) -> DataFrame:
    """Feed records the product sales cleaner keeps, typed, with the raw category label.

    Rows are dropped when a field but ``failure_reason`` is missing after
    typing, when price is NaN, or when ``datetime`` is the placeholder.
    Repeated records stay.
    """
    present = drop_sentinel(drop_blank_fields(raw))
    typed = type_order_fields(present, txn_id_as_int=False)
    return drop_incomplete(typed, nan_is_missing=True).select(*PRODUCT_SALES_COLUMNS)


def clean_product_sales(raw: DataFrame) -> DataFrame:
    """The product sales table: 8 columns, category labels recoded into product groups."""
    return product_sales_rows(raw).withColumn("product_category", recode_category(F.col("product_category")))


def sales_report(sales: DataFrame, by_country: bool = False) -> DataFrame:
    """Sales per category (and country): exact price sum in cents and the count of order rows.

    Quantity is not used and failed payments count, as in the published report.
    """
    keys = [F.col("product_category").alias("Category")] + ([F.col("country")] if by_country else [])
    return sales.groupBy(*keys).agg(
        cents(sum_money(F.col("price"))).alias("Sales"),
        F.count("order_id").alias("Units_Sold"),
    )


def sales_reports(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sales reports, per category and per category and country, from one aggregation.

    The rows are aggregated once per (category, country), keeping the exact
    decimal sums; that table (one row per pair) is checkpointed and both
    reports are derived from it, so the cleaned rows are read once.
    """
    pairs = reliable_checkpoint(
        sales.groupBy(F.col("product_category").alias("Category"), "country").agg(
            sum_money(F.col("price")).alias("_sum"), F.count("order_id").alias("Units_Sold")
        )
    )
    by_country = pairs.select("Category", "country", cents(F.col("_sum")).alias("Sales"), "Units_Sold")
    by_category = pairs.groupBy("Category").agg(
        cents(sum_totals(F.col("_sum"))).alias("Sales"), F.sum("Units_Sold").alias("Units_Sold")
    )
    return by_category, by_country


# The sales report in Spark SQL over a view of the cleaned product sales; money is added as in `functions.money`.
SALES_REPORT_SPARK_SQL = """
WITH totals AS (
  SELECT product_category AS Category, {extra}
         ROUND(SUM(CASE WHEN ABS(price) < 1e12 THEN TRY_CAST(price AS DECIMAL(27,15)) END), 2) AS exact,
         SUM(CASE WHEN ABS(price) >= 1e12 AND ABS(price) < DOUBLE('Infinity') THEN price END) AS large,
         COUNT(order_id) AS Units_Sold
  FROM product_sales
  GROUP BY product_category{group_extra})
SELECT Category, {extra}
       CASE WHEN large IS NULL THEN DOUBLE(exact) ELSE COALESCE(DOUBLE(exact), 0) + large END AS Sales, Units_Sold
FROM totals
"""


def sales_report_sql(sales: DataFrame, by_country: bool = False) -> DataFrame:
    """The sales report written in Spark SQL; the same plan as :func:`sales_report`."""
    extra, group_extra = ("country,", ", country") if by_country else ("", "")
    return query_view(sales, "product_sales", SALES_REPORT_SPARK_SQL.format(extra=extra, group_extra=group_extra))


def clean_product_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sales cleaning over the ``shop_orders`` table."""
    return clean_product_sales(order_feed(spark, tables_dir))


def sales_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per recoded category over the cleaned product sales."""
    return sales_report(clean_product_sales_from_tables(spark, tables_dir))


def sales_by_category_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per recoded category and country over the cleaned product sales."""
    return sales_report(clean_product_sales_from_tables(spark, tables_dir), by_country=True)


# Characters treated as white space when folding category spellings (includes no-break space).
_SPACE = "[\\s\u00a0]+"
# The fault marker feeds put in a field; it is kept as it is when folding.
_FAULT_MARKER = "CORRUPTED"


def category_key(label: F.Column) -> F.Column:
    """A spelling-insensitive key of a category label: trimmed, single-spaced, ``', '`` between parts, lower case."""
    spaced = F.regexp_replace(label, _SPACE, " ")
    commas = F.regexp_replace(spaced, " ?, ?", ", ")
    return F.lower(F.trim(commas))


def normalized_category(label: F.Column) -> F.Column:
    """The product group of a label's folded spelling, else the folded spelling in title case."""
    key = category_key(label)
    folded_groups = {raw.lower(): group for raw, group in CATEGORY_GROUPS.items()}
    expr = None
    for raw, group in folded_groups.items():
        test = key == raw
        expr = F.when(test, F.lit(group)) if expr is None else expr.when(test, F.lit(group))
    return expr.when(F.upper(key) == _FAULT_MARKER, F.lit(_FAULT_MARKER)).otherwise(F.initcap(key))


def sales_by_normalized_category(raw: DataFrame) -> DataFrame:
    """Sales per category after folding case, white space and comma-spacing variants of the labels.

    Exact recoding leaves ``'PILLOWS'``, ``'Plants\u00a0'`` or ``'Garden,Plants'`` in
    groups of their own; here they join their product group.  ``labels`` counts
    the raw spellings folded into each category.
    """
    kept = product_sales_rows(raw)
    folded = kept.withColumn("Category", normalized_category(F.col("product_category")))
    return folded.groupBy("Category").agg(
        cents(sum_money(F.col("price"))).alias("Sales"),
        F.count("order_id").alias("Units_Sold"),
        F.countDistinct("product_category").alias("labels"),
    )


def sales_by_normalized_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per folded category spelling over the rows kept from ``shop_orders``."""
    return sales_by_normalized_category(order_feed(spark, tables_dir))


def category_recode_audit(raw: DataFrame) -> DataFrame:
    """How each raw category label of the kept rows maps under recoding, with row counts."""
    kept = product_sales_rows(raw)
    counts = kept.groupBy(F.col("product_category").alias("raw_category")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw_category", recode_category(F.col("raw_category")).alias("recoded"), "rows")


def category_recode_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category labels of the kept ``shop_orders`` rows, their recoding and row counts."""
    return category_recode_audit(order_feed(spark, tables_dir))


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Rows, units and quantity-weighted revenue per category, the measures the sales report leaves out."""
    return sales.groupBy(F.col("product_category").alias("Category")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("qty").cast("bigint")).alias("units"),
        cents(sum_money(F.col("price"), F.col("qty"))).alias("revenue"),
    )


def revenue_by_category_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, units and quantity-weighted revenue per category, from ``shop_orders``."""
    return revenue_by_category(clean_product_sales_from_tables(spark, tables_dir))


# Month of a product sale: the first 7 characters of a ``yyyy-MM-`` date, else NULL.
MONTH_TEXT = r"^[0-9]{4}-[0-9]{2}-"


def monthly_category_sales(sales: DataFrame) -> DataFrame:
    """Sales and order rows per month and category, a time series of the sales report."""
    month = F.when(F.col("datetime").rlike(MONTH_TEXT), F.substring("datetime", 1, 7))
    return sales.groupBy(month.alias("month"), F.col("product_category").alias("Category")).agg(
        cents(sum_money(F.col("price"))).alias("Sales"),
        F.count(F.lit(1)).alias("Units_Sold"),
    )


def monthly_category_sales_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per category over the product sales cleaned from ``shop_orders``."""
    return monthly_category_sales(clean_product_sales_from_tables(spark, tables_dir))


def country_category_share(sales: DataFrame) -> DataFrame:
    """Each category's share of its country's price sum, next to the per-country report figures.

    The share divides exact decimal sums; the window runs over the already
    aggregated report (one row per category and country), partitioned by country.
    """
    pair = sales.groupBy(F.col("product_category").alias("Category"), "country").agg(
        sum_money(F.col("price")).alias("_sum"),
        F.count("order_id").alias("Units_Sold"),
    )
    country_sum = unrounded(sum_totals(F.col("_sum"), Window.partitionBy("country")))
    share = F.when(country_sum != 0, unrounded(F.col("_sum")) / country_sum)
    return pair.select("Category", "country", cents(F.col("_sum")).alias("Sales"), "Units_Sold", share.alias("share"))


def country_category_share_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of its country's sales, from ``shop_orders``."""
    return country_category_share(clean_product_sales_from_tables(spark, tables_dir))


def top_category_by_country(report: DataFrame) -> DataFrame:
    """Per country, the category row or rows with the highest Sales of the per-country report."""
    best = F.max("Sales").over(Window.partitionBy("country"))
    return report.withColumn("_best", best).filter(F.col("Sales") == F.col("_best")).select(
        "country", "Category", "Sales", "Units_Sold"
    )


def top_category_by_country_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-selling category (or tied categories) per country, from ``shop_orders``."""
    return top_category_by_country(sales_by_category_country_from_tables(spark, tables_dir))


def top_category_overall(report: DataFrame) -> DataFrame:
    """The category row or rows with the highest Sales of the per-category report."""
    best = report.agg(F.max("Sales"))
    return report.filter(F.col("Sales") == best.scalar()).select("Category", "Sales", "Units_Sold")


def top_category_overall_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-selling category (or tied categories) overall, from ``shop_orders``."""
    return top_category_overall(sales_by_category_from_tables(spark, tables_dir))


# Reference SQL for the jobs above, over DuckDB views named like the tables.
CLEAN_PRODUCT_SALES_REFERENCE_SQL = CLEAN_PRODUCT_SALES_SQL

SALES_BY_CATEGORY_SQL = (
    f"SELECT product_category AS Category, CAST(ROUND(SUM(CAST(price AS {MONEY_SQL_TYPE})), 2) AS DOUBLE) AS Sales, "
    f"COUNT(order_id) AS Units_Sold FROM ({CLEAN_PRODUCT_SALES_SQL}) s GROUP BY product_category"
)

SALES_BY_CATEGORY_COUNTRY_SQL = (
    f"SELECT product_category AS Category, country, "
    f"CAST(ROUND(SUM(CAST(price AS {MONEY_SQL_TYPE})), 2) AS DOUBLE) AS Sales, "
    f"COUNT(order_id) AS Units_Sold FROM ({CLEAN_PRODUCT_SALES_SQL}) s GROUP BY product_category, country"
)

CATEGORY_RECODE_AUDIT_SQL = (
    f"SELECT product_category AS raw_category, {RECODE_SQL} AS recoded, COUNT(*) AS rows "
    f"FROM ({PRODUCT_SALES_KEPT_SQL}) k GROUP BY product_category"
)

REVENUE_BY_CATEGORY_SQL = (
    "SELECT product_category AS Category, COUNT(*) AS orders, CAST(SUM(qty) AS BIGINT) AS units, "
    f"CAST(ROUND(SUM(CAST(qty AS DECIMAL(10,0)) * CAST(price AS {MONEY_SQL_TYPE})), 2) AS DOUBLE) AS revenue "
    f"FROM ({CLEAN_PRODUCT_SALES_SQL}) s GROUP BY product_category"
)

MONTHLY_CATEGORY_SALES_SQL = (
    "SELECT CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-') THEN substr(datetime, 1, 7) END AS month, "
    f"product_category AS Category, CAST(ROUND(SUM(CAST(price AS {MONEY_SQL_TYPE})), 2) AS DOUBLE) AS Sales, "
    f"COUNT(*) AS Units_Sold FROM ({CLEAN_PRODUCT_SALES_SQL}) s GROUP BY 1, 2"
)

COUNTRY_CATEGORY_SHARE_SQL = (
    "SELECT Category, country, CAST(ROUND(s, 2) AS DOUBLE) AS Sales, Units_Sold, "
    "CASE WHEN SUM(s) OVER (PARTITION BY country) <> 0 "
    "THEN CAST(s AS DOUBLE) / CAST(SUM(s) OVER (PARTITION BY country) AS DOUBLE) END AS share FROM ("
    f"SELECT product_category AS Category, country, SUM(CAST(price AS {MONEY_SQL_TYPE})) AS s, "
    f"COUNT(order_id) AS Units_Sold FROM ({CLEAN_PRODUCT_SALES_SQL}) c GROUP BY 1, 2) p"
)

TOP_CATEGORY_BY_COUNTRY_SQL = (
    "SELECT country, Category, Sales, Units_Sold FROM ("
    "SELECT *, MAX(Sales) OVER (PARTITION BY country) AS best "
    f"FROM ({SALES_BY_CATEGORY_COUNTRY_SQL}) r) t WHERE Sales = best"
)

TOP_CATEGORY_OVERALL_SQL = (
    "SELECT Category, Sales, Units_Sold FROM ("
    f"{SALES_BY_CATEGORY_SQL}) r WHERE Sales = (SELECT MAX(Sales) FROM ({SALES_BY_CATEGORY_SQL}) m)"
)

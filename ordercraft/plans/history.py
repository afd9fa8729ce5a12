"""Orders as they were known on any past day, from the arrival dates of their deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.functions.money import cents, sum_money, sum_totals
from ordercraft.plans.orders import REVENUE_SQL, clean_orders, hour_of, line_total
from ordercraft.plans.sql_fragments import CLEAN_ORDERS_SQL
from ordercraft.plans.tables import order_feed
from ordercraft.schema import CLEAN_ORDER_COLUMNS


def arrival_day() -> Column:
    """The day after ``inbox/`` at the start of ``source_file``, NULL unless it is a valid ``yyyy-MM-dd``."""
    day = F.regexp_extract("source_file", "^inbox/([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return day.try_cast("date")


def order_history(raw: DataFrame) -> DataFrame:
    """Every version of each order with the days on which it was valid: ``valid_from`` up to, not including, ``valid_to``.

    On each day an order is as :func:`~ordercraft.plans.deliveries.current_orders` gives it over the files
    that had arrived by then; the last version has no ``valid_to``.  Delivering the current version again
    changes nothing, and a version that returns after another is a new row.  Feed rows from files without
    an arrival date are left out.

    Paths begin with the arrival date, so what arrives on a day replaces all that came before: one row for
    each order and day is compared with the one before it.
    """
    dated = clean_orders(raw, keep=["source_file"]).withColumn("valid_from", arrival_day()).filter("valid_from IS NOT NULL")
    # The id is the key, and hour and total follow from other columns: the rows are shuffled without them.
    compared = [name for name in CLEAN_ORDER_COLUMNS if name not in ("order_id", "hour", "total")]
    latest = F.max(F.struct("source_file", *compared)).alias("latest")
    by_day = dated.groupBy("order_id", "valid_from").agg(latest)
    versions = by_day.select("order_id", "valid_from", F.struct(*[F.col(f"latest.{name}") for name in compared]).alias("version"))
    days = Window.partitionBy("order_id").orderBy("valid_from")
    changed = versions.withColumn("before", F.lag("version").over(days)).filter(~F.col("version").eqNullSafe(F.col("before")))
    valid = changed.withColumn("valid_to", F.lead("valid_from").over(days)).select("order_id", "version.*", "valid_from", "valid_to")
    whole = valid.withColumns({"hour": hour_of(F.col("time")), "total": line_total()})
    return whole.select(*CLEAN_ORDER_COLUMNS, "valid_from", "valid_to")


def order_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the orders in ``shop_orders``."""
    return order_history(order_feed(spark, tables_dir, with_source=True))


def orders_as_of(history: DataFrame, day: Column) -> DataFrame:
    """The orders as they were known at the end of ``day``, from an :func:`order_history`."""
    known = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    return history.filter(known).drop("valid_from", "valid_to")


def sales_as_reported(raw: DataFrame) -> DataFrame:
    """Orders and revenue per month of order date, as they looked at the end of each month in which files arrived.

    ``raw`` holds feed rows with ``source_file``.  A version counts from the month end at which it is
    first valid and is taken off again at the first one at which it is not, so that each version is read
    once however many months follow; only totals per pair of months are added up.
    """
    cleaned = clean_orders(raw, keep=["source_file"]).select(arrival_day().alias("arrived")).filter("arrived IS NOT NULL")
    months = cleaned.select(F.date_format("arrived", "yyyy-MM").alias("month")).distinct()
    dated = order_history(raw).filter(F.col("date").rlike("^[0-9]{4}-(0[1-9]|1[0-2])-"))
    versions = dated.select(F.substring("date", 1, 7).alias("order_month"), "qty", "price", "valid_from", "valid_to")
    counted = {"valid_from": 1, "valid_to": -1}
    signed = F.explode(F.array(*[F.struct(F.col(day).alias("day"), F.lit(sign).alias("sign")) for day, sign in counted.items()]))
    changes = (
        versions.withColumn("change", signed)
        .filter("change.day IS NOT NULL")
        .groupBy("order_month", F.date_format("change.day", "yyyy-MM").alias("report_month"))
        .agg(
            F.sum("change.sign").alias("orders"),
            sum_money(F.col("price"), F.col("qty").cast("bigint") * F.col("change.sign")).alias("total"),
        )
    )
    # Totals hold from the report in which they change until the next such report: only these few rows are repeated.
    by_report = Window.partitionBy("order_month").orderBy("report_month")
    so_far = by_report.rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(
        "order_month",
        F.col("report_month").alias("first"),
        F.lead("report_month").over(by_report).alias("next"),
        F.sum("orders").over(so_far).alias("orders"),
        F.coalesce(cents(sum_totals(F.col("total"), so_far)), F.lit(0.0)).alias("revenue"),
    )
    reports = months.agg(F.sort_array(F.collect_list("month"))).scalar()
    shown = totals.filter("orders > 0").withColumn("report_month", F.explode(reports))
    shown = shown.filter("report_month >= first AND (next IS NULL OR report_month < next)")
    return shown.select("report_month", "order_month", "orders", "revenue")


def sales_as_reported_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the monthly sales of ``shop_orders`` looked at every later month end."""
    return sales_as_reported(order_feed(spark, tables_dir, with_source=True))


# Reference SQL for the jobs above, over DuckDB views named like the tables.
_ARRIVED_SQL = (
    "SELECT *, TRY_CAST(regexp_extract(source_file, '^inbox/([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS arrived FROM ("
    + CLEAN_ORDERS_SQL.replace(" AS total ", " AS total, source_file ").replace(" FROM shop_orders", ", source_file FROM shop_orders")
    + ") c WHERE arrived IS NOT NULL"
)
_LATEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in ("source_file", *CLEAN_ORDER_COLUMNS))
_VERSION = f"ROW({', '.join(CLEAN_ORDER_COLUMNS)})"

ORDER_HISTORY_SQL = f"""
WITH arrived AS ({_ARRIVED_SQL}),
by_day AS (
  SELECT * FROM arrived QUALIFY row_number() OVER (PARTITION BY order_id, arrived ORDER BY {_LATEST_FIRST}) = 1),
changed AS (
  SELECT * FROM by_day
  QUALIFY {_VERSION} IS DISTINCT FROM lag({_VERSION}) OVER (PARTITION BY order_id ORDER BY arrived)
    OR row_number() OVER (PARTITION BY order_id ORDER BY arrived) = 1)
SELECT {', '.join(CLEAN_ORDER_COLUMNS)}, arrived AS valid_from,
  lead(arrived) OVER (PARTITION BY order_id ORDER BY arrived) AS valid_to
FROM changed
"""

# Restated from the files alone: the current orders are taken anew for every month.
SALES_AS_REPORTED_SQL = f"""
WITH arrived AS ({_ARRIVED_SQL}),
reports AS (SELECT DISTINCT date_trunc('month', arrived) AS month FROM arrived),
known AS (
  SELECT strftime(month, '%Y-%m') AS report_month, a.* FROM reports JOIN arrived a ON a.arrived < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, order_id ORDER BY {_LATEST_FIRST}) = 1)
SELECT report_month, date[1:7] AS order_month, COUNT(*) AS orders, {REVENUE_SQL} AS revenue
FROM known WHERE regexp_matches(date, '^[0-9]{{4}}-(0[1-9]|1[0-2])-') GROUP BY ALL
"""

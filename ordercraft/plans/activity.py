"""How customers shop: orders placed in one go, active customers over time, and segments to reward or win back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.functions.money import cents, sum_money
from ordercraft.operators.dense_ids import assign_dense_ids
from ordercraft.plans.customers import DAY_SECONDS, order_moment
from ordercraft.plans.deliveries import CURRENT_ORDERS_SQL, current_orders_from_tables
from ordercraft.plans.orders import REVENUE_SQL, clean_orders_from_tables
from ordercraft.plans.sql_fragments import CLEAN_ORDERS_SQL
from ordercraft.session import reliable_checkpoint

# A customer's next order belongs to the same basket if it follows within this time.
BASKET_GAP_SECONDS = 1800
# Days over which active customers are counted.
ACTIVE_DAYS = (1, 7, 30)
SCORES = 5


def _valid_date() -> Column:
    return F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("date").try_cast("date"))


def _revenue() -> Column:
    return F.coalesce(cents(sum_money(F.col("price"), F.col("qty"))), F.lit(0.0))


def shopping_baskets(orders: DataFrame, gap_seconds: int = BASKET_GAP_SECONDS) -> DataFrame:
    """One row per basket: a customer's orders, each at most ``gap_seconds`` after the one before.

    ``orders`` are current orders; those without a valid date and time are left out.  Orders are put in
    sequence day by day, and days are then linked by their first and last moments, so a customer with
    a large part of all orders is shared by many tasks and a basket may still cross midnight.
    """
    spelled = F.concat("date", F.lit(" "), "time").alias("spelled")  # sorts like the moment
    timed = orders.select("customer_id", "product_id", "qty", "price", spelled, order_moment().alias("moment"))
    timed = timed.filter("moment IS NOT NULL").withColumn("day", F.floor(F.col("moment") / DAY_SECONDS))
    day = Window.partitionBy("customer_id", "day").orderBy("moment")
    until_now = day.rangeBetween(Window.unboundedPreceding, 0)
    starts = (F.col("moment") - F.lag("moment").over(day) > gap_seconds).cast("bigint")
    # Baskets begun since the day's first order, which itself may continue one of an earlier day.
    begun = timed.withColumn("starts", F.coalesce(starts, F.lit(0))).withColumn("begun", F.sum("starts").over(until_now))
    days = begun.groupBy("customer_id", "day").agg(
        F.min("moment").alias("first"), F.max("moment").alias("last"), F.max("begun").alias("baskets")
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    fresh = F.coalesce((F.col("first") - F.lag("last").over(by_day) > gap_seconds).cast("bigint"), F.lit(1))
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.withColumn("fresh", fresh).select(
        "customer_id",
        "day",
        (F.sum("fresh").over(by_day) + F.coalesce(F.sum("baskets").over(earlier), F.lit(0))).alias("offset"),
    )
    numbered = begun.join(offsets, ["customer_id", "day"]).withColumn("basket", F.col("offset") + F.col("begun"))
    baskets = numbered.groupBy("customer_id", "basket").agg(
        F.min("spelled").alias("started"),
        F.max("spelled").alias("ended"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("product_id").alias("products"),
        F.sum(F.col("qty").cast("bigint")).alias("units"),
        _revenue().alias("revenue"),
    )
    return baskets.drop("basket")


def shopping_baskets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets over the current orders of ``shop_orders``."""
    return shopping_baskets(current_orders_from_tables(spark, tables_dir))


def active_customers(orders: DataFrame) -> DataFrame:
    """For every calendar day: distinct customers with an order in the 1, 7 and 30 days that end with it.

    A customer's order day makes them active until their next order day or the end of the span, whichever
    comes first.  These stretches do not overlap, so customers are counted by adding up stretches that
    begin and taking off those that end, without listing a customer once for every day.
    """
    active = orders.select("customer_id", _valid_date().alias("day")).filter("day IS NOT NULL").distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    stretches = active.withColumn("next", following)
    changes = [F.struct(F.col("day"), *[F.lit(1).alias(f"d{n}") for n in ACTIVE_DAYS])]
    for n in ACTIVE_DAYS:
        # `least` skips a missing next order.
        end = F.least(F.date_add("day", n), "next").alias("day")
        changes.append(F.struct(end, *[F.lit(-1 if m == n else 0).alias(f"d{m}") for m in ACTIVE_DAYS]))
    counted = stretches.select(F.inline(F.array(*changes))).groupBy("day").agg(*[F.sum(f"d{n}").alias(f"d{n}") for n in ACTIVE_DAYS])
    span = active.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row for each day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(counted, "day", "left").select(
        "day", *[F.sum(F.coalesce(f"d{n}", F.lit(0))).over(so_far).alias(f"customers_{n}d") for n in ACTIVE_DAYS]
    )


def active_customers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active customers per day over the orders cleaned from ``shop_orders``."""
    return active_customers(clean_orders_from_tables(spark, tables_dir))


def _score(customers: DataFrame, figure: str, count: int) -> Column:
    """1 to 5 by the share of customers with a strictly lower ``figure``.

    A score rises where the figure exceeds that of the customer at a fifth, two fifths, ... of all in
    order, so only these four figures are needed.
    """
    places = sorted({-(-k * count // SCORES) for k in range(1, SCORES)})
    ordered = assign_dense_ids(customers.select(figure), [figure], id_col="place")
    borders = {r["place"]: r[figure] for r in ordered.filter(F.col("place").isin(places)).collect()}
    passed = [(F.col(figure) > F.lit(borders[-(-k * count // SCORES)])).cast("int") for k in range(1, SCORES)]
    return sum(passed, F.lit(1))


def customer_segments(orders: DataFrame) -> DataFrame:
    """Last order, orders and revenue of every paying customer, each scored from 1 to 5 (best) against all others.

    ``orders`` are current orders; unpaid ones and those without a valid date are left out.  A score is
    1 + floor(5 x the share of customers with a strictly lower figure), so equal figures score equally.
    """
    paid = orders.withColumn("ordered", _valid_date()).filter("payment_txn_success = 'Y' AND ordered IS NOT NULL")
    customers = reliable_checkpoint(
        paid.groupBy("customer_id").agg(
            F.max("ordered").alias("last_order"), F.count(F.lit(1)).alias("orders"), _revenue().alias("revenue")
        )
    )
    count = customers.count()
    figures = {"recency": "last_order", "frequency": "orders", "monetary": "revenue"}
    if not count:
        return customers.withColumns({score: F.lit(1) for score in figures})
    return customers.withColumns({score: _score(customers, figure, count) for score, figure in figures.items()})


def customer_segments_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer scores over the current orders of ``shop_orders``."""
    return customer_segments(current_orders_from_tables(spark, tables_dir))


# Reference SQL for the jobs above, over DuckDB views named like the tables.
_MOMENT_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
    "THEN TRY_CAST(date || ' ' || time AS TIMESTAMP) END"
)

SHOPPING_BASKETS_SQL = f"""
WITH timed AS (SELECT *, {_MOMENT_SQL} AS moment FROM ({CURRENT_ORDERS_SQL}) c),
starts AS (
  SELECT *, CASE WHEN date_diff('second', lag(moment) OVER w, moment) <= {BASKET_GAP_SECONDS} THEN 0 ELSE 1 END AS start
  FROM timed WHERE moment IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY moment, order_id)),
baskets AS (
  SELECT *, SUM(start) OVER (PARTITION BY customer_id ORDER BY moment, order_id ROWS UNBOUNDED PRECEDING) AS basket FROM starts)
SELECT customer_id, strftime(MIN(moment), '%Y-%m-%d %H:%M:%S') AS started, strftime(MAX(moment), '%Y-%m-%d %H:%M:%S') AS ended,
  COUNT(*) AS orders, COUNT(DISTINCT product_id) AS products, CAST(SUM(qty) AS BIGINT) AS units, {REVENUE_SQL} AS revenue
FROM baskets GROUP BY customer_id, basket
"""

_VALID_DATE_SQL = "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date AS DATE) END"

ACTIVE_CUSTOMERS_SQL = f"""
WITH active AS (SELECT DISTINCT customer_id, {_VALID_DATE_SQL} AS day FROM ({CLEAN_ORDERS_SQL}) c WHERE {_VALID_DATE_SQL} IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active)
SELECT d.day, COUNT(DISTINCT customer_id) FILTER (WHERE a.day = d.day) AS customers_1d,
  COUNT(DISTINCT customer_id) FILTER (WHERE a.day > d.day - 7) AS customers_7d, COUNT(DISTINCT customer_id) AS customers_30d
FROM days d LEFT JOIN active a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH customers AS (
  SELECT customer_id, MAX({_VALID_DATE_SQL}) AS last_order, COUNT(*) AS orders, {REVENUE_SQL} AS revenue
  FROM ({CURRENT_ORDERS_SQL}) c WHERE payment_txn_success = 'Y' AND {_VALID_DATE_SQL} IS NOT NULL GROUP BY customer_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER () AS INTEGER) AS recency,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency,
  CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary
FROM customers
"""

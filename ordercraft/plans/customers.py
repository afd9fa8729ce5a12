"""What customers do after an order: come back, pay after a failure, buy other products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.operators.dimensions import top_k
from ordercraft.plans.orders import clean_orders_from_tables
from ordercraft.plans.sql_fragments import CLEAN_ORDERS_SQL
from ordercraft.session import reliable_checkpoint

DAY_SECONDS = 86_400
# Failed payments and later orders are matched within spans of this length, so that one customer and
# product with very many orders are spread over several tasks.
SPAN_SECONDS = 30 * DAY_SECONDS

# Customers with the most different products are counted apart from the others.  The number decides
# the work and never the result.
WIDEST_CUSTOMERS = 8


def customer_retention_by_month(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers with an order then, and their share of the first month's.

    An order belongs to the month its date begins with; orders dated otherwise are left out.
    """
    dated = orders.filter(F.col("date").rlike("^[0-9]{4}-(0[1-9]|1[0-2])-"))
    active = dated.select("customer_id", F.substring("date", 1, 7).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))

    def months(month: Column) -> Column:
        return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")

    later = (months(F.col("month")) - months(F.col("cohort_month"))).alias("months_later")
    counted = (
        active.withColumn("cohort_month", first).groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("customers"))
    )
    # Every customer is active in the first month, which therefore has the most.
    everyone = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counted.withColumn("retention", F.col("customers") / everyone)


def customer_retention_by_month_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers come back in each later month, over the orders cleaned from ``shop_orders``."""
    return customer_retention_by_month(clean_orders_from_tables(spark, tables_dir))


def order_moment() -> Column:
    """Seconds from 1970 to an order's ``date`` and ``time``; NULL unless both are valid."""
    date, time = F.col("date"), F.col("time")
    day = F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.unix_date(date.try_cast("date")))
    hour, minute, second = (F.substring(time, at, 2).try_cast("int") for at in (1, 4, 7))
    valid = time.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(valid, day.cast("bigint") * DAY_SECONDS + hour * 3600 + minute * 60 + second)


def failed_payment_recovery(orders: DataFrame) -> DataFrame:
    """Each failed payment with the same customer's next paid order of the same product, and the seconds until then.

    The next order is strictly later; of several at one moment it is the one with the smallest id.
    """
    pair = ["customer_id", "product_id"]
    span = F.floor(F.col("moment") / SPAN_SECONDS).alias("span")
    timed = orders.withColumn("moment", order_moment())
    failed = timed.filter("payment_txn_success = 'N'").select("order_id", *pair, "total", "moment", span)
    paid = (
        timed.filter("payment_txn_success = 'Y' AND moment IS NOT NULL")
        .groupBy(*pair, "moment")
        .agg(F.min("order_id").alias("id"))
        .select(*pair, "moment", span, F.struct("moment", "id").alias("paid"))
    )
    # The first paid order after a span is copied into it, so each span can be searched by itself.
    spans = (
        failed.filter("moment IS NOT NULL")
        .select(*pair, "span")
        .distinct()
        .unionByName(paid.select(*pair, "span", "paid"), allowMissingColumns=True)
        .groupBy(*pair, "span")
        .agg(F.min("paid").alias("paid"))
    )
    after = Window.partitionBy(*pair).orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    copied = (
        spans.withColumn("paid", F.min("paid").over(after))
        .filter("paid IS NOT NULL")
        .select(*pair, F.col("paid.moment").alias("moment"), "span", "paid")
    )
    later = Window.partitionBy(*pair, "span").orderBy(F.desc("moment")).rangeBetween(Window.unboundedPreceding, -1)
    searched = (
        failed.filter("moment IS NOT NULL")
        .withColumn("failed", F.lit(True))
        .unionByName(paid.unionByName(copied), allowMissingColumns=True)
        .withColumn("next", F.min("paid").over(later))
        .filter("failed")
    )
    found = searched.select(
        "order_id",
        *pair,
        "total",
        F.col("next.id").alias("next_order_id"),
        (F.col("next.moment") - F.col("moment")).alias("seconds_later"),
    )
    untimed = failed.filter("moment IS NULL").select("order_id", *pair, "total")
    return found.unionByName(untimed, allowMissingColumns=True)


def failed_payment_recovery_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed payments and the orders that made up for them, over the orders cleaned from ``shop_orders``."""
    return failed_payment_recovery(clean_orders_from_tables(spark, tables_dir))


def products_bought_together(orders: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that most of its customers also bought; ties go to the smaller id.

    Pairs of products are counted customer by customer, but for the few customers with the most
    products: a reseller who buys everything would pair everything.  Each product has a mask of those
    customers, and two masks tell how many of them bought both products.  Pairs that nobody else bought
    are only needed as far as they can be among the first ``k``: products of one mask are alike, so the
    smallest ids of each will do.
    """
    bought = reliable_checkpoint(orders.select("customer_id", "product_id").distinct())
    counted = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))
    widest = top_k(counted, [F.desc("products"), F.col("customer_id")], WIDEST_CUSTOMERS).select("customer_id", "idx")
    widest = F.broadcast(reliable_checkpoint(widest))
    masks = bought.join(widest, "customer_id").groupBy("product_id").agg(F.expr("bit_or(shiftleft(1, idx))").alias("mask"))
    masks = reliable_checkpoint(masks)

    others = bought.join(widest, "customer_id", "left_anti").join(masks, "product_id", "left")
    others = others.select("customer_id", "product_id", F.coalesce("mask", F.lit(0)).alias("mask"))
    in_both = F.bit_count(F.col("a.mask").bitwiseAND(F.col("b.mask")))
    pairs = (
        others.alias("a")
        .join(others.alias("b"), (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.product_id") < F.col("b.product_id")))
        .groupBy(F.col("a.product_id").alias("low"), F.col("b.product_id").alias("high"))
        .agg((F.count(F.lit(1)) + F.max(in_both)).alias("customers"))
    )
    both_ways = F.explode(F.array(F.struct("low", "high"), F.struct(F.col("high").alias("low"), F.col("low").alias("high"))))
    pairs = pairs.select(both_ways.alias("pair"), "customers").select(
        F.col("pair.low").alias("product_id"), F.col("pair.high").alias("other_product_id"), "customers"
    )

    # One product more than k, as a product is not paired with itself.
    def first(df: DataFrame, group: str, *order: Column, n: int = k + 1) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(F.col("rank") <= n)

    buyer = F.explode(F.expr(f"filter(sequence(0, {WIDEST_CUSTOMERS - 1}), i -> getbit(mask, i) = 1)")).alias("buyer")
    smallest = first(masks, "mask", F.col("product_id")).select(F.col("product_id").alias("other_product_id"), buyer)
    alike = masks.select("mask").distinct().select("mask", buyer).join(smallest, "buyer")
    alike = alike.groupBy("mask", "other_product_id").agg(F.count(F.lit(1)).alias("customers"))
    alike = first(alike, "mask", F.desc("customers"), F.col("other_product_id")).drop("rank")
    # At most k + 1 rows for each of the 255 masks.
    wide = masks.join(F.broadcast(alike), "mask").filter("product_id <> other_product_id").drop("mask")

    together = pairs.unionByName(wide).groupBy("product_id", "other_product_id").agg(F.max("customers").alias("customers"))
    ranked = first(together, "product_id", F.desc("customers"), F.col("other_product_id"), n=k)
    return ranked.select("product_id", "rank", "other_product_id", "customers")


def products_bought_together_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten recommendations for each product, over the orders cleaned from ``shop_orders``."""
    return products_bought_together(clean_orders_from_tables(spark, tables_dir))


# Reference SQL for the jobs above, over DuckDB views named like the tables.
CUSTOMER_RETENTION_BY_MONTH_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date[1:4] AS INTEGER) * 12 + CAST(date[6:7] AS INTEGER) AS month, date[1:7] AS text
  FROM ({CLEAN_ORDERS_SQL}) WHERE regexp_matches(date, '^[0-9]{{4}}-(0[1-9]|1[0-2])-')),
cohorts AS (SELECT customer_id, MIN(month) AS first, MIN(text) AS cohort_month FROM active GROUP BY ALL),
sizes AS (SELECT cohort_month, COUNT(*) AS size FROM cohorts GROUP BY ALL)
SELECT cohort_month, CAST(month - first AS INTEGER) AS months_later, COUNT(*) AS customers, COUNT(*) / size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month - first, size
"""

FAILED_PAYMENT_RECOVERY_SQL = f"""
WITH orders AS (
  SELECT row_number() OVER () AS row, *,
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN TRY_CAST(date || ' ' || time AS TIMESTAMP) END AS moment
  FROM ({CLEAN_ORDERS_SQL})),
matches AS (
  SELECT f.row, p.order_id, p.moment, row_number() OVER (PARTITION BY f.row ORDER BY p.moment, p.order_id) AS place
  FROM orders f JOIN orders p ON f.customer_id = p.customer_id AND f.product_id = p.product_id AND p.moment > f.moment
  WHERE f.payment_txn_success = 'N' AND p.payment_txn_success = 'Y')
SELECT f.order_id, f.customer_id, f.product_id, f.total, m.order_id AS next_order_id,
  date_diff('second', f.moment, m.moment) AS seconds_later
FROM orders f LEFT JOIN matches m ON f.row = m.row AND m.place = 1 WHERE f.payment_txn_success = 'N'
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM ({CLEAN_ORDERS_SQL})),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY customers DESC, other_product_id) AS INTEGER) AS rank,
  other_product_id, customers
FROM pairs QUALIFY rank <= 10
"""

"""Repeated and damaged deliveries: one current row per order, and fields refilled from other orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.plans.orders import clean_orders
from ordercraft.plans.sql_fragments import CLEAN_ORDERS_SQL
from ordercraft.plans.tables import order_feed
from ordercraft.schema import CLEAN_ORDER_COLUMNS

# Fields that can be refilled, each from rows with the same id.
REFILLED_FROM = {"product_name": "product_id", "product_category": "product_id", "customer_name": "customer_id"}


def current_orders(raw: DataFrame) -> DataFrame:
    """Clean orders with one row per ``order_id``: the one in the greatest ``source_file``.

    File paths begin with the arrival date, so the greatest is the latest delivery.  Of different rows
    in one file the greatest stays, compared column by column, with NULL lowest and NaN highest.
    """
    latest = F.max(F.struct("source_file", *CLEAN_ORDER_COLUMNS)).alias("latest")
    kept = clean_orders(raw, keep=["source_file"]).groupBy("order_id").agg(latest)
    return kept.select(*[F.col(f"latest.{name}") for name in (*CLEAN_ORDER_COLUMNS, "source_file")])


def current_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current row of every order in ``shop_orders``."""
    return current_orders(order_feed(spark, tables_dir, with_source=True))


def _sound(name: str) -> Column:
    return F.coalesce(~F.col(name).isin("", "CORRUPTED"), F.lit(False))


def restore_order_fields(raw: DataFrame) -> DataFrame:
    """Feed rows with missing, empty or ``CORRUPTED`` names and categories refilled; ``restored`` counts them.

    A field gets the most frequent sound value among all rows of the same product or customer, ties
    going to the smallest.  It stays as it is where the id is faulty too or no sound value exists.
    Only rows with a faulty field are joined; those without a sound id are spread over the tasks by their content.
    """
    whole = F.lit(True)
    for name in REFILLED_FROM:
        whole = whole & _sound(name)
    faulty = raw.filter(~whole)
    restored = F.lit(0)
    values = {name: F.col(name) for name in raw.columns}
    for name, key in REFILLED_FROM.items():
        counted = raw.filter(_sound(key) & _sound(name)).groupBy(key, name).agg(F.count(F.lit(1)).alias("rows"))
        usual = counted.groupBy(key).agg(F.min_by(name, F.struct(-F.col("rows"), name)).alias(f"usual_{name}"))
        place = F.when(_sound(key), F.col(key)).otherwise(F.xxhash64(*raw.columns).cast("string"))
        faulty = faulty.withColumn("place", place).join(usual.withColumnRenamed(key, "place"), "place", "left").drop("place")
        refill = _sound(key) & ~_sound(name) & F.col(f"usual_{name}").isNotNull()
        values[name] = F.when(refill, F.col(f"usual_{name}")).otherwise(F.col(name))
        restored = restored + refill.cast("int")
    refilled = faulty.select(*[value.alias(name) for name, value in values.items()], restored.alias("restored"))
    return raw.filter(whole).withColumn("restored", F.lit(0)).unionByName(refilled)


def restore_order_fields_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``shop_orders`` with names and categories refilled from other orders."""
    return restore_order_fields(order_feed(spark, tables_dir, with_source=True))


# Reference SQL for the jobs above, over DuckDB views named like the tables.
_WITH_SOURCE_SQL = CLEAN_ORDERS_SQL.replace(" AS total ", " AS total, source_file ").replace(
    " FROM shop_orders", ", source_file FROM shop_orders"
)
_GREATEST_FIRST = ", ".join(f"{name} DESC NULLS LAST" for name in ("source_file", *CLEAN_ORDER_COLUMNS))

CURRENT_ORDERS_SQL = (
    f"SELECT * FROM ({_WITH_SOURCE_SQL}) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {_GREATEST_FIRST}) = 1"
)


def _usual_sql(name: str, key: str) -> str:
    faulty = "IN ('', 'CORRUPTED')"
    return (
        f"SELECT {key}, {name} AS usual_{name} FROM shop_orders WHERE NOT {key} {faulty} AND NOT {name} {faulty} "
        f"GROUP BY {key}, {name} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY COUNT(*) DESC, {name}) = 1"
    )


def _refill_sql(name: str) -> str:
    return f"(COALESCE({name} IN ('', 'CORRUPTED'), TRUE) AND usual_{name} IS NOT NULL)"


RESTORE_ORDER_FIELDS_SQL = (
    "SELECT o.* REPLACE ("
    + ", ".join(f"CASE WHEN {_refill_sql(name)} THEN usual_{name} ELSE {name} END AS {name}" for name in REFILLED_FROM)
    + "), "
    + " + ".join(f"{_refill_sql(name)}::INTEGER" for name in REFILLED_FROM)
    + " AS restored FROM shop_orders o "
    + " ".join(
        f"LEFT JOIN ({_usual_sql(name, key)}) {name}s ON o.{key} = {name}s.{key}" for name, key in REFILLED_FROM.items()
    )
)

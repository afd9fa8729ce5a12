"""Sales per delivery city, placed on the map by a city list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.money import cents, sum_money, sum_totals
from ordercraft.functions.parsing import DECIMAL_TEXT
from ordercraft.plans.orders import clean_orders_from_tables
from ordercraft.plans.sql_fragments import CLEAN_ORDERS_SQL, MONEY_SQL_TYPE
from ordercraft.plans.synthetic import population_value
from ordercraft.plans.tables import read_table

CITY_COLUMNS = ("city", "country", "city_id", "lat", "lng", "population")


def _folded(name: str) -> Column:
    return F.lower(F.trim(F.col(name))).alias(f"{name}_key")


def city_sales_map(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Orders, units and revenue per listed city, with one row of NULL city columns for all other orders.

    City and country match without regard to case and outer spaces.  Of several matching cities the
    one with the most people counts, then the smallest city, country, id and coordinates.
    """
    numbers = [
        F.when(F.col(name).rlike(DECIMAL_TEXT), F.col(name).try_cast("double")).alias(name)
        for name in ("lat", "lng", "population")
    ]
    people = -population_value()
    best = F.struct(
        *[F.struct(value.isNull(), value) for value in (people, *[F.col(name) for name in CITY_COLUMNS[:5]])]
    )
    listed = (
        cities.groupBy(_folded("city"), _folded("country"))
        .agg(F.min_by(F.struct("city", "country", "city_id", *numbers), best).alias("listed"))
    )
    sales = orders.groupBy(_folded("city"), _folded("country")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("qty").cast("bigint")).alias("units"),
        sum_money(F.col("price"), F.col("qty")).alias("revenue"),
    )
    return (
        sales.join(listed, ["city_key", "country_key"], "left")
        .groupBy(*[F.col(f"listed.{name}").alias(name) for name in CITY_COLUMNS])
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
            F.coalesce(cents(sum_totals(F.col("revenue"))), F.lit(0.0)).alias("revenue"),
        )
    )


def city_sales_map_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per city of ``world_cities`` over the orders cleaned from ``shop_orders``."""
    return city_sales_map(clean_orders_from_tables(spark, tables_dir), read_table(spark, tables_dir, "world_cities"))


def _number_sql(name: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST({name} AS DOUBLE) END AS {name}"


# Reference SQL for the map, over DuckDB views named like the tables.
CITY_SALES_MAP_SQL = f"""
WITH listed AS (
  SELECT lower(trim(city)) AS city_key, lower(trim(country)) AS country_key, city, country, city_id,
    {_number_sql("lat")}, {_number_sql("lng")}, {_number_sql("population")}
  FROM world_cities
  QUALIFY row_number() OVER (PARTITION BY lower(trim(city)), lower(trim(country)) ORDER BY
    CASE WHEN regexp_full_match(world_cities.population, '[0-9]+([.][0-9]+)?')
      THEN TRY_CAST(world_cities.population AS DECIMAL(38,10)) END DESC NULLS LAST,
    city, country, city_id, world_cities.lat, world_cities.lng) = 1)
SELECT l.city, l.country, l.city_id, l.lat, l.lng, l.population, COUNT(*) AS orders, CAST(SUM(qty) AS BIGINT) AS units,
  CAST(ROUND(COALESCE(SUM(CAST(qty AS DECIMAL(10,0)) *
    CASE WHEN NOT isnan(price) THEN CAST(price AS {MONEY_SQL_TYPE}) END), 0), 2) AS DOUBLE) AS revenue
FROM ({CLEAN_ORDERS_SQL}) o
LEFT JOIN listed l ON lower(trim(o.city)) = city_key AND lower(trim(o.country)) = country_key
GROUP BY l.city, l.country, l.city_id, l.lat, l.lng, l.population
"""

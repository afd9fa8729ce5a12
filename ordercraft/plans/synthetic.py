"""Synthetic customers, cities and orders built from name, city and catalogue lists.

Everything is generated from ``spark.range`` rows and hashed draws, so the
output is reproducible for a seed and independent of partitioning, and the
order generator scales out like any other scan: no row is produced on the
driver.  Orders pick customers and products with a bell-shaped popularity
(Normal(n/2, n/4) over the list position, truncated toward zero and
conditioned on falling inside the list, as redrawing would give), cities
uniformly, and dates uniformly between two days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.draws import (
    choice_of,
    draw_array,
    draws_for_token,
    random_token,
    token_of,
    truncated_normal_int_of,
    uniform_int,
    uniform_int_of,
)
from ordercraft.operators.dense_ids import number_in_ranges
from ordercraft.operators.dimensions import join_dimension, top_k
from ordercraft.operators.faults import corrupt_cells
from ordercraft.plans.catalogue import build_products
from ordercraft.plans.tables import read_table
from ordercraft.schema import ORDER_FIELDS
from ordercraft.session import reliable_checkpoint

# Payment types, shop sites and payment failure reasons of generated orders.
PAYMENT_TYPES = ("Card", "Internet Banking", "UPI", "Wallet")
SITES = (
    "www.amazon.com",
    "www.ebay.com",
    "www.walmart.com",
    "www.wayfair.com",
    "www.apple.com",
    "www.homedepot.com",
    "www.costco.com",
    "www.alibaba.com",
    "www.bestbuy.com",
    "www.nike.com",
    "www.etsy.com",
)
FAILURE_REASONS = ("Card Declined", "Fraud Alert", "Insufficient Funds", "Expired Card", "Invalid Billing Information")

# One payment in this many fails.
FAILED_PAYMENT_ONE_IN = 20
# Quantities follow Normal(5, 2.5), truncated toward zero, redrawn below 1.
QTY_MEAN, QTY_SD = 5.0, 2.5
# First day of generated order dates.
FIRST_ORDER_DAY = dt.date(2022, 1, 1)

DEFAULT_SEED = 42

# Name lists are numbered in this many parts.
NAME_RANGES = 64
# Lists known to have at most this many rows of a few short fields are broadcast unmeasured.
BROADCAST_LIST_ROWS = 100_000


def _numbered_names(names: DataFrame) -> DataFrame:
    """Every row of a name list, header row included, numbered 0 .. n-1 in a fixed order."""
    some = F.pmod(F.xxhash64("name_rank"), F.lit(NAME_RANGES))
    return number_in_ranges(names.select("name_rank", "name"), some, ["name_rank", "name"], id_col="pos", start=0)


def build_customers(given_names: DataFrame, surnames: DataFrame, n: int = 1000, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` customers: an upper-cased first name and surname drawn uniformly, and a random 16-character id."""
    spark = given_names.sparkSession
    first = _numbered_names(given_names)
    last = _numbered_names(surnames)
    n_first = first.agg(F.count(F.lit(1))).scalar()
    n_last = last.agg(F.count(F.lit(1))).scalar()
    idx = F.col("id")
    draws = spark.range(n).select(
        idx.cast("int").alias("idx"),
        uniform_int(seed, "customer/first", n_first, idx).alias("first_pos"),
        uniform_int(seed, "customer/last", n_last, idx).alias("last_pos"),
        random_token(seed, "customer/id", 16, idx).alias("customer_id"),
    )
    named = draws.join(first.select(F.col("pos").alias("first_pos"), F.col("name").alias("first")), "first_pos").join(
        last.select(F.col("pos").alias("last_pos"), F.col("name").alias("last")), "last_pos"
    )
    name = F.concat(F.upper(F.col("first")), F.lit(" "), F.upper(F.col("last")))
    return named.select("idx", name.alias("customer_name"), "customer_id")


def build_customers_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,000 synthetic customers from the ``given_names`` and ``surnames`` lists."""
    return build_customers(read_table(spark, tables_dir, "given_names"), read_table(spark, tables_dir, "surnames"))


def build_cities(world_cities: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` cities with the greatest population, compared as text as the list gives it.

    Text order is by code point, so ``'9999'`` outranks ``'37000000'``; empty text
    ranks below all other text and NULL last.  Ties break by city, then country.
    """
    order = [F.col("population").desc_nulls_last(), F.col("city").asc(), F.col("country").asc()]
    return top_k(world_cities.select("city", "country", "population"), order, k).select(
        "idx", "city", "country", "population"
    )


def build_cities_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most populous ``world_cities`` by population text."""
    return build_cities(read_table(spark, tables_dir, "world_cities"))


def population_value() -> Column:
    """A ``population`` of digits with an optional fraction as decimal; NULL for anything else."""
    text = F.col("population")
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text.try_cast("decimal(38,10)"))


def build_cities_by_number(world_cities: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` cities with the greatest population compared as a number.

    A population of digits with an optional fraction has that value; anything
    else ranks after every number.  Ties break by city, then country.
    """
    cities = world_cities.select("city", "country", "population", population_value().alias("_value"))
    order = [F.col("_value").desc_nulls_last(), F.col("city").asc(), F.col("country").asc()]
    return top_k(cities, order, k).select("idx", "city", "country", "population")


def build_cities_by_number_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most populous ``world_cities`` by population value."""
    return build_cities_by_number(read_table(spark, tables_dir, "world_cities"))


def _joined_list(orders: DataFrame, items: DataFrame, on: str, rows: int | None) -> DataFrame:
    """``orders`` with the row of ``items`` each of them picked; ``rows`` is the size of the list if known."""
    if rows is not None and rows <= BROADCAST_LIST_ROWS:
        return orders.join(F.broadcast(items), on)
    return join_dimension(orders, items, on)


def generate_orders(
    customers: DataFrame,
    products: DataFrame,
    cities: DataFrame,
    n: int,
    *,
    end: dt.date,
    start: dt.date = FIRST_ORDER_DAY,
    seed: int = DEFAULT_SEED,
    corrupt_percent: int = 5,
    customer_count: int | None = None,
    product_count: int | None = None,
    city_count: int | None = None,
) -> DataFrame:
    """``n`` order records in feed order, all fields as text, with faults injected.

    ``customers``, ``products`` and ``cities`` carry a 0-based ``idx``.  A list of known size
    (``customer_count``, ...) is joined as it is, by broadcast if short.  Any other is first computed
    into the checkpoint folder, counted, and broadcast only when its measured size fits the threshold.
    One payment in twenty fails and gets a uniformly drawn reason; the others
    succeed with no reason.  Dates are uniform from ``start`` to ``end``, both
    included.  Then about ``corrupt_percent`` % of rows get one corrupted field.
    """
    spark = customers.sparkSession
    lists = {
        "customer_idx": (customers.select(F.col("idx").alias("customer_idx"), "customer_id", "customer_name"), customer_count),
        "product_idx": (
            products.select(F.col("idx").alias("product_idx"), "product_id", "product_name", "product_category", "price"),
            product_count,
        ),
        "city_idx": (cities.select(F.col("idx").alias("city_idx"), "city", "country"), city_count),
    }
    for key, (items, rows) in lists.items():
        if rows is None:
            lists[key] = reliable_checkpoint(items), None
    customer_count, product_count, city_count = (items.count() if rows is None else rows for items, rows in lists.values())
    days = (end - start).days + 1
    # Every draw of an order, named; computed once per row into one array column.
    names = (
        ["customer", "product", "qty", "city", "payment_type", "day", "site", "payment", "reason"]
        + [f"order_id/{g}" for g in range(draws_for_token(24))]
        + [f"txn/{g}" for g in range(draws_for_token(16))]
    )
    at = {name: k for k, name in enumerate(names)}
    drawn = spark.range(n).select(F.col("id").alias("order_no"), draw_array(seed, names, F.col("id")).alias("_h"))

    def h(name: str) -> Column:
        return F.get(F.col("_h"), at[name])

    failed = uniform_int_of(h("payment"), FAILED_PAYMENT_ONE_IN) == 0
    base = drawn.select(
        "order_no",
        truncated_normal_int_of(h("customer"), customer_count / 2, customer_count / 4, 0, customer_count).alias(
            "customer_idx"
        ),
        truncated_normal_int_of(h("product"), product_count / 2, product_count / 4, 0, product_count).alias(
            "product_idx"
        ),
        uniform_int_of(h("city"), city_count).cast("int").alias("city_idx"),
        token_of([h(f"order_id/{g}") for g in range(draws_for_token(24))], 24).alias("order_id"),
        choice_of(h("payment_type"), PAYMENT_TYPES).alias("payment_type"),
        truncated_normal_int_of(h("qty"), QTY_MEAN, QTY_SD, 1, None).alias("qty"),
        F.date_add(F.lit(start), uniform_int_of(h("day"), days).cast("int")).cast("string").alias("datetime"),
        choice_of(h("site"), SITES).alias("ecommerce_website_name"),
        token_of([h(f"txn/{g}") for g in range(draws_for_token(16))], 16).alias("payment_txn_id"),
        F.when(failed, F.lit("N")).otherwise(F.lit("Y")).alias("payment_txn_success"),
        F.when(failed, choice_of(h("reason"), FAILURE_REASONS)).alias("failure_reason"),
    )
    joined = base
    for key, (items, rows) in lists.items():
        joined = _joined_list(joined, items, key, rows)
    rows = joined.select("order_no", *[F.col(f).cast("string").alias(f) for f in ORDER_FIELDS])
    return corrupt_cells(rows, ORDER_FIELDS, [F.col("order_no")], seed, corrupt_percent).select(*ORDER_FIELDS)


def generate_orders_from_lists(
    given_names: DataFrame,
    surnames: DataFrame,
    catalogue: DataFrame,
    world_cities: DataFrame,
    n: int,
    *,
    end: dt.date,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """``n`` orders from 1,000 customers, 1,000 sampled products and the 100 largest cities.

    The only list that can be shorter is that of the cities, and counting it is all that runs before the plan.
    """
    cities = build_cities(world_cities, k=100)
    return generate_orders(
        build_customers(given_names, surnames, n=1000, seed=seed),
        build_products(catalogue, n=1000, seed=seed),
        cities,
        n,
        end=end,
        seed=seed,
        customer_count=1000,
        product_count=1000,
        city_count=cities.count(),
    )


# Orders generated per catalogue listing when the order count follows the catalogue's size.
ORDERS_PER_LISTING = 3
# Last day of generated order dates for the table-driven run.
LAST_ORDER_DAY = dt.date(2026, 12, 31)


def generate_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders from 1,000 customers, 1,000 sampled products and the 100 largest cities.

    The order count grows with the catalogue: three orders per listing.
    """
    given_names, surnames, catalogue, cities = (
        read_table(spark, tables_dir, name) for name in ("given_names", "surnames", "product_catalogue", "world_cities")
    )
    n = ORDERS_PER_LISTING * catalogue.count()
    return generate_orders_from_lists(given_names, surnames, catalogue, cities, n, end=LAST_ORDER_DAY)


def corrupt_order_cells(orders: DataFrame, keys: list, seed: int = DEFAULT_SEED, percent: int = 5) -> DataFrame:
    """An order table with about ``percent`` % of rows holding one ``CORRUPTED`` or emptied field."""
    return corrupt_cells(orders, ORDER_FIELDS, keys, seed, percent)


def corrupt_order_cells_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults injected into the delivered orders; a row is keyed by its file and position in it."""
    orders = read_table(spark, tables_dir, "shop_orders").select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )
    corrupted = corrupt_order_cells(orders, [F.col("_file"), F.col("_row")])
    return corrupted.drop("_file", "_row")


# Reference SQL for the city lists, over DuckDB views named like the tables.
BUILD_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY population DESC NULLS LAST, city, country) - 1 AS INTEGER) AS idx,
  city, country, population
FROM world_cities ORDER BY population DESC NULLS LAST, city, country LIMIT 100
"""

BUILD_CITIES_BY_NUMBER_SQL = """
WITH c AS (
  SELECT city, country, population,
    CASE WHEN regexp_full_match(population, '[0-9]+([.][0-9]+)?') THEN TRY_CAST(population AS DECIMAL(38,10)) END AS v
  FROM world_cities)
SELECT CAST(row_number() OVER (ORDER BY v DESC NULLS LAST, city, country) - 1 AS INTEGER) AS idx,
  city, country, population
FROM c ORDER BY v DESC NULLS LAST, city, country LIMIT 100
"""

"""The product catalogue: priced, numbered products and exact-size draws from them.

The scrape's first exported line is its header and is skipped.  A price is
read from ``actual_price`` by keeping its digits and dots; text with at least
one digit and at most one dot is converted at a fixed rate, exactly in
decimal, and rounded half up to cents.  Signs and currency marks are lost
(``'-5'`` prices as 5).  Priced rows are numbered 1, 2, ... in export order;
unpriced rows use no number and can be set aside for review.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.draws import uniform_int
from ordercraft.operators.dense_ids import ROWS_IN_RANGE, assign_dense_ids, number_in_ranges
from ordercraft.plans.tables import read_table

# Conversion rate from the scrape's currency to the order currency.
PRICE_RATE = Decimal("0.012")

# Types whose product with the rate is exact: up to 18 decimals, then up to 20 digits before the point.
_PRICE_TYPES = ("decimal(34,18)", "decimal(34,14)")


def catalogue_price(text: Column, rate: Decimal = PRICE_RATE) -> Column:
    """The converted price of a scraped price text, or NULL when it has no usable number.

    Prices of more than 20 digits are converted in double precision.
    """
    digits = F.regexp_replace(text, r"[^0-9.]", "")
    usable = digits.rlike(r"^[0-9]*\.?[0-9]*\z") & digits.rlike("[0-9]")
    number = F.when(usable, digits)
    exact = [F.round(number.try_cast(kind) * F.lit(rate), 2).cast("double") for kind in _PRICE_TYPES]
    return F.coalesce(*exact, number.cast("double") * F.lit(float(rate)))


def without_header(catalogue: DataFrame) -> DataFrame:
    """The catalogue without its lowest ``catalogue_row``, the export's header line."""
    first = catalogue.agg(F.min("catalogue_row"))
    return catalogue.filter(F.col("catalogue_row") > first.scalar())


def _priced(catalogue: DataFrame) -> DataFrame:
    listings = without_header(catalogue)
    return listings.select(
        "catalogue_row",
        F.col("name").alias("product_name"),
        F.col("main_category").alias("product_category"),
        "actual_price",
        catalogue_price(F.col("actual_price")).alias("price"),
    )


def price_catalogue(catalogue: DataFrame) -> DataFrame:
    """One row per priced listing, numbered 1, 2, ... by ascending ``catalogue_row``."""
    priced = _priced(catalogue).filter(F.col("price").isNotNull()).drop("actual_price")
    numbered = assign_dense_ids(priced, ["catalogue_row"], id_col="product_id", start=1)
    return numbered.select("product_id", "catalogue_row", "product_name", "product_category", "price")


def unpriced_listings(catalogue: DataFrame) -> DataFrame:
    """Listings with no usable price, with their position and price text, for review."""
    return _priced(catalogue).filter(F.col("price").isNull()).select("catalogue_row", "actual_price")


def price_catalogue_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced products numbered in export order, from the ``product_catalogue`` table."""
    return price_catalogue(read_table(spark, tables_dir, "product_catalogue"))


def write_priced_catalogue(catalogue: DataFrame, products_path: str, unpriced_path: str) -> None:
    """Write the priced products and, separately, the unpriced listings set aside, each to a new folder."""
    price_catalogue(catalogue).write.parquet(products_path)
    unpriced_listings(catalogue).write.parquet(unpriced_path)


# Up to this many draws (20 bytes each) are broadcast to the catalogue.
BROADCAST_DRAWS = 1_000_000


def build_products(catalogue: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """Exactly ``n`` priced products drawn uniformly and independently, with replacement, as ``idx 0 .. n-1``.

    ``product_id`` is the number that :func:`price_catalogue` gives the product.  Only row numbers of the
    catalogue are shuffled; names are read for the drawn rows alone.
    """
    priced = _priced(catalogue).filter(F.col("price").isNotNull())
    rows = priced.select("catalogue_row")
    numbered = number_in_ranges(rows, F.floor(F.col("catalogue_row") / ROWS_IN_RANGE), ["catalogue_row"], id_col="product_id")
    count = rows.agg(F.count(F.lit(1))).scalar()
    draws = catalogue.sparkSession.range(n).select(
        F.col("id").cast("int").alias("idx"),
        (uniform_int(seed, "product", count, F.col("id")) + 1).alias("product_id"),
    )

    def few(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n <= BROADCAST_DRAWS else df

    drawn = numbered.join(few(draws), "product_id")
    return priced.join(few(drawn), "catalogue_row").select("idx", "product_name", "product_category", "product_id", "price")


def build_products_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1,000 products drawn uniformly with replacement from the priced ``product_catalogue``."""
    return build_products(read_table(spark, tables_dir, "product_catalogue"), n=1000, seed=42)


# Reference SQL for the numbered catalogue, over DuckDB views named like the tables.
PRICE_CATALOGUE_SQL = r"""
WITH listings AS (
  SELECT catalogue_row, name, main_category, regexp_replace(actual_price, '[^0-9.]', '', 'g') AS digits
  FROM product_catalogue
  WHERE catalogue_row > (SELECT MIN(catalogue_row) FROM product_catalogue)),
priced AS (
  SELECT catalogue_row, name AS product_name, main_category AS product_category,
    CAST(ROUND(TRY_CAST(digits AS DECIMAL(28,10)) * CAST(0.012 AS DECIMAL(4,3)), 2) AS DOUBLE) AS price
  FROM listings
  WHERE regexp_full_match(digits, '[0-9]*[.]?[0-9]*') AND regexp_matches(digits, '[0-9]'))
SELECT CAST(row_number() OVER (ORDER BY catalogue_row) AS BIGINT) AS product_id, catalogue_row, product_name,
  product_category, price
FROM priced WHERE price IS NOT NULL
"""

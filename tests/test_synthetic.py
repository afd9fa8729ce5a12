"""Catalogue pricing, dense numbering, city and customer lists, product draws and order generation."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ordercraft.operators.dense_ids import assign_dense_ids, number_in_ranges
from ordercraft.operators.faults import corrupt_cells
from ordercraft.plans import catalogue as cat
from ordercraft.plans import synthetic as syn
from ordercraft.schema import ORDER_FIELDS
from tests.compare import assert_same_rows


def test_catalogue_price_cases(spark):
    texts = ["$1,299", "-5", "Rs. 499", "1.25", "n/a", "1.2.3", "₹2499.50", "FREE", None, "", "12."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(cat.catalogue_price(F.col("t")).alias("p")).collect()]
    assert got == [15.59, 0.06, 0.01, 0.02, None, None, 29.99, None, None, None, 0.14]


def test_price_catalogue_matches_sql(spark, tables):
    assert assert_same_rows(cat.price_catalogue_from_tables(spark, tables), cat.PRICE_CATALOGUE_SQL, tables) > 0


def test_price_catalogue_odd_rows(spark, odd_tables):
    assert_same_rows(cat.price_catalogue_from_tables(spark, odd_tables), cat.PRICE_CATALOGUE_SQL, odd_tables)


def test_unpriced_rows_are_set_aside(spark, tables):
    catalogue = spark.read.parquet(f"{tables}/product_catalogue.parquet")
    priced = cat.price_catalogue(catalogue).count()
    unpriced = cat.unpriced_listings(catalogue).count()
    assert priced + unpriced == catalogue.count() - 1 and unpriced > 0


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_ids_have_no_gaps_and_follow_the_order(spark, parts):
    df = spark.range(0, 5000, 7).select((F.col("id") * 13 % 4999).alias("key"))
    rows = assign_dense_ids(df, ["key"], start=1, num_partitions=parts).collect()
    by_key = sorted((r.key, r.id) for r in rows)
    assert [i for _, i in by_key] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize(
    "query, sql",
    [
        (syn.build_cities_from_tables, syn.BUILD_CITIES_SQL),
        (syn.build_cities_by_number_from_tables, syn.BUILD_CITIES_BY_NUMBER_SQL),
    ],
)
def test_city_lists_match_sql(spark, tables, query, sql):
    assert assert_same_rows(query(spark, tables), sql, tables) == 100


def test_city_text_order(spark):
    df = spark.createDataFrame([("A", "X", "9999"), ("B", "Y", "37000000"), ("C", "Z", "")], "city string, country string, population string")
    assert [r.population for r in syn.build_cities(df, k=1).collect()] == ["9999"]
    assert [r.population for r in syn.build_cities_by_number(df, k=1).collect()] == ["37000000"]


def test_build_products_draws_exactly_n_numbered_products(spark, tables):
    catalogue = spark.read.parquet(f"{tables}/product_catalogue.parquet")
    products = cat.price_catalogue(catalogue)
    drawn = cat.build_products(catalogue, n=1000, seed=7)
    rows = drawn.collect()
    assert sorted(r.idx for r in rows) == list(range(1000))
    matched = drawn.join(products, ["product_id", "product_name", "product_category", "price"]).count()
    assert matched == 1000
    again = cat.build_products(catalogue, n=1000, seed=7).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert len({r.product_id for r in rows}) > 500


def test_build_customers(spark, tables):
    given = spark.read.parquet(f"{tables}/given_names.parquet")
    last = spark.read.parquet(f"{tables}/surnames.parquet")
    rows = syn.build_customers(given, last, n=500, seed=3).collect()
    assert sorted(r.idx for r in rows) == list(range(500))
    firsts = {r.name.upper() for r in given.collect()}
    lasts = {r.name.upper() for r in last.collect()}
    for r in rows:
        assert re.fullmatch(r"[A-Za-z0-9]{16}", r.customer_id)
        name = r.customer_name
        splits = [i for i, ch in enumerate(name) if ch == " "]
        assert any(name[:i] in firsts and name[i + 1:] in lasts for i in splits), name
    assert sorted(rows) == sorted(syn.build_customers(given, last, n=500, seed=3).collect())
    assert len({r.customer_name for r in rows}) > 400


def test_generated_orders_have_the_intended_shape(spark):
    customers = spark.range(100).select(
        F.col("id").cast("int").alias("idx"), F.format_string("C%03d", "id").alias("customer_id"),
        F.format_string("NAME %d", "id").alias("customer_name"))
    products = spark.range(100).select(
        F.col("id").cast("int").alias("idx"), (F.col("id") + 1).alias("product_id"),
        F.format_string("P%d", "id").alias("product_name"), F.lit("Garden").alias("product_category"),
        (F.col("id") + 0.5).alias("price"))
    cities = spark.range(10).select(
        F.col("id").cast("int").alias("idx"), F.format_string("City%d", "id").alias("city"), F.lit("Peru").alias("country"))
    orders = syn.generate_orders(
        customers, products, cities, 20000, end=dt.date(2022, 12, 31), seed=11)
    assert orders.columns == list(ORDER_FIELDS)
    pdf = orders.toPandas()
    assert len(pdf) == 20000
    failed = (pdf.payment_txn_success == "N").mean()
    assert 0.04 < failed < 0.06
    corrupted = (pdf == "CORRUPTED").any(axis=1).mean()
    assert 0.015 < corrupted < 0.035  # about half of the 5% of hit rows get the text, half an empty field
    qty = pdf.qty[pdf.qty.str.fullmatch(r"[0-9]+", na=False)].astype(int)
    # Normal(5, 2.5) truncated toward zero and kept from 1 up has mean 4.797.
    assert qty.min() >= 1 and abs(qty.mean() - 4.797) < 0.06
    idx = pdf.customer_id.dropna()
    idx = idx[idx.str.fullmatch(r"C[0-9]{3}")].str[1:].astype(int)
    middle = ((idx >= 25) & (idx < 75)).mean()
    assert middle > 0.6  # bell-shaped: the middle half of the list gets most orders
    days = pdf.datetime[pdf.datetime.str.fullmatch(r"2022-\d\d-\d\d", na=False)]
    assert days.min() >= "2022-01-01" and days.max() <= "2022-12-31" and days.nunique() > 300
    again = syn.generate_orders(
        customers, products, cities, 20000, end=dt.date(2022, 12, 31), seed=11).toPandas()
    assert pdf.sort_values("order_id").reset_index(drop=True).equals(again.sort_values("order_id").reset_index(drop=True))


def test_corrupt_cells_changes_at_most_one_field(spark, tables):
    orders = spark.read.parquet(f"{tables}/shop_orders.parquet").select(
        "*", F.col("_metadata.row_index").alias("_row"))
    corrupted = corrupt_cells(orders, ORDER_FIELDS, [F.col("_row")], seed=5)
    a = orders.toPandas().set_index("_row")
    b = corrupted.toPandas().set_index("_row")
    diff = ((a[list(ORDER_FIELDS)].fillna("\0") != b[list(ORDER_FIELDS)].fillna("\0"))).sum(axis=1)
    assert diff.max() == 1
    assert 0.02 < (diff == 1).mean() < 0.06


def test_inverse_normal_cdf_is_accurate(spark):
    from statistics import NormalDist

    from ordercraft.functions.draws import inverse_normal_cdf

    ps = [1e-12, 1e-6, 0.001, 0.02, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.9, 0.97575, 0.99, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r.z for r in df.select(inverse_normal_cdf(F.col("p")).alias("z")).collect()]
    for p, z in zip(ps, got):
        expected = NormalDist().inv_cdf(p)
        assert abs(z - expected) <= 1e-8 * max(1.0, abs(expected)), (p, z, expected)


def test_truncated_normal_matches_redrawing(spark):
    from statistics import NormalDist

    from ordercraft.functions.draws import draw_hash, truncated_normal_int_of

    n = 200_000
    df = spark.range(n).select(truncated_normal_int_of(draw_hash(3, "q", F.col("id")), 5.0, 2.5, 1, None).alias("q"))
    counts = {r.q: r["count"] for r in df.groupBy("q").count().collect()}
    assert min(counts) == 1
    dist = NormalDist(5.0, 2.5)
    mass = 1 - dist.cdf(1.0)
    for value in range(1, 12):
        expected = (dist.cdf(value + 1) - dist.cdf(value)) / mass * n
        assert abs(counts.get(value, 0) - expected) < 5 * expected**0.5 + 5, (value, counts.get(value), expected)
    # Positions: truncation toward zero gives position 0 the mass of (-1, 1).
    df = spark.range(n).select(truncated_normal_int_of(draw_hash(4, "c", F.col("id")), 500.0, 250.0, 0, 1000).alias("i"))
    counts = {r.i: r["count"] for r in df.groupBy("i").count().collect()}
    assert min(counts) >= 0 and max(counts) <= 999
    dist = NormalDist(500.0, 250.0)
    mass = dist.cdf(1000) - dist.cdf(-1)
    for value, lo, hi in [(0, -1, 1), (500, 500, 501), (999, 999, 1000)]:
        expected = (dist.cdf(hi) - dist.cdf(lo)) / mass * n
        assert abs(counts.get(value, 0) - expected) < 5 * expected**0.5 + 5, (value, counts.get(value), expected)


def test_orders_from_lists_measure_no_list_and_write_nothing(spark, tables, monkeypatch):
    def refuse(*_):
        raise AssertionError("a list of known size was measured or written")

    monkeypatch.setattr("ordercraft.operators.dimensions.measured_bytes", refuse)
    monkeypatch.setattr("ordercraft.plans.synthetic.reliable_checkpoint", refuse)
    monkeypatch.setattr("ordercraft.operators.dense_ids.reliable_checkpoint", refuse)
    lists = [spark.read.parquet(f"{tables}/{name}.parquet") for name in ("given_names", "surnames", "product_catalogue", "world_cities")]
    rows = syn.generate_orders_from_lists(*lists, 3000, end=dt.date(2024, 1, 31)).collect()
    assert len(rows) == 3000
    customers = {(r.customer_id, r.customer_name) for r in rows if r.customer_id and r.customer_name and "CORRUPTED" not in tuple(r)}
    assert 500 < len(customers) <= 1000 and len(dict(customers)) == len(customers)


@pytest.mark.parametrize("rows", [0, 1, 500])
def test_numbers_in_ranges_have_no_gaps(spark, rows):
    df = spark.range(rows).select((F.col("id") * 37 - 999).alias("key"))
    numbered = number_in_ranges(df.repartition(4), F.floor(F.col("key") / 100), ["key"], start=5)
    assert [r.id for r in numbered.orderBy("key").collect()] == list(range(5, 5 + rows))

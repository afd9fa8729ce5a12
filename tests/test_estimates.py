"""Approximate answers against exact ones, and the repeated-record report."""

from __future__ import annotations

from ordercraft.plans import estimates as est
from ordercraft.plans import product_sales as ps
from tests.compare import assert_same_rows, duck_rows


def test_distinct_customers_within_bounds(spark, tables):
    got = {r.country: r.customers for r in est.distinct_customers_by_country_approx_from_tables(spark, tables).collect()}
    _, exact = duck_rows(est.DISTINCT_CUSTOMERS_BY_COUNTRY_EXACT_SQL, tables)
    exact = dict(exact)
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= max(0.05 * n, 5 if n <= 100 else 0), (country, n, got[country])


def test_price_quantiles_within_rank_error(spark, tables):
    sales = ps.clean_product_sales_from_tables(spark, tables).select("product_category", "price").toPandas()
    got = est.price_quantiles_by_category_approx_from_tables(spark, tables).toPandas().set_index("Category")
    assert set(got.index) == set(sales.product_category)
    for cat, group in sales.groupby("product_category"):
        prices = sorted(group.price)
        n = len(prices)
        for name, q in est.PRICE_QUANTILES.items():
            v = got.loc[cat, name]
            lo = sum(p < v for p in prices)
            hi = sum(p <= v for p in prices)
            assert v in prices
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (cat, name, v, lo, hi, q * n)


def test_frequent_customers(spark, tables):
    got = est.frequent_customers_approx_from_tables(spark, tables)
    assert assert_same_rows(got, est.FREQUENT_CUSTOMERS_SQL, tables) >= 1
    assert 4242 in {r.customer_id for r in got.collect()}


def test_repeated_order_rows_matches_sql(spark, tables):
    assert assert_same_rows(est.repeated_order_rows_from_tables(spark, tables), est.REPEATED_ORDER_ROWS_SQL, tables) > 0


def test_repeated_rows_with_made_up_records(spark):
    from ordercraft.operators.duplicates import repeated_records

    rows = [("a", None, "f1"), ("a", None, "f1"), ("a", None, "f2"), ("b", "x", "f1"), ("b", "X", "f1")]
    df = spark.createDataFrame(rows, "k string, v string, src string")
    out = {(r.k, r.v): (r.copies, r.files) for r in repeated_records(df, ["k", "v"], "src").collect()}
    assert out == {("a", None): (3, 2)}


def test_frequent_items_boundary_is_exact(spark):
    from ordercraft.operators.sketches import frequent_items

    # 300 made-up rows: value 1 holds exactly 1%, value 2 one row less.
    rows = [(1,)] * 3 + [(2,)] * 2 + [(k,) for k in range(10, 305)]
    df = spark.createDataFrame(rows, "v int")
    got = {r.v: r.rows for r in frequent_items(df, "v", 0.01).collect()}
    assert got == {1: 3}

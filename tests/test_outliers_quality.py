"""Three-sigma screening and rejection reasons against reference SQL and brute force."""

from __future__ import annotations

import math

import pytest

from ordercraft.operators.outliers import drop_sigma_outliers, sigma_clip_until_stable
from ordercraft.plans import outliers as ol
from ordercraft.plans import product_sales as ps
from ordercraft.plans import quality as q
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (ol.order_sigma_bounds_from_tables, ol.ORDER_SIGMA_BOUNDS_SQL),
        (ol.clean_product_sales_no_outliers_from_tables, ol.CLEAN_PRODUCT_SALES_NO_OUTLIERS_SQL),
        (ol.order_outliers_from_tables, ol.ORDER_OUTLIERS_SQL),
        (ol.sales_by_category_no_outliers_from_tables, ol.SALES_BY_CATEGORY_NO_OUTLIERS_SQL),
        (ol.sales_by_category_country_no_outliers_from_tables, ol.SALES_BY_CATEGORY_COUNTRY_NO_OUTLIERS_SQL),
        (q.order_quality_report_from_tables, q.ORDER_QUALITY_REPORT_SQL),
        (q.quarantine_rejected_orders_from_tables, q.QUARANTINE_REJECTED_ORDERS_SQL),
    ],
)
def test_match_sql(spark, tables, query, sql):
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


def test_outliers_and_kept_rows_make_up_the_sales(spark, tables):
    sales = ps.clean_product_sales_from_tables(spark, tables).count()
    kept = ol.clean_product_sales_no_outliers_from_tables(spark, tables).count()
    flagged = ol.order_outliers_from_tables(spark, tables).count()
    assert kept + flagged == sales and flagged > 0


def test_quality_report_adds_up(spark, tables):
    report = {r.reason: r.rows for r in q.order_quality_report_from_tables(spark, tables).collect()}
    assert sum(report.values()) == spark.read.parquet(f"{tables}/shop_orders.parquet").count()
    assert report["kept"] == ps.clean_product_sales_from_tables(spark, tables).count()


def test_sigma_filter_edge_cases(spark):
    def kept(values):
        df = spark.createDataFrame([(v,) for v in values], "qty int")
        return sorted(r.qty for r in drop_sigma_outliers(df, ["qty"]).collect())

    assert kept([1] * 20 + [1000]) == [1] * 20
    assert kept([5, 5, 5]) == [5, 5, 5]
    assert kept([7]) == [7]


def _clip_brute_force(values, k=3.0):
    current = list(values)
    while len(current) >= 2:
        n = len(current)
        mean = sum(current) / n
        sd = math.sqrt(sum((x - mean) ** 2 for x in current) / (n - 1))
        nxt = [x for x in current if mean - k * sd <= x <= mean + k * sd]
        if len(nxt) == n:
            break
        current = nxt
    return sorted(current)


def test_clip_until_stable_matches_brute_force(spark, tables):
    sales = ps.clean_product_sales_from_tables(spark, tables)
    prices = [r.price for r in sales.select("price").collect()]
    expected = _clip_brute_force(prices)
    got = sorted(r.price for r in sigma_clip_until_stable(sales, "price").select("price").collect())
    assert got == expected
    assert len(got) < len(prices)


def test_clip_until_stable_small_cases(spark):
    # Heavy tail: the first round keeps the 1000 only if bounds are wide; brute force decides.
    values = [10.0] * 30 + [11.0] * 30 + [40.0, 45.0, 1000.0]
    df = spark.createDataFrame([(v,) for v in values], "price double")
    got = sorted(r.price for r in sigma_clip_until_stable(df, "price").collect())
    assert got == _clip_brute_force(values)
    one = spark.createDataFrame([(3.0,)], "price double")
    assert [r.price for r in sigma_clip_until_stable(one, "price").collect()] == [3.0]


def test_first_clipping_round_keeps_what_the_filter_keeps(spark):
    # The largest of these lies on the bound itself, where the last digit decides.
    prices = [p / 100 for p in (3, -2, 2, -2, 0, 2, -1, 5, 6, 3, 4, 28)]
    df = spark.createDataFrame([(p,) for p in prices], "price double")
    assert drop_sigma_outliers(df, ["price"]).count() == sigma_clip_until_stable(df, "price").count() == 12

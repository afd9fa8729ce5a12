"""Order cleaning and the order reports against their reference SQL."""

from __future__ import annotations

import pytest

from ordercraft.plans import orders as o
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (o.clean_orders_from_tables, o.CLEAN_ORDERS_REFERENCE_SQL),
        (o.daily_sales_from_tables, o.DAILY_SALES_SQL),
        (o.sales_by_customer_from_tables, o.SALES_BY_CUSTOMER_SQL),
        (o.hourly_order_counts_from_tables, o.HOURLY_ORDER_COUNTS_SQL),
        (o.split_order_categories_from_tables, o.SPLIT_ORDER_CATEGORIES_SQL),
        (o.payment_failures_by_site_from_tables, o.PAYMENT_FAILURES_BY_SITE_SQL),
        (o.failure_reason_counts_from_tables, o.FAILURE_REASON_COUNTS_SQL),
    ],
)
def test_order_reports_match_sql(spark, tables, query, sql):
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


def test_clean_orders_odd_rows(spark, odd_tables):
    assert_same_rows(o.clean_orders_from_tables(spark, odd_tables), o.CLEAN_ORDERS_REFERENCE_SQL, odd_tables)


def test_example_row(spark):
    from ordercraft.schema import feed_schema

    # A made-up feed record; the second repeats it with a comma in the category and no time.
    base = ["1", "10", "SAM LEE", "7", "Fern", "Plants", "Card", "2", "9.50", "2022-03-04 07:08:09",
            "Peru", "Lima", "shop.example", "555", "Y", ""]
    rows = [
        base,
        base[:5] + ["Garden, Plants"] + base[6:9] + ["2022-03-04"] + base[10:],
        base[:7] + ["CORRUPTED"] + base[8:],
        base[:13] + ["aB3"] + base[14:],
        base[:8] + ["NaN"] + base[9:],
        base[:9] + ["00000000000"] + base[10:],
    ]
    out = o.clean_orders(spark.createDataFrame(rows, feed_schema())).collect()
    assert len(out) == 3
    first, second, nan_row = out
    assert (first.date, first.time, first.hour, first.total) == ("2022-03-04", "07:08:09", "07", 19.0)
    assert (first.product_category_1, first.product_category_2, first.failure_reason) == ("Plants", None, None)
    assert (second.time, second.hour, second.product_category_2) == (None, None, " Plants")
    assert nan_row.price != nan_row.price

"""Retention, recovered payments, recommendations, current orders, refilled fields and the city map."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ordercraft.plans import cities, customers, deliveries
from ordercraft.schema import ORDER_FIELDS
from tests.compare import assert_same_rows

JOBS = [
    (customers.customer_retention_by_month_from_tables, customers.CUSTOMER_RETENTION_BY_MONTH_SQL),
    (customers.failed_payment_recovery_from_tables, customers.FAILED_PAYMENT_RECOVERY_SQL),
    (customers.products_bought_together_from_tables, customers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (deliveries.current_orders_from_tables, deliveries.CURRENT_ORDERS_SQL),
    (deliveries.restore_order_fields_from_tables, deliveries.RESTORE_ORDER_FIELDS_SQL),
    (cities.city_sales_map_from_tables, cities.CITY_SALES_MAP_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS)
def test_matches_reference_sql(spark, tables, odd_tables, job, sql):
    assert assert_same_rows(job(spark, tables), sql, tables) > 0
    assert_same_rows(job(spark, odd_tables), sql, odd_tables)


def test_recovery_reaches_over_spans(spark):
    # Made-up orders: id, payment success, date and time.
    rows = [
        (1, "N", "2024-01-01", "10:00:00"),
        (2, "Y", "2024-01-01", "10:00:00"),
        (3, "N", "2024-06-01", "00:00:00"),
        (5, "Y", "2024-12-31", "23:59:59"),
        (4, "Y", "2024-12-31", "23:59:59"),
        (6, "N", "2025-01-01", "00:00:00"),
        (7, "N", "2024-02-30", "00:00:00"),
    ]
    orders = spark.createDataFrame(rows, "order_id int, payment_txn_success string, date string, time string")
    orders = orders.withColumns({"customer_id": F.lit(1), "product_id": F.lit(1), "total": F.lit(1.0)})
    found = {r.order_id: (r.next_order_id, r.seconds_later) for r in customers.failed_payment_recovery(orders).collect()}
    day = 86400
    assert found == {1: (4, 366 * day - 10 * 3600 - 1), 3: (4, 214 * day - 1), 6: (None, None), 7: (None, None)}


@pytest.mark.parametrize("widest", [1, 3, 8])
def test_recommendations_do_not_depend_on_customers_counted_apart(spark, monkeypatch, widest):
    monkeypatch.setattr(customers, "WIDEST_CUSTOMERS", widest)
    baskets = {c: {p for p in range(40) if (p * (c + 3) + c * c) % 11 < (9 if c < 5 else 2)} for c in range(12)}
    rows = [(c, p) for c, products in baskets.items() for p in products]
    both = Counter(pair for products in baskets.values() for pair in permutations(products, 2))
    expected = set()
    for p in range(40):
        ranked = sorted((-n, other) for (own, other), n in both.items() if own == p)[:4]
        expected |= {(p, i, other, -n) for i, (n, other) in enumerate(ranked, 1)}
    got = customers.products_bought_together(spark.createDataFrame(rows, "customer_id int, product_id int"), k=4)
    assert {tuple(r) for r in got.collect()} == expected


def test_restoring_again_refills_nothing(spark, odd_tables):
    once = deliveries.restore_order_fields_from_tables(spark, odd_tables)
    again = deliveries.restore_order_fields(once.drop("restored"))
    assert again.filter("restored > 0").count() == 0


def test_later_delivery_replaces_an_order(spark):
    # Made-up feed rows that differ in quantity and file only.
    base = {name: "1" for name in ORDER_FIELDS} | {"datetime": "2024-01-01 10:00:00"}
    rows = [base | {"qty": q, "source_file": f} for q, f in [("9", "a"), ("2", "b"), ("3", "b"), ("x", "c")]]
    raw = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in (*ORDER_FIELDS, "source_file")))
    assert [(r.qty, r.source_file) for r in deliveries.current_orders(raw).collect()] == [(3, "b")]

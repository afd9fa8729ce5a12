"""Order history, reports as they once looked, baskets, active customers and customer scores."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ordercraft.plans import activity, deliveries, history
from ordercraft.plans.orders import clean_orders
from ordercraft.plans.tables import order_feed
from ordercraft.schema import CLEAN_ORDER_COLUMNS, ORDER_FIELDS
from tests.compare import assert_same_rows

JOBS = [
    (history.order_history_from_tables, history.ORDER_HISTORY_SQL),
    (history.sales_as_reported_from_tables, history.SALES_AS_REPORTED_SQL),
    (activity.shopping_baskets_from_tables, activity.SHOPPING_BASKETS_SQL),
    (activity.active_customers_from_tables, activity.ACTIVE_CUSTOMERS_SQL),
    (activity.customer_segments_from_tables, activity.CUSTOMER_SEGMENTS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda j: getattr(j, "__name__", ""))
def test_matches_reference_sql(spark, tables, odd_tables, job, sql):
    assert assert_same_rows(job(spark, tables), sql, tables) > 0
    assert_same_rows(job(spark, odd_tables), sql, odd_tables)


def test_history_gives_the_orders_of_any_past_day(spark, tables):
    feed = order_feed(spark, tables, with_source=True)
    versions = history.order_history(feed).cache()
    days = [r[0] for r in feed.select(history.arrival_day()).distinct().dropna().collect()]
    for day in random.Random(1).sample(sorted(days), 2):
        by_then = deliveries.current_orders(feed.filter(history.arrival_day() <= F.lit(day))).select(*CLEAN_ORDER_COLUMNS)
        known = history.orders_as_of(versions, F.lit(day))
        assert known.exceptAll(by_then).count() == by_then.exceptAll(known).count() == 0
    versions.unpersist()


def test_history_of_returning_and_repeated_versions(spark):
    # Made-up deliveries of one order: quantity and arrival day.
    base = {name: "1" for name in ORDER_FIELDS} | {"datetime": "2024-01-01 10:00:00", "price": "NaN"}
    delivered = [("1", "01-02"), ("1", "01-03"), ("2", "01-05"), ("2", "01-05"), ("1", "01-09"), ("x", "01-11")]
    rows = [base | {"qty": q, "source_file": f"inbox/2024-{day}/a.csv"} for q, day in delivered] + [base | {"source_file": "other/x"}]
    raw = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in (*ORDER_FIELDS, "source_file")))
    found = sorted((str(r.valid_from)[5:], str(r.valid_to)[5:], r.qty) for r in history.order_history(raw).collect())
    assert found == [("01-02", "01-05", 1), ("01-05", "01-09", 2), ("01-09", "", 1)]


def _delivered(spark, *orders):
    """A made-up feed: per row the file's arrival day and the fields that differ from a plain order of one piece for 1.5."""
    plain = dict.fromkeys(ORDER_FIELDS, "1") | {"datetime": "2024-01-05 10:00:00", "price": "1.5"}
    rows = [plain | fields | {"source_file": f"inbox/{day}/a.csv"} for day, fields in orders]
    return spark.createDataFrame(rows, ", ".join(f"{name} string" for name in (*ORDER_FIELDS, "source_file")))


def test_reports_repeat_totals_until_they_change(spark):
    february = {"datetime": "2024-02-01 10:00:00"}
    feed = _delivered(
        spark,
        ("2024-01-10", {}),
        ("2024-01-10", {}),
        ("2024-02-10", {"order_id": "2", "price": "NaN"}),
        ("2024-02-11", {"order_id": None}),
        ("2024-03-10", {"order_id": "2", "price": "NaN"}),
        ("2024-04-10", february),
        ("2024-04-10", {"order_id": "2"} | february),
        ("2024-05-10", {"order_id": "3", "datetime": "no date"}),
        ("2024-06-10", {"qty": "4"}),
    )
    found = sorted(tuple(row) for row in history.sales_as_reported(feed).collect())
    assert found == [
        ("2024-01", "2024-01", 1, 1.5),
        ("2024-02", "2024-01", 2, 1.5),
        ("2024-03", "2024-01", 2, 1.5),
        ("2024-04", "2024-02", 2, 3.0),
        ("2024-05", "2024-02", 2, 3.0),
        ("2024-06", "2024-01", 1, 6.0),
        ("2024-06", "2024-02", 1, 1.5),
    ]


def test_report_goes_through_the_history_once(spark, tables, capsys):
    history.sales_as_reported_from_tables(spark, tables).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan.count("partial_max(struct(source_file") == 1 and "Join" not in plan


def test_history_shuffles_no_column_that_follows_from_others(spark, capsys):
    times = ["2024-01-05 10:00:00", "2024-01-05", "2024-01-05 1000", "2024-01-05 "]
    amounts = [{"qty": "3", "price": "0.1"}, {"qty": "0", "price": "7.25"}, {"price": "NaN"}, {"qty": "-2", "price": "-0.0"}]
    orders = [{"order_id": f"{k}", "datetime": t} | amount for k, (t, amount) in enumerate(zip(times, amounts))]
    feed = _delivered(spark, *[("2024-01-10", fields) for fields in orders])
    found = history.order_history(feed)
    expected = clean_orders(feed)
    assert sorted(map(repr, found.drop("valid_from", "valid_to").collect())) == sorted(map(repr, expected.collect()))
    assert expected.count() == len(orders)
    found.explain(mode="formatted")
    latest = capsys.readouterr().out.split("partial_max(struct(")[1].split("))")[0]
    assert "source_file" in latest and not any(name in latest for name in ("order_id", "hour", "total"))


def test_baskets_equal_a_plain_scan(spark):
    rng = random.Random(4)
    moments = {c: sorted({datetime(2024, 2, 27) + timedelta(seconds=rng.choice([600, 1800, 1801]) * k) for k in range(200) if rng.random() < 0.8}) for c in (1, 2)}
    moments[3] = [datetime(2024, 1, 1, 23, 50), datetime(2024, 1, 2, 0, 20), datetime(2024, 1, 5)]
    rows = [(c, 7, 2, 1.5, f"{m:%Y-%m-%d}", f"{m:%H:%M:%S}") for c, times in moments.items() for m in times]
    expected = set()
    for c, times in moments.items():
        basket = [times[0]]
        for m in [*times[1:], datetime.max]:
            if (m - basket[-1]).total_seconds() > 1800:
                expected.add((c, str(basket[0]), str(basket[-1]), len(basket), 1, 2 * len(basket), 3.0 * len(basket)))
                basket = []
            basket.append(m)
    schema = "customer_id int, product_id int, qty int, price double, date string, time string"
    assert {tuple(r) for r in activity.shopping_baskets(spark.createDataFrame(rows, schema)).collect()} == expected


@pytest.mark.parametrize("job", [j for j, _ in JOBS], ids=lambda j: j.__name__)
def test_no_orders_give_no_rows(spark, tables, job, tmp_path):
    order_feed(spark, tables, with_source=True).limit(0).write.parquet(f"{tmp_path}/shop_orders.parquet")
    assert job(spark, str(tmp_path)).count() == 0

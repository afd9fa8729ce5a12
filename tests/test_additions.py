"""Folded category sales, lateness by arrival, the SQL form of the report and positional list reading."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from ordercraft.functions.categories import CATEGORY_GROUPS
from ordercraft.plans import product_sales as ps
from ordercraft.plans import quality as q
from ordercraft.sources.feeds import read_csv_columns
from tests.compare import assert_same_rows


def _fold(label: str) -> str:
    import re

    key = re.sub(r"[\s ]+", " ", label)
    key = re.sub(r" ?, ?", ", ", key).strip().lower()
    groups = {k.lower(): v for k, v in CATEGORY_GROUPS.items()}
    if key in groups:
        return groups[key]
    if key.upper() == "CORRUPTED":
        return "CORRUPTED"
    return " ".join(w[:1].upper() + w[1:] for w in key.split(" "))


def test_normalized_category_sales_against_pandas(spark, tables):
    kept = ps.product_sales_rows(spark.read.parquet(f"{tables}/shop_orders.parquet")).toPandas()
    kept["Category"] = kept.product_category.map(_fold)
    from decimal import ROUND_HALF_UP, Decimal

    expected = {}
    for cat, g in kept.groupby("Category"):
        total = sum(Decimal(repr(p)) for p in g.price)
        expected[cat] = (float(total.quantize(Decimal("0.01"), ROUND_HALF_UP)), len(g), g.product_category.nunique())
    got = {r.Category: (r.Sales, r.Units_Sold, r.labels) for r in ps.sales_by_normalized_category_from_tables(spark, tables).collect()}
    assert got == expected
    assert got["Bedroom"][2] > 5  # spelling variants were folded in


def test_made_up_spellings_fold_together(spark):
    labels = ["PILLOWS", "Plants ", "Garden,Plants", "Copper,  Bedroom", " Bed", "bath,towels", "CORRUPTED"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [r.c for r in df.select(ps.normalized_category(F.col("label")).alias("c")).collect()]
    assert got == ["Bedroom", "Garden", "Garden", "Bedroom", "Bedroom", "Bath, Towels", "CORRUPTED"]


def test_lateness_matches_sql(spark, tables):
    got = q.order_lateness_by_arrival_from_tables(spark, tables)
    assert assert_same_rows(got, q.ORDER_LATENESS_BY_ARRIVAL_SQL, tables) > 0
    late = got.agg(F.sum("late_rows"), F.sum("rows")).first()
    assert 0 < late[0] < late[1]


def test_sales_report_sql_equals_dataframe_form(spark, tables):
    sales = ps.clean_product_sales_from_tables(spark, tables)
    for by_country in (False, True):
        a = sorted(map(tuple, ps.sales_report_sql(sales, by_country).collect()))
        b = sorted(map(tuple, ps.sales_report(sales, by_country).collect()))
        assert a == b


def test_sales_report_sql_adds_odd_prices_like_the_dataframe_form(spark):
    prices = {"tiny": [0.0024996, 0.0024996], "large": [3e13, 0.015, float("nan")], "none": [float("inf"), None], "half": [0.005, 1.0]}
    rows = [(k, kind, "Peru", price) for k, (kind, price) in enumerate((kind, p) for kind, ps_ in prices.items() for p in ps_)]
    sales = spark.createDataFrame(rows, "order_id int, product_category string, country string, price double")
    for by_country in (False, True):
        a = sorted(map(tuple, ps.sales_report_sql(sales, by_country).collect()))
        assert a == sorted(map(tuple, ps.sales_report(sales, by_country).collect()))
    assert ("tiny", "Peru", 0.0, 2) in a


def test_read_csv_columns_by_position(spark, tmp_path):
    # A made-up city list; the header line is read as data.
    path = tmp_path / "cities.csv"
    pd.DataFrame(
        [["city", "x", "y", "z", "country", "a", "b", "c", "d", "population"],
         ["Lima", "", "", "", "Peru", "", "", "", "", "9999"],
         ["Seoul", "", "", "", "Korea, South", "", "", "", "", "37000000"]]
    ).to_csv(path, header=False, index=False)
    got = read_csv_columns(spark, str(path), {0: "city", 4: "country", 9: "population"})
    assert sorted(map(tuple, got.collect())) == [
        ("Lima", "Peru", "9999"), ("Seoul", "Korea, South", "37000000"), ("city", "country", "population")
    ]


def test_name_variants_and_legacy_rows_match_sql(spark, tables):
    got = q.customer_name_variants_from_tables(spark, tables)
    assert assert_same_rows(got, q.CUSTOMER_NAME_VARIANTS_SQL, tables) > 0
    assert 4242 in {r.customer_id for r in got.collect()}
    legacy = q.legacy_feed_rows_from_tables(spark, tables)
    assert assert_same_rows(legacy, q.LEGACY_FEED_ROWS_SQL, tables) > 0


def test_legacy_rows_are_recognised(spark):
    from ordercraft.schema import feed_schema

    # Made-up records: one in the older format, one current, one older-format id with a time.
    old = ["aB3dE5gH7jK9mN1pQ3sT5vX7", "Zx9Yw8Vu7Ts6Rq5P", "A B", "1", "p", "c", "Card", "1", "1.00",
           "2023-05-06", "Peru", "Lima", "www.x.com", "Qw1Er2Ty3Ui4Op5A", "Y", None]
    new = ["17", "4242", "A B", "1", "p", "c", "Card", "1", "1.00", "2023-05-06 10:11:12", "Peru", "Lima",
           "www.x.com", "123", "Y", None]
    timed = old[:9] + ["2023-05-06 10:11:12"] + old[10:]
    rows = [tuple(r) + (f,) for r, f in [(old, "a.csv"), (new, "a.csv"), (timed, "b.csv")]]
    df = spark.createDataFrame(rows, feed_schema("source_file"))
    got = {r.source_file: (r.rows, r.legacy_rows) for r in q.legacy_feed_rows(df).collect()}
    assert got == {"a.csv": (2, 1), "b.csv": (1, 0)}


def test_name_variants_on_odd_rows(spark, odd_tables):
    assert_same_rows(q.customer_name_variants_from_tables(spark, odd_tables), q.CUSTOMER_NAME_VARIANTS_SQL, odd_tables)


def _resent_brute_force(pdf):
    from collections import Counter

    fields = [c for c in pdf.columns if c != "source_file"]
    content = {}
    for f, g in pdf.groupby("source_file"):
        key = frozenset(Counter(tuple(None if v != v else v for v in r) for r in g[fields].itertuples(index=False)).items())
        content.setdefault(key, []).append(f)
    out = {}
    for names in content.values():
        names = sorted(names)
        for other in names[1:]:
            out[other] = names[0]
    return out


def test_duplicate_feed_files_against_brute_force(spark, tables):
    feed = spark.read.parquet(f"{tables}/shop_orders.parquet")
    got = {r.source_file: r.resent_of for r in q.duplicate_feed_files_from_tables(spark, tables).collect()}
    expected = _resent_brute_force(feed.toPandas())
    assert got == expected and len(got) > 0
    assert_same_rows(q.duplicate_feed_files_from_tables(spark, tables), q.DUPLICATE_FEED_FILES_SQL, tables)


def test_duplicate_files_need_equal_multisets(spark):
    from ordercraft.schema import feed_schema

    # Made-up files: b repeats a exactly, c holds a's rows with one copy fewer, d repeats a with a NULL moved.
    row1 = tuple(f"v{i}" for i in range(16))
    row2 = ("x",) + (None,) * 15
    row3 = (None, "x") + (None,) * 14
    rows = [row1 + ("a",), row1 + ("a",), row2 + ("a",),
            row1 + ("b",), row2 + ("b",), row1 + ("b",),
            row1 + ("c",), row2 + ("c",),
            row1 + ("d",), row1 + ("d",), row3 + ("d",)]
    df = spark.createDataFrame(rows, feed_schema("source_file"))
    got = {r.source_file: (r.resent_of, r.rows) for r in q.duplicate_feed_files(df).collect()}
    assert got == {"b": ("a", 3)}

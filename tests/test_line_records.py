"""Order records from raw lines: quoting rules, forgotten quotes and lines without a record."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordercraft.plans import line_records as lr
from ordercraft.schema import ORDER_FIELDS
from tests.compare import assert_same_rows

JOBS = [
    (lr.load_order_lines_from_tables, lr.LOAD_ORDER_LINES_SQL),
    (lr.lines_without_record_from_tables, lr.LINES_WITHOUT_RECORD_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda j: getattr(j, "__name__", ""))
def test_matches_reference_sql(spark, tables, odd_tables, job, sql):
    assert assert_same_rows(job(spark, tables), sql, tables) > 0
    assert_same_rows(job(spark, odd_tables), sql, odd_tables)


def test_fields_by_quoting_rules(spark):
    cases = {
        "": [""],
        "a,,": ["a", "", ""],
        'a,"b, c",d"e': ["a", "b, c", 'd"e'],
        '"say ""hi""",""': ['say "hi"', ""],
        '"open,b': None,
        '"shut"x,b': None,
        '"pair""': None,
        "x\n": ["x\n"],
        None: None,
        ",".join(["junk"] * 20_000): ["junk"] * 20_000,
        '"' + '""' * 20_000 + '"': ['"' * 20_000],
    }
    rows = spark.createDataFrame([(line,) for line in cases], "line string")
    assert {r.line: r.fields for r in rows.select("line", lr.quoted_fields(F.col("line")).alias("fields")).collect()} == cases


def test_forgotten_quotes(spark):
    # Made-up lines; the first three are written properly and say which values exist.
    line = "1,10,SAM LEE,7,{name},{category},{paid},2,{price},2022-03-04 07:08:09,{country},Lima,shop.example,555,Y,"
    plain = {"name": "Fern", "category": "Plants", "paid": "Card", "price": "9.50", "country": "Peru"}

    def made(**changes: str) -> str:
        return line.format(**(plain | changes))

    known = [made(), made(category='"Garden, Plants"'), made(country='"Korea, South"'), made(category="Fern")]
    lacking = {
        made(category="Garden, Plants"): ("Fern", "Garden, Plants", "9.50", "Peru"),
        made(name="Fern, big", price="1,299.00", country="Korea, South"): ("Fern, big", "Plants", "1,299.00", "Korea, South"),
        made(name="Pot, Card", category="Plants"): ("Pot, Card", "Plants", "9.50", "Peru"),
        # Two ways: the payment type may be the first or the second "Card".
        made(name="Fern,Plants", category="Card,2,Plants"): None,
        made(category="Garden, Unknown"): None,
        made(country="Korea, West"): None,
    }
    header = ",".join(ORDER_FIELDS)
    others = [header, "", "a,b", '"open' + made()]
    every = [*known, *lacking, *others, *lacking]
    lines = spark.createDataFrame([("f.csv", at, text) for at, text in enumerate(every)], "source_file string, line_no int, line string")

    found = {r.line_no: r for r in lr.load_order_lines(lines).collect()}
    for at, text in enumerate(every):
        wanted = lacking.get(text)
        if wanted:
            row = found.pop(at)
            assert (row.product_name, row.product_category, row.price, row.country) == wanted
            assert row.rejoined and row.payment_type == "Card" and row.city == "Lima" and row.failure_reason is None
    assert sorted(found) == [0, 1, 2, 3] and not any(r.rejoined for r in found.values())
    aside = sorted(r.line for r in lr.lines_without_record(lines).collect())
    assert aside == sorted([*others[1:], *[text for text, wanted in lacking.items() if not wanted] * 2])


def test_no_lines_give_no_records(spark):
    empty = spark.createDataFrame([], "source_file string, line_no int, line string")
    assert lr.load_order_lines(empty).count() == lr.lines_without_record(empty).count() == 0

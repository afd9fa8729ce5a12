"""Line repair against reference SQL and hand-derived cases."""

from __future__ import annotations

import pytest

from ordercraft.plans import lines as ln
from tests.compare import assert_same_rows

# A made-up, well-formed feed line and its repaired form.
BASE = "1,10,SAM LEE,7,Fern,Plants,Card,2,9.50,2022-03-04 07:08:09,Peru,Lima,shop.example,555,Y,"
REPAIRED = "1,10,SAM LEE,7,Fern,Plants,Card,2,9.50,2022-03-04,Peru,Lima,shop.example,555,Y,,07,08,09"


def _with(field: int, value: str) -> str:
    parts = BASE.split(",")
    parts[field] = value
    return ",".join(parts)


CASES = [
    (BASE, REPAIRED, None),
    (_with(5, '"Garden, Plants"'), REPAIRED.replace(",Plants,", ",Garden Plants,"), None),
    (_with(5, '"A, B, C"'), None, "width"),
    (_with(10, '"Korea, South"'), REPAIRED.replace("Peru", "South Korea"), None),
    (_with(10, '"Korea, North"'), REPAIRED.replace("Peru", "North Korea"), None),
    (_with(10, '"Bonaire, Sint Eustatius, and Saba"'), REPAIRED.replace("Peru", "Bonaire Sint Eustatius and Saba"), None),
    (_with(4, '"Fern, big"'), REPAIRED.replace("Fern,Plants", "Fern, bigPlants"), None),
    (_with(9, "00000000000"), None, "sentinel"),
    (_with(9, "2022-03-04"), None, "bad_datetime"),
    (_with(9, "2022-03-04 07:08"), None, "bad_datetime"),
    (_with(11, ""), None, "blank_field"),
    (_with(11, "CORRUPTED"), REPAIRED.replace("Lima", "CORRUPTED"), None),
    (_with(11, " "), REPAIRED.replace("Lima", " "), None),
    (",".join(BASE.split(",")[:5]), None, "width"),
    ("", None, "width"),
]


def test_hand_derived_cases(spark):
    df = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, (line, _, _) in enumerate(CASES)], "source_file string, line_no int, line string"
    )
    repaired = sorted(r.line for r in ln.repair_order_lines(df.select("line")).collect())
    assert repaired == sorted(out for _, out, _ in CASES if out is not None)
    reasons = {r.line_no: r.reason for r in ln.rejected_lines(df).collect()}
    assert reasons == {i + 1: reason for i, (_, _, reason) in enumerate(CASES) if reason is not None}


@pytest.mark.parametrize(
    "query, sql",
    [
        (ln.repair_order_lines_from_tables, ln.REPAIR_ORDER_LINES_SQL),
        (ln.repair_rejected_lines_from_tables, ln.REPAIR_REJECTED_LINES_SQL),
    ],
)
def test_match_sql(spark, tables, query, sql):
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


def test_every_line_is_repaired_or_rejected(spark, tables):
    total = spark.read.parquet(f"{tables}/order_lines.parquet").count()
    repaired = ln.repair_order_lines_from_tables(spark, tables).count()
    rejected = ln.repair_rejected_lines_from_tables(spark, tables).count()
    assert repaired + rejected == total

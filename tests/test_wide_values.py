"""Values at the edges of number types, and files delivered very late (all made up for the tests)."""

from __future__ import annotations

import os
import time
from decimal import Decimal

from pyspark.sql import functions as F

from ordercraft.functions.money import cents, sum_money, sum_totals
from ordercraft.operators.outliers import drop_sigma_outliers, sigma_clip_until_stable
from ordercraft.plans.catalogue import catalogue_price
from ordercraft.sources.feeds import read_csv_inferred
from ordercraft.streaming.feeds import stream_lines


def test_equal_prices_are_no_outliers(spark):
    prices = spark.range(1000).select(F.lit(4.35).alias("price"))
    assert drop_sigma_outliers(prices, ["price"]).count() == 1000
    assert sigma_clip_until_stable(prices, "price").count() == 1000


def test_clipping_removes_a_huge_price(spark):
    prices = spark.range(1000).select(F.when(F.col("id") == 7, 1e17).otherwise(F.col("id") % 10 + 1.0).alias("price"))
    assert sigma_clip_until_stable(prices, "price").count() == 999


def test_catalogue_prices_keep_all_digits(spark):
    texts = ["0.41666666666666", "1234567890123456789", "9" * 30, "₹1,299", "FREE"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(catalogue_price(F.col("t"))).collect()
    assert [r[0] for r in rows[:2]] == [0.0, 14814814681481481.47]
    assert abs(rows[2][0] / 1.2e28 - 1) < 1e-9
    assert [r[0] for r in rows[3:]] == [15.59, None]


def test_inference_reads_every_price(spark, scratch):
    path = os.path.join(scratch, "sales.csv")
    with open(path, "w") as out:
        out.write("price\n" + "10\n" * 5000 + "0.55\n0.55\n")
    assert round(read_csv_inferred(spark, path).agg(F.sum("price")).first()[0], 6) == 50001.1


def test_streams_read_files_delivered_long_after_their_date(spark, scratch):
    landing, out, progress = (os.path.join(scratch, name) for name in ("landing", "out", "progress"))
    os.mkdir(landing)

    def run() -> None:
        query = stream_lines(spark, landing).writeStream.format("parquet").option("checkpointLocation", progress)
        query.trigger(availableNow=True).start(out).awaitTermination()

    for name, age_days in (("new", 0), ("old", 400)):
        path = os.path.join(landing, name)
        with open(path, "w") as file:
            file.write(name + "\n")
        then = time.time() - age_days * 86400
        os.utime(path, (then, then))
        run()
    assert {r.line for r in spark.read.parquet(out).collect()} == {"new", "old"}


def test_money_is_added_exactly_and_never_left_out(spark):
    def total(*prices: float, qty: int | None = None) -> float | None:
        rows = spark.createDataFrame([(p,) for p in prices], "price double")
        return rows.agg(cents(sum_money(F.col("price"), qty and F.lit(qty)))).first()[0]

    assert total(0.0024996, 0.0024996) == 0.0
    assert total(0.005) == 0.01
    assert total(20.68, float("nan"), float("inf")) == 20.68
    assert total(float("nan")) is None
    assert total(1e33, 5.0) == 1e33
    assert total(999_999_999_999.99, qty=2**31 - 1) == float(Decimal("999999999999.99") * (2**31 - 1))
    parts = spark.createDataFrame([(1, 0.004), (2, 0.004), (3, 1e20)], "k int, price double")
    sums = parts.groupBy("k").agg(sum_money(F.col("price")).alias("total"))
    assert sums.filter("k < 3").agg(cents(sum_totals(F.col("total")))).first()[0] == 0.01
    assert sums.agg(cents(sum_totals(F.col("total")))).first()[0] == 1e20

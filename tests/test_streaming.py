"""Streaming jobs: files landed in waves, stopped and restarted, give the batch result exactly once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ordercraft.plans import lines as ln
from ordercraft.plans import orders as o
from ordercraft.plans import product_sales as ps
from ordercraft.schema import ORDER_FIELDS
from ordercraft.sources.feeds import CSV_OPTIONS
from ordercraft.streaming import feeds


def _rows(df):
    def norm(v):
        if isinstance(v, float) and v != v:
            return (1, "NaN")
        return (0, "") if v is None else (1, repr(v))

    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def _land_orders(df, landing):
    (df.select(*ORDER_FIELDS, "source_file").write.mode("append").options(**CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy("source_file").csv(landing))


def _waves(df, n=3):
    return [df.filter(F.pmod(F.xxhash64("source_file"), F.lit(n)) == k) for k in range(n)]


def _run(spark, start, waves, land, root):
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    for wave in waves:
        land(wave, landing)
        q = start(spark, landing, out, ckpt)
        q.awaitTermination()
        assert q.exception() is None
    # One more restart with nothing new must add nothing.
    q = start(spark, landing, out, ckpt)
    q.awaitTermination()
    return out


def test_clean_orders_stream_equals_batch(spark, data_root, tmp_path):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    out = _run(spark, feeds.start_clean_orders, _waves(orders), _land_orders, str(tmp_path))
    assert _rows(spark.read.parquet(out)) == _rows(o.clean_orders(orders.select(*ORDER_FIELDS)))


def test_product_sales_stream_and_running_report(spark, data_root, tmp_path):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    expected = ps.clean_product_sales(orders.select(*ORDER_FIELDS))
    out = _run(spark, feeds.start_clean_product_sales, _waves(orders), _land_orders, str(tmp_path / "sales"))
    assert _rows(spark.read.parquet(out)) == _rows(expected)
    report = _run(spark, feeds.start_sales_by_category_country, _waves(orders), _land_orders, str(tmp_path / "report"))
    got = feeds.read_sales_report(spark, report)
    assert _rows(got) == _rows(ps.sales_report(expected, by_country=True))
    # A version that was not written to the end is not read.
    newest = max(int(name.removeprefix("version=").split("-")[0]) for name in os.listdir(report))
    got.limit(1).write.parquet(f"{report}/version={newest + 1}")
    os.remove(f"{report}/version={newest + 1}/_SUCCESS")
    assert _rows(feeds.read_sales_report(spark, report)) == _rows(got)


def test_repair_lines_stream_equals_batch(spark, data_root, tmp_path):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet"))

    def land(df, landing):
        df.select("line", "source_file").write.mode("append").partitionBy("source_file").text(landing)

    out = _run(spark, feeds.start_repair_order_lines, _waves(lines), land, str(tmp_path))
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(r.line for r in ln.repair_order_lines(lines.select("line")).collect())


def test_a_running_report_keeps_few_versions(spark, data_root, tmp_path):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    landing, report, ckpt = (str(tmp_path / name) for name in ("landing", "report", "ckpt"))
    _land_orders(orders.withColumn("source_file", F.pmod(F.xxhash64("source_file"), F.lit(6))).repartition("source_file"), landing)
    query = feeds.start_sales_by_category_country(spark, landing, report, ckpt, max_files_per_trigger=1)
    query.awaitTermination()
    assert len(os.listdir(f"{ckpt}/commits")) > feeds.REPORT_VERSIONS
    assert len(os.listdir(report)) == feeds.REPORT_VERSIONS
    expected = ps.sales_report(ps.clean_product_sales(orders.select(*ORDER_FIELDS)), by_country=True)
    assert _rows(feeds.read_sales_report(spark, report)) == _rows(expected)


def test_running_report_keeps_its_few_totals_in_few_partitions(spark, data_root, tmp_path):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "40")
    try:
        report = _run(spark, feeds.start_sales_by_category_country, _waves(orders, 2), _land_orders, str(tmp_path))
        assert spark.conf.get(key) == "40"
    finally:
        spark.conf.set(key, before)
    partitions = [name for name in os.listdir(tmp_path / "ckpt" / "state" / "0") if name.isdigit()]
    assert len(partitions) == feeds.STATE_PARTITIONS
    expected = ps.sales_report(ps.clean_product_sales(orders.select(*ORDER_FIELDS)), by_country=True)
    assert _rows(feeds.read_sales_report(spark, report)) == _rows(expected)


def test_report_before_any_batch_is_empty(spark, tmp_path):
    report = feeds.read_sales_report(spark, str(tmp_path / "nothing"))
    assert report.count() == 0 and report.columns == ["Category", "country", "Sales", "Units_Sold"]


def test_command_line_stream_once(spark, data_root, tmp_path):
    from ordercraft.__main__ import main

    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    landing = str(tmp_path / "landing")
    _land_orders(orders, landing)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    assert main(["stream-clean-product-sales", landing, out, ckpt, "--once"]) == 0
    assert _rows(spark.read.parquet(out)) == _rows(ps.clean_product_sales(orders.select(*ORDER_FIELDS)))

"""Batch jobs over files: feed CSV and raw line files written from the test tables, then read back."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ordercraft.plans import jobs, line_records
from ordercraft.plans import lines as ln
from ordercraft.plans import orders as o
from ordercraft.plans import product_sales as ps
from ordercraft.schema import ORDER_FIELDS
from ordercraft.sources.feeds import read_numbered_lines, read_order_feed
from ordercraft.sources.sinks import write_csv


def _rows(df):
    def norm(v):
        if isinstance(v, float) and v != v:
            return (1, "NaN")
        return (0, "") if v is None else (1, repr(v))

    return sorted(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory, data_root):
    """The small order table written as headerless feed CSV files, one folder per source file."""
    path = str(tmp_path_factory.mktemp("feed") / "inbox")
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    write_csv(orders.select(*ORDER_FIELDS).repartition(4), path, header=False, mode="errorifexists")
    return path


def test_feed_csv_round_trip_keeps_every_value(spark, feed_dir, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet")).select(*ORDER_FIELDS)
    back = read_order_feed(spark, feed_dir).select(*ORDER_FIELDS)
    # The CSV writer cannot tell an empty value from a missing one; the cleaners treat both as missing.
    blank = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ORDER_FIELDS]
    assert _rows(back.select(*blank)) == _rows(orders.select(*blank))


def test_clean_jobs_write_what_the_plans_compute(spark, feed_dir, data_root, tmp_path):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet")).select(*ORDER_FIELDS)
    out = str(tmp_path / "clean_orders")
    jobs.run_clean_orders(spark, feed_dir, out)
    with pytest.raises(AnalysisException):
        jobs.run_clean_orders(spark, feed_dir, out)
    written = spark.read.schema(o.clean_orders(orders).schema).csv(out, header=True, escape='"')
    assert _rows(written) == _rows(o.clean_orders(orders))

    sales_out = str(tmp_path / "sales")
    jobs.run_clean_product_sales(spark, feed_dir, sales_out)
    with pytest.raises(Exception):
        jobs.run_clean_product_sales(spark, feed_dir, sales_out)
    by_cat, by_country = str(tmp_path / "by_cat"), str(tmp_path / "by_country")
    jobs.run_sales_report(spark, sales_out, by_cat, by_country)
    report = spark.read.schema("Category string, Sales double, Units_Sold bigint").csv(by_cat, escape='"')
    assert _rows(report) == _rows(ps.sales_report(ps.clean_product_sales(orders)))
    report2 = spark.read.schema("Category string, country string, Sales double, Units_Sold bigint").csv(by_country, escape='"')
    assert _rows(report2) == _rows(ps.sales_report(ps.clean_product_sales(orders), by_country=True))


def test_quarantine_job(spark, feed_dir, tmp_path):
    out = str(tmp_path / "quarantine")
    jobs.run_quarantine_rejected_orders(spark, feed_dir, out)
    q = spark.read.parquet(out)
    feed = read_order_feed(spark, feed_dir)
    kept = ps.clean_product_sales(feed).count()
    assert q.count() + kept == feed.count()
    assert q.filter(F.col("reason") == "kept").count() == 0
    rows = q.count()
    with pytest.raises(Exception, match="exist"):
        jobs.run_quarantine_rejected_orders(spark, feed_dir, out)
    assert spark.read.parquet(out).count() == rows


def test_sales_report_writes_both_reports_or_none(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("order_id,product_category,price,country\n1,Garden,2.5,Peru\n")
    (tmp_path / "by_country").mkdir()
    with pytest.raises(FileExistsError):
        jobs.run_sales_report(spark, str(tmp_path / "sales.csv"), str(tmp_path / "by_category"), str(tmp_path / "by_country"))
    assert not (tmp_path / "by_category").exists()


def test_line_jobs(spark, data_root, tmp_path):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet"))
    src = str(tmp_path / "lines")
    table.orderBy("source_file", "line_no").select("line").coalesce(1).write.text(src)
    out = str(tmp_path / "repaired")
    jobs.run_repair_order_lines(spark, src, out)
    with pytest.raises(Exception):
        jobs.run_repair_order_lines(spark, src, out)
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(r.line for r in ln.repair_order_lines(table.select("line")).collect())
    numbered = read_numbered_lines(spark, src)
    assert numbered.count() == table.count()
    assert numbered.agg(F.min("line_no"), F.max("line_no")).first() == (1, table.count())
    qdir = str(tmp_path / "rejected")
    jobs.run_quarantine_rejected_lines(spark, src, qdir)
    assert spark.read.parquet(qdir).count() == ln.rejected_lines(table).count()
    records, aside = str(tmp_path / "records"), str(tmp_path / "aside")
    jobs.run_load_order_lines(spark, src, records, aside)
    assert spark.read.parquet(records).count() == line_records.load_order_lines(table).count()
    assert spark.read.parquet(aside).count() == line_records.lines_without_record(table).count()
    with pytest.raises(FileExistsError):
        jobs.run_load_order_lines(spark, src, str(tmp_path / "new"), aside)
    assert not os.path.exists(tmp_path / "new")


def test_price_catalogue_job(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001", "product_catalogue.parquet")
    jobs.run_price_catalogue(spark, src, str(tmp_path / "products"), str(tmp_path / "unpriced"))
    products = spark.read.parquet(str(tmp_path / "products"))
    unpriced = spark.read.parquet(str(tmp_path / "unpriced"))
    assert products.count() + unpriced.count() == spark.read.parquet(src).count() - 1
    ids = sorted(r.product_id for r in products.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_numbered_lines_across_many_splits(spark, tmp_path):
    # Made-up files: one large enough to be read in many splits, one small, one empty.
    big = tmp_path / "big.txt"
    big.write_text("".join(f"row {i} " + "x" * (i % 41) + "\n" for i in range(1, 3001)))
    (tmp_path / "small.txt").write_text("a\nb\n\nc")
    (tmp_path / "empty.txt").write_text("")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file.rsplit("/", 1)[-1], []).append((r.line_no, r.line))
    big_rows = sorted(by_file["big.txt"])
    assert [n for n, _ in big_rows] == list(range(1, 3001))
    assert all(line.startswith(f"row {n} ") for n, line in big_rows)
    assert sorted(by_file["small.txt"]) == [(1, "a"), (2, "b"), (3, ""), (4, "c")]
    assert "empty.txt" not in by_file


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    from ordercraft.__main__ import main

    src = os.path.join(data_root, "sf0.001", "product_catalogue.parquet")
    assert main(["price-catalogue", src, str(tmp_path / "p"), str(tmp_path / "u")]) == 0
    assert spark.read.parquet(str(tmp_path / "p")).count() > 0


def test_feed_files_with_a_header_line(spark, data_root, tmp_path):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet")).select(*ORDER_FIELDS)
    path = str(tmp_path / "with_header")
    write_csv(orders.repartition(3), path, header=True, mode="errorifexists")
    blank = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ORDER_FIELDS]
    back = read_order_feed(spark, path, header=True).select(*ORDER_FIELDS)
    assert _rows(back.select(*blank)) == _rows(orders.select(*blank))
    # Read without skipping it, each header line is one more row, which typing rejects.
    raw = read_order_feed(spark, path)
    assert raw.count() == orders.count() + 3
    assert ps.clean_product_sales(raw).count() == ps.clean_product_sales(orders).count()


def test_command_line_generates_orders_from_csv_lists(spark, tmp_path):
    from ordercraft.__main__ import main

    # Made-up lists, with the columns that are not used left empty.
    (tmp_path / "given.csv").write_text("rank,name\n1,Ana\n2,Bo\n")
    (tmp_path / "surnames.csv").write_text("rank,name\n1,Diaz\n")
    (tmp_path / "cities.csv").write_text("Lima,,,,Peru,,,,,900\nOslo,,,,Norway,,,,,80\n")
    (tmp_path / "catalogue.csv").write_text(",name,main_category,,,,,,,actual_price\n0,Chair,Garden,,,,,,,\"1,000\"\n")
    lists = [str(tmp_path / f"{name}.csv") for name in ("given", "surnames", "cities", "catalogue")]
    out = str(tmp_path / "orders")
    assert main(["generate-orders", *lists, out, "--orders", "500", "--end", "2024-01-31"]) == 0
    orders = spark.read.csv(out, header=True)
    assert orders.columns == [*ORDER_FIELDS[:-1], "failure reason"] and orders.count() == 500
    found = orders.groupBy("product_name", "price").count().orderBy(F.desc("count")).first()
    assert (found.product_name, found.price) == ("Chair", "12.0")
    assert {"Lima", "Oslo"} <= {r.city for r in orders.select("city").distinct().collect()}

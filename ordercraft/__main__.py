"""Command line for the batch jobs: ``python -m ordercraft <job> ...`` or ``spark-submit``.

Examples::

    python -m ordercraft clean-orders /landing/orders /out/clean_orders
    python -m ordercraft clean-product-sales /landing/orders /out/product_sales --remove-outliers
    python -m ordercraft sales-report /out/product_sales /out/by_category /out/by_country
    python -m ordercraft repair-lines /landing/raw /out/repaired_lines
    python -m ordercraft stream-sales-report /landing/orders /out/report /chk/report

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (``spark-submit``
options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from ordercraft.plans import jobs
from ordercraft.streaming import feeds


def _job(sub, name: str, help_text: str, *paths: str, header: bool = False) -> argparse.ArgumentParser:
    parser = sub.add_parser(name, help=help_text)
    for path in paths:
        parser.add_argument(path)
    if header:
        parser.add_argument("--header", action="store_true", help="feed files start with a header line")
    return parser


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordercraft", description="Run an order feed job.")
    sub = parser.add_subparsers(dest="job", required=True)

    _job(sub, "clean-orders", "feed files to the 20-column order table (CSV)", "feed", "output", header=True)
    sales = _job(
        sub, "clean-product-sales", "feed files to the product sales table (CSV, fails if present)", "feed", "output", header=True
    )
    sales.add_argument("--remove-outliers", action="store_true", help="drop three-sigma qty and price outliers")
    _job(sub, "sales-report", "product sales CSV to the two sales reports (CSV, no header)", "sales", "by_category", "by_country")
    _job(sub, "quarantine-orders", "set aside the feed rows the product sales cleaner drops", "feed", "quarantine", header=True)
    _job(sub, "repair-lines", "raw order files to repaired 19-field lines (text, fails if present)", "lines", "output")
    _job(sub, "quarantine-lines", "set aside the raw lines repair drops, with line numbers", "lines", "quarantine")
    _job(sub, "load-lines", "raw order files to order records, and lines without one (Parquet)", "lines", "records", "aside")
    _job(sub, "price-catalogue", "catalogue export (Parquet) to priced, numbered products", "catalogue", "products", "unpriced")
    lists = ("given_names", "surnames", "cities", "catalogue")
    generate = _job(sub, "generate-orders", "name, city and catalogue lists (CSV) to synthetic orders (CSV)", *lists, "output")
    generate.add_argument("--orders", type=int, default=15_000, help="number of orders")
    generate.add_argument("--end", type=dt.date.fromisoformat, default=dt.date.today(), help="last order date")
    for name, text in STREAMS.items():
        stream = _job(sub, name, text, "landing", "output", "checkpoint")
        stream.add_argument("--once", action="store_true", help="process the files present now, then stop")
        stream.add_argument("--interval", default="1 minute", help="trigger interval when running continuously")
    return parser


# Streaming jobs: new files under the landing folder, progress in the checkpoint folder.
STREAMS = {
    "stream-repair-lines": "repair raw order lines as files arrive (text folder)",
    "stream-clean-orders": "clean feed files into the order table as they arrive (Parquet)",
    "stream-clean-product-sales": "clean feed files into the product sales table as they arrive (Parquet)",
    "stream-sales-report": "keep the category and country sales report current as feed files arrive",
}


def main(argv: list[str] | None = None) -> int:
    """Run the job named on the command line; returns the exit status."""
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ordercraft-{args.job}").getOrCreate()
    if args.job == "clean-orders":
        jobs.run_clean_orders(spark, args.feed, args.output, header=args.header)
    elif args.job == "clean-product-sales":
        jobs.run_clean_product_sales(
            spark, args.feed, args.output, header=args.header, remove_outliers=args.remove_outliers
        )
    elif args.job == "sales-report":
        jobs.run_sales_report(spark, args.sales, args.by_category, args.by_country)
    elif args.job == "quarantine-orders":
        jobs.run_quarantine_rejected_orders(spark, args.feed, args.quarantine, header=args.header)
    elif args.job == "repair-lines":
        jobs.run_repair_order_lines(spark, args.lines, args.output)
    elif args.job == "quarantine-lines":
        jobs.run_quarantine_rejected_lines(spark, args.lines, args.quarantine)
    elif args.job == "load-lines":
        jobs.run_load_order_lines(spark, args.lines, args.records, args.aside)
    elif args.job == "price-catalogue":
        jobs.run_price_catalogue(spark, args.catalogue, args.products, args.unpriced)
    elif args.job == "generate-orders":
        lists = (args.given_names, args.surnames, args.cities, args.catalogue)
        jobs.run_generate_orders(spark, *lists, args.output, orders=args.orders, end=args.end)
    elif args.job in STREAMS:
        start = {
            "stream-repair-lines": feeds.start_repair_order_lines,
            "stream-clean-orders": feeds.start_clean_orders,
            "stream-clean-product-sales": feeds.start_clean_product_sales,
            "stream-sales-report": feeds.start_sales_by_category_country,
        }[args.job]
        query = start(spark, args.landing, args.output, args.checkpoint, available_now=args.once, interval=args.interval)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

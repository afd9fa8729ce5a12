"""Plan checks: every job stays in the JVM and never pairs all rows with all rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from ordercraft.plans import catalogue, estimates, lines, orders, outliers, product_sales, quality, synthetic

JOBS = [
    product_sales.clean_product_sales_from_tables,
    product_sales.sales_by_category_country_from_tables,
    product_sales.country_category_share_from_tables,
    product_sales.top_category_by_country_from_tables,
    product_sales.sales_by_normalized_category_from_tables,
    orders.clean_orders_from_tables,
    orders.sales_by_customer_from_tables,
    outliers.clean_product_sales_no_outliers_from_tables,
    outliers.order_outliers_from_tables,
    quality.quarantine_rejected_orders_from_tables,
    quality.order_lateness_by_arrival_from_tables,
    lines.repair_order_lines_from_tables,
    lines.repair_rejected_lines_from_tables,
    catalogue.price_catalogue_from_tables,
    catalogue.build_products_from_tables,
    synthetic.build_customers_from_tables,
    synthetic.build_cities_from_tables,
    estimates.repeated_order_rows_from_tables,
    estimates.frequent_customers_approx_from_tables,
    estimates.price_quantiles_by_category_approx_from_tables,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cartesian_nodes(spark, tables, job):
    plan = _plan(job(spark, tables))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, tables):
    plan = _plan(orders.daily_sales_from_tables(spark, tables))
    assert "source_file" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = _plan(lines.repair_order_lines_from_tables(spark, tables))
    assert "ReadSchema: struct<line:string>" in plan


def test_line_checks_do_not_recompute_the_repair(spark, tables):
    plan = _plan(lines.repair_order_lines_from_tables(spark, tables))
    conditions = [line for line in plan.splitlines() if line.startswith("Condition")]
    assert conditions and not any("regexp_replace" in c or "translate" in c for c in conditions)


def test_generated_orders_do_not_depend_on_partitioning(spark):
    def build():
        customers = spark.range(50).select(F.col("id").cast("int").alias("idx"), F.col("id").cast("string").alias("customer_id"),
                                           F.lit("A B").alias("customer_name"))
        products = spark.range(40).select(F.col("id").cast("int").alias("idx"), F.col("id").alias("product_id"),
                                          F.lit("p").alias("product_name"), F.lit("c").alias("product_category"),
                                          F.lit(1.5).alias("price"))
        cities = spark.range(5).select(F.col("id").cast("int").alias("idx"), F.lit("x").alias("city"), F.lit("y").alias("country"))
        return synthetic.generate_orders(customers, products, cities, 3000, end=dt.date(2023, 1, 1), seed=9)

    first = sorted(map(tuple, build().collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, build().repartition(5).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == again


@pytest.mark.parametrize(
    "job", [product_sales.clean_product_sales_from_tables, orders.clean_orders_from_tables], ids=lambda j: j.__name__
)
def test_cleaners_push_text_tests_into_the_scan(spark, tables, job):
    plan = _plan(job(spark, tables))
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "IsNotNull(order_id)" in pushed and "Not(EqualTo(order_id,))" in pushed


@pytest.mark.parametrize(
    "job",
    [
        orders.sales_by_customer_from_tables,
        product_sales.sales_by_category_country_from_tables,
        estimates.repeated_order_rows_from_tables,
        estimates.frequent_customers_approx_from_tables,
    ],
    ids=lambda j: j.__name__,
)
def test_hot_keys_are_combined_before_every_shuffle(spark, tables, job):
    plan = _plan(job(spark, tables))
    nodes = [line for line in plan.splitlines() if line.startswith("(") and ")" in line]
    kinds = [n.split(")", 1)[1].strip().split(" ")[0] for n in nodes]
    for i, kind in enumerate(kinds):
        if kind == "Exchange" and "hashpartitioning" in plan.split(nodes[i])[1].split("\n(")[0]:
            assert kinds[i - 1] == "HashAggregate", (nodes[i - 1], nodes[i])

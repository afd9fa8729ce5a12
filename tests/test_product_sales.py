"""Product sales cleaning and sales reports against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordercraft.plans import product_sales as ps
from tests.compare import assert_same_rows


def test_clean_product_sales_matches_sql(spark, tables):
    n = assert_same_rows(ps.clean_product_sales_from_tables(spark, tables), ps.CLEAN_PRODUCT_SALES_REFERENCE_SQL, tables)
    assert n > 0


@pytest.mark.parametrize(
    "query, sql",
    [
        (ps.sales_by_category_from_tables, ps.SALES_BY_CATEGORY_SQL),
        (ps.sales_by_category_country_from_tables, ps.SALES_BY_CATEGORY_COUNTRY_SQL),
        (ps.category_recode_audit_from_tables, ps.CATEGORY_RECODE_AUDIT_SQL),
        (ps.revenue_by_category_from_tables, ps.REVENUE_BY_CATEGORY_SQL),
        (ps.monthly_category_sales_from_tables, ps.MONTHLY_CATEGORY_SALES_SQL),
        (ps.country_category_share_from_tables, ps.COUNTRY_CATEGORY_SHARE_SQL),
        (ps.top_category_by_country_from_tables, ps.TOP_CATEGORY_BY_COUNTRY_SQL),
        (ps.top_category_overall_from_tables, ps.TOP_CATEGORY_OVERALL_SQL),
    ],
)
def test_reports_match_sql(spark, tables, query, sql):
    assert assert_same_rows(query(spark, tables), sql, tables) > 0


def test_odd_rows(spark, odd_tables):
    assert_same_rows(ps.sales_by_category_country_from_tables(spark, odd_tables), ps.SALES_BY_CATEGORY_COUNTRY_SQL, odd_tables)


def test_units_add_up_and_recode_is_idempotent(spark, tables):
    sales = ps.clean_product_sales_from_tables(spark, tables)
    total = sales.count()
    by_cat = ps.sales_report(sales).agg(F.sum("Units_Sold")).first()[0]
    assert by_cat == total
    from ordercraft.functions.categories import recode_category

    again = sales.filter(recode_category(F.col("product_category")) != F.col("product_category")).count()
    assert again == 0


def test_both_reports_from_one_aggregation(spark, tables):
    sales = ps.clean_product_sales_from_tables(spark, tables)
    by_category, by_country = ps.sales_reports(sales)
    assert sorted(map(tuple, by_category.collect())) == sorted(map(tuple, ps.sales_report(sales).collect()))
    assert sorted(map(tuple, by_country.collect())) == sorted(map(tuple, ps.sales_report(sales, by_country=True).collect()))

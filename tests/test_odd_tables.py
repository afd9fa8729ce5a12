"""Every job that has reference SQL, on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from ordercraft.plans import catalogue, estimates, lines, orders, outliers, product_sales, quality, synthetic
from tests.compare import assert_same_rows

PAIRS = [
    (product_sales.clean_product_sales_from_tables, product_sales.CLEAN_PRODUCT_SALES_REFERENCE_SQL),
    (product_sales.sales_by_category_from_tables, product_sales.SALES_BY_CATEGORY_SQL),
    (product_sales.category_recode_audit_from_tables, product_sales.CATEGORY_RECODE_AUDIT_SQL),
    (product_sales.revenue_by_category_from_tables, product_sales.REVENUE_BY_CATEGORY_SQL),
    (product_sales.monthly_category_sales_from_tables, product_sales.MONTHLY_CATEGORY_SALES_SQL),
    (product_sales.country_category_share_from_tables, product_sales.COUNTRY_CATEGORY_SHARE_SQL),
    (product_sales.top_category_by_country_from_tables, product_sales.TOP_CATEGORY_BY_COUNTRY_SQL),
    (product_sales.top_category_overall_from_tables, product_sales.TOP_CATEGORY_OVERALL_SQL),
    (orders.daily_sales_from_tables, orders.DAILY_SALES_SQL),
    (orders.sales_by_customer_from_tables, orders.SALES_BY_CUSTOMER_SQL),
    (orders.hourly_order_counts_from_tables, orders.HOURLY_ORDER_COUNTS_SQL),
    (orders.split_order_categories_from_tables, orders.SPLIT_ORDER_CATEGORIES_SQL),
    (orders.payment_failures_by_site_from_tables, orders.PAYMENT_FAILURES_BY_SITE_SQL),
    (orders.failure_reason_counts_from_tables, orders.FAILURE_REASON_COUNTS_SQL),
    (outliers.order_sigma_bounds_from_tables, outliers.ORDER_SIGMA_BOUNDS_SQL),
    (outliers.clean_product_sales_no_outliers_from_tables, outliers.CLEAN_PRODUCT_SALES_NO_OUTLIERS_SQL),
    (outliers.order_outliers_from_tables, outliers.ORDER_OUTLIERS_SQL),
    (outliers.sales_by_category_no_outliers_from_tables, outliers.SALES_BY_CATEGORY_NO_OUTLIERS_SQL),
    (quality.order_quality_report_from_tables, quality.ORDER_QUALITY_REPORT_SQL),
    (quality.quarantine_rejected_orders_from_tables, quality.QUARANTINE_REJECTED_ORDERS_SQL),
    (quality.order_lateness_by_arrival_from_tables, quality.ORDER_LATENESS_BY_ARRIVAL_SQL),
    (quality.legacy_feed_rows_from_tables, quality.LEGACY_FEED_ROWS_SQL),
    (quality.duplicate_feed_files_from_tables, quality.DUPLICATE_FEED_FILES_SQL),
    (lines.repair_order_lines_from_tables, lines.REPAIR_ORDER_LINES_SQL),
    (lines.repair_rejected_lines_from_tables, lines.REPAIR_REJECTED_LINES_SQL),
    (synthetic.build_cities_from_tables, synthetic.BUILD_CITIES_SQL),
    (synthetic.build_cities_by_number_from_tables, synthetic.BUILD_CITIES_BY_NUMBER_SQL),
    (estimates.frequent_customers_approx_from_tables, estimates.FREQUENT_CUSTOMERS_SQL),
    (estimates.repeated_order_rows_from_tables, estimates.REPEATED_ORDER_ROWS_SQL),
]


@pytest.mark.parametrize("job, sql", PAIRS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_odd_tables_match_sql(spark, odd_tables, job, sql):
    assert_same_rows(job(spark, odd_tables), sql, odd_tables)

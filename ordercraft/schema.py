"""Names, schemas and fixed values of the order feed."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# The 16 fields of an order feed record, in feed order.
ORDER_FIELDS: tuple[str, ...] = (
    "order_id",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "product_category",
    "payment_type",
    "qty",
    "price",
    "datetime",
    "country",
    "city",
    "ecommerce_website_name",
    "payment_txn_id",
    "payment_txn_success",
    "failure_reason",
)

def feed_schema(*extra: str) -> StructType:
    """The schema a feed file is bound to by position: every field is text, typed later by the jobs.

    A new ``StructType`` each call (the type is mutable); ``extra`` names
    further text columns to append.
    """
    return StructType([StructField(name, StringType(), True) for name in (*ORDER_FIELDS, *extra)])

# The placeholder some feeds put in ``datetime`` when the order time is unknown.
DATETIME_SENTINEL = "00000000000"

# The only field that may legitimately be empty: a successful payment has no failure reason.
OPTIONAL_FIELDS: tuple[str, ...] = ("failure_reason",)

# Columns kept by the product sales cleaner, in output order.
PRODUCT_SALES_COLUMNS: tuple[str, ...] = (
    "order_id",
    "product_id",
    "product_name",
    "product_category",
    "qty",
    "price",
    "datetime",
    "country",
)

# Columns of the order reporting table written by the order cleaner, in output order.
CLEAN_ORDER_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_id",
    "customer_name",
    "product_id",
    "product_name",
    "payment_type",
    "qty",
    "price",
    "country",
    "city",
    "ecommerce_website_name",
    "payment_txn_id",
    "payment_txn_success",
    "failure_reason",
    "date",
    "time",
    "hour",
    "product_category_1",
    "product_category_2",
    "total",
)

"""Reference SQL shared by the jobs' tests.

The statements run in DuckDB over views named like the tables.  They restate
each job's rules independently of the Spark code, so a test can compare the
two results row by row.
"""

from __future__ import annotations


def _int(name: str, prefix: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, '-?[0-9]+') THEN TRY_CAST({name} AS INTEGER) END AS {prefix}{name}"


def _text(name: str, prefix: str) -> str:
    return f"NULLIF({name}, '') AS {prefix}{name}"


def _price(prefix: str) -> str:
    return (
        "CASE WHEN regexp_full_match(price, '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST(price AS DOUBLE) "
        f"WHEN price = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS {prefix}price"
    )


def typed_columns_sql(txn_id_as_int: bool, prefix: str = "") -> str:
    """The 16 typed feed fields as a select list, each alias prefixed with ``prefix``."""
    cols = [
        _int("order_id", prefix),
        _int("customer_id", prefix),
        _text("customer_name", prefix),
        _int("product_id", prefix),
        _text("product_name", prefix),
        _text("product_category", prefix),
        _text("payment_type", prefix),
        _int("qty", prefix),
        _price(prefix),
        _text("datetime", prefix),
        _text("country", prefix),
        _text("city", prefix),
        _text("ecommerce_website_name", prefix),
        _int("payment_txn_id", prefix) if txn_id_as_int else _text("payment_txn_id", prefix),
        _text("payment_txn_success", prefix),
        _text("failure_reason", prefix),
    ]
    return ", ".join(cols)


def _typed(txn_id_as_int: bool) -> str:
    return "SELECT " + typed_columns_sql(txn_id_as_int) + " FROM shop_orders"


_ALL_PRESENT = " AND ".join(
    f"{c} IS NOT NULL"
    for c in (
        "order_id customer_id customer_name product_id product_name product_category payment_type qty price "
        "datetime country city ecommerce_website_name payment_txn_id payment_txn_success"
    ).split()
)

# Feed records typed for the product sales cleaner (transaction id stays text).
TYPED_FOR_PRODUCT_SALES_SQL = _typed(False)

# Feed records typed for the order cleaner (transaction id as int).
TYPED_FOR_ORDERS_SQL = _typed(True)

# Category recoding as a CASE expression over ``product_category``.
RECODE_SQL = (
    "CASE WHEN product_category IN ('Garden, Plants', 'Wood, Garden', 'Pot, Plants', 'Plants', 'Garden, Wood') "
    "THEN 'Garden' "
    "WHEN product_category IN ('Copper, Bedroom', 'Wood, Bedroom', 'Antique, Bedroom', 'Pillows', 'Bed') "
    "THEN 'Bedroom' "
    "WHEN product_category = 'Black, Leather' THEN 'Chair' "
    "WHEN product_category IN ('Couch', 'Couch, Wood') THEN 'Sofa' "
    "ELSE product_category END"
)

# Rows kept by the product sales cleaner, before recoding.
PRODUCT_SALES_KEPT_SQL = (
    f"SELECT * FROM ({TYPED_FOR_PRODUCT_SALES_SQL}) t "
    f"WHERE {_ALL_PRESENT} AND NOT isnan(price) AND datetime <> '00000000000'"
)

# The product sales cleaner's output.
CLEAN_PRODUCT_SALES_SQL = (
    f"SELECT order_id, product_id, product_name, {RECODE_SQL} AS product_category, qty, price, datetime, country "
    f"FROM ({PRODUCT_SALES_KEPT_SQL}) k"
)

# Rows kept by the order cleaner, still with ``datetime`` and ``product_category``.
ORDERS_KEPT_SQL = f"SELECT * FROM ({TYPED_FOR_ORDERS_SQL}) t WHERE {_ALL_PRESENT} AND datetime <> '00000000000'"

# The order cleaner's 20-column output.
CLEAN_ORDERS_SQL = (
    "SELECT order_id, customer_id, customer_name, product_id, product_name, payment_type, qty, price, country, "
    "city, ecommerce_website_name, payment_txn_id, payment_txn_success, failure_reason, "
    "string_split(datetime, ' ')[1] AS date, "
    "string_split(datetime, ' ')[2] AS time, "
    "string_split(string_split(datetime, ' ')[2], ':')[1] AS hour, "
    "string_split(product_category, ',')[1] AS product_category_1, "
    "string_split(product_category, ',')[2] AS product_category_2, "
    "qty * price AS total "
    f"FROM ({ORDERS_KEPT_SQL}) k"
)

# Money: exact decimal amounts of a double price.
MONEY_SQL_TYPE = "DECIMAL(38,6)"

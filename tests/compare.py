"""Order-insensitive comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "shop_orders",
    "order_lines",
    "product_catalogue",
    "given_names",
    "surnames",
    "world_cities",
)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.10g}"))
    return ("v", value)


def _key(row):
    return tuple((v is None, repr(_norm(v)) if v is not None else "") for v in row)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows and column names."""
    duck_cols, expected = duck_rows(sql, tables_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_cols], (spark_df.columns, duck_cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=repr)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=repr)
    for x, y in zip(a, e):
        assert x == y, (x, y)
    return len(actual)

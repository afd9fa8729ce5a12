"""End-to-end jobs.

Each job is a plain function from DataFrames to a DataFrame.  The
``*_from_tables(spark, tables_dir)`` functions bind a job to a folder of
Parquet tables named after their content (``shop_orders``, ``order_lines``,
``product_catalogue``, ``given_names``, ``surnames``, ``world_cities``).
"""

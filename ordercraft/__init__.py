"""Spark-native jobs for e-commerce order feeds.

The package cleans and repairs raw order files, reports sales by category,
country, date and customer, screens statistical outliers, prices a scraped
product catalogue, and generates reproducible synthetic orders with injected
faults.  Every job is a composition of DataFrame operations, so Spark plans,
partitions and shuffles the work; nothing is gathered on the driver.

Layout:

* ``ordercraft.functions``  -- Column expressions (typing, money, line repair, hashed draws).
* ``ordercraft.sources``    -- readers and writers for feed files, raw lines and reports.
* ``ordercraft.operators``  -- reusable DataFrame operators (cleaning, outliers, dense ids, ...).
* ``ordercraft.plans``      -- the end-to-end jobs and their table-reading entry points.
* ``ordercraft.streaming``  -- the same jobs over files as they arrive, restartable.
"""

__version__ = "0.1.0"

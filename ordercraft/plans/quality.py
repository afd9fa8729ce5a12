"""Why the product sales cleaner rejects feed rows: a count per reason and a quarantine.

Each row gets the first reason that applies: ``missing:<column>`` for the
first field, in feed order from ``order_id`` to ``payment_txn_success``, that
is missing after typing; then ``nan_price``; then ``sentinel_datetime``;
otherwise ``kept``.  The reason is one CASE expression over the typed fields,
so both jobs are a single scan (plus one partial aggregation for the count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.operators.cleaning import typed_field
from ordercraft.operators.dimensions import join_dimension
from ordercraft.plans.sql_fragments import typed_columns_sql
from ordercraft.plans.tables import order_feed
from ordercraft.schema import DATETIME_SENTINEL, OPTIONAL_FIELDS, ORDER_FIELDS
from ordercraft.session import reliable_checkpoint

KEPT = "kept"


def rejection_reason() -> Column:
    """The first reason the product sales cleaner drops a raw feed row, or ``kept``."""
    reason = None
    for name in ORDER_FIELDS:
        if name in OPTIONAL_FIELDS:
            continue
        missing = typed_field(name, txn_id_as_int=False).isNull()
        label = F.lit(f"missing:{name}")
        reason = F.when(missing, label) if reason is None else reason.when(missing, label)
    price = typed_field("price", txn_id_as_int=False)
    return (
        reason.when(F.isnan(price), F.lit("nan_price"))
        .when(F.col("datetime") == DATETIME_SENTINEL, F.lit("sentinel_datetime"))
        .otherwise(F.lit(KEPT))
    )


def order_quality_report(raw: DataFrame) -> DataFrame:
    """Feed rows per rejection reason (or ``kept``); the counts add up to the input."""
    return raw.groupBy(rejection_reason().alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def order_quality_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``shop_orders`` rows per first rejection reason of the product sales cleaner."""
    return order_quality_report(order_feed(spark, tables_dir))


def rejected_orders(raw: DataFrame) -> DataFrame:
    """The raw rows the product sales cleaner drops, unchanged, with their reason."""
    return raw.withColumn("reason", rejection_reason()).filter(F.col("reason") != KEPT)


def quarantine_rejected_orders_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``shop_orders`` rows the product sales cleaner drops, unchanged, with reasons."""
    return rejected_orders(order_feed(spark, tables_dir, with_source=True))


# Rows dated more than this many days before their file arrived count as late.
LATE_AFTER_DAYS = 7
_ARRIVAL_IN_PATH = r"inbox/([0-9]{4}-[0-9]{2}-[0-9]{2})/"
_ORDER_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def order_lateness_by_arrival(feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per file arrival date: rows, rows with a readable order date, late rows and the largest delay.

    The arrival date is the ``inbox/<date>/`` part of ``source_file``; the order
    date is the leading ``yyyy-MM-dd`` of ``datetime`` (with or without a time,
    ``T`` or seconds).  A row is late when its order date is more than
    ``late_after_days`` days before arrival.  Rows count per arrival, so the
    report shows how far behind each day's deliveries reach.
    """
    arrival = F.try_to_date(F.regexp_extract("source_file", _ARRIVAL_IN_PATH, 1), "yyyy-MM-dd")
    ordered = F.try_to_date(F.regexp_extract("datetime", _ORDER_DAY, 0), "yyyy-MM-dd")
    delay = F.datediff(F.col("arrival_date"), F.col("_ordered"))
    dated = feed.select(arrival.alias("arrival_date"), ordered.alias("_ordered"))
    return dated.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_ordered").alias("dated_rows"),
        F.count(F.when(delay > late_after_days, F.lit(1))).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )


def order_lateness_by_arrival_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, late rows and largest delay per file arrival date in ``shop_orders``."""
    return order_lateness_by_arrival(order_feed(spark, tables_dir, with_source=True))


def customer_name_variants(feed: DataFrame) -> DataFrame:
    """Customer ids delivered under more than one name spelling (exact text), with their most common one.

    Rows count when the id parses as a 32-bit integer and the name is not
    empty.  ``top_name`` is the spelling with the most rows (the smallest text
    on a tie).  Both aggregations combine per task before their shuffle, so
    the reseller account's many rows cost one partial row per task.
    """
    ids = feed.select(
        typed_field("customer_id", txn_id_as_int=False), typed_field("customer_name", txn_id_as_int=False)
    ).filter(F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull())
    spellings = ids.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("_rows"))
    best = F.min(F.struct((-F.col("_rows")).alias("_order"), F.col("customer_name").alias("_name")))
    per_id = spellings.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("_rows").alias("rows"), best.alias("_best")
    )
    return per_id.filter(F.col("spellings") > 1).select(
        "customer_id", "spellings", "rows", F.col("_best._name").alias("top_name"), (-F.col("_best._order")).alias("top_rows")
    )


def customer_name_variants_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids delivered under several name spellings in ``shop_orders``."""
    return customer_name_variants(order_feed(spark, tables_dir))


# The older feed format: 24-character order ids, 16-character customer and transaction ids,
# and an order date without a time.
_LEGACY_ORDER_ID = r"^[A-Za-z0-9]{24}\z"
_LEGACY_SHORT_ID = r"^[A-Za-z0-9]{16}\z"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def legacy_feed_rows(feed: DataFrame) -> DataFrame:
    """Rows per source file, and how many are in the older feed format, to find feeds not yet migrated.

    A row is in the older format when its order id has 24 letters or digits,
    its customer and transaction ids 16, and its datetime is a date alone.
    """
    legacy = (
        F.col("order_id").rlike(_LEGACY_ORDER_ID)
        & F.col("customer_id").rlike(_LEGACY_SHORT_ID)
        & F.col("payment_txn_id").rlike(_LEGACY_SHORT_ID)
        & F.col("datetime").rlike(_DATE_ONLY)
    )
    return feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(legacy, F.lit(1))).alias("legacy_rows")
    )


def legacy_feed_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source file of ``shop_orders`` and how many use the older feed format."""
    return legacy_feed_rows(order_feed(spark, tables_dir, with_source=True))


def _record_hash(seed: int) -> Column:
    """A 64-bit hash of the 16 stored fields; a bit mask of missing fields keeps NULL apart from absence."""
    missing = sum(F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(ORDER_FIELDS))
    return F.xxhash64(F.lit(seed), missing, *[F.col(c) for c in ORDER_FIELDS])


# The list of files that may be repeats is broadcast up to this measured size, so that no large file is one task's work.
CANDIDATES_BROADCAST_BYTES = 256 * 2**20


def duplicate_feed_files(feed: DataFrame) -> DataFrame:
    """Files whose rows, as a multiset, equal those of an earlier file: the same delivery sent again.

    No two files are ever paired.  Each file gets a fingerprint (its row count
    and the exact sums of two independent 64-bit record hashes); files sharing
    a fingerprint form a candidate group.  A group is confirmed exactly: every
    (record, copies in the file) pair of its files must occur in all of the
    group's files.  In a confirmed group the file with the smallest name (the
    earliest arrival folder) is the original; the others are reported with
    ``resent_of`` naming it.  Unconfirmed groups (a fingerprint collision) are
    not reported.
    """
    hashed = feed.select(
        *ORDER_FIELDS,
        "source_file",
        _record_hash(1).cast("decimal(20,0)").alias("_h1"),
        _record_hash(2).cast("decimal(20,0)").alias("_h2"),
    )
    files = hashed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2")
    )
    fingerprint = ["rows", "_s1", "_s2"]
    groups = files.groupBy(*fingerprint).agg(
        F.count(F.lit(1)).alias("_files"), F.min("source_file").alias("resent_of")
    ).filter(F.col("_files") > 1)
    candidates = reliable_checkpoint(files.join(groups, fingerprint).select("source_file", "resent_of", "_files", "rows"))

    rows = hashed.select(*ORDER_FIELDS, "source_file")
    members = join_dimension(rows, candidates, "source_file", limit_bytes=CANDIDATES_BROADCAST_BYTES)
    per_file = members.groupBy("resent_of", "_files", *ORDER_FIELDS, "source_file").agg(F.count(F.lit(1)).alias("_copies"))
    per_pair = per_file.groupBy("resent_of", "_files", *ORDER_FIELDS, "_copies").agg(F.count(F.lit(1)).alias("_holders"))
    confirmed = (
        per_pair.groupBy("resent_of")
        .agg(F.min((F.col("_holders") == F.col("_files")).cast("int")).alias("_all"))
        .filter(F.col("_all") == 1)
        .select("resent_of")
    )
    return (
        candidates.join(confirmed, "resent_of", "left_semi")
        .filter(F.col("source_file") != F.col("resent_of"))
        .select("source_file", "resent_of", "rows")
    )


def duplicate_feed_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of ``shop_orders`` delivered again with identical content."""
    return duplicate_feed_files(order_feed(spark, tables_dir, with_source=True))


# Reference SQL for the jobs above, over DuckDB views named like the tables.
CUSTOMER_NAME_VARIANTS_SQL = """
WITH ids AS (
  SELECT CASE WHEN regexp_full_match(customer_id, '-?[0-9]+') THEN TRY_CAST(customer_id AS INTEGER) END AS customer_id,
         NULLIF(customer_name, '') AS customer_name
  FROM shop_orders),
s AS (SELECT customer_id, customer_name, COUNT(*) AS n FROM ids
      WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, customer_name) AS rk,
             COUNT(*) OVER (PARTITION BY customer_id) AS spellings,
             SUM(n) OVER (PARTITION BY customer_id) AS rows
      FROM s)
SELECT customer_id, spellings, CAST(rows AS BIGINT) AS rows, customer_name AS top_name, n AS top_rows
FROM r WHERE rk = 1 AND spellings > 1
"""

_ROW_TEXT_SQL = "concat_ws(chr(2), " + ", ".join(f"coalesce({c}, chr(0))" for c in ORDER_FIELDS) + ")"

DUPLICATE_FEED_FILES_SQL = f"""
WITH f AS (
  SELECT source_file, COUNT(*) AS rows,
         string_agg({_ROW_TEXT_SQL}, chr(1) ORDER BY {_ROW_TEXT_SQL}) AS content
  FROM shop_orders GROUP BY source_file),
g AS (SELECT source_file, rows, MIN(source_file) OVER (PARTITION BY content) AS resent_of FROM f)
SELECT source_file, resent_of, rows FROM g WHERE source_file <> resent_of
"""

LEGACY_FEED_ROWS_SQL = """
SELECT source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE regexp_full_match(order_id, '[A-Za-z0-9]{24}')
                          AND regexp_full_match(customer_id, '[A-Za-z0-9]{16}')
                          AND regexp_full_match(payment_txn_id, '[A-Za-z0-9]{16}')
                          AND regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS legacy_rows
FROM shop_orders GROUP BY source_file
"""

ORDER_LATENESS_BY_ARRIVAL_SQL = f"""
WITH d AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(source_file, 'inbox/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1), '') AS DATE)
           AS arrival_date,
         TRY_CAST(NULLIF(regexp_extract(datetime, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}', 0), '') AS DATE) AS ordered
  FROM shop_orders)
SELECT arrival_date, COUNT(*) AS rows, COUNT(ordered) AS dated_rows,
       COUNT(*) FILTER (WHERE date_diff('day', ordered, arrival_date) > {LATE_AFTER_DAYS}) AS late_rows,
       CAST(MAX(date_diff('day', ordered, arrival_date)) AS INTEGER) AS max_delay_days
FROM d GROUP BY arrival_date
"""

_REASON_SQL = (
    "CASE "
    + " ".join(
        f"WHEN t_{c} IS NULL THEN 'missing:{c}'" for c in ORDER_FIELDS if c not in OPTIONAL_FIELDS
    )
    + " WHEN isnan(t_price) THEN 'nan_price' WHEN t_datetime = '00000000000' THEN 'sentinel_datetime' "
    "ELSE 'kept' END"
)

_WITH_REASON_SQL = (
    "SELECT " + ", ".join(ORDER_FIELDS) + f", source_file, {_REASON_SQL} AS reason FROM "
    f"(SELECT *, {typed_columns_sql(False, 't_')} FROM shop_orders) t"
)

ORDER_QUALITY_REPORT_SQL = f"SELECT reason, COUNT(*) AS rows FROM ({_WITH_REASON_SQL}) w GROUP BY reason"

QUARANTINE_REJECTED_ORDERS_SQL = (
    "SELECT " + ", ".join(ORDER_FIELDS) + f", source_file, reason FROM ({_WITH_REASON_SQL}) w WHERE reason <> 'kept'"
)

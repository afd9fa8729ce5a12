"""Line repair: raw order CSV lines to clean 19-field comma-joined lines.

Records that are not 16 fields wide after repair, carry the placeholder
timestamp, have an empty field among the first 15, or lack a full time of day
are set aside with the first check they fail.  Repeated lines stay repeated.

Plan shape: one scan of the line column, one whole-stage-codegen stage, no
shuffle.  The repaired field array is computed in a projection (where shared
subexpressions such as the quote removal are evaluated once) and passed
through a one-element ``explode``.  A filter above a generator is not
rewritten into the expression that made its input, so the repair runs once
per line instead of once per reference in the checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.lines import joined_output, rejection_check, repaired_fields
from ordercraft.plans.tables import read_table


def _checked(lines: DataFrame, *keep: str) -> DataFrame:
    """Each line with its repaired fields and the first failed check (NULL when it passes)."""
    computed = lines.select(*keep, F.col("line"), repaired_fields(F.col("line")).alias("_repaired"))
    with_fields = computed.select(*keep, F.col("line"), F.explode(F.array(F.col("_repaired"))).alias("_fields"))
    return with_fields.select(*keep, "line", "_fields", rejection_check(F.col("_fields")).alias("_check"))


def repair_order_lines(lines: DataFrame) -> DataFrame:
    """Repaired lines (one ``line`` column) for every raw line that passes the checks."""
    checked = _checked(lines)
    return checked.filter(F.col("_check").isNull()).select(joined_output(F.col("_fields")).alias("line"))


def repair_order_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired 19-field lines from the raw lines of ``order_lines``."""
    return repair_order_lines(read_table(spark, tables_dir, "order_lines", ["line"], spread_rows=True))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Raw lines that repair drops, unchanged, with their source position and the first failed check."""
    checked = _checked(lines, "source_file", "line_no")
    return checked.filter(F.col("_check").isNotNull()).select(
        "source_file", "line_no", "line", F.col("_check").alias("reason")
    )


def repair_rejected_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines of ``order_lines`` that repair drops, with the first failed check."""
    return rejected_lines(read_table(spark, tables_dir, "order_lines", ["source_file", "line_no", "line"], spread_rows=True))


# Reference SQL for the jobs above, over DuckDB views named like the tables.
_CHECKED_LINES_SQL = r"""
WITH s AS (SELECT source_file, line_no, line, replace(line, '"', '') AS t FROM order_lines),
r AS (
  SELECT *, CASE
    WHEN contains(t, 'Bonaire, Sint Eustatius, and Saba')
      THEN regexp_replace(t, '(?s)^(.*?)Bonaire, Sint Eustatius, and Saba.?', '\1Bonaire Sint Eustatius and Saba,')
    WHEN contains(t, 'Korea, South') THEN regexp_replace(t, '(?s)^(.*?)Korea, South.?', '\1South Korea,')
    WHEN contains(t, 'Korea, North') THEN regexp_replace(t, '(?s)^(.*?)Korea, North.?', '\1North Korea,')
    ELSE t END AS u
  FROM s),
p AS (SELECT *, string_split(u, ',') AS f0 FROM r),
m AS (SELECT *, CASE WHEN len(f0) > 16 THEN list_concat(f0[1:5], [f0[6] || f0[7]], f0[8:]) ELSE f0 END AS f FROM p),
c AS (SELECT *, string_split(f[10], ' ') AS dt FROM m),
d AS (SELECT *, CASE WHEN len(dt) >= 2 THEN string_split(dt[2], ':') END AS tm FROM c)
SELECT *, CASE
    WHEN len(f) <> 16 THEN 'width'
    WHEN f[10] = '00000000000' THEN 'sentinel'
    WHEN list_contains(f[1:15], '') THEN 'blank_field'
    WHEN tm IS NULL OR len(tm) < 3 THEN 'bad_datetime' END AS reason
FROM d
"""

REPAIR_ORDER_LINES_SQL = (
    "SELECT array_to_string(list_concat(f[1:9], [dt[1]], f[11:16], tm[1:3]), ',') AS line "
    f"FROM ({_CHECKED_LINES_SQL}) k WHERE reason IS NULL"
)

REPAIR_REJECTED_LINES_SQL = (
    f"SELECT source_file, line_no, line, reason FROM ({_CHECKED_LINES_SQL}) k WHERE reason IS NOT NULL"
)

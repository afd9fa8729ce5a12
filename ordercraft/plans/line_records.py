"""Order records from raw order lines, including lines whose writer forgot the quotes.

:func:`~ordercraft.plans.lines.repair_order_lines` drops all quotes and loses the commas inside values.
Here a line is read by its quoting rules, so values stay as they were written.  A line without the
needed quotes falls into too many fields; its neighbouring fields are joined again wherever that gives a
category, payment type and country that properly written lines hold as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.functions.lines import FIELD_COUNT
from ordercraft.functions.parsing import blank_to_null
from ordercraft.plans.tables import read_table
from ordercraft.schema import ORDER_FIELDS

# A quoted value with doubled inner quotes, a plain value, or nothing.  The possessive loops keep long lines cheap.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
# Fields whose values tell whether a line was joined rightly, by position.
KNOWN_FIELDS = {name: ORDER_FIELDS.index(name) for name in ("product_category", "payment_type", "country")}
# Fields behind the country; none of them holds a comma.
FIELDS_AFTER_COUNTRY = FIELD_COUNT - 1 - KNOWN_FIELDS["country"]


def _unquoted(field: Column) -> Column:
    return F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))


def quoted_fields(line: Column) -> Column:
    """The fields of a line by its quoting rules, NULL if a quoted value has no end or text after it."""
    readable = line.rlike(rf"^{FIELD}(?:,{FIELD})*+\z")
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD})"), F.lit(1))
    return F.when(readable, F.transform(found, lambda f: F.when(f.startswith('"'), _unquoted(f)).otherwise(f)))


def _joined(start: Column, count: Column) -> Column:
    """``count`` fields from the 0-based ``start`` as one value, with the commas between them."""
    return F.array_join(F.slice("fields", start + 1, count), ",")


def rejoined_fields(wide: DataFrame, known: DataFrame) -> DataFrame:
    """``line`` and its 16 ``fields`` for each line of ``wide`` that can be joined in exactly one way.

    ``wide`` holds distinct lines with more than 16 ``fields``; ``known`` the values (``field``, ``value``)
    that properly written lines have.  Product name, category, price and country may take several fields.
    A payment type is looked for first, as few places of a broken line hold one; then the category that ends
    before it and the country that ends before the last five fields, no longer than known ones are.
    """

    def values(field: str) -> DataFrame:
        return known.filter(F.col("field") == field).select("value")

    def longest(field: str) -> Column:
        return values(field).agg(F.max(F.size(F.split("value", ",", -1)))).scalar()

    count, name_at = F.size("fields"), ORDER_FIELDS.index("product_name")
    # Name and category take one field at least, and so do the ten fields from quantity to failure reason.
    paid = wide.withColumn("paid_at", F.explode(F.sequence(F.lit(name_at + 2), count - 10)))
    paid = paid.withColumn("value", F.get("fields", F.col("paid_at"))).join(values("payment_type"), "value", "left_semi")
    category = F.sequence(F.lit(1), F.least(F.col("paid_at") - name_at - 1, longest("product_category")))
    categorised = paid.withColumn("category_size", F.explode(category))
    categorised = categorised.withColumn("value", _joined(F.col("paid_at") - F.col("category_size"), F.col("category_size")))
    categorised = categorised.join(values("product_category"), "value", "left_semi")
    # Quantity, price and date stand between payment type and country.
    country = F.sequence(F.lit(1), F.least(count - FIELDS_AFTER_COUNTRY - F.col("paid_at") - 4, longest("country")))
    sent = categorised.withColumn("country_size", F.explode(country))
    sent = sent.withColumn("value", _joined(count - FIELDS_AFTER_COUNTRY - F.col("country_size"), F.col("country_size")))
    sent = sent.join(values("country"), "value", "left_semi")

    ways = sent.groupBy("line").agg(
        F.count(F.lit(1)).alias("ways"),
        *[F.first(name).alias(name) for name in ("fields", "paid_at", "category_size", "country_size")],
    )
    category_at = F.col("paid_at") - F.col("category_size")
    price_at = F.col("paid_at") + 2
    country_at = count - FIELDS_AFTER_COUNTRY - F.col("country_size")
    joined = F.concat(
        F.slice("fields", 1, name_at),
        F.array(_joined(F.lit(name_at), category_at - name_at), _joined(category_at, F.col("category_size"))),
        F.slice("fields", F.col("paid_at") + 1, 2),
        F.array(_joined(price_at, country_at - 1 - price_at), F.get("fields", country_at - 1)),
        F.array(_joined(country_at, F.col("country_size"))),
        F.slice("fields", count - FIELDS_AFTER_COUNTRY + 1, FIELDS_AFTER_COUNTRY),
    )
    return ways.filter("ways = 1").select("line", joined.alias("fields"))


def read_records(lines: DataFrame) -> DataFrame:
    """Every row of ``lines`` with its 16 ``fields`` (NULL if it gives no record) and whether they were ``rejoined``.

    ``lines`` has ``source_file``, ``line_no`` and ``line``.  Header lines count as records here.
    """
    place = ("source_file", "line_no", "line")
    read = lines.select(*place, quoted_fields(F.col("line")).alias("read"))
    # Filters stay above a generator, so each line is read once and not again for every test of its fields.
    read = read.select(*place, F.explode(F.array("read")).alias("fields"))
    whole = F.size("fields") == FIELD_COUNT
    lacking = F.coalesce(F.size("fields") > FIELD_COUNT, F.lit(False))
    pairs = [F.struct(F.lit(name).alias("field"), F.get("fields", F.lit(at)).alias("value")) for name, at in KNOWN_FIELDS.items()]
    known = read.filter(whole).select(F.inline(F.array(*pairs))).distinct()
    solved = rejoined_fields(read.filter(lacking).select("line", "fields").distinct(), known)

    direct = read.filter(~lacking).withColumn("fields", F.when(whole, F.col("fields"))).withColumn("rejoined", F.lit(False))
    mended = read.filter(lacking).drop("fields").join(solved, "line", "left").withColumn("rejoined", F.lit(True))
    return direct.unionByName(mended)


def load_order_lines(lines: DataFrame) -> DataFrame:
    """One row for each line that holds an order: its place, the 16 text fields and ``rejoined``.

    Empty fields are NULL, all others unchanged; ``rejoined`` marks lines that lacked quotes.  Header lines
    are left out and repeated lines stay.
    """
    records = read_records(lines).filter(F.get("fields", F.lit(0)) != ORDER_FIELDS[0])
    named = [blank_to_null(F.get("fields", F.lit(at))).alias(name) for at, name in enumerate(ORDER_FIELDS)]
    return records.select("source_file", "line_no", *named, "rejoined")


def lines_without_record(lines: DataFrame) -> DataFrame:
    """The lines that :func:`load_order_lines` can't read as an order or a header, unchanged, with their place."""
    return read_records(lines).filter("fields IS NULL").select("source_file", "line_no", "line")


def _order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines", ["source_file", "line_no", "line"], spread_rows=True)


def load_order_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order records in the raw lines of ``order_lines``."""
    return load_order_lines(_order_lines(spark, tables_dir))


def lines_without_record_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of ``order_lines`` that give neither an order nor a header."""
    return lines_without_record(_order_lines(spark, tables_dir))


# Reference SQL for the jobs above, over DuckDB views named like the tables.  It tries every way to share out the
# surplus fields over name, category, price and country.
_FIELD_SQL = """(?:"(?:[^"]|"")*"|[^",][^,]*|)"""
_RECORDS_SQL = f"""
WITH read AS (
  SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD_SQL}(?:,{_FIELD_SQL})*') THEN
    list_transform(regexp_extract_all(',' || line, ',({_FIELD_SQL})', 1),
      lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) END AS f
  FROM order_lines),
surplus AS (SELECT DISTINCT line, f, len(f) - 16 AS extra FROM read WHERE len(f) > 16),
shares AS (
  SELECT line, f, extra, a.n AS a, b.n AS b, c.n AS c, extra - a.n - b.n - c.n AS d
  FROM surplus, range(100) a(n), range(100) b(n), range(100) c(n)
  WHERE a.n <= extra AND b.n <= extra - a.n AND c.n <= extra - a.n - b.n),
ways AS (
  SELECT line, list_concat(f[1:4], [array_to_string(f[5:5+a], ','), array_to_string(f[6+a:6+a+b], ',')], f[7+a+b:8+a+b],
    [array_to_string(f[9+a+b:9+a+b+c], ','), f[10+a+b+c], array_to_string(f[11+a+b+c:11+extra], ',')], f[12+extra:]) AS g
  FROM shares),
solved AS (
  SELECT line, any_value(g) AS g FROM ways
  WHERE g[6] IN (SELECT f[6] FROM read WHERE len(f) = 16) AND g[7] IN (SELECT f[7] FROM read WHERE len(f) = 16)
    AND g[11] IN (SELECT f[11] FROM read WHERE len(f) = 16)
  GROUP BY line HAVING COUNT(*) = 1),
records AS (
  SELECT source_file, line_no, r.line, CASE WHEN len(f) = 16 THEN f ELSE g END AS f, len(f) > 16 AS rejoined
  FROM read r LEFT JOIN solved s ON r.line = s.line)
"""
LOAD_ORDER_LINES_SQL = (
    f"{_RECORDS_SQL} SELECT source_file, line_no, "
    + ", ".join(f"NULLIF(f[{at}], '') AS {name}" for at, name in enumerate(ORDER_FIELDS, 1))
    + ", rejoined FROM records WHERE f[1] <> 'order_id'"
)
LINES_WITHOUT_RECORD_SQL = f"{_RECORDS_SQL} SELECT source_file, line_no, line FROM records WHERE f IS NULL"

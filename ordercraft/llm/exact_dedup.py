"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest.  A batch of documents is
first reduced to one row per digest, which a sort-merge anti-join compares with the index: the
index is read bucket by bucket and never shuffled, and only digests it does not hold are
appended.  A group of copies, however large, reaches the index as one row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.storage import documents_table, stored
from ordercraft.session import scratch_folder
from ordercraft.sources.folders import exists

TEXT_DIGEST = "sha2(coalesce(text, ''), 256)"


class DigestIndex(NamedTuple):
    path: str
    buckets: int


def open_index(spark: SparkSession, path: str, buckets: int) -> DigestIndex:
    """Open the digest index stored at ``path``, or make it.

    ``buckets`` must be the number the index was made with, which is stored beside it; any other is
    refused, since known texts would then pass for new ones.  About one for each 256 MB of index suits
    (40 bytes a distinct text).
    """
    settings = f"{path.rstrip('/')}-buckets"
    if exists(spark, settings):
        made_with = spark.read.parquet(settings).first()["buckets"]
        if made_with != buckets:
            raise ValueError(f"the index at {path} has {made_with} buckets, not {buckets}")
    else:
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(settings)
    return DigestIndex(path, buckets)


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new folder under ``spark.checkpoint.dir``, for a corpus that stands alone."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return open_index(spark, scratch_folder(spark, "digest-index"), buckets)


@contextmanager
def _as_table(spark: SparkSession, index: DigestIndex) -> Iterator[str]:
    """The name of a table over the index, which the catalogue forgets afterwards; its files stay."""
    table = f"digest_index_{uuid.uuid4().hex}"
    location = index.path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {index.buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the texts of ``docs`` to ``index``; return one row per distinct text with the document that stays.

    Columns: ``digest``, ``keep_id``, ``group_size`` (rows of ``docs`` with this text).  Texts are
    equal when identical; null counts as empty.  Of equal new texts the largest ``doc_id`` stays; a
    text already in the index keeps the ``keep_id`` stored there, so running a batch again changes
    nothing.  ``keep_id`` is null only where no row with the text has an id.
    """
    spark = docs.sparkSession
    digests = docs.select("doc_id", F.unhex(F.expr(TEXT_DIGEST)).alias("digest"))
    groups = stored(
        digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "digest-groups",
    )
    with _as_table(spark, index) as table:
        fresh = groups.select("digest", "keep_id").join(spark.table(table).hint("merge"), "digest", "left_anti")
        fresh.repartition(index.buckets, "digest").write.insertInto(table)
        spark.catalog.refreshTable(table)
        kept = groups.drop("keep_id").join(spark.table(table).hint("merge"), "digest")
        return stored(kept.select("digest", "keep_id", "group_size"), "digest-decisions")


def mark_copies(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    The join carries no text, and adaptive execution can split the partition of a frequent digest.
    """
    digests = docs.select("doc_id", F.unhex(F.expr(TEXT_DIGEST)).alias("digest"))
    return digests.join(decisions, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: exactly one for each distinct text.

    Rows repeated with the same id and text count as one document.  The join key holds the id
    beside the digest, so the copies of one text are spread over many tasks.
    """
    def key(doc_id: str) -> list:
        return [F.col(doc_id).isNull().alias("no_id"), F.coalesce(F.col(doc_id), F.lit(0).cast("bigint")).alias("id")]

    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.expr(TEXT_DIGEST)).alias("digest"), *key("doc_id"))
    keys = ["digest", "no_id", "id"]
    chosen = decisions.select("digest", *key("keep_id"))
    return rows.join(chosen, keys, "left_semi").dropDuplicates(keys).select("row.*")


def mark_copies_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the corpus repeat the text of another, and which one stays."""
    docs = documents_table(spark, tables_dir)
    return mark_copies(docs, deduplicate(docs, new_index(spark)))


MARK_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

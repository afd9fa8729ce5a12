"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, written as Parquet in between: drop texts of
poor quality, exact copies, near copies and documents that hold benchmark items, then pack the
rest into sequences.  The same steps run from the command line or a notebook::

    corpus_pipeline.run(spark, "/data/tables").write.parquet("/data/packed")

The folder must hold the tables ``documents``, ``labels`` (quality of some documents) and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordercraft.llm import decontamination, exact_dedup, ngram_join, packing, quality_cnn
from ordercraft.llm.storage import documents_table, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_cnn.keep_good(docs, documents_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_copies(docs, exact_dedup.deduplicate(docs, exact_dedup.new_index(spark)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, documents_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.piece_places(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents_table(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

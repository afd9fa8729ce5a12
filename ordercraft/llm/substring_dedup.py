"""Repeated passages across documents, found by content-defined chunking.

A gear rolling hash runs over the bytes of every text.  A chunk ends wherever the hash is the
largest among its neighbours, so the cuts depend only on the bytes around them: text inserted
before a passage shifts it but does not change its chunks.  Chunks are deduplicated by digest
over the whole corpus; the document with the smallest id keeps a chunk, and in all others a
long enough run of chunks kept elsewhere is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.llm.hashing import span_codes
from ordercraft.llm.storage import documents_table, stored

# Bytes on either side that a cut must outdo.  Chunks are longer than this, about twice as long on average.
REACH = 16
# A chunk without a natural cut (a long run of one letter) ends here.
LONGEST_CHUNK = 512
# A shorter run of repeated chunks is taken for coincidence.  A shared passage loses the bytes before its first
# cut and after its last one, about 80 in all, so this finds passages of 250 bytes and more.
LEAST_PASSAGE = 130

GEAR = np.random.default_rng(7).integers(0, 2**16, 256, np.uint16)
BYTE_CODES = np.random.default_rng(11).integers(1, 2**64, 256, np.uint64)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash after each byte: every step shifts it left by one bit and adds the byte's gear value.

    A byte has left the 16 bits after 16 steps, so sums over 1, 2, 4, ... bytes give all hashes at once.
    """
    rolled = GEAR[data]
    for width in (1, 2, 4, 8):
        rolled[width:] += rolled[:-width] << np.uint16(width)
    return rolled


def _largest_in_runs(values: np.ndarray, length: int) -> np.ndarray:
    """The largest of every ``length`` values in a row."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values, width = np.maximum(values[:-step], values[step:]), width + step
    return values


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of ``data`` end; together they cover it."""
    rolled = gear_hash(data)
    edge = np.zeros(REACH, rolled.dtype)
    largest = _largest_in_runs(np.concatenate([edge, rolled, edge]), REACH)
    # Of equal hashes the first one cuts, so that a run of one letter is not cut at every byte.
    peaks = np.flatnonzero((rolled > largest[: len(data)]) & (rolled >= largest[REACH + 1 :])) + 1
    ends = np.append(peaks[peaks < len(data)], len(data))
    starts = np.append(0, ends[:-1])
    if len(ends) and (ends - starts).max() > LONGEST_CHUNK:
        ends = np.concatenate([np.append(np.arange(a + LONGEST_CHUNK, b, LONGEST_CHUNK), b) for a, b in zip(starts, ends)])
    return ends


def chunk_digests(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each chunk.

    One equal digest rarely removes text: a passage takes a run of them.
    """
    return span_codes(data, np.append(0, ends[:-1]), BYTE_CODES).view(np.int64)


def chunks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``length`` (bytes of the UTF-8 text) and ``digest`` of every chunk."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made, size = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
                if len(data) and not pd.isna(doc_id):
                    ends = chunk_ends(data)
                    starts = np.append(0, ends[:-1])
                    made.append((np.full(len(ends), int(doc_id)), starts, ends - starts, chunk_digests(data, ends)))
                    size += len(ends)
                if size > 500_000:
                    yield _frame(made)
                    made, size = [], 0
            if made:
                yield _frame(made)

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, start int, length int, digest bigint")


def _frame(made: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    names = ("doc_id", "start", "length", "digest")
    return pd.DataFrame({name: np.concatenate(columns) for name, columns in zip(names, zip(*made))})


def repeated_passages(docs: DataFrame, least_bytes: int = LEAST_PASSAGE) -> DataFrame:
    """Passages that stand in several documents: one row for each passage and document that repeats it.

    ``doc_id``, ``start`` and ``length`` (bytes of the UTF-8 text), and ``kept_in``, the smallest id
    among the documents that keep its chunks.  Rows without an id or text have no passages; rows that
    share an id count as one document, and text repeated only inside one document stays.
    """
    found = chunks(docs)
    # Frequent chunks are combined before the shuffle.  Their owners are written out, so that the join deals
    # both sides anew and adaptive execution can split a frequent chunk.
    owners = stored(
        found.groupBy("digest")
        .agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last"))
        .filter("kept_in < last")
        .select("digest", "kept_in"),
        "chunk-owners",
    )
    repeats = found.join(owners, "digest").filter("doc_id > kept_in").select("doc_id", "start", "length", "kept_in")

    # Chunks that follow each other without a gap make one passage.
    in_text = Window.partitionBy("doc_id").orderBy("start")
    end = F.col("start") + F.col("length")
    begins = F.coalesce(F.lag(end).over(in_text) < F.col("start"), F.lit(True))
    return (
        repeats.withColumn("begins", begins.cast("int"))
        .withColumn("passage", F.sum("begins").over(in_text))
        .groupBy("doc_id", "passage")
        .agg(
            F.min("start").cast("bigint").alias("start"),
            (F.max(end) - F.min("start")).cast("bigint").alias("length"),
            F.min("kept_in").alias("kept_in"),
        )
        .filter(F.col("length") >= least_bytes)
        .drop("passage")
    )


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with their repeated passages cut out of ``text``.

    Passages may begin or end inside a character of several bytes; such a character stays.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str, removed) -> str:
            raw, kept, at = text.encode("utf-8", "replace"), [], 0

            def inside(place: int) -> bool:
                return place < len(raw) and raw[place] & 0xC0 == 0x80

            for span in removed:
                start, end = span["start"], span["start"] + span["length"]
                while inside(start):
                    start += 1
                while inside(end):
                    end -= 1
                kept.append(raw[at : max(at, start)])
                at = max(at, start, end)
            return b"".join([*kept, raw[at:]]).decode()

        return pd.Series([text if text is None or removed is None else one(text, removed) for text, removed in zip(texts, spans)])

    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("spans"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(spans, "doc_id", "left")
    text = cut(F.col("row.text"), F.col("spans"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def repeated_passages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages repeated across the documents of the whole corpus."""
    return repeated_passages(documents_table(spark, tables_dir))

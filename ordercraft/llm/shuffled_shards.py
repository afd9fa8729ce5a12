"""Uniform random shuffle of documents into shards of exact size.

The rows of every input partition are permuted locally and dealt to the shards in the exact
numbers of a communication matrix.  The matrix is drawn so that each way of placing the rows
is equally likely: a partition's row follows the multivariate hypergeometric law of drawing
its documents from the free places of all shards.  After the exchange the documents of a
shard are permuted again, in many independent blocks.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercraft.llm.storage import documents_table, stored

POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits

# The matrix is drawn for this many partitions together; tasks draw their own part of it.
PARTITIONS_TOGETHER = 1024

# Documents permuted together by one task after the exchange.
BLOCK_ROWS = 50_000


def _log_ways(good: int, bad: int, draws: int, k: int) -> float:
    """Log of the number of ways, up to a constant, in which ``k`` of ``draws`` places are good ones."""
    return -(
        math.lgamma(k + 1) + math.lgamma(good - k + 1) + math.lgamma(draws - k + 1) + math.lgamma(bad - draws + k + 1)
    )


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` places, drawn without replacement, are among the ``good`` ones.

    Ratio-of-uniforms rejection around the mode: a few steps on average for any population size.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    share = good / total
    spread = math.sqrt(draws * share * (1 - share) * (total - draws) / max(1, total - 1) + 0.5)
    centre = draws * share + 0.5
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    top = _log_ways(good, bad, draws, mode)
    width = 2 * math.sqrt(2 / math.e) * spread + 3 - 2 * math.sqrt(3 / math.e)
    while True:
        u = 1.0 - rng.random()
        k = math.floor(centre + width * (rng.random() - 0.5) / u)
        if low <= k <= high and 2 * math.log(u) <= _log_ways(good, bad, draws, k) - top:
            return k


def communication_matrix(partition_rows: Sequence[int], shard_rows: Sequence[int], seed: int) -> list[list[int]]:
    """How many documents each partition sends to each shard; rows and columns sum to the given sizes."""
    rng, free = random.Random(seed), list(shard_rows)
    matrix = []
    for rows in partition_rows:
        left, places, sent = rows, sum(free), []
        for k, size in enumerate(free):
            places -= size
            taken = hypergeometric(rng, size, places, left)
            sent.append(taken)
            left -= taken
            free[k] -= taken
        matrix.append(sent)
    return matrix


def shard_borders(partition_rows: dict[int, int], shard_rows: Sequence[int], seed: int) -> Callable[[int], np.ndarray]:
    """For each partition, up to which place of its permuted documents each shard reaches.

    The driver draws how many documents groups of partitions send.  The returned function divides a
    group's numbers among its partitions with a seed of its own, so that every task comes to the same
    ones and nobody holds a number for each partition and shard.
    """
    groups: dict[int, list[int]] = {}
    for part in sorted(partition_rows):
        groups.setdefault(part // PARTITIONS_TOGETHER, []).append(part)
    totals = [sum(partition_rows[part] for part in parts) for parts in groups.values()]
    sent = dict(zip(groups, communication_matrix(totals, shard_rows, seed)))

    def borders(part: int) -> np.ndarray:
        group = part // PARTITIONS_TOGETHER
        before = [partition_rows[p] for p in groups[group] if p <= part]
        left = sum(partition_rows[p] for p in groups[group]) - sum(before)
        # Those after this partition need no numbers of their own.
        own = communication_matrix([*before, left], sent[group], seed + 1 + group)[len(before) - 1]
        return np.cumsum(own)

    return borders


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` with its columns under ``document``, and ``shard`` and ``slot``.

    Shards are numbered from 0 and their document counts differ by at most one; ``slot`` numbers a
    shard's documents from 0 without gaps.  Every assignment is equally likely, up to the quality
    of the random numbers.  Repeated rows, null ids and null texts are placed like any other row;
    no documents give no rows.  Only the row counts of partitions pass through the driver.
    """
    spark = docs.sparkSession
    position = F.monotonically_increasing_id()
    permuted = stored(
        docs.select(F.struct("*").alias("document"), F.rand(seed).alias("draw"))
        .sortWithinPartitions("draw")
        .select("document", position.alias("position")),
        "permuted-documents",
    )
    part = F.shiftright("position", POSITION_BITS).cast("int")
    counts = permuted.groupBy(part.alias("part")).count().orderBy("part").collect()
    total = sum(r["count"] for r in counts)
    sizes = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]
    borders = shard_borders({r["part"]: r["count"] for r in counts}, sizes, seed)

    @F.pandas_udf("int")
    def shard_of(positions: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[int, np.ndarray] = {}
        for batch in positions:
            parts, places = batch.to_numpy() >> POSITION_BITS, batch.to_numpy() & ((1 << POSITION_BITS) - 1)
            shards = np.zeros(len(batch), np.int32)
            for own in np.unique(parts).tolist():
                if own not in known:
                    known = {own: borders(own)}
                shards[parts == own] = np.searchsorted(known[own], places[parts == own], "right")
            yield pd.Series(shards)

    blocks = max(1, -(-total // (n_shards * block_rows)))
    order = F.xxhash64("position", F.lit(seed))
    dealt = (
        permuted.withColumn("shard", shard_of("position"))
        .withColumn("order", order)
        .withColumn("block", F.pmod(F.shiftright("order", 20), F.lit(blocks)).cast("int"))
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "block")
        .count()
        .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "block").orderBy("order", "position")
    return (
        dealt.select("document", "shard", "block", "order", "position")
        .withColumn("nth", F.row_number().over(within) - 1)
        .join(F.broadcast(starts), ["shard", "block"])
        .select("document", "shard", (F.col("start") + F.col("nth")).alias("slot"))
    )


def write_shards(shards: DataFrame, path: str) -> None:
    """Write the documents of each shard to its own ``shard=<n>`` folder, in slot order within each file."""
    columns = shards.select("document.*", "shard", "slot")
    columns.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_places(docs: DataFrame, n_shards: int = 24, seed: int = 0) -> DataFrame:
    """Where each document goes: its id, size in bytes, text checksum, shard and slot."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    return shuffle_into_shards(docs, n_shards, seed).select(
        F.col("document.doc_id").alias("doc_id"),
        (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_places_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle the whole corpus into 24 shards of equal document count."""
    return shard_places(documents_table(spark, tables_dir))

"""Near-duplicate documents: an exact similarity join on sets of word n-grams.

Two documents are linked when the Jaccard similarity of their n-gram sets reaches a
threshold.  The sets' n-grams are put into one global order, rare ones first, so that two
linked documents share some of the few n-grams in each other's prefix.  Documents meet on
prefix n-grams, are screened by set sizes, by the places of the
shared n-grams and by sketches of all their n-grams, and each surviving pair is verified once
on the full sets.

Equal sets are one node, however many documents have them.  In a large group of near copies
not every pair is needed to know that they belong together: each document is first compared
with one document of the group, and only documents still apart are compared with all others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.components import connected_components
from ordercraft.llm.hashing import mixed, span_codes
from ordercraft.llm.storage import documents_table, small_or_shuffled, stored

NGRAM_WORDS = 5
SIMILARITY_PERCENT = 80

# Linked documents share one n-gram in a hundred in their prefixes for each percent here.  A longer
# prefix is more to compare and leaves fewer documents that could be linked.
SHARED_PERCENT = 5

# N-grams found in fewer documents count as equally rare, and at most so many others are ranked;
# the ranking is only an order, so it decides the work and never the result.
COMMON_FROM = 8
RANKED_NGRAMS = 1_000_000

# A sketch of a set tells for each of 512 hash ranges whether it holds an odd number of n-grams.  Each
# n-gram that only one of two sets has changes one bit, so differing bits bound what sets can share.
SKETCH_BITS = 9

_random = np.random.default_rng(20240501)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_CODES = np.where(IS_SPACE, np.uint64(0), _random.integers(1, 2**64, 256, np.uint64))
WORD_CODES = _random.integers(0, 2**64, NGRAM_WORDS, np.uint64) | np.uint64(1)

# Longer texts are read in parts of about so many bytes, cut between words.
PART_BYTES = 1 << 20
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_codes(raw: bytes) -> np.ndarray:
    """A 64-bit code for each word of a text in UTF-8."""
    if len(raw) > PART_BYTES and (cut := SPACE.search(raw, PART_BYTES)):
        parts, at = [], 0
        while cut:
            parts.append(word_codes(raw[at : cut.start()]))
            at = cut.start()
            cut = SPACE.search(raw, at + PART_BYTES)
        return np.concatenate([*parts, word_codes(raw[at:])])
    data = np.frombuffer(raw, np.uint8)
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.flatnonzero(begins)
    return span_codes(data, starts, BYTE_CODES) if len(starts) else np.empty(0, np.uint64)


def ngram_set(text: str | None) -> np.ndarray:
    """The sorted codes of a text's distinct word n-grams; a shorter text is one n-gram of all its words."""
    # Only A-Z change in the lower case of bytes.
    words = word_codes((text or "").encode("utf-8", "replace").lower())
    if not len(words):
        return words
    n = max(1, len(words) - NGRAM_WORDS + 1)
    codes = np.full(n, min(len(words), NGRAM_WORDS), np.uint64)
    for k in range(min(len(words), NGRAM_WORDS)):
        codes += words[k : k + n] * WORD_CODES[k]
    codes = np.sort(mixed(codes))
    return codes[np.append(True, codes[1:] != codes[:-1])]


def node_of(ngrams: np.ndarray) -> int:
    """The node of a set: 64 bits of its digest (for a billion distinct texts, a 3% chance that any two collide)."""
    return int.from_bytes(hashlib.blake2b(ngrams.tobytes(), digest_size=8).digest(), "little", signed=True)


def shared_in_prefix(size: int | Column) -> int | Column:
    """How many n-grams a set of this size shares in their prefixes with a linked one that is not smaller."""
    if isinstance(size, Column):
        return F.floor(size * SHARED_PERCENT / 100) + 1
    return size * SHARED_PERCENT // 100 + 1


def prefix_length(size: int, percent: int) -> int:
    """In any order of n-grams, linked sets share :func:`shared_in_prefix` among the first so many of each."""
    return size - -(-size * percent // 100) + shared_in_prefix(size)


def per_set(docs: DataFrame, rows: Callable[[int, np.ndarray], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """Apply ``rows`` to the node and n-grams of every non-empty set; copies within a task are skipped."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            made, size = [], 0
            for text in batch["text"]:
                ngrams = ngram_set(text)
                node = node_of(ngrams)
                if len(ngrams) and node not in seen:
                    seen.add(node)
                    made.append(rows(node, ngrams))
                    size += len(ngrams)
                if size > 1_000_000:
                    yield _stacked(made)
                    made, size = [], 0
            if made:
                yield _stacked(made)

    return docs.select("text").mapInPandas(run, schema)


def _stacked(made: list[dict[str, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate([m[name] for m in made]) for name in made[0]})


def document_nodes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` and ``n_shingles`` of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_set(text) for text in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "node": [node_of(s) for s in sets], "n_shingles": [len(s) for s in sets]}
            ).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, node bigint, n_shingles bigint")


def common_ngrams(docs: DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted codes of the most common n-grams and a rank for each, larger for more common ones.

    Documents are counted over the whole corpus, for the n-grams that would be in a prefix if all
    were equally rare.  Frequencies are told apart by powers of two.
    """

    def first(node: int, ngrams: np.ndarray) -> dict[str, np.ndarray]:
        return {"ngram": ngrams[: len(ngrams) - len(ngrams) * percent // 100 + 1].view(np.int64)}

    counts = per_set(docs, first, "ngram bigint").groupBy("ngram").count().filter(F.col("count") >= COMMON_FROM)
    ranked = stored(counts.select("ngram", F.floor(F.log2("count")).cast("int").alias("rank")), "common-ngrams")
    least, taken = 64, 0
    for row in ranked.groupBy("rank").count().orderBy(F.desc("rank")).collect():
        taken += row["count"]
        if taken > RANKED_NGRAMS:
            break
        least = row["rank"]
    found = ranked.filter(F.col("rank") >= least).toPandas()
    codes = found["ngram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(codes)
    return codes[order], found["rank"].to_numpy(np.int64)[order]


def prefix_postings(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """``ngram``, ``node``, ``size`` of the node's set and ``place`` of the n-gram in it, for prefix n-grams."""
    codes, ranks = common

    def prefix(node: int, ngrams: np.ndarray) -> dict[str, np.ndarray]:
        length = prefix_length(len(ngrams), percent)
        if len(codes):
            at = np.minimum(np.searchsorted(codes, ngrams), len(codes) - 1)
            rank = np.where(codes[at] == ngrams, ranks[at], 0)
            if rank.any():
                ngrams = ngrams[np.argsort(rank, kind="stable")]
        return {
            "ngram": ngrams[:length].view(np.int64),
            "node": np.full(length, node),
            "size": np.full(length, len(ngrams), np.int32),
            "place": np.arange(length, dtype=np.int32),
        }

    return per_set(docs, prefix, "ngram bigint, node bigint, size int, place int")


def full_sets(docs: DataFrame) -> DataFrame:
    """``node``, its ``ngrams``, their ``size`` and ``sketch``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [ngram_set(text) for text in batch["text"]]
            ranges = [(s >> np.uint64(64 - SKETCH_BITS)).astype(np.int64) for s in sets]
            odd = [np.bincount(r, minlength=1 << SKETCH_BITS) & 1 for r in ranges]
            yield pd.DataFrame(
                {
                    "node": [node_of(s) for s in sets],
                    "size": [len(s) for s in sets],
                    "sketch": [np.packbits(bits.astype(bool)).view(np.int64) for bits in odd],
                    "ngrams": [s.view(np.int64) for s in sets],
                }
            )

    return docs.select("text").mapInPandas(run, "node bigint, size int, sketch array<bigint>, ngrams array<bigint>")


def _enough(shared: Column, size: Column, other_size: Column, percent: int) -> Column:
    return shared * (100 + percent) >= (size + other_size) * percent


def _alike(left: str, right: str, size: Column, other: Column, percent: int) -> Column:
    """Suffix filter: whether the sketches leave room for a link."""
    words = (1 << SKETCH_BITS) // 64
    apart = sum(F.bit_count(F.col(left)[k].bitwiseXOR(F.col(right)[k])) for k in range(words))
    return _enough((size + other - apart) / 2, size, other, percent)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` of nodes that are linked, each compared once."""
    narrow = sets.select("node", "size", "sketch")
    a, b = F.col("size_a"), F.col("size_b")
    screened = (
        pairs.join(narrow.toDF("a", "size_a", "sketch_a"), "a")
        .join(narrow.toDF("b", "size_b", "sketch_b"), "b")
        .filter(F.least(a, b) * 100 >= F.greatest(a, b) * percent)
        .filter(_alike("sketch_a", "sketch_b", a, b, percent))
        .select("a", "b", "size_a", "size_b")
    )
    ngrams = sets.select("node", "ngrams")
    shared = F.size(F.array_intersect("ngrams_a", "ngrams_b"))
    return (
        screened.join(ngrams.toDF("a", "ngrams_a"), "a")
        .join(ngrams.toDF("b", "ngrams_b"), "b")
        .filter(_enough(shared, a, b, percent))
        .select("a", "b")
    )


def _could_link(left: str, right: str, percent: int) -> Column:
    """Length and positional filter for two postings of the same n-gram."""
    size, other = F.col(f"{left}.size"), F.col(f"{right}.size")
    place, other_place = F.col(f"{left}.place"), F.col(f"{right}.place")
    most = F.least(place, other_place) + F.least(size - place, other - other_place)
    return (F.least(size, other) * 100 >= F.greatest(size, other) * percent) & _enough(most, size, other, percent)


def linked_nodes(docs: DataFrame, nodes: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``node`` and ``component`` for every node that is linked with another."""
    postings = stored(prefix_postings(docs, common_ngrams(docs, percent), percent), "prefixes")
    repeated = postings.groupBy("ngram").count().filter("count > 1").select("ngram")
    repeated = stored(postings.join(repeated, "ngram").dropDuplicates(["ngram", "node"]), "repeated-ngrams")

    # Copies of one text repeat its n-grams too; what counts is n-grams of several nodes, and enough of them.
    nodes_of = repeated.groupBy("ngram").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    several = repeated.join(nodes_of.filter("low <> high").select("ngram"), "ngram", "left_semi")
    counted = several.groupBy("node", "size").count()
    smallest_partner = F.ceil(F.col("size") * percent / 100)
    linkable = counted.filter(F.col("count") >= shared_in_prefix(smallest_partner))
    common = linkable.select("node", (F.col("count") / F.col("size")).alias("common"))
    shared = stored(several.join(common, "node"), "shared-ngrams")

    # One document stands for each node that shares an n-gram; only their sets are kept.
    ids = nodes.groupBy("node").agg(F.coalesce(F.min("doc_id"), F.lit(-1).cast("bigint")).alias("id"))
    ids = stored(ids.join(shared.select("node").distinct(), "node", "left_semi").select("id").distinct(), "candidates")
    texts = docs.select("text", F.coalesce("doc_id", F.lit(-1).cast("bigint")).alias("id"))
    sets = stored(full_sets(texts.join(small_or_shuffled(ids), "id", "left_semi")).dropDuplicates(["node"]), "ngram-sets")

    links = components = None

    def link(pairs: DataFrame) -> None:
        nonlocal links, components
        found = stored(verified(pairs, sets, percent), "links")
        links = found if links is None else links.union(found)
        components = connected_components(links)

    # First each document is compared with one other: of the documents with the fewest n-grams of their own,
    # which may be originals, the one it shares most prefix n-grams with.
    whole = F.struct("node", "size", "place")
    pivots = shared.groupBy("ngram").agg(F.max_by(whole, F.struct("common", "node")).alias("pivot"))
    near = (
        shared.alias("own")
        .join(pivots, "ngram")
        .filter(F.col("own.node") != F.col("pivot.node"))
        .filter(_could_link("own", "pivot", percent))
        .groupBy(F.col("own.node").alias("a"), F.col("pivot.node").alias("b"))
        .count()
    )
    link(near.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b")))

    # Whatever is still apart from the largest component of an n-gram meets all others there.  One shared
    # n-gram is enough to meet, so the prefixes are as short as the sizes allow, most of all the smaller set's.
    short = (
        shared.filter(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    postings = stored(short.join(sets.select("node", "sketch"), "node"), "short-prefixes")
    counted = postings.groupBy("ngram", "component").count()
    main = counted.groupBy("ngram").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    rest = postings.join(main, "ngram").filter("component <> main")

    def in_shorter(side: str, against: str) -> Column:
        size, place = F.col(f"{side}.size"), F.col(f"{side}.place")
        least_overlap = F.ceil(size * 2 * percent / (100 + percent))
        return (size > F.col(f"{against}.size")) | (place <= size - least_overlap)

    apart = (
        rest.alias("own")
        .join(
            postings.alias("other"),
            (F.col("own.ngram") == F.col("other.ngram"))
            & (F.col("own.component") != F.col("other.component"))
            & ((F.col("other.component") == F.col("main")) | (F.col("own.node") < F.col("other.node")))
            & in_shorter("own", "other")
            & in_shorter("other", "own")
            & _could_link("own", "other", percent)
            & _alike("own.sketch", "other.sketch", F.col("own.size"), F.col("other.size"), percent),
        )
        .select(F.least("own.node", "other.node").alias("a"), F.greatest("own.node", "other.node").alias("b"))
        .distinct()
    )
    link(apart)
    return components


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.  Null
    and blank texts have no n-grams and no links.  Every input row gives one row; where no row of
    a component has an id, ``component_id`` is null.
    """
    nodes = stored(document_nodes(docs), "ngram-nodes")
    components = linked_nodes(docs, nodes, percent)
    smallest = nodes.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("low"))
    labelled = smallest.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lows = labelled.groupBy("component").agg(F.min("low").alias("component_id"))
    found = stored(labelled.join(lows, "component").select("node", "component_id"), "node-components")
    blank = F.col("n_shingles") == 0
    return nodes.join(found, "node", "left").select(
        "doc_id", "n_shingles", F.when(blank, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` without the documents that are linked with one of a smaller ``doc_id``, one staying of each group.

    Rows without an id stay, as do all rows that share the id of a document that stays.
    """
    dropped = (
        near_duplicates(docs, percent)
        .groupBy("doc_id")
        .agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("drop"))
        .filter("drop")
    )
    return docs.join(small_or_shuffled(stored(dropped.select("doc_id"), "dropped")), "doc_id", "left_anti").select(docs.columns)


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents of the whole corpus."""
    return near_duplicates(documents_table(spark, tables_dir))

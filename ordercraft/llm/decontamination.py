"""Benchmark passages in documents, found by the q-gram lemma and verified by banded alignment.

A region that can be turned into a benchmark item of ``m`` characters by at most ``e`` edits
shares at least ``m + 1 - q * (e + 1)`` character q-grams with it, all on nearby diagonals
(place in the document minus place in the item).  Shared q-grams are counted in overlapping
bands of diagonals; regions that reach the bound are aligned within the band.

Items too short for any edit are found as exact copies that begin and end at word borders.

The items are searched in blocks of bounded size, each in one pass over the documents, and long
texts in overlapping stretches, so memory is bounded whatever a text holds.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.storage import documents_table

Q = 10
# Characters of an item for each edit allowed.  Being twice Q, it leaves a shared q-gram to items of any length.
CHARACTERS_AN_EDIT = 2 * Q
# Characters of a text, and shared q-grams, that are looked at together.
STRETCH = 1 << 18
HITS_TOGETHER = 1 << 20
# Characters of benchmark items that are searched for at once; each task holds about 30 bytes for each.
BLOCK_CHARACTERS = 2_000_000

MULTIPLIER = np.uint32(0x9E3779B1)
# Bits of a code that a table tells whether any item has them.
FILTER_BITS = 20
# An odd number and its inverse modulo 2 ** 64, for codes of stretches of any length.
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fdf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


def normalised(text: str | None) -> str:
    """Lower case, with white space made single blanks."""
    return " ".join((text or "").lower().split())


def q_grams(text: str) -> np.ndarray:
    """A 32-bit code for the ``Q`` characters from each place on.

    Codes that agree by chance cost an alignment and never decide one.
    """
    one = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32) * MULTIPLIER
    if len(one) < Q:
        return np.empty(0, np.uint32)

    def join(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first ^ (first >> np.uint32(15))) * MULTIPLIER + second

    # Codes of 2, 4 and 8 characters, and of 8 followed by 2.
    two = join(one[:-1], one[1:])
    four = join(two[:-2], two[2:])
    eight = join(four[:-4], four[4:])
    return join(eight[:-2], two[8:])


def stretch_codes(text: str, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, a code of ``FILTER_BITS`` for that many characters from each place on."""
    characters = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sums = np.zeros(len(characters) + 1, np.uint64)
    np.cumsum(characters * np.cumprod(np.full(len(characters), STEP)), out=sums[1:])
    back = np.cumprod(np.full(len(characters), BACK)) * STEP
    for length in lengths:
        if length <= len(characters):
            codes = (sums[length:] - sums[:-length]) * back[: len(characters) - length + 1]
            yield length, codes >> np.uint64(64 - FILTER_BITS)


def word_border(text: str, at: int) -> bool:
    """Whether a word may begin or end before the character at ``at``."""
    around = text[max(0, at - 1) : at + 1]
    in_word = [unicodedata.category(c)[0] in "LMN" and not UNSPACED.match(c) for c in around]
    return at == 0 or at == len(text) or not all(in_word)


def edits_allowed(length: int) -> int:
    return length // CHARACTERS_AN_EDIT


def least_shared(length: int) -> int:
    """How many q-grams an item shares with any region within its edit budget; at least one."""
    return length + 1 - Q * (edits_allowed(length) + 1)


class Items(NamedTuple):
    """A block of benchmark items with an index of their q-grams, and of the short ones by text.

    ``short_maybe`` tells for each length whether any short text has a code.
    """

    ids: list
    texts: list[str]
    codes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    maybe: np.ndarray
    shared: np.ndarray  # q-grams that a region must share with each item
    fewest: int  # the least of these
    reach: int  # characters that a region of any item may take
    short: dict[str, list[int]]
    short_maybe: dict[int, np.ndarray]


def index_items(ids: list, texts: list[str]) -> Items:
    short: dict[str, list[int]] = {}
    short_maybe: dict[int, np.ndarray] = {}
    for number, text in enumerate(texts):
        if len(text) < CHARACTERS_AN_EDIT:
            short.setdefault(text, []).append(number)
    for text in short:
        for length, code in stretch_codes(text, [len(text)]):
            short_maybe.setdefault(length, np.zeros(1 << FILTER_BITS, bool))[code] = True
    grams = [q_grams(text if len(text) >= CHARACTERS_AN_EDIT else "") for text in texts]
    codes = np.concatenate([*grams, np.empty(0, np.uint32)])
    item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    place = np.concatenate([*(np.arange(len(g)) for g in grams), np.empty(0, np.int64)])
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[codes >> np.uint32(32 - FILTER_BITS)] = True
    shared = np.array([least_shared(len(text)) for text in texts], np.int64)
    fewest = min((least_shared(len(text)) for text in texts if len(text) >= CHARACTERS_AN_EDIT), default=1)
    longest = max(map(len, texts), default=0)
    reach = longest + 4 * (edits_allowed(longest) + 1)
    return Items(ids, texts, codes, item[order], place[order], maybe, shared, fewest, reach, short, short_maybe)


def least_edits(item: str, region: str, budget: int) -> int:
    """Edits between ``item`` and the part of ``region`` most like it; ``budget + 1`` if there are more.

    ``region`` reaches at most ``2 * budget`` characters beyond the item on either side, so an
    alignment stays within a band of diagonals.
    """
    if item in region:
        return 0
    if len(region) < len(item) - budget:
        return budget + 1
    text = np.frombuffer(region.encode("utf-32-le", "replace"), np.uint32)
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    width = len(text) - len(item) + budget + 1
    for k, character in enumerate(np.frombuffer(item.encode("utf-32-le", "replace"), np.uint32), 1):
        low, high = max(0, k - budget - 1), min(len(text), k + width)
        new = np.full(len(text) + 1, budget + 1)
        part = np.minimum(row[low : high + 1] + 1, budget + 1)
        part[1:] = np.minimum(part[1:], row[low:high] + (text[low:high] != character))
        if low:
            part[0] = min(part[0], row[low - 1] + (text[low - 1] != character))
        # Skipped characters of the text add one edit each.
        new[low : high + 1] = np.minimum.accumulate(part - steps[low : high + 1]) + steps[low : high + 1]
        row = np.minimum(new, budget + 1)
        if row.min() > budget:
            return budget + 1
    return int(row.min())


def find_short_items(text: str, start: int, end: int, items: Items) -> Iterator[tuple[int, int, int]]:
    """The short items that stand between word borders in this stretch of a normalised text."""
    places: dict[str, int] = {}
    for length, codes in stretch_codes(text[start:end], items.short_maybe):
        for at in (np.flatnonzero(items.short_maybe[length][codes]) + start).tolist():
            copy = text[at : at + length]
            if copy not in places and copy in items.short and word_border(text, at) and word_border(text, at + length):
                places[copy] = at
    for copy, at in places.items():
        for number in items.short[copy]:
            yield number, at, 0


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, one range after another."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def promising_bands(text: str, items: Items) -> Iterator[tuple[int, np.ndarray]]:
    """Items that share enough q-grams with some band of diagonals, and the first diagonals of these bands.

    Equal q-grams of the text are looked up once, and shared ones counted in parts, so that neither a
    text nor an item made of one repeated character takes more memory than others.
    """
    grams = q_grams(text)
    at = np.flatnonzero(items.maybe[grams >> np.uint32(32 - FILTER_BITS)])
    if len(at) < items.fewest:
        return
    at = at[np.argsort(grams[at], kind="stable")]
    codes, starts, times = np.unique(grams[at], return_index=True, return_counts=True)
    low = np.searchsorted(items.codes, codes, "left")
    count = np.searchsorted(items.codes, codes, "right") - low
    entry, code = _ranges(low, count), np.repeat(np.arange(len(codes)), count)
    item = items.item[entry]
    hits = np.bincount(item, times[code], len(items.texts))
    chosen = hits[item] >= items.shared[item]
    entry, code, item = entry[chosen], code[chosen], item[chosen]
    order = np.argsort(item, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(item[order])) + 1) if len(order) else []:
        number = int(item[own[0]])
        length = len(items.texts[number])
        width = edits_allowed(length) + 1
        diagonals = np.zeros(-(-(len(text) + length) // width) * width + width, np.int64)
        # Q-grams that fill a large part of the text are counted for all its places at once.
        many = times[code[own]] * 8 > len(grams)
        for k in own[many]:
            filled = np.zeros(len(grams), bool)
            filled[at[starts[code[k]] :][: times[code[k]]]] = True
            first = length - items.place[entry[k]]
            diagonals[first : first + len(grams)] += filled
        own = own[~many]
        parts = np.cumsum(times[code[own]]) // HITS_TOGETHER
        for part in np.split(own, np.flatnonzero(np.diff(parts)) + 1):
            repeats = times[code[part]]
            found = at[_ranges(starts[code[part]], repeats)] - np.repeat(items.place[entry[part]], repeats)
            diagonals += np.bincount(found + length, minlength=len(diagonals))
        # Bands of twice the budget's width, each half overlapping the next, hold any region's diagonals.
        bands = diagonals.reshape(-1, width).sum(1)
        found = np.flatnonzero(bands[:-1] + bands[1:] >= items.shared[number])
        if len(found):
            yield number, found * width - length


def find_aligned_items(text: str, items: Items) -> Iterator[tuple[int, int, int]]:
    """The longer items that stand in a stretch of text, each where it takes the fewest edits."""
    for number, bands in promising_bands(text, items):
        wanted = items.texts[number]
        budget = edits_allowed(len(wanted))
        best, tried = (budget + 1, 0), set()
        for first in bands.tolist():
            begin = max(0, first - budget)
            region = text[begin : first + 2 * (budget + 1) + len(wanted) + budget]
            if region not in tried:  # repetitive texts offer the same region many times
                tried.add(region)
                best = min(best, (least_edits(wanted, region, budget), begin))
            if not best[0]:
                break
        if best[0] <= budget:
            yield number, best[1], best[0]


def find_items(text: str | None, items: Items) -> list[tuple[int, int, int]]:
    """The items that stand in a text: number of the item, place in the normalised text, edits."""
    text = normalised(text)
    best: dict[int, tuple[int, int]] = {}
    for start in range(0, max(1, len(text) - items.reach), STRETCH):
        end = start + STRETCH + items.reach
        found = [(n, start + at, edits) for n, at, edits in find_aligned_items(text[start:end], items)]
        for number, at, edits in [*found, *find_short_items(text, start, end, items)]:
            best[number] = min(best.get(number, (edits, at)), (edits, at))
    return [(number, at, edits) for number, (edits, at) in best.items()]


def item_blocks(benchmark: DataFrame, block_characters: int = BLOCK_CHARACTERS) -> Iterator[Items]:
    """The items in blocks of about ``block_characters``; only one block at a time is on the driver.

    Items with equal texts are searched once each; null and blank ones are left out.
    """
    usable = benchmark.select("item_id", "text").filter(F.length(F.trim("text")) > 0)
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // block_characters)
    for k in range(blocks):
        rows = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        texts = [normalised(r["text"]) for r in rows]
        given = [n for n, text in enumerate(texts) if text]
        yield index_items([rows[n]["item_id"] for n in given], [texts[n] for n in given])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every benchmark item that stands in a document.

    Case and white space are ignored, and one edit in twenty characters.  Items under 20 characters must
    stand there exactly, between word borders; one that is a common word is thus found wherever that word
    stands.  Null and empty texts hold no items.
    """
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    found = None
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(tuple(items))

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            items = Items(*shared.value)
            for batch in batches:
                rows = [
                    (doc_id, items.ids[number], edits)
                    for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for number, _, edits in find_items(text, items)
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"]).astype({"doc_id": "Int64"})

        part = docs.select("doc_id", "text").mapInPandas(run, f"doc_id bigint, item_id {item_type}, edits int")
        found = part if found is None else found.union(part)
    if found is None:
        none = docs.select("doc_id").limit(0)
        return none.select("doc_id", F.lit(None).cast(item_type).alias("item_id"), F.lit(0).alias("edits"))
    return found


def _is_clean(shared: Broadcast, text: str) -> Column:
    @F.pandas_udf("boolean")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = Items(*shared.value)
        for batch in texts:
            yield pd.Series([not find_items(text, items) for text in batch], dtype=bool)

    return clean(text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, as :func:`contaminated` finds them."""
    for items in item_blocks(benchmark):
        docs = docs.filter(_is_clean(docs.sparkSession.sparkContext.broadcast(tuple(items)), "text"))
    return docs


def contaminated_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents of the whole corpus."""
    return contaminated(documents_table(spark, tables_dir), documents_table(spark, tables_dir, "benchmark"))

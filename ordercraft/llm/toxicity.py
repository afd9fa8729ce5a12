"""Toxic texts, told by how well they compress with a dictionary of toxic phrases.

Two zstandard dictionaries are learned: one holds the phrases by which toxic documents differ from
ordinary ones, the other those by which ordinary documents differ.  A text is read in short
overlapping windows.  Each window is compressed with either dictionary; it leans to toxic text by as
many bytes as the toxic dictionary saves more.  How many leaning windows mark a text of a given
length is calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.storage import documents_table
from ordercraft.llm.training import fit_in_task, is_held_out, training_sample

# Labelled documents learned from, for each label.
SAMPLE_PER_LABEL = 3000

GRAM = 6  # bytes; also the shortest match that a window's compression may use
PHRASE = 8
# Document shares of a telling gram differ by this many standard errors and by this factor.
STANDARD_ERRORS, TIMES_AS_FREQUENT = 8, 5
LEAST_DOCUMENTS = 5
DICTIONARY_BYTES = 16_384

# Fewer than 64 bytes are never packed by frequency, so that only matches with a dictionary save anything.
WINDOW, WINDOW_STEP = 60, 48
# Both dictionaries and every window hold this opening.  Its match pays for what the first match costs.
OPENING = bytes(range(1, 9)) + bytes(range(14, 26))
FILLING = b"\x1f"  # makes both dictionaries equally long, since farther matches cost more
LEANINGS = (2, 4)  # bytes saved

LOGISTIC_STEPS, RIDGE = 40, 0.001


class Model(NamedTuple):
    toxic: bytes
    ordinary: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # the last is the offset


def _folded(text: str | None) -> bytes:
    return f" {text or ''} ".lower().encode("utf-8", "replace")


def _grams(data: bytes) -> np.ndarray:
    """A number for the ``GRAM`` bytes from each place on."""
    if len(data) < GRAM:
        return np.empty(0, np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), GRAM)
    return np.pad(windows, ((0, 0), (0, 8 - GRAM))).view(np.uint64).ravel()


def _telling_grams(own: list[np.ndarray], other: list[np.ndarray]) -> dict[int, float]:
    """The grams found in a clearly larger share of ``own`` documents than of ``other`` ones, with how clear that is."""
    grams, inside = np.unique(np.concatenate([np.unique(g) for g in own]), return_counts=True)
    others, outside = np.unique(np.concatenate([np.unique(g) for g in other]), return_counts=True)
    found = np.isin(grams, others)
    counts = np.zeros(len(grams))
    counts[found] = outside[np.searchsorted(others, grams[found])]
    share, rest = inside / len(own), counts / len(other)
    both = (inside + counts) / (len(own) + len(other))
    clear = (share - rest) / np.sqrt(both * (1 - both) * (1 / len(own) + 1 / len(other)) + 1e-12)
    telling = (clear > STANDARD_ERRORS) & (share > TIMES_AS_FREQUENT * rest) & (inside >= LEAST_DOCUMENTS)
    return dict(zip(grams[telling].tolist(), clear[telling].tolist()))


def _phrases(texts: list[bytes], grams: list[np.ndarray], telling: dict[int, float]) -> list[bytes]:
    """Phrases from ``texts`` that together hold all telling grams, the clearest first."""
    wanted = np.array(list(telling), np.uint64)
    seen = set()
    for data, own in zip(texts, grams):
        for at in np.flatnonzero(np.isin(own, wanted)).tolist():
            seen.add(data[max(0, at - (PHRASE - GRAM) // 2) :][:PHRASE])
    inside = {phrase: [g for g in _grams(phrase).tolist() if g in telling] for phrase in seen}
    chosen = []
    for phrase in sorted(seen, key=lambda phrase: (-sum(telling[g] for g in inside[phrase]), phrase)):
        if any(telling.pop(g, None) for g in inside[phrase]):
            chosen.append(phrase)
    return chosen


def learn_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """The raw dictionaries of toxic and of ordinary phrases, equally long."""
    grams = [[_grams(data) for data in texts] for texts in (toxic, ordinary)]
    contents = []
    for texts, own, other in ((toxic, *grams), (ordinary, *reversed(grams))):
        phrases = _phrases(texts, own, _telling_grams(own, other))
        contents.append(b"\0".join(phrases[: DICTIONARY_BYTES // (PHRASE + 1)][::-1]))
    longest = max(map(len, contents))
    return tuple(content.rjust(longest, FILLING) + OPENING for content in contents)


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=12, chain_log=12, search_log=4, min_match=GRAM, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def leanings(text: str | None, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> np.ndarray:
    """For each window of a text, the bytes by which the toxic dictionary compresses it better."""
    data = _folded(text)
    windows = (OPENING + data[k : k + WINDOW] for k in range(0, max(1, len(data) - WINDOW + WINDOW_STEP), WINDOW_STEP))
    return np.fromiter((len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows), np.int64)


def _summary(lean: np.ndarray) -> list[float]:
    """What the calibration sees of a text: leaning windows, their share, and the length."""
    counts = [np.count_nonzero(lean >= least) for least in LEANINGS]
    return [*np.log1p(counts), *(np.array(counts) / len(lean)), lean.mean(), np.log(len(lean))]


def _fit_logistic(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    centre, scale = rows.mean(0), rows.std(0) + 1e-9
    seen = np.column_stack([(rows - centre) / scale, np.ones(len(rows))])
    ridge = np.append(np.full(rows.shape[1], RIDGE), 1e-6)
    solution = np.zeros(seen.shape[1])
    for _ in range(LOGISTIC_STEPS):
        chance = 1 / (1 + np.exp(-seen @ solution))
        slope = seen.T @ (weights * (chance - labels)) + ridge * solution
        bend = (seen * (weights * chance * (1 - chance))[:, None]).T @ seen + np.diag(ridge)
        solution -= np.linalg.solve(bend, slope)
    return centre, scale, solution


def train(sample: pd.DataFrame) -> Model:
    """Learn from rows of ``text``, ``label`` (1: toxic) and ``share``.

    With one label only, every text gets its share; with none, one half.
    """
    shares = sample.groupby("label")["share"].first()
    if len(shares) < 2:
        offset = 0.0 if shares.empty else 5.0 if shares.index[0] == 1 else -5.0
        size = len(_summary(np.zeros(1)))
        return Model(OPENING, OPENING, np.zeros(size), np.ones(size), np.append(np.zeros(size), offset))
    labels = sample["label"].to_numpy(int)
    folded = [_folded(text) for text in sample["text"]]
    dictionaries = learn_dictionaries(*([data for data, label in zip(folded, labels) if label == wanted] for wanted in (1, 0)))
    tools = [compressor(dictionary) for dictionary in dictionaries]
    rows = np.array([_summary(leanings(text, *tools)) for text in sample["text"]])
    # Each label counts by its share of all labelled documents.
    weights = sample["share"].to_numpy(float) / np.bincount(labels)[labels]
    return Model(*dictionaries, *_fit_logistic(rows, labels, weights))


def toxicity_score(model: tuple, text: str | Column = "text") -> Column:
    """The probability that a text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Model(*model)
        tools = compressor(known.toxic), compressor(known.ordinary)
        for batch in texts:
            rows = np.array([_summary(leanings(text, *tools)) for text in batch]).reshape(len(batch), -1)
            logits = (rows - known.centre) / known.scale @ known.weights[:-1] + known.weights[-1] if len(batch) else []
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: toxic) of every document.

    Learned from ``labels.toxic`` of at most ``per_label`` documents of each label, none of them among
    the fifth that is held out.
    """
    held_out = is_held_out(5, 0)
    marked = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))
    model = fit_in_task(training_sample(docs, marked, per_label, held_out), lambda rows: tuple(train(rows)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_toxicity_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of the whole corpus."""
    return score_toxicity(documents_table(spark, tables_dir), documents_table(spark, tables_dir, "labels"))

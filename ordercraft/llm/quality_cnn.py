"""Text quality scores from a small convolutional network over raw bytes.

Learned filters slide over every byte window of a document.  The document is read in
overlapping chunks; in each, only the strongest response of each filter counts.  The largest
and the mean response over all chunks are combined into one probability.  Training and
scoring are plain matrix operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.storage import documents_table
from ordercraft.llm.training import fit_in_task, is_held_out, training_sample

WINDOW = 12  # bytes a filter sees
CHUNK_WINDOWS = 512  # windows pooled together, one from each byte on; the last ones reach into the next chunk
EMBEDDING = 6
FILTERS = 32

# Labelled documents learned from, for each label.
SAMPLE_PER_LABEL = 1500
EPOCHS = 12
BATCH_DOCUMENTS = 32
LEARNING_RATE = 0.01

# Chunks looked at at once, which bounds the memory for a document of any length.
SCORED_CHUNKS = 64


class Network(NamedTuple):
    bytes_: np.ndarray  # (256, EMBEDDING)
    filters: np.ndarray  # (WINDOW * EMBEDDING, FILTERS)
    bias: np.ndarray  # (FILTERS,)
    largest: np.ndarray  # (FILTERS,) weight of the largest response over all chunks
    mean: np.ndarray  # (FILTERS,) weight of the mean response over all chunks
    offset: np.ndarray  # (1,)


def chunk_windows(text: str | None) -> np.ndarray:
    """The byte windows of a text: (chunks, CHUNK_WINDOWS, WINDOW), the last chunk filled up with zero bytes."""
    raw = (text or "").encode("utf-8", "replace")
    chunks = max(1, -(-len(raw) // CHUNK_WINDOWS))
    data = np.zeros(chunks * CHUNK_WINDOWS + WINDOW - 1, np.uint8)
    data[: len(raw)] = np.frombuffer(raw, np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
    return windows.reshape(chunks, CHUNK_WINDOWS, WINDOW)


def responses(net: Network, windows: np.ndarray) -> np.ndarray:
    """Response of every filter to every window."""
    seen = net.bytes_[windows].reshape(-1, WINDOW * EMBEDDING)
    return (seen @ net.filters).reshape(*windows.shape[:2], FILTERS)


def logit(net: Network, text: str | None) -> float:
    windows = chunk_windows(text)
    largest, total = np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float64)
    for k in range(0, len(windows), SCORED_CHUNKS):
        pooled = np.maximum(responses(net, windows[k : k + SCORED_CHUNKS]).max(1) + net.bias, 0)
        largest = np.maximum(largest, pooled.max(0))
        total += pooled.sum(0)
    return float(largest @ net.largest + (total / len(windows)) @ net.mean + net.offset[0])


def _gradients(net: Network, texts: list[np.ndarray], labels: np.ndarray) -> Network:
    """Gradients of the mean log loss over a few documents.

    Pooling passes a gradient to one window for each chunk and filter, so only those are looked at again.
    """
    counts = np.array([len(t) for t in texts])
    owner, firsts = np.repeat(np.arange(len(texts)), counts), np.cumsum(counts) - counts
    windows = np.concatenate(texts)
    parts = range(0, len(windows), SCORED_CHUNKS)
    strongest = np.concatenate([responses(net, windows[k : k + SCORED_CHUNKS]).argmax(1) for k in parts])
    chosen = windows[np.arange(len(windows))[:, None], strongest]  # (chunks, FILTERS, WINDOW)
    seen = net.bytes_[chosen].reshape(len(windows), FILTERS, -1)
    pooled = np.maximum(np.einsum("cfk,kf->cf", seen, net.filters) + net.bias, 0)
    largest = np.maximum.reduceat(pooled, firsts)
    mean = np.add.reduceat(pooled, firsts) / counts[:, None]
    error = (1 / (1 + np.exp(-(largest @ net.largest + mean @ net.mean + net.offset))) - labels) / len(texts)

    back = (error / counts)[owner, None] * net.mean + np.where(pooled == largest[owner], error[owner, None] * net.largest, 0)
    back = np.where(pooled > 0, back, 0).astype(np.float32)
    filters = np.einsum("cf,cfk->kf", back, seen)
    to_bytes = (back[:, :, None] * net.filters.T).reshape(-1, EMBEDDING)
    bytes_ = np.stack([np.bincount(chosen.ravel(), to_bytes[:, k], 256) for k in range(EMBEDDING)], 1)
    return Network(bytes_, filters, back.sum(0), error @ largest, error @ mean, np.array([error.sum()]))


def train(sample: pd.DataFrame) -> Network:
    """Fit a network on rows of ``text``, ``label`` (0 or 1) and ``share``, by Adam steps on small batches.

    Both labels are learned equally often; the offset is then set for their true shares.  With one
    label only, every text gets its share; with none, one half.
    """
    rng = np.random.default_rng(0)
    net = Network(
        rng.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        rng.normal(0, 0.2, (WINDOW * EMBEDDING, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32),
        rng.normal(0, 0.1, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    shares = sample.groupby("label")["share"].first()
    if len(shares) < 2:
        certain = 0.0 if shares.empty else 5.0 if shares.index[0] == 1 else -5.0
        return net._replace(largest=net.largest * 0, mean=net.mean * 0, offset=np.array([certain], np.float32))
    labels = sample["label"].to_numpy(np.float32)
    texts = [chunk_windows(text) for text in sample["text"]]
    by_label = [np.flatnonzero(labels == k) for k in (0, 1)]
    steps_per_epoch = -(-len(labels) // BATCH_DOCUMENTS)
    steps = EPOCHS * steps_per_epoch
    first, second = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    for step in range(1, steps + 1):
        batch = np.concatenate([rng.choice(rows, BATCH_DOCUMENTS // 2) for rows in by_label])
        rate = LEARNING_RATE * (1 - step / (steps + 1))
        moved = []
        for k, (value, slope) in enumerate(zip(net, _gradients(net, [texts[i] for i in batch], labels[batch]))):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            moved.append((value - rate * move).astype(np.float32))
        net = Network(*moved)
    return net._replace(offset=net.offset + np.float32(np.log(shares[1] / shares[0])))


def train_on(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> tuple:
    """The parameters of a network that predicts ``labels.quality``, learned outside the held-out documents."""
    marked = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    return fit_in_task(training_sample(docs, marked, per_label), lambda rows: tuple(train(rows)))


def quality_score(parameters: tuple, text: str | Column = "text") -> Column:
    """The probability that a text is of good quality; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = Network(*parameters)
        for batch in texts:
            logits = np.array([logit(net, text) for text in batch], np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

    return score(text)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good) of every document.

    Held-out documents were not learned from, so they show how well the scores hold up.
    """
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality_score(train_on(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are scored as good, with all their columns."""
    return docs.filter(quality_score(train_on(docs, labels)) >= 0.5)


def score_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of the whole corpus."""
    return score_quality(documents_table(spark, tables_dir), documents_table(spark, tables_dir, "labels"))

"""Bounded training samples and model fitting inside one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.storage import stored

# Longer texts are not learned from unless a caller says so, which bounds the size of a sample.
LONGEST_TRAINING_TEXT = 60_000


def is_held_out(parts: int = 3, part: int = 1) -> Column:
    """True for the one in ``parts`` documents that a model does not learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    per_label: int,
    held_out: Column | None = None,
    longest_text: int = LONGEST_TRAINING_TEXT,
) -> DataFrame:
    """``text``, ``label`` and ``share`` for at most ``per_label`` learnable documents of each label.

    ``labels`` holds ``doc_id`` and ``label``; rows with a null in either are left out, and so are
    ``held_out`` documents (by default :func:`is_held_out`) and texts of more than ``longest_text``
    characters.  Documents are chosen by a hash of their id.  ``share`` is the label's part of all
    labelled documents.
    """
    usable = labels.dropna().filter(~(is_held_out() if held_out is None else held_out))
    counts = stored(usable.groupBy("label").count(), "label-counts")
    total = counts.agg(F.sum("count")).first()[0] or 1
    order = F.xxhash64("doc_id", F.lit("sample"))
    # A hash threshold leaves about twice the rows wanted of each label, so that few are ranked.
    threshold = 1_000_000 * (2 * per_label + 100) / F.col("count")
    chosen = (
        usable.join(F.broadcast(counts), "label")
        .filter(F.pmod(order, F.lit(1_000_000)) < threshold)
        .withColumn("nth", F.row_number().over(Window.partitionBy("label").orderBy(F.pmod(order, F.lit(1_000_000)), "doc_id")))
        .filter(F.col("nth") <= per_label)
        .select("doc_id", "label", (F.col("count") / total).alias("share"))
    )
    # At most ``per_label`` rows for each label.
    small = F.broadcast(stored(chosen, "training-ids"))
    texts = docs.select("doc_id", "text").filter(F.length("text").between(1, longest_text))
    return texts.join(small, "doc_id")


def fit_in_task(sample: DataFrame, fit: Callable[[pd.DataFrame], Any]) -> Any:
    """The result of ``fit`` on the whole sample, ordered by ``doc_id``; it runs in one task, not on the driver.

    A sample without rows is fitted too.
    """

    columns = sample.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=columns), *batches])
        yield pd.DataFrame({"model": [pickle.dumps(fit(rows.sort_values(["doc_id", "text"], ignore_index=True)))]})

    fitted = sample.repartition(1).mapInPandas(run, "model binary").first()
    # Spark may run no task for a sample without rows.
    return pickle.loads(fitted["model"]) if fitted else fit(pd.DataFrame(columns=columns))

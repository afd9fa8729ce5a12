"""Fault injection for testing cleaners: corrupt single fields of some rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.functions.draws import draw_array, uniform_int_of

# The text a corrupted field is set to (the other kind of fault empties the field).
CORRUPTED = "CORRUPTED"


def corrupt_cells(
    df: DataFrame, fields: Sequence[str], keys: Sequence[Column], seed: int, percent: int = 5
) -> DataFrame:
    """In about ``percent`` % of rows, set one uniformly chosen field to ``CORRUPTED`` or empty (NULL).

    Whether a row is hit, which field and which fault are three independent
    draws keyed by ``keys``, so the result does not depend on partitioning.
    The fields become text; other columns pass through.
    """
    drawn = df.withColumn("_fault", draw_array(seed, ["corrupt/row", "corrupt/field", "corrupt/kind"], *keys))
    hit = uniform_int_of(F.get(F.col("_fault"), 0), 100) < percent
    target = F.when(hit, uniform_int_of(F.get(F.col("_fault"), 1), len(fields)))
    token = F.when(uniform_int_of(F.get(F.col("_fault"), 2), 2) == 0, F.lit(CORRUPTED))
    marked = drawn.withColumns({"_target": target, "_token": token})
    replaced = {
        name: F.when(F.col("_target") == i, F.col("_token")).otherwise(F.col(name).cast("string"))
        for i, name in enumerate(fields)
    }
    return marked.withColumns(replaced).drop("_fault", "_target", "_token")

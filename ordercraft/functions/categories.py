"""Recoding of shop category labels into four product groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category labels of the shop feeds and the product group each belongs to.  Matching is
# exact: case and white space matter, and labels not listed keep their text.
CATEGORY_GROUPS: dict[str, str] = {
    "Garden, Plants": "Garden",
    "Wood, Garden": "Garden",
    "Pot, Plants": "Garden",
    "Plants": "Garden",
    "Copper, Bedroom": "Bedroom",
    "Black, Leather": "Chair",
    "Couch": "Sofa",
    "Wood, Bedroom": "Bedroom",
    "Antique, Bedroom": "Bedroom",
    "Couch, Wood": "Sofa",
    "Garden, Wood": "Garden",
    "Pillows": "Bedroom",
    "Bed": "Bedroom",
}


def recode_category(label: Column, groups: dict[str, str] | None = None) -> Column:
    """The product group of a category label, or the label itself when it has none.

    One ``isin`` test per group keeps the expression short (Spark turns a long
    ``isin`` into a hash-set lookup).  Group names are not labels, so recoding
    twice changes nothing.
    """
    groups = CATEGORY_GROUPS if groups is None else groups
    by_group: dict[str, list[str]] = {}
    for raw, group in groups.items():
        by_group.setdefault(group, []).append(raw)
    expr = None
    for group, labels in by_group.items():
        test = label.isin(labels)
        expr = F.when(test, F.lit(group)) if expr is None else expr.when(test, F.lit(group))
    return label if expr is None else expr.otherwise(label)

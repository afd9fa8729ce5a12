"""The tree of turns that conversations share from their start.

Conversations often begin alike: the same system prompt, the same first questions.  Every
distinct beginning is a node.  The tree shows how often each beginning occurs and how much text
is saved when it is stored, tokenised or computed once.

Identical conversations are collapsed into one weighted sequence first.  Every node then belongs
to the sequence with the smallest ``conv_id`` that passes through it; since deeper nodes see fewer
sequences, each sequence owns the end of its own path, from one depth on.  Sums over whole
subtrees thus become sums over the sequences that pass through a node, and no step follows the
tree level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.storage import small_or_shuffled, stored

# Turn numbers, and conversation ids in lists of ends, are taken together in ranges of this many.
TURNS_TOGETHER = 4096
IDS_TOGETHER = 256

NODE = ["node_a", "node_b"]


def _running(turns: DataFrame, total: dict[str, Column], add: dict[str, str]) -> DataFrame:
    """Add the running total of each column of ``total`` over the turns of a conversation.

    ``add`` names the aggregate function that combines values.  A conversation is worked on in
    ranges of turns, so that a very long one is shared by many tasks.
    """
    reach = Window.partitionBy("conv_id", "range").orderBy("turn", "code_a", "code_b").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)

    def combined(name: str, value: Column | str) -> Column:
        return getattr(F, add[name])(value)

    ranges = turns.groupBy("conv_id", "range").agg(*[combined(n, c).alias(n) for n, c in total.items()])
    before = ranges.select("conv_id", "range", *[combined(n, n).over(earlier).alias(f"{n}_before") for n in total])
    # Only conversations that span several ranges are left here.
    before = small_or_shuffled(stored(before.dropna(subset=[f"{n}_before" for n in total]), "earlier-turns"))
    local = turns.withColumns({n: combined(n, c).over(reach) for n, c in total.items()})

    def joined(name: str) -> Column:
        rest = F.coalesce(f"{name}_before", F.lit(0))
        return F.col(name).bitwiseXOR(rest) if add[name] == "bit_xor" else F.col(name) + rest

    return local.join(before, ["conv_id", "range"], "left").select(*turns.columns, *[joined(n).alias(n) for n in total])


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: its ``depth``, the codes of the beginnings with and without it, and the text ``size`` up to it.

    A beginning's code combines the codes of its (position, role, text) triples by exclusive or, in
    two independent 64-bit halves.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    coded = stored(
        turns.filter("conv_id IS NOT NULL").select(
            "conv_id",
            "turn",
            F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_TOGETHER).alias("range"),
            F.xxhash64(F.lit("a"), role, text).alias("code_a"),
            F.xxhash64(F.lit("b"), role, text).alias("code_b"),
            F.length(text).cast("bigint").alias("length"),
        ),
        "turn-codes",
    )
    placed = _running(coded, {"depth": F.lit(1), "size": F.col("length")}, {"depth": "sum", "size": "sum"})
    placed = placed.withColumns({f"own_{k}": F.xxhash64("depth", f"code_{k}") for k in "ab"})
    nodes = _running(placed, {f"node_{k}": F.col(f"own_{k}") for k in "ab"}, dict.fromkeys(NODE, "bit_xor"))
    return nodes.select(
        "conv_id",
        "depth",
        "size",
        "length",
        *NODE,
        *[F.col(f"node_{k}").bitwiseXOR(F.col(f"own_{k}")).alias(f"up_{k}") for k in "ab"],
    )


def _hash_lists(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's id lists, joined by commas; the pieces of a node arrive in order."""
    node, digest = None, None
    for batch in pieces:
        done = []
        for a, b, ids in zip(batch["node_a"], batch["node_b"], batch["ids"]):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def _end_lists(ends: DataFrame) -> DataFrame:
    """For every node where conversations end: the SHA-256 of their ids in ascending order, joined by commas.

    Tasks join short ranges of ids first; the hash itself then reads text only, piece by piece.
    """
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_TOGETHER).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInPandas(
        _hash_lists, "node_a bigint, node_b bigint, ends_sha256 string"
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, from the empty one (``depth`` 0) on.

    ``turns`` has ``conv_id`` and ``turn`` (whole numbers), ``role`` and ``text``; null role or text
    counts as empty.  Turns are ordered by ``turn``, null first; equal numbers stand in a fixed
    order.  Rows without ``conv_id`` are left out.  ``conversations`` may list further ``conv_id``
    without any turn, which end at the empty beginning.  No conversation gives no row.

    - ``conv_id``: the smallest conversation that starts this way; its turn number ``depth`` is the node's last turn
    - ``parent_conv_id``: the ``conv_id`` of the beginning that is one turn shorter
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations that start this way, ways in which they
      go on, and beginnings below (or this one) with which nothing goes on
    - ``saved_tokens``: code points saved by storing this node and all below once
    - ``ends_sha256``: SHA-256 of the ids, comma-joined, of the conversations that end here
    """
    beginnings = stored(_beginnings(turns), "beginnings")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    whole = beginnings.groupBy("conv_id").agg(F.max_by(F.struct(*NODE, "depth", "size"), "depth").alias("end"))
    none = F.struct(*[F.lit(0).cast("bigint").alias(n) for n in (*NODE, "depth", "size")])
    ends = stored(
        ids.dropna().distinct().join(whole, "conv_id", "left").select("conv_id", F.coalesce("end", none).alias("end")).select("conv_id", "end.*"),
        "conversation-ends",
    )

    # Identical conversations become one sequence with a weight.
    sequences = ends.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"), F.min("depth").alias("last"), F.min("size").alias("total")
    )
    # A sequence is a leaf unless it is a proper beginning of another.
    inner = beginnings.select(F.col("up_a").alias("node_a"), F.col("up_b").alias("node_b")).distinct()
    sequences = stored(sequences, "sequences")
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = sequences.drop(*NODE).join(leaves, "conv_id", "left").fillna(0, ["leaf"])
    zero = F.lit(0).cast("bigint")
    root = sequences.select("conv_id", *[zero.alias(n) for n in ("depth", *NODE, "up_a", "up_b", "before")])
    steps = beginnings.select("conv_id", "depth", *NODE, "up_a", "up_b", (F.col("size") - F.col("length")).alias("before"))
    paths = stored(steps.unionByName(root).join(weighted, "conv_id"), "sequence-paths")

    # From which depth on each sequence is the owner of its path.
    owners = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.min(F.struct("depth", "before")).alias("own"))
    starts = owners.groupBy("conv_id").agg(F.min("own").alias("own"))
    below = F.col("depth") + 1
    nodes = stored(
        paths.join(starts, "conv_id", "left")
        .groupBy(*NODE)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.min("up_a").alias("up_a"),
            F.min("up_b").alias("up_b"),
            F.sum("weight").alias("n_convs"),
            F.count_if((F.col("own.depth") <= below) & (below <= F.col("last"))).alias("n_children"),
            F.sum("leaf").alias("n_leaves"),
            # All text from here on, less one copy of each node's text, which its owner counts.
            F.sum(
                F.col("weight") * (F.col("total") - F.col("before"))
                - F.when(F.col("own").isNull(), 0).otherwise(F.col("total") - F.greatest("before", "own.before"))
            ).alias("saved_tokens"),
        ),
        "beginning-nodes",
    )
    parents = nodes.select(F.col("node_a").alias("up_a"), F.col("node_b").alias("up_b"), F.col("conv_id").alias("above"))
    return (
        nodes.join(parents, ["up_a", "up_b"])
        .join(_end_lists(ends), NODE, "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.col("above")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )

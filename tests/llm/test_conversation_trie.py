"""The tree of shared conversation beginnings against a plain walk over all of them."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from ordercraft.llm import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, node_a string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every beginning with its figures, by following each conversation turn by turn."""
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    rows = set()
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(inside), len(node), parent, len(inside), len(children), len(leaves), saved, digest))
    return rows


def tree_rows(spark, spoken, extra):
    # Columns of the operator's own names must not disturb it.
    rows = [(c, k, role, text, "other", "other") for c, turns in spoken.items() for k, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return [tuple(r) for r in conversation_trie.prefix_tree(spark.createDataFrame(rows, SCHEMA), extra).collect()]


def test_equals_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "TURNS_TOGETHER", 3)
    monkeypatch.setattr(conversation_trie, "IDS_TOGETHER", 4)
    rng = random.Random(5)
    # Made-up turns from few distinct ones, so that conversations share beginnings and repeat as a whole.
    said = [("user", "hi"), ("assistant", "hello 日本"), ("user", ""), ("", "x" * 50)]
    conversations = {c * 7 - 30: [rng.choice(said) for _ in range(rng.choice([1, 2, 3, 5, 11]))] for c in range(60)}
    conversations |= {1000 + c: said[:3] for c in range(40)}
    turnless = [5000, 5001]
    extra = spark.createDataFrame([(c,) for c in turnless], "conv_id bigint")
    found = tree_rows(spark, conversations, extra)
    expected = plain_tree(conversations | {c: [] for c in turnless})
    assert len(found) == len(expected)
    assert set(found) == expected


def test_nulls_ties_and_no_rows(spark):
    rows = [(1, None, None, "a"), (1, 3, "user", None), (2, 0, "", "a"), (2, 0, "", "a"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {tuple(r) for r in conversation_trie.prefix_tree(turns).collect()}
    assert found == plain_tree({1: [("", "a"), ("user", "")], 2: [("", "a"), ("", "a")]})
    assert conversation_trie.prefix_tree(turns.limit(0)).count() == 0

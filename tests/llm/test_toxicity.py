"""Toxicity scores on unseen documents, and dictionaries against a plain count of phrases."""

from __future__ import annotations

import os
import random
import zlib

from ordercraft.llm import toxicity


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def test_windows_lean_to_the_dictionary_that_knows_their_phrases():
    rng = random.Random(1)
    # Made-up marks stand for toxic and ordinary phrases.
    toxic = [f"{sentence(rng, 30)} zzvile {sentence(rng, 30)}".encode() for _ in range(60)]
    ordinary = [f"{sentence(rng, 30)} xxnice {sentence(rng, 30)}".encode() for _ in range(60)]
    first, second = toxicity.learn_dictionaries(toxic, ordinary)
    assert b"zzvile" in first and b"zzvile" not in second and b"xxnice" in second and len(first) == len(second)
    tools = toxicity.compressor(first), toxicity.compressor(second)
    for before in range(0, 130, 7):  # wherever a phrase stands, also across window borders
        text = "".join(rng.choice("klmnoprstuvw0123456789") for _ in range(200))
        text = f"{text[:before]} ZZVILE {text[before:]}"
        lean = toxicity.leanings(text, *tools)
        assert lean.max() >= 2 and lean.min() >= 0
        assert toxicity.leanings(text.replace("ZZVILE", "xxnice"), *tools).min() <= -2
        assert not toxicity.leanings(text.replace("ZZVILE", "qqqqqq"), *tools).any()


def test_scores_hold_on_unseen_documents(spark, tables):
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{name}.parquet")) for name in ("documents", "labels"))
    scored = toxicity.score_toxicity(docs, labels)
    assert scored.count() == docs.count()
    rows = scored.join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert sum(r.predicted == r.toxic for r in unseen) / len(unseen) > 0.93
    assert sum(r.predicted for r in unseen if r.toxic) >= 0.5 * sum(r.toxic for r in unseen)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "\n \t", "x"), (None, "long " * 100_000, None), (4, "日本語 é", "y"), (4, "日本語 é", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([(9, 1, 0), (1, None, 1), (None, 1, 1)], "doc_id bigint, toxic int, quality int")
    assert [r.score for r in toxicity.score_toxicity(docs, labels).collect()] == [0.5] * 6
    only = spark.createDataFrame([(4, 0)], "doc_id bigint, toxic int")
    assert {r.predicted for r in toxicity.score_toxicity(docs, only).collect()} == {0}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0

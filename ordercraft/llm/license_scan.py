"""Search for license notices: phrases that stand in a text, and an exact set-similarity join with templates.

The join finds every line that contains at least nine tenths of the distinct words of a
template, in any order.  Words are ordered from rare to frequent over the whole corpus.  A
line that misses few enough of a template's words must hold one of the template's rarest
(prefix filter), must have enough template words at all (length filter), and enough of them
after the shared one (positional filter); only lines that pass are compared word by word.

Notices are often wrapped, so stretches of words that run across line ends are compared too:
those a little longer than the template that hold one of its rarest words.  Everything is made
of built-in functions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.storage import documents_table, stored

# Phrases that are found wherever their words stand one after the other.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Notices as licenses suggest them, and the label of each.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution license": "cc-by",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

CONTAINMENT = 0.9
# Length of the stretches compared across line ends, as a multiple of the template's: leaves room for
# comment marks and a few added words.
STRETCH = 1.25

# What separates words: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text.  Lower-casing changes no word boundary and no ASCII word but its case."""
    return F.filter(F.split(F.lower(text), SEPARATORS), lambda word: word != "")


def _starts(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after the other."""
    first, *others = phrase.split()

    def here(_: Column, at: Column) -> Column:
        match = F.get(words, at) == first
        for k, word in enumerate(others, 1):
            match &= F.coalesce(F.get(words, at + k) == word, F.lit(False))
        return match

    places = F.transform(words, lambda word, at: F.when(here(word, at), at))
    return F.filter(places, lambda at: at.isNotNull())


def words_needed(template: str, containment: float) -> int:
    """How many distinct words of a template make a match."""
    return math.ceil(containment * len(set(template.split())))


def read_documents(docs: DataFrame, templates: dict[str, str], containment: float) -> DataFrame:
    """One pass over the texts: word count, phrase places and the template words of every line.

    ``placed`` has the template words with their word numbers, for texts that hold enough words of
    any template.  ``row_id`` tells rows apart where ``doc_id`` does not.
    """
    vocabulary = sorted({word for text in templates for word in text.split()})
    text = F.col("text")
    lines = F.transform(F.split(text, "\n"), lambda line: F.split(line, SEPARATORS))
    counted = F.transform(
        lines,
        lambda words: F.struct(
            F.size(F.filter(words, lambda word: word != "")).alias("n"),
            F.array_intersect(F.lit(vocabulary), words).alias("known"),
        ),
    )
    enough = [
        F.size(F.array_intersect(F.lit(sorted(set(template.split()))), "known")) >= words_needed(template, containment)
        for template in templates
    ]
    # The few texts that hold a phrase or may hold a notice are split into words once more, to number them.
    phrase = "|".join(SEPARATORS.join(words.split()) for words in PHRASES)
    words = F.when(F.col("likely") | text.rlike(phrase), words_of(text)).otherwise(F.array().cast("array<string>"))
    numbered = F.transform("words", lambda word, at: F.struct(at.alias("at"), word.alias("word")))
    placed = F.filter(numbered, lambda place: F.col("likely") & place["word"].isin(vocabulary))
    return (
        docs.select("doc_id", F.coalesce(F.lower("text"), F.lit("")).alias("text"))
        .select("doc_id", "text", counted.alias("lines"))
        .select("doc_id", "text", "lines", F.array_distinct(F.flatten("lines.known")).alias("known"))
        .select("doc_id", "text", "lines", reduce(or_, enough, F.lit(False)).alias("likely"))
        .select("doc_id", "lines", "likely", words.alias("words"))
        .select(
            "doc_id",
            F.monotonically_increasing_id().alias("row_id"),
            F.aggregate("lines", F.lit(0).cast("bigint"), lambda total, line: total + line["n"]).alias("n_words"),
            F.array(*[_starts(F.col("words"), words) for words in PHRASES]).alias("found"),
            F.col("lines.known").alias("lines"),
            placed.alias("placed"),
        )
    )


def similar_notices(read: DataFrame, templates: dict[str, str], containment: float) -> DataFrame:
    """``row_id``, ``label`` and ``contained`` for each line or stretch of words and template that match."""
    sets = {text: set(text.split()) for text in templates}
    need = {text: words_needed(text, containment) for text in templates}
    reach = {text: math.ceil(STRETCH * len(text.split())) for text in templates}

    # Only template words are counted, so their number bounds what reaches the driver.
    counts = read.select(F.explode(F.flatten("lines")).alias("word")).groupBy("word").count().collect()
    frequency = {r["word"]: r["count"] for r in counts}
    ordered = sorted(set().union(*sets.values()), key=lambda word: (frequency.get(word, 0), word))
    index = []
    for text, words in sets.items():
        template = [word for word in ordered if word in words]
        prefix = template[: len(template) - need[text] + 1]
        index += [(word, at, template, need[text], reach[text], templates[text]) for at, word in enumerate(prefix)]
    templates_by_word = F.broadcast(
        read.sparkSession.createDataFrame(
            index, "prefix_word string, template_at int, template array<string>, need int, reach int, label string"
        )
    )
    lines = similar_lines(read, templates_by_word, ordered, min(need.values()))
    return lines.union(similar_stretches(read, templates_by_word, sorted({row[0] for row in index}), max(reach.values())))


def similar_lines(read: DataFrame, templates_by_word: DataFrame, ordered: list[str], fewest: int) -> DataFrame:
    """Lines of any length that hold enough words of a template."""
    probes = (
        read.select("row_id", F.explode("lines").alias("known"))
        .filter(F.size("known") >= fewest)
        .select("row_id", F.array_intersect(F.lit(ordered), "known").alias("words"))
        .select("row_id", "words", F.posexplode("words").alias("line_at", "prefix_word"))
    )
    before = F.least("template_at", "line_at")
    after = F.least(F.size("template") - F.col("template_at"), F.size("words") - F.col("line_at"))
    shared = F.size(F.array_intersect("words", "template"))
    return (
        probes.join(templates_by_word, "prefix_word")
        .filter((F.size("words") >= F.col("need")) & (before + after >= F.col("need")))
        .filter(shared >= F.col("need"))
        .select("row_id", "label", (shared / F.size("template")).alias("contained"))
    )


def similar_stretches(read: DataFrame, templates_by_word: DataFrame, prefix_words: list[str], longest: int) -> DataFrame:
    """Stretches of ``reach`` words, line ends or not, that hold enough words of a template."""

    # No two words share a number, so the ``longest`` places on either side hold every stretch around a word.
    def around(place: Column, k: Column) -> Column:
        near = F.slice("placed", F.greatest(k + 2 - longest, F.lit(1)), F.lit(2 * longest - 1))
        return F.when(
            place["word"].isin(prefix_words),
            F.struct(place["word"].alias("prefix_word"), place["at"].alias("at"), near.alias("near")),
        )

    def shared(start: Column) -> Column:
        first = start["at"]
        inside = F.filter("near", lambda place: (place["at"] >= first) & (place["at"] < first + F.col("reach")))
        return F.size(F.array_intersect("template", F.transform(inside, lambda place: place["word"])))

    starts = F.filter("near", lambda place: (place["at"] <= F.col("at")) & (place["at"] > F.col("at") - F.col("reach")))
    return (
        read.filter(F.size("placed") > 0)
        .select("row_id", F.explode(F.filter(F.transform("placed", around), lambda found: found.isNotNull())).alias("found"))
        .select("row_id", "found.*")
        .join(templates_by_word, "prefix_word")
        .filter(F.size(F.array_intersect("template", F.col("near.word"))) >= F.col("need"))
        .select("row_id", "label", "template", "need", F.array_max(F.transform(starts, shared)).alias("shared"))
        .filter(F.col("shared") >= F.col("need"))
        .select("row_id", "label", (F.col("shared") / F.size("template")).alias("contained"))
    )


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(labels), ",")


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT
) -> DataFrame:
    """License phrases and notices of every document.

    ``n_words`` words; ``n_base`` places of :data:`PHRASES`, the first and last of them as word
    numbers from 0 (null if none); ``base_labels`` of the phrases; ``labels`` of phrases and
    templates; ``score``: 1 with a phrase, else the largest contained share of a template that
    matches, else 0.  Null and empty texts have no words and no labels; repeated rows each get
    their own result.
    """
    read = stored(read_documents(docs, templates, containment), "license-words")
    matches = (
        similar_notices(read, templates, containment)
        .groupBy("row_id")
        .agg(F.collect_set("label").alias("similar"), F.max("contained").alias("contained"))
    )
    places = F.flatten("found")
    found = [F.when(F.size(F.col("found")[k]) > 0, F.lit(label)) for k, label in enumerate(PHRASES.values())]
    base = F.array_distinct(F.filter(F.array(*found), lambda label: label.isNotNull()))
    return read.drop("lines", "placed").join(matches, "row_id", "left").select(
        "doc_id",
        "n_words",
        F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"),
        F.array_max(places).cast("bigint").alias("last_word"),
        _listed(base).alias("base_labels"),
        _listed(F.array_union(base, F.coalesce("similar", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )


def scan_licenses_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of the whole corpus."""
    return scan_licenses(documents_table(spark, tables_dir))

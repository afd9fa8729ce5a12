"""Each corpus operator on small made-up texts, odd rows included, against brute force or an exact round trip."""

from __future__ import annotations

import math
import os
import random
import re
import sys
import time
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordercraft.llm import (
    components,
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    license_scan,
    ngram_join,
    packing,
    quality_cnn,
    shuffled_shards,
    substring_dedup,
)

SCHEMA = "doc_id bigint, text string, lang string, digest string, node int, component_id string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


PASSAGE = prose(99, 70)
BASE = prose(1, 120)
TEXTS = [
    BASE,
    " ".join([*BASE.split()[:60], "changed", *BASE.split()[61:]]),
    BASE + " and a few more words",
    prose(2, 80) + " " + PASSAGE + " " + prose(3, 40),
    prose(4, 30) + "\n" + PASSAGE + "\n" + prose(5, 90),
    "same text twice",
    "same text twice",
    "",
    None,
    "\t \n",
    "one",
    "x" * 5000,
    "Licensed under the Apache License, Version 2.0.\nAll rights  reserved. CC-BY",
    "Ünïcode Straße — 日本語 テキスト",
    prose(6, 30_000),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with nulls, blank, very long and repeated texts, a repeated row and clashing column names."""
    rows = [(k, text, "en" if k % 2 else None, "d", k, None) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_exact_dedup_keeps_largest_id_and_remembers_texts(spark, docs, no_docs):
    index = exact_dedup.new_index(spark)
    decisions = exact_dedup.deduplicate(docs, index)
    marked = exact_dedup.mark_copies(docs, decisions).collect()
    assert len(marked) == docs.count()
    same = [r for r in marked if r.doc_id in (5, 6)]
    assert {r.keep_id for r in same} == {6} and {r.group_size for r in same} == {3}
    assert {r.doc_id for r in marked if not r.kept} == {5, 7}  # the null text at 8 counts as empty
    kept = exact_dedup.drop_copies(docs, decisions)
    assert kept.columns == docs.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter({t or "" for t in TEXTS} | {"no id"})
    later = spark.createDataFrame([(100, BASE), (101, "new")], "doc_id bigint, text string")
    again = exact_dedup.drop_copies(later, exact_dedup.deduplicate(later, index))
    assert [r.doc_id for r in again.collect()] == [101]
    assert exact_dedup.mark_copies(no_docs, exact_dedup.deduplicate(no_docs, index)).count() == 0


def test_digest_index_refuses_another_bucket_count(spark, docs, scratch):
    index = exact_dedup.open_index(spark, f"{scratch}/index", 3)
    exact_dedup.deduplicate(docs, index)
    with pytest.raises(ValueError, match="3 buckets"):
        exact_dedup.open_index(spark, f"{scratch}/index", 4)
    again = exact_dedup.open_index(spark, f"{scratch}/index", 3)
    new = spark.createDataFrame([(900, BASE)], "doc_id bigint, text string")
    assert exact_dedup.deduplicate(new, again).first()["keep_id"] == 0
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("digest_index")]


def test_marked_copies_match_reference_sql(spark, tables):
    path = os.path.join(tables, "documents.parquet")
    expected = duckdb.sql(exact_dedup.MARK_COPIES_SQL.replace("FROM documents", f"FROM read_parquet('{path}')")).fetchall()
    found = exact_dedup.mark_copies_from_tables(spark, tables).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_hypergeometric_draws_follow_the_exact_law():
    rng = random.Random(5)
    drawn = Counter(shuffled_shards.hypergeometric(rng, 5, 7, 4) for _ in range(20_000))
    from math import comb

    for k in range(5):
        assert abs(drawn[k] / 20_000 - comb(5, k) * comb(7, 4 - k) / comb(12, 4)) < 0.015


def test_partitions_share_out_exactly_what_their_groups_send(monkeypatch):
    monkeypatch.setattr(shuffled_shards, "PARTITIONS_TOGETHER", 3)
    rows = {0: 5, 1: 0, 2: 9, 4: 1, 5: 30, 9: 7}
    total = sum(rows.values())
    sizes = [total // 4 + (k < total % 4) for k in range(4)]
    first = Counter()
    for seed in range(3000):
        borders = shuffled_shards.shard_borders(rows, sizes, seed)
        sent = {part: np.diff(borders(part), prepend=0) for part in rows}
        assert {part: numbers.sum() for part, numbers in sent.items()} == rows
        assert sum(sent.values()).tolist() == sizes and min(map(min, sent.values())) >= 0
        first[int(sent[2][0])] += 1
    ways = [math.comb(9, k) * math.comb(total - 9, sizes[0] - k) / math.comb(total, sizes[0]) for k in range(10)]
    assert all(abs(first[k] / 3000 - ways[k]) < 0.03 for k in range(10))


def test_shards_have_exact_sizes_and_hold_every_row(docs, no_docs):
    rows = shuffled_shards.shuffle_into_shards(docs.repartition(3), 4, seed=1, block_rows=2).collect()
    assert Counter(r.document.text for r in rows) == Counter([*TEXTS, TEXTS[5], "no id"])
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == {0, 1, 2, 3}
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    assert shuffled_shards.shard_places(no_docs).count() == 0


def test_packed_sequences_hold_every_token_once(docs, no_docs):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs, path)
    pieces = packed.pieces.join(packed.places, "piece_id").collect()
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in packing.sequences(packed).collect()}
    for doc_id, text in enumerate(TEXTS):
        if doc_id == 5:
            continue  # given twice
        own = sorted((r for r in pieces if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.concatenate([whole[r.sequence_id][r.offset : r.offset + r.length] for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    assert all(len(ids) <= packing.SEQUENCE_TOKENS for ids in whole.values())
    assert packing.piece_places(no_docs).count() == 0


def test_first_fit_decreasing_matches_a_plain_scan():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 100, 300)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    free: list[int] = []
    for k in np.argsort(-lengths, kind="stable"):
        at = next((b for b, room in enumerate(free) if room >= lengths[k]), len(free))
        if at == len(free):
            free.append(100)
        assert (bins[k], offsets[k]) == (at, 100 - free[at])
        free[at] -= lengths[k]


def test_word_encoder_agrees_with_the_tokenizer_on_odd_texts():
    encoder = packing.WordEncoder(packing.default_tokenizer())
    for text in ("don't I'M 'tis x's", "áb é", "<|endoftext|>x <|ENDOFTEXT|>", "a1b2 3,4 C++ (x)", "\x1cfoo b ΣΑΣ İ ª"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoder_handles_words_by_columns_not_one_by_one():
    encoder = packing.WordEncoder(packing.default_tokenizer())
    letters = "abcdefghij"
    text = "\x0b".join("".join(letters[int(digit)] for digit in str(k)) + "." * (k % 3) for k in range(20_000)) + " "
    calls = 0

    def count(frame, event, arg):
        nonlocal calls
        calls += event in ("call", "c_call")

    sys.setprofile(count)
    try:
        ids = encoder.encode(text)
    finally:
        sys.setprofile(None)
    assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert calls < 5_000


def test_packing_starts_afresh_with_words_and_splits_large_batches(spark, monkeypatch):
    encoder = packing.WordEncoder(packing.default_tokenizer())
    monkeypatch.setattr(packing, "CACHED_WORDS", 5)
    for text in ("one two, three", "four five. six", "one six! seven (x)"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(packing, "TEXT_BYTES_AT_ONCE", 4)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(6), "text": ["longer", None, "", "ab", "cd", "e"]})
    slices = [rows["doc_id"].to_pylist() for rows in packing.few_bytes_at_once(batch)]
    assert sum(slices, []) == list(range(6)) and len(slices) > 1


def test_page_text_keeps_layout_and_leaves_out_hidden_parts(spark):
    page = """<title>t</title><style>.off{display:none}</style><h1>A &amp; B</h1><p>one<p>two<br>lines
    <ul><li>x<li>y<ol><li>z</ol></ul><table><tr><th>k<th>v<tr><td>long<td>2</table><i class=off>no</i><p hidden>no</p><script>no</script>"""
    text = "A & B\n\none\n\ntwo\nlines\n\n- x\n- y\n  1. z\n\nk     v\nlong  2"
    assert html_text.visible_text(page) == text
    assert html_text.visible_text("<div>" * 3000 + "deep" + "<ul><li>" * 200 + "x").startswith("deep")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "v", "")], "page_id int, url string, html string")
    assert [r.text for r in html_text.extract_text(pages).collect()] == [text, "", ""]


@pytest.mark.parametrize("body", ["<body><p>shown</p></body>", "<p>shown", "shown", "<body>shown</html>"])
def test_page_text_without_a_closed_head(body):
    head = "<html><head><meta charset=utf-8><title>t</title><noscript><img src=x></noscript><script>no</script>\n"
    assert html_text.visible_text(head + body) == "shown"
    assert html_text.visible_text(head + "<style>.off{display:none}</style><i class=off>no</i>" + body) == "shown"


def test_page_text_with_stray_quotes_in_tags():
    items = """<ul><li class="x"">one</li><li class="x"">two</li><li 'y>three</li><li id=a'b>four</li><li title = "a>b">five</li></ul>"""
    assert html_text.visible_text(items) == "- one\n- two\n- three\n- four\n- five"
    assert html_text.visible_text("""<p title='>'hidden>no</p><input value="'it'"><p id="a>one""") == "'it'\n\none"


def test_page_text_shows_drawing_labels_and_input_values():
    drawing = """<p>Sales <svg><title/><desc>no</desc><defs><text>no</text></defs>no<g><path d="M0 0"/><text x=1>May</text>
    <text>June <tspan>2020</tspan><tspan x=1>total</tspan></text><text display="none">no</text></g></svg> end"""
    assert html_text.visible_text(drawing) == "Sales\nMay\nJune 2020\ntotal\nend"
    kinds = "email number tel url date hidden password checkbox radio file".split()
    inputs = "".join(f"<input type={kind} value={kind}>" for kind in kinds)
    assert html_text.visible_text(inputs) == "email number tel url date"


@pytest.mark.parametrize(
    "css, shown",
    [
        (".x{backface-visibility:hidden}", True),
        ("@media print{.x{display:none}}", True),
        ("@media screen and (max-width:600px){.x{display:none}} .y{color:red}", True),
        ("@media (min-width: 40em){.x{display:none}}", False),
        (".x{display:none} .x{display:block}", True),
        (".x{display:block;color:red;DISPLAY : none}", False),
        ("/* .x{display:none} */ @import 'a.css'; .z,.x{visibility:hidden}", False),
        ("#i{display:inline} .x{display:none} p{display:none}", True),
    ],
)
def test_page_text_follows_the_styles_of_a_normal_screen(css, shown):
    page = f"<head><style>{css}</style></head><p id=i class='y x'>text</p>end"
    assert html_text.visible_text(page) == ("text\n\nend" if shown else "end")


def test_page_text_of_shown_parts_in_hidden_ones():
    page = "<div style='visibility:hidden'>no <b style='visibility:visible'>yes</b></div><p hidden style='display:block'>also</p>"
    assert html_text.visible_text(page) == "yes\n\nalso"


def test_page_text_aligns_spanned_and_deep_cells():
    table = """<table><tr><th colspan=2>Sales by region<th>n<tr><td rowspan=2>North<td>May<td>1<tr><td>June<td>22
    <tr><td>South<td>May<td>3<tr><td colspan=99>total<td>x</table>"""
    assert html_text.visible_text(table).split("\n") == [
        "Sales by region  n", "North  May       1", "       June      22", "South  May       3", "total                x",
    ]
    deep = "<table><tr><td>" * 20 + "left<td>right" + "</table>" * 20
    assert html_text.visible_text(deep).split() == ["left", "right"]


def test_page_text_takes_time_in_proportion_to_length():
    def seconds(tags: int) -> float:
        page = "<div>" * tags + "x</b>" * tags
        start = time.process_time()
        assert html_text.visible_text(page) == "x" * tags
        return time.process_time() - start

    seconds(1000)
    assert seconds(64_000) < 40 * seconds(8000)


def brute_force_components(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_near_duplicates_match_brute_force(spark, docs, no_docs):
    rng = random.Random(3)
    rows = [(k, text) for k, text in enumerate(TEXTS[:-1])]
    for family in range(6):  # chains and stars of edited copies
        words = prose(50 + family, 90).split()
        for _ in range(12):
            if rng.random() < 0.5:
                words = list(words)
            edited = list(words)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(90)] = prose(rng.randrange(10**6), 1)
            rows.append((len(rows), " ".join(edited)))
            if rng.random() < 0.4:
                words = edited
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_force_components(rows)
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {0, 3, 4, 7, 8, None} <= {r.doc_id for r in kept.collect()} and not {1, 2, 6} & {r.doc_id for r in kept.collect()}
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components.connected_components(edges).collect()} == {1}


def test_repeated_passages_are_cut_from_later_documents(docs, no_docs):
    found = substring_dedup.repeated_passages(docs)
    rows = found.collect()
    assert {r.doc_id for r in rows} == {1, 2, 4}
    assert next(r.kept_in for r in rows if r.doc_id == 4) == 3
    cut = {r.doc_id: r.text for r in substring_dedup.without_repeats(docs, found).collect()}
    assert cut[3] == TEXTS[3] and cut[8] is None and len(cut[4]) < len(TEXTS[4]) - 0.6 * len(PASSAGE)
    assert substring_dedup.repeated_passages(no_docs).count() == 0


def test_passages_of_over_fifty_words_are_found(spark):
    # Made-up texts: each passage of 51 words stands in two of them, between other words of 2 to 6 letters.
    rng = random.Random(5)

    def words(count: int) -> str:
        return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 6))) for _ in range(count))

    passages = [words(51) for _ in range(300)]
    rows = [(2 * k + late, f"{words(40)} {passage} {words(40)}") for k, passage in enumerate(passages) for late in (0, 1)]
    rows += [(k, words(130)) for k in range(600, 900)]
    texts = dict(rows)
    found = {r.doc_id: r for r in substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    missed = set(range(1, 600, 2)) - set(found)
    assert len(missed) <= 6 and not set(found) - set(range(1, 600, 2))
    for doc_id, r in found.items():
        assert r.kept_in == doc_id - 1
        assert texts[doc_id][r.start : r.start + r.length] in texts[r.kept_in]


def test_one_letter_makes_long_chunks():
    ends = substring_dedup.chunk_ends(np.full(100_000, ord("-"), np.uint8))
    assert ends[-1] == 100_000 and len(ends) < 220


def test_cut_texts_hold_only_their_own_characters(spark):
    text = "日本語 テキスト é ab" * 3
    size = len(text.encode())
    rows = [(k, text) for k in range(size - 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    passages = spark.createDataFrame([(k, k, 7, 0) for k, _ in rows], "doc_id bigint, start bigint, length bigint, kept_in bigint")
    for r in substring_dedup.without_repeats(docs, passages).collect():
        start, end = r.doc_id, r.doc_id + 7
        own = [(len(text[:k].encode()), character) for k, character in enumerate(text)]
        assert r.text == "".join(c for at, c in own if at < start or at + len(c.encode()) > end)


def test_chunks_survive_a_shift():
    data = np.frombuffer(BASE.encode(), np.uint8)
    moved = np.concatenate([np.frombuffer(b"some words before ", np.uint8), data])
    own = set(substring_dedup.chunk_digests(data, substring_dedup.chunk_ends(data)).tolist())
    other = set(substring_dedup.chunk_digests(moved, substring_dedup.chunk_ends(moved)).tolist())
    assert len(own & other) >= len(own) - 3


def test_benchmark_items_are_found_with_edits(spark, docs, no_docs):
    edited = PASSAGE.upper().replace(PASSAGE.split()[20].upper(), "OTHER", 1)
    items = spark.createDataFrame([(7, edited), (8, prose(77, 40)), (9, None), (None, "short")], "item_id int, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.contaminated(docs, items).collect()) == [(3, 7), (4, 7)]
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2
    assert decontamination.contaminated(no_docs, items).count() == 0
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_between_word_borders(spark):
    texts = ["So 12 +  30 = ? Easy.", "112 + 30 = ?", "问题：中国的首都是哪里？北京", "他问中国的首都是哪里", "Name a CAT", "concatenate", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    asked = ["12 + 30 = ?", "中国的首都是哪里", "cat", "cat", " ", "\u3000", None, prose(77, 40)]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(0, 0, 0), (2, 1, 0), (3, 1, 0), (4, 2, 0), (4, 3, 0)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {1, 5, 6, 7}


def test_short_items_match_a_plain_search():
    rng = random.Random(5)
    asked = ["".join(rng.choice("ab 語") for _ in range(rng.randint(1, 6))).strip() or "a" for _ in range(40)]
    items = decontamination.index_items(list(range(40)), [decontamination.normalised(text) for text in asked])
    bordered = [
        "(?<![ab])" * (item[0] in "ab") + item + "(?![ab])" * (item[-1] in "ab") for item in items.texts
    ]
    for _ in range(50):
        text = decontamination.normalised("".join(rng.choice("ab 語") for _ in range(30)))
        found = {number for number, _, _ in decontamination.find_items(text, items)}
        assert found == {number for number, pattern in enumerate(bordered) if re.search(pattern, text)}


def test_banded_alignment_matches_full_edit_distance():
    rng = random.Random(1)

    def exact(item: str, region: str) -> int:
        row = [0] * (len(region) + 1)
        for k, character in enumerate(item, 1):
            new = [k]
            for n, other in enumerate(region, 1):
                new.append(min(row[n] + 1, new[-1] + 1, row[n - 1] + (character != other)))
            row = new
        return min(row)

    for _ in range(60):
        item = "".join(rng.choice("abc") for _ in range(40))
        region = list("zz" + item + "zzz")
        for _ in range(rng.randint(0, 4)):
            region[rng.randrange(len(region))] = rng.choice(["", "a", "bc"])
        region = "".join(region)
        assert decontamination.least_edits(item, region, 4) == min(5, exact(item, region))


def fewest_edits(item: str, text: str) -> int:
    """Edits between ``item`` and the part of ``text`` most like it."""
    row = [0] * (len(text) + 1)
    for k, character in enumerate(item, 1):
        new = [k]
        for n, other in enumerate(text, 1):
            new.append(min(row[n] + 1, new[-1] + 1, row[n - 1] + (character != other)))
        row = new
    return min(row)


@pytest.mark.parametrize("stretch", [1 << 18, 50])
def test_search_matches_brute_force(monkeypatch, stretch):
    monkeypatch.setattr(decontamination, "STRETCH", stretch)
    monkeypatch.setattr(decontamination, "HITS_TOGETHER", 64)
    rng = random.Random(8)
    asked = [decontamination.normalised(prose(200 + k, 40)[: rng.randint(20, 46)]) for k in range(30)]
    asked += [prose(300 + k, 40)[:150].strip() for k in range(5)] + ["q. " + "-" * 60 + " a.", "-" * 45]
    asked = [text if len(text) >= 20 else text + "x" * 5 for text in asked]
    items = decontamination.index_items(list(range(len(asked))), asked)
    found_some = 0
    for k in range(60):
        item = rng.choice(asked)
        copy = list(item)
        for _ in range(rng.randint(0, len(item) // 20 + 1)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "z", "yy"])
        copy = "".join(copy)
        cut = rng.choice([0, 0, 1, 3, len(copy) // 3, len(copy) // 2])
        before, after = (prose(400 + k, rng.randint(0, 12)) for _ in range(2))
        # Also items cut off where the text begins or ends, and long runs of one character.
        text = rng.choice([copy[cut:] + " " + after, before + " " + copy[: len(copy) - cut], before + copy + after, "-" * 90 + copy])
        text = decontamination.normalised(text)
        expected = {n: e for n, wanted in enumerate(asked) if (e := fewest_edits(wanted, text)) <= len(wanted) // 20}
        assert {n: edits for n, _, edits in decontamination.find_items(text, items)} == expected
        found_some += bool(expected)
    assert found_some > 25


def test_runs_of_one_character_take_bounded_memory():
    asked = [f"{prose(k, 3)} {'-' * 80} {prose(k + 50, 3)}" for k in range(50)]
    items = decontamination.index_items(list(range(50)), asked)
    tracemalloc.start()
    assert decontamination.find_items("-" * 100_000 + " " + asked[3], items)[0][0] == 3
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_license_scan_matches_a_plain_reading(docs, no_docs):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    for doc_id, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        assert found[doc_id].n_words == len(words)
    r = found[12]
    assert (r.n_base, r.first_word, r.last_word) == (2, 8, 11)
    assert (r.base_labels, r.labels, r.score) == ("cc-by,reserved", "apache-2.0,cc-by,reserved", 1.0)
    assert found[0].labels == "" and found[0].score == 0.0 and found[0].first_word is None
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_license_notices_are_found_across_line_ends(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are\n# permitted provided",
        "mpl-2.0": "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy",
        "": "released early\nunder " + "other words " * 9 + "\nthe mit\nlicense",
    }
    rows = [(k, f"{prose(k, 50)}\n{text}\n{prose(k + 9, 50)}") for k, text in enumerate(notices.values())]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(notices)
    assert [r.score >= license_scan.CONTAINMENT for r in found] == [True, True, True, False]


def test_quality_filters_see_a_phrase_at_any_place():
    phrase = "a phrase set"
    for place in range(quality_cnn.WINDOW):
        windows = quality_cnn.chunk_windows("." * place + phrase + ".").reshape(-1, quality_cnn.WINDOW)
        assert phrase.encode() in {window.tobytes() for window in windows}


def test_quality_scores_hold_on_unseen_documents(spark, tables, docs):
    corpus, labels = (spark.read.parquet(os.path.join(tables, f"{name}.parquet")) for name in ("documents", "labels"))
    scored = quality_cnn.score_quality(corpus, labels).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in scored) / len(scored) > 0.85
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scored)
    odd = quality_cnn.score_quality(docs, labels.limit(0)).collect()
    assert len(odd) == docs.count() and all(r.score == 0.5 for r in odd)


def test_languages_hold_on_unseen_documents(spark, tables, docs):
    corpus = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    found = language_id.identify_languages(corpus).join(corpus.select("doc_id", "lang"), "doc_id").filter("held_out")
    right = found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.95
    odd = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs).collect()}
    assert odd[7] == odd[8] == odd[9] == "und" and odd[0] == "en"


def test_models_without_usable_labels(spark, tmp_path):
    docs = "doc_id bigint, text string, lang string"
    labels = "doc_id bigint, quality int, toxic int"
    # Empty tables stored as files, labels of unknown documents, and documents without any language.
    for k, (rows, marks) in enumerate([([], []), ([(1, "some text", None), (2, None, None)], [(7, 1, 1), (8, 0, 0)])]):
        spark.createDataFrame(rows, docs).write.parquet(f"{tmp_path}/{k}/documents.parquet")
        spark.createDataFrame(marks, labels).write.parquet(f"{tmp_path}/{k}/labels.parquet")
        assert [r.score for r in quality_cnn.score_quality_from_tables(spark, f"{tmp_path}/{k}").collect()] == [0.5] * len(rows)
        assert {r.lang_pred for r in language_id.identify_languages_from_tables(spark, f"{tmp_path}/{k}").collect()} <= {"und"}

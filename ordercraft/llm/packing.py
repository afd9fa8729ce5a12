"""Packing of tokenised documents into training sequences of fixed length.

Every document is tokenised once and cut into pieces: whole sequences, and one shorter rest.
The rests are dealt at random to groups of a few thousand, and each group is packed on its own
by first-fit decreasing; a tournament tree over the free space of the open sequences finds the
first that a piece fits into in logarithmic time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.llm.storage import documents_table, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

# Rests packed together; more of them leave less padding and take more time each.
GROUP_PIECES = 4096

# Words a Python worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000

# Bytes of text encoded together, unless one text has more.
TEXT_BYTES_AT_ONCE = 16 * 2**20

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def default_tokenizer() -> str:
    """The tokenizer file used unless another is named, from the folder in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Letters that stay single letters in any normal form, then ASCII punctuation.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"

# Words that the tokenizer gets as one text.
WORDS_IN_A_LINE = 1000


def picked(ids: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``ids``, the k-th of which ends before ``ends[k]``: those numbered in ``which``, joined, and their ends."""
    lengths = np.diff(ends, prepend=0)[which]
    joined_ends = np.cumsum(lengths)
    places = np.repeat(ends[which] - joined_ends, lengths)
    places += np.arange(len(places))
    return ids[places], joined_ends


class WordEncoder:
    """Encodes texts with a word-level BPE tokenizer, remembering the ids of words.

    Its tokens never cross white space, nor the border between letters and punctuation, and it
    ignores case.  So a text's ids are those of its words, and a plain word's ids are those of its
    letters and of the punctuation after them.  Only parts not met before reach the tokenizer; all
    else is done for whole columns of words at once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.parts = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit little-endian integers."""
        return self.encode_texts(pa.array([text.encode("utf-8", "replace")]).cast(pa.string()))[0].tobytes()

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and where those of each text end."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids, ends = picked(*self.encode_words(words.dictionary), words.indices.to_numpy())
        last_words = np.cumsum(pc.list_value_length(split).to_numpy())
        return ids, np.concatenate([[0], ends])[last_words]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, joined, and where those of each word end."""
        plain = pc.extract_regex(words, PLAIN_WORD)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(plain, "letters")), words)
        marks = pc.fill_null(pc.struct_field(plain, "marks"), "")
        parts = pa.concat_arrays([letters, marks]).dictionary_encode()
        numbers = self.numbers_of(parts.dictionary)[parts.indices.to_numpy()]
        # The two parts of each word, one after the other.
        ids, ends = picked(self.ids, self.ends, numbers.reshape(2, -1).T.ravel())
        return ids, ends[1::2]

    def numbers_of(self, parts: pa.Array) -> np.ndarray:
        """The numbers under which the ids of distinct parts are remembered, new ones included."""
        numbers = pc.fill_null(pc.index_in(parts, self.parts), -1).to_numpy().astype(np.int64)
        if len(self.parts) + np.count_nonzero(numbers < 0) > CACHED_WORDS:
            self.forget()
            numbers[:] = -1
        letters = pc.match_substring_regex(parts, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$").to_numpy(zero_copy_only=False)
        for chosen, encoded in ((letters, self.encode_letters), (~letters, self.encode_others)):
            new = np.flatnonzero(chosen & (numbers < 0))
            if len(new):
                numbers[new] = len(self.parts) + np.arange(len(new))
                added = parts.take(pa.array(new))
                ids, lengths = encoded(added)
                self.parts = pa.concat_arrays([self.parts, added])
                self.ends = np.concatenate([self.ends, len(self.ids) + np.cumsum(lengths)])
                self.ids = np.concatenate([self.ids, ids])
        return numbers

    def encode_letters(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Runs of letters are encoded together, as each ends with a token that ends a word."""
        lines = pa.array([*range(0, len(runs), WORDS_IN_A_LINE), len(runs)], pa.int32())
        ids, _ = self.encode_others(pc.binary_join(pa.ListArray.from_arrays(lines, runs), pa.scalar(" ", runs.type)))
        lengths = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        if len(lengths) != len(runs):
            raise ValueError("the tokenizer does not end every word with a token of its own")
        return ids, lengths

    def encode_others(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [text.ids for text in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), "<u4"), np.array([len(ids) for ids in found])


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker; Spark gives a worker one task after another, and all share its words."""
    return WordEncoder(path)


def cut_into_pieces(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``docs`` into pieces of at most ``sequence_tokens`` ids, with a unique ``piece_id`` each.

    A document's ids end with :data:`END_OF_DOCUMENT`, so an empty or null text gives one piece of
    one id.  All pieces of a document but its last are whole sequences.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            for rows in few_bytes_at_once(batch):
                ids, ends = encoder.encode_texts(pc.fill_null(rows["text"], ""))
                yield pieces_of(rows["doc_id"], np.insert(ids, ends, END_OF_DOCUMENT), ends + np.arange(1, len(ends) + 1), sequence_tokens)

    cut = docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)
    return stored(cut.withColumn("piece_id", F.monotonically_increasing_id()), "token-pieces", compression="zstd")


def few_bytes_at_once(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about :data:`TEXT_BYTES_AT_ONCE`, each of one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
    slices = np.cumsum(sizes) // TEXT_BYTES_AT_ONCE
    firsts = np.flatnonzero(np.diff(slices, prepend=-1)).tolist()
    for first, after in zip(firsts, [*firsts[1:], len(sizes)]):
        yield batch.slice(first, after - first)


def pieces_of(doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, sequence_tokens: int) -> pa.RecordBatch:
    """Rows of :data:`PIECE_SCHEMA` for documents whose ``ids`` stand one after another up to ``ends``."""
    totals = np.diff(ends, prepend=0)
    counts = -(-totals // sequence_tokens)
    doc = np.repeat(np.arange(len(totals)), counts)
    starts = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * sequence_tokens
    lengths = np.minimum(totals[doc] - starts, sequence_tokens)
    borders = np.concatenate([[0], 4 * np.cumsum(lengths)]).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(borders), pa.py_buffer(ids)])
    columns = [doc_ids.take(pa.array(doc)).cast(pa.int64()), pa.array(starts), pa.array(lengths), pa.array(totals[doc]), parts]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there, taking pieces from longest to shortest.

    ``tree[1]`` is the largest free space of any bin; the children of node ``k`` are ``2k`` and ``2k + 1``.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    tree = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def place_pieces(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """``piece_id``, ``sequence_id`` and ``offset`` of every piece.

    A piece of full length is a sequence of its own, with an even id; packed sequences have odd ids.
    """
    sizes = pieces.select("piece_id", "length")
    whole = sizes.filter(F.col("length") == sequence_tokens)
    rests = sizes.filter(F.col("length") < sequence_tokens)
    groups = max(1, -(-rests.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece_id", ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), sequence_tokens)
        sequence = ((group["group"].to_numpy() << 24) + bins) * 2 + 1
        return pd.DataFrame({"piece_id": group["piece_id"], "sequence_id": sequence, "offset": offsets})

    packed = (
        rests.withColumn("group", F.pmod(F.xxhash64("piece_id"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(pack, "piece_id bigint, sequence_id bigint, offset bigint")
    )
    return whole.select("piece_id", (F.col("piece_id") * 2).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")).union(packed)


class PackedDocuments(NamedTuple):
    """``pieces`` hold the token ids; ``places`` says where each ``piece_id`` goes."""

    pieces: DataFrame
    places: DataFrame


def pack_documents(docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> PackedDocuments:
    pieces = cut_into_pieces(docs, tokenizer or default_tokenizer(), sequence_tokens)
    return PackedDocuments(pieces, place_pieces(pieces, sequence_tokens))


def sequences(packed: PackedDocuments) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``tokens`` (count) and ``ids``, unpadded."""
    part = F.struct("offset", "ids")
    joined = packed.pieces.join(packed.places, "piece_id").groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), F.array_sort(F.collect_list(part)).alias("parts")
    )
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return joined.select("sequence_id", "tokens", ids.alias("ids"))


def piece_places(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each piece with the checksum of its ids and its place, without the ids themselves."""
    packed = pack_documents(docs, tokenizer)
    summed = packed.pieces.select(
        "piece_id", "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return summed.join(packed.places, "piece_id").drop("piece_id")


def piece_places_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of 2048 tokens."""
    return piece_places(documents_table(spark, tables_dir))

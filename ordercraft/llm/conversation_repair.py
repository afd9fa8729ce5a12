"""Repairs the order of speakers in damaged conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  Blank and repeated turns have to go; others may stay, be given to the other
speaker or go; turns may be added.  Each edit has a whole-number cost, so the cheapest repair is a
shortest path over (turns read, speaker expected next).

An auction finds it: every node has a price, a lower bound of the cost that is left.  The path
grows along an arc whose cost equals the difference of prices.  Where there is none, the price of
its last node rises to the next possible value and the path shrinks by that node.  Arcs that are
tight under the final prices form the cheapest repairs; of these the first in alphabetical order of
its edits is traced.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.storage import stored

DELETE, INSERT, REROLE, LEFT_TRUNCATED = 2, 5, 1, 5
WHITE_SPACE = "\t\n\x0b\f\r "

# What a sound conversation may hold next: at the start, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_SPEAKER = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
# Left to add after the last turn, by what came last.
CLOSING_COST = (0, 2 * INSERT, INSERT, 0)

# One character per turn: speaker (system, user, assistant, other) and fault (none, truncated, blank, duplicate).
CODES = "abcdefghijklmnop"
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

# Prices are found for this many turns at a time, so that time grows in proportion to a conversation's length.
STRETCH = 64
# Short conversations take few forms; their repairs are remembered.
REMEMBERED_LENGTH = 200


class Step(NamedTuple):
    letter: str
    cost: int
    read: int  # turns read: 0 or 1
    state: int


def _steps(code: int, state: int) -> tuple[Step, ...]:
    """The edits possible at a turn of this code, in alphabetical order."""
    speaker, fault = divmod(code, 4)
    left = LEFT_TRUNCATED if fault == 1 else 0
    steps = [Step("D", DELETE, 1, state), Step("I", INSERT, 0, NEXT_SPEAKER[state])]
    if fault < 2:
        spoken = ("s", "u", "a", None)[speaker]
        if spoken and (SPEAKERS[spoken] == NEXT_SPEAKER[state] or (spoken == "s" and state == START)):
            steps.append(Step("K", left, 1, SPEAKERS[spoken]))
        steps.append(Step("R", REROLE + left, 1, NEXT_SPEAKER[state]))
    return tuple(steps)


STEPS = {letter: [_steps(code, state) for state in range(4)] for code, letter in enumerate(CODES)}


class Auction:
    """Prices of the nodes of one stretch of turns; ``beyond`` holds the exact prices after its last turn."""

    def __init__(self, turns: str, beyond: tuple[int, ...]):
        self.turns = turns
        low = min(beyond)  # no arc has a negative cost, so this is a lower bound everywhere
        self.prices = [[low] * 4 for _ in turns] + [list(beyond)]

    def settle(self, place: int, state: int) -> int:
        """The exact price of a node: let a path from it grow and shrink until it leaves the stretch."""
        path, prices = [(place, state)], self.prices
        while path[-1][0] < len(self.turns):
            place, state = path[-1]
            best, target = None, None
            for step in STEPS[self.turns[place]][state]:
                price = step.cost + prices[place + step.read][step.state]
                if best is None or price < best:
                    best, target = price, (place + step.read, step.state)
            if prices[place][state] < best:
                prices[place][state] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(target)
        return prices[path[0][0]][path[0][1]]

    def trace(self, state: int) -> tuple[str, int]:
        """The first cheapest edits in alphabetical order from ``state`` on, and the state they lead to."""
        letters, place = [], 0
        self.settle(place, state)
        while place < len(self.turns):
            for step in STEPS[self.turns[place]][state]:
                target = place + step.read, step.state
                left = self.prices[place][state] - step.cost
                # A price that is not exact yet may make an arc look tight.
                if self.prices[target[0]][target[1]] == left and self.settle(*target) == left:
                    break
            letters.append(step.letter)
            place, state = target
        return "".join(letters), state


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest repair of a conversation, given as ``CODES``."""
    starts = range(0, len(turns), STRETCH)
    prices = [CLOSING_COST]
    for start in reversed(starts):
        stretch = Auction(turns[start : start + STRETCH], prices[-1])
        prices.append(tuple(stretch.settle(0, state) for state in (range(4) if start else [START])))
    cost = prices.pop()[START]
    letters, state = [], START
    for start in starts:
        part, state = Auction(turns[start : start + STRETCH], prices.pop()).trace(state)
        letters.append(part)
    return cost, "".join(letters) + "I" * (CLOSING_COST[state] // INSERT)


def _turn_code() -> Column:
    """The character of ``CODES`` for a turn with ``role``, trimmed ``end`` of text and ``nth`` time it is said."""
    first = F.substring("role", 1, 1)
    speaker = F.when(first == "s", 0).when(first == "u", 1).when(first == "a", 2).otherwise(3)
    fault = F.when(F.col("end") == "", 2).when(F.col("nth") > 1, 3).when(~F.col("end").isin(".", "!", "?"), 1).otherwise(0)
    return F.substring(F.lit(CODES), speaker * 4 + fault + 1, F.lit(1))


REPORT = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _report_row(find: Callable[[str], tuple[int, str]], conv_id: int, numbers: list[np.ndarray], codes: list[str]) -> tuple:
    turns, known = "".join(codes), np.concatenate(numbers)
    gaps = int(known[-1]) - int(known[0]) + 1 - (1 + np.count_nonzero(np.diff(known))) if len(known) else 0
    faults = [sum(turns.count(CODES[speaker * 4 + fault]) for speaker in range(4)) for fault in (2, 3, 1)]
    speakers = np.frombuffer(turns.encode(), np.uint8) - ord("a") >> 2
    pairs = speakers[:-1] * 4 + speakers[1:]
    legal = np.isin(pairs, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])  # system-user, user-assistant, assistant-user
    edits = find(turns) if len(turns) <= REMEMBERED_LENGTH else cheapest_edits(turns)
    return conv_id, gaps, *faults, len(pairs) - np.count_nonzero(legal), *edits


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its turns in order; of each turn only its code and number are held."""
    find = functools.lru_cache(1 << 14)(cheapest_edits)
    current, numbers, codes = None, [], []
    for batch in batches:
        rows = []
        ids, turn, known, code = (batch[c].to_numpy() for c in ("conv_id", "number", "numbered", "code"))
        starts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
        for low, high in zip(starts, starts[1:]):
            if low == high:
                continue
            if codes and ids[low] != current:
                rows.append(_report_row(find, current, numbers, codes))
                numbers, codes = [], []
            current = ids[low]
            numbers.append(turn[low:high][known[low:high]])
            codes.append("".join(code[low:high]))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in REPORT.split(", ")])
    if codes:
        yield pd.DataFrame([_report_row(find, current, numbers, codes)], columns=[c.split()[0] for c in REPORT.split(", ")])


def _plain(turns: DataFrame) -> DataFrame:
    """The columns used; a null role or text becomes one space."""
    texts = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), *texts)


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null role or text counts as one
    space, null ``turn`` comes first, equal numbers stand in the order of role and text.  Rows
    without ``conv_id`` are left out.

    - ``gaps``: turn numbers missing between the first and the last
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault; a duplicate repeats an
      earlier role and text, a truncated one does not end with ``.``, ``!`` or ``?``
    - ``illegal``: neighbouring turns whose speakers may not follow each other
    - ``cost``, ``audit``: cost and letters of the cheapest edits, see :func:`cheapest_edits`
    """
    said = Window.partitionBy("conv_id", "role", "said_a", "said_b").orderBy("turn")
    short = _plain(turns).select(
        "conv_id",
        "turn",
        "role",
        # The text itself decides the order of equal turn numbers; its codes stand in for it.
        *_order_codes(),
        F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1).alias("end"),
    )
    coded = short.withColumn("nth", F.row_number().over(said)).select(
        "conv_id",
        "turn",
        "role",
        "said_a",
        "said_b",
        F.coalesce("turn", F.lit(0)).alias("number"),
        F.col("turn").isNotNull().alias("numbered"),
        _turn_code().alias("code"),
    )
    ordered = coded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "said_a", "said_b", F.col("code").asc())
    return ordered.select("conv_id", "number", "numbered", "code").mapInPandas(_report, REPORT)


def _order_codes() -> list[Column]:
    return [F.xxhash64(F.lit(k), "text").alias(f"said_{k}") for k in "ab"]


REPAIRED = "conv_id bigint, turn bigint, role string, text string"


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply each conversation's edits, which come before its turns, to one turn after another."""
    rows, current, edits, place, state, nth = [], None, "", 0, START, 0

    def speak(speaker: int, role: str, text: str) -> None:
        nonlocal state, nth
        rows.append((current, nth, role, text))
        state, nth = speaker, nth + 1

    def add_turns() -> None:
        nonlocal place
        while edits[place : place + 1] == "I":
            speaker = NEXT_SPEAKER[state]
            speak(speaker, ROLE_NAMES[speaker], "")
            place += 1

    for batch in batches:
        for conv_id, audit, role, text in zip(batch["conv_id"], batch["audit"], batch["role"], batch["text"]):
            if audit is not None:
                add_turns()
                current, edits, place, state, nth = conv_id, audit, 0, START, 0
                continue
            add_turns()
            edit = edits[place]
            place += 1
            if edit == "K":
                speak(SPEAKERS[role[0]], role, text)
            elif edit == "R":
                speaker = NEXT_SPEAKER[state]
                speak(speaker, ROLE_NAMES[speaker], text)
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in REPAIRED.split(", ")])
        rows.clear()
    add_turns()
    yield pd.DataFrame(rows, columns=[c.split()[0] for c in REPAIRED.split(", ")])


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id``, ``turn`` (from 0), ``role``, ``text``.

    ``report`` is that of the same ``turns``.  Each conversation stands in order within one
    partition, though no more than one batch of its texts is held at a time.
    """
    rows = _plain(turns).withColumns({"audit": F.lit(None).cast("string")} | dict(zip(("said_a", "said_b"), _order_codes())))
    edits = report.select("conv_id", "audit")
    return (
        rows.unionByName(edits, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "said_a", "said_b")
        .select("conv_id", "audit", "role", "text")
        .mapInPandas(_apply, REPAIRED)
    )


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, digest = None, None
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
            if conv_id != current:
                if digest:
                    rows.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode("utf-8", "replace"))
        yield pd.DataFrame(rows, columns=["conv_id", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The :func:`repair_report` with ``repaired_sha256``, the digest of each mended conversation as lines of ``role:text``."""
    report = stored(repair_report(turns), "repair-report")
    # The mended turns are hashed where they are made, while they stand in order.
    digests = repaired_turns(turns, report).mapInPandas(_digests, "conv_id bigint, repaired_sha256 string")
    return report.join(digests, "conv_id", "left").fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"])

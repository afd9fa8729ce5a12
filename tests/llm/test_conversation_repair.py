"""Conversation repair against a search over all edits and a plain reading of whole conversations."""

from __future__ import annotations

import hashlib
import random
import re

from ordercraft.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def plain_cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits of (role initial, fault) turns, the first in alphabetical order, by trying all, layer by layer."""
    best = {"": (0, "")}  # by the speakers so far, shortened to what matters

    def short(speakers: str) -> str:
        return speakers[-1:] if len(speakers) > 1 or speakers in ("", "u", "a") else speakers

    def allowed(speakers: str, last: str) -> bool:
        return (last + speakers in ("su", "ua", "au", "u")) or (last == "" and speakers == "s")

    def with_added(states: dict) -> dict:
        for _ in range(3):
            for last, (cost, letters) in list(states.items()):
                for new in "ua":
                    if allowed(new, last):
                        states[new] = min(states.get(new, (10**9, "")), (cost + 5, letters + "I"))
        return states

    for initial, fault in turns:
        after: dict = {}
        for last, (cost, letters) in with_added(best).items():
            options = [(last, 2, "D")]
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                options += [(new, 1 + extra, "R") for new in "ua" if allowed(new, last)]
                options += [(initial, extra, "K")] if allowed(initial, last) else []
            for new, more, letter in options:
                after[new] = min(after.get(new, (10**9, "")), (cost + more, letters + letter))
        best = after
    return min(v for last, v in with_added(best).items() if last in ("", "a"))


def test_cheapest_edits_equal_trying_all(monkeypatch):
    faults = {"none": 0, "truncated": 1, "blank": 2, "duplicate": 3}
    rng = random.Random(1)
    for stretch in (64, 5, 1):
        monkeypatch.setattr(repair, "STRETCH", stretch)
        for _ in range(1500):
            turns = [(rng.choice("suuuaaat"), rng.choice(["none"] * 4 + list(faults))) for _ in range(rng.randint(0, 14))]
            codes = "".join(repair.CODES["suat".index(initial) * 4 + faults[fault]] for initial, fault in turns)
            assert repair.cheapest_edits(codes) == plain_cheapest(turns), turns


def plain_report(turns: list[tuple]) -> tuple:
    """What the operator returns for one conversation, read turn by turn."""
    turns = sorted(((n, r or " " if r is None else r, " " if t is None else t) for n, r, t in turns), key=lambda t: (t[0] is not None, t[0] or 0))
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults, seen = [], set()
    for _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "none" if visible[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = plain_cheapest(list(zip(initials, faults)))
    lines, rest = [], iter(turns)
    for letter in audit:
        expected = "assistant" if lines and lines[-1].startswith("u") else "user"
        if letter == "I":
            lines.append(f"{expected}:")
            continue
        _, role, text = next(rest)
        if letter != "D":
            lines.append(f"{role if letter == 'K' else expected}:{text}")
    assert SOUND.fullmatch("".join(line[0] for line in lines))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest


def test_conversations_equal_plain_reading(spark):
    rng = random.Random(2)
    # Made-up turns, some of them deliberately blank, cut off or by unknown speakers.
    texts = ["Yes.", "No!", "Why?\n", "cut off", "", " \t\n", None, "日本。", "Ends well. \x0b", "a "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    conversations = {}
    for conv_id in range(150):
        numbers = sorted(rng.sample(range(-3, 40), rng.choice([1, 2, 4, 9, 30])))
        conversations[conv_id] = [(n, rng.choice(roles), f"{n} {rng.choice(texts)}" if rng.random() < 0.5 else rng.choice(texts)) for n in numbers]
        if conv_id % 10 == 0:
            conversations[conv_id][0] = (None, *conversations[conv_id][0][1:])
    conversations[200] = [(None, "user", "Alone.")]
    conversations[201] = [(k, ("user", "assistant")[k % 2], f"Turn {k}" + ".!"[: k % 7 > 0]) for k in range(700)]
    rows = [(c, *turn, "other") for c, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    rows += [(None, 0, "user", "Lost.", "other")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in repair.repair_conversations(df).collect()}
    assert found == {c: plain_report(turns) for c, turns in conversations.items()}
    assert repair.repair_conversations(df.limit(0)).count() == 0


def test_repeated_rows_with_one_number(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello.")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    report = repair.repair_report(df).first()
    assert (report["gaps"], report["duplicate"], report["illegal"], report["audit"]) == (0, 2, 2, "KDKD")
    turns = repair.repaired_turns(df, repair.repair_report(df)).collect()
    assert [tuple(t) for t in turns] == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello.")]

"""Line repair on generated lines, against a plain statement of the repair rules."""

from __future__ import annotations

import random

from ordercraft.functions.lines import COUNTRY_REWRITES
from ordercraft.plans import lines as ln


def _repair(line: str):
    """The repair rules, stated directly: returns (repaired line, None) or (None, first failed check)."""
    s = line.replace('"', "")
    for old, new in COUNTRY_REWRITES:
        if old in s:
            i = s.index(old)
            s = s[:i] + new + s[i + len(old) + 1 :]
            break
    f = s.split(",")
    if len(f) > 16:
        f = f[:5] + [f[5] + f[6]] + f[7:]
    if len(f) != 16:
        return None, "width"
    if f[9] == "00000000000":
        return None, "sentinel"
    if any(x == "" for x in f[:15]):
        return None, "blank_field"
    parts = f[9].split(" ")
    if len(parts) < 2 or len(parts[1].split(":")) < 3:
        return None, "bad_datetime"
    t = parts[1].split(":")
    return ",".join(f[:9] + [parts[0]] + f[10:16] + t[:3]), None


def _lines(n: int, seed: int = 11):
    """Made-up feed lines mixing well-formed fields with the faults feeds show."""
    rng = random.Random(seed)
    values = ["1", "SAM LEE", "Fern", "Card", "9.50", "Lima", " ", "", "CORRUPTED", '"Garden, Plants"', "Garden, Plants",
              "Korea, South", '"Korea, North"', "Bonaire, Sint Eustatius, and Saba", 'a"b', "x:y"]
    stamps = ["2022-03-04 07:08:09", "2022-03-04", "2022-03-04T07:08:09", "2022-03-04 07:08", "00000000000",
              "2022-03-04  07:08:09", "2022-03-04 07:08:09:10", ""]
    out = []
    for _ in range(n):
        width = rng.choice([14, 15, 16, 16, 16, 17, 18])
        fields = [rng.choice(values) for _ in range(width)]
        if width > 9:
            fields[9] = rng.choice(stamps)
        line = ",".join(fields)
        if rng.random() < 0.1:
            line = line + "," + rng.choice(["Korea, South", "Bonaire, Sint Eustatius, and Saba"])
        if rng.random() < 0.05:
            line = "Korea, South"
        out.append(line)
    return out


def test_generated_lines_follow_the_rules(spark):
    lines = _lines(4000)
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "source_file string, line_no int, line string")
    expected = [_repair(line) for line in lines]
    repaired = sorted(r.line for r in ln.repair_order_lines(df.select("line")).collect())
    assert repaired == sorted(out for out, _ in expected if out is not None)
    reasons = {r.line_no: r.reason for r in ln.rejected_lines(df).collect()}
    assert reasons == {i + 1: reason for i, (_, reason) in enumerate(expected) if reason is not None}
    assert 0 < len(reasons) < len(lines)

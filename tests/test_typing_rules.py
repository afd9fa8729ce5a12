"""The typing rules on thousands of generated field texts, against a plain statement of the rules."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from ordercraft.functions.parsing import blank_to_null, parse_int32, parse_price


def _expected_int(text):
    if text is None or text == "" or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


def _expected_price(text):
    if text is None or text == "":
        return None
    if text == "NaN":
        return math.nan
    if re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return float(text)
    return None


def _texts(n: int, seed: int = 7):
    rng = random.Random(seed)
    pieces = ["0", "1", "7", "9", "-", ".", " ", ",", "$", "e", "NaN", "CORRUPTED", "2147483647", "2147483648", "\n", "+"]
    out = [None, "", "-", ".", "NaN", "nan", " 8", "7.0", "3000000000", "-2147483648", "-2147483649", "007", "$12.50",
           "1,299.00", "12.", ".5", "5\n", "+5"]
    for _ in range(n):
        out.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))))
    return out


def test_generated_texts_type_as_the_rules_say(spark):
    texts = _texts(3000)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    text = blank_to_null(F.col("t"))
    rows = df.select("t", parse_int32(text).alias("i"), parse_price(text).alias("p")).collect()
    for r in rows:
        assert r.i == _expected_int(r.t), r.t
        expected = _expected_price(r.t)
        if expected is None:
            assert r.p is None, r.t
        elif math.isnan(expected):
            assert r.p is not None and math.isnan(r.p), r.t
        else:
            assert r.p == expected, r.t


def _expected_catalogue_price(text):
    from decimal import ROUND_HALF_UP, Decimal

    if text is None:
        return None
    digits = re.sub(r"[^0-9.]", "", text)
    if not re.search(r"[0-9]", digits) or digits.count(".") > 1:
        return None
    value = Decimal(digits) * Decimal("0.012")
    return float(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_generated_catalogue_prices_follow_the_rule(spark):
    from ordercraft.plans.catalogue import catalogue_price

    rng = random.Random(5)
    pieces = ["₹", "Rs.", " ", ",", ".", "-", "0", "1", "2", "5", "9", "FREE", "$", "125", "41.66", "999"]
    texts = [None, "", "₹1,299", "-5", "Rs. 499", "1.25", "n/a", "1.2.3", "41.625", "41.675", "208.33"]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", catalogue_price(F.col("t")).alias("p")).collect():
        assert r.p == _expected_catalogue_price(r.t), r.t

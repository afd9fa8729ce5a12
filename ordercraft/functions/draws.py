"""Reproducible random draws as column expressions.

A draw is a 64-bit ``xxhash64`` of the seed, the draw's name and the row's
key, so it depends on neither partitioning nor task order: a recomputed
partition draws the same values.  Every draw has its own name, so columns do
not correlate.

Values are derived from draws by the ``*_of`` functions.  Jobs that need many
draws per row first project all of them into one array column with
:func:`draw_array`, then derive values from its elements in a second
projection; Catalyst keeps the two projections apart because the array is
referenced many times, so each hash is computed once per row and the
generated code stays small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of generated ids: ASCII letters, then digits.
ID_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

# Characters taken from one draw: 62**5 values fit in a 64-bit draw with a bias below 1e-10.
CHARS_PER_DRAW = 5


def draw_hash(seed: int, name: str, *keys: Column) -> Column:
    """A signed 64-bit hash of seed, draw name and key columns."""
    return F.xxhash64(F.lit(seed), F.lit(name), *keys)


def draw_array(seed: int, names: Sequence[str], *keys: Column) -> Column:
    """One array holding the draws named ``names``, in that order."""
    return F.array(*[draw_hash(seed, name, *keys) for name in names])


# ---- values from a draw ---------------------------------------------------------------


def uniform_int_of(h: Column, n: Column | int) -> Column:
    """A uniform integer in ``[0, n)``; the modulo bias is below ``n / 2**63``."""
    bound = F.lit(n) if isinstance(n, int) else n
    return F.pmod(h, bound.cast("bigint"))


# Rational approximation of the inverse standard normal distribution function
# (P. J. Acklam's algorithm; relative error below 1.2e-9 over (0, 1)).
_INV_A = (
    -3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
    1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00,
)
_INV_B = (
    -5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
    6.680131188771972e01, -1.328068155288572e01,
)
_INV_C = (
    -7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
    -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00,
)
_INV_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
_INV_SPLIT = 0.02425


def _poly(x: Column, coefficients: Sequence[float], tail: float | None = None) -> Column:
    """Horner evaluation, highest coefficient first, optionally ending with one more term ``tail``."""
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc if tail is None else acc * x + F.lit(tail)


def inverse_normal_cdf(p: Column) -> Column:
    """The standard normal quantile of ``p`` in ``(0, 1)``."""
    q_low = F.sqrt(F.lit(-2.0) * F.log(p))
    q_high = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    centre = p - F.lit(0.5)
    r = centre * centre
    low = _poly(q_low, _INV_C) / _poly(q_low, _INV_D, 1.0)
    mid = _poly(r, _INV_A) * centre / _poly(r, _INV_B, 1.0)
    high = -_poly(q_high, _INV_C) / _poly(q_high, _INV_D, 1.0)
    return F.when(p < _INV_SPLIT, low).when(p > 1 - _INV_SPLIT, high).otherwise(mid)


def _normal_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def unit_interval_of(h: Column) -> Column:
    """A uniform double in ``(0, 1)`` from the top 53 bits of a draw."""
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(float(2**53))


def truncated_normal_int_of(h: Column, mean: float, sd: float, low: int, high: int | None) -> Column:
    """An int from Normal(mean, sd), truncated toward zero, conditioned to lie in ``[low, high)``.

    This is the distribution of redrawing until the value is in range, sampled
    without redrawing: the values ``x`` whose truncation lands in range form
    one interval, whose probability mass is computed exactly here, and a
    uniform draw within that mass is mapped back through the normal quantile.
    """
    # Truncation toward zero keeps x in range exactly on the interval (x_low, x_high), or [x_low, ...)
    # when low is positive; the boundary itself has probability zero.
    x_low = low - 1 if low <= 0 else low
    lo = _normal_cdf((x_low - mean) / sd)
    hi = 1.0 if high is None else _normal_cdf((high - mean) / sd)
    p = F.lit(lo) + unit_interval_of(h) * F.lit(hi - lo)
    value = (F.lit(mean) + F.lit(sd) * inverse_normal_cdf(p)).cast("int")
    bounded = value if high is None else F.least(value, F.lit(high - 1))
    return F.greatest(bounded, F.lit(low))


def token_of(hs: Sequence[Column], length: int, alphabet: str = ID_ALPHABET) -> Column:
    """A string of ``length`` characters uniform over ``alphabet``, five characters per draw.

    A draw reduced modulo ``len(alphabet) ** 5`` supplies five characters as its digits.
    """
    base = len(alphabet)
    chars = []
    for g, h in enumerate(hs):
        value = F.pmod(h, F.lit(base**CHARS_PER_DRAW))
        for k in range(min(CHARS_PER_DRAW, length - g * CHARS_PER_DRAW)):
            digit = F.pmod(F.floor(value / F.lit(base**k)), F.lit(base)).cast("int")
            chars.append(F.substring(F.lit(alphabet), digit + 1, 1))
    return F.concat(*chars)


def draws_for_token(length: int) -> int:
    """How many draws a token of ``length`` characters needs."""
    return -(-length // CHARS_PER_DRAW)


def choice_of(h: Column, values: Sequence[str]) -> Column:
    """One of ``values``, uniformly."""
    return F.get(F.array(*[F.lit(v) for v in values]), uniform_int_of(h, len(values)).cast("int"))


# ---- single draws ---------------------------------------------------------------------


def uniform_int(seed: int, name: str, n: Column | int, *keys: Column) -> Column:
    """A uniform integer in ``[0, n)`` from one named draw."""
    return uniform_int_of(draw_hash(seed, name, *keys), n)


def random_token(seed: int, name: str, length: int, *keys: Column, alphabet: str = ID_ALPHABET) -> Column:
    """A random string of ``length`` characters from ``alphabet``."""
    hs = [draw_hash(seed, f"{name}/{g}", *keys) for g in range(draws_for_token(length))]
    return token_of(hs, length, alphabet)

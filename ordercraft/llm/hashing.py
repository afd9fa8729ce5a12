"""64-bit codes for many spans of bytes at once."""

from __future__ import annotations

import numpy as np

# Odd, and 3 modulo 4, so that exchanged bytes change nearly all bits of a sum.
BASE = 0x9E3779B97F4A7C17


class _Powers:
    """``BASE`` to the power of 0, 1, 2, ... modulo 2**64 and the inverses, as far as they were needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, length: int) -> None:
        if len(self.up) < length:
            size = max(1 << 16, 1 << (length - 1).bit_length())
            self.up = self._run(BASE, size)
            self.down = self._run(pow(BASE, -1, 1 << 64), size)

    @staticmethod
    def _run(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)


_powers = _Powers()


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def span_codes(data: np.ndarray, starts: np.ndarray, byte_codes: np.ndarray) -> np.ndarray:
    """A code for the bytes from each start to the next one, the same wherever they stand.

    Bytes whose ``byte_codes`` are 0 do not count at the end of a span.
    """
    _powers.grow(len(data))
    sums = np.add.reduceat(byte_codes[data] * _powers.up[: len(data)], starts)
    return mixed(sums * _powers.down[starts])

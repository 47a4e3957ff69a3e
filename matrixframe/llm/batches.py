"""Words of Arrow text batches as NumPy arrays.

Python work on texts goes through here: the bytes of many texts are handled at
once, and each word is known by its byte range and a 64-bit hash. Texts are
taken a few megabytes at a time, so memory does not follow the batch size; a
single longer text is taken whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21

_STEP = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

#: Bytes that separate words: the blank and the control characters from tab to carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[32, *range(9, 14)]] = True
#: All ASCII characters but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _grown(name: str, n: int) -> np.ndarray:
    have = _powers[name]
    if len(have) < n:
        base = _STEP if name == "up" else pow(_STEP, -1, 1 << 64)
        have = np.full(max(n, min(2 * len(have), CHUNK_BYTES)), base, np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if n <= 4 * CHUNK_BYTES:
            _powers[name] = have
    return have


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2^64, and of its inverse."""
    return _grown("up", n)[:n], _grown("down", n)[:n]


@dataclass
class Texts:
    """Some texts: their bytes, the byte offsets of each text, and their words."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    _sums: np.ndarray
    _down: np.ndarray

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.start, self.end)

    def word_bounds(self) -> np.ndarray:
        """For text k, its words are those from bounds[k] to bounds[k + 1]."""
        return np.searchsorted(self.row, np.arange(len(self.offsets)))


def _parse(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray, fold_case: bool) -> Texts:
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~gaps[data]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * _grown("up", n)[:n], out=sums[1:])
    return Texts(data, offsets, row, start, end, sums, _grown("down", n + 1))


def text_chunks(
    column: pa.Array, gaps: np.ndarray = BLANKS, fold_case: bool = False, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, Texts]]:
    """The texts of an Arrow string column, about ``size`` bytes at a time, with the row of the first one.

    Nulls count as empty texts. ``fold_case`` makes hashes ignore the case of A to Z.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield at, _parse(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], gaps, fold_case)
        at = to


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` values in a row, by where they start."""
    n = max(0, len(hashes) - k + 1)
    h = np.zeros(n, np.uint64)
    for j in range(k):
        h = mix(h * np.uint64(_STEP) + hashes[j : j + n])
    return h


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One list per array."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))

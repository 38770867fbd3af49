"""Word splitting and hashing of whole Arrow text columns with numpy.

All functions work on the UTF-8 bytes of many texts at once, so the cost per word
is a few array operations instead of a Python call. Hashes are 64-bit and the same
in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20  # texts handled at once; one longer text is handled alone
_BLOCK = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.Generator(np.random.PCG64(20240501))
_BYTE = _random.integers(1, 2**64 - 1, 256, dtype=np.uint64)
_PLACE = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C17)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = powers(BASE, _BLOCK), powers(INVERSE, _BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Neighbouring rows of a text column: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes; null counts as empty."""
    if not len(column):
        return
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Byte ranges of all words of some texts; text i has words ``first[i]`` to ``first[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: Texts) -> Words:
    inside = ~IS_SPACE[texts.data]
    filled = texts.offsets[:-1] < texts.offsets[1:]
    start, stop = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    stop[:-1] &= ~inside[1:]
    heads, tails = texts.offsets[:-1][filled], texts.offsets[1:][filled] - 1
    start[heads], stop[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(start)
    return Words(starts, np.flatnonzero(stop) + 1, np.searchsorted(starts, texts.offsets))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """One hash per word: a polynomial in its bytes, read off running sums, then scrambled."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    while at < len(out):
        low = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, low + _BLOCK, side="right")))
        length = int(words.ends[to - 1] - low)
        up, down = (_UP, _DOWN) if length <= _BLOCK else (powers(BASE, length), powers(INVERSE, length))
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data[low : low + length]] * up[:length], out=sums[1:])
        s, e = words.starts[at:to] - low, words.ends[at:to] - low
        out[at:to] = mix((sums[e] - sums[s]) * down[s])
        at = to
    return out


def hash_windows(hashes: np.ndarray, words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a text: the hashes, and the place of each run's first word.

    With ``short``, a text of fewer words (but some) gives one hash of its whole sequence.
    """
    if not len(hashes):
        return hashes, np.zeros(0, dtype=np.int64)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(hashes), dtype=np.uint64)
    for j in range(size):
        total += padded[j : j + len(hashes)] * _PLACE[j]
    left = np.repeat(words.first[1:], words.per_text) - np.arange(len(hashes))
    keep = left >= size
    if short:
        for text in np.flatnonzero((words.per_text > 0) & (words.per_text < size)):
            a, b = words.first[text], words.first[text + 1]
            total[a] = np.append(hashes[a:b] * _PLACE[: b - a], _PLACE[size + b - a]).sum(dtype=np.uint64)
            keep[a] = True
    places = np.flatnonzero(keep)
    return mix(total[places]), places

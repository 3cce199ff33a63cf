"""Splitting Arrow string columns into words with numpy, a few megabytes at a time.

Words are runs of bytes outside a set of ASCII separators. UTF-8 continuation bytes are never
ASCII, so splitting bytes gives the same words as splitting characters. Each word gets a 64-bit
hash, and sequences of words get hashes that depend on their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
PUNCTUATION = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x41, 0x61), *range(0x7B, 0x80)])

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_powers = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each values[start:end], equal for equal content wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """Words of some consecutive rows. bounds[i]:bounds[i+1] are the words of row i, and
    offsets[i]:offsets[i+1] its bytes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return spans_hash(self.values(), self.starts, self.ends)

    def values(self) -> np.ndarray:
        """A 64-bit value for each byte, for spans_hash."""
        return _BYTE_VALUES[self.data]

    def beginnings(self, lengths: range) -> list[tuple[np.ndarray, np.ndarray]]:
        """For the whole words, then for each length: hashes and numbers of the words that are
        longer, cut to that many bytes."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power(_BASE, len(self.data)), out=sums[1:])
        scale = _power(_INVERSE, len(self.data) + 1)[self.starts]
        out = [(mix((sums[self.ends] - sums[self.starts]) * scale), np.arange(len(self.starts)))]
        for n in lengths:
            at = np.flatnonzero(self.ends - self.starts > n)
            out.append((mix((sums[self.starts[at] + n] - sums[self.starts[at]]) * scale[at] + np.uint64(n)), at))
        return out


def split(texts: pa.Array, separators: bytes = SPACE, fold: bool = True) -> Words:
    """Words of each text; a null has none. fold lower-cases A-Z first."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if fold:
        data = _FOLD[data]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets), offsets)


def pieces(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about size bytes of text each (one longer text stays whole)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)

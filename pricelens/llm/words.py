"""Words, shingles and windows of an Arrow text column as 64-bit fingerprints.

A word is a maximal run of bytes other than space and the controls 9 to 13.  Those bytes
never occur inside a multi-byte UTF-8 character, so the text is cut without decoding it.
Everything is computed over blocks of whole rows, a few hundred kilobytes at a time, so
memory does not depend on the batch; only a single longer text makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_BASES = (0x9E3779B97F4A7C15 | 5, 0xC2B2AE3D27D4EB4F & ~7 | 3)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of every value over all of its 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[65:91] = _BYTES[97:123]

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of an odd base modulo 2**64, and their inverses."""
    if base not in _powers or len(_powers[base][0]) < n:
        size, tables = max(1 << 12, 1 << int(n).bit_length()), []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            tables.append(np.multiply.accumulate(p))
        _powers[base] = tables[0], tables[1]
    return _powers[base]


def _sums(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, independent of its position."""
    power, inverse = _power_tables(len(values), base)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return (total[end] - total[start]) * inverse[start]


@dataclass
class Words:
    """The words of consecutive rows: row i holds words first[i] to first[i + 1]."""

    row: int
    data: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int, which: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Start word and fingerprint of every run of ``size`` words inside one row."""
        n = len(self.hashes)
        ends = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(size, n + size) <= ends)
        return at, self.fingerprints(at, size, which)

    def fingerprints(self, at: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        """Fingerprints of the runs of ``size`` words that start at the words ``at``."""
        return mix(_sums(self.hashes, at, at + size, _BASES[which]) + np.uint64(size))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Row number (within the block) and fingerprint of every shingle, with repeats.

        A row with fewer than ``size`` words has its whole sequence as its one shingle.
        """
        at, h = self.windows(size)
        row = np.repeat(np.arange(len(self.counts)), np.maximum(self.counts - size + 1, 0))
        short = np.flatnonzero((self.counts > 0) & (self.counts < size))
        if len(short):
            s = self.first[short]
            few = mix(_sums(self.hashes, s, s + self.counts[short], _BASES[0])
                      + self.counts[short].astype(np.uint64))
            row, h = np.concatenate([row, short]), np.concatenate([h, few])
            order = np.argsort(row, kind="stable")
            row, h = row[order], h[order]
        return row, h


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every row: (offsets, fingerprints sorted within each row)."""
    row, h = words.shingles(size)
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    keep = np.ones(len(h), bool)
    keep[1:] = (h[1:] != h[:-1]) | (row[1:] != row[:-1])
    row, h = row[keep], h[keep]
    return np.searchsorted(row, np.arange(len(words.counts) + 1)), h


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets and UTF-8 bytes of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return offsets, np.frombuffer(data or b"", np.uint8)


def row_blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows whose bytes stay under ``size``, or single longer rows."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi
        lo = hi


def word_blocks(column: pa.Array | pa.ChunkedArray, lower: bool = False,
                separators: np.ndarray = _SEPARATOR) -> Iterator[Words]:
    """The column's words, block by block; ``lower`` reads A-Z as a-z.

    ``separators`` tells for each byte whether it ends a word.
    """
    offsets, data = buffers(column)
    for lo, hi in row_blocks(offsets):
        part = data[offsets[lo]:offsets[hi]]
        rows = offsets[lo:hi + 1] - offsets[lo]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~separators[part]
        edge = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(part))]
        begins = inside[1:-1] & ~inside[:-2]
        finishes = inside[1:-1] & ~inside[2:]
        begins[edge] = inside[1:-1][edge]
        finishes[edge - 1] = inside[1:-1][edge - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        hashes = mix(_sums((_LOWER_BYTES if lower else _BYTES)[part], start, end, _BASES[0])
                     + (end - start).astype(np.uint64))
        yield Words(lo, part, hashes, np.searchsorted(start, rows), start, end)

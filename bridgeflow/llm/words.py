"""Words and word n-grams of Arrow text columns, hashed with NumPy a few megabytes at a time.

A word is a longest run of characters outside space, tab, line feed, vertical tab, form
feed and carriage return.  These separators are single bytes in UTF-8, so words are found
and hashed on the column's bytes, without a Python object per word.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\v\f\r"
PIECE_BYTES = 1 << 19
GROUP_BYTES = 1 << 22

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words of the consecutive texts ``first``, ``first + 1``, ... of a column.

    Text ``first + i`` has the words ``bounds[i]:bounds[i + 1]``.  ``starts`` and ``ends``
    are byte positions in ``data``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def byte_table(lower: bool = False, split_on: bytes = b"") -> np.ndarray:
    """What each byte counts as in a word: 0 for separators, A-Z as a-z if ``lower``."""
    table = np.arange(256, dtype=np.uint8)
    # A NUL byte is part of a word; 0xC0 never occurs in UTF-8.
    table[0] = 0xC0
    if lower:
        table[65:91] += 32
    table[list(SEPARATORS + split_on)] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers after which every bit depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base``, kept between calls up to the usual piece size."""
    if n > 2 * PIECE_BYTES:
        return powers(base, n)
    if base not in _POWERS:
        _POWERS[base] = powers(base, 2 * PIECE_BYTES)
    return _POWERS[base][:n]


def _piece(codes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words in ``codes``; none reaches over a cut."""
    inside = codes != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(codes))[starts])


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and where each text starts and ends in them; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data, bounds


def words_of(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """The words of all texts, in groups of texts of a few megabytes, or one longer text."""
    data, bounds = _text_bytes(texts)
    lo = 0
    while lo < len(bounds) - 1:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + GROUP_BYTES, "right")) - 1)
        own, found = bounds[lo : hi + 1], []
        at, end = int(own[0]), int(own[-1])
        while at < end:
            to = min(at + PIECE_BYTES, end)
            while to < end:  # go on to a separator, so that no word is cut
                ahead = np.flatnonzero(table[data[to : to + PIECE_BYTES]] == 0)
                if len(ahead):
                    to += int(ahead[0])
                    break
                to = min(to + PIECE_BYTES, end)
            inner = own[np.searchsorted(own, at, "right") : np.searchsorted(own, to, "left")]
            starts, ends, hashes = _piece(table[data[at:to]], np.unique(inner) - at)
            found.append((starts + at, ends + at, hashes))
            at = to
        starts, ends, hashes = (np.concatenate(x) for x in zip(*found)) if found else (
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        yield Words(lo, np.searchsorted(starts, own), hashes, starts, ends, data)
        lo = hi


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, by the run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    if size <= 8:
        total = np.zeros(n, np.uint64)
        for i, p in enumerate(powers(_BASE, size)):
            total += hashes[i : i + n] * p
        return mix(total)
    out = np.empty(n, np.uint64)
    for at in range(0, n, PIECE_BYTES):
        part = hashes[at : at + PIECE_BYTES + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _powers(_BASE, len(part)), out=sums[1:])
        here = sums[size:] - sums[:-size]
        out[at : at + PIECE_BYTES] = mix(here * _powers(_BASE_INVERSE, len(here)))
    return out


def runs_of(hashes: np.ndarray, words: int, size: int) -> np.ndarray:
    """The hash of every run of ``words`` words, as ``shingles`` with ``size`` has it."""
    runs = windows(hashes, words)
    return runs if words == size else mix(runs + np.uint64(words))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams.

    A text with fewer than ``size`` words has its whole word sequence as its only one; a
    text without words has none.
    """
    if 0 < len(hashes) < size:
        return runs_of(hashes, len(hashes), size)
    return np.unique(windows(hashes, size))

"""Words, word windows and their hashes for a whole batch of texts at once.

Texts stay UTF-8 bytes in one flat array, as Arrow delivers them; numpy finds
the words and hashes them without a Python loop over words. A word is a run of
characters other than space, tab, line feed, vertical tab, form feed and
carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Texts are worked on in portions of about this many bytes, so that memory
# depends on the longest text and not on the batch.
PORTION_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# Odd multipliers, so that they have inverses modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, kept for reuse."""

    def __init__(self, base: int):
        self.bases = [np.uint64(base), np.uint64(pow(base, -1, 1 << 64))]
        self.tables = [np.ones(1, dtype=np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, PORTION_BYTES + 1)
            tables = []
            for base in self.bases:
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                tables.append(np.multiply.accumulate(steps))
            if size > 4 * PORTION_BYTES:
                return [t[:n] for t in tables]
            self.tables = tables
        return [t[:n] for t in self.tables]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every span; equal spans hash alike."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Consecutive texts: the bytes of text i are data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flags, one per byte, are set in each text."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~_SPACE[self.data]

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end bytes of all words."""
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = self.in_word
        starts = np.flatnonzero(self.in_word & (~inside[:-2] | edge[:-1]))
        ends = np.flatnonzero(self.in_word & (~inside[2:] | edge[1:])) + 1
        return starts, ends

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """The words of text i are those numbered word_offsets[i] to word_offsets[i + 1]."""
        return np.searchsorted(self.word_spans[0], self.offsets)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        starts, ends = self.word_spans
        return span_hashes(self.data.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_POWERS)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans."""
        return span_hashes(self.data.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_POWERS)

    def windows(self, size: int, short: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, hash, offsets per text) of all windows of ``size`` words.

        With ``short``, a text with fewer words has one window: all its words.
        """
        counts = np.diff(self.word_offsets)
        at = np.arange(self.word_offsets[-1])
        text_end = np.repeat(self.word_offsets[1:], counts)
        whole = at + size <= text_end
        if short:
            whole |= at == np.repeat(self.word_offsets[:-1], counts)
        first = at[whole]
        hashes = span_hashes(self.word_hashes, first, np.minimum(first + size, text_end[whole]), _WORD_POWERS)
        return first, hashes, np.searchsorted(first, self.word_offsets)


def portions(column: pa.Array | pa.ChunkedArray, portion_bytes: int = PORTION_BYTES) -> Iterator[tuple[slice, Texts]]:
    """A text column in portions: which rows, and their texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data and data.size else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + portion_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        own = offsets[start : stop + 1]
        yield slice(start, stop), Texts(data[own[0] : own[-1]], own - own[0])
        start = stop

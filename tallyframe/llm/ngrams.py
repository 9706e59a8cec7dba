"""Which character n-grams a text has, or how often, as rows of a matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyframe.llm.words import Texts, mix

# Byte n-grams of these lengths; a letter beyond ASCII is two or more bytes.
LENGTHS = (1, 2, 3, 4)
ROWS_AT_ONCE = 128


def _places(texts: Texts, columns: int) -> Iterator[tuple[slice, Iterator[np.ndarray]]]:
    """For a few texts at a time, the places of their n-grams in a flat matrix, one array per length."""
    data = texts.lowered().data.astype(np.uint64)
    for start in range(0, len(texts), ROWS_AT_ONCE):
        stop = min(start + ROWS_AT_ONCE, len(texts))
        first, last = texts.offsets[start], texts.offsets[stop]
        own = data[first:last]
        row = np.repeat(np.arange(stop - start), np.diff(texts.offsets[start : stop + 1]))
        yield slice(start, stop), _places_of(own, row, columns)


def _places_of(own: np.ndarray, row: np.ndarray, columns: int) -> Iterator[np.ndarray]:
    gram = np.zeros(len(own), dtype=np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        if len(own) < n:
            break
        gram = (gram[: len(own) - n + 1] << np.uint64(8)) | own[n - 1 :]
        if n in LENGTHS:
            inside = row[: len(gram)] == row[n - 1 :]
            at = mix(gram[inside] + np.uint64(n << 40)) % np.uint64(columns)
            yield row[: len(gram)][inside] * columns + at.astype(np.int64)


def presence(texts: Texts, columns: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Rows of 0 and 1 (float32) for consecutive texts: n-grams hashed to ``columns``.

    Case of A-Z does not matter. Whole texts count, a few texts at a time.
    """
    for rows, places in _places(texts, columns):
        found = np.zeros((rows.stop - rows.start) * columns, dtype=np.float32)
        for at in places:
            found[at] = 1
        yield rows, found.reshape(-1, columns)


def frequencies(texts: Texts, columns: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Like ``presence``, but with the root of each column's share of a text's n-grams.

    Shares stay apart however long a text is, where presence comes near 1 everywhere.
    """
    for rows, places in _places(texts, columns):
        counts = np.zeros((rows.stop - rows.start) * columns, dtype=np.int64)
        for at in places:
            counts += np.bincount(at, minlength=len(counts))
        counts = counts.reshape(-1, columns)
        yield rows, np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)

"""Document fingerprints in the manner of I-Match, one hash per random lexicon.

The lexicon holds the terms that are neither in most documents nor in very few.
Each of several random subsets of it gives one hash: that of a text's distinct
terms in the subset, in sorted order. Texts that share most terms agree in most
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tallyframe.llm.words import Texts, mix, portions

# A task adds up its counts when it holds about this many, and passes them on if
# that doesn't halve them.
COUNTS_AT_ONCE = 1 << 21
# Kept terms have an inverse document frequency, as a share of that of a term
# in one document only, within this band.
LOWEST_IDF, HIGHEST_IDF = 0.15, 0.85
# With fewer kept terms, a text is fingerprinted by all its terms.
MIN_TERMS = 8
# Shares of the lexicon in the subsets, in turn: small ones forgive more edits.
SUBSET_SHARES = (1 / 16, 1 / 64, 1 / 256, 1 / 1024)
SUBSETS, DIGITS = 64, 4
_KEYS = mix(np.arange(1, 2 * SUBSETS + 1, dtype=np.uint64))


def _distinct_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct term hashes of each text, one after the other, and their offsets."""
    hashes, offsets = texts.lowered().word_hashes, texts.word_offsets
    terms = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return np.concatenate(terms), np.concatenate([[0], np.cumsum([len(t) for t in terms])])


def _added_up(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One (terms, documents) from several, each term once."""
    terms, n = (np.concatenate(x) for x in zip(*counts, strict=True))
    order = np.argsort(terms)
    terms = terms[order]
    starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
    return terms[starts], np.add.reduceat(n[order], starts)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms and in how many of the documents they are; a term may come more than once."""

    def rows(terms: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(terms), 100_000):
            part = slice(start, start + 100_000)
            yield pa.RecordBatch.from_pydict({"term": terms[part].view(np.int64), "n": n[part]})

    counts, held = [], 0
    for batch in batches:
        for _, texts in portions(batch["text"]):
            terms, n = np.unique(_distinct_terms(texts)[0], return_counts=True)
            if len(terms):
                counts.append((terms, n.astype(np.int64)))
                held += len(terms)
            if held > COUNTS_AT_ONCE:
                counts = [_added_up(counts)]
                held = len(counts[0][0])
                if held > COUNTS_AT_ONCE // 2:
                    yield from rows(*counts[0])
                    counts, held = [], 0
    if counts:
        yield from rows(*_added_up(counts))


def build_lexicon(docs: DataFrame) -> np.ndarray:
    """The sorted hashes of the terms in the band, from the whole texts of all documents."""

    documents = max(2, docs.count())
    frequency = docs.select("text").mapInArrow(_count_terms, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    kept = frequency.where(F.col("n").between(documents ** (1 - HIGHEST_IDF), documents ** (1 - LOWEST_IDF)))
    # Only terms in the band come to the driver, 8 bytes each.
    return np.sort(kept.select("term").toArrow()["term"].to_numpy().astype(np.int64).view(np.uint64))


def _in_lexicon(terms: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    if len(lexicon) == 0:
        return np.zeros(len(terms), dtype=bool)
    return lexicon.take(np.searchsorted(lexicon, terms), mode="clip") == terms


def fingerprint_texts(texts: Texts, lexicon: np.ndarray) -> list[str]:
    """SUBSETS hashes of DIGITS hexadecimal digits for each text; 0 for no term."""
    terms, offsets = _distinct_terms(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    kept = _in_lexicon(terms, lexicon)
    kept |= np.bincount(text_of[kept], minlength=len(texts))[text_of] < MIN_TERMS
    terms, text_of = terms[kept], text_of[kept]
    offsets = np.searchsorted(text_of, np.arange(len(texts) + 1))
    codes = np.zeros((len(texts), SUBSETS), dtype=">u2")
    for k, (flip, factor) in enumerate(zip(_KEYS[::2], _KEYS[1::2] | np.uint64(1), strict=True)):
        spread = (terms ^ flip) * factor
        inside = np.flatnonzero(spread < np.uint64(int(SUBSET_SHARES[k % len(SUBSET_SHARES)] * 2**64)))
        # Terms are sorted and distinct, so a sum of their hashes stands for the list.
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(spread[inside]), dtype=np.uint64)])
        bounds = np.searchsorted(inside, offsets)
        total = sums[bounds[1:]] - sums[bounds[:-1]]
        codes[:, k] = np.where(total == 0, 0, mix(total) % np.uint64(0xFFFF) + np.uint64(1))
    # The few terms of a short text may be in no subset; then all of them make every hash.
    for i in np.flatnonzero((codes == 0).all(axis=1) & (np.diff(offsets) > 0)):
        total = mix(terms[offsets[i] : offsets[i + 1]]).sum(dtype=np.uint64)
        codes[i] = mix(total ^ _KEYS[::2]) % np.uint64(0xFFFF) + np.uint64(1)
    return [row.tobytes().hex() for row in codes]


def fingerprint_batches(
    batches: Iterator[pa.RecordBatch], lexicon: np.ndarray, columns: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Batches with each text column in ``columns`` replaced by its fingerprint, under the given name."""
    for batch in batches:
        made = [
            pa.array([code for _, texts in portions(batch[c]) for code in fingerprint_texts(texts, lexicon)], pa.string())
            if c in columns else batch[c]
            for c in batch.schema.names
        ]
        yield pa.RecordBatch.from_arrays(made, [columns.get(c, c) for c in batch.schema.names])


def add_fingerprints(rows: DataFrame, lexicon: np.ndarray, columns: Mapping[str, str]) -> DataFrame:
    """``rows`` with each text column in ``columns`` replaced by its fingerprint, under the given name.

    Equal texts have equal fingerprints; null counts as an empty text.
    """
    names = [columns.get(c, c) for c in rows.columns]
    kinds = ["string" if c in columns else kind for c, kind in rows.dtypes]
    schema = ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True))
    return rows.mapInArrow(lambda batches: fingerprint_batches(batches, lexicon, columns), schema)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal hashes among those where either fingerprint has one; 1 for equal fingerprints."""
    x, y = (np.frombuffer(bytes.fromhex("".join(side)), dtype=">u2").reshape(-1, SUBSETS) for side in (a, b))
    either = ((x != 0) | (y != 0)).sum(axis=1)
    equal = ((x == y) & (x != 0)).sum(axis=1)
    return pd.Series(np.where((x == y).all(axis=1), 1.0, equal / np.maximum(either, 1)))

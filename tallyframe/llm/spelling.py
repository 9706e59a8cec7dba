"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Candidates are found in a reduced alphabet: letters are hashed to a few
symbols, so that a word has few reduced words one edit away, and all of them can be
written out and joined with the reduced vocabulary. Only the original words decide
whether a pair is near.

The shorter a word, the more symbols it takes to tell words of its length apart.
Each length has its own alphabet, which grows with the vocabulary. Words one letter
longer are also reduced in it, without one of their letters, to meet their shorter
neighbours. So pairs of different length are found from the longer word only, and
turned round afterwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import save
from tallyframe.llm.words import mix

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH, MIN_COUNT = 5, 3
# A variant's form is at least this many times as frequent.
FORM_RATIO = 2
# An alphabet has enough symbols for so many reduced words per word of the vocabulary.
REDUCED_PER_WORD = 16
# Words counted in a task before they are passed on, and edits made at a time.
WORDS_HELD, EDITS_HELD = 200_000, 1_000_000

_BASE = 0x9E3779B97F4A7C15

# Gives the texts of a batch of documents.
Texts = Callable[[pa.RecordBatch], Iterable[str | None]]


def stored_texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    return (text.as_py() for text in batch["text"])


def _count_words(batches: Iterator[pa.RecordBatch], texts: Texts) -> Iterator[pa.RecordBatch]:
    held = Counter()
    for batch in batches:
        for text in texts(batch):
            # Lower-casing bytes changes A-Z only.
            held.update(LETTERS.findall((text or "").encode().lower().decode()))
            if len(held) > WORDS_HELD:
                yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                held.clear()
    yield pa.RecordBatch.from_pydict({"word": pa.array(held, pa.string()), "n": pa.array(held.values(), pa.int64())})


def count_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, texts: Texts = stored_texts
) -> DataFrame:
    """(word, n) of the letter runs in all texts, with A-Z in lower case."""
    docs = docs.select("text") if texts is stored_texts else docs
    words = docs.mapInArrow(lambda batches: _count_words(batches, texts), "word string, n bigint")
    words = words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


def symbols_for(length: int, words: int) -> int:
    """How many symbols the alphabet for words of a length has."""
    return max(2, int(np.ceil((REDUCED_PER_WORD * max(words, 1)) ** (1 / length))))


def _reduce(words: list[str], symbols: int) -> np.ndarray:
    """The symbols, from 1, of words of one length: a row per word."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    return (mix(points * np.uint64(_BASE)) % np.uint64(symbols) + np.uint64(1)).reshape(len(words), -1)


def _powers(n: int) -> np.ndarray:
    """_BASE to the powers n - 1 to 0, modulo 2**64."""
    steps = np.full(n, _BASE, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)[::-1]


def _before_and_after(reduced: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the terms before and from each place, for reduced words read as numbers."""
    terms = reduced * _powers(reduced.shape[1])
    before = np.zeros((len(reduced), reduced.shape[1] + 1), dtype=np.uint64)
    np.cumsum(terms, axis=1, out=before[:, 1:])
    return before, before[:, -1:] - before


def _key(numbers: np.ndarray, length: int) -> np.ndarray:
    return mix(numbers + np.uint64(length * 0xD6E8FEB86659FD93 % (1 << 64))).view(np.int64)


def own_keys(words: list[str], total: int) -> np.ndarray:
    """Keys of words of one length."""
    length = len(words[0])
    return _key(_before_and_after(_reduce(words, symbols_for(length, total)))[0][:, -1], length)


def edited_keys(words: list[str], total: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, keys) of all reduced words with up to one letter replaced or deleted, each once, from words of one length."""
    length = len(words[0])
    everyone = np.arange(len(words))
    symbols = symbols_for(length, total)
    reduced = _reduce(words, symbols)
    numbers = _before_and_after(reduced)[0][:, -1]
    yield everyone, _key(numbers, length)
    powers = _powers(length)
    for symbol in np.arange(1, symbols + 1, dtype=np.uint64):
        rows, at = np.nonzero(reduced != symbol)
        yield rows, _key(numbers[rows] + (symbol - reduced[rows, at]) * powers[at], length)
    if length > 1:
        reduced = _reduce(words, symbols_for(length - 1, total))
        terms = reduced * powers
        # With inverse steps, what stands before the gap moves one place down.
        down = np.uint64(pow(_BASE, -1, 1 << 64))
        before, after = _before_and_after(reduced)
        last = np.ones((len(words), 1), dtype=bool)  # of equal letters in a row, only the last is deleted
        rows, at = np.nonzero(np.hstack([reduced[:, 1:] != reduced[:, :-1], last]))
        yield rows, _key(before[rows, at] * down + after[rows, at] - terms[rows, at], length - 1)


def _by_length(batches: Iterator[pa.RecordBatch], total: int) -> Iterator[tuple[list[str], list[int]]]:
    for batch in batches:
        groups: dict[int, list] = {}
        for row in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True):
            groups.setdefault(len(row[0]), []).append(row)
        for length, rows in groups.items():
            step = max(1, EDITS_HELD // (length * symbols_for(length, total)))
            for start in range(0, len(rows), step):
                words, counts = zip(*rows[start : start + step], strict=True)
                yield list(words), list(counts)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near, near_n) of near words, in both directions, of a saved table (word, n)."""
    total = words.count()

    def reduce_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, counts in _by_length(batches, total):
            yield pa.RecordBatch.from_pydict({"key": own_keys(group, total), "near": group, "near_n": counts})

    def edit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, counts in _by_length(batches, total):
            words_of = pa.table({"word": pa.array(group, pa.string()), "n": pa.array(counts, pa.int64())})
            for rows, keys in edited_keys(group, total):
                yield from words_of.take(pa.array(rows)).add_column(0, "key", pa.array(keys)).combine_chunks().to_batches()

    reduced = words.mapInArrow(reduce_all, "key bigint, near string, near_n bigint")
    edited = words.mapInArrow(edit_all, "key bigint, word string, n bigint")
    pairs = edited.join(reduced, "key").where(F.levenshtein("word", "near", 1) == 1)
    found = F.struct("word", "near", "near_n")
    turned = F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    longer = F.length("word") > F.length("near")
    return pairs.select(F.explode(F.when(longer, F.array(found, turned)).otherwise(F.array(found))).alias("pair")).select("pair.*")


def add_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: where the forms of a word lead in the end.

    Each round doubles the number of forms followed. A form is more frequent than
    its variants by a factor, so chains are short.
    """
    links = save(words.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = links.join(onward, "root", "left")
        followed = save(followed.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        links = followed.drop("moved")
        if followed.where("moved").isEmpty():
            break
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spellings(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, texts: Texts = stored_texts
) -> DataFrame:
    """Every word of the texts with its more usual form and the root of its group.

    Words are runs of letters with at least ``min_length`` characters that occur at
    least ``min_count`` times (``n``). ``form`` is the most frequent near word, the
    first in code-point order of equals, if it is FORM_RATIO times as frequent as the
    word, else null; ``form_n`` is its count and ``n_near`` the number of near words.
    Null and empty texts have no words; repeated rows count again; without words the
    result is empty. Other columns of ``docs`` play no part, unless ``texts`` reads
    them: it makes the texts of a batch of ``docs`` while their words are counted, so
    that changed texts need no Python process and no copy of their own.
    """
    words = save(count_words(docs, min_length, min_count, texts), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    found = words.join(best, "word", "left")
    usual = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = found.select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    return add_roots(save(found, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")

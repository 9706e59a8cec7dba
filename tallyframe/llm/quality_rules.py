"""Quality rules: fixed limits on words, then boosted trees over text statistics.

Every text is measured whole, inside Spark tasks. The trees learn from labelled
documents how the statistics of good and bad texts differ; they are kept from
learning that more symbols or more repetition could make a text better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.boosting import BoostedTrees, fit_boosted_trees
from tallyframe.llm.tables import hash_below
from tallyframe.llm.words import Texts, mix, portions

# The trees are fitted on at most about this many labelled documents.
TRAINING_DOCUMENTS = 20_000
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5
# A document goes only if the trees find it bad with some confidence.
MIN_PROBABILITY = 0.3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each measure the trees see, and whether a text may only get better (1) or
# worse (-1) as it grows.
MEASURES = {
    "words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_line_share": -1, "repeated_word_share": -1,
    "upper_share": -1, "digit_share": 0, "punctuation_share": 0, "distinct_share": 0, "line_length": 0,
}


def _flags(chars: bytes) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(chars)] = True
    return flags


_SYMBOL, _UPPER, _DIGIT = _flags(b"#*$%&|<>"), _flags(bytes(range(65, 91))), _flags(b"0123456789")
_PUNCTUATION = _flags(b".,;:!?")


def _repeats(keys: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For keys of several texts: seen earlier in the same text; seen more than once there."""
    own = mix(keys + text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    earlier, twice = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    earlier[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return earlier, twice


def measure(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each text, and the measures the trees see, one row per text."""
    each = np.arange(len(texts))
    n_words = np.diff(texts.word_offsets)
    characters = (texts.data & 0xC0) != 0x80
    word_chars = texts.per_text(characters & texts.in_word)
    n_symbols = texts.per_text(_SYMBOL[texts.data])

    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([texts.offsets[1:], breaks]))
    word_bytes = np.concatenate([[0], np.cumsum(texts.in_word)])
    spoken = word_bytes[ends] > word_bytes[starts]
    starts, ends = starts[spoken], ends[spoken]
    line_text = np.searchsorted(texts.offsets, starts, side="right") - 1
    repeated_line, _ = _repeats(texts.hash_spans(starts, ends), line_text)
    n_lines = np.bincount(line_text, minlength=len(texts))
    n_dup_lines = np.bincount(line_text[repeated_line], minlength=len(texts))

    first, hashes, offsets = texts.windows(WINDOW, short=False)
    _, twice = _repeats(hashes, np.repeat(each, np.diff(offsets)))
    covers = np.zeros(texts.word_offsets[-1] + WINDOW + 1, dtype=np.int64)
    np.add.at(covers, first[twice], 1)
    np.add.at(covers, first[twice] + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(covers) > 0)])
    n_repeat_words = np.diff(covered[texts.word_offsets])

    word_text = np.repeat(each, n_words)
    earlier_word, _ = _repeats(texts.word_hashes, word_text)
    distinct = n_words - np.bincount(word_text[earlier_word], minlength=len(texts))

    counts = dict(zip(COUNTS, (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), strict=True))
    words, chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    table = np.stack([
        np.log1p(n_words), word_chars / words, n_symbols / words, n_dup_lines / np.maximum(n_lines, 1),
        n_repeat_words / words, texts.per_text(_UPPER[texts.data]) / chars, texts.per_text(_DIGIT[texts.data]) / chars,
        texts.per_text(_PUNCTUATION[texts.data]) / words, distinct / np.sqrt(words), n_words / np.maximum(n_lines, 1),
    ], axis=1)
    return counts, table


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too many of them in repeated windows."""
    repeated = 100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    return (counts["n_words"] < MIN_WORDS) | repeated


@dataclass(frozen=True)
class QualityRules:
    """Fitted rules; without trees (nothing to learn from) only the limits hold."""

    trees: BoostedTrees | None
    min_probability: float = MIN_PROBABILITY

    def judge(self, texts: Texts) -> dict[str, np.ndarray]:
        counts, table = measure(texts)
        failed = base_failed(counts)
        score = self.trees.probability(table) if self.trees else np.ones(len(texts))
        return counts | {"base_failed": failed, "kept": ~failed & (score >= self.min_probability), "score": score}


def fit_quality_rules(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> QualityRules:
    """Rules learnt from documents labelled 1 (good) or 0 in ``labels.quality``.

    Labels that are null, or of documents that ``docs`` lacks, don't count. If
    all labels agree, or none is left, the rules have no trees.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sampled = hash_below(F.lit(min(1.0, training_documents / max(1, labels.count()))), F.col("doc_id"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in portions(batch["text"]):
                table = measure(texts)[1]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][rows], pa.array(list(table), pa.list_(pa.float64()))], ["doc_id", "measures"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    sample = docs.where(sampled).select("doc_id", "text").mapInArrow(measured, f"doc_id {kind}, measures array<double>")
    rows = sample.join(labels.where(sampled), "doc_id").select("doc_id", "measures", "quality").toArrow()
    if rows.num_rows == 0 or len(rows["quality"].unique()) < 2:
        return QualityRules(None)
    rows = rows.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    table = rows["measures"].combine_chunks().flatten().to_numpy().reshape(-1, len(MEASURES))
    return QualityRules(fit_boosted_trees(table, rows["quality"].to_numpy().astype(float), list(MEASURES.values())))


def quality_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Counts, base_failed, kept and score of every document.

    Null texts have no words and fail, as empty ones do. Repeated rows are
    judged one by one and alike.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in portions(batch["text"]):
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][rows]} | rules.judge(texts))

    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(
        judged, f"doc_id {kind}, {counts}, base_failed boolean, kept boolean, score double"
    )


def keep_good_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the rules keep."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in portions(batch.column(text_at)):
                yield batch[rows].filter(pa.array(rules.judge(texts)["kept"]))

    text_at = docs.columns.index("text")
    return docs.mapInArrow(kept, docs.schema)

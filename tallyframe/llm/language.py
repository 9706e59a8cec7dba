"""Language identification with string kernels.

Two texts are alike as far as they have the same character n-grams of several
lengths (a blended-spectrum presence kernel). Likeness to a few landmark texts
approximates the kernel (Nyström's method), and kernel ridge regression, one
language against the rest, turns it into scores. Fitting takes a bounded sample;
scoring is one matrix product for many texts inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.ngrams import presence
from tallyframe.llm.tables import hash_below
from tallyframe.llm.words import Texts, portions

COLUMNS = 1 << 13
# The model is fitted on at most about this many texts of each language, some
# of which are its landmarks.
TRAINING_TEXTS, LANDMARKS = 400, 16
RIDGE = 1e-3
SHARPNESS = 6.0
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # (n-gram columns, landmarks), each of length 1
    weights: np.ndarray  # (landmarks, languages)

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and a score of 0 to 1."""
        best, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        for rows, grams in presence(texts, len(self.landmarks)):
            margins = SHARPNESS * (_kernel(grams, self.landmarks) @ self.weights)
            odds = np.exp(margins - margins.max(axis=1, keepdims=True))
            best[rows], score[rows] = odds.argmax(axis=1), odds.max(axis=1) / odds.sum(axis=1)
        return best, score


def _kernel(grams: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both texts' numbers of them."""
    return (grams @ landmarks) / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))


def fit_kernel_model(grams: np.ndarray, languages: list[str]) -> LanguageModel:
    """A model from presence rows and the language of each."""
    names = sorted(set(languages))
    truth = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(truth == i)[:LANDMARKS] for i in range(len(names))])
    landmarks = grams[chosen].T / np.sqrt(np.maximum(grams[chosen].sum(axis=1), 1))
    values, vectors = np.linalg.eigh(_kernel(grams[chosen], landmarks).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = _kernel(grams, landmarks) @ whiten
    targets = np.where(truth[:, None] == np.arange(len(names)), 1.0, -1.0)
    ridge = RIDGE * len(features) * np.eye(features.shape[1])
    solved = np.linalg.solve(features.T @ features + ridge, features.T @ targets)
    return LanguageModel(names, landmarks.astype(np.float32), (whiten @ solved).astype(np.float32))


def fit_languages(docs: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModel | None:
    """A model of the languages in ``docs.lang``, or None without any such text.

    One pass counts the texts of each language (the driver holds one number
    for each), another takes an even sample of all.
    """
    docs = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "text", "lang")
    counts = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, training_texts / n))])

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in portions(batch["text"]):
                bits = [b.tobytes() for _, found in presence(texts, COLUMNS) for b in np.packbits(found > 0, axis=1)]
                yield pa.RecordBatch.from_arrays([batch["lang"][rows], pa.array(bits, pa.binary())], ["lang", "bits"])

    sample = docs.where(hash_below(shares[F.col("lang")], F.col("doc_id"), F.col("text"))).mapInArrow(grams, "lang string, bits binary")
    rows = sample.toArrow().sort_by([("lang", "ascending"), ("bits", "ascending")])
    if rows.num_rows == 0:
        return None
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), dtype=np.uint8).reshape(rows.num_rows, -1)
    order = np.random.default_rng(1).permutation(rows.num_rows)
    langs = rows["lang"].to_pylist()
    return fit_kernel_model(np.unpackbits(bits[order], axis=1).astype(np.float32), [langs[i] for i in order])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score of every document.

    Without a model, and for texts that are null or have no letter, the
    language is ``und`` and the score 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in portions(batch["text"]):
                known = [bool(text) and model is not None and any(map(str.isalpha, text)) for text in batch["text"][rows].to_pylist()]
                best, score = model.predict(texts) if model else (np.zeros(len(texts), dtype=int), np.zeros(len(texts)))
                names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch["doc_id"][rows], "lang_pred": pa.array(names, pa.string()), "score": np.where(known, score, 0.0)}
                )

    return docs.select("doc_id", "text").mapInArrow(identified, f"doc_id {kind}, lang_pred string, score double")

"""Document quality by co-training of two classifiers with different views.

One classifier sees how often a text has which character n-grams; the other sees only what a
catalogue of pages would note: language, source, length and layout. In each
round either one labels the unlabelled documents it is surest of for the other.
Both are then calibrated on labelled documents that neither was fitted on, and
their mean log-odds score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.ngrams import frequencies
from tallyframe.llm.quality_rules import measure
from tallyframe.llm.tables import hash_below
from tallyframe.llm.words import Texts, mix, portions

# Classifiers are fitted on at most about so many labelled and so many
# unlabelled documents.
LABELLED, UNLABELLED = 4_000, 4_000
TEXT_COLUMNS, NAME_COLUMNS = 4_096, 32
ROUNDS, PER_ROUND = 5, 200
MIN_SCORE = 0.3
_INPUT = ("doc_id", "text", "lang", "source")


@dataclass
class Classifier:
    """Logistic regression on standardised columns, with calibrated log-odds."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.slope * ((x - self.mean) / self.scale @ self.weights[1:] + self.weights[0]) + self.shift


def _newton(x: np.ndarray, y: np.ndarray, ridge: float, steps: int = 8, inner_steps: int = 100) -> np.ndarray:
    """Weights of a logistic regression, the constant first.

    Each step is solved by conjugate gradients, so no matrix of columns by columns is formed.
    """

    def forward(w: np.ndarray) -> np.ndarray:
        return x @ w[1:].astype(x.dtype) + w[0]

    def back(r: np.ndarray) -> np.ndarray:
        return np.concatenate([[r.sum()], r.astype(x.dtype) @ x])

    weights = np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(forward(weights), -30, 30)))
        curve = p * (1 - p) + 1e-6
        left = -(back(p - y) + ridge * weights)
        step, way, size = np.zeros_like(weights), left, left @ left
        enough = max(1e-4 * size, (1e-5 * len(y)) ** 2)
        for _ in range(inner_steps):
            if size <= enough:
                break
            bent = back(curve * forward(way)) + ridge * way
            far = size / (way @ bent)
            step, left = step + far * way, left - far * bent
            size, before = left @ left, size
            way = left + size / before * way
        weights = weights + step
    return weights


def fit_classifier(x: np.ndarray, y: np.ndarray, ridge: float = 10.0) -> Classifier:
    mean, scale = x.mean(axis=0), x.std(axis=0) + x.dtype.type(1e-6)
    return Classifier(mean, scale, _newton((x - mean) / scale, y, ridge))


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray) -> tuple[Classifier, Classifier]:
    """One classifier for each view. ``labels`` has 1, 0, or -1 for unlabelled rows."""
    rows = np.arange(len(labels))
    known = labels >= 0
    held_out = known & (rows % 4 == 0)
    if len(set(labels[known & ~held_out])) < 2 or len(set(labels[held_out])) < 2:
        held_out = known  # too few labels to hold some back
    own = [np.where(held_out & (held_out != known).any(), -1, labels).astype(float) for _ in views]
    share = labels[known].mean()
    for round_number in range(ROUNDS + 1):
        models = [fit_classifier(x[y >= 0], y[y >= 0]) for x, y in zip(views, own, strict=True)]
        if round_number == ROUNDS:
            break
        sure = []
        for model, x in zip(models, views, strict=True):
            free = rows[~known]
            order = free[np.argsort(model.log_odds(x[free]), kind="stable")]
            bad = min(int(round(PER_ROUND * (round_number + 1) * (1 - share))), len(order) // 2)
            good = min(int(round(PER_ROUND * (round_number + 1) * share)), len(order) // 2)
            sure.append((order[:bad], order[len(order) - good :]))
        for y, (bad, good) in zip(own, reversed(sure), strict=True):
            y[~known] = -1
            y[bad], y[good] = 0, 1
    for model, x in zip(models, views, strict=True):
        shift, slope = _newton(model.log_odds(x[held_out])[:, None], labels[held_out], ridge=1.0)
        model.slope, model.shift = float(max(slope, 1e-3)), float(shift)
    return models[0], models[1]


def _names(column: pa.Array, salt: int) -> np.ndarray:
    """One column per hashed name, with a 1 in a row's own; null is a name too."""
    hashes = [Texts(np.frombuffer((x or "").encode(), np.uint8), np.array([0, len((x or "").encode())])) for x in column.to_pylist()]
    at = [int(mix(h.data.astype(np.uint64) + np.arange(len(h.data), dtype=np.uint64) * np.uint64(257) + np.uint64(salt)).sum() % NAME_COLUMNS) for h in hashes]
    return np.eye(NAME_COLUMNS)[at]


def _views(batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Both views of the documents, some at a time."""
    for rows, texts in portions(batch["text"]):
        layout = np.column_stack([measure(texts)[1], _names(batch["lang"][rows], 1), _names(batch["source"][rows], 2)])
        for part, content in frequencies(texts, TEXT_COLUMNS):
            yield slice(rows.start + part.start, rows.start + part.stop), content, layout[part]


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> tuple[Classifier, Classifier] | None:
    """Classifiers of ``labels.quality`` (1 good, 0 bad), or None if labels don't differ.

    Both samples are spread evenly over all documents.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    n_labels = labels.count()
    sampled = hash_below(F.lit(min(1.0, LABELLED / max(1, n_labels))), F.col("doc_id"))
    others = hash_below(F.lit(min(1.0, UNLABELLED / max(1, docs.count() - n_labels))), F.col("doc_id"), F.lit("unlabelled"))

    def viewed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, content, layout in _views(batch):
                both = [
                    pa.array([row.tobytes() for row in view.astype(kind)], pa.binary())
                    for view, kind in ((content, "<f2"), (layout, "<f4"))
                ]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][rows], *both], ["doc_id", "content", "layout"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    views = docs.where(sampled | others).select(*_INPUT).mapInArrow(viewed, f"doc_id {kind}, content binary, layout binary")
    joined = views.join(labels, "doc_id", "left").where(
        F.when(F.col("quality").isNotNull(), sampled).otherwise(others)
    )
    rows = joined.select("doc_id", "content", "layout", F.coalesce("quality", F.lit(-1)).alias("quality")).toArrow()
    rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "content", "layout")])
    y = rows["quality"].to_numpy()
    if len(set(y[y >= 0])) < 2:
        return None
    content = np.frombuffer(b"".join(rows["content"].to_pylist()), dtype="<f2").reshape(len(y), -1).astype(np.float32)
    layout = np.frombuffer(b"".join(rows["layout"].to_pylist()), dtype="<f4").reshape(len(y), -1).astype(np.float64)
    return co_train((content, layout), y)


def score_quality(docs: DataFrame, models: tuple[Classifier, Classifier] | None) -> DataFrame:
    """doc_id, content_score, metadata_score, score and kept of every document.

    Scores are probabilities of good quality. Without models all documents are
    kept with null scores; null and empty texts are scored like others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    if models is None:
        empty = [F.lit(None).cast("double").alias(c) for c in ("content_score", "metadata_score", "score")]
        return docs.select("doc_id", *empty, F.lit(True).alias("kept"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = lambda odds: 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        for batch in batches:
            for rows, *views in _views(batch):
                odds = [model.log_odds(x) for model, x in zip(models, views, strict=True)]
                score = chance((odds[0] + odds[1]) / 2)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][rows], "content_score": chance(odds[0]), "metadata_score": chance(odds[1]),
                    "score": score, "kept": score >= MIN_SCORE,
                })

    return docs.select(*_INPUT).mapInArrow(
        scored, f"doc_id {kind}, content_score double, metadata_score double, score double, kept boolean"
    )

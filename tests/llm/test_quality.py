"""What the quality operators learn from made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tallyframe.llm.co_training import _views, fit_classifier
from tallyframe.llm.quality_rules import MEASURES, measure
from tallyframe.llm.words import portions


def test_content_tells_quality_at_every_length():
    # Made-up texts: good and bad ones have the same words, but not equally often.
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(400)]
    weights = [[4 - 3 * (i % 2) for i in range(400)], [1 + 3 * (i % 2) for i in range(400)]]
    good, lengths = np.array([rng.randrange(2) for _ in range(360)]), np.array([300, 1_000, 10_000] * 120)
    texts = [" ".join(rng.choices(words, weights[y], k=n)) for y, n in zip(good, lengths, strict=True)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "lang": ["en"] * 360, "source": ["web"] * 360})
    content = np.concatenate([view for _, view, _ in _views(batch)])
    right = (fit_classifier(content[:240], good[:240]).log_odds(content[240:]) > 0) == good[240:]
    for n in (300, 1_000, 10_000):
        assert right[lengths[240:] == n].mean() >= 0.9


def test_distinct_words_are_measured():
    texts = ["a b c a", "a b", None, "x x x x x x x x x"]
    (_, found), = portions(pa.array(texts))
    got = measure(found)[1][:, list(MEASURES).index("distinct_share")]
    assert np.allclose(got, [3 / 2, 2 / np.sqrt(2), 0, 1 / 3])

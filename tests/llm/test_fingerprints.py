"""The lexicon of the fingerprints, and fingerprints of very short texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyframe.llm import fingerprints
from tallyframe.llm.words import portions


def _terms(text):
    (_, found), = portions(pa.array([text]))
    return set(found.word_hashes.tolist())


def test_lexicon_has_the_terms_in_the_band_and_no_others(spark, monkeypatch):
    # 400 documents: the band is from 2.5 to 163 documents. So many single words
    # would fill any table of a fixed, smaller size.
    texts = [" ".join(["all", f"some{i % 40}", *(f"once{i}x{k}" for k in range(3_000))]) for i in range(400)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    want = _terms(" ".join(f"some{i}" for i in range(40)))
    assert set(fingerprints.build_lexicon(docs).tolist()) == want
    monkeypatch.setattr(fingerprints, "COUNTS_AT_ONCE", 1_000)
    (batch,) = pa.table({"text": texts[:80]}).to_batches()
    n = {}
    for rows in fingerprints._count_terms(iter([batch, batch])):
        for term, found in zip(rows["term"].to_pylist(), rows["n"].to_pylist(), strict=True):
            n[term] = n.get(term, 0) + found
    assert len(n) == 1 + 40 + 80 * 3_000 and sorted(n.values())[-41:] == [4] * 40 + [160]


def test_short_texts_have_fingerprints_of_their_own():
    texts = [f"word{i}" for i in range(300)] + [""]
    (_, found), = portions(pa.array(texts))
    made = fingerprints.fingerprint_texts(found, np.zeros(0, dtype=np.uint64))
    assert len(set(made)) == 301 and set(made[-1]) == {"0"}

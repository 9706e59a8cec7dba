"""Personal data against the plain rules, and the tagger on forms it has not seen.

All addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tallyframe.llm import personal_data as pd_
from tallyframe.llm.tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple]:
    spans = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        spans += [(m.start(), number, m.end()) for m in re.finditer(pattern, text) if kind == "email" or pd_.valid(kind, m[0])]
    return sorted(spans)


def test_rules_equal_plain_patterns():
    rng = random.Random(3)
    for _ in range(20000):
        text = "".join(rng.choices("a1@.+- (é25", k=rng.randint(0, 40)))
        assert pd_.rule_spans(text) == plain_spans(text), text


def test_card_and_address_limits():
    assert pd_.valid("card", "4111 1111 1111 1111") and not pd_.valid("card", "4111 1111 1111 1112")
    assert pd_.valid("ip", "0.255.001.9") and not pd_.valid("ip", "1.2.3.256")


def test_gradient():
    rng = np.random.default_rng(0)
    tagger = Tagger(5, 3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    symbols, tags = rng.integers(0, 5, (7, 4)), rng.integers(0, 3, (7, 4))
    _, gradient = tagger.gradient(symbols, tags)
    for name, values in tagger.weights.items():
        at = tuple(rng.integers(0, n) for n in values.shape)
        losses = []
        for step in (1e-3, -2e-3):
            values[at] += step
            losses.append(tagger.gradient(symbols, tags)[0])
        values[at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - gradient[name][at]) < 1e-3, name


def _texts(rng: random.Random, n: int, phone: str) -> list[str]:
    digits = lambda k: "".join(rng.choices("0123456789", k=k))
    word = lambda: "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9)))
    texts = []
    for i in range(n):
        item = [
            f"{word()}.{digits(2)}@{word()}.example.com", ".".join(str(rng.randint(0, 255)) for _ in range(4)),
            phone.format(digits(3), digits(4)), f"{digits(rng.randint(1, 12))}", f"{digits(4)}, {digits(2)}.{digits(2)}",
        ][i % 5]
        texts.append(" ".join([*(word() for _ in range(rng.randint(0, 30))), item, *(word() for _ in range(rng.randint(0, 30)))]))
    return texts


def test_finds_looser_forms_and_keeps_the_rules(spark):
    rng = random.Random(7)
    usual = _texts(rng, 1500, "+1 ({}) 555-{}")
    loose = _texts(rng, 500, "({}) 555-{}")
    texts = [*usual, *loose, None, "", usual[0], "x" * 100_000 + " 1.2.3.4 " + "9" * 50_000]
    rows = [(i if i else None, t, 0) for i, t in enumerate(texts)]
    got = pd_.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, spans int")).collect()
    assert len(got) == len(rows)
    found = {row.doc_id: row for row in got}
    for doc_id, text, _ in rows:
        row, spans = found[doc_id], plain_spans(text or "") if len(text or "") < 50_000 else [(100_001, 1, 100_008)]
        written = [f"{pd_.KINDS[k]}:{s}:{e}" for s, k, e in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[1] == k for s in spans) for k in range(4))
        assert set(written) <= set(row.spans.split(",")) | {""}
    hits = extra = 0
    for i, text in enumerate(loose, len(usual)):
        m = re.search(r"\([0-9]{3}\) 555-[0-9]{4}", text)
        added = set(found[i].spans.split(",")) - {f"{pd_.KINDS[k]}:{s}:{e}" for s, k, e in plain_spans(text)} - {""}
        right = {f"phone:{m.start()}:{m.end()}"} if m else set()
        hits += bool(right & added)
        extra += len(added - right)
    assert hits >= 90 and extra <= 5, (hits, extra)


def test_no_documents(spark):
    assert pd_.find_personal_data(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []

"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from tallyframe.llm.spelling import edited_keys, group_spellings, symbols_for


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[start + 1 :] == b[start + 1 :]
    return len(b) == len(a) + 1 and a[start:] == b[start + 1 :]


def compared_with_all(texts: list[str | None]) -> set[tuple]:
    runs = Counter()
    for text in texts:
        runs.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    form, near = {}, {}
    for word, n in words.items():
        near[word] = sorted((-words[w], w) for w in words if one_edit_apart(word, w))
        if near[word] and -near[word][0][0] >= 2 * n:
            form[word] = near[word][0][1]
    rows = set()
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return rows


def test_same_groups_as_comparing_all_words(spark):
    rng = random.Random(5)
    # Few letters, so that many words are near each other; doubled letters, accents and ties among them.
    words = ["".join(rng.choices("abéß", k=rng.randint(4, 9))) for _ in range(400)]
    words += ["a" * n for n in range(4, 9)] + ["Éclair", "éclair", "ÉCLAIR", "x" * 5000, "x" * 5001]
    texts = [" ".join([rng.choice([w, w.upper()]) if w.isascii() else w] * rng.choice([1, 3, 3, 6, 7, 12, 25])) for w in words]
    texts += [None, "", "1234 ,.", texts[0], "chain-chain'chain×÷"] + ["xyz " * 2000]
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, n string")
    got = group_spellings(docs).collect()
    want = compared_with_all(texts)
    assert len(got) == len(want)
    assert {tuple(row) for row in got} == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
    assert group_spellings(spark.createDataFrame([], "text string")).collect() == []


def test_only_replaced_and_deleted_letters_are_written_out():
    words = ["stream", "streak", "settle"]
    made = sum(len(rows) for rows, _ in edited_keys(words, 100_000))
    assert made <= len(words) * (1 + 6 * (symbols_for(6, 100_000) - 1) + 6)

"""The filter audit against applying the filters one after the other, in every order."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tallyframe.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id bigint, text string, source string, digest string"
LABELS = "doc_id bigint, quality int, toxic int"
PLAIN = " ".join(f"word{i}" for i in range(60))


def applied_in_turn(docs: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    judged = []
    for doc_id, text, source, _ in docs:
        text = text or ""
        words = WORD.findall(text)
        order_of = lambda d: (d is None, d)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((d[1] or "") == text and order_of(d[0]) < order_of(doc_id) for d in docs),
        }
        judged.append((source or "", fails, *labels.get(doc_id, (0, 0))))
    rows, removed_in_all = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {source for source, *_ in judged}:
            left = [d for d in judged if d[0] == part]
            everyone = list(left)
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if d[1][letter]]
                left = [d for d in left if not d[1][letter]]
                failing = [d for d in everyone if d[1][letter]]
                removed_in_all[part, letter] += len(gone)
                rows[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(d[1].values()) == 1 for d in failing),
                    sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone),
                )
    return {(*key, *counts, removed_in_all[key[0], key[1][key[2] - 1]]) for key, counts in rows.items()}


def _docs() -> list[tuple]:
    texts = [PLAIN, "short", None, "", "a b " * 40, PLAIN.upper(), PLAIN + " 100%", "é " * 55, PLAIN + " x" * 4000]
    docs = [(i, texts[i * 7 % len(texts)], ("web", None, "", "books")[i % 4], "not the digest") for i in range(60, 0, -1)]
    return [*docs, docs[3], docs[-1], (None, PLAIN, "web", None), (None, "only without an id", "web", None)]


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_any_arrival_order_gives_the_same_report(spark, scratch_dir, files_per_batch):
    docs = _docs()
    # The files arrive one after the other, the smallest ids last.
    for start in range(0, len(docs), 16):
        spark.createDataFrame(docs[start : start + 16], DOCUMENTS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/docs")
    labels = {i: (i % 2, i % 3) for i in range(1, 50)}
    table = spark.createDataFrame([(i, *row) for i, row in labels.items()], LABELS)
    got = audit_filters(spark, f"{scratch_dir}/docs", table, files_per_batch).collect()
    assert len(got) == 3 * 600
    assert {tuple(row) for row in got} == applied_in_turn(docs, labels)


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch_dir}/docs")
    assert audit_filters(spark, f"{scratch_dir}/docs", spark.createDataFrame([], LABELS)).collect() == []

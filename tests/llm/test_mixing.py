"""Every source's words come within one word of its target."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyframe.llm.mixing import mixing_amounts


@pytest.mark.parametrize("seed", [0, 1])
def test_no_epoch_is_lost(spark, seed):
    rng = random.Random(seed)
    # With these sizes the third target, 19.6, is nearly twice its source.
    sizes = [100, 47, 10] if seed == 0 else [rng.randint(1, 60) for _ in range(40)]
    rows = []
    for number, size in enumerate(sizes):
        cuts = sorted({0, size, *(rng.randint(0, size) for _ in range(3))})
        rows += [(len(rows) + i, f"s{number:02}", "w " * (b - a)) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    mix = mixing_amounts(spark.createDataFrame(rows, "doc_id bigint, source string, text string"))
    sources = spark.createDataFrame([(r[0], r[1]) for r in rows], "doc_id bigint, source string")
    got = mix.join(sources, "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    got = got.collect()
    assert len(got) == len(sizes)
    assert all(abs(row.taken - row.target) <= 1 for row in got), got

"""Invariants across reports: counts agree, and nothing depends on layout or ANSI mode."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tallyframe.plans.entries import clean_entries
from tallyframe.sources.tables import read_committees, read_entries


@pytest.fixture(scope="module")
def entries(spark, odd):
    return clean_entries(read_entries(spark, odd), read_committees(spark, odd))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_cleaning_keeps_rows_and_flags_add_up(spark, odd, entries):
    assert entries.count() == read_entries(spark, odd).count()
    assert entries.where(F.col("is_medalist") != F.col("gold") + F.col("silver") + F.col("bronze")).count() == 0

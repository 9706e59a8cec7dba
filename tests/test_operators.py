"""Edge cases of the generic operators and column functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import award_flags, parse_decimal, parse_year, round_half_up, safe_ratio, trim_spaces
from tallyframe.operators.aggregates import aggregate_available, pivot_fill, reaggregate
from tallyframe.operators.columns import drop_null_rows, fill_or_add, row_total
from tallyframe.operators.joins import bounded_broadcast, lookup_join
from tallyframe.operators.ranking import competition_rank, rank_within, top_per_group
from tallyframe.sources.tables import MissingColumnsError, conform, with_region_label
from tallyframe import schemas


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_measurement_text_rule(spark):
    good = ["24", "-3", "72.5", "007"]
    bad = ["NA", "", " 24", "+5", ".5", "5.", "1e3", "NaN", "Infinity", "1,5", "24\n", None]
    assert _one(spark, good, parse_decimal) == [24.0, -3.0, 72.5, 7.0]
    assert _one(spark, bad, parse_decimal) == [None] * len(bad)


def test_year_rule(spark):
    values = ["1992", "1992.7", "NA", "3000000000", " 1996 ", "1996.0", "-1992.7", "NaN", None]
    assert _one(spark, values, parse_year) == [1992, 1992, None, None, 1996, 1996, -1992, None, None]


def test_trim_only_spaces(spark):
    assert _one(spark, ["  a  ", "\ta", " a", "a b"], trim_spaces) == ["a", "\ta", " a", "a b"]


def test_award_flags_are_exact(spark):
    df = spark.createDataFrame([("Gold",), (" Gold",), ("gold",), ("None",), ("NA",)], "medal string")
    listed = df.select(*[c.alias(n) for n, c in award_flags("medal").items()]).collect()
    assert [r.is_medalist for r in listed] == [1, 0, 0, 0, 0]
    script = df.select(*[c.alias(n) for n, c in award_flags("medal", "not_sentinel").items()]).collect()
    assert [r.is_medalist for r in script] == [1, 1, 1, 0, 1]
    with pytest.raises(ValueError):
        award_flags("medal", "other")


def test_ratio_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(57, 800), (23, 40), (1, 0)], "n int, d int")
    got = [r[0] for r in df.select(round_half_up(safe_ratio("n", "d"), 4)).collect()]
    assert got == [0.0713, 0.575, None]
    got2 = [r[0] for r in df.select(round_half_up(safe_ratio("n", "d"), 2)).collect()]
    assert got2[1] == 0.58


def test_lookup_join_keeps_unmatched_and_null_keys(spark):
    fact = spark.createDataFrame([("A",), (None,), ("Z",)], "k string")
    lookup = spark.createDataFrame([("A", "x"), ("B", "y")], "k string, v string")
    got = sorted(lookup_join(fact, lookup.withColumnRenamed("k", "lk"), "k", "lk", ["v"]).collect(), key=str)
    assert len(got) == 3 and {r.v for r in got} == {"x", None}
    dup = lookup.unionByName(spark.createDataFrame([("A", "z")], "k string, v string"))
    assert lookup_join(fact, dup.withColumnRenamed("k", "lk"), "k", "lk", ["v"]).count() == 4


def test_bounded_broadcast_falls_back_when_large(spark):
    df = spark.range(10)

    def hinted(frame):
        return "strategy=broadcast" in frame._jdf.queryExecution().analyzed().toString()

    assert hinted(bounded_broadcast(df, 100))
    assert not hinted(bounded_broadcast(df, 5))
    assert bounded_broadcast(df, 5).count() == 10


def test_lookup_headers(spark):
    cases = {
        "noc string, region string": ("K", "R"),
        "noc string, region_name string": ("K", "R"),
        "noc string": ("K", "K"),
        "code string, region string": ("K", "R"),
        "code string": ("K", "K"),
    }
    for ddl, want in cases.items():
        n = len(ddl.split(","))
        df = spark.createDataFrame([("K", "R")[:n]], ddl)
        assert tuple(with_region_label(df).select("noc", "region").first()) == want


def test_missing_required_columns_are_named_together(spark):
    df = spark.createDataFrame([(1, "x")], "ID int, Name string")
    with pytest.raises(MissingColumnsError) as err:
        conform(df, schemas.RAW_ENTRIES, schemas.REQUIRED_ENTRY_COLUMNS, "entries")
    assert set(err.value.missing) == {"sex", "team", "noc", "year", "sport", "event"}


def test_fill_total_and_drop(spark):
    df = spark.createDataFrame([(1, None), (2, 3)], "a int, b int")
    assert [r.b for r in fill_or_add(df, "b", 0).collect()] == [0, 3]
    assert [r.c for r in fill_or_add(df, "c", "x").collect()] == ["x", "x"]
    assert [r.t for r in row_total(df, ["a", "b"], "t").collect()] == [None, 5]
    assert drop_null_rows(df, ["b"]).count() == 1


def test_rankings(spark):
    df = spark.createDataFrame([("y", "a", 3), ("y", "b", 3), ("y", "c", 1), ("z", "d", 2)], "g string, k string, v int")
    ranked = {r.k: r.rank for r in rank_within(df, ["g"], [F.desc("v"), F.asc("k")]).collect()}
    assert ranked == {"a": 1, "b": 2, "c": 3, "d": 1}
    shared = {r.k: r.rank for r in competition_rank(df, ["g"], [F.desc("v")]).collect()}
    assert shared == {"a": 1, "b": 1, "c": 3, "d": 1}
    assert {r.k for r in top_per_group(df, ["g"], [F.desc("v"), F.asc("k")]).collect()} == {"a", "d"}


def test_aggregate_helpers(spark):
    df = spark.createDataFrame([(None, "F", 2), (None, "X", 1), (2000, "M", 4)], "year int, sex string, n int")
    wide = {r.year: (r.F, r.M) for r in pivot_fill(df, "year", "sex", "n", ["F", "M"]).collect()}
    assert wide == {None: (2, 0), 2000: (0, 4)}
    assert {r.year: r.n for r in reaggregate(df, ["year"], "n").collect()} == {None: 3, 2000: 4}
    out = aggregate_available(df, ["year"], {"total": (["n"], lambda: F.sum("n")), "mean_age": (["age"], lambda: F.avg("age"))})
    assert out.columns == ["year", "total"]


def test_years_are_plain_numbers_and_huge_values_keep_the_mean(spark):
    # Made-up cells: forms a cast would read although they are no decimal numbers.
    from tallyframe.functions.numbers import mean_half_up, parse_year

    texts = ["1996", " 1996.0 ", "1996d", "1996f", "0x1p3", "NaN", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "y string").select(parse_year("y").alias("y")).collect()
    assert [r.y for r in rows] == [1996, 1996] + [None] * 6
    ages = spark.createDataFrame([("a", 1e23), ("a", 1.0), ("b", 68.1), ("b", 68.05), ("c", None)], "k string, age double")
    got = {r.k: r.m for r in ages.groupBy("k").agg(mean_half_up("age", 2).alias("m")).collect()}
    assert got == {"a": 5e22, "b": 68.08, "c": None}


def test_lookup_labels_under_other_headers(spark):
    named = spark.createDataFrame([("AAA", "Alpha")], "NOC string, Region_Name string")
    assert with_region_label(named).first().region == "Alpha"
    assert with_region_label(named.select("NOC")).first().region == "AAA"

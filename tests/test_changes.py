"""CSV archives, report changes and the tally's history against direct computation."""

from __future__ import annotations

import glob
from collections import Counter, defaultdict

import pytest

from tallyframe import queries
from tallyframe.plans import changes
from tallyframe.plans.archive import region_counts
from tallyframe.sources import csv_files
from tallyframe.sources.csv_files import read_csv_inferred, write_csv


def test_inferred_types_change_no_value(spark, scratch_dir):
    # Made-up values: each column but the first two has one that a number would not keep.
    rows = [("1", "1.5", "007", "24", " 1", "a\r\nb", None), ("-20", "2.0", "7", "24.0", "2", "", None), (None, None, "8", "1e1", "3", " x ", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    write_csv(df, f"{scratch_dir}/t")
    back = read_csv_inferred(spark, f"{scratch_dir}/t")
    assert [t for _, t in back.dtypes] == ["bigint", "double", *["string"] * 5]
    assert Counter(tuple(r) for r in back.select(*[back[c].cast("string") for c in back.columns]).collect()) == Counter(rows)


def test_csv_files_are_parsed_once(spark, scratch_dir):
    # Made-up rows: a repeated one, one without values and a column without any.
    rows = [(1, "x", None), (1, "x", None), (None, None, None)]
    write_csv(spark.createDataFrame(rows, "a int, b string, c string"), f"{scratch_dir}/t")
    back = read_csv_inferred(spark, f"{scratch_dir}/t")
    # Once types are known, nothing reads the CSV files again.
    assert "FileScan csv" not in back._jdf.queryExecution().executedPlan().toString()
    assert back.dtypes == [("a", "bigint"), ("b", "string"), ("c", "string")]
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
    # A file with a header and no rows.
    write_csv(spark.createDataFrame([], "a int, b string").coalesce(1), f"{scratch_dir}/empty")
    empty = read_csv_inferred(spark, f"{scratch_dir}/empty")
    assert empty.dtypes == [("a", "string"), ("b", "string")] and empty.count() == 0


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_archive_counts_equal_those_of_the_tables(spark, folder, request):
    tables = request.getfixturevalue(folder)
    forms = defaultdict(set)
    for row in queries.load_csv_archive(spark, tables).collect():
        forms[row.lookup_form].add(tuple(row)[1:])
    want = {tuple(row) for row in region_counts(queries.cleaned(spark, tables)).collect()}
    assert forms["region"] == forms["region_name"] == forms["first_column"] == want
    assert forms["code_only"] != want and sum(r[1] for r in forms["code_only"]) == sum(r[1] for r in want)


def test_report_changes(spark, odd, scratch_dir):
    entries = queries.cleaned(spark, odd)
    for _ in range(2):
        counts = {row.report: row for row in changes.publish_report_changes(entries, scratch_dir).collect()}
    newest = max(row.loaded_at for row in entries.select("loaded_at").collect())
    old = changes.all_reports(entries.where(entries.loaded_at < newest))
    for name, report in changes.all_reports(entries).items():
        keys = changes.REPORT_KEYS[name]
        key_of = lambda row: tuple(row[k] for k in keys)
        before = {key_of(row): tuple(row) for row in old[name].collect()}
        after = {key_of(row): tuple(row) for row in report.collect()}
        both = before.keys() & after.keys()
        changed = {k for k in both if before[k] != after[k]}
        assert tuple(counts[name]) == (name, len(after) - len(both), len(before) - len(both), len(changed), len(both) - len(changed))
        written = spark.read.parquet(f"{scratch_dir}/{name}").collect()
        marks = {"added": after.keys() - both, "removed": before.keys() - both, "changed": changed}
        assert Counter((r.change, key_of(r)) for r in written) == Counter((m, k) for m, ks in marks.items() for k in ks)


def test_careers_that_a_load_leaves_alone_are_only_counted(spark, tiny, scratch_dir):
    entries = queries.cleaned(spark, tiny)
    counts = {row.report: row for row in changes.publish_report_changes(entries, scratch_dir).collect()}
    newest = max(row.loaded_at for row in entries.select("loaded_at").collect())
    touched = {row.id for row in entries.where(entries.loaded_at == newest).select("id").collect()}
    career = counts["athlete_career_summary"]
    compared = spark.read.parquet(f"{scratch_dir}/compared/athlete_career_summary").collect()
    assert {row.id for row in compared} == touched
    assert career.added + career.changed + career.unchanged == entries.select("id", "name", "sex").distinct().count()


def test_csv_folder_is_split_into_files_of_bounded_length(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv_files, "_ROWS_PER_FILE", 2)
    df = spark.range(5).coalesce(1)
    assert write_csv(df, f"{scratch_dir}/t") == 5
    assert len(glob.glob(f"{scratch_dir}/t/*.csv")) == 3
    assert sorted(r.id for r in read_csv_inferred(spark, f"{scratch_dir}/t").collect()) == [0, 1, 2, 3, 4]

"""Delivered CSV files: splitting, binding, auditing, inference and merging."""

from __future__ import annotations

import csv
import io
from collections import Counter

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe import queries, schemas
from tallyframe.plans import uploads
from tallyframe.sources import delimited
from tallyframe.sources.delimited import BOM, split_records
from tallyframe.sources.tables import read_committees, read_upload_batches

FIELDS = list(schemas.ENTRY_FIELDS)


def _csv_module_records(body: str):
    """Independent parse with Python's csv module: header, then records."""
    text = body[len(BOM):] if body.startswith(BOM) else body
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return rows[0], rows[1:]


def _expected_records(tables_dir: str):
    bodies = duckdb.sql(
        f"SELECT batch_id, body FROM read_parquet('{tables_dir}/upload_batches.parquet')"
    ).fetchall()
    out = Counter()
    for batch_id, body in bodies:
        header, records = _csv_module_records(body)
        names = [h.lower() for h in header]
        for no, rec in enumerate(records, start=1):
            if len(rec) != len(header):
                continue
            values = {n: (v if v != "" else None) for n, v in zip(names, rec)}
            out[(batch_id, no, *[values.get(f) for f in FIELDS])] += 1
    return out


def test_split_records_dialect():
    # Made-up CSV text covering the dialect's corners.
    text = BOM + 'a,b,c\r\n1,"x, ""y""\nz",\r\r\n2,,3\n\n4,5\r"6",7,8'
    got = split_records(text)
    assert [r[1] for r in got] == [
        ["a", "b", "c"],
        ["1", 'x, "y"\nz', None],
        ["2", None, "3"],
        ["4", "5"],
        ["6", "7", "8"],
    ]
    assert got[1][0] == '1,"x, ""y""\nz",'


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_parse_matches_csv_module(spark, data_root, which):
    tables_dir = str(data_root / which)
    got = Counter(tuple(r) for r in queries.parse_upload_batches(spark, tables_dir).collect())
    assert got == _expected_records(tables_dir)


def test_audit_counts_and_duplicates(spark, data_root):
    tables_dir = str(data_root / "sf0.1")
    audit = {r.batch_id: r for r in queries.upload_batch_audit(spark, tables_dir).collect()}
    rows = duckdb.sql(
        f"SELECT batch_id, received_at, body FROM read_parquet('{tables_dir}/upload_batches.parquet')"
    ).fetchall()
    assert set(audit) == {b for b, _, _ in rows}
    first_of = {}
    for b, at, body in sorted(rows, key=lambda r: (r[1], r[0])):
        first_of.setdefault(body, b)
    for b, _, body in rows:
        header, records = _csv_module_records(body)
        r = audit[b]
        assert r.records == len(records)
        assert r.malformed == sum(len(x) != len(header) for x in records)
        assert r.header_ok == (sorted(h.lower() for h in header) == sorted(FIELDS))
        assert r.duplicate_of == (first_of[body] if first_of[body] != b else None)


def test_infer_schema_rules(spark):
    # Made-up records: one column per inference outcome.
    data = [
        {"id": "1", "name": "2147483648", "sex": "1.5", "age": "NA", "height": None,
         "weight": "-7", "team": "+3", "noc": "1e3", "games": "9223372036854775808"},
        {"id": "-2", "name": "5", "sex": "2", "age": "3", "height": None,
         "weight": "x", "team": "4", "noc": ".5", "games": "1"},
    ]
    rows = [tuple([1, i + 1] + [d.get(f) for f in FIELDS]) for i, d in enumerate(data)]
    records = spark.createDataFrame(rows, schemas.PARSED_RECORDS)
    got = {r.column: (r.type, r.non_null) for r in uploads.infer_upload_schema(records).collect()}
    assert got["id"] == ("int", 2)
    assert got["name"] == ("bigint", 2)
    assert got["sex"] == ("double", 2)
    assert got["age"] == ("string", 2)
    assert got["height"] == ("string", 0)
    assert got["weight"] == ("string", 2)
    assert got["team"] == ("int", 2)
    assert got["noc"] == ("double", 2)
    assert got["games"] == ("double", 2)


def test_merge_is_idempotent_and_resumable(spark, sf001, scratch_dir):
    batches = read_upload_batches(spark, sf001)
    committees = read_committees(spark, sf001)
    expected = uploads.clean_entries(uploads.counted_records(batches), committees)
    want = Counter(tuple(r) for r in expected.collect())
    store = f"{scratch_dir}/store"
    first = Counter(tuple(r) for r in uploads.merge_upload_batches(spark, store, batches, committees).collect())
    assert first == want
    again = Counter(tuple(r) for r in uploads.merge_upload_batches(spark, store, batches, committees).collect())
    assert again == want
    # A resent copy of a merged file under a new id and name adds nothing.
    resent = batches.limit(1).withColumns(
        {"batch_id": F.lit(99_999_999).cast("bigint"), "file_name": F.lit("resent.csv")}
    )
    more = uploads.merge_upload_batches(spark, store, batches.unionByName(resent), committees)
    assert Counter(tuple(r) for r in more.collect()) == want


def test_merge_resumes_after_stop_before_log(spark, sf001, scratch_dir):
    batches = read_upload_batches(spark, sf001)
    committees = read_committees(spark, sf001)
    store = f"{scratch_dir}/store"
    rows = uploads.clean_entries(uploads.counted_records(batches), committees).withColumn(
        "delivery", F.col("batch_id")
    )
    # A run that wrote its rows but stopped before logging the deliveries.
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(
        f"{store}/entries"
    )
    got = uploads.merge_upload_batches(spark, store, batches, committees)
    assert Counter(tuple(r) for r in got.collect()) == Counter(
        tuple(r) for r in rows.drop("delivery").collect()
    )


def test_merge_query_includes_feed_rows(spark, sf001):
    merged = queries.merge_upload_batches(spark, sf001)
    feed = queries.clean_entries(spark, sf001)
    extra = uploads.counted_records(read_upload_batches(spark, sf001))
    assert merged.count() == feed.count() + extra.count()


def test_malformed_records_and_incomplete_headers_are_set_aside(spark, scratch_dir):
    import datetime as dt

    # Made-up delivered files: one with its header in another order and a
    # short record, one whose header lacks the sport, one without medals.
    header = ",".join(reversed([f.upper() for f in FIELDS]))
    good = "\r".join(
        [
            BOM + header,
            ",".join(reversed(["7", "Ann", "F", "20", "NA", "NA", "T", "AAA", "2000 Summer", "2000",
                               "Summer", "C", "Judo", "Judo Women's Open", "Gold"])),
            "",
            "1,2,3",
        ]
    )
    bad = "\n".join([",".join(f for f in FIELDS if f != "sport"), ",".join(["x"] * 14)])
    no_medals = "\n".join([",".join(FIELDS[:-1]), ",".join(["x"] * 14)])
    batches = spark.createDataFrame(
        [(1, "good.csv", dt.datetime(2025, 1, 1), good), (2, "bad.csv", dt.datetime(2025, 1, 2), bad),
         (3, "no_medals.csv", dt.datetime(2025, 1, 3), no_medals)],
        schemas.UPLOAD_BATCHES,
    )
    records, malformed, rejected = uploads.parse_upload_batches(batches)
    rows = records.orderBy("batch_id").collect()
    assert len(rows) == 2 and rows[1].event == "x" and rows[1].medal is None
    assert rows[0].batch_id == 1 and rows[0].record_no == 1
    assert rows[0].id == "7" and rows[0].medal == "Gold" and rows[0].height == "NA"
    assert [tuple(r) for r in malformed.collect()] == [(1, 2, "1,2,3")]
    assert [tuple(r) for r in rejected.collect()] == [(2, "bad.csv")]
    audit = {r.batch_id: r for r in uploads.upload_batch_audit(batches).collect()}
    assert audit[1].header_ok and not audit[2].header_ok
    assert (audit[1].records, audit[1].malformed) == (2, 1)
    assert not audit[3].header_ok
    # A merge keeps what it sets aside, and a second one adds nothing.
    committees = spark.createDataFrame([("AAA", "Aland", None)], "noc string, region string, notes string")
    for _ in range(2):
        assert uploads.merge_upload_batches(spark, scratch_dir, batches, committees).count() == 2
        assert [r.raw for r in spark.read.parquet(f"{scratch_dir}/malformed").collect()] == ["1,2,3"]
        assert [r.file_name for r in spark.read.parquet(f"{scratch_dir}/rejected_files").collect()] == ["bad.csv"]


def test_records_of_many_files_are_handed_on_in_small_frames():
    # Made-up files of 201 lines each.
    files = pd.DataFrame({"batch_id": range(300), "body": ["id,name\n" + "1,x\n" * 200] * 300})
    frames = list(delimited.records_of_files(iter([files])))
    assert max(map(len, frames)) < delimited.ROWS_PER_FRAME + 201
    rows = pd.concat(frames)
    assert list(zip(rows.batch_id, rows.record_no)) == [(f, r) for f in range(300) for r in range(201)]

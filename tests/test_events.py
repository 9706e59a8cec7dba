"""Event ids, the results book, reconciliation, the archive by Games and the cube."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyframe import queries
from tallyframe.plans import events, games_archive, reconcile
from tallyframe.schemas import CLEAN_ENTRIES, EVENT_REGISTER
from tallyframe.sources.tables import read_entries, read_event_register

TABLES = pytest.mark.parametrize("folder", ["tiny", "odd"])


@pytest.fixture(scope="module")
def register(spark):
    rows = [(7, "Judo", "Judo Men's Open", False), (5, "Judo", "Judo Men’s  Open", True), (9, "Polo", "Polo Mixed", None), (1, None, "Polo Mixed", True)]
    return spark.createDataFrame(rows, EVENT_REGISTER)


def test_respelling_events_keeps_their_ids(spark, tiny):
    raw, known = read_entries(spark, tiny), read_event_register(spark, tiny)
    respelt = raw.selectExpr("* except (event)", "replace(replace(event, \"'\", '’'), ' ', ' \\t') as event")
    ids = [Counter((r.id, r.games, r.event_id) for r in events.assign_event_ids(df, known).collect()) for df in (raw, respelt)]
    assert ids[0] == ids[1] and sum(ids[0].values()) == raw.count()


def test_results_book(spark, register):
    rows = [
        (1, "G", "Judo", "Judo Men's Open", "A", "Gold"), (2, "G", "Judo", "Judo Men’s Open", "A", "Gold"), (1, "G", "Judo", "Judo Men's Open", "A", "Gold"),
        (3, "G", "Judo", "Judo Men's Open", None, "Gold"), (None, "G", "Judo", "Judo Men's Open", "B", "Silver"), (4, None, "Kite", None, "B", "Bronze"),
    ]
    corrected = spark.createDataFrame([(*r, 1) for r in rows] + [(5, "G", "Polo", "Polo Mixed", "A", "NA", 0)],
                                      "id bigint, games string, sport string, event string, region_name string, medal string, is_medalist int")
    held = lambda medals: [(h.region_name, h.ids) for h in medals]
    got = {(*tuple(r)[:5],): (held(r.gold), held(r.silver), held(r.bronze)) for r in events.results_book(corrected, register).collect()}
    assert got == {
        ("G", 5, "Judo", "Judo Men’s  Open", True): ([("A", [1, 2]), (None, [3])], [("B", [])], []),
        (None, None, "Kite", None, None): ([], [], [("B", [4])]),
    }


@TABLES
def test_reconciliation_equals_a_loop(spark, folder, request):
    tables = request.getfixturevalue(folder)
    feed = defaultdict(list)
    for r in queries.cleaned(spark, tables).collect():
        feed[r.id, r.games, r.event].append(r)
    batches = queries.read_upload_batches(spark, tables)
    first = {}
    for b in sorted(batches.collect(), key=lambda b: (b.received_at, b.batch_id)):
        first.setdefault(b.body, b.batch_id)
    records = queries.uploads.parsed_records(batches).where(queries.uploads.F.col("batch_id").isin(*first.values()))
    number = records.selectExpr("batch_id", "record_no", "games", "event").count()
    got = queries.reconcile_uploads(spark, tables).collect()
    assert len(got) == number > 0 and {r.batch_id for r in got} <= set(first.values())
    values = {(r.batch_id, r.record_no): r for r in reconcile.prepared(records).collect()}
    for r in got:
        rows = feed.get((r.id, r.games, r.event), []) if None not in (r.id, r.games, r.event) else []
        value = values[r.batch_id, r.record_no].asDict()
        value["medal"] = "None" if value["medal"] is None else value["medal"]
        conflicts = [c for c in reconcile.COMPARED if all(row[c] != value[c] for row in rows)]
        assert (r.matches, r.conflicts) == (len(rows), conflicts if rows else None)
    assert any(r.conflicts for r in got) and any(r.matches == 0 for r in got)


def _cleaned(spark, *rows):
    """Cleaned entries of these (id, games, day of arrival), made up for the test."""
    fill = {"id": 0, "games": 1, "loaded_at": 2}
    values = [(i, games, dt.datetime(2025, 1, day)) for i, games, day in rows]
    return spark.createDataFrame([tuple(v[fill[f.name]] if f.name in fill else None for f in CLEAN_ENTRIES.fields) for v in values], CLEAN_ENTRIES)


def _held(spark, root):
    return Counter((r.id, r.games, r.loaded_at.day) for r in games_archive.read_archive(spark, root).collect())


def _files(root):
    return {str(f): f.stat().st_mtime_ns for f in Path(root, "games").rglob("*.parquet")}


def test_refresh_rewrites_touched_games_only(spark, scratch_dir):
    old = [(1, "2000 Summer", 1), (1, "2000 Summer", 1), (2, "2000 summer", 1), (3, None, 1), (4, "", 2), (5, "A/B=1", 2)]
    new = [(6, "2000 Summer", 3), (7, "", 3), (8, "2004 Summer", 3)]
    games_archive.build_archive(_cleaned(spark, *old), scratch_dir)
    before = _files(scratch_dir)
    load, arrived = _cleaned(spark, *new), dt.datetime(2025, 1, 3)
    for _ in range(2):
        games_archive.refresh_archive(load, scratch_dir, arrived)
        assert _held(spark, scratch_dir) == Counter(old + new)
    after = _files(scratch_dir)
    kept = {f for f in before if after.get(f) == before[f]}
    assert len(kept) == 3 and all(any(name in f for name in ("2000 summer", "unknown", "A%2FB")) for f in kept)


def test_archive_files_are_sorted_by_event(spark, scratch_dir):
    events_of = F.concat(F.lit("Event "), F.col("id") * 7 % 10)
    entries = _cleaned(spark, *[(i, "X", 1) for i in range(40)]).withColumn("event", events_of)
    games_archive.build_archive(entries, scratch_dir)
    for file in _files(scratch_dir):
        held = [r.event for r in spark.read.parquet(file).collect()]
        assert held and held == sorted(held)


def test_stopped_refresh_is_finished_by_a_rerun(spark, scratch_dir):
    old, new = [(1, "X", 1), (2, "Y", 1)], [(3, "X", 2), (4, "Y", 2)]
    games_archive.build_archive(_cleaned(spark, *old), scratch_dir)
    load, arrived = _cleaned(spark, *new), dt.datetime(2025, 1, 2)
    prepared = games_archive.prepare_refresh(load, scratch_dir, arrived)
    # Stopped when only one of two Games was replaced.
    half = spark.read.schema(CLEAN_ENTRIES).parquet(prepared).where("games = 'X'")
    games_archive._write_games(half, f"{scratch_dir}/games")
    assert _held(spark, scratch_dir) == Counter([*old, new[0]])
    games_archive.refresh_archive(load, scratch_dir, arrived)
    assert _held(spark, scratch_dir) == Counter(old + new)


@TABLES
def test_archive_holds_all_cleaned_entries(spark, folder, request, scratch_dir):
    entries = queries.cleaned(spark, request.getfixturevalue(folder))
    counts = games_archive.refresh_with_newest_load(entries, scratch_dir).collect()
    held, rows = games_archive.read_archive(spark, scratch_dir), entries.collect()
    assert Counter(map(tuple, held.collect())) == Counter(map(tuple, rows))
    newest = max(r.loaded_at for r in rows)
    total, added = Counter(r.games for r in rows), Counter(r.games for r in rows if r.loaded_at == newest)
    assert {r.games: (r.rows, r.added) for r in counts} == {g: (n, added[g]) for g, n in total.items()}


def test_a_single_load_starts_from_an_empty_archive(spark, scratch_dir):
    counts = games_archive.refresh_with_newest_load(_cleaned(spark, (1, "X", 1), (2, None, 1)), scratch_dir)
    assert {tuple(r) for r in counts.collect()} == {("X", 1, 1), (None, 1, 1)}

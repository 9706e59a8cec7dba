"""Physical plans: the shapes that keep the reports cheap at scale."""

from __future__ import annotations

from tallyframe import queries, schemas
from tallyframe.plans import quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_career_streaks_shuffles_entries_once_by_athlete(spark, sf001):
    plan = _plan(queries.career_streaks(spark, sf001))
    assert "hashpartitioning(id" in plan
    assert "Window [row_number() windowspecdefinition(id" not in plan


def test_rows_are_dealt_out_before_they_are_compared(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_COMPARED", 2)
    names = [f.name for f in schemas.RAW_ENTRIES.fields]
    made_up = [tuple(i if n in ("id", "batch_id") else None for n in names) for i in (1, 2, 2, 3, 3, 3)]
    raw = spark.createDataFrame(made_up, schemas.RAW_ENTRIES)
    for df in (quality.entries_deduplicated(raw), quality.duplicate_entry_report(raw)):
        plan = _plan(df)
        # The plan lists the last step first: nothing is combined below the exchange.
        assert plan.count("Exchange") == 1 and "HashAggregate" not in plan.split("Exchange")[1]
        assert "hashpartitioning(id" in plan and ", 4)" in plan
    assert sorted(r.id for r in quality.entries_deduplicated(raw).collect()) == [1, 2, 3]
    assert sorted((r.id, r.copies) for r in quality.duplicate_entry_report(raw).collect()) == [(2, 2), (3, 3)]

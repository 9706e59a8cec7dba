"""Models: planted-signal accuracy, exact forecasts, imputation against pandas."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyframe import queries, schemas
from tallyframe.plans import models


def _entries(spark, rows):
    """Cleaned-entry frame from (id, sex, sport, region, year, season, height, medal flag) tuples."""
    full = []
    for i, (aid, sex, sport, region, year, season, height, won) in enumerate(rows):
        full.append(
            (aid, f"n{aid}", sex, 25.0, height, 70.0, region, "AAA", f"{year} {season}", year, season, "c",
             sport, f"{sport} Men's X", "Gold" if won else "None", 1, dt.datetime(2025, 1, 1), region,
             int(won), int(won), 0, 0)
        )
    return spark.createDataFrame(full, schemas.CLEAN_ENTRIES)


def test_medal_chance_model_learns_a_planted_signal(spark):
    # Made-up athletes: sport A wins often, sport B rarely, taller athletes a bit more.
    rnd = random.Random(7)
    rows = []
    for aid in range(3000):
        sport = rnd.choice(["A", "B"])
        height = rnd.uniform(160, 200)
        p = (0.6 if sport == "A" else 0.05) + (height - 180) / 400
        rows.append((aid, rnd.choice(["F", "M"]), sport, rnd.choice(["R1", "R2"]), 2000, "Summer",
                     height if rnd.random() > 0.1 else None, rnd.random() < p))
    preds = models.medal_chance_model(_entries(spark, rows))
    assert preds.count() == len(rows)
    lo, hi = preds.selectExpr("min(medal_probability)", "max(medal_probability)").first()
    assert 0.0 <= lo <= hi <= 1.0
    held = preds.where("held_out").count()
    assert 0 < held < len(rows)
    assert models.held_out_auc(preds) > 0.75


def test_medal_chance_model_is_fitted_in_one_pass_over_the_entries(spark):
    # Made-up athletes, half of them with a medal.
    entries = _entries(spark, [(i, "F", "A", "R", 2000, "Summer", 160.0 + i % 30, i % 2 == 0) for i in range(200)])
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    models.medal_chance_model(entries.mapInPandas(counted, entries.schema))
    assert read.value == 200


def test_medal_forecast_extends_a_line(spark):
    # Made-up history: region L wins 2, 4, 6, 8 medals at four Summer Games;
    # region Z wins 3 then 0 (the line would go negative); region S has one Games.
    rows = []
    aid = 0
    for year, wins in zip((2000, 2004, 2008, 2012), (2, 4, 6, 8)):
        for k in range(wins):
            aid += 1
            rows.append((aid, "M", "A", "L", year, "Summer", 180.0, True))
    for year, wins in zip((2004, 2008, 2012), (6, 3, 0)):
        aid += 1
        rows.append((aid, "M", "A", "Z", year, "Summer", 180.0, False))
        for k in range(wins):
            aid += 1
            rows.append((aid, "M", "A", "Z", year, "Summer", 180.0, True))
    rows.append((aid + 1, "F", "A", "S", 2012, "Summer", 170.0, True))
    got = {r.region_name: r for r in models.medal_forecast(_entries(spark, rows)).collect()}
    assert got["L"].next_year == 2016 and got["L"].forecast_total == pytest.approx(10.0)
    assert got["Z"].forecast_total == 0.0
    assert got["S"].forecast_total == 1.0 and got["S"].games_used == 1


def _half_up(values, places=1):
    if not values:
        return None
    mean = sum(Decimal(repr(v)) for v in values) / len(values)
    return float(mean.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_measurement_imputation_matches_pandas(spark, sf001):
    df = queries.measurement_imputation(spark, sf001)
    pdf = df.select("sex", "sport", "event", "height", "weight", "height_source", "weight_source").toPandas()
    prepared = queries._prepared(spark, sf001).select("sex", "sport", "event", "height", "weight").toPandas()
    prepared = prepared.astype(object).where(prepared.notna(), None)
    levels = [("event", ["sex", "sport", "event"]), ("sport", ["sex", "sport"]), ("sex", ["sex"])]
    means = {}
    for level, keys in levels:
        for measure in ("height", "weight"):
            groups = {}
            for rec in prepared.itertuples(index=False):
                key = tuple(getattr(rec, k) for k in keys)
                v = getattr(rec, measure)
                groups.setdefault(key, [])
                if v is not None:
                    groups[key].append(v)
            means[(level, measure)] = {k: _half_up(v) for k, v in groups.items()}
    assert len(pdf) == len(prepared)
    filled = 0
    for rec in pdf.itertuples(index=False):
        for measure in ("height", "weight"):
            source = getattr(rec, f"{measure}_source")
            value = getattr(rec, measure)
            if source == "measured":
                continue
            filled += 1
            if source is None:
                assert value is None or value != value
                continue
            keys = dict(levels)[source]
            key = tuple(None if getattr(rec, k) != getattr(rec, k) else getattr(rec, k) for k in keys)
            assert value == pytest.approx(means[(source, measure)][key]), (source, measure, key)
    assert filled > 0

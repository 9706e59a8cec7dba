"""Approximate reports stay within their error budget of the exact answer."""

from __future__ import annotations

import math

import pytest

from tallyframe import queries
from tallyframe.plans.reference_sql import reference_sql
from tests.compare import duck


def _close(estimate: int, exact: int) -> bool:
    if exact == 0:
        return estimate == 0
    if exact < 50:
        return abs(estimate - exact) <= 1
    return abs(estimate - exact) <= 0.02 * exact


def test_age_quantiles_by_sport(spark, sf001):
    got = {r.sport: r for r in queries.age_quantiles_by_sport(spark, sf001).collect()}
    con = duck(sf001)
    ages = con.sql(
        "SELECT sport, list_sort(list(age)) FROM (" + reference_sql("clean_entries") + ") "
        "WHERE age IS NOT NULL GROUP BY sport"
    ).fetchall()
    assert set(got) == {s for s, _ in ages}
    for sport, values in ages:
        r = got[sport]
        n = len(values)
        assert r.known_ages == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, r.median_age), (0.9, r.p90_age)):
            target = math.ceil(q * n)
            window = values[max(0, target - 1 - slack): min(n, target + slack)]
            assert value in window, (sport, q, value)

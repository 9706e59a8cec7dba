"""Teammate networks against a union-find over the same rows."""

from __future__ import annotations

import duckdb

from tallyframe import queries
from tallyframe.operators import components
from tallyframe.operators.components import _with_least, connected_components, linked_components


def _union_find(ids, groups):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        first = find(members[0])
        for m in members[1:]:
            a, b = find(first), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
                first = min(a, b)
    return {i: find(i) for i in ids}


def test_teammate_components_match_union_find(spark, sf001):
    path = f"{sf001}/athlete_entries.parquet"
    ids = [r[0] for r in duckdb.sql(f"SELECT DISTINCT id FROM '{path}' WHERE id IS NOT NULL").fetchall()]
    groups = [
        r[0]
        for r in duckdb.sql(
            f"SELECT list(DISTINCT id) FROM '{path}' WHERE id IS NOT NULL AND games IS NOT NULL "
            "AND event IS NOT NULL AND team IS NOT NULL "
            "GROUP BY trim(games, ' '), trim(event, ' '), trim(team, ' ')"
        ).fetchall()
    ]
    want = _union_find(ids, groups)
    got = {r.id: r.component for r in queries.teammate_components(spark, sf001).collect()}
    assert got == want


def test_long_chain_and_singletons(spark):
    # Made-up graph: a chain 10-11-...-29 through pair groups, one hub group, and a loner.
    nodes = spark.createDataFrame([(i,) for i in list(range(10, 30)) + [100, 101, 102, 7]], "node bigint")
    pairs = [(i, f"p{i}") for i in range(10, 29)] + [(i + 1, f"p{i}") for i in range(10, 29)]
    hub = [(100, "hub"), (101, "hub"), (102, "hub")]
    members = spark.createDataFrame(pairs + hub, "node bigint, group string")
    got = {r.node: r.component for r in connected_components(nodes, members).collect()}
    assert all(got[i] == 10 for i in range(10, 30))
    assert got[100] == got[101] == got[102] == 100
    assert got[7] == 7


def test_node_with_most_links_is_not_gathered(spark):
    # Made-up graph: one hub holds most links, so it takes the broadcast path; a chain hangs on it.
    links = [(0, i) for i in range(1, 300)] + [(i, i + 1) for i in range(300, 320)] + [(5, 310), (900, 901)]
    frame = spark.createDataFrame(links, "a bigint, b bigint")
    got = {r.node: r.component for r in linked_components(frame, hot_links=20).collect()}
    assert got == {i: 0 for i in range(321)} | {900: 900, 901: 900}
    split = _with_least(frame, len(links), hot_links=20)
    assert "BroadcastHashJoin" in split._jdf.queryExecution().toString()
    assert split.count() == len(links)


def test_only_nodes_in_several_groups_are_linked(spark, monkeypatch):
    # Made-up graph: ten groups of a hundred nodes; one node of each but the last is in the next group too.
    rows = [(100 * g + i, g) for g in range(10) for i in range(100)] + [(100 * g + 50, g + 1) for g in range(9)]
    counted = []
    linked = components.linked_components
    monkeypatch.setattr(components, "linked_components", lambda links: counted.append(links.count()) or linked(links))
    members = spark.createDataFrame(rows, "node bigint, group int")
    got = {r.node: r.component for r in connected_components(members.select("node"), members).collect()}
    assert got == dict.fromkeys(range(1000), 0)
    assert counted == [9]

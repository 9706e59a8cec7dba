"""Connected components of links between nodes, without forming pairs inside groups.

Links are rewired in alternating steps until every node hangs on the least node
of its component (the large-star and small-star contraction of Kiveris et al.,
"Connected Components in MapReduce and Beyond"). A node with a large share of
all links is looked up in a broadcast of the few such nodes, so its links are
never gathered in one task. Each round is saved to reliable storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.lineage import save_round

log = logging.getLogger(__name__)

# A guard against a runaway loop: rounds grow with the logarithm of the links.
MAX_ROUNDS = 1_000
# A node is hot with this many links and more than 1/HOT_NODES of all link ends,
# so there are at most HOT_NODES of them.
HOT_LINKS, HOT_NODES = 100_000, 1_000


def _with_least(links: DataFrame, total: int, hot_links: int) -> DataFrame:
    """(a, b, least): ``least`` is the smallest of a and all that a is linked to.

    ``total`` is at least the number of links.
    """
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("n"))
    if total < hot_links:
        return links.join(least.drop("n"), "a")
    least = save_round(least, "component-least")
    hot = F.col("n") > max(hot_links, total // HOT_NODES)
    hot_nodes = F.broadcast(least.where(hot).drop("n"))
    return links.join(hot_nodes, "a").union(links.join(hot_nodes, "a", "left_anti").join(least.where(~hot).drop("n"), "a"))


def linked_components(links: DataFrame, hot_links: int = HOT_LINKS) -> DataFrame:
    """(node, component) of every node in ``links``, whose columns a and b are bigint.

    The component is its least node. Links of a node to itself and repeated
    links are allowed; rows with a null end are left out.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = save_round(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-links")
    # A loop keeps a node that no other is linked to; it changes nothing else.
    loops, links = links.where(F.col("a") == F.col("b")), links.where(F.col("a") != F.col("b"))
    state = (links.count(), None)
    for round_no in range(1, MAX_ROUNDS + 1):
        both = links.union(links.select("b", "a"))
        larger = _with_least(both, 2 * state[0], hot_links).where(F.col("b") > F.col("a"))
        larger = save_round(larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "component-larger")
        hung = _with_least(larger, 2 * state[0], hot_links)
        hung = hung.select("a", "least").union(hung.select("b", "least")).toDF("a", "b")
        links = save_round(hung.where(F.col("a") != F.col("b")).distinct(), "component-links")
        before, state = state, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        log.info("components round %d: %d links", round_no, state[0])
        if state == before:
            nodes = links.union(links.select("b", "b")).union(loops).toDF("node", "component")
            return nodes.groupBy("node").agg(F.min("component").alias("component"))
    raise RuntimeError(f"connected components did not converge in {MAX_ROUNDS} rounds")


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Component (least node id) of every node, where nodes that share a group are linked.

    ``nodes`` has a column ``node`` (bigint, non-null); ``memberships`` has
    ``node`` and ``group`` (any comparable type). A group is known by its least
    node, its label, and only nodes with several labels link groups. So the rounds
    run over labels, and most nodes take no part in them. Nodes without groups are
    their own component.
    """
    members = save_round(memberships.select("node", "group"), "component-members")
    labels = members.groupBy("group").agg(F.min("node").alias("label"))
    labelled = save_round(members.join(labels, "group").select("node", "label").distinct(), "component-labels")
    least = labelled.groupBy("node").agg(F.min("label").alias("least"), F.count("*").alias("n")).where("n > 1")
    links = labelled.join(least, "node").select(F.col("label").alias("a"), F.col("least").alias("b"))
    components = linked_components(links.where(F.col("a") != F.col("b"))).withColumnRenamed("node", "label")
    own = labelled.union(nodes.select("node", "node")).groupBy("node").agg(F.min("label").alias("label"))
    return own.join(components, "label", "left").select("node", F.coalesce("component", "label").alias("component"))

"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Texts with the same set of shingles become one item. Items that agree on a few
smallest hashes share a cell; a pair at the threshold shares none of the cells
with a chance of about 1e-8, a closer pair with less. Within cells, shingles are
hashed into groups, and an item's numbers of shingles per group are a point in
an R-tree. The summed minima of two points' coordinates bound their overlap from
above, and so do those of the upper corners of two nodes, so most pairs are
never looked at. What is left is verified on the shingles themselves.

Pairs inside a large group of near copies need not all be formed: items are
first linked to a common leader of their cells. Then the cells whose items are not
all connected are searched, likeliest pairs first, for links between items that are
still apart. A search returns only links that connect something, so there are fewer
of them than items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import save
from tallyframe.llm.words import Texts, mix, portions
from tallyframe.operators.components import linked_components

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, HASHES_PER_BAND = 48, 4
COUNT_GROUPS = 128
# Each group is split further for a closer bound on the pairs that the tree leaves.
FINER = 8
NODE_SIZE = 8
# Cells with more items are searched in blocks of about this many.
BLOCK_ITEMS = 2_000
ROWS_PER_TASK = 5_000

_KEYS = mix(np.arange(1, 2 * BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)).astype(np.uint32)
_FLIPS, _FACTORS = _KEYS[::2], _KEYS[1::2] | np.uint32(1)


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    _, hashes, offsets = texts.lowered().windows(SHINGLE_WORDS, short=True)
    return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def _set_hash(shingles: np.ndarray) -> int:
    return int(mix(np.array([shingles.sum()], dtype=np.uint64)).view(np.int64)[0])


def _cells(sets: list[np.ndarray]) -> np.ndarray:
    """Cell ids (one per band) of sets that aren't empty."""
    shingles = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat((short ^ flip) * factor, starts) for flip, factor in zip(_FLIPS, _FACTORS, strict=True)], axis=1)
    cells = np.zeros((len(sets), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for part in np.moveaxis(least.reshape(len(sets), BANDS, HASHES_PER_BAND), 2, 0):
        cells = mix(cells * np.uint64(0x9E3779B97F4A7C15) + part)
    return cells.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in portions(batch["text"]):
            sets = shingle_sets(texts)
            full = [i for i, s in enumerate(sets) if len(s)]
            cells = [None] * len(sets)
            if full:
                for i, own in zip(full, _cells([sets[i] for i in full]), strict=True):
                    cells[i] = own
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"][rows], batch["key"][rows], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_hash(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array(cells, pa.list_(pa.int64())),
                ],
                ["doc_id", "key", "n_shingles", "item", "cells"],
            )


def _collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in portions(batch["text"]):
            sets = [s for s in shingle_sets(texts) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_hash(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["item", "shingles"],
            )


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of sorted distinct hashes reach the threshold."""
    both = len(a) + len(b)
    if 100 * min(len(a), len(b)) < SIMILAR_PERCENT * max(len(a), len(b)):
        return False
    merged = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((merged[1:] == merged[:-1]).sum())
    return 100 * shared >= SIMILAR_PERCENT * (both - shared)


def _verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) of ``pairs`` that are similar."""

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch["shingles_a"], batch["shingles_b"], strict=True)
            keep = [similar(*(np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in side)) for side in sides]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for end in "ab":
        pairs = pairs.join(sets.select(F.col("item").alias(end), F.col("shingles").alias(f"shingles_{end}")), end)
    return pairs.mapInArrow(verified, "a bigint, b bigint")


def overlapping_pairs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points whose summed coordinate minima allow the threshold, by an R-tree.

    ``counts`` has one row per point; its sum is the size of the item's set.
    """
    sizes = counts.sum(axis=1)
    order = np.lexsort((counts[:, 0], counts[:, 1], sizes))
    levels = [(counts[order], sizes[order])]
    while len(levels[-1][0]) > NODE_SIZE:  # upper corner and least size of each node
        corners, least = levels[-1]
        starts = np.arange(0, len(corners), NODE_SIZE)
        levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)))

    def allowed(level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        corners, least = levels[level]
        keep = np.zeros(len(a), dtype=bool)
        for at in range(0, len(a), 1 << 14):
            i, j = a[at : at + (1 << 14)], b[at : at + (1 << 14)]
            overlap = np.minimum(corners[i], corners[j]).sum(axis=1)
            # overlap / (size + size - overlap) >= threshold
            keep[at : at + (1 << 14)] = (100 + SIMILAR_PERCENT) * overlap >= SIMILAR_PERCENT * (least[i] + least[j])
        return a[keep], b[keep]

    a, b = np.triu_indices(len(levels[-1][0]), k=1 if len(levels) == 1 else 0)
    a, b = allowed(len(levels) - 1, a, b)
    inner = np.arange(NODE_SIZE)
    for level in range(len(levels) - 2, -1, -1):
        found = []
        for at in range(0, len(a), 1 << 12):  # a few nodes at a time bound the memory
            i = (a[at : at + (1 << 12), None, None] * NODE_SIZE + inner[:, None] + 0 * inner).ravel()
            j = (b[at : at + (1 << 12), None, None] * NODE_SIZE + 0 * inner[:, None] + inner).ravel()
            real = (i < len(levels[level][0])) & (j < len(levels[level][0])) & (i < j if level == 0 else i <= j)
            found.append(allowed(level, i[real], j[real]))
        a, b = (np.concatenate(x) if found else np.zeros(0, int) for x in (zip(*found, strict=True) if found else ((), ())))
    return order[a], order[b]


def _likeliest_first(a: np.ndarray, b: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (a, b) whose summed minima allow the threshold, those with the largest possible similarity first."""
    overlap = np.concatenate([np.minimum(counts[a[i : i + 4096]], counts[b[i : i + 4096]]).sum(axis=1) for i in range(0, len(a), 4096)] or [a])
    sizes = counts.sum(axis=1)
    both = sizes[a] + sizes[b]
    allowed = np.flatnonzero((100 + SIMILAR_PERCENT) * overlap >= SIMILAR_PERCENT * both)
    order = allowed[np.argsort(-overlap[allowed] / both[allowed], kind="stable")]
    return a[order], b[order]


def search_cells(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) that connect all similar items of each cell and block, beyond the known components."""
    parent: dict[int, int] = {}

    def root(component: int) -> int:
        while (above := parent.get(component, component)) != component:
            parent[component] = component = parent.get(above, above)
        return component

    links = []
    for _, cell in rows.groupby(["cell", "block_a", "block_b"], sort=False):
        items, groups = cell["item"].tolist(), cell["component"].to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in cell["shingles"]]
        fine = np.stack([np.bincount((s % np.uint64(FINER * COUNT_GROUPS)).astype(np.int64), minlength=FINER * COUNT_GROUPS) for s in sets])
        a, b = overlapping_pairs(fine.reshape(len(sets), FINER, COUNT_GROUPS).sum(axis=1))
        apart = groups[a] != groups[b]
        a, b = _likeliest_first(a[apart], b[apart], fine.astype(np.int32))
        for i, j, x, y in zip(a.tolist(), b.tolist(), groups[a].tolist(), groups[b].tolist(), strict=True):
            x, y = root(x), root(y)
            if x != y and similar(sets[i], sets[j]):
                parent[x] = y
                links.append((items[i], items[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _search(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between items that share a cell, are in different components and are similar."""
    cells = apart.groupBy("cell").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("item")).alias("members"))
    # Near copies share many cells; of cells with the same items, one is enough.
    cells = cells.groupBy("n", "members").agg(F.min("cell").alias("cell"))
    cells = cells.select("cell", F.ceil(F.col("n") / BLOCK_ITEMS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("item", F.lit("block")), F.col("blocks")).cast("int")
    blocks = apart.join(cells, "cell").select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    blocks = blocks.select("cell", "item", "component", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"))
    blocks = save(blocks, "similarity-blocks")
    tasks = blocks.count() // ROWS_PER_TASK + blocks.sparkSession.sparkContext.defaultParallelism
    tasks = blocks.join(sets, "item").groupBy(F.pmod(F.xxhash64("cell", "block_a", "block_b"), F.lit(tasks)))
    return tasks.applyInPandas(search_cells, "a bigint, b bigint")


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` of cells in which not all items are connected, with their components."""
    components = linked_components(links)
    members = members.join(components.withColumnRenamed("node", "item"), "item", "left")
    members = save(members.withColumn("component", F.coalesce("component", "item")), "similarity-members")
    ends = members.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(ends.where(F.col("low") < F.col("high")).select("cell"), "cell")


def similarity_classes(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and n_copies of every document.

    Documents are linked if 100 * shared shingles >= 75 * shingles of either.
    ``component_id`` is the least doc_id reachable by links. A text of fewer
    than five words is one shingle; one without words, or null, has none and is
    linked with nothing. ``n_copies`` counts the documents with the same set of
    shingles. Repeated rows are documents of their own.
    """
    # Unlike doc_id, the key is never null.
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = save(
        docs.mapInArrow(_sign, f"doc_id {kind}, key bigint, n_shingles bigint, item bigint, cells array<bigint>"),
        "similarity-signatures",
    )
    items = signed.where(F.col("item").isNotNull())
    members = items.select("item", F.explode("cells").alias("cell"))
    shared = members.groupBy("cell").agg(F.min("item").alias("low"), F.max("item").alias("high"))
    shared = shared.where(F.col("low") < F.col("high")).select("cell")
    members = save(members.distinct().join(shared, "cell"), "similarity-cells")
    wanted = save(members.select("item").distinct(), "similarity-items")
    # One document for each item to be compared.
    sources = items.join(wanted, "item").groupBy("item").agg(F.min("key").alias("key")).select("key")
    sets = docs.join(sources, "key", "left_semi").mapInArrow(_collect_sets, "item bigint, shingles binary")
    sets = save(sets.dropDuplicates(["item"]), "similarity-sets")

    leader = F.min(F.struct(F.xxhash64("item", F.lit("rank")).alias("rank"), F.col("item").alias("leader")))
    pairs = members.join(members.groupBy("cell").agg(leader.alias("top")), "cell").groupBy("item").agg(F.min("top").alias("top"))
    pairs = pairs.select(F.col("item").alias("a"), F.col("top.leader").alias("b")).where(F.col("a") != F.col("b"))
    links = save(_verify(pairs, sets), "similarity-links")
    found = _search(save(_apart(members, links), "similarity-apart"), sets)
    links = links.union(save(found, "similarity-links"))

    components = linked_components(links)
    per_item = items.groupBy("item").agg(F.min("doc_id").alias("first"), F.count("*").alias("n_copies"))
    per_item = per_item.join(components.withColumnRenamed("node", "item"), "item", "left")
    per_item = save(per_item.withColumn("component", F.coalesce("component", "item")), "similarity-classes")
    firsts = per_item.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = per_item.join(firsts, "component").select("item", "component_id", "n_copies")
    return signed.select("doc_id", "n_shingles", "item").join(classes, "item", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")
    )


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates.

    Documents without words are in no class and stay. Rows are told apart by
    doc_id and text, and of rows that repeat both, one stays.
    """
    key = F.xxhash64("doc_id", "text")
    classes = similarity_classes(docs.select(key.alias("doc_id"), "text"))
    kept = classes.where((F.col("n_shingles") == 0) | (F.col("doc_id") == F.col("component_id")))
    kept = kept.groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("n"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).join(kept, "key")
    return rows.where(F.col("n") == 1).union(rows.where(F.col("n") > 1).dropDuplicates(["key"])).select("row.*")

"""How a set of document filters overlap, whatever order they are applied in.

The documents arrive as a stream of files. Five filters judge each one:

A: fewer than 50 words;
B: fewer than 65 distinct words in 100;
C: more than 5 capitals A-Z in 100 characters;
D: one of the characters #$%&*| in it;
E: the same text as a document with a smaller id.

The fifth can change its mind: a document counts as the first of its text until
one with a smaller id arrives. So each text has a state with its smallest id so
far. When a smaller one comes, the documents held until then are taken out of the
counters and put back as repeats. The counters are changes to how many documents
of each part failed which filters; added up, they answer for every order.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyframe.llm.words import Texts, portions
from tallyframe.sources.workspace import fresh_dir

FILTERS = "ABCDE"
REPEATED = "E"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 50, 65, 5
# A micro-batch takes at most so many files.
FILES_PER_BATCH = 100
# The states of about so many texts are read and written together.
TEXTS_PER_CELL = 200
# Stands for a null id.
LAST_ID = (1 << 63) - 2

_SYMBOL, _CAPITAL = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_SYMBOL[list(b"#$%&*|")] = True
_CAPITAL[ord("A") : ord("Z") + 1] = True
_CHANGES = "part string, failed string, good boolean, toxic boolean, n bigint"
_STATE = "texts array<struct<digest string, first bigint, part string, good boolean, toxic boolean, n bigint>>"


def failed_filters(texts: Texts) -> list[str]:
    """The letters of the filters other than E that each text fails."""
    words = np.diff(texts.word_offsets)
    bounds = zip(texts.word_offsets[:-1], texts.word_offsets[1:], strict=True)
    distinct = np.array([len(np.unique(texts.word_hashes[a:b])) for a, b in bounds], dtype=np.int64)
    chars = texts.per_text((texts.data & 0xC0) != 0x80)
    fails = [
        words < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * words,
        100 * texts.per_text(_CAPITAL[texts.data]) > MAX_CAPITAL_PERCENT * chars,
        texts.per_text(_SYMBOL[texts.data]) > 0,
    ]
    return ["".join(letter for letter, failed in zip(FILTERS, row, strict=False) if failed) for row in zip(*fails, strict=True)]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its digest and the filters it fails."""
    for batch in batches:
        for rows, texts in portions(batch["text"]):
            spans = zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
            digests = [hashlib.blake2b(texts.data[a:b], digest_size=16).hexdigest() for a, b in spans]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][rows], batch["part"][rows], pa.array(digests, pa.string()), pa.array(failed_filters(texts), pa.string())],
                ["doc_id", "part", "digest", "failed"],
            )


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count alike rows of a batch, where only the smallest id of each text still matters.

    So a text that many documents share reaches its state as a few rows.
    """
    for batch in batches:
        batch["repeat"] = batch["doc_id"] > batch.groupby("digest")["doc_id"].transform("min")
        batch.loc[batch["repeat"], "doc_id"] = 0
        kinds = ["digest", "repeat", "doc_id", "part", "failed", "good", "toxic"]
        yield batch.groupby(kinds, sort=False).size().rename("n").reset_index()


def _settle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters by new documents of a cell's texts.

    The state holds, for each text, its smallest id and the documents that have it.
    """
    firsts: dict[str, int] = {}
    held: dict[str, Counter] = {}
    for digest, first, part, good, toxic, n in state.get[0] if state.exists else ():
        firsts[digest] = first
        held.setdefault(digest, Counter())[part, good, toxic] = n
    changes = Counter()
    for batch in batches:
        columns = (batch[c].tolist() for c in ("digest", "repeat", "doc_id", "part", "failed", "good", "toxic", "n"))
        for digest, repeat, doc_id, part, failed, good, toxic, n in zip(*columns, strict=True):
            kind = part, good, toxic
            first = firsts.get(digest)
            if repeat or (first is not None and doc_id > first):
                changes[kind, failed + REPEATED] += n
                continue
            if first != doc_id:
                for other, others in held.get(digest, {}).items():
                    changes[other, failed] -= others
                    changes[other, failed + REPEATED] += others
                firsts[digest], held[digest] = doc_id, Counter()
            held[digest][kind] += n
            changes[kind, failed] += n
    state.update(([(digest, firsts[digest], *kind, n) for digest, kinds in held.items() for kind, n in kinds.items()],))
    rows = [(part, failed, good, toxic, n) for ((part, good, toxic), failed), n in changes.items() if n]
    yield pd.DataFrame(rows, columns=["part", "failed", "good", "toxic", "n"])


def filter_changes(documents: DataFrame, labels: DataFrame, cells: int) -> DataFrame:
    """The stream of changes to the counters that a stream of documents makes.

    The states of all texts are kept in so many ``cells``.
    """
    of_doc = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
        _judge, f"doc_id {kind}, part string, digest string, failed string"
    )
    judged = judged.join(of_doc, "doc_id", "left").na.fill(False, ["good", "toxic"])
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST_ID)).alias("doc_id")
    rows = judged.select(doc_id, "part", "digest", "failed", "good", "toxic")
    combined = rows.mapInPandas(
        _combine, "digest string, repeat boolean, doc_id bigint, part string, failed string, good boolean, toxic boolean, n bigint"
    )
    combined = combined.withColumn("cell", F.pmod(F.xxhash64("digest"), F.lit(cells)))
    return combined.groupBy("cell").applyInPandasWithState(
        _settle, _CHANGES, _STATE, "append", GroupStateTimeout.NoTimeout
    )


def order_report(counters: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``counters`` has the documents (n) per part, letters of the filters they
    fail, good and toxic. ``shapley`` is what the filter removes in all orders.
    """
    orders = F.explode(F.lit(["".join(order) for order in permutations(FILTERS)])).alias("filter_order")
    steps = counters.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    n, failed, order = F.col("n"), F.col("failed"), F.col("filter_order")
    letter = F.substring(order, F.col("step"), F.lit(1))
    fails = F.contains(failed, letter)

    def passes(steps: F.Column) -> F.Column:
        """Whether none of the first filters of the order removes the documents."""
        return F.call_function("translate", failed, F.substring(order, F.lit(1), steps), F.lit("")) == failed

    untouched = passes(F.col("step") - 1)
    counts = {
        "kept": passes(F.col("step")),
        "removed": fails & untouched,
        "redundant": fails & ~untouched,
        "unique_fails": failed == letter,
        "good_lost": fails & untouched & F.col("good"),
        "toxic_lost": fails & untouched & F.col("toxic"),
    }
    # Of the filters a document fails, each comes first in an equal share of the orders.
    shapley = F.when(fails, n * F.lit(factorial(len(FILTERS))) / F.length(failed)).otherwise(0).cast("bigint")
    return steps.groupBy("part", "filter_order", "step").agg(
        *[F.sum(F.when(counted, n).otherwise(0)).alias(name) for name, counted in counts.items()], F.sum(shapley).alias("shapley")
    )


def audit_filters(spark: SparkSession, documents_path: str, labels: DataFrame, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The report over all Parquet files at ``documents_path``, read as a stream until none is left.

    Each part is a value of ``source``, a null one being an empty string. A null
    text is empty. Null ids count as the largest; documents that share the
    smallest id of their text are all first. A document is good or toxic if any
    of its rows in ``labels`` (doc_id, quality, toxic) says so. Without documents
    the report is empty.
    """
    folder = fresh_dir(spark, "filter-audit")
    table = spark.read.parquet(documents_path)
    # As a pattern, the path may be that of a folder or of a single file.
    parent, _, name = documents_path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files_per_batch)
    documents = reader.parquet(f"{parent}/{{{name}}}")
    changes = filter_changes(documents, labels, table.count() // TEXTS_PER_CELL + 1).writeStream.format("parquet").option("path", f"{folder}/changes")
    query = changes.option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).start()
    query.awaitTermination()
    counters = spark.read.schema(_CHANGES).parquet(f"{folder}/changes")
    counters = counters.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))
    return order_report(counters.where(F.col("n") != 0))

"""Mixing sources to target weights, to the word.

Every document gets a random but repeatable key. Within each source the
documents are taken in the order of their keys until the source's budget of
words is used up, going round again where the budget is larger than the source.
Where that point lies is found from word counts per range of keys, so no task
ever sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import WORD, save

# Sources in code-point order, null last, have these weights in turn.
WEIGHTS = (5, 2, 1)
# No source gives more than this many times its words.
MAX_EPOCHS = 3
# Each source's keys are counted in 2**RANGE_BITS ranges.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mixing_key(seed: int) -> Column:
    """The place of a document in its source's random order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``target`` words for each (source, source_size).

    The targets share all words by weight. A source whose share is above
    max_epochs times its size stops there, and the excess goes to the others by
    weight until none is above. One row per source goes through one task.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    limits = sizes.select("*", F.get(F.array(*map(F.lit, weights)), turn).alias("weight")).select(
        "*", (F.lit(max_epochs) * F.col("source_size")).cast("double").alias("limit")
    )
    # Water level: with shares of level * weight, the sources with the lowest
    # limit / weight are full first.
    fills_at = F.col("limit") / F.col("weight")
    so_far = Window.orderBy(fills_at, F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(everything)
    used_when_full = F.sum("limit").over(so_far) + fills_at * (
        F.sum("weight").over(everything) - F.sum("weight").over(so_far)
    )
    full = limits.select("*", total.alias("total"), (used_when_full <= total).alias("full"))
    level = (F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))) / (
        F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    )
    share = F.least("limit", F.col("weight") * level)
    return full.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(share).alias("target"))


def mixing_plan(docs: DataFrame, weights: Sequence[int], max_epochs: int, seed: int) -> DataFrame:
    """One row per source: its target, whole epochs, and where the last epoch ends.

    The last epoch takes the documents with keys below ``cut_key`` and
    ``cut_taken`` of the ``cut_size`` words at that key.
    """
    key_range = F.shiftright("key", 64 - RANGE_BITS)
    words = save(docs.select("source", word_count(F.col("text")).alias("size"), mixing_key(seed).alias("key")), "mixing-words")
    ranges = save(words.groupBy("source", key_range.alias("range")).agg(F.sum("size").alias("size")), "mixing-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    # Whole words first: a rest that rounds up to the source's size is one more epoch.
    words_due = F.round("target").cast("bigint")
    epochs = F.coalesce(F.floor(words_due / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = targets.select("*", epochs.alias("epochs")).select("*", (words_due - F.col("epochs") * F.col("source_size")).alias("rest"))

    def holding_cut(rows: DataFrame, column: str) -> DataFrame:
        """For each source, the row in whose words the rest ends, and the words before it."""
        upto = F.sum("size").over(Window.partitionBy("source").orderBy(column))
        found = rows.select("*", (upto - F.col("size")).alias("before"))
        return found.where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))

    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    in_range = holding_cut(ranges.join(targets, same_source(ranges, targets)).select(ranges["*"], "rest"), "range")
    in_range = in_range.select("source", "range", (F.col("rest") - F.col("before")).alias("rest"))
    near = words.join(in_range, same_source(words, in_range) & (key_range == F.col("range"))).select(words["*"], "rest")
    cut = holding_cut(near.groupBy("source", "key", "rest").agg(F.sum("size").alias("size")), "key").select(
        "source", F.col("key").alias("cut_key"), F.col("size").alias("cut_size"), (F.col("rest") - F.col("before")).alias("cut_taken")
    )
    return save(targets.join(cut, same_source(targets, cut), "left").select(targets["*"], "cut_key", "cut_size", "cut_taken"), "mixing-plan")


def _with_plan(docs: DataFrame, weights: Sequence[int], max_epochs: int, seed: int) -> DataFrame:
    """Columns row, size, plan, full (whole copies taken) and part (words of a last, partial copy)."""
    plan = mixing_plan(docs, weights, max_epochs, seed).select(F.struct("*").alias("plan"))
    docs = docs.select(F.struct("*").alias("row"), word_count(F.col("text")).alias("size"), mixing_key(seed).alias("key"))
    planned = docs.join(plan, F.col("row.source").eqNullSafe(F.col("plan.source")))
    # A source whose rest is not inside any document's words took whole epochs only.
    again = F.coalesce(F.col("key") < F.col("plan.cut_key"), F.lit(False)).cast("bigint")
    at_cut = F.coalesce(F.col("key") == F.col("plan.cut_key"), F.lit(False))
    # Repeated rows share one key, and share what is taken there.
    part = F.when(at_cut, F.floor(F.col("plan.cut_taken") * F.col("size") / F.col("plan.cut_size"))).otherwise(0)
    return planned.select("row", "size", "plan", (F.col("plan.epochs") + again).alias("full"), part.cast("bigint").alias("part"))


def mixing_amounts(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 1
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Null texts have no words; a null source is a source of its own.
    """
    return _with_plan(docs, weights, max_epochs, seed).select(
        "row.doc_id", "size", "plan.source_size", "plan.target", (F.col("full") * F.col("size") + F.col("part")).alias("taken")
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 1
) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it.

    The last document of a source may be there with its first words only; its
    ``n_chars`` is then that of the shorter text.
    """
    mixed = _with_plan(docs, weights, max_epochs, seed)
    copies = F.col("full") + (F.col("part") > 0).cast("bigint")
    mixed = mixed.where(copies > 0).select("*", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    # Splitting before each word keeps the characters between words.
    words = F.filter(F.split("row.text", r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"), lambda w: F.length(w) > 0)
    space_first = F.col("row.text").rlike(r"^[\x20\x09-\x0D]").cast("int")
    text = F.when(F.col("copy") > F.col("full"), F.array_join(F.slice(words, 1, F.col("part").cast("int") + space_first), "")).otherwise(F.col("row.text"))
    mixed = mixed.select("row", text.alias("text"), (F.col("copy") > F.col("full")).alias("partial"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(F.col("partial"), F.length("text").cast(kind)).otherwise(F.col("row.n_chars"))
    return mixed.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])

"""Removing passages that documents repeat, by overlapping windows of three units.

Lines are broken after sentences and clauses into short units. Where a unit ends
depends only on the characters just before, so a passage has the same units
wherever it stands. A window found before, in the same document or in one with a
smaller id, is a repeat. The units covered by repeated windows are removed; where
windows overlap or touch, their units are merged into one span and cut out together.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.tables import save

WINDOW = 3
# A unit ends with its line, or with a mark and a space after 20 characters
# without a mark: initials, abbreviations and single words are no units. The
# short look behind comes first, as it rules out most places.
UNIT_END = r"(?<=\n)(?!\z)|(?<=[.,;:!?] )(?<=[^.,;:!?\n]{20}[.,;:!?] )(?!\z)"


def _units(text: Column | str) -> Column:
    """The units of a text with the space or line feed after them; joined, they are the text."""
    return F.split(text, UNIT_END, -1)


def _window_hashes(units: Column) -> Column:
    """(at, hash) of each window, from the hashes of all units; 0 stands for a blank one.

    Fewer units than a window has are one window. The hash is null if all units
    of a window are blank.
    """

    def window(i: Column) -> Column:
        own = [F.get(units, i + k) for k in range(WINDOW)]
        spoken = reduce(or_, (unit != 0 for unit in own))
        return F.struct(i.alias("at"), F.when(spoken, F.xxhash64(*own)).alias("hash"))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(units) - WINDOW, F.lit(0))), window)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, at): windows whose units occur earlier as well."""
    bare = F.transform(_units("text"), lambda unit: F.trim(unit, F.lit(" \n")))
    units = F.transform(bare, lambda unit: F.when(unit == "", 0).otherwise(F.xxhash64(unit)))
    units = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), units.alias("units"))
    windows = units.select("doc_id", "text_hash", F.explode(_window_hashes(F.col("units"))).alias("window"))
    windows = save(windows.select("doc_id", "text_hash", "window.*").where(F.col("hash").isNotNull()), "line-windows")
    place = F.struct("doc_id", "text_hash", "at")
    repeats = windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeats = repeats.where(F.col("first") != F.col("last")).select("hash", "first")
    return windows.join(repeats, "hash").where(place != F.col("first")).select("doc_id", "text_hash", "at")


def _without(units: Column, at: Column) -> Column:
    """The text of ``units`` without the windows that begin at the sorted positions ``at``."""
    begins = F.filter(at, lambda x, i: F.coalesce(x > F.get(at, i - 1) + WINDOW, F.lit(True)))
    ends = F.filter(at, lambda x, i: F.coalesce(F.get(at, i + 1) > x + WINDOW, F.lit(True)))
    kept_from = F.concat(F.array(F.lit(0)), F.transform(ends, lambda x: F.least(x + WINDOW, F.size(units))))
    kept_to = F.concat(begins, F.array(F.size(units)))
    kept = F.array_join(F.flatten(F.zip_with(kept_from, kept_to, lambda a, b: F.slice(units, a + 1, b - a))), "")
    # What stood before a cut end needs no space or line feed after it.
    return F.when(F.element_at(at, -1) + WINDOW >= F.size(units), F.regexp_replace(kept, r"[ \n]\z", "")).otherwise(kept)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated windows of units cut out of ``text``.

    All rows stay, a wholly repeated text as an empty one, and ``n_chars``
    follows the text. The earliest occurrence, by doc_id and place, stays.
    Documents are told apart by doc_id and text, so rows that repeat both
    count as one document and keep the same units. A text of fewer than three
    units goes if an earlier text has just the same; windows of blank lines
    don't count; null stays null.
    """
    removed = repeated_windows(docs).groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("at")).alias("at"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    same = rows["row"]["doc_id"].eqNullSafe(removed["doc_id"]) & (rows["text_hash"] == removed["text_hash"])
    joined = rows.join(removed, same, "left").select("row", "at")
    text = _without(_units("row.text"), F.col("at"))
    joined = joined.select("row", "at", F.when(F.col("at").isNull(), F.col("row.text")).otherwise(text).alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        new["n_chars"] = F.when(F.col("at").isNull(), F.col("row.n_chars")).otherwise(F.length("text").cast(kind))
    return joined.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])

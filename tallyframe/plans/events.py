"""Registered events: stable ids for entries, and the results book.

Entries write an event with either apostrophe and with any white space; the
register writes it once. Both sides are compared in one plain spelling, by an
equi-join with the register, which is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import AWARDS, plain_apostrophes, single_spaces, trim_spaces
from tallyframe.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def _plain(name: str) -> Column:
    return single_spaces(plain_apostrophes(name))


def with_registered_event(
    entries: DataFrame, register: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Entries with ``registered``: event_id, sport, event and team_event of their event.

    It is null for events that the register lacks and where sport or event is
    null. Of several matching register rows the one with the least id counts.
    """
    known = (
        register.where(F.col("sport").isNotNull() & F.col("event").isNotNull())
        .groupBy(_plain("sport").alias("__sport"), _plain("event").alias("__event"))
        .agg(F.min(F.struct("event_id", "sport", "event", "team_event")).alias("registered"))
    )
    return (
        entries.withColumns({"__sport": _plain("sport"), "__event": _plain("event")})
        .join(bounded_broadcast(known, max_broadcast_rows), ["__sport", "__event"], "left")
        .drop("__sport", "__event")
    )


def assign_event_ids(raw: DataFrame, register: DataFrame) -> DataFrame:
    """One row per entry with its event's id and team mark, null for unregistered events."""
    return with_registered_event(raw, register).select(
        "id",
        *[trim_spaces(c).alias(c) for c in ("games", "sport", "event")],
        "registered.event_id",
        "registered.team_event",
    )


def write_event_ids(raw: DataFrame, register: DataFrame, root: str) -> DataFrame:
    """Write the entries with their event ids to ``root/entries`` and return them.

    Those without a registered event also go to ``root/unregistered``, for
    review. A rerun replaces both tables.
    """
    assign_event_ids(raw, register).write.mode("overwrite").parquet(f"{root}/entries")
    assigned = raw.sparkSession.read.parquet(f"{root}/entries")
    assigned.where(F.col("event_id").isNull()).write.mode("overwrite").parquet(f"{root}/unregistered")
    return assigned


def results_book(corrected: DataFrame, register: DataFrame) -> DataFrame:
    """The regions and athletes that hold each medal of every event at every Games.

    ``corrected`` are entries after medal rulings. Spelling variants of a
    registered event share one row under its registered name; events that are
    not registered keep their own. A team's medal is one element with all its
    members. Athletes are gathered per medal and region first, so that a row only
    brings together the regions that share an event.
    """
    event = [F.coalesce(f"registered.{c}", c).alias(c) for c in ("sport", "event")]
    medals = with_registered_event(corrected.where(F.col("is_medalist") == 1), register).select(
        "games", "registered.event_id", *event, "registered.team_event", "medal", "region_name", "id"
    )
    keys = ("games", "event_id", "sport", "event", "team_event")
    holders = medals.groupBy(*keys, "medal", "region_name").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    holder = F.struct(F.col("region_name").isNull().alias("unknown"), "region_name", "ids")

    def holding(medal: str) -> Column:
        ordered = F.sort_array(F.collect_list(F.when(F.col("medal") == medal, holder)))
        return F.transform(ordered, lambda h: F.struct(h["region_name"].alias("region_name"), h["ids"].alias("ids")))

    return holders.groupBy(*keys).agg(*[holding(medal).alias(medal.lower()) for medal in AWARDS])


def publish_results_book(corrected: DataFrame, register: DataFrame, path: str) -> DataFrame:
    """Write the results book as a table, replacing an earlier version, and return it."""
    results_book(corrected, register).write.mode("overwrite").parquet(path)
    return corrected.sparkSession.read.parquet(path)

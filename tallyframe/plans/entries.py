"""Cleaning the raw entry feed.

One cleaned row per raw row, repeats kept: text trimmed of outer spaces,
numbers parsed, the region attached from the committee lookup (falling back to
the team label) and medal flags added. This is the input of every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe import schemas
from tallyframe.functions import award_flags, medal_or_missing, parse_decimal, parse_year, trim_spaces
from tallyframe.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from tallyframe.sources.tables import conform, with_region_label

# Text columns trimmed of outer spaces. sex and medal are kept as delivered.
TRIMMED = ("name", "team", "noc", "games", "season", "city", "sport", "event")

# Measurements parsed with the plain-decimal rule.
MEASUREMENTS = ("age", "height", "weight")


def clean_entries(
    raw: DataFrame,
    committees: DataFrame,
    award_rule: str = "listed",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast_lookup: bool | None = None,
) -> DataFrame:
    """Clean raw entries and attach regions and medal flags.

    ``raw`` and ``committees`` may come from any source; they are conformed to
    the declared schemas first, which raises one error naming every missing
    required column. ``award_rule`` is "listed" (Gold, Silver or Bronze
    exactly) or "not_sentinel" (anything but a missing medal).
    ``broadcast_lookup`` passes on a size check the caller already made.
    """
    raw = conform(raw, schemas.RAW_ENTRIES, schemas.REQUIRED_ENTRY_COLUMNS, "entries")
    committees = conform(
        with_region_label(committees), schemas.COMMITTEES, schemas.REQUIRED_COMMITTEE_COLUMNS, "committees"
    )
    typed = raw.withColumns(
        {
            **{c: trim_spaces(c) for c in TRIMMED},
            **{c: parse_decimal(c) for c in MEASUREMENTS},
            "year": parse_year("year"),
            "medal": medal_or_missing("medal"),
        }
    )
    joined = lookup_join(
        typed,
        committees.select("noc", F.col("region").alias("__region")),
        "noc",
        "noc",
        ["__region"],
        max_broadcast_rows,
        broadcast_lookup,
    )
    flags = award_flags("medal", award_rule)
    return joined.select(
        *[F.col(f.name) for f in schemas.RAW_ENTRIES.fields],
        F.coalesce(F.col("__region"), F.col("team")).alias("region_name"),
        flags["is_medalist"].alias("is_medalist"),
        flags["gold"].alias("gold"),
        flags["silver"].alias("silver"),
        flags["bronze"].alias("bronze"),
    )

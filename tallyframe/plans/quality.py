"""Data-quality reports on the raw feed and the lookup.

They look at the feed as delivered: repeats, unknown committee codes, rows
whose region fell back to the team label, padded or marked values, spelling
variants, contradictory labels and rows that fail validation. All work is
aggregation with map-side combining, so a value or a group of copies that
holds a large share of the rows is reduced before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe import schemas
from tallyframe.functions import DECIMAL_TEXT, parse_year, trim_spaces
from tallyframe.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast

RAW_COLUMNS = [f.name for f in schemas.RAW_ENTRIES.fields]

# Columns profiled by entry_quality_profile: all but the load bookkeeping.
PROFILED = schemas.ENTRY_FIELDS

# Validation rules, in the order their labels are reported.
RULE_LABELS = (
    "missing_id", "bad_year", "missing_name", "missing_team", "missing_noc",
    "missing_sport", "missing_event", "bad_sex",
)

# Outcomes of the measurement number rule.
MEASUREMENT_OUTCOMES = ("parsed", "na_text", "missing", "rejected")

_DAY_MICROS = 86_400_000_000


# Whole rows that one task compares with each other.
ROWS_COMPARED = 250_000


def _equal_rows_together(raw: DataFrame) -> DataFrame:
    """Deal rows out by all their columns before they are compared.

    Nearly all rows differ, so combining them in the tasks that read the files
    would only fill memory with whole files. The number of tasks follows the
    number of rows, so that what one of them holds stays the same.
    """
    return raw.select(*RAW_COLUMNS).repartition(1 + raw.count() // ROWS_COMPARED, *RAW_COLUMNS)


def entries_deduplicated(raw: DataFrame) -> DataFrame:
    """Raw rows with exact repeats removed; nulls compare equal."""
    return _equal_rows_together(raw).distinct()


def duplicate_entry_report(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur at least twice, with their number of copies."""
    return (
        _equal_rows_together(raw)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def unmatched_committee_codes(
    raw: DataFrame, committees: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Trimmed codes the lookup does not know, with row and athlete counts."""
    codes = raw.select(trim_spaces("noc").alias("noc"), "id").where(F.col("noc").isNotNull())
    known = bounded_broadcast(committees.select("noc").distinct(), max_broadcast_rows)
    return (
        codes.join(known, "noc", "left_anti")
        .groupBy("noc")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("athletes"))
    )


def team_fallback_usage(
    raw: DataFrame, committees: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Rows per (code, team) whose region came from the team label.

    That is rows whose trimmed code has no lookup row, or whose lookup row has
    a null region.
    """
    trimmed = raw.select(trim_spaces("noc").alias("noc"), trim_spaces("team").alias("team"))
    regions = bounded_broadcast(
        committees.where(F.col("region").isNotNull()).select("noc").distinct(), max_broadcast_rows
    )
    return (
        trimmed.join(regions, "noc", "left_anti")
        .groupBy("noc", "team")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def entry_quality_profile(raw: DataFrame, columns: tuple[str, ...] = PROFILED) -> DataFrame:
    """Per column: nulls, exact NA markers, values with outer spaces, distinct values.

    The columns are unpivoted into (column, value) rows and reduced per
    distinct value first, so every count is one pass with partial aggregation
    instead of one distinct aggregation per column.
    """
    long = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.column", "cell.value")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("value") == "NA", F.col("n")).otherwise(0)).cast("bigint").alias("na_text"),
        F.sum(F.when(trim_spaces("value") != F.col("value"), F.col("n")).otherwise(0))
        .cast("bigint")
        .alias("padded"),
        F.count("value").alias("distinct_values"),
    )


def athlete_name_variants(raw: DataFrame) -> DataFrame:
    """Ids recorded under at least two trimmed spellings of the name."""
    names = raw.select("id", trim_spaces("name").alias("name")).where(
        F.col("id").isNotNull() & F.col("name").isNotNull()
    )
    return (
        names.groupBy("id")
        .agg(F.array_sort(F.collect_set("name")).alias("names"))
        .withColumn("variants", F.size("names"))
        .where(F.col("variants") >= 2)
    )


def _men_label(event: Column) -> Column:
    return event.contains("Men's") | event.contains("Men’s")


def _women_label(event: Column) -> Column:
    return event.contains("Women's") | event.contains("Women’s")


def event_sex_conflicts(raw: DataFrame) -> DataFrame:
    """Rows whose sex contradicts the event's Men's or Women's label, per (event, sex)."""
    rows = raw.select(trim_spaces("event").alias("event"), "sex")
    e = F.col("event")
    conflict = (_men_label(e) & (F.col("sex") == "F")) | (_women_label(e) & (F.col("sex") == "M"))
    return rows.where(conflict).groupBy("event", "sex").agg(F.count(F.lit(1)).alias("rows"))


def region_codes(committees: DataFrame) -> DataFrame:
    """Each non-null region of the lookup with the codes that map to it."""
    return (
        committees.where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.array_sort(F.collect_set("noc")).alias("codes"))
        .withColumn("code_count", F.size("codes"))
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table, one row per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _outcome(c: Column) -> Column:
    return (
        F.when(c.isNull(), "missing")
        .when(c == "NA", "na_text")
        .when(c.rlike(DECIMAL_TEXT), "parsed")
        .otherwise("rejected")
    )


def measurement_validation(raw: DataFrame, columns: tuple[str, ...] = ("age", "height", "weight")) -> DataFrame:
    """How each measurement text fares under the number rule, zero counts included.

    One global aggregation of conditional counts (combined per partition),
    then unpivoted into one row per (column, outcome).
    """
    counts = raw.agg(
        *[
            F.count(F.when(_outcome(F.col(c)) == o, F.lit(1))).alias(f"{c}__{o}")
            for c in columns
            for o in MEASUREMENT_OUTCOMES
        ]
    )
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.lit(o).alias("outcome"), F.col(f"{c}__{o}").alias("rows"))
            for c in columns
            for o in MEASUREMENT_OUTCOMES
        ]
    )
    return counts.select(F.explode(cells).alias("cell")).select("cell.column", "cell.outcome", "cell.rows")


def validation_reasons(raw: DataFrame) -> Column:
    """Array of the failed rule labels of a raw row, in rule order."""
    def blank(c: str) -> Column:
        t = trim_spaces(c)
        return t.isNull() | (t == "")

    checks = {
        "missing_id": F.col("id").isNull(),
        "bad_year": parse_year("year").isNull(),
        "missing_name": blank("name"),
        "missing_team": blank("team"),
        "missing_noc": blank("noc"),
        "missing_sport": blank("sport"),
        "missing_event": blank("event"),
        "bad_sex": ~F.coalesce(F.col("sex").isin("F", "M"), F.lit(False)),
    }
    return F.array_compact(F.array(*[F.when(checks[label], F.lit(label)) for label in RULE_LABELS]))


def split_invalid_entries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing raw rows, failing raw rows with their ``reasons``)."""
    tagged = raw.select(*RAW_COLUMNS, validation_reasons(raw).alias("reasons"))
    failing = tagged.where(F.size("reasons") > 0)
    passing = tagged.where(F.size("reasons") == 0).drop("reasons")
    return passing, failing


def quarantine_invalid_entries(raw: DataFrame) -> DataFrame:
    """Raw rows failing at least one validation rule, with every failed label."""
    return split_invalid_entries(raw)[1]


def write_quarantine(raw: DataFrame, passing_path: str, quarantine_path: str) -> None:
    """Write passing rows and failing rows (with reasons) as two Parquet tables.

    Each write replaces an earlier version of its table.
    """
    passing, failing = split_invalid_entries(raw)
    failing.write.mode("overwrite").parquet(quarantine_path)
    passing.write.mode("overwrite").parquet(passing_path)


def late_entry_report(raw: DataFrame, late_after_days: int = 7, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per games: first and last arrival, rows, late rows and the longest delay.

    The first arrival per games is aggregated first and joined back, rather
    than computed with a window over games, so a Games holding a large share
    of the feed is never gathered into one task.
    """
    rows = raw.select(trim_spaces("games").alias("games"), "loaded_at")
    first = rows.groupBy("games").agg(
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load")
    ).withColumnRenamed("games", "__games")
    late = (F.unix_micros("loaded_at") - F.unix_micros("first_load")) > late_after_days * _DAY_MICROS
    counted = (
        rows.join(bounded_broadcast(first, max_broadcast_rows), F.col("games").eqNullSafe(F.col("__games")))
        .groupBy("games", "first_load", "last_load")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(late, F.lit(1))).alias("late_rows"),
        )
    )
    delay = (F.unix_micros("last_load") - F.unix_micros("first_load")) / F.lit(float(_DAY_MICROS))
    return counted.select("games", "first_load", "last_load", "rows", "late_rows", delay.alias("max_delay_days"))


def event_medal_conflicts(entries: DataFrame) -> DataFrame:
    """Events of a Games where one medal colour went to more than one region.

    Per (games, event) with medal rows: the number of distinct regions holding
    each colour. In an event with one winner per colour a second region for a
    colour points at a tie, a reallocation or a data error, so such events are
    listed for review. Cleaned entries in; rows with a null games or event
    are not events and are left out.
    """
    medals = entries.where(
        (F.col("is_medalist") == 1) & F.col("games").isNotNull() & F.col("event").isNotNull()
    )
    per_event = medals.groupBy("games", "event").agg(
        *[
            F.count_distinct(F.when(F.col(c) == 1, F.col("region_name"))).alias(f"{c}_regions")
            for c in ("gold", "silver", "bronze")
        ]
    )
    return per_event.where(
        (F.col("gold_regions") > 1) | (F.col("silver_regions") > 1) | (F.col("bronze_regions") > 1)
    )

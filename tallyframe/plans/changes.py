"""Publishing only what a new load changed in the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.joins import bounded_broadcast
from tallyframe.plans import reports

# What identifies a row of each report.
REPORT_KEYS = {
    "medal_tally_all_years": ("year", "region_name"),
    "athlete_career_summary": ("id", "name", "sex"),
    "event_participation_by_year": ("sport", "event", "year"),
    "top_countries_all_time": ("region_name",),
    "gender_participation_trends": ("year", "sex"),
    "dominant_sport_per_country": ("region_name",),
}
# Reports with many keys whose rows depend only on the entries of their own key, with the
# part of the key by which the rows that a load can change are found.
TOUCHED_BY = {
    "athlete_career_summary": ("id",),
    "event_participation_by_year": ("sport", "event", "year"),
}
# Columns of cleaned entries that the reports are made from.
REPORTED = (
    "id", "name", "sex", "age", "year", "sport", "event", "region_name", "is_medalist", "gold", "silver", "bronze", "loaded_at"
)
MARKS = ("added", "removed", "changed", "unchanged")


def all_reports(entries: DataFrame) -> dict[str, DataFrame]:
    tally = reports.medal_tally(entries)
    built = (
        tally, reports.career_summary(entries), reports.event_participation(entries),
        reports.top_countries(tally), reports.gender_participation(entries), reports.dominant_sport(entries),
    )
    return dict(zip(REPORT_KEYS, built, strict=True))


def compare_versions(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Every key of either version with its mark, its old and its new values.

    Keys are unique in each version; null equals null in keys and values. Both
    versions meet in one aggregation.
    """
    values = F.struct(*[c for c in new.columns if c not in keys])
    both = new.select(*keys, values.alias("new"), F.lit(None).cast(new.select(values).schema[0].dataType).alias("old"))
    both = both.unionByName(old.select(*keys, F.lit(None).cast(old.select(values).schema[0].dataType).alias("new"), values.alias("old")))
    met = both.groupBy(*keys).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    mark = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("changed")
    )
    return met.select(mark.alias("change"), *keys, "old", "new")


def _same(keys: tuple[str, ...]) -> Column:
    return reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])


def publish_report_changes(entries: DataFrame, root: str) -> DataFrame:
    """Write what the newest load changed in each report; return the counts.

    The old version of a report leaves out the rows with the latest ``loaded_at``.
    The added, removed and changed rows go to a Parquet folder per report under root,
    with their old and new values; a rerun replaces them. Where a report's rows depend
    only on the entries of their own key, both versions are computed for the keys that
    the load touches; of all other rows only the number is needed, as they cannot have
    changed. What the reports use of the cleaned entries and each comparison are saved
    under root first, so that nothing is computed twice.
    """
    spark = entries.sparkSession
    entries = entries.select(*REPORTED)
    entries.write.mode("overwrite").parquet(f"{root}/cleaned_entries")
    entries = spark.read.schema(entries.schema).parquet(f"{root}/cleaned_entries")
    newest = entries.agg(F.max("loaded_at")).first()[0]
    is_old = F.col("loaded_at") < F.lit(newest)
    old, new = all_reports(entries.where(is_old)), all_reports(entries)
    rows = []
    for name, keys in REPORT_KEYS.items():
        before, after, untouched = old[name], new[name], 0
        if name in TOUCHED_BY:
            by = TOUCHED_BY[name]
            load = entries.where(F.col("loaded_at") == F.lit(newest))
            touched = bounded_broadcast(load.select(*[F.col(k).alias(f"__{k}") for k in by]).distinct())
            affected = entries.join(touched, _same(by), "left_semi")
            before, after = all_reports(affected.where(is_old))[name], all_reports(affected)[name]
            untouched = entries.join(touched, _same(by), "left_anti").select(*keys).distinct().count()
        elif name == "top_countries_all_time":
            tallies = spark.read.parquet(f"{root}/compared/medal_tally_all_years")
            before, after = (
                reports.top_countries(tallies.where(F.col(v).isNotNull()).select("region_name", f"{v}.total")) for v in ("old", "new")
            )
        path = f"{root}/compared/{name}"
        compare_versions(before, after, keys).write.mode("overwrite").parquet(path)
        compared = spark.read.parquet(path)
        compared.where(F.col("change") != "unchanged").write.mode("overwrite").parquet(f"{root}/{name}")
        counts = {row.change: row["count"] for row in compared.groupBy("change").count().collect()}
        counts["unchanged"] = counts.get("unchanged", 0) + untouched
        rows.append((name, *[counts.get(mark, 0) for mark in MARKS]))
    return spark.createDataFrame(rows, "report string, " + ", ".join(f"{mark} bigint" for mark in MARKS))

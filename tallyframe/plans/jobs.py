"""Batch jobs: publish the reports, publish report folders, build chart data.

The jobs write folders under an output root and return one row per written
report or dataset with its shape. Cleaned entries are written once as a
Parquet table and every report reads it, so the raw feed is scanned and
cleaned a single time per run, and a lost executor only costs the tasks of
the step that was running.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import schemas
from tallyframe.plans import charts, reports
from tallyframe.plans.entries import clean_entries
from tallyframe.sources.csv_files import check_report, load_report, write_csv

log = logging.getLogger(__name__)

# Report folder name -> declared schema, in publishing order.
REPORT_SCHEMAS = {
    "medal_tally_all_years": schemas.MEDAL_TALLY,
    "athlete_career_summary": schemas.CAREER_SUMMARY,
    "event_participation_by_year": schemas.EVENT_PARTICIPATION,
    "top_countries_all_time": schemas.TOP_COUNTRIES,
    "gender_participation_trends": schemas.GENDER_PARTICIPATION,
    "dominant_sport_per_country": schemas.DOMINANT_SPORT,
}

# Folders of the shorter job, one CSV file each.
FOLDER_REPORTS = ("medal_tally_csv", "athlete_career_csv", "event_participation_csv", "top_countries_csv")

CHART_DATASETS = ("leaderboard", "leader_trends", "gender_pivot", "leader_dominant_sports", "top_sports")


def write_clean_entries(raw: DataFrame, committees: DataFrame, path: str, award_rule: str = "listed") -> None:
    """Clean the feed and write it as a Parquet table, replacing an earlier version."""
    clean_entries(raw, committees, award_rule).write.mode("overwrite").parquet(path)


def _shapes(spark: SparkSession, rows: list[tuple[str, int, int]]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.SHAPES)


def _entries_table(spark: SparkSession, raw: DataFrame, committees: DataFrame, root: str) -> DataFrame:
    path = f"{root}/cleaned_entries"
    write_clean_entries(raw, committees, path)
    return spark.read.schema(schemas.CLEAN_ENTRIES).parquet(path)


def publish_reports(
    spark: SparkSession,
    raw: DataFrame,
    committees: DataFrame,
    root: str,
    names: tuple[str, ...] | None = None,
) -> DataFrame:
    """Clean once, compute the reports and write each as a CSV folder under root.

    ``names`` picks reports out of REPORT_SCHEMAS (all six by default). A
    rerun replaces every folder, so a run restarted after a stop leaves the
    same files. Returns (report, rows, columns) per report.
    """
    wanted = tuple(REPORT_SCHEMAS) if names is None else tuple(names)
    unknown = set(wanted) - set(REPORT_SCHEMAS)
    if unknown:
        raise ValueError(f"unknown reports: {', '.join(sorted(unknown))}")
    entries = _entries_table(spark, raw, committees, root)
    tally = reports.medal_tally(entries).persist()
    try:
        built = {
            "medal_tally_all_years": (tally, None),
            "athlete_career_summary": (reports.career_summary(entries), None),
            "event_participation_by_year": (reports.event_participation(entries, stored=True), None),
            "top_countries_all_time": (reports.top_countries(tally), reports.top_country_order()),
            "gender_participation_trends": (
                reports.gender_participation(entries),
                [F.asc_nulls_last("year"), F.asc_nulls_last("sex")],
            ),
            "dominant_sport_per_country": (reports.dominant_sport(entries), None),
        }
        shapes = []
        for name, (df, order) in built.items():
            if name not in wanted:
                continue
            rows = write_csv(df, f"{root}/{name}", order=order)
            log.info("wrote %s: %d rows, %d columns", name, rows, len(df.columns))
            shapes.append((name, rows, len(df.columns)))
    finally:
        tally.unpersist()
    return _shapes(spark, shapes)


def publish_report_folders(spark: SparkSession, raw: DataFrame, committees: DataFrame, root: str) -> DataFrame:
    """Write tally, career, event and top-region reports, one CSV file per folder.

    The top-regions file keeps the ranking order. A rerun replaces each folder.
    """
    entries = _entries_table(spark, raw, committees, root)
    tally = reports.medal_tally(entries).persist()
    try:
        built = {
            "medal_tally_csv": (tally, None),
            "athlete_career_csv": (reports.career_summary(entries), None),
            "event_participation_csv": (reports.event_participation(entries, stored=True), None),
            "top_countries_csv": (reports.top_countries(tally), reports.top_country_order()),
        }
        shapes = []
        for name, (df, order) in built.items():
            rows = write_csv(df, f"{root}/{name}", single_file=True, order=order)
            shapes.append((name, rows, len(df.columns)))
    finally:
        tally.unpersist()
    return _shapes(spark, shapes)


def reload_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the six report folders back with their declared types, checking headers."""
    loaded = {}
    for name, schema in REPORT_SCHEMAS.items():
        df = load_report(spark, f"{root}/{name}", schema, name)
        rows, cols = check_report(df, name)
        log.info("reloaded %s: %d rows, %d columns", name, rows, cols)
        loaded[name] = df
    return loaded


def build_chart_datasets(spark: SparkSession, reports_root: str, out_root: str) -> DataFrame:
    """Compute the five chart datasets from reloaded reports and write each folder.

    Returns (dataset, rows) per dataset.
    """
    r = reload_reports(spark, reports_root)
    top = r["top_countries_all_time"]
    built = {
        "leaderboard": (charts.leaderboard(top), [F.asc("total_medals_all_time"), F.desc_nulls_first("region_name")]),
        "leader_trends": (charts.leader_trends(r["medal_tally_all_years"], top), None),
        "gender_pivot": (charts.gender_pivot(r["gender_participation_trends"]), [F.asc_nulls_last("year")]),
        "leader_dominant_sports": (charts.leader_dominant_sports(r["dominant_sport_per_country"], top), None),
        "top_sports": (
            charts.top_sports(r["event_participation_by_year"]),
            [F.desc("num_athletes"), F.asc_nulls_last("sport")],
        ),
    }
    rows = [(name, write_csv(df, f"{out_root}/{name}", order=order)) for name, (df, order) in built.items()]
    return spark.createDataFrame(rows, "dataset string, rows bigint")

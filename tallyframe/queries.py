"""Ready-made queries over a folder of input tables.

Each function takes a session and the folder holding ``athlete_entries``,
``committees``, ``medal_changes`` and ``upload_batches`` as Parquet, and
returns the lazy result of one report, chart dataset or job. They are thin:
the work is in ``tallyframe.plans`` and ``tallyframe.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe import schemas
from tallyframe.functions import parse_year
from tallyframe.operators.columns import drop_null_rows
from tallyframe.plans import (
    archive,
    changes,
    charts,
    events,
    games_archive,
    insights,
    jobs,
    models,
    quality,
    reconcile,
    uploads,
)
from tallyframe.plans.entries import clean_entries as _clean
from tallyframe.sources.workspace import fresh_dir
from tallyframe.sources.tables import (
    read_committees,
    read_entries,
    read_event_register,
    read_medal_changes,
    read_upload_batches,
)


def cleaned(spark: SparkSession, tables_dir: str, award_rule: str = "listed") -> DataFrame:
    """Cleaned entries of the folder's entry feed."""
    return _clean(read_entries(spark, tables_dir), read_committees(spark, tables_dir), award_rule)


def raw_with_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw entries with only the year parsed, for reports that need no lookup."""
    return read_entries(spark, tables_dir).withColumn("year", parse_year("year"))


# Further analyses.

def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.prepared(read_entries(spark, tables_dir))


def medal_table_gold_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.medal_table_gold_first(cleaned(spark, tables_dir))


def official_medal_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.official_medal_count(cleaned(spark, tables_dir))


def games_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.games_summary(cleaned(spark, tables_dir))


def athlete_medal_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.athlete_medal_leaders(cleaned(spark, tables_dir))


def region_medal_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.region_medal_rate(cleaned(spark, tables_dir))


def region_sport_medals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.region_sport_medals(cleaned(spark, tables_dir))


def region_first_medal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.region_first_medal(cleaned(spark, tables_dir))


def participation_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.participation_growth(cleaned(spark, tables_dir))


def sport_gender_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.sport_gender_share(_prepared(spark, tables_dir))


def age_profile_by_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.age_profile_by_sport(_prepared(spark, tables_dir))


def body_profile_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.body_profile_by_event(_prepared(spark, tables_dir))


def multi_sport_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.multi_sport_athletes(_prepared(spark, tables_dir))


def athlete_committee_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.athlete_committee_changes(_prepared(spark, tables_dir))


def sport_popularity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.sport_popularity_trend(_prepared(spark, tables_dir))


def career_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.career_streaks(_prepared(spark, tables_dir))


def approx_distinct_athletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.approx_distinct_athletes(raw_with_year(spark, tables_dir))


def approx_event_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.approx_event_participation(cleaned(spark, tables_dir))


def age_quantiles_by_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.age_quantiles_by_sport(_prepared(spark, tables_dir))


# Data quality.

def clean_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the feed, write it as a table in a fresh folder and read the table."""
    path = fresh_dir(spark, "cleaned-entries")
    jobs.write_clean_entries(read_entries(spark, tables_dir), read_committees(spark, tables_dir), path)
    return spark.read.schema(schemas.CLEAN_ENTRIES).parquet(path)


def entries_without_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_null_rows(cleaned(spark, tables_dir), schemas.REQUIRED_ENTRY_COLUMNS)


def entries_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.entries_deduplicated(read_entries(spark, tables_dir))


def duplicate_entry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_entry_report(read_entries(spark, tables_dir))


def unmatched_committee_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unmatched_committee_codes(read_entries(spark, tables_dir), read_committees(spark, tables_dir))


def team_fallback_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.team_fallback_usage(read_entries(spark, tables_dir), read_committees(spark, tables_dir))


def entry_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.entry_quality_profile(read_entries(spark, tables_dir))


def athlete_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.athlete_name_variants(read_entries(spark, tables_dir))


def event_sex_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_sex_conflicts(read_entries(spark, tables_dir))


def region_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.region_codes(read_committees(spark, tables_dir))


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.table_shapes(
        {
            "athlete_entries": read_entries(spark, tables_dir),
            "committees": read_committees(spark, tables_dir),
            "medal_changes": read_medal_changes(spark, tables_dir),
            "upload_batches": read_upload_batches(spark, tables_dir),
        }
    )


def measurement_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.measurement_validation(read_entries(spark, tables_dir))


def quarantine_invalid_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the feed into passing and quarantined tables; read the quarantine."""
    root = fresh_dir(spark, "validation")
    quality.write_quarantine(read_entries(spark, tables_dir), f"{root}/passing", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def late_entry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_entry_report(read_entries(spark, tables_dir))


# Medal rulings.


# Delivered files.

def parse_upload_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the delivered files into tables of records and of what was set aside; read the records."""
    return uploads.write_parsed_files(
        spark, read_upload_batches(spark, tables_dir), fresh_dir(spark, "parsed-uploads")
    )


def upload_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_batch_audit(read_upload_batches(spark, tables_dir))


def infer_upload_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.infer_upload_schema(uploads.parsed_records(read_upload_batches(spark, tables_dir)))


def merge_upload_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the folder's delivered files into a fresh entry store, then read it whole."""
    committees = read_committees(spark, tables_dir)
    stored = uploads.merge_upload_batches(
        spark, fresh_dir(spark, "entry-store"), read_upload_batches(spark, tables_dir), committees
    )
    return _clean(read_entries(spark, tables_dir), committees).unionByName(stored)


# Jobs that write folders: each run gets a fresh folder under the session's
# shared work folder.

def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.publish_reports(
        spark, read_entries(spark, tables_dir), read_committees(spark, tables_dir), fresh_dir(spark, "reports")
    )


def publish_report_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.publish_report_folders(
        spark, read_entries(spark, tables_dir), read_committees(spark, tables_dir), fresh_dir(spark, "report-folders")
    )


def build_chart_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "reports")
    jobs.publish_reports(spark, read_entries(spark, tables_dir), read_committees(spark, tables_dir), root)
    return jobs.build_chart_datasets(spark, root, f"{root}/charts")


# Incremental loading.


def teammate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.teammate_components(_prepared(spark, tables_dir))


# Models.

def medal_chance_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.medal_chance_model(cleaned(spark, tables_dir))


def medal_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.medal_forecast(cleaned(spark, tables_dir))


def measurement_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.measurement_imputation(_prepared(spark, tables_dir))


def event_medal_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.event_medal_conflicts(cleaned(spark, tables_dir))


def athlete_region_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.athlete_region_history(cleaned(spark, tables_dir))


def load_csv_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write feed and lookup as CSV files, read them back with inferred types and count by region."""
    return archive.count_by_lookup_form(
        spark, read_entries(spark, tables_dir), read_committees(spark, tables_dir), fresh_dir(spark, "csv-archive")
    )


def publish_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish what the newest load changed in the six reports."""
    return changes.publish_report_changes(cleaned(spark, tables_dir), fresh_dir(spark, "report-changes"))


# Registered events and athletes.

def assign_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every entry its event's stable id; set entries of unregistered events aside."""
    return events.write_event_ids(
        read_entries(spark, tables_dir), read_event_register(spark, tables_dir), fresh_dir(spark, "event-ids")
    )


def reconcile_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare delivered records with the feed before merging them."""
    return reconcile.reconcile_uploads(read_upload_batches(spark, tables_dir), read_entries(spark, tables_dir))


def refresh_games_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep an archive with a folder per Games and add the newest load to it."""
    return games_archive.refresh_with_newest_load(cleaned(spark, tables_dir), fresh_dir(spark, "games-archive"))

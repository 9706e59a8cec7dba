"""Read the input tables with their declared schemas.

Files are opened without a schema (only the footer is read), column names are
lower-cased, required columns are checked once with one error that names all
that are missing, and every declared column is cast by name. Optional columns
that a file lacks come back as typed nulls, so a downstream plan never depends
on which optional columns happened to be delivered.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe import schemas


class MissingColumnsError(ValueError):
    """A table lacks columns that the job cannot do without."""

    def __init__(self, table: str, missing: Iterable[str]):
        self.table = table
        self.missing = sorted(missing)
        super().__init__(f"{table} is missing required columns: {', '.join(self.missing)}")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, and nothing more."""
    return df.toDF(*[c.lower() for c in df.columns])


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    """Raise one MissingColumnsError naming every required column df lacks."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise MissingColumnsError(table, missing)


def conform(
    df: DataFrame, schema: T.StructType, required: Iterable[str], table: str
) -> DataFrame:
    """Check required columns, then select the declared columns cast by name."""
    df = lowercase_columns(df)
    require_columns(df, required, table)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw entry feed, all text columns as delivered."""
    df = spark.read.parquet(table_path(tables_dir, "athlete_entries"))
    return conform(df, schemas.RAW_ENTRIES, schemas.REQUIRED_ENTRY_COLUMNS, "athlete_entries")


def with_region_label(committees: DataFrame) -> DataFrame:
    """The lookup with columns ``noc`` and ``region``, whatever they are headed.

    Without ``noc`` the codes are in the first column. Without ``region`` the
    labels are in ``region_name``; a lookup without either has its codes for
    labels. Header case does not matter.
    """
    committees = lowercase_columns(committees)
    if "noc" not in committees.columns:
        committees = committees.toDF("noc", *committees.columns[1:])
    if "region" in committees.columns:
        return committees
    label = "region_name" if "region_name" in committees.columns else "noc"
    return committees.withColumn("region", F.col(label))


def read_committees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committee-code to region lookup."""
    df = spark.read.parquet(table_path(tables_dir, "committees"))
    return conform(with_region_label(df), schemas.COMMITTEES, schemas.REQUIRED_COMMITTEE_COLUMNS, "committees")


def read_medal_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register of medal rulings."""
    df = spark.read.parquet(table_path(tables_dir, "medal_changes"))
    return conform(
        df, schemas.MEDAL_CHANGES, schemas.REQUIRED_MEDAL_CHANGE_COLUMNS, "medal_changes"
    )


def read_upload_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV files, one row per file with its whole body."""
    df = spark.read.parquet(table_path(tables_dir, "upload_batches"))
    return conform(df, schemas.UPLOAD_BATCHES, schemas.REQUIRED_UPLOAD_COLUMNS, "upload_batches")


def read_event_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register of events with their stable ids."""
    df = spark.read.parquet(table_path(tables_dir, "event_register"))
    return conform(df, schemas.EVENT_REGISTER, schemas.REQUIRED_REGISTER_COLUMNS, "event_register")

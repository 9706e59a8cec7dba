"""Cleaned entries kept in one folder per Games, refreshed load by load.

``games`` holds the folders and ``loads`` the arrival times of the loads that are in
them. A refresh first writes the new content of the Games it touches to a folder of
its own and notes that in ``prepared``; only then does it replace their folders. A run
that was stopped while replacing them starts again from the prepared content, so no
row is lost or doubled. A load that is already in the archive is left alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe import schemas
from tallyframe.operators.joins import bounded_broadcast

FOLDER = "folder"
_LOADS = "loaded_at timestamp"

# Text of varying length. Behind all other columns it leaves those alike from row to row,
# so that rows on their way to their Games compress better.
_VARYING = ("region_name", "team", "sport", "event", "name")


def _write_games(entries: DataFrame, path: str) -> None:
    """Write a folder per Games; folders of other Games stay as they are."""
    # A null and an empty name would share a folder without the word in front.
    folder = F.coalesce(F.concat(F.lit("games "), "games"), F.lit("unknown"))
    columns = [c for c in entries.columns if c not in _VARYING]
    (
        # Few files for each Games, and several tasks for a large one.
        entries.select(*columns, *_VARYING)
        .hint("rebalance", "games")
        .withColumn(FOLDER, folder)
        # Sorted files are smaller, and so is what the next refresh moves.
        .sortWithinPartitions(FOLDER, "event", "team")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FOLDER)
        .parquet(path)
    )


def _read_games(spark: SparkSession, path: str) -> DataFrame:
    stored = T.StructType([*schemas.CLEAN_ENTRIES.fields, T.StructField(FOLDER, T.StringType())])
    return spark.read.schema(stored).parquet(path)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All entries of the archive."""
    return _read_games(spark, f"{root}/games").drop(FOLDER)


def build_archive(entries: DataFrame, root: str) -> None:
    """Start an archive in the new folder ``root`` with these cleaned entries."""
    _write_games(entries, f"{root}/games")
    spark = entries.sparkSession
    spark.createDataFrame([], _LOADS).write.parquet(f"{root}/prepared")
    read_archive(spark, root).select("loaded_at").distinct().write.parquet(f"{root}/loads")


def _noted(spark: SparkSession, path: str, loaded_at: dt.datetime) -> bool:
    return not spark.read.schema(_LOADS).parquet(path).where(F.col("loaded_at") == F.lit(loaded_at)).isEmpty()


def prepare_refresh(load: DataFrame, root: str, loaded_at: dt.datetime) -> str:
    """Write the new content of the Games that a load touches, unless that is done; return its folder."""
    spark = load.sparkSession
    path = f"{root}/refreshes/{loaded_at:%Y%m%dT%H%M%S.%f}"
    if not _noted(spark, f"{root}/prepared", loaded_at):
        touched = bounded_broadcast(load.select(F.col("games").alias("touched")).distinct())
        kept = read_archive(spark, root).join(touched, F.col("games").eqNullSafe(F.col("touched")), "left_semi")
        kept.unionByName(load).write.mode("overwrite").parquet(path)
        _note(spark, f"{root}/prepared", loaded_at)
    return path


def _note(spark: SparkSession, path: str, loaded_at: dt.datetime) -> None:
    spark.createDataFrame([(loaded_at,)], _LOADS).coalesce(1).write.mode("append").parquet(path)


def refresh_archive(load: DataFrame, root: str, loaded_at: dt.datetime) -> None:
    """Add the cleaned entries of one load, rewriting only the Games it touches."""
    spark = load.sparkSession
    if _noted(spark, f"{root}/loads", loaded_at):
        return
    prepared = prepare_refresh(load, root, loaded_at)
    _write_games(spark.read.schema(schemas.CLEAN_ENTRIES).parquet(prepared), f"{root}/games")
    _note(spark, f"{root}/loads", loaded_at)


def refresh_with_newest_load(entries: DataFrame, root: str) -> DataFrame:
    """Build the archive without the newest load, add that, and count the rows of each Games."""
    spark = entries.sparkSession
    newest = entries.agg(F.max("loaded_at")).first()[0]
    build_archive(entries.where(F.col("loaded_at") < F.lit(newest)), root)
    if newest is not None:
        refresh_archive(entries.where(F.col("loaded_at") == F.lit(newest)), root, newest)
    return read_archive(spark, root).groupBy("games").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("loaded_at") == F.lit(newest)).alias("added")
    )

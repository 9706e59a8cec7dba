"""Cutting the lineage of iterative jobs.

Iterative plans grow with every round; to keep them short and to survive the
loss of an executor, each round's result is saved to shared storage: with
``checkpoint()`` when the session names a checkpoint folder, else as a
Parquet table under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyframe.sources.workspace import fresh_dir


def save_round(df: DataFrame, name: str = "round") -> DataFrame:
    """df computed once and re-read from reliable storage, with a short plan."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

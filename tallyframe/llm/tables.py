"""Reading and saving the tables the corpus operators work on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.sources.tables import table_path
from tallyframe.sources.workspace import fresh_dir

# The characters between words: space, tab, line feed, vertical tab, form
# feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

HASH_STEPS = 1 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def save(df: DataFrame, name: str) -> DataFrame:
    """df written once to the cluster's shared folder and read back."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_below(share: Column, *cols: Column) -> Column:
    """True for about ``share`` of all values of ``cols``, always the same ones."""
    return F.pmod(F.xxhash64(*cols), F.lit(HASH_STEPS)) < share * HASH_STEPS

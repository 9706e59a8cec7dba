"""Column-level operators: trimming, casting, filling and flags.

Each applies one ``withColumns`` so that a chain of them collapses into a
single projection, and each skips columns the frame does not have.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import parse_decimal, parse_year, trim_spaces


def trim_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip outer U+0020 spaces from the listed string columns that exist."""
    present = set(df.columns)
    return df.withColumns({c: trim_spaces(c) for c in cols if c in present})


def cast_years(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Read the listed columns as decimal text truncated to int."""
    present = set(df.columns)
    return df.withColumns({c: parse_year(c) for c in cols if c in present})


def parse_numbers(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Plain decimal text to double for the listed columns; other text to null.

    Numeric columns are cast directly, as their values need no parsing.
    """
    out = {}
    for c in cols:
        if c not in df.columns:
            continue
        if df.schema[c].dataType.typeName() == "string":
            out[c] = parse_decimal(c)
        else:
            out[c] = F.col(c).cast("double")
    return df.withColumns(out)


def fill_from(df: DataFrame, col: str, fallback: str) -> DataFrame:
    """Replace nulls of ``col`` by the value of ``fallback`` on the same row."""
    return df.withColumn(col, F.coalesce(F.col(col), F.col(fallback)))


def indicator_columns(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """One 0/1 int column per (output name -> exact value) of ``col``."""
    return df.withColumns(
        {out: F.col(col).eqNullSafe(F.lit(v)).cast("int") for out, v in mapping.items()}
    )


def drop_null_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows where any of ``cols`` is null (empty strings stay)."""
    return df.na.drop(how="any", subset=list(cols))


def fill_or_add(df: DataFrame, col: str, value) -> DataFrame:
    """Replace nulls of ``col`` by a constant, or add ``col`` as that constant."""
    if col in df.columns:
        return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return df.withColumn(col, F.lit(value))


def row_total(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Add ``out`` as the sum of ``cols`` on each row (null if any is null)."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return df.withColumn(out, total)

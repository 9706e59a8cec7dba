"""Aggregation building blocks.

Measures are Column builders so that a report is always one ``agg`` (one
shuffle with map-side partial aggregation); none of these functions triggers
work by itself except ``table_shapes``-style counts in the plans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import mean_half_up


def sums(cols: Iterable[str], cast: str | None = None) -> list[Column]:
    """sum(c) per column, optionally cast (int reports narrow the long sums)."""
    return [(F.sum(c).cast(cast) if cast else F.sum(c)).alias(c) for c in cols]


def mean(col: str, scale: int, out: str) -> Column:
    """Exact mean of non-null values, rounded half up; null when there are none."""
    return mean_half_up(col, scale).alias(out)


def span(col: str, first: str, last: str) -> list[Column]:
    """Least and greatest non-null value."""
    return [F.min(col).alias(first), F.max(col).alias(last)]


def distinct_count(col: str, out: str) -> Column:
    """Exact number of distinct non-null values (0 when all are null)."""
    return F.count_distinct(col).alias(out)


def aggregate_available(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, tuple[Sequence[str], Callable[[], Column]]]
) -> DataFrame:
    """Group by keys and compute only the measures whose input columns exist.

    ``measures`` maps an output name to (input columns, Column builder);
    a measure whose inputs are absent is left out rather than failing.
    """
    present = set(df.columns)
    exprs = [build().alias(name) for name, (inputs, build) in measures.items() if set(inputs) <= present]
    return df.groupBy(*keys).agg(*exprs)


def reaggregate(report: DataFrame, keys: Sequence[str], col: str, out: str | None = None) -> DataFrame:
    """Sum an existing aggregate at a coarser (or equal) grain, as bigint."""
    return report.groupBy(*keys).agg(F.sum(col).cast("bigint").alias(out or col))


def pivot_fill(
    df: DataFrame, index: str, column: str, value: str, categories: Sequence[str], fill: int = 0
) -> DataFrame:
    """Long to wide: one row per index value, one column per listed category.

    Categories are given, so no discovery pass runs; duplicate cells are
    summed; only the category columns are filled, so a null index stays null.
    """
    cats = list(categories)
    wide = df.groupBy(index).pivot(column, cats).agg(F.sum(value))
    return wide.na.fill(fill, cats).select(index, *[F.col(c).cast("bigint").alias(c) for c in cats])

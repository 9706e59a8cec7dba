"""Ranking, top-k and ordering operators.

Every ordering used for ranking is made total by the caller's tie-breakers,
so results do not depend on partitioning or input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Number the rows of each key group 1..n in ``order`` (no shared numbers)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def competition_rank(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Rank rows of each key group so that equal rows share a rank: 1, 1, 3."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.rank().over(w))


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1) -> DataFrame:
    """Keep the first n rows of each key group in ``order``.

    Filtering on row_number directly lets Spark plan a WindowGroupLimit, which
    drops losing rows before the window's shuffle output is sorted in full.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__pos", F.row_number().over(w)).where(F.col("__pos") <= n).drop("__pos")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Sort and keep k rows; planned as one TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)


def ranked_head(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    display_order: Sequence[Column] | None = None,
) -> DataFrame:
    """First k rows of df in ``order``, optionally re-sorted for display."""
    head = top_k(df, order, k)
    return head.orderBy(*display_order) if display_order else head

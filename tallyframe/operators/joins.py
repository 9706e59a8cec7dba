"""Joins against lookups and rankings.

A lookup side is broadcast only after its row count has been checked against
a bound; beyond the bound the join is left to Spark's shuffle join, so the
plan stays correct when a "small" table turns out not to be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when df has at most max_rows rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint df for broadcast if it has at most max_rows rows, else return it as is.

    The check reads at most max_rows + 1 rows, so it costs little even when
    the side is large.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    fact_key: Column | str,
    lookup_key: str,
    cols: Sequence[str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left outer equi-join that adds ``cols`` of the lookup to every fact row.

    Unmatched and null keys keep their row with null lookup columns. Keys are
    compared exactly (case matters). A duplicated lookup key would multiply
    fact rows, as any equi-join does; the caller's lookup must be unique.
    ``broadcast`` True or False records a size check the caller already made
    (for a job that joins the same lookup many times); None checks here.
    """
    key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    side = lookup.select(F.col(lookup_key).alias("__lookup_key"), *cols)
    if broadcast is None:
        side = bounded_broadcast(side, max_broadcast_rows)
    elif broadcast:
        side = F.broadcast(side)
    return fact.join(side, key == F.col("__lookup_key"), "left").drop("__lookup_key")


def restrict_to_top(
    df: DataFrame,
    ranking: DataFrame,
    key: str,
    order: Sequence[Column],
    n: int,
) -> DataFrame:
    """Rows of df whose key is among the first n rows of ranking in ``order``.

    A null key matches a null ranked key, as a region called null is one
    region. The top-n side has at most n rows, so it is always broadcast.
    """
    top = ranking.orderBy(*order).limit(n).select(F.col(key).alias("__top_key"))
    return df.join(F.broadcast(top), F.col(key).eqNullSafe(F.col("__top_key")), "left_semi")

"""Chart datasets: the data behind the dashboard's five charts.

Each is computed from the reports in Spark; nothing is collected. Leader sets
(the top regions of the all-time ranking) have at most k rows, so joining
against them is a broadcast semi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.aggregates import pivot_fill
from tallyframe.operators.joins import restrict_to_top
from tallyframe.operators.ranking import ranked_head, top_k
from tallyframe.plans.reports import top_country_order


def leaderboard(top: DataFrame, k: int = 15) -> DataFrame:
    """The first k regions of the ranking, listed smallest first for a bar chart."""
    return ranked_head(
        top,
        top_country_order(),
        k,
        display_order=[F.asc("total_medals_all_time"), F.desc_nulls_first("region_name")],
    )


def leader_trends(tally: DataFrame, top: DataFrame, k: int = 6) -> DataFrame:
    """Yearly medal totals of the first k regions of the ranking; no zero rows."""
    leaders = restrict_to_top(tally, top, "region_name", top_country_order(), k)
    return leaders.groupBy("year", "region_name").agg(F.sum("total").cast("bigint").alias("total"))


def gender_pivot(trends: DataFrame, categories: tuple[str, ...] = ("F", "M")) -> DataFrame:
    """One row per year with one zero-filled column per listed sex.

    Other sex values add to no column but still give their year a row; a
    null year keeps its row.
    """
    return pivot_fill(trends, "year", "sex", "athlete_count", categories)


def leader_dominant_sports(dominant: DataFrame, top: DataFrame, k: int = 20) -> DataFrame:
    """Dominant-sport rows of the first k regions of the ranking."""
    return restrict_to_top(dominant, top, "region_name", top_country_order(), k)


def top_sports(participation: DataFrame, k: int = 15) -> DataFrame:
    """The k sports with the most athlete appearances over events and years."""
    per_sport = participation.groupBy("sport").agg(
        F.sum("num_athletes").cast("bigint").alias("num_athletes")
    )
    return top_k(per_sport, [F.desc("num_athletes"), F.asc_nulls_last("sport")], k)

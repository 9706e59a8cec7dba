"""Further analyses of the archive: medal tables, participation and careers.

Inputs are cleaned entries (``plans.entries.clean_entries``), raw entries with
a parsed year (``prepared``) or a medal tally (``plans.reports.medal_tally``).
Windows always run over already aggregated rows (one per region, year, sport
or athlete), never over a raw key that could hold a large share of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import mean_half_up, parse_decimal, parse_year, round_half_up, safe_ratio, trim_spaces
from tallyframe.functions.numbers import MEAN_DECIMAL
from tallyframe.operators.joins import bounded_broadcast
from tallyframe.operators.ranking import competition_rank, top_k, top_per_group

# Size of the HyperLogLog sketches behind the approximate distinct counts:
# 2^16 slots, a relative standard error of about 0.4% for large groups. The
# sketches (Apache DataSketches HLL) keep exact coupon lists while a group is
# small and grow to the full table only when it is large, so a report with
# many small groups stays cheap in memory and near exact where it matters.
# Sketches also merge, so per-partition or per-day sketches can be rolled up.
SKETCH_LG_K = 16

# Relative rank error of approximate quantiles: 1/10000.
QUANTILE_ACCURACY = 10_000


def prepared(raw: DataFrame) -> DataFrame:
    """Raw entries with text trimmed and numbers parsed, no lookup attached.

    For analyses that need no region: cheaper than full cleaning, same values.
    """
    return raw.withColumns(
        {
            **{c: trim_spaces(c) for c in ("name", "team", "noc", "games", "season", "city", "sport", "event")},
            **{c: parse_decimal(c) for c in ("age", "height", "weight")},
            "year": parse_year("year"),
        }
    )


def _medal_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(
            F.sum("gold").cast("bigint").alias("gold"),
            F.sum("silver").cast("bigint").alias("silver"),
            F.sum("bronze").cast("bigint").alias("bronze"),
        )
        .withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))
    )


def medal_table_gold_first(entries: DataFrame) -> DataFrame:
    """Per (games, region): medals, ranked by gold, silver, bronze; ties share a rank."""
    sums = _medal_sums(entries.where(F.col("is_medalist") == 1), ["games", "region_name"])
    ranked = competition_rank(sums, ["games"], [F.desc("gold"), F.desc("silver"), F.desc("bronze")])
    return ranked.select("games", "region_name", "gold", "silver", "bronze", "total", "rank")


def official_medal_count(entries: DataFrame) -> DataFrame:
    """Per (games, region): distinct events won in each colour.

    Athletes of one region sharing a medal count once. Rows are first reduced
    to distinct (games, region, event, colour), which Spark partially
    de-duplicates before the shuffle, then summed.
    """
    won = (
        entries.where((F.col("is_medalist") == 1) & F.col("event").isNotNull())
        .select("games", "region_name", "event", "gold", "silver", "bronze")
        .distinct()
    )
    return _medal_sums(won, ["games", "region_name"]).select(
        "games", "region_name", "gold", "silver", "bronze", "total"
    )


def games_summary(entries: DataFrame) -> DataFrame:
    """One row per games: entries, athletes, female athletes, regions, sports, events, cities, medal rows."""
    return entries.groupBy("games").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("id").alias("athletes"),
        F.count_distinct(F.when(F.col("sex") == "F", F.col("id"))).alias("female_athletes"),
        F.count_distinct("region_name").alias("regions"),
        F.count_distinct("sport").alias("sports"),
        F.count_distinct("event").alias("events"),
        F.count_distinct("city").alias("cities"),
        F.sum("is_medalist").cast("bigint").alias("medal_rows"),
    )


def athlete_medal_leaders(entries: DataFrame, k: int = 100) -> DataFrame:
    """The k athletes (by id) with the most medal rows, numbered by position."""
    sums = _medal_sums(entries.where(F.col("id").isNotNull()), ["id"]).where(F.col("total") > 0)
    order = [F.desc("total"), F.desc("gold"), F.asc("id")]
    head = top_k(sums, order, k)
    # The window runs over at most k rows, after the limit.
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "id", "gold", "silver", "bronze", "total", "position"
    )


def region_medal_rate(entries: DataFrame) -> DataFrame:
    """Per region: distinct athletes, medal rows and medal rows per athlete."""
    return (
        entries.groupBy("region_name")
        .agg(
            F.count_distinct("id").alias("athletes"),
            F.sum("is_medalist").cast("bigint").alias("medal_rows"),
        )
        .withColumn("medals_per_athlete", round_half_up(safe_ratio("medal_rows", "athletes"), 4))
    )


def region_sport_medals(entries: DataFrame) -> DataFrame:
    """Medal rows per (region, sport) with the sport's share of the region's medals."""
    per_pair = entries.groupBy("region_name", "sport").agg(
        F.sum("is_medalist").cast("bigint").alias("total_medals")
    )
    region_sum = F.sum("total_medals").over(Window.partitionBy("region_name"))
    return per_pair.withColumn("share", round_half_up(safe_ratio("total_medals", region_sum), 4))


def region_cumulative_medals(tally: DataFrame) -> DataFrame:
    """Running all-time medal total of each region, year by year."""
    w = Window.partitionBy("region_name").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return tally.where(F.col("year").isNotNull()).select(
        "region_name", "year", "total", F.sum("total").over(w).cast("bigint").alias("cumulative")
    )


def region_first_medal(entries: DataFrame) -> DataFrame:
    """Year and Games of each region's first medal, and its medal rows that year."""
    per_year = (
        entries.where((F.col("is_medalist") == 1) & F.col("year").isNotNull())
        .groupBy("region_name", "year")
        .agg(F.min("games").alias("first_games"), F.count(F.lit(1)).alias("medals_that_year"))
    )
    first = top_per_group(per_year, ["region_name"], [F.asc("year")], 1)
    return first.select(
        "region_name", F.col("year").alias("first_year"), "first_games", "medals_that_year"
    )


def participation_growth(entries: DataFrame) -> DataFrame:
    """Distinct athletes per (region, year) and the change from the previous year."""
    per_year = (
        entries.where(F.col("year").isNotNull())
        .groupBy("region_name", "year")
        .agg(F.count_distinct("id").alias("athletes"))
    )
    w = Window.partitionBy("region_name").orderBy("year")
    return (
        per_year.withColumn("prev_year", F.lag("year").over(w))
        .withColumn("change", F.col("athletes") - F.lag("athletes").over(w))
        .select("region_name", "year", "athletes", "prev_year", "change")
    )


def sport_gender_share(entries: DataFrame) -> DataFrame:
    """Distinct athletes, distinct female athletes and their share per (sport, year)."""
    return (
        entries.groupBy("sport", "year")
        .agg(
            F.count_distinct("id").alias("athletes"),
            F.count_distinct(F.when(F.col("sex") == "F", F.col("id"))).alias("female"),
        )
        .withColumn("female_share", round_half_up(safe_ratio("female", "athletes"), 4))
    )


def age_profile_by_sport(entries: DataFrame) -> DataFrame:
    """Known ages per sport with their mean (2 places), youngest and oldest."""
    return entries.groupBy("sport").agg(
        F.count("age").alias("known_ages"),
        mean_half_up("age", 2).alias("mean_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def body_profile_by_event(entries: DataFrame) -> DataFrame:
    """Known heights and weights per (sport, event, sex) and their means (2 places)."""
    return entries.groupBy("sport", "event", "sex").agg(
        F.count("height").alias("heights"),
        mean_half_up("height", 2).alias("mean_height"),
        F.count("weight").alias("weights"),
        mean_half_up("weight", 2).alias("mean_weight"),
    )


def _ids_with_several(entries: DataFrame, col: str, list_name: str, count_name: str) -> DataFrame:
    """Non-null ids with at least two distinct non-null values of ``col``, listed sorted."""
    return (
        entries.where(F.col("id").isNotNull() & F.col(col).isNotNull())
        .groupBy("id")
        .agg(F.array_sort(F.collect_set(col)).alias(list_name))
        .withColumn(count_name, F.size(list_name))
        .where(F.col(count_name) >= 2)
    )


def multi_sport_athletes(entries: DataFrame) -> DataFrame:
    """Athletes who competed in more than one sport."""
    return _ids_with_several(entries, "sport", "sports", "sport_count")


def athlete_committee_changes(entries: DataFrame) -> DataFrame:
    """Athletes entered under several codes, with the code of their earliest year.

    One aggregation per id: the set of codes and the least (year, code) pair.
    """
    coded = entries.where(F.col("id").isNotNull() & F.col("noc").isNotNull())
    earliest = F.when(F.col("year").isNotNull(), F.struct("year", "noc"))
    return (
        coded.groupBy("id")
        .agg(
            F.array_sort(F.collect_set("noc")).alias("codes"),
            F.min(earliest).getField("noc").alias("first_code"),
        )
        .withColumn("code_count", F.size("codes"))
        .where(F.col("code_count") >= 2)
        .select("id", "codes", "code_count", "first_code")
    )


def medal_concentration(tally: DataFrame, leaders: int = 10) -> DataFrame:
    """Per year: medal rows, medal-winning regions and the share of the leading ten."""
    rows = tally.where(F.col("year").isNotNull())
    w = Window.partitionBy("year").orderBy(F.desc("total"), F.asc_nulls_last("region_name"))
    ranked = rows.withColumn("__pos", F.row_number().over(w))
    return (
        ranked.groupBy("year")
        .agg(
            F.sum("total").cast("bigint").alias("medals"),
            F.count(F.lit(1)).alias("regions"),
            F.sum(F.when(F.col("__pos") <= leaders, F.col("total"))).cast("bigint").alias("__top"),
        )
        .withColumn("top10_share", round_half_up(safe_ratio("__top", "medals"), 4))
        .drop("__top")
    )


def sport_popularity_trend(entries: DataFrame) -> DataFrame:
    """Distinct athletes and entries per (year, sport), ranked within the year."""
    per_sport = (
        entries.where(F.col("year").isNotNull())
        .groupBy("year", "sport")
        .agg(F.count_distinct("id").alias("athletes"), F.count(F.lit(1)).alias("entries"))
    )
    return competition_rank(per_sport, ["year"], [F.desc("athletes")])


def region_medal_moving_average(tally: DataFrame, span: int = 3) -> DataFrame:
    """Each region's yearly total smoothed over its last ``span`` medal-winning years."""
    w = Window.partitionBy("region_name").orderBy("year").rowsBetween(-(span - 1), 0)
    return tally.where(F.col("year").isNotNull()).select(
        "region_name", "year", "total", F.round(F.avg(F.col("total").cast(MEAN_DECIMAL)).over(w), 2).cast("double").alias("moving_avg")
    )


def career_streaks(entries: DataFrame, max_calendar_rows: int = 100_000) -> DataFrame:
    """Each athlete's longest run of consecutive Games of one season.

    The calendar of a season is its sorted distinct years; each attended year
    is replaced by its calendar position (a broadcast join, the calendar being
    one row per Games). Then one shuffle gathers each athlete's distinct
    (season, position, year) - at most one per Games, so bounded - and a
    JVM-side fold over them, sorted, finds the longest run: a run continues
    while the season stays and the position goes up by one.
    """
    attended = entries.where(
        F.col("id").isNotNull() & F.col("year").isNotNull() & F.col("season").isin("Summer", "Winter")
    ).select("id", "season", "year")
    calendar = attended.select("season", "year").distinct()
    calendar = calendar.withColumn(
        "pos", F.row_number().over(Window.partitionBy("season").orderBy("year"))
    )
    placed = attended.join(bounded_broadcast(calendar, max_calendar_rows), ["season", "year"])
    per_athlete = placed.groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("season", "pos", "year"))).alias("games")
    )
    start = F.struct(
        F.lit(None).cast("string").alias("season"),
        F.lit(None).cast("int").alias("pos"),
        F.lit(0).alias("run"),
        F.lit(0).alias("best"),
        F.lit(None).cast("string").alias("best_season"),
        F.lit(None).cast("int").alias("best_end"),
    )

    def step(acc, g):
        continues = F.coalesce((acc["season"] == g["season"]) & (acc["pos"] + 1 == g["pos"]), F.lit(False))
        run = F.when(continues, acc["run"] + 1).otherwise(F.lit(1))
        # Sorted order puts Summer first and later runs of a season after
        # earlier ones: a longer run wins, an equal run wins only within the
        # same season (the later one), so Summer keeps ties across seasons.
        better = (run > acc["best"]) | ((run == acc["best"]) & (acc["best_season"] == g["season"]))
        return F.struct(
            g["season"].alias("season"),
            g["pos"].alias("pos"),
            run.alias("run"),
            F.when(better, run).otherwise(acc["best"]).alias("best"),
            F.when(better, g["season"]).otherwise(acc["best_season"]).alias("best_season"),
            F.when(better, g["year"]).otherwise(acc["best_end"]).alias("best_end"),
        )

    folded = per_athlete.select("id", F.aggregate("games", start, step).alias("s"))
    return folded.select(
        "id",
        F.col("s.best").cast("int").alias("best_streak"),
        F.col("s.best_season").alias("season"),
        F.col("s.best_end").alias("streak_end"),
    )


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Aggregate: estimated distinct non-null values of ``col`` (0 when none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("bigint")


def approx_distinct_athletes(entries: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct ids per (year, sex) from a HyperLogLog sketch."""
    return entries.groupBy("year", "sex").agg(approx_distinct("id", lg_k).alias("athlete_count"))


def approx_event_participation(entries: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Event participation with estimated distinct athletes and regions.

    One aggregation without the per-distinct row expansion that exact
    distinct counts need.
    """
    return (
        entries.groupBy("sport", "event", "year")
        .agg(
            approx_distinct("id", lg_k).alias("num_athletes"),
            approx_distinct("region_name", lg_k).alias("num_countries"),
            F.sum("is_medalist").cast("int").alias("medals_awarded"),
        )
        .withColumn("medal_rate", round_half_up(safe_ratio("medals_awarded", "num_athletes"), 4))
    )


def age_quantiles_by_sport(entries: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Known ages per sport with approximate median and 90th percentile."""
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (
        entries.where(F.col("age").isNotNull())
        .groupBy("sport")
        .agg(F.count(F.lit(1)).alias("known_ages"), q.alias("__q"))
        .select(
            "sport",
            "known_ages",
            F.col("__q")[0].alias("median_age"),
            F.col("__q")[1].alias("p90_age"),
        )
    )


def teammate_components(entries: DataFrame) -> DataFrame:
    """Networks of athletes linked by sharing a team in an event at a Games.

    One row per non-null id; component is the least id of its network.
    """
    from tallyframe.operators.components import connected_components

    nodes = entries.where(F.col("id").isNotNull()).select(F.col("id").alias("node"))
    memberships = entries.where(
        F.col("id").isNotNull() & F.col("games").isNotNull() & F.col("event").isNotNull() & F.col("team").isNotNull()
    ).select(F.col("id").alias("node"), F.struct("games", "event", "team").alias("group"))
    return connected_components(nodes, memberships).select(
        F.col("node").alias("id"), "component"
    )


def athlete_region_history(entries: DataFrame) -> DataFrame:
    """Athletes who competed for more than one region, one row per (id, region).

    first_year and last_year bound the athlete's known years for that region
    (null when none is known) and entries counts the rows. The window runs
    over the aggregated (id, region) rows, a handful per athlete.
    """
    per_region = (
        entries.where(F.col("id").isNotNull() & F.col("region_name").isNotNull())
        .groupBy("id", "region_name")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("entries"))
    )
    regions = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return per_region.withColumn("__regions", regions).where(F.col("__regions") >= 2).drop("__regions")

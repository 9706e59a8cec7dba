"""Models over the archive: medal chances, medal forecasts, missing measurements.

All three are Spark jobs: the model is fitted with Spark ML's distributed
optimiser, the forecast with Spark's regression aggregates, and imputation
with grouped means joined back to the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import mean_half_up
from tallyframe.operators.joins import bounded_broadcast
from tallyframe.operators.lineage import save_round

# Share of athletes (by id hash) held out from fitting, in tenths.
HELD_OUT_TENTHS = 2

NUMERIC_FEATURES = ("age", "height", "weight")
CATEGORY_FEATURES = ("sex", "sport", "region_name")


def _held_out(col: str = "id") -> F.Column:
    """True for rows of athletes set aside for evaluation (stable per athlete)."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(10)) < HELD_OUT_TENTHS


def medal_chance_model(entries: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Each entry's modelled probability of a medal from age, height, weight, sex, sport and region.

    A logistic regression is fitted on the entries of athletes outside the
    held-out share; every entry, held out or not, gets a probability.
    Measurements are rounded to whole years, centimetres and kilograms and the
    fitting rows are grouped by (features, label) with their count as the
    instance weight, so the optimiser's passes run over a table whose size
    follows the distinct feature combinations, not the feed. That table is
    saved once, as each step of the fit reads it again. Missing
    measurements take the fitting rows' mean; unseen categories get their own
    slot. Returns id, games, event, sport, region_name, sex, is_medalist,
    held_out and medal_probability.
    """
    data = entries.select(
        "id", "games", "event", *CATEGORY_FEATURES,
        *[F.round(c).alias(c) for c in NUMERIC_FEATURES],
        F.col("is_medalist").cast("double").alias("label"),
        _held_out().alias("held_out"),
    ).withColumns({c: F.coalesce(F.col(c), F.lit("(missing)")) for c in CATEGORY_FEATURES})
    features = [*CATEGORY_FEATURES, *NUMERIC_FEATURES]
    rows = F.count(F.lit(1)).cast("double").alias("__rows")
    fitting = save_round(data.where(~F.col("held_out")).groupBy(*features, "label").agg(rows), "medal-chance-rows")
    # Rounded values and counts are whole numbers, so these are exactly the means over the entries.
    known = {c: F.sum(F.when(F.col(c).isNotNull(), F.col("__rows"))) for c in NUMERIC_FEATURES}
    means = fitting.agg(*[(F.sum(F.col(c) * F.col("__rows")) / n).alias(c) for c, n in known.items()])
    fill = {c: float(v) if v is not None else 0.0 for c, v in means.first().asDict().items()}
    weighted = fitting.na.fill(fill)
    indexed = [f"{c}__idx" for c in CATEGORY_FEATURES]
    encoded = [f"{c}__vec" for c in CATEGORY_FEATURES]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORY_FEATURES), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=list(NUMERIC_FEATURES) + encoded, outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", weightCol="__rows", regParam=reg_param, maxIter=50
            ),
        ]
    )
    model = pipeline.fit(weighted)
    scored = model.transform(data.na.fill(fill))
    return scored.select(
        "id", "games", "event", "sport", "region_name", "sex",
        F.col("label").cast("int").alias("is_medalist"),
        "held_out",
        vector_to_array("probability")[1].alias("medal_probability"),
    )


def held_out_auc(predictions: DataFrame) -> float:
    """Area under the ROC curve of the held-out entries' probabilities."""
    held = predictions.where(F.col("held_out")).select(
        F.col("is_medalist").cast("double").alias("label"), F.col("medal_probability").alias("score")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)


def games_history(entries: DataFrame) -> DataFrame:
    """Medal rows per (region, season, year) for every Games a region entered, zeros kept."""
    return (
        entries.where(F.col("year").isNotNull() & F.col("season").isin("Summer", "Winter"))
        .groupBy("region_name", "season", "year")
        .agg(F.sum("is_medalist").cast("bigint").alias("total"))
    )


def medal_forecast(entries: DataFrame, history: int = 5, cycle_years: int = 4) -> DataFrame:
    """Each region's forecast medal total at the next Games of each season.

    Fits a least-squares line to the region's totals at its last ``history``
    Games of that season (zero when it entered without medals) and evaluates
    it at the season's next Games, ``cycle_years`` after the season's last
    one; the forecast is never negative. With one Games of history the
    forecast is that Games' total.
    """
    past = games_history(entries)
    next_year = (
        past.groupBy("season").agg((F.max("year") + cycle_years).alias("next_year"))
    )
    recent = past.withColumn(
        "__pos", F.row_number().over(Window.partitionBy("region_name", "season").orderBy(F.desc("year")))
    ).where(F.col("__pos") <= history)
    fitted = recent.groupBy("region_name", "season").agg(
        F.count(F.lit(1)).alias("games_used"),
        F.max("year").alias("last_year"),
        F.max_by("total", "year").alias("last_total"),
        F.regr_slope("total", "year").alias("slope"),
        F.regr_intercept("total", "year").alias("intercept"),
    )
    joined = fitted.join(F.broadcast(next_year), "season")
    line = F.col("intercept") + F.col("slope") * F.col("next_year")
    forecast = F.when(F.col("slope").isNull(), F.col("last_total").cast("double")).otherwise(F.greatest(line, F.lit(0.0)))
    return joined.select(
        "region_name",
        "season",
        "next_year",
        "games_used",
        "last_year",
        "last_total",
        F.round(forecast, 2).alias("forecast_total"),
    )


def measurement_imputation(entries: DataFrame, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Entries with missing height and weight filled from comparable athletes.

    A missing value takes the mean (1 decimal, half up) of the known values of
    the same sex, sport and event; failing that the same sex and sport;
    failing that the same sex. ``height_source`` and ``weight_source`` say
    which: measured, event, sport, sex, or null when nothing was known.

    All three levels of means come from one rollup aggregation, saved once;
    each level has one row per group, so after a size check it is broadcast
    and the entries are filled in a single pass without being shuffled.
    """
    levels = {"event": (0, ["sex", "sport", "event"]), "sport": (1, ["sex", "sport"]), "sex": (3, ["sex"])}
    rolled = entries.rollup("sex", "sport", "event").agg(
        F.grouping_id().alias("__level"),
        mean_half_up("height", 1).alias("__h"),
        mean_half_up("weight", 1).alias("__w"),
    )
    rolled = save_round(rolled, "imputation-means")
    out = entries
    for level, (gid, keys) in levels.items():
        renamed = {k: f"__{level}_{k}" for k in keys}
        means = (
            rolled.where(F.col("__level") == gid)
            .select(*keys, F.col("__h").alias(f"__h_{level}"), F.col("__w").alias(f"__w_{level}"))
            .withColumnsRenamed(renamed)
        )
        cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()]
        out = out.join(bounded_broadcast(means, max_broadcast_rows), cond, "left").drop(*renamed.values())
    cols = {}
    for short, measure in (("h", "height"), ("w", "weight")):
        source = F.when(F.col(measure).isNotNull(), "measured")
        for level in levels:
            source = source.when(F.col(f"__{short}_{level}").isNotNull(), level)
        cols[measure] = F.coalesce(F.col(measure), *[F.col(f"__{short}_{level}") for level in levels])
        cols[f"{measure}_source"] = source
    drop = [f"__{s}_{lv}" for s in ("h", "w") for lv in levels]
    return out.withColumns(cols).drop(*drop)

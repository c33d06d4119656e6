"""Fair AAV: expected contract money from prior-season production.

A linear model of log AAV is fitted on every earlier free-agency month's
matched signings (production from the season before each signing) and
applied to the target month.  Signings paid well below or above the model's
expectation are flagged.  Fitting runs as distributed MLlib jobs over the
linked rows; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capwise.plans.linking import DEFAULT_THRESHOLD
from capwise.plans.valuation import march_history
from capwise.session import materialize
from capwise.sources.tables import Tables

NUMERIC_FEATURES = ("epa_per_play", "success_rate", "log_plays", "fantasy_per_game", "contract_years")
# A signing is flagged when paid below or above these multiples of its fair AAV.
BARGAIN_RATIO = 0.67
PREMIUM_RATIO = 1.5


def with_games(valued: DataFrame, weeks: DataFrame) -> DataFrame:
    """``valued`` with ``games``, the weeks of its season in which the player has stats."""
    games = weeks.groupBy(F.col("player_id").alias("_id"), F.col("season").alias("_season")).agg(F.count_distinct("week").alias("games"))
    same = (F.col("player_id") == F.col("_id")) & (F.col("season").cast("int") == F.col("_season"))
    return valued.join(games, same, "left").drop("_id", "_season")


def model_rows(valued: DataFrame) -> DataFrame:
    """Matched rows with money, production and ``games``, as model features."""
    usable = valued.where(
        F.col("match_method").isNotNull() & (F.col("aav_m") > 0) & F.col("epa_per_play").isNotNull()
        & F.col("plays").isNotNull() & F.col("contract_years").isNotNull())
    return usable.select(
        "*",
        F.log1p("plays").alias("log_plays"),
        F.coalesce(F.try_divide("fantasy_points_ppr", "games"),
                   F.lit(0.0)).alias("fantasy_per_game"),
        F.coalesce(F.col("success_rate"), F.lit(0.0)).alias("success_rate_f"),
        F.coalesce(F.col("position_y"), F.lit("")).alias("stats_position"),
        F.log("aav_m").alias("label"))


def fair_aav_pipeline(reg: float = 0.05) -> Pipeline:
    features = [c if c != "success_rate" else "success_rate_f" for c in NUMERIC_FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCol="stats_position", outputCol="pos_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["pos_idx"], outputCols=["pos_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*features, "pos_vec"], outputCol="features", handleInvalid="skip"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0),
    ])


def fit_and_flag(history: DataFrame, target_year: int) -> DataFrame:
    """Fit on years before ``target_year``; score and flag the target year."""
    rows = model_rows(history)
    train = rows.where(F.col("year") < target_year)
    target = rows.where(F.col("year") == target_year)
    model = fair_aav_pipeline().fit(train)
    scored = model.transform(target).withColumn("expected_aav", F.exp("prediction"))
    ratio = F.col("aav_m") / F.col("expected_aav")
    return scored.select(
        "player_name", F.col("position_x").alias("position"), "new_team", "signed_date", "player_id",
        "aav_m", "epa_per_play", F.col("expected_aav"), ratio.alias("pay_ratio"),
        F.when(ratio < BARGAIN_RATIO, "bargain").when(ratio > PREMIUM_RATIO, "premium")
        .otherwise("fair").alias("flag"))


def fair_aav_model_job(spark: SparkSession, root: str, target_year: int = 2026, first_year: int | None = None,
                       month: int = 3, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The target month's signings with their fair AAV; ``first_year`` is the feed's first year unless given."""
    if first_year is None:
        feed = Tables(spark, root).feed_documents().where(F.month("feed_date") == month)
        first_year = feed.agg(F.min(F.year("feed_date"))).first()[0] or target_year
    history = materialize(march_history(spark, root, first_year, target_year, month, threshold, False),
                          "march-history")
    history = with_games(history, Tables(spark, root).player_weeks())
    return fit_and_flag(history, target_year)

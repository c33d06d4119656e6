"""Approximate aggregates for dashboards: distinct players and EPA quantiles.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna style
quantile summaries), so they combine map-side and never gather a group's raw
values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capwise.operators.rollup import no_nan
from capwise.plans.stats import latest_plays
from capwise.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.1, 0.5, 0.9)


def approx_distinct_players(plays: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    ids = plays.select("season", "posteam", F.explode(F.array(
        "passer_player_id", "rusher_player_id", "receiver_player_id")).alias("player_id"))
    return ids.groupBy("season", "posteam").agg(
        F.approx_count_distinct("player_id", rsd).cast("long").alias("est_players"))


def approx_distinct_players_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_players(Tables(spark, root).play_events())


def approx_epa_quantiles(plays: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    scrimmage = plays.where(F.col("play_type").isin("pass", "run")).select(
        "season", "play_type", no_nan("epa").alias("epa")).where(F.col("epa").isNotNull())
    q = F.percentile_approx("epa", list(QUANTILES), accuracy)
    agg = scrimmage.groupBy("season", "play_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("season", "play_type", "n", F.col("q")[0].alias("p10"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_epa_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_epa_quantiles(latest_plays(spark, root, ["season", "play_type", "epa"]))

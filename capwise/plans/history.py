"""Players over the years: performance of every season, and the teams they played for."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capwise.functions.conform import first_column_by_pattern, row_sum_by_pattern
from capwise.operators.rollup import STATS_ORDER, primary_role, role_efficiency, season_totals
from capwise.plans.stats import EFFICIENCY_COLUMNS
from capwise.plans.warehouse import FANTASY_PATTERN, TOUCHDOWN_PATTERN, busiest_row_per_player
from capwise.sources.financials import require_columns
from capwise.sources.tables import Tables


def performance_history(seasons: Mapping[int, DataFrame], plays: DataFrame) -> DataFrame:
    """One performance row per player and season, from weekly datasets that may differ in their columns.

    ``seasons`` maps each season to its weekly rows.  What a dataset offers is looked up
    while the plan is made: the identity columns it has, the touchdown columns to add up
    and the first column of fantasy points.  Plays are rolled up once for all seasons.
    """
    if not seasons:
        raise ValueError("no season to load")

    def totals(season: int, weekly: DataFrame) -> DataFrame:
        require_columns(weekly, ["player_id"], f"weekly data of {season}")
        sums = season_totals(weekly)
        return sums.select(*STATS_ORDER[:-1], F.lit(season).cast("int").alias("season"),
                           row_sum_by_pattern(sums, TOUCHDOWN_PATTERN).alias("touchdowns"),
                           first_column_by_pattern(sums, FANTASY_PATTERN).alias("fantasy_pts"))

    stats = reduce(DataFrame.unionByName, (totals(*s) for s in sorted(seasons.items(), key=lambda s: s[0])))
    busiest_role = primary_role(role_efficiency(plays)).select("season", "player_id", *EFFICIENCY_COLUMNS)
    chosen = busiest_row_per_player(stats.join(busiest_role, ["season", "player_id"], "left"), by=["season"])
    return chosen.select("season", "player_id", "player_name", "recent_team", *EFFICIENCY_COLUMNS, "touchdowns", "fantasy_pts")


def player_team_history(weekly: DataFrame) -> DataFrame:
    """A player's successive teams: one row for each unbroken run of weeks with one team.

    Missed weeks and season breaks don't end a run, another team does.  Rows count
    once, in any order; those without an id or a team are left out.
    """
    entries = weekly.select("player_id", "season", "week", F.col("recent_team").alias("team")).dropna(subset=["player_id", "team"]).distinct()
    in_order = Window.partitionBy("player_id").orderBy("season", "week", "team")
    moved = ~F.col("team").eqNullSafe(F.lag("team").over(in_order))
    runs = entries.withColumn("moved", moved.cast("int")).withColumn("stint_no", F.sum("moved").over(in_order))
    week = F.struct("season", "week")
    stints = runs.groupBy("player_id", "stint_no", "team").agg(
        F.min(week).alias("first"), F.max(week).alias("last"), F.count(F.lit(1)).alias("weeks"))
    latest = F.max("stint_no").over(Window.partitionBy("player_id"))
    return stints.select(
        "player_id", F.col("stint_no").cast("int").alias("stint_no"), "team",
        F.col("first.season").alias("first_season"), F.col("first.week").alias("first_week"),
        F.col("last.season").alias("last_season"), F.col("last.week").alias("last_week"),
        "weeks", (F.col("stint_no") == latest).alias("is_current"))


def player_team_history_job(spark: SparkSession, root: str) -> DataFrame:
    return player_team_history(Tables(spark, root).player_weeks())

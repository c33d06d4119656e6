"""Player statistics jobs: season roll-ups, play efficiency and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capwise.functions.conform import utc_midnight_micros
from capwise.operators.dedup import latest_version
from capwise.operators.rollup import (
    STATS_ORDER, no_nan, primary_role, role_efficiency, season_totals)
from capwise.session import run_folder
from capwise.sources.tables import Tables

# Earliest season the stats source can hold.
FIRST_SEASON = 1999
EFFICIENCY_COLUMNS = ("plays", "epa_total", "epa_per_play", "success_rate")


class NoSeasonData(LookupError):
    """No weekly data at or below the requested season."""


def source_season(weekly: DataFrame, season: int) -> int:
    """The newest season at or below ``season`` (and from 1999) with weekly rows.

    A single aggregate over the pruned season column; raises ``NoSeasonData``
    when there is none.
    """
    row = (weekly.where(F.col("season").between(FIRST_SEASON, season))
           .agg(F.max("season").alias("s")).first())
    if row is None or row["s"] is None:
        raise NoSeasonData(f"no weekly data for season {season} or any season down to {FIRST_SEASON}")
    return int(row["s"])


def season_fallback(weekly: DataFrame, requested: DataFrame) -> DataFrame:
    """For each requested season, the source season the stats job would use.

    ``requested`` has one int column ``requested_season``.  The seasons
    present are few (one per year), so the join runs on a pre-aggregated
    distinct list rather than on the weekly rows.
    """
    present = (weekly.select(F.col("season").alias("source_season"))
               .where(F.col("source_season") >= FIRST_SEASON).distinct())
    # Each request lists the seasons it may fall back to, so finding the
    # newest present one is an equi-join and an aggregate.
    span = F.when(F.col("requested_season") >= FIRST_SEASON,
                  F.sequence(F.lit(FIRST_SEASON), F.col("requested_season"))).otherwise(F.array().cast("array<int>"))
    cand = requested.select("requested_season", F.explode_outer(span).alias("candidate"))
    cand = cand.join(present, cand["candidate"] == present["source_season"], "left")
    best = cand.groupBy("requested_season").agg(F.max("source_season").alias("source_season"))
    return best.select(
        F.col("requested_season").cast("int"), F.col("source_season").cast("int"),
        F.when(F.col("source_season").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("source_season") != F.col("requested_season")).alias("fell_back"))


def player_season_stats(weekly: DataFrame, plays: DataFrame, season: int) -> DataFrame:
    """Season totals of the source season with busiest-role efficiency of ``season``.

    The weekly scan is pruned to the source season and the play scan to
    ``season`` (plays never fall back, so the two may differ; the season used
    is kept in ``weekly_source_season``).
    """
    src = source_season(weekly, season)
    totals = season_totals(weekly.where(F.col("season") == src)) \
        .withColumn("weekly_source_season", F.lit(src).cast("int"))
    eff = primary_role(role_efficiency(plays.where(F.col("season") == season)))
    eff = eff.select("player_id", *EFFICIENCY_COLUMNS)
    return totals.join(eff, "player_id", "left").select(*totals.columns, *EFFICIENCY_COLUMNS)


def player_season_stats_job(spark: SparkSession, root: str, season: int = 2025) -> DataFrame:
    t = Tables(spark, root)
    return player_season_stats(t.player_weeks(), t.play_events(), season)


def season_fallback_job(spark: SparkSession, root: str, first: int = 1999, last: int = 2030) -> DataFrame:
    requested = spark.range(first, last + 1).select(F.col("id").cast("int").alias("requested_season"))
    return season_fallback(Tables(spark, root).player_weeks(), requested)


def season_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return season_totals(Tables(spark, root).player_weeks())


def role_efficiency_job(spark: SparkSession, root: str) -> DataFrame:
    return role_efficiency(Tables(spark, root).play_events())


def primary_role_job(spark: SparkSession, root: str) -> DataFrame:
    eff = role_efficiency(Tables(spark, root).play_events())
    return primary_role(eff).select("season", "player_id", "role", *EFFICIENCY_COLUMNS)


def play_latest_version(plays: DataFrame) -> DataFrame:
    """Latest delivered version of each play, with the number of versions seen."""
    return latest_version(plays, "play_id", "ingested_at", count_as="versions")


def play_latest_version_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the deduplicated plays table (partitioned by season) and return it.

    Without ``output`` the table goes to a new folder under the shared
    checkpoint root.
    """
    latest = play_latest_version(Tables(spark, root).play_events())
    output = output or run_folder(spark, "plays-latest")
    latest.write.mode("errorifexists").partitionBy("season").parquet(output)
    return spark.read.parquet(output).select(*latest.columns)


def all_seasons_player_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Every season's totals joined to the same season's primary role."""
    t = Tables(spark, root)
    totals = season_totals(t.player_weeks())
    prim = primary_role(role_efficiency(t.play_events())).select(
        "season", "player_id", "role", *EFFICIENCY_COLUMNS)
    out = totals.join(prim, ["player_id", "season"], "left")
    return out.select(*STATS_ORDER, "passing_yards", "rushing_yards", "receiving_yards",
                      "fantasy_points", "fantasy_points_ppr", "role", *EFFICIENCY_COLUMNS)


def career_totals_job(spark: SparkSession, root: str) -> DataFrame:
    weekly = Tables(spark, root).player_weeks().where(F.col("player_id").isNotNull())
    return weekly.groupBy("player_id").agg(
        F.count_distinct("season").alias("seasons"),
        F.count_distinct("season", "week").alias("weeks_played"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_distinct("recent_team").alias("teams"),
        F.sum("passing_yards").alias("passing_yards"),
        F.sum("rushing_yards").alias("rushing_yards"),
        F.sum("receiving_yards").alias("receiving_yards"),
        F.sum(no_nan("fantasy_points_ppr")).alias("fantasy_points_ppr"),
        F.count(F.lit(1)).alias("rows"))


def fantasy_leaders_job(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Top players by PPR points per season and position (teams added)."""
    totals = season_totals(Tables(spark, root).player_weeks())
    pts = totals.groupBy("season", "position", "player_id").agg(
        F.sum("fantasy_points_ppr").alias("points"))
    w = Window.partitionBy("season", "position").orderBy(F.col("points").desc(), F.col("player_id"))
    ranked = pts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("season", "position", F.col("rank").cast("int"), "player_id", "points")


def season_over_season_change_job(spark: SparkSession, root: str) -> DataFrame:
    prim = primary_role(role_efficiency(Tables(spark, root).play_events()))
    w = Window.partitionBy("player_id").orderBy("season")
    prev = prim.select(
        "player_id", "season", "role", "epa_per_play",
        F.lag("season").over(w).alias("prev_season"),
        F.lag("role").over(w).alias("prev_role"),
        F.lag("epa_per_play").over(w).alias("prev_epa_per_play"))
    return prev.withColumn("delta", F.col("epa_per_play") - F.col("prev_epa_per_play"))


def latest_plays(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Latest version of each play, carrying only ``columns``.

    Projecting before the dedupe keeps unused columns (the long play text)
    out of the shuffle; the aggregate cannot prune them afterwards.
    """
    plays = Tables(spark, root).play_events().select("play_id", "ingested_at", *columns)
    return latest_version(plays, "play_id", "ingested_at")


def team_season_offense_job(spark: SparkSession, root: str) -> DataFrame:
    plays = latest_plays(spark, root, ["season", "posteam", "play_type", "epa", "yards_gained"]) \
        .where(F.col("play_type").isin("pass", "run"))
    epa = no_nan("epa")
    return plays.groupBy("season", "posteam").agg(
        F.count_if(F.col("play_type") == "pass").alias("pass_plays"),
        F.count_if(F.col("play_type") == "run").alias("run_plays"),
        F.count(epa).alias("epa_plays"),
        F.avg(epa).alias("epa_per_play"),
        F.try_divide(F.count_if(epa > 0).cast("double"), F.count(epa)).alias("success_rate"),
        F.avg("yards_gained").alias("yards_per_play"))


def epa_by_down_and_type_job(spark: SparkSession, root: str) -> DataFrame:
    plays = latest_plays(spark, root, ["season", "down", "play_type", "epa", "yards_gained"])
    epa = no_nan("epa")
    return plays.groupBy("season", "down", "play_type").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(epa).alias("epa_plays"),
        F.avg(epa).alias("mean_epa"),
        F.try_divide(F.count_if(epa > 0).cast("double"), F.count(epa)).alias("success_rate"),
        F.avg("yards_gained").alias("mean_yards"))


def game_team_summary_job(spark: SparkSession, root: str) -> DataFrame:
    plays = latest_plays(spark, root, ["game_id", "posteam", "season", "week", "game_date", "play_type",
                                       "yards_gained", "epa"])
    scrimmage = F.col("play_type").isin("pass", "run")
    return plays.groupBy("game_id", "posteam").agg(
        F.min("season").alias("season"), F.min("week").alias("week"),
        F.min("game_date").alias("game_date"),
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("play_type") == "pass").alias("pass_plays"),
        F.count_if(F.col("play_type") == "run").alias("run_plays"),
        F.coalesce(F.sum(F.when(scrimmage, F.col("yards_gained")).cast("long")), F.lit(0)).alias("yards"),
        F.coalesce(F.sum(no_nan("epa")), F.lit(0.0)).alias("epa_total"))


def rolling_passer_form_job(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    """Passer EPA over the ``weeks``-week window ending at each week thrown.

    Weekly sums first (one row per passer-week), then a range window over the
    week number, so the window never spans raw plays.
    """
    passes = latest_plays(spark, root, ["passer_player_id", "season", "week", "play_type", "epa"]).where(
        (F.col("play_type") == "pass") & F.col("passer_player_id").isNotNull())
    epa = no_nan("epa")
    weekly = passes.groupBy("passer_player_id", "season", "week").agg(
        F.count(epa).alias("week_plays"), F.coalesce(F.sum(epa), F.lit(0.0)).alias("week_epa"))
    w = (Window.partitionBy("passer_player_id", "season").orderBy("week")
         .rangeBetween(-(weeks - 1), 0))
    out = weekly.select("passer_player_id", "season", "week", "week_plays", "week_epa",
                        F.sum("week_plays").over(w).alias("window_plays"),
                        F.sum("week_epa").over(w).alias("window_epa"))
    return out.withColumn("window_epa_per_play", F.try_divide("window_epa", "window_plays"))


def late_play_arrivals_job(spark: SparkSession, root: str, late_days: int = 7) -> DataFrame:
    plays = Tables(spark, root).play_events()
    lag_us = F.unix_micros("ingested_at") - utc_midnight_micros("game_date")
    # A delivery is a correction when its play has an earlier delivery; the
    # first delivery per play is an aggregate joined back, not a window, so
    # a play delivered many times is never gathered in one task.
    first = plays.groupBy("play_id").agg(F.min("ingested_at").alias("_first"))
    flagged = plays.join(first, "play_id").select(
        "season", "week", lag_us.alias("lag_us"), (F.col("ingested_at") > F.col("_first")).alias("is_corr"))
    return flagged.groupBy("season", "week").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("lag_us") > F.lit(late_days * 86_400_000_000)).alias("late"),
        F.count_if(F.col("is_corr")).alias("corrections"),
        (F.max("lag_us") / 3.6e9).alias("max_lag_hours"))


def weekly_duplicate_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    weekly = Tables(spark, root).player_weeks()
    # Grouping on every column treats nulls as equal, as a copy check needs.
    dup = weekly.groupBy(*weekly.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies >= 2")
    return dup.select("player_id", "player_name", "season", "week", "recent_team", "copies")


def all_null_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the weekly columns with no value at all in that season."""
    weekly = Tables(spark, root).player_weeks()
    cols = [c for c in weekly.columns if c != "season"]
    counts = weekly.groupBy("season").agg(*[F.count(c).alias(c) for c in cols])
    long = counts.unpivot("season", cols, "column_name", "n")
    return long.where(F.col("n") == 0).select("season", "column_name")

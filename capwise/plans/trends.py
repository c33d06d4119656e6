"""Signings compared over the years: with the player's earlier ones, with similar players, and with what came after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capwise.functions.value import value_metric, value_tier
from capwise.operators.rollup import primary_role, role_efficiency
from capwise.plans.valuation import march_history
from capwise.session import materialize
from capwise.sources.tables import Tables

SIGNING = ("player_name", "position", "old_team", "new_team", "signed_date")


def value_metric_trend(valued: DataFrame) -> DataFrame:
    """Each player's signings in order, with the value metric of the last earlier one that has any.

    ``valued`` holds one row per signing and money line.  A signing without money stays
    and is passed over when looking back; so are rows of the same day, since two money
    lines of one signing say nothing about a trend.
    """
    order = ("signed_date", "player_name", "old_team", "new_team", "aav_m")
    rows = valued.where(F.col("player_id").isNotNull()).dropDuplicates(["player_id", *order])
    numbered = rows.withColumn("signing_no", F.row_number().over(
        Window.partitionBy("player_id").orderBy(*(F.col(c).asc_nulls_last() for c in order))))
    before = Window.partitionBy("player_id").orderBy(F.unix_date("signed_date")).rangeBetween(Window.unboundedPreceding, -1)
    with_metric = F.when(F.col("value_metric").isNotNull(), F.col("signing_no"))
    return numbered.withColumn("prev_value_metric", F.max_by("value_metric", with_metric).over(before)).select(
        "player_id", F.col("signing_no").cast("int").alias("signing_no"), F.col("year").cast("int").alias("year"), "player_name",
        "signed_date", "old_team", "new_team", "aav_m", "epa_per_play", "value_metric", "prev_value_metric",
        (F.col("value_metric") - F.col("prev_value_metric")).alias("metric_change"))


def value_metric_trend_job(spark: SparkSession, root: str, first_year: int = 2018, last_year: int = 2026) -> DataFrame:
    return value_metric_trend(march_history(spark, root, first_year, last_year, rejected=False))


def comparable_signings(targets: DataFrame, earlier: DataFrame, top: int = 5) -> DataFrame:
    """For each target the ``top`` earlier signings at its position with the closest EPA per play.

    Both inputs have ``SIGNING`` and ``epa_per_play``; ``earlier`` also ``aav_m``, above 0.
    Ties go to the latest signing, then by names and money.  The earlier signings of a
    position are numbered by EPA; a target's place among them is a running count, and its
    neighbours are the ``top`` numbers on each side.  So the join makes 2 * ``top`` rows a
    target, however many signings a position has.
    """
    targets = targets.where(F.col("epa_per_play").isNotNull()).dropDuplicates(list(SIGNING))
    earlier = earlier.where(F.col("epa_per_play").isNotNull() & (F.col("aav_m") > 0)).dropDuplicates([*SIGNING, "aav_m"])
    best_first = [F.col("signed_date").desc(), *(F.col(c).asc() for c in ("player_name", "old_team", "new_team", "aav_m"))]
    best_last = [F.col("signed_date").asc(), *(F.col(c).desc() for c in ("player_name", "old_team", "new_team", "aav_m"))]
    number = lambda order: F.row_number().over(Window.partitionBy("position").orderBy("epa_per_play", *order))
    # Of equal EPA the best stands next to the target: last below it, first above.
    numbered = earlier.withColumn("below", number(best_last)).withColumn("above", number(best_first))
    comp = F.struct(*(F.col(c).alias(c) for c in (*SIGNING, "aav_m", "epa_per_play")))
    numbered = numbered.select("position", comp.alias("comp"), F.explode(F.create_map(F.lit("below"), "below", F.lit("above"), "above")).alias("side", "number"))

    both = targets.select("position", "epa_per_play", F.struct(*SIGNING, "epa_per_play").alias("target")).unionByName(
        earlier.select("position", "epa_per_play"), allowMissingColumns=True)
    upto = Window.partitionBy("position").orderBy("epa_per_play").rangeBetween(Window.unboundedPreceding, 0)
    placed = both.withColumn("place", F.count_if(F.col("target").isNull()).over(upto)).where(F.col("target").isNotNull())
    near = placed.select("position", "target", "place", F.explode(F.sequence(F.lit(1 - top), F.lit(top))).alias("step")).select(
        "position", "target", F.when(F.col("step") > 0, "above").otherwise("below").alias("side"), (F.col("place") + F.col("step")).alias("number"))
    pairs = near.join(numbered, ["position", "side", "number"]).withColumn("epa_gap", F.abs(F.col("target.epa_per_play") - F.col("comp.epa_per_play")))
    order = [F.col("epa_gap").asc(), F.col("comp.signed_date").desc(), *(F.col(f"comp.{c}").asc() for c in ("player_name", "old_team", "new_team", "aav_m"))]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("target").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select(*(f"target.{c}" for c in SIGNING), F.col("rank").cast("int").alias("rank"),
                         F.col("comp.player_name").alias("comp_player_name"), F.col("comp.new_team").alias("comp_new_team"),
                         F.col("comp.signed_date").alias("comp_signed_date"), F.col("comp.aav_m").alias("comp_aav_m"), "epa_gap")


def comparable_signings_job(spark: SparkSession, root: str, year: int = 2026, first_year: int = 2018) -> DataFrame:
    history = materialize(march_history(spark, root, first_year, year, rejected=False).withColumnRenamed("position_x", "position"), "march-history")
    return comparable_signings(history.where(F.col("year") == year), history.where(F.col("year") < year))


def realised_contract_value(valued: DataFrame, plays: DataFrame) -> DataFrame:
    """Each signing's value by the season before it and by the one that followed.

    A March signing of a year is followed by that year's season; where its plays are
    missing, the signing stays without realised values.
    """
    after = primary_role(role_efficiency(plays)).select(
        "player_id", F.col("season").alias("year"), F.col("epa_per_play").alias("next_epa_per_play"))
    rows = valued.where(F.col("player_id").isNotNull()).join(after, ["player_id", "year"], "left")
    rows = rows.withColumn("realised_metric", value_metric(F.col("next_epa_per_play"), F.col("aav_m")))
    return rows.select(
        F.col("year").cast("int").alias("year"), "player_name", "new_team", "signed_date", "player_id", "aav_m", "epa_per_play",
        "value_metric", "value_tier", "next_epa_per_play", "realised_metric", value_tier(F.col("realised_metric")).alias("realised_tier"),
        (F.col("realised_metric") - F.col("value_metric")).alias("metric_change"))


def realised_contract_value_job(spark: SparkSession, root: str, first_year: int = 2018, last_year: int = 2026) -> DataFrame:
    return realised_contract_value(march_history(spark, root, first_year, last_year, rejected=False), Tables(spark, root).play_events())

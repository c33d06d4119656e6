"""Value scoring of linked contracts and the reports built on it."""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capwise.functions.value import TIERS, value_metric, value_tier
from capwise.operators.graph import pagerank
from capwise.operators.rollup import primary_role, role_efficiency, season_totals
from capwise.plans.contracts import FEED_ORDER_COLUMNS, contracts_with_order
from capwise.plans.linking import DEFAULT_THRESHOLD, link_contracts, linked_contracts
from capwise.plans.stats import EFFICIENCY_COLUMNS, season_fallback
from capwise.session import run_folder
from capwise.sources.feed import distinct_signings, flatten_transactions, in_month
from capwise.sources.tables import Tables

VALUED_COLUMNS = ("player_name", "position_x", "old_team", "new_team", "signed_date",
                  "contract_years", "total_value_m", "aav_m", "match_score", "match_method",
                  "player_id", "position_y", "recent_team", "plays", "epa_total", "epa_per_play",
                  "success_rate", "value_metric", "value_tier")
# Band of fuzzy scores listed for manual review.
REVIEW_BAND = (85, 92)


def add_value(linked: DataFrame) -> DataFrame:
    """Add ``value_metric`` and ``value_tier`` to linked contract rows.

    A row with EPA and a non-zero AAV but no metric stops the job: the check
    is a per-row expression, evaluated inside the same scan, not an extra job.
    """
    metric = value_metric(F.col("epa_per_play"), F.col("aav_m"))
    usable = (F.nanvl(F.col("epa_per_play"), F.lit(None).cast("double")).isNotNull()
              & F.col("aav_m").isNotNull() & (F.col("aav_m") != 0))
    checked = F.when(usable & metric.isNull(),
                     F.raise_error(F.lit("value metric missing on a row with EPA and AAV")).cast("double")
                     ).otherwise(metric)
    return linked.withColumn("value_metric", checked).withColumn("value_tier", value_tier(F.col("value_metric")))


def value_ranking(spark: SparkSession, root: str, season: int = 2025, year: int = 2026, month: int = 3,
                  threshold: int = DEFAULT_THRESHOLD, keep_order: bool = False,
                  stats: DataFrame | None = None, rejected: bool = True) -> DataFrame:
    linked = linked_contracts(spark, root, season, year, month, threshold, keep_order=True, stats=stats, rejected=rejected)
    valued = add_value(linked)
    extra = list(FEED_ORDER_COLUMNS) if keep_order else []
    return valued.select(*VALUED_COLUMNS, *extra)


def value_ranking_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                      month: int = 3, threshold: int = DEFAULT_THRESHOLD, review: str | None = None) -> DataFrame:
    """The ranking; rows whose match needs a look are written to ``review``, and their number is reported.

    Without ``review`` they go to a new folder under the shared checkpoint root.
    """
    valued = value_ranking(spark, root, season, year, month, threshold)
    review = review or run_folder(spark, "match-review")
    valued.where(F.col("match_score").between(*REVIEW_BAND)).write.mode("errorifexists").parquet(review)
    if n := spark.read.parquet(review).count():
        warnings.warn(f"{n} matches score {REVIEW_BAND[0]} to {REVIEW_BAND[1]}; see {review}")
    return valued


def value_order():
    return [F.col("value_metric").desc_nulls_last(), F.col("player_name").asc(),
            F.col("signed_date").asc(), F.col("old_team").asc(), F.col("aav_m").asc_nulls_last()]


def top_value(valued: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` rows by value metric, numbered; a total order breaks ties."""
    head = valued.orderBy(*value_order()).limit(top)
    w = Window.orderBy(*value_order())
    return head.select(F.row_number().over(w).cast("int").alias("rank"), "player_name", "aav_m",
                       "epa_per_play", "value_metric", "value_tier")


def top_value_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                  month: int = 3, top: int = 10) -> DataFrame:
    return top_value(value_ranking(spark, root, season, year, month, rejected=False), top)


def tier_histogram(valued: DataFrame) -> DataFrame:
    """Six rows: each tier in order, then nulls, then the total."""
    tier = F.col("value_tier")
    counts = valued.agg(*[F.count_if(tier == t).alias(t) for t in TIERS],
                        F.count_if(tier.isNull()).alias("null"),
                        F.count(F.lit(1)).alias("total"))
    labels = list(TIERS) + ["null", "total"]
    long = counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("tier_rank"),
                 (F.lit(None).cast("string") if lab == "null" else F.lit(lab)).alias("tier"),
                 F.col(f"`{lab}`").cast("long").alias("n"))
        for i, lab in enumerate(labels)])))
    return long


def tier_histogram_job(spark: SparkSession, root: str, **kw) -> DataFrame:
    return tier_histogram(value_ranking(spark, root, rejected=False, **kw))


def metric_invariant(valued: DataFrame) -> DataFrame:
    bad = (F.col("epa_per_play").isNotNull() & F.col("aav_m").isNotNull() & (F.col("aav_m") != 0)
           & F.col("value_metric").isNull())
    return valued.where(bad).select("player_name", "epa_per_play", "aav_m", "value_metric")


def metric_invariant_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                         month: int = 3) -> DataFrame:
    linked = linked_contracts(spark, root, season, year, month, rejected=False)
    # Recompute the metric without the in-scan guard, so violations are listed.
    valued = linked.withColumn("value_metric", value_metric(F.col("epa_per_play"), F.col("aav_m")))
    return metric_invariant(valued)


def borderline_matches_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                           month: int = 3, band: tuple[int, int] = REVIEW_BAND) -> DataFrame:
    linked = linked_contracts(spark, root, season, year, month, rejected=band[0] < DEFAULT_THRESHOLD)
    return linked.where(F.col("match_score").between(*band)).select(
        "player_name", "match_score", "match_method", "new_team", "aav_m")


def match_summary_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                      month: int = 3) -> DataFrame:
    linked = linked_contracts(spark, root, season, year, month, rejected=False)
    m = F.col("match_method")
    return linked.agg(F.count_if(m == "exact").alias("exact"), F.count_if(m == "fuzzy").alias("fuzzy"),
                      F.count_if(m.isNull()).alias("unmatched"), F.count(F.lit(1)).alias("total"))


def position_value_leaders_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                               month: int = 3, top: int = 5) -> DataFrame:
    valued = value_ranking(spark, root, season, year, month, rejected=False).where(F.col("value_metric").isNotNull())
    # The signing team breaks ties the listed order leaves, so ranks are stable.
    w = Window.partitionBy("position_x").orderBy(*value_order(), F.col("new_team").asc())
    ranked = valued.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(F.col("position_x").alias("position"), F.col("rank").cast("int"),
                         "player_name", "new_team", "aav_m", "value_metric", "value_tier")


def team_spending_value_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                            month: int = 3) -> DataFrame:
    valued = value_ranking(spark, root, season, year, month, rejected=False)
    return valued.groupBy("new_team").agg(
        F.count(F.lit(1)).alias("signings"), F.count("aav_m").alias("priced"),
        F.coalesce(F.sum("aav_m"), F.lit(0.0)).alias("total_aav"),
        F.avg("value_metric").alias("mean_metric"),
        F.count_if(F.col("value_tier") == "elite").alias("elite"),
        F.count_if(F.col("value_tier") == "overpaid").alias("overpaid"))


def yearly_stats(weekly: DataFrame, plays: DataFrame, years: DataFrame) -> DataFrame:
    """Season stats for many link years at once, with a ``year`` column.

    ``years`` has (year, season): the stats season each year links to.  Each
    season's totals come from its fallback source season and its efficiency
    from the season itself, exactly as the single-season job, but every
    season is rolled up in one scan of each table.
    """
    fallback = season_fallback(weekly, years.select(F.col("season").alias("requested_season")))
    plan = years.join(fallback, years["season"] == fallback["requested_season"]).select(
        "year", F.col("season").alias("eff_season"), F.col("source_season"))
    totals = season_totals(weekly)
    eff = primary_role(role_efficiency(plays)).select(
        F.col("season").alias("eff_season"), "player_id", *EFFICIENCY_COLUMNS)
    stats = (plan.join(totals, totals["season"] == plan["source_season"])
             .drop("source_season")
             .withColumn("weekly_source_season", F.col("season")))
    stats = stats.join(eff, ["eff_season", "player_id"], "left").drop("eff_season")
    return stats.select("year", *totals.columns, "weekly_source_season", *EFFICIENCY_COLUMNS)


def march_history(spark: SparkSession, root: str, first_year: int = 2018, last_year: int = 2026,
                  month: int = 3, threshold: int = DEFAULT_THRESHOLD, rejected: bool = True) -> DataFrame:
    """Valued contract rows of the month in every year, linked to the season before.

    All years are linked in one similarity-join cascade partitioned by year.
    """
    t = Tables(spark, root)
    # Date ranges, unlike month() and year(), reach the scan.
    in_months = reduce(Column.__or__, (in_month(F.col("feed_date"), y, month) for y in range(first_year, last_year + 1)))
    pages = t.feed_documents().where(in_months)
    contracts = contracts_with_order(pages, t.contract_terms()).withColumn(
        "year", F.year("signed_date"))
    years = spark.range(first_year, last_year + 1).select(
        F.col("id").cast("int").alias("year"), (F.col("id") - 1).cast("int").alias("season"))
    stats = yearly_stats(t.player_weeks(), t.play_events(), years)
    return add_value(link_contracts(contracts, stats, threshold, by=["year"], rejected=rejected))


def free_agency_history_job(spark: SparkSession, root: str, first_year: int = 2018,
                            last_year: int = 2026, month: int = 3,
                            threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The value ranking of every March from ``first_year`` to ``last_year``."""
    valued = march_history(spark, root, first_year, last_year, month, threshold)
    return valued.select(F.col("year").cast("int"), "player_name", "old_team", "new_team", "signed_date",
                         "aav_m", "match_score", "match_method", "player_id", "epa_per_play",
                         "value_metric", "value_tier")


def team_flow_rank_job(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of teams on the signing graph (old team to new team)."""
    s = distinct_signings(flatten_transactions(Tables(spark, root).feed_documents()))
    moves = s.where((F.col("old_team") != "") & (F.col("new_team") != "")
                    & (F.col("old_team") != F.col("new_team")))
    edges = moves.groupBy(F.col("old_team").alias("src"), F.col("new_team").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("weight"))
    scores = pagerank(edges, damping)
    # Scores equal up to float noise (1e-12) are ties, broken by team name.
    w = Window.orderBy(F.bround("score", 12).desc(), F.col("node").asc())
    return scores.select(F.col("node").alias("team"), "score", F.row_number().over(w).cast("int").alias("rank"))

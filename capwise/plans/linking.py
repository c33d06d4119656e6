"""Record linkage of contract names to season stats: exact, then fuzzy.

Each distinct contract name is resolved once and joined back, so a person
signing on many days costs one lookup.  Exact matches are an equi-join on
the name key; only the misses go to the similarity join, which never forms
all pairs (see ``capwise.operators.simjoin``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capwise.functions.names import name_key, token_key
from capwise.functions.similarity import rounded_score
from capwise.operators.graph import connected_components
from capwise.operators.rollup import STATS_ORDER, no_nan, numeric_columns
from capwise.operators.simjoin import best_match, similar_pairs
from capwise.plans.contracts import CONTRACT_COLUMNS, FEED_ORDER_COLUMNS, monthly_contracts
from capwise.plans.stats import player_season_stats
from capwise.sources.feed import distinct_signings, flatten_transactions
from capwise.session import materialize
from capwise.sources.tables import Tables

DEFAULT_THRESHOLD = 85
# Stats columns attached to each contract row, after the contract's own.
MATCH_COLUMNS = ("match_score", "match_method")


def stats_order_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in STATS_ORDER])


def name_dictionary(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., name_key, player_name, variants): one original name per key.

    The name on the last row in stats order wins; the empty key is ordinary.
    """
    named = stats.where(F.col("player_name").isNotNull())
    return named.groupBy(*by, name_key(F.col("player_name")).alias("name_key")).agg(
        F.max_by("player_name", stats_order_struct()).alias("player_name"),
        F.count_distinct("player_name").alias("variants"))


def collapse_duplicates(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per display name: numeric columns averaged, text first non-null.

    Averaging (not adding) keeps a traded player's per-team totals on one
    scale; namesakes blend under the first ``player_id`` in stats order.
    """
    numeric = numeric_columns(stats, exclude=by)
    text = [c for c in stats.columns if c not in numeric and c != "player_name" and c not in by]
    order = stats_order_struct()
    aggs = [F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in text]
    aggs += [F.avg(no_nan(F.col(c).cast("double"))).alias(c) for c in numeric]
    collapsed = stats.where(F.col("player_name").isNotNull()).groupBy(*by, "player_name").agg(*aggs)
    return collapsed.select(*by, "player_name", *text, *numeric)


def _keys(df: DataFrame, name_col: str, by: Sequence[str] = ()) -> DataFrame:
    return (df.where(F.col(name_col).isNotNull())
            .select(*by, name_key(F.col(name_col)).alias("key")).distinct()
            .withColumn("tok", token_key(F.col("key"))))


def exact_matches(contract_keys: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., name_key, stats_name) for contract keys found in the dictionary."""
    keys = contract_keys.withColumnRenamed("key", "name_key")
    return keys.join(dictionary, [*by, "name_key"]).select(
        *by, "name_key", F.col("player_name").alias("stats_name"))


def fuzzy_best_match(contract_keys: DataFrame, dictionary: DataFrame,
                     threshold: int = DEFAULT_THRESHOLD, by: Sequence[str] = (),
                     rejected: bool = True) -> DataFrame:
    """Best dictionary key for every contract key without an exact match.

    Returns (by..., name_key, best_key, stats_name, raw_score, score,
    accepted, method); rejected keys keep their best score.  Without ``rejected``
    they are left out, and no names too distant to be accepted are compared.  No rows
    when the dictionary is empty.
    """
    dict_keys = dictionary.select(*by, F.col("name_key").alias("key"))
    misses = contract_keys.join(dict_keys, [*by, "key"], "left_anti")
    right = dict_keys.withColumn("tok", token_key(F.col("key")))
    best = best_match(misses, right, by=by, at_least=0.0 if rejected else (threshold - 0.5) / 100)
    names = dictionary.select(*by, F.col("name_key").alias("r_key"), F.col("player_name").alias("stats_name"))
    out = best.join(names, [*by, "r_key"]).select(
        *by, F.col("l_key").alias("name_key"), F.col("r_key").alias("best_key"), "stats_name",
        F.col("raw").alias("raw_score"), rounded_score(F.col("raw")).alias("score"))
    accepted = F.col("score") >= threshold
    return out.withColumn("accepted", accepted).withColumn(
        "method", F.when(accepted, F.lit("fuzzy")).otherwise(F.lit(None).cast("string")))


def resolve_names(contract_keys: DataFrame, dictionary: DataFrame,
                  threshold: int = DEFAULT_THRESHOLD, by: Sequence[str] = (), rejected: bool = True) -> DataFrame:
    """(by..., name_key, stats_name, match_score, match_method) per contract key."""
    exact = exact_matches(contract_keys, dictionary, by).select(
        *by, "name_key", "stats_name", F.lit(100).alias("match_score"), F.lit("exact").alias("match_method"))
    fuzzy = fuzzy_best_match(contract_keys, dictionary, threshold, by, rejected).select(
        *by, "name_key",
        F.when(F.col("accepted"), F.col("stats_name")).alias("stats_name"),
        F.col("score").alias("match_score"), F.col("method").alias("match_method"))
    return exact.unionByName(fuzzy)


def link_contracts(contracts: DataFrame, stats: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                   by: Sequence[str] = (), rejected: bool = True) -> DataFrame:
    """Give every contract row at most one collapsed stats row.

    Row count equals the contract row count: every join below is a left join
    on a key that is unique on its right side.  With ``by`` each group of
    contracts links only to the stats rows of the same group.  Without ``rejected``
    unmatched rows have no score, which spares the search for their best partner.
    """
    dictionary = name_dictionary(stats, by)
    resolved = resolve_names(_keys(contracts, "player_name", by), dictionary, threshold, by, rejected)
    collapsed = collapse_duplicates(stats, by)
    left = contracts.withColumn("name_key", name_key(F.col("player_name")))
    linked = left.join(resolved, [*by, "name_key"], "left")
    stats_cols = [c for c in collapsed.columns if c != "player_name" and c not in by]
    right = collapsed.select(*by, F.col("player_name").alias("stats_name"),
                             *[F.col(c).alias("position_y" if c == "position" else c) for c in stats_cols])
    out = linked.join(right, [*by, "stats_name"], "left")
    extra = [c for c in FEED_ORDER_COLUMNS if c in contracts.columns]
    return out.select(
        *by, "player_name", F.col("position").alias("position_x"),
        *[c for c in CONTRACT_COLUMNS if c not in ("player_name", "position")],
        F.col("match_score").cast("int"), "match_method",
        *["position_y" if c == "position" else c for c in stats_cols], *extra)


class RowCountChanged(AssertionError):
    """Linking changed the number of contract rows."""


def verified(linked: DataFrame, contracts: DataFrame) -> DataFrame:
    """``linked`` written out, after checking that it has as many rows as ``contracts``.

    Both written tables are counted, so neither a repeated stage nor a plan that
    Spark changes can falsify the check.  The written table (in the session's shared
    checkpoint folder) also cuts the lineage: later reports read the linked rows
    instead of linking again.
    """
    saved = materialize(linked, "linked-contracts")
    n_out, n_in = saved.count(), contracts.count()
    if n_out != n_in:
        raise RowCountChanged(f"linking produced {n_out} rows from {n_in} contract rows")
    return saved


def linked_contracts(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                     month: int = 3, threshold: int = DEFAULT_THRESHOLD, verify: bool = True,
                     keep_order: bool = False, stats: DataFrame | None = None, rejected: bool = True) -> DataFrame:
    """``stats`` are the season's stats if the caller has written them already; see ``link_contracts`` for ``rejected``."""
    t = Tables(spark, root)
    # The contracts feed the name keys, the linked rows and their check, the season
    # stats the dictionary, the collapsed rows and the similarity join: write both once.
    contracts = materialize(monthly_contracts(t.feed_documents(), t.contract_terms(), year, month, keep_order=True), "contracts")
    if stats is None:
        stats = materialize(player_season_stats(t.player_weeks(), t.play_events(), season), "season-stats")
    linked = link_contracts(contracts, stats, threshold, rejected=rejected)
    if verify:
        linked = verified(linked, contracts)
    if not keep_order:
        linked = linked.drop(*FEED_ORDER_COLUMNS)
    return linked


def linked_contracts_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                         month: int = 3, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    return linked_contracts(spark, root, season, year, month, threshold)


def _stats_and_contracts(spark, root, season, year, month):
    t = Tables(spark, root)
    contracts = monthly_contracts(t.feed_documents(), t.contract_terms(), year, month)
    stats = player_season_stats(t.player_weeks(), t.play_events(), season)
    return contracts, stats


def name_dictionary_job(spark: SparkSession, root: str, season: int = 2025) -> DataFrame:
    t = Tables(spark, root)
    return name_dictionary(player_season_stats(t.player_weeks(), t.play_events(), season))


def collapse_duplicates_job(spark: SparkSession, root: str, season: int = 2025) -> DataFrame:
    t = Tables(spark, root)
    c = collapse_duplicates(player_season_stats(t.player_weeks(), t.play_events(), season))
    return c.select("player_name", "player_id", "player_name_abbr", "position", "recent_team",
                    "season", "week", "passing_yards", "rushing_yards", "receiving_yards",
                    "fantasy_points", "fantasy_points_ppr", "plays", "epa_total", "epa_per_play",
                    "success_rate")


def duplicate_name_report_job(spark: SparkSession, root: str, season: int = 2025) -> DataFrame:
    t = Tables(spark, root)
    stats = player_season_stats(t.player_weeks(), t.play_events(), season)
    return (stats.where(F.col("player_name").isNotNull()).groupBy("player_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("player_id").alias("players"))
            .where(F.col("rows") >= 2))


def exact_name_match_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                         month: int = 3) -> DataFrame:
    contracts, stats = _stats_and_contracts(spark, root, season, year, month)
    names = contracts.where(F.col("player_name").isNotNull()).select(
        F.col("player_name").alias("contract_name")).distinct() \
        .withColumn("name_key", name_key(F.col("contract_name")))
    d = name_dictionary(stats)
    return names.join(d, "name_key").select(
        "contract_name", "name_key", F.col("player_name").alias("stats_name"),
        F.lit(100).alias("score"), F.lit("exact").alias("method"))


def fuzzy_best_match_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                         month: int = 3, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    contracts, stats = _stats_and_contracts(spark, root, season, year, month)
    return fuzzy_best_match(_keys(contracts, "player_name"), name_dictionary(stats), threshold)


def near_miss_report_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                         month: int = 3, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    contracts, stats = _stats_and_contracts(spark, root, season, year, month)
    fz = fuzzy_best_match(_keys(contracts, "player_name"), name_dictionary(stats), threshold)
    rows = (contracts.where(F.col("player_name").isNotNull())
            .groupBy(name_key(F.col("player_name")).alias("name_key"))
            .agg(F.count(F.lit(1)).alias("contract_rows")))
    return fz.where(~F.col("accepted")).join(rows, "name_key", "left").select(
        "name_key", F.col("best_key").alias("candidate_key"),
        F.col("stats_name").alias("candidate_name"), "score",
        F.lit(threshold).alias("threshold"), F.coalesce("contract_rows", F.lit(0)).alias("contract_rows"))


def id_backfill_job(spark: SparkSession, root: str, season: int = 2025, year: int = 2026,
                    month: int = 3) -> DataFrame:
    """Each contract row with the first stats ``player_id`` of its exact raw name."""
    contracts, stats = _stats_and_contracts(spark, root, season, year, month)
    lookup = (stats.where(F.col("player_name").isNotNull() & F.col("player_id").isNotNull())
              .groupBy(F.col("player_name").alias("_name"))
              .agg(F.min_by("player_id", stats_order_struct()).alias("player_id")))
    out = contracts.join(lookup, contracts["player_name"] == lookup["_name"], "left")
    return out.select(*CONTRACT_COLUMNS, "player_id")


def all_name_keys(spark: SparkSession, root: str) -> DataFrame:
    """(raw_name) for every distinct person name in stats, feed and financials."""
    t = Tables(spark, root)
    weekly = t.player_weeks()
    feed_names = t.feed_documents().select(F.explode("players").alias("p")).select(
        F.col("p.name").alias("raw_name"))
    raw = (weekly.select(F.col("player_display_name").alias("raw_name"))
           .unionByName(weekly.select(F.col("player_name").alias("raw_name")))
           .unionByName(feed_names)
           .unionByName(t.contract_terms().select(F.col("player_name").alias("raw_name"))))
    return raw.where(F.col("raw_name").isNotNull()).distinct()


def normalize_name_job(spark: SparkSession, root: str) -> DataFrame:
    raw = all_name_keys(spark, root)
    keyed = raw.withColumn("name_key", name_key(F.col("raw_name")))
    return keyed.withColumn("token_key", token_key(F.col("name_key")))


def _display_keys(spark: SparkSession, root: str) -> DataFrame:
    return _keys(Tables(spark, root).player_weeks(), "player_display_name")


def near_duplicate_names_job(spark: SparkSession, root: str,
                             threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    pairs = similar_pairs(_display_keys(spark, root), tau=(threshold - 0.5) / 100.0)
    scored = pairs.select("key_a", "key_b", F.col("raw").alias("raw_score"),
                          rounded_score(F.col("raw")).alias("score"))
    return scored.where(F.col("score") >= threshold)


def blocked_fuzzy_match_job(spark: SparkSession, root: str,
                            threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Accepted best matches of all feed signing names against all stats names.

    Only the join at the acceptance threshold is needed: a key without a
    partner there is rejected, whatever its best score.
    """
    t = Tables(spark, root)
    right = _keys(t.player_weeks(), "player_display_name")
    signings = distinct_signings(flatten_transactions(t.feed_documents()))
    left = _keys(signings, "player_name").join(right.select("key"), "key", "left_anti")
    best = best_match(left, right, at_least=(threshold - 0.5) / 100.0)
    out = best.select(F.col("l_key").alias("name_key"), F.col("r_key").alias("best_key"),
                      F.col("raw").alias("raw_score"), rounded_score(F.col("raw")).alias("score"))
    return out.where(F.col("score") >= threshold)


def name_clusters_job(spark: SparkSession, root: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Connected components of all name keys under similarity >= threshold."""
    keys = (all_name_keys(spark, root).select(name_key(F.col("raw_name")).alias("key")).distinct()
            .withColumn("tok", token_key(F.col("key"))))
    pairs = similar_pairs(keys, tau=(threshold - 0.5) / 100.0)
    edges = pairs.where(rounded_score(F.col("raw")) >= threshold).select(
        F.col("key_a").alias("src"), F.col("key_b").alias("dst"))
    comp = connected_components(keys.select(F.col("key").alias("id")), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("name_key"), F.col("component").alias("cluster_id"), "cluster_size")

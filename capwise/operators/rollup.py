"""Roll-ups of weekly rows and plays to player seasons and role efficiency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from capwise.sources.financials import require_columns

# Identity of a weekly row's player season, in stats order.
IDENTITY_KEYS = ("player_id", "player_name", "player_display_name", "position",
                 "recent_team", "season")
# Stats order after the names are renamed (display name becomes player_name).
STATS_ORDER = ("player_id", "player_name_abbr", "player_name", "position",
               "recent_team", "season")
# Roles a play credits, in tie-break order.
ROLES = ("passer", "rusher", "receiver")
# Play types whose EPA counts toward efficiency.
SCRIMMAGE_TYPES = ("pass", "run")


def no_nan(c: Column | str, dtype=None) -> Column:
    """NaN becomes null (Spark orders NaN above every number)."""
    col = F.col(c) if isinstance(c, str) else c
    if dtype is None or isinstance(dtype, (DoubleType, FloatType)):
        return F.nanvl(col, F.lit(None).cast("double"))
    return col


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns of ``df`` in schema order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def stats_order_cols() -> list[Column]:
    return [F.col(c).asc() for c in STATS_ORDER]


def season_totals(weekly: DataFrame, keys: Sequence[str] = IDENTITY_KEYS) -> DataFrame:
    """Sum weekly rows to one row per player identity.

    Rows with a null in any key are dropped; every other numeric column (week
    included) is summed, an all-null sum giving 0.  The display name becomes
    ``player_name`` and the short name ``player_name_abbr``.  Weekly data of early
    seasons may lack key columns other than ``player_id``: they come back null, and
    the short name stands in for a display name.
    """
    require_columns(weekly, ["player_id"], "weekly stats")
    keys = [k for k in keys if k in weekly.columns]
    measures = numeric_columns(weekly, exclude=keys)
    dtypes = {f.name: f.dataType for f in weekly.schema.fields}
    sums = [F.coalesce(F.sum(no_nan(F.col(f"`{c}`"), dtypes[c])), F.lit(0)).alias(c) for c in measures]
    totals = weekly.dropna(subset=keys).groupBy(*keys).agg(*sums)
    named = {c: F.col(c) if c in keys else F.lit(None).cast("int" if c == "season" else "string") for c in IDENTITY_KEYS}
    if "player_display_name" not in keys:
        named["player_display_name"] = named["player_name"]
    return totals.select(*(named[c].alias(name) for c, name in zip(IDENTITY_KEYS, STATS_ORDER)), *(f"`{c}`" for c in measures))


def role_rows(plays: DataFrame) -> DataFrame:
    """(season, role, player_id, epa): one row per play and credited role.

    A single generator over one scan replaces three separate role scans; a
    pass credits its whole EPA to both passer and receiver.
    """
    scrimmage = plays.where(F.col("play_type").isin(*SCRIMMAGE_TYPES))
    credits = F.array(*[F.struct(F.lit(r).alias("role"), F.col(f"{r}_player_id").alias("player_id"))
                        for r in ROLES])
    return (scrimmage.select("season", no_nan("epa").alias("epa"), F.inline(credits))
            .where(F.col("player_id").isNotNull()))


def efficiency(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Play count, EPA total, positive plays and the two ratios per key.

    ``plays`` counts non-null EPA values; both ratios are null when it is 0.
    The aggregate combines map-side, so a player in a tenth of all plays is
    reduced within each task before the shuffle.
    """
    agg = rows.groupBy(*keys).agg(
        F.count("epa").alias("plays"),
        F.coalesce(F.sum("epa"), F.lit(0.0)).alias("epa_total"),
        F.count_if(F.col("epa") > 0).alias("positive_plays"))
    return agg.select(
        *keys, "plays", "epa_total", "positive_plays",
        F.try_divide("epa_total", "plays").alias("epa_per_play"),
        F.try_divide(F.col("positive_plays").cast("double"), "plays").alias("success_rate"))


def role_efficiency(plays: DataFrame) -> DataFrame:
    """Per season, role and player: efficiency on pass and run plays."""
    return efficiency(role_rows(plays), ["season", "role", "player_id"])


def role_rank(role: Column) -> Column:
    return (F.when(role == ROLES[0], 0).when(role == ROLES[1], 1).when(role == ROLES[2], 2)
            .otherwise(3))


def primary_role(role_eff: DataFrame, keys: Sequence[str] = ("season", "player_id")) -> DataFrame:
    """The role with the most plays per key; ties passer, rusher, receiver."""
    w = Window.partitionBy(*keys).orderBy(F.col("plays").desc(), role_rank(F.col("role")))
    return (role_eff.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))

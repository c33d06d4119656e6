"""Keep-one-row-per-key operators, written as ranking windows.

A ranking window with ``row_number() == 1`` plans as a WindowGroupLimit before
the shuffle, so each task keeps only its best row per key before exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under the total order ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_version(df: DataFrame, key: str, version: str, count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are copies, so which copy survives does not
    matter.  With ``count_as`` the number of distinct versions per key is
    added under that name.  One aggregate that combines map-side: each task
    keeps only the newest row and the set of versions per key before the
    shuffle (copies share a version, so the set stays small), so a key
    delivered a huge number of times is never gathered in one task.
    """
    others = [c for c in df.columns if c != key]
    aggs = [F.max_by(F.struct(*others), F.col(version)).alias("_row")]
    if count_as:
        aggs.append(F.size(F.collect_set(version)).cast("long").alias(count_as))
    best = df.groupBy(key).agg(*aggs)
    extra = [count_as] if count_as else []
    return best.select(key, "_row.*", *extra).select(*df.columns, *extra)

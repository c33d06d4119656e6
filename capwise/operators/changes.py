"""What an upsert would change in a table, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_changes(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """(key, column_name, change, old_value, new_value) for every difference that ``incoming`` makes.

    Both have the same columns and are unique on ``key``.  A new key gives one ``insert``
    row.  A known one gives a row for each column that would differ, null being equal to
    null: ``lost`` where a value would become null, else ``update``.  One join on the
    key, in which unchanged rows end.
    """
    text = lambda value: value.cast("string")
    old = stored.select(key, F.struct(*stored.columns).alias("old"))
    row = lambda column, change, before, after: F.struct(
        column.cast("string").alias("column_name"), change.alias("change"), text(before).alias("old_value"), text(after).alias("new_value"))
    null = F.lit(None)
    columns = [row(F.lit(c), F.when(F.col(c).isNull(), "lost").otherwise("update"), F.col("old")[c], F.col(c)) for c in stored.columns if c != key]
    differs = [~F.col("old")[c].eqNullSafe(F.col(c)) for c in stored.columns if c != key]
    changed = F.array_compact(F.array(*(F.when(d, c) for d, c in zip(differs, columns))))
    return incoming.join(old, key, "left").select(key, F.inline(
        F.when(F.col("old").isNull(), F.array(row(null, F.lit("insert"), null, null))).otherwise(changed)))

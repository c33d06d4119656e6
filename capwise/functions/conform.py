"""Conformance of values on their way into the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capwise.functions.names import strip_ws


def _no_nan(c: Column) -> Column:
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def conform_int(c: Column, to: str = "int") -> Column:
    """Missing (null or NaN) becomes null; otherwise truncate toward zero."""
    return _no_nan(c).try_cast(to)


def conform_float(c: Column, ndigits: int = 6) -> Column:
    """Missing becomes null; otherwise round half to even at ``ndigits``."""
    return F.bround(_no_nan(c), ndigits)


def conform_string(c: Column) -> Column:
    """Stringify and strip outer white space; empty becomes null."""
    s = strip_ws(c.cast("string"))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Columns of ``df`` whose name contains ``pattern`` in any case, in column order."""
    return [c for c in df.columns if pattern.lower() in c.lower()]


def row_sum_by_pattern(df: DataFrame, pattern: str, to: str = "int") -> Column:
    """Sum of the non-null columns whose name contains ``pattern``, truncated.

    Null when no such column exists or all of them are null.
    """
    cols = columns_matching(df, pattern)
    if not cols:
        return F.lit(None).cast(to)
    vals = [_no_nan(F.col(c)) for c in cols]
    total = vals[0] if len(vals) == 1 else sum((F.coalesce(v, F.lit(0.0)) for v in vals[1:]),
                                                F.coalesce(vals[0], F.lit(0.0)))
    return F.when(F.coalesce(*vals).isNull(), F.lit(None).cast(to)).otherwise(conform_int(total, to))


def first_column_by_pattern(df: DataFrame, pattern: str, ndigits: int = 2) -> Column:
    """The first column whose name contains ``pattern``, rounded; null if none."""
    cols = columns_matching(df, pattern)
    if not cols:
        return F.lit(None).cast("double")
    return conform_float(F.col(cols[0]), ndigits)


def month_of(date_col: Column, to: str = "smallint") -> Column:
    """Month of a date or ISO date string; null if missing or unparseable."""
    return F.month(F.try_to_timestamp(date_col.cast("string"))).cast(to)


def utc_midnight_micros(day: str) -> Column:
    """Microseconds since 1970 at which a date begins in UTC, whatever the session's time zone."""
    return F.unix_date(day).cast("long") * 86_400_000_000

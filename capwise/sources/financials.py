"""The hand-kept contract financials.

Only the name and the three money columns are used; position and team in the
file are ignored, so two signings under one name get the same money.  Each line
gets the financials join key (lower case, outer white space removed).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capwise.functions.names import join_key

REQUIRED = ("player_name", "contract_years", "total_value_m", "aav_m")
# The table as kept by hand.
TERMS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("new_team", T.StringType()),
    T.StructField("contract_years", T.IntegerType()),
    T.StructField("total_value_m", T.DoubleType()),
    T.StructField("aav_m", T.DoubleType()),
])
FINANCIALS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("join_key", T.StringType()),
    T.StructField("contract_years", T.IntegerType()),
    T.StructField("total_value_m", T.DoubleType()),
    T.StructField("aav_m", T.DoubleType()),
])


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> None:
    """Raise ``ValueError`` naming every column of ``columns`` missing from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def financials_scan(terms: DataFrame) -> DataFrame:
    """(entry_id, join_key, contract_years, total_value_m, aav_m), every line kept.

    Columns are bound by name and cast; a missing required column raises.
    Lines without ``entry_id`` are numbered by file position.  Scanned lines are returned as they are.
    """
    if terms.columns == FINANCIALS.names:
        return terms
    require_columns(terms, REQUIRED, "financials")
    entry = (F.col("entry_id").cast("bigint") if "entry_id" in terms.columns
             else F.monotonically_increasing_id())
    return terms.select(
        entry.alias("entry_id"),
        join_key(F.col("player_name").cast("string")).alias("join_key"),
        F.col("contract_years").cast("int").alias("contract_years"),
        F.col("total_value_m").cast("double").alias("total_value_m"),
        F.col("aav_m").cast("double").alias("aav_m"))


def read_financials_csv(spark: SparkSession, path: str) -> DataFrame:
    """A financials CSV with a header; columns are picked by name, not position.

    Quoted fields may hold commas, doubled quotes and line breaks, and keep their
    blanks.  An empty field is missing; whole numbers may be written ``2.0``.
    Without the file there are no lines, so that signings have null money.
    """
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at):
        return no_financials(spark)
    # With a fixed line separator the breaks inside a quoted field stay as they are.
    raw = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', lineSep="\n")
    raw = raw.toDF(*(c.strip() for c in raw.columns))
    require_columns(raw, REQUIRED, "financials")
    return financials_scan(raw.withColumn("contract_years", F.col("contract_years").cast("double")))


def no_financials(spark: SparkSession) -> DataFrame:
    """Financials without any line."""
    return spark.createDataFrame([], TERMS)

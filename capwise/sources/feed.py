"""The daily transactions feed: schema, landed-file reader and flattening.

A feed page holds a list of player entries, each with a list of
transactions.  ``flatten_transactions`` turns pages into one row per entry and
transaction with two generators; entries without transactions give no row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Transaction codes that count as signings (case-sensitive).
SIGNING_CODES = ("SGN", "RSGN")

TEAM = T.StructType([T.StructField("alias", T.StringType())])
TRANSACTION = T.StructType([
    T.StructField("transaction_code", T.StringType()),
    T.StructField("from_team", TEAM),
    T.StructField("to_team", TEAM),
])
ENTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("transactions", T.ArrayType(TRANSACTION)),
])
# One fetched page of the feed.
PAGE = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("feed_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("players", T.ArrayType(ENTRY)),
])
# One JSON document as fetched: the date comes from its folder.
DOCUMENT = T.StructType([T.StructField("players", T.ArrayType(ENTRY))])

FLAT_COLUMNS = ("doc_id", "feed_date", "fetched_at", "entry_pos", "tx_pos", "player_name",
                "position", "transaction_code", "old_team", "new_team")
SIGNING_KEYS = ("player_name", "position", "old_team", "new_team", "signed_date")


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def in_month(date_col: Column, year: int, month: int) -> Column:
    """Range predicate on a date column; it pushes down to the parquet scan."""
    first, last = month_bounds(year, month)
    return date_col.between(F.lit(first), F.lit(last))


def flatten_transactions(pages: DataFrame) -> DataFrame:
    """One row per player entry and transaction, with 0-based positions.

    Absent name, position or team becomes ``''``; the code is kept as given.
    """
    entries = pages.select("doc_id", "feed_date", "fetched_at",
                           F.posexplode("players").alias("entry_pos", "p"))
    txs = entries.select("doc_id", "feed_date", "fetched_at", "entry_pos", "p.name", "p.position",
                         F.posexplode("p.transactions").alias("tx_pos", "tx"))
    blank = F.lit("")
    return txs.select(
        "doc_id", "feed_date", "fetched_at",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        F.col("tx_pos").cast("int").alias("tx_pos"),
        F.coalesce(F.col("name"), blank).alias("player_name"),
        F.coalesce(F.col("position"), blank).alias("position"),
        F.col("tx.transaction_code").alias("transaction_code"),
        F.coalesce(F.col("tx.from_team.alias"), blank).alias("old_team"),
        F.coalesce(F.col("tx.to_team.alias"), blank).alias("new_team"))


def is_signing(code: Column) -> Column:
    return F.coalesce(code.isin(*SIGNING_CODES), F.lit(False))


def signing_rows(flat: DataFrame) -> DataFrame:
    """Flattened rows that are signings, dated by their page's day."""
    return flat.where(is_signing(F.col("transaction_code"))).withColumn("signed_date", F.col("feed_date"))


def distinct_signings(flat: DataFrame) -> DataFrame:
    """One row per distinct signing, with copies and its first feed position.

    Refetched pages collapse; one signing on two days stays twice.  The
    aggregate combines map-side, so a heavily repeated signing costs one row
    per task before the shuffle.
    """
    first = F.min(F.struct("doc_id", "entry_pos", "tx_pos")).alias("first")
    agg = signing_rows(flat).groupBy(*SIGNING_KEYS).agg(F.count(F.lit(1)).alias("copies"), first)
    return agg.select(*SIGNING_KEYS, "copies",
                      F.col("first.doc_id").alias("first_doc_id"),
                      F.col("first.entry_pos").alias("first_entry_pos"),
                      F.col("first.tx_pos").alias("first_tx_pos"))


class UnreadableDocument(ValueError):
    """A landed feed document holds nothing."""


def _landed(spark: SparkSession, pattern: str) -> bool:
    """Whether any document matches; an empty one fails here, as Spark's readers skip empty files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    for status in found:
        if status.getLen() == 0:
            raise UnreadableDocument(f"empty feed document: {status.getPath()}")
    return len(found) > 0


def read_landed_feed(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Pages landed as ``<root>/league/YYYY/MM/DD/transactions.json``, one JSON document per day.

    A missing day gives no rows, nor does a month or a feed without any document.
    Without ``month`` or ``year`` all of them are read, in one scan.  ``feed_date``
    comes from the folder, ``doc_id`` from the file.  A document that is no JSON object
    or does not fit the schema stops the job and is named.
    """
    at = f"{'*' if year is None else f'{year:04d}'}/{'*' if month is None else f'{month:02d}'}"
    pattern = f"{root}/league/{at}/*/transactions.json"
    if not _landed(spark, pattern):
        return spark.createDataFrame([], PAGE)
    path = F.col("_metadata.file_path")
    docs = spark.read.text(pattern, wholetext=True).select(path.alias("path"), F.from_json(
        "value", T.StructType([*DOCUMENT, T.StructField("_bad", T.StringType())]), {"columnNameOfCorruptRecord": "_bad"}).alias("doc"))
    unreadable = F.raise_error(F.concat(F.lit("unreadable feed document: "), "path"))
    return docs.select(
        F.xxhash64("path").alias("doc_id"),
        F.to_date(F.regexp_extract("path", r"/(\d{4}/\d{2}/\d{2})/transactions\.json$", 1), "yyyy/MM/dd").alias("feed_date"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.when(F.col("doc").isNull() | F.col("doc._bad").isNotNull(), unreadable.cast(DOCUMENT["players"].dataType))
        .otherwise(F.col("doc.players")).alias("players"))


def feed_path(day: Column) -> Column:
    """Landing path of a day's document, with zero-padded month and day."""
    return F.concat(F.lit("league/"), F.date_format(day, "yyyy/MM/dd"), F.lit("/transactions.json"))


def month_calendar(spark: SparkSession, year: int, month: int) -> DataFrame:
    """(day, path) for every calendar day of the month."""
    first, last = month_bounds(year, month)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return days.select("day", feed_path(F.col("day")).alias("path"))

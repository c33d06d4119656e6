"""Streaming jobs over fetched feed pages.

* ``feed_bronze_ingest`` lands every page once as flattened rows; a batch that
  runs again overwrites what it wrote, so restarts neither lose nor repeat pages.
* ``feed_stream_signings`` keeps distinct-signing counts, ignoring pages
  fetched more than ``late_days`` after their day; a batch counts again the
  years that it delivers to.
* ``incremental_signing_upsert`` keeps a keyed table of each person's latest signing;
  a batch upserts only the keys that it changed.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capwise.functions.conform import utc_midnight_micros
from capwise.functions.names import join_key
from capwise.operators.upsert import VersionedTable
from capwise.session import run_folder
from capwise.sources.feed import FLAT_COLUMNS, PAGE, SIGNING_KEYS, flatten_transactions, signing_rows
from capwise.sources.tables import FEED_DOCUMENTS, table_path
from capwise.streaming.incremental import current, keep_current, read_if_there
from capwise.streaming.sources import read_parquet_stream, run_until_caught_up

# Pages fetched more than this many days after their day are ignored.
LATE_DAYS = 15

SIGNING_COUNTS = T.StructType([
    T.StructField("part", T.IntegerType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("old_team", T.StringType()),
    T.StructField("new_team", T.StringType()),
    T.StructField("signed_date", T.DateType()),
    T.StructField("copies", T.LongType()),
])
LATEST_SIGNING = T.StructType([
    T.StructField("join_key", T.StringType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("old_team", T.StringType()),
    T.StructField("new_team", T.StringType()),
    T.StructField("signed_date", T.DateType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("times_signed", T.LongType()),
])


VALID_PAGE = "doc_id is not null and feed_date is not null and players is not null"


def valid_pages(pages: DataFrame) -> DataFrame:
    """Pages that satisfy the feed schema's required fields."""
    return pages.where(VALID_PAGE)


def feed_bronze_ingest(spark: SparkSession, source: str, landed: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every valid page; pages without an id, a day or players go to ``<landed>-invalid``, with a warning.

    Each batch is read once and writes both tables, to folders of its own that it overwrites if it runs again.
    """
    def land(pages: DataFrame, batch_id: int) -> None:
        pages.persist()
        flatten_transactions(valid_pages(pages)).write.mode("overwrite").parquet(f"{landed}/batch={batch_id}")
        pages.where(f"not ({VALID_PAGE})").write.mode("overwrite").parquet(f"{landed}-invalid/batch={batch_id}")
        pages.unpersist()

    pages = read_parquet_stream(spark, source, PAGE, max_files_per_trigger)
    run_until_caught_up(pages.writeStream.foreachBatch(land), checkpoint)
    held_back = read_if_there(spark, f"{landed}-invalid", PAGE).count()
    if held_back:
        warnings.warn(f"{held_back} invalid feed pages held back in {landed}-invalid")
    return read_if_there(spark, landed, flatten_transactions(spark.createDataFrame([], PAGE)).schema).select(*FLAT_COLUMNS)


def feed_bronze_ingest_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "feed-bronze")
    return feed_bronze_ingest(spark, table_path(root, FEED_DOCUMENTS), os.path.join(work, "landed"),
                              os.path.join(work, "checkpoint"))


def on_time_pages(pages: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    limit = utc_midnight_micros("feed_date") + late_days * 86_400_000_000
    return pages.where(F.unix_micros("fetched_at") <= limit)


def feed_stream_signings(spark: SparkSession, source: str, work: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    pages = on_time_pages(valid_pages(read_parquet_stream(spark, source, PAGE, max_files_per_trigger)))
    signings = signing_rows(flatten_transactions(pages)).select(F.year("signed_date").alias("part"), *SIGNING_KEYS)
    table = os.path.join(work, "table")
    count = lambda rows: rows.groupBy("part", *SIGNING_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    run_until_caught_up(signings.writeStream.foreachBatch(keep_current(table, "part", count)),
                        os.path.join(work, "checkpoint"))
    return current(spark, table, SIGNING_COUNTS).drop("part")


def feed_stream_signings_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "feed-stream-signings")
    return feed_stream_signings(spark, table_path(root, FEED_DOCUMENTS), work)


def incremental_signing_upsert(spark: SparkSession, source: str, work: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a stored table with each person's latest signing, keyed by name.

    The stream's state holds every key's latest signing and its dates.  A batch gets
    only the keys that its pages changed and upserts those.  A stopped batch runs again
    from the same state and so sends the same rows, which an upsert takes twice
    without harm.
    """
    pages = valid_pages(read_parquet_stream(spark, source, PAGE, max_files_per_trigger))
    signings = signing_rows(flatten_transactions(pages)).where(F.col("player_name") != "")
    latest = signings.groupBy(join_key(F.col("player_name")).alias("join_key")).agg(
        F.max(F.struct("signed_date", "doc_id", "entry_pos", "tx_pos", "player_name", "position", "old_team", "new_team")).alias("latest"),
        F.size(F.collect_set("signed_date")).cast("long").alias("times_signed"))
    changed = latest.select("join_key", *(f"latest.{c}" for c in LATEST_SIGNING.names[1:-1]), "times_signed")
    table = VersionedTable(spark, os.path.join(work, "table"), LATEST_SIGNING, ["join_key"])

    def upsert(batch: DataFrame, _: int) -> None:
        table.upsert(batch)

    run_until_caught_up(changed.writeStream.outputMode("update").foreachBatch(upsert), os.path.join(work, "checkpoint"))
    return table.read()


def incremental_signing_upsert_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "incremental-signing-upsert")
    return incremental_signing_upsert(spark, table_path(root, FEED_DOCUMENTS), work)

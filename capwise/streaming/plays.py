"""Streaming jobs over play deliveries.

``play_stream_efficiency`` keeps per-season role efficiency current while
deliveries, repeats and corrections stream in; ``stream_team_week_epa`` keeps
per-week offence EPA, ignoring deliveries more than ``late_days`` after the
game day.  Both append what is delivered and compute only the seasons a batch
touches, from the latest version of each play (see ``capwise.streaming.incremental``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capwise.functions.conform import utc_midnight_micros
from capwise.operators.dedup import latest_version
from capwise.operators.rollup import efficiency, no_nan, role_rows
from capwise.session import run_folder
from capwise.sources.tables import PLAY_EVENTS, table_path
from capwise.streaming.incremental import current, keep_current
from capwise.streaming.sources import read_parquet_stream, run_until_caught_up

PLAY_STATE = T.StructType([
    T.StructField("play_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("posteam", T.StringType()),
    T.StructField("play_type", T.StringType()),
    T.StructField("epa", T.DoubleType()),
    T.StructField("passer_player_id", T.StringType()),
    T.StructField("rusher_player_id", T.StringType()),
    T.StructField("receiver_player_id", T.StringType()),
])
EFFICIENCY_RESULT = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("player_id", T.StringType()),
    T.StructField("plays", T.LongType()),
    T.StructField("epa_total", T.DoubleType()),
    T.StructField("positive_plays", T.LongType()),
    T.StructField("epa_per_play", T.DoubleType()),
    T.StructField("success_rate", T.DoubleType()),
])
TEAM_WEEK_RESULT = T.StructType([
    T.StructField("season", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("posteam", T.StringType()),
    T.StructField("plays", T.LongType()),
    T.StructField("epa_plays", T.LongType()),
    T.StructField("epa_total", T.DoubleType()),
])
# Deliveries later than this many days after the game day are ignored.
LATE_DAYS = 10


def _efficiency(deliveries: DataFrame) -> DataFrame:
    plays = latest_version(deliveries, "play_id", "ingested_at")
    return efficiency(role_rows(plays), ["season", "role", "player_id"])


def _team_week_epa(deliveries: DataFrame) -> DataFrame:
    plays = latest_version(deliveries, "play_id", "ingested_at").withColumn("epa", no_nan("epa"))
    return plays.groupBy("season", "week", "posteam").agg(
        F.count(F.lit(1)).alias("plays"), F.count("epa").alias("epa_plays"),
        F.coalesce(F.sum("epa"), F.lit(0.0)).alias("epa_total"))


def on_time(plays: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Deliveries no later than ``late_days`` after the game day at 00:00 UTC."""
    limit = utc_midnight_micros("game_date") + late_days * 86_400_000_000
    return plays.where(F.unix_micros("ingested_at") <= limit)


def run_play_stream(spark: SparkSession, source: str, work: str, kind: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) one play stream over ``source``; state lives under ``work``.

    ``kind`` is ``efficiency`` or ``team_week``.  Returns the result table.
    """
    schema = spark.read.parquet(source).schema
    stream = read_parquet_stream(spark, source, schema, max_files_per_trigger)
    stream = stream.select(*[f.name for f in PLAY_STATE.fields])
    compute, result = _efficiency, EFFICIENCY_RESULT
    if kind == "team_week":
        stream, compute, result = on_time(stream), _team_week_epa, TEAM_WEEK_RESULT
    table = os.path.join(work, "table")
    run_until_caught_up(stream.writeStream.foreachBatch(keep_current(table, "season", compute)),
                        os.path.join(work, "checkpoint"))
    return current(spark, table, result)


def play_stream_efficiency_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "play-stream-efficiency")
    return run_play_stream(spark, table_path(root, PLAY_EVENTS), work, "efficiency")


def stream_team_week_epa_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or run_folder(spark, "stream-team-week-epa")
    return run_play_stream(spark, table_path(root, PLAY_EVENTS), work, "team_week")

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from capwise.operators.dedup import latest_version
from capwise.operators.rollup import role_efficiency
from capwise.operators.upsert import VersionedTable
from capwise.plans.stats import play_latest_version
from capwise.sources.feed import FLAT_COLUMNS, PAGE, SIGNING_KEYS, flatten_transactions, signing_rows
from capwise.streaming import incremental
from capwise.streaming.feed import (
    feed_bronze_ingest, feed_stream_signings, incremental_signing_upsert, on_time_pages)
from capwise.streaming.incremental import appended
from capwise.streaming.plays import on_time, run_play_stream


def _split(spark, df, folder, parts, by):
    """Write ``df`` as ``parts`` files in arrival order of ``by``."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(by)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(1, parts + 1)]


def _feed_into(src_parts, folder, upto):
    """Expose the first ``upto`` parts in the stream's input folder."""
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(src_parts[:upto]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"p{i}-{name}")
                if not os.path.exists(target):
                    os.symlink(os.path.join(part, name), target)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _texts(df):
    return sorted(map(str, df.collect()))


def test_play_stream_restart_equals_batch(spark, data_dir, scratch):
    plays = spark.read.parquet(os.path.join(data_dir, "sf0.001", "play_events.parquet"))
    # Corrections and repeats arrive out of order: split by a scrambled key.
    parts = _split(spark, plays, os.path.join(scratch, "src"), 4, F.xxhash64("play_id", "ingested_at"))
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    _feed_into(parts, inbox, 2)
    run_play_stream(spark, inbox, work, "efficiency", max_files_per_trigger=1)
    _feed_into(parts, inbox, 4)
    got = run_play_stream(spark, inbox, work, "efficiency", max_files_per_trigger=1)
    exp = role_efficiency(play_latest_version(plays))
    g, e = _rows(got), _rows(exp.select(*got.columns))
    assert len(g) == len(e)
    for a, b in zip(g, e):
        assert a[:4] == b[:4] and a[5] == b[5] and abs(a[4] - b[4]) < 1e-9


def test_feed_streams_restart_without_duplicates(spark, data_dir, scratch):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "feed_documents.parquet"))
    parts = _split(spark, pages, os.path.join(scratch, "src"), 3, F.col("fetched_at"))
    inbox = os.path.join(scratch, "inbox")
    landed, ck = os.path.join(scratch, "landed"), os.path.join(scratch, "ck")
    _feed_into(parts, inbox, 1)
    feed_bronze_ingest(spark, inbox, landed, ck)
    feed_stream_signings(spark, inbox, os.path.join(scratch, "sig"))
    incremental_signing_upsert(spark, inbox, os.path.join(scratch, "latest"))
    _feed_into(parts, inbox, 3)
    got = feed_bronze_ingest(spark, inbox, landed, ck)
    assert _rows(got) == _rows(flatten_transactions(pages).select(*FLAT_COLUMNS))
    sig = feed_stream_signings(spark, inbox, os.path.join(scratch, "sig"))
    exp = signing_rows(flatten_transactions(on_time_pages(pages))).groupBy(*SIGNING_KEYS).count()
    assert _texts(sig) == _texts(exp.withColumnRenamed("count", "copies").select(*sig.columns))
    latest = incremental_signing_upsert(spark, inbox, os.path.join(scratch, "latest"))
    whole = os.path.join(scratch, "whole")
    pages.coalesce(1).write.parquet(whole)
    assert _texts(latest) == _texts(incremental_signing_upsert(spark, whole, os.path.join(scratch, "at-once")))


def test_batch_stopped_halfway_runs_again(spark, data_dir, scratch, monkeypatch):
    """The second batch stops after its rows are stored and before its result is."""
    plays = spark.read.parquet(os.path.join(data_dir, "sf0.001", "play_events.parquet"))
    parts = _split(spark, plays, os.path.join(scratch, "src"), 5, F.xxhash64("play_id", "ingested_at"))
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "work")
    _feed_into(parts, inbox, 5)
    batches = []

    def stop_in_second(*args):
        batches.append(args)
        if len(batches) == 2:
            raise RuntimeError("stopped halfway")
        return appended(*args)

    monkeypatch.setattr(incremental, "appended", stop_in_second)
    with pytest.raises(Exception, match="stopped halfway"):
        run_play_stream(spark, inbox, work, "team_week", max_files_per_trigger=1)
    got = run_play_stream(spark, inbox, work, "team_week", max_files_per_trigger=1)
    latest = latest_version(on_time(plays), "play_id", "ingested_at")
    exp = latest.groupBy("season", "week", "posteam").agg(
        F.count(F.lit(1)).alias("plays"), F.count("epa").alias("epa_plays"),
        F.coalesce(F.sum("epa"), F.lit(0.0)).alias("epa_total"))
    g, e = _rows(got), _rows(exp.select(*got.columns))
    assert len(g) == len(e)
    for a, b in zip(g, e):
        assert a[:5] == b[:5] and abs(a[5] - b[5]) < 1e-9


def test_nothing_delivered_gives_empty_results(spark, data_dir, scratch):
    plays = spark.read.parquet(os.path.join(data_dir, "sf0.001", "play_events.parquet"))
    source = os.path.join(scratch, "none")
    plays.limit(0).write.parquet(source)
    assert run_play_stream(spark, source, os.path.join(scratch, "work"), "efficiency").count() == 0


def test_plays_without_a_season_are_kept(spark, data_dir, scratch):
    plays = spark.read.parquet(os.path.join(data_dir, "sf0.001", "play_events.parquet"))
    plays = plays.withColumn("season", F.when(F.col("play_id") % 3 > 0, F.col("season")))
    source = os.path.join(scratch, "source")
    plays.write.parquet(source)
    got = run_play_stream(spark, source, os.path.join(scratch, "work"), "efficiency")
    exp = role_efficiency(play_latest_version(plays))
    keys = ["season", "role", "player_id", "plays"]
    assert _texts(got.select(keys)) == _texts(exp.select(keys))
    assert got.where("season is null").count() > 0


def test_batches_upsert_only_changed_keys_and_run_again_after_a_stop(spark, scratch, monkeypatch):
    # The people below are made up.
    page = lambda doc, day, *names: (doc, dt.date(2026, 3, day), None, [(n, "QB", [("SGN", None, (f"T{doc}",))]) for n in names])
    source = os.path.join(scratch, "source")
    deliver = lambda *pages: spark.createDataFrame(pages, PAGE).coalesce(1).write.mode("append").parquet(source)
    sent, upsert = [], VersionedTable.upsert

    def stopped(table, batch):
        sent.append(sorted(r.join_key for r in batch.collect()))
        upsert(table, batch)
        if len(sent) == 2:
            raise RuntimeError("stopped after the table was written")

    monkeypatch.setattr(VersionedTable, "upsert", stopped)
    run = lambda: incremental_signing_upsert(spark, source, os.path.join(scratch, "work"))
    deliver(page(1, 2, "Al Bee", "Bo Cee"))
    run()
    deliver(page(2, 5, " al bee"), page(3, 1, "Di Eff"))
    with pytest.raises(Exception, match="stopped after"):
        run()
    deliver(page(4, 1, "Al Bee"))
    got = sorted((r.join_key, r.new_team, r.times_signed) for r in run().collect())
    assert got == [("al bee", "T2", 3), ("bo cee", "T1", 1), ("di eff", "T3", 1)]
    assert sent == [["al bee", "bo cee"], ["al bee", "di eff"], ["al bee", "di eff"], ["al bee"]]

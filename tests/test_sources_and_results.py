"""Financials from every source, results free of the session's time zone, and rows that are held back."""

import datetime as dt
import os

import pytest

from capwise.plans import contracts, stats
from capwise.plans.model import with_games
from capwise.streaming import feed

# People, teams, pages and money in these tests are made up for the test.
PAGE = ("doc_id long, feed_date date, fetched_at timestamp, players array<struct<name:string,position:string,"
        "transactions:array<struct<transaction_code:string,from_team:struct<alias:string>,to_team:struct<alias:string>>>>>")


def _pages(spark, root, *days):
    signing = lambda name: [(name, "QB", [("SGN", None, ("NEW",))])]
    rows = [(i, d, dt.datetime(2026, 3, 9), signing("Hal Zou")) for i, d in enumerate(days)]
    spark.createDataFrame(rows, PAGE).write.mode("overwrite").parquet(f"{root}/feed_documents.parquet")


def test_contracts_with_a_csv_without_financials_and_with_a_missing_column(spark, scratch):
    _pages(spark, scratch, dt.date(2026, 3, 2))
    money = lambda **kw: [(r.player_name, r.aav_m) for r in contracts.monthly_contracts_job(spark, scratch, **kw).collect()]
    assert money() == [("Hal Zou", None)]
    with open(f"{scratch}/terms.csv", "w") as f:
        f.write("aav_m,note,player_name,total_value_m,contract_years\n2.5,x, hal zou ,5,2\n")
    assert money(financials_csv=f"{scratch}/terms.csv") == [("Hal Zou", 2.5)]
    with open(f"{scratch}/short.csv", "w") as f:
        f.write("player_name,total_value_m,contract_years\nHal Zou,5,2\n")
    with pytest.raises(ValueError, match="aav_m"):
        money(financials_csv=f"{scratch}/short.csv")


def test_market_rates_count_a_signing_once_and_in_any_year(spark, scratch):
    _pages(spark, scratch, dt.date(2031, 3, 2))
    pages = spark.read.parquet(f"{scratch}/feed_documents.parquet")
    terms = spark.createDataFrame([(1, "hal zou", 1, 2.0, 2.0), (2, "Hal Zou", 1, 4.0, 4.0)],
                                  "entry_id long, player_name string, contract_years int, total_value_m double, aav_m double")
    row, = contracts.position_market_rates(pages, terms).collect()
    assert (row.year, row.signings, row.priced, row.mean_aav) == (2031, 1, 1, 3.0)


def test_lateness_counts_from_midnight_utc_in_any_session(spark, scratch):
    at = lambda day, hour: dt.datetime(2025, 9, day, hour, tzinfo=dt.timezone.utc)
    rows = [(1, 2025, 1, dt.date(2025, 9, 7), at(7, 6)), (2, 2025, 1, dt.date(2025, 9, 7), at(14, 1)), (1, 2025, 1, dt.date(2025, 9, 7), at(8, 0))]
    spark.createDataFrame(rows, "play_id long, season int, week int, game_date date, ingested_at timestamp").write.parquet(f"{scratch}/play_events.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row, = stats.late_play_arrivals_job(spark, scratch).collect()
            assert (row.deliveries, row.late, row.corrections, row.max_lag_hours) == (3, 1, 1, 169.0), name
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_invalid_pages_are_held_back_with_a_warning(spark, scratch):
    _pages(spark, scratch, dt.date(2026, 3, 2), None)
    with pytest.warns(UserWarning, match="1 invalid feed pages"):
        landed = feed.feed_bronze_ingest_job(spark, scratch, f"{scratch}/work")
    assert landed.count() == 1 and spark.read.parquet(f"{scratch}/work/landed-invalid").first().doc_id == 1


def test_failing_financials_are_quarantined_whole(spark, scratch, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    bad = contracts.contract_terms_validation_job(spark, root, f"{scratch}/bad")
    assert bad.columns == ["entry_id", "reason"] and bad.count() > 0
    assert {"player_name", "aav_m", "new_team"} <= set(spark.read.parquet(f"{scratch}/bad").columns)


def test_games_are_weeks_with_stats(spark):
    weeks = spark.createDataFrame([("a", 2024, w) for w in (3, 3, 9, 18)], "player_id string, season int, week int")
    valued = spark.createDataFrame([("a", 2024.0), ("b", 2024.0)], "player_id string, season double")
    assert {r.player_id: r.games for r in with_games(valued, weeks).collect()} == {"a": 3, "b": None}

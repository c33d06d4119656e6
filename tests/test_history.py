"""Seasons with different columns and players' teams; all people and numbers are made up for the tests."""

import random

import pytest

from capwise.plans.history import performance_history, player_team_history

PLAYS = "season int, play_type string, epa double, passer_player_id string, rusher_player_id string, receiver_player_id string"


def test_seasons_with_different_columns(spark):
    old = spark.createDataFrame([
        ("p1", "A.Bee", "T1", 1, 2, None, 1.005), ("p1", "A.Bee", "T1", 2, 1, None, 1.0), (" p2 ", "C.Dee", "T2", 1, None, None, None),
        ("p3", None, "T2", 1, 9, 9, 9.0)],
        "player_id string, player_name string, recent_team string, week int, Passing_TOUCHDOWNS int, rushing_touchdowns int, Fantasy_Points_ppr double")
    new = spark.createDataFrame([("p1", "A.Bee", "Al Bee", "QB", "T3", 2020, 1, 3.126, 7.0), ("p1", "A.Bee", None, "QB", "T3", 2020, 2, 5.0, 7.0)],
                                "player_id string, player_name string, player_display_name string, position string, recent_team string, "
                                "season int, week int, fantasy_points double, fantasy_points_ppr double")
    plays = spark.createDataFrame([(2010, "pass", 1.0, "p1", None, " p2 "), (2010, "run", 0.5, None, "p1", None), (2020, "pass", -1.0, "p1", None, None)], PLAYS)
    got = {(r.season, r.player_id): tuple(r)[2:] for r in performance_history({2020: new, 2010: old}, plays).collect()}
    assert got == {(2010, "p1"): ("A.Bee", "T1", 1, 1.0, 1.0, 1.0, 3, 2.0), (2010, "p2"): ("C.Dee", "T2", 1, 1.0, 1.0, 1.0, 0, 0.0),
                   (2020, "p1"): ("Al Bee", "T3", 1, -1.0, -1.0, 0.0, None, 3.13)}


def test_a_season_without_player_ids_fails(spark):
    weekly = spark.createDataFrame([("A.Bee", 1)], "player_name string, week int")
    with pytest.raises(ValueError, match="2011.*player_id"):
        performance_history({2011: weekly}, spark.createDataFrame([], PLAYS))


def test_runs_of_weeks_with_one_team(spark):
    rows = [("p", 2020, 1, "A"), ("p", 2020, 5, "A"), ("p", 2021, 2, "A"), ("p", 2021, 3, "B"), ("p", 2021, 3, "A"), ("p", 2021, 4, "A"),
            ("q", 2020, 1, "b"), ("q", 2020, 2, "B"), ("p", 2021, 9, None), (None, 2021, 9, "A")]
    expected = [("p", 1, "A", 2020, 1, 2021, 3, 4, False), ("p", 2, "B", 2021, 3, 2021, 3, 1, False), ("p", 3, "A", 2021, 4, 2021, 4, 1, True),
                ("q", 1, "b", 2020, 1, 2020, 1, 1, False), ("q", 2, "B", 2020, 2, 2020, 2, 1, True)]
    for seed in (1, 2):
        many = rows * (1 + seed)
        random.Random(seed).shuffle(many)
        weekly = spark.createDataFrame(many, "player_id string, season int, week int, recent_team string").repartition(3)
        assert sorted(map(tuple, player_team_history(weekly).collect())) == expected

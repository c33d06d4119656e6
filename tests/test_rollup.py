from capwise.operators.rollup import primary_role, role_efficiency, season_totals

# People, teams, pages and money in these tests are made up for the test.

WEEKLY = ("player_id string, player_name string, player_display_name string, position string, "
          "recent_team string, season int, week int, passing_yards bigint, fantasy_points double")
PLAYS = ("season int, play_type string, epa double, passer_player_id string, rusher_player_id string, "
         "receiver_player_id string")


def test_totals_drop_null_keys_and_fill_zero(spark):
    weekly = spark.createDataFrame([
        ("p1", "A.B", "Al Bee", "QB", "T1", 2025, 1, 10, None),
        ("p1", "A.B", "Al Bee", "QB", "T1", 2025, 2, 20, None),
        ("p1", "A.B", "Al Bee", "QB", None, 2025, 3, 99, 1.0),
        ("p1", "A.B", "Al Bee ", "QB", "T1", 2025, 3, 5, 2.0)], WEEKLY)
    rows = {(r.player_name, r.recent_team): r for r in season_totals(weekly).collect()}
    assert len(rows) == 2
    r = rows[("Al Bee", "T1")]
    assert (r.player_name_abbr, r.week, r.passing_yards, r.fantasy_points) == ("A.B", 3, 30, 0.0)
    assert rows[("Al Bee ", "T1")].passing_yards == 5


def test_efficiency_counts_non_null_epa(spark):
    plays = spark.createDataFrame([(2025, "pass", 1.0, "q", None, "w"), (2025, "run", 0.0, "q", None, None),
                                   (2025, "pass", -0.5, "q", None, None), (2025, "pass", None, "q", None, None),
                                   (2025, "punt", 3.0, "q", None, None)], PLAYS)
    eff = {(r.role, r.player_id): r for r in role_efficiency(plays).collect()}
    q = eff[("passer", "q")]
    assert (q.plays, q.epa_total, q.positive_plays) == (3, 0.5, 1)
    assert abs(q.success_rate - 1 / 3) < 1e-12
    assert eff[("receiver", "w")].epa_total == 1.0


def test_only_null_epa_gives_null_ratios(spark):
    plays = spark.createDataFrame([(2025, "run", None, None, "r", None)], PLAYS)
    (r,) = role_efficiency(plays).collect()
    assert (r.plays, r.epa_total, r.epa_per_play, r.success_rate) == (0, 0.0, None, None)


def test_primary_role_ties_prefer_rusher_over_receiver(spark):
    plays = spark.createDataFrame([(2025, "run", 0.1, None, "x", None), (2025, "pass", 0.2, "q", None, "x")], PLAYS)
    (r,) = [r for r in primary_role(role_efficiency(plays)).collect() if r.player_id == "x"]
    assert r.role == "rusher"

"""Signings compared over the years; all people and money are made up for the tests."""

import datetime as dt
import random

from capwise.plans import trends

DAY = lambda year, day=5: dt.date(year, 3, day)


def test_trend_looks_past_missing_money_and_the_same_day(spark):
    rows = [("p", 2019, "Al Bee", DAY(2019), "", "X", 2.0, 1.0, 0.5), ("p", 2020, "Al Bee", DAY(2020), "X", "Y", None, 1.0, None),
            ("p", 2021, "Al Bee", DAY(2021), "Y", "Z", 4.0, 1.0, 0.25), ("p", 2021, "Al Bee", DAY(2021), "Y", "Z", 1.0, 1.0, 1.0),
            ("p", 2021, "Al Bee", DAY(2021), "Y", "Z", 1.0, 1.0, 1.0), ("p", 2022, "A Bee", DAY(2022), "Z", "X", 2.0, 1.5, 0.75), (None, 2022, "?", DAY(2022), "", "", 1.0, 1.0, 1.0)]
    valued = spark.createDataFrame(rows, "player_id string, year int, player_name string, signed_date date, old_team string, new_team string, "
                                         "aav_m double, epa_per_play double, value_metric double")
    got = sorted((r.signing_no, r.aav_m, r.prev_value_metric, r.metric_change) for r in trends.value_metric_trend(valued).collect())
    assert got == [(1, 2.0, None, None), (2, None, 0.5, None), (3, 1.0, 0.5, 0.5), (4, 4.0, 0.5, -0.25), (5, 2.0, 0.25, 0.5)]


def test_comparable_signings_equal_a_plain_search(spark):
    rng = random.Random(6)
    signing = lambda year: (rng.choice("abcde"), rng.choice(["QB", "", "WR"]), rng.choice("XY"), rng.choice("XY"), DAY(year, rng.randint(1, 28)),
                            rng.choice([None, 0.0, *(i / 8 for i in range(-4, 9))]), rng.choice([None, 0.0, 1.0, 2.0, 3.0]))
    epa = {}
    fixed = lambda s: (*s[:5], epa.setdefault(s[:5], s[5]), s[6])  # a signing has one EPA, whatever its money lines
    schema = "player_name string, position string, old_team string, new_team string, signed_date date, epa_per_play double, aav_m double"
    targets, earlier = [fixed(signing(2026)) for _ in range(40)], [fixed(signing(rng.randint(2018, 2025))) for _ in range(400)]
    targets.append(("lonely", "K", "X", "Y", DAY(2026), 0.5, 1.0))
    expected = []
    for t in {t[:6] for t in targets if t[5] is not None}:
        comps = {e for e in earlier if e[1] == t[1] and e[5] is not None and (e[6] or 0) > 0}
        best = sorted(comps, key=lambda e: (abs(t[5] - e[5]), -e[4].toordinal(), e[0], e[2], e[3], e[6]))[:5]
        expected += [(*t[:5], n, e[0], e[3], e[4], e[6], abs(t[5] - e[5])) for n, e in enumerate(best, 1)]
    got = trends.comparable_signings(spark.createDataFrame(targets, schema), spark.createDataFrame(earlier, schema))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_realised_value(spark):
    valued = spark.createDataFrame([("p", 2020, "Al", "X", DAY(2020), 2.0, 0.2, 0.1, "solid"), ("p", 2020, "Al", "X", DAY(2020), 0.0, 0.2, None, None),
                                    ("q", 2020, "Bo", "X", DAY(2020), 2.0, 0.2, 0.1, "solid"), (None, 2020, "Cy", "X", DAY(2020), 2.0, None, None, None)],
                                   "player_id string, year int, player_name string, new_team string, signed_date date, aav_m double, epa_per_play double, "
                                   "value_metric double, value_tier string")
    plays = spark.createDataFrame([(2020, "run", -1.0, None, "p", None), (2019, "run", 5.0, None, "q", None)],
                                  "season int, play_type string, epa double, passer_player_id string, rusher_player_id string, receiver_player_id string")
    got = sorted((tuple(r)[4:6] + tuple(r)[9:] for r in trends.realised_contract_value(valued, plays).collect()), key=str)
    assert got == [("p", 0.0, -1.0, None, None, None), ("p", 2.0, -1.0, -0.5, "overpaid", -0.6), ("q", 2.0, None, None, None, None)]

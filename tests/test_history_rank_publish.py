import os

import pyspark.sql.functions as F

from capwise.plans import valuation
from capwise.sources.feed import distinct_signings, flatten_transactions
from capwise.sources.tables import Tables
from tests.test_graph import _power_iteration


def test_history_year_equals_the_month_ranking(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    cols = ["player_name", "signed_date", "old_team", "new_team", "aav_m", "match_score", "match_method",
            "player_id", "epa_per_play", "value_metric", "value_tier"]
    hist = valuation.free_agency_history_job(spark, root).where("year = 2026").select(*cols)
    month = valuation.value_ranking_job(spark, root).select(*cols)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, hist.collect()), key=key) == sorted(map(tuple, month.collect()), key=key)


def test_team_rank_matches_power_iteration(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    s = distinct_signings(flatten_transactions(Tables(spark, root).feed_documents()))
    moves = s.where((F.col("old_team") != "") & (F.col("new_team") != "") & (F.col("old_team") != F.col("new_team")))
    edges = [(r.old_team, r.new_team, r.n) for r in moves.groupBy("old_team", "new_team")
             .agg(F.count(F.lit(1)).alias("n")).collect()]
    exp = _power_iteration(sorted({x for e in edges for x in e[:2]}), edges)
    got = valuation.team_flow_rank_job(spark, root).collect()
    assert {r.team for r in got} == set(exp)
    for r in got:
        assert abs(r.score - exp[r.team]) < 1e-9
    order = sorted(exp, key=lambda t: (-round(exp[t], 12), t))
    assert [r.team for r in sorted(got, key=lambda r: r.rank)] == order

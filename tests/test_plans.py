"""Physical plan checks: no Python in the hot path, no pairwise joins, pushdown."""

import contextlib
import io
import os

import pytest

from capwise.plans import contracts, linking, stats, valuation

BANNED = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    stats.player_season_stats_job, stats.role_efficiency_job, stats.team_season_offense_job,
    stats.season_fallback_job, contracts.monthly_contracts_job, linking.fuzzy_best_match_job,
    linking.near_duplicate_names_job, valuation.top_value_job, valuation.free_agency_history_job,
])
def test_no_python_or_pairwise_joins(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.01")))
    for op in BANNED:
        assert op not in plan, op


def test_filters_reach_the_scans(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    plan = _plan(stats.player_season_stats_job(spark, root))
    assert "EqualTo(season,2025)" in plan and "In(play_type, [pass,run])" in plan
    assert "desc:" not in plan
    plan = _plan(contracts.monthly_contracts_job(spark, root))
    assert "GreaterThanOrEqual(feed_date,2026-03-01)" in plan

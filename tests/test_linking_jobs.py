"""Linking jobs on the sf0.01 tables against an exhaustive Python search."""

import os

import pytest

from capwise.functions.names import name_key
from capwise.plans import contracts, linking, valuation


def keys_of(spark, names):
    """The matching keys of names; test_names.py holds them against literals."""
    frame = spark.createDataFrame([(n,) for n in names], "n string")
    return {r[0] for r in frame.select(name_key("n")).collect()}


def tok(k):
    return " ".join(sorted(k.split(" "))) if k else ""


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def sim(a, b):
    ta, tb = tok(a), tok(b)
    n = len(ta) + len(tb)
    return 0.0 if n == 0 else 200.0 * lcs(ta, tb) / n


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def linked(spark, root):
    return linking.linked_contracts_job(spark, root).collect()


def test_fuzzy_best_match_is_exhaustive_best(spark, root):
    d = {r.name_key: r.player_name for r in linking.name_dictionary_job(spark, root).collect()}
    names = [r.player_name for r in contracts.monthly_contracts_job(spark, root).collect() if r.player_name]
    left = sorted(keys_of(spark, names) - set(d))
    got = {r.name_key: r for r in linking.fuzzy_best_match_job(spark, root).collect()}
    assert set(got) == set(left)
    for a in left:
        best = min(d, key=lambda b: (-sim(a, b), b))
        r = got[a]
        assert (r.best_key, r.stats_name) == (best, d[best])
        assert abs(r.raw_score - sim(a, best)) < 1e-9
        assert r.accepted == (r.score >= 85) and r.method == ("fuzzy" if r.accepted else None)


def test_blocked_match_accepts_the_same_pairs(spark, root):
    import pyspark.sql.functions as F
    from capwise.sources.tables import Tables
    weekly = Tables(spark, root).player_weeks()
    right = sorted(keys_of(spark, [r[0] for r in weekly.where(F.col("player_display_name").isNotNull())
                    .select("player_display_name").distinct().collect()]))
    signings = contracts.distinct_signings_job(spark, root).collect()
    left = sorted(keys_of(spark, [r.player_name for r in signings]) - set(right))
    exp = {}
    for a in left:
        best = min(right, key=lambda b: (-sim(a, b), b))
        if round(sim(a, best)) >= 85 and int(round(sim(a, best))) >= 85:
            exp[a] = best
    got = {r.name_key: r.best_key for r in linking.blocked_fuzzy_match_job(spark, root).collect()}
    assert got == exp


def test_near_duplicates_and_clusters(spark, root):
    from capwise.sources.tables import Tables
    import pyspark.sql.functions as F
    keys = sorted(keys_of(spark, [r[0] for r in Tables(spark, root).player_weeks()
                   .where(F.col("player_display_name").isNotNull()).select("player_display_name").distinct().collect()]))
    exp = {(a, b) for i, a in enumerate(keys) for b in keys[i + 1:] if round(sim(a, b)) >= 85}
    got = {(r.key_a, r.key_b) for r in linking.near_duplicate_names_job(spark, root).collect()}
    assert got == exp
    clusters = {r.name_key: (r.cluster_id, r.cluster_size) for r in linking.name_clusters_job(spark, root).collect()}
    assert len(clusters) == len(set(clusters))
    for a, b in exp:
        assert clusters[a][0] == clusters[b][0]


def test_link_invariants(spark, root, linked):
    n_contracts = contracts.monthly_contracts_job(spark, root).count()
    assert len(linked) == n_contracts
    for r in linked:
        if r.match_method == "exact":
            assert r.match_score == 100
        elif r.match_method == "fuzzy":
            assert 85 <= r.match_score <= 100 and r.player_id is not None
        else:
            assert r.player_id is None and (r.match_score is None or r.match_score < 85)
    summary = valuation.match_summary_job(spark, root).first()
    assert summary.exact + summary.fuzzy + summary.unmatched == summary.total == n_contracts


def test_value_reports(spark, root):
    valued = valuation.value_ranking_job(spark, root).collect()
    hist = valuation.tier_histogram_job(spark, root).collect()
    assert [r.tier for r in hist] == ["overpaid", "fair", "solid", "elite", None, "total"]
    assert sum(r.n for r in hist[:5]) == hist[5].n == len(valued)
    assert valuation.metric_invariant_job(spark, root).count() == 0
    top = valuation.top_value_job(spark, root).collect()
    metrics = sorted((r.value_metric for r in valued if r.value_metric is not None), reverse=True)
    assert [r.value_metric for r in top] == metrics[:10]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))

import numpy as np
from pyspark.sql import functions as F

from capwise.operators.graph import connected_components, pagerank
from capwise.session import Scratch


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "e"), ("g", "h"), ("h", "a")]
    verts = spark.createDataFrame([(v,) for v in "abcdefghij"], "id string")
    comp = {r.id: r.component for r in connected_components(verts, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "g": "a", "h": "a", "d": "d", "e": "d", "f": "d", "i": "i", "j": "j"}


def _power_iteration(nodes, edges, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
        out[idx[s]] += w
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] else 1.0 / n
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * m @ r
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_matches_power_iteration(spark):
    edges = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("A", "C", 1), ("D", "A", 5), ("B", "E", 1)]
    got = {r.node: r.score for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    exp = _power_iteration(sorted({x for e in edges for x in e[:2]}), edges)
    assert set(got) == set(exp)
    for k in exp:
        assert abs(got[k] - exp[k]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-12


def test_a_long_chain_and_repeated_links_form_one_component(spark):
    order = list(np.random.default_rng(5).permutation(200))
    edges = [(int(a), int(b)) for a, b in zip(order, order[1:])] * 2 + [(7, 7)]
    verts = spark.createDataFrame([(i,) for i in range(203)], "id long")
    comp = {r.id: r.component for r in connected_components(verts, spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert comp == {i: 0 if i < 200 else i for i in range(203)}


def test_spark_splits_a_node_with_very_many_links(spark, monkeypatch):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.openCostInBytes": "1m", "spark.sql.files.maxPartitionBytes": "1m",
           "spark.sql.adaptive.coalescePartitions.enabled": "false",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in low}
    plans, save = [], Scratch.save

    def watched(scratch, df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(scratch, df)

    monkeypatch.setattr(Scratch, "save", watched)
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        hub = spark.range(1, 20_000).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
        assert connected_components(spark.range(20_000), hub).where("component = 0").count() == 20_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    joins = [p for p in plans if "SortMergeJoin" in p]
    assert joins and any("SortMergeJoin(skew=true)" in p for p in joins)

import math
import random

import numpy as np
from pyspark.sql import functions as F

from capwise.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, rank int"


def plain(rows, every, top=5, hard=3):
    usable = [(i, label, [math.floor(256 * float(np.float32(c))) for c in v]) for i, label, v, *_ in rows
              if None not in (i, label, v) and all(c is not None and math.isfinite(c) for c in v)]
    out = []
    for anchor, label, a in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in usable if i != anchor)
        for ps, positive, _ in [s for s in scored if s[2] == label][:top]:
            near = [s for s in scored if s[2] != label and 50 * -ps <= 100 * -s[0] <= 95 * -ps]
            out += [(anchor, positive, rank, i, -ps, -ns) for rank, (ns, i, _) in enumerate(near[:hard], 1)]
    return sorted(out)


def mined(spark, rows, every):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted(map(tuple, hard_negatives.mine(frame, F.col("vec_id") % every == 0).collect()))


def test_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 6)
    rng = random.Random(2)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.gauss(0.1, 0.2) for _ in range(8)], "x", 1) for i in range(400)]
    rows += [(400 + i, i % 3, [0.5, 0.25] * 4, None, None) for i in range(60)]  # ties
    rows += [(500, None, [0.1] * 8, "x", 1), (510, 1, None, "x", 1), (None, 1, [0.1] * 8, "x", 1), (520, 1, [math.nan] * 8, "x", 1),
             (530, 1, [0.1, None], "x", 1), (540, 2, [math.inf] * 8, "x", 1), (550, 1, [0.5, 0.5], "x", 1), (560, 2, [], "x", 1), (570, 9, [0.3] * 8, "x", 1)]
    got = mined(spark, rows, 10)
    assert got and got == plain(rows, 10)
    assert mined(spark, [], 10) == []


def test_anchors_are_copied_to_a_few_slots_only(spark, monkeypatch):
    """However many blocks there are; and their copies are never broadcast."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 3)
    monkeypatch.setattr(hard_negatives, "SLOTS_A_CORE", 1)
    rows = [(i, i % 3, [i / 600, 0.5], "x", 1) for i in range(300)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [slot" in plan and "BroadcastHashJoin [slot" not in plan
    assert "pmod(xxhash64(block#" in plan and f", 42), {spark.sparkContext.defaultParallelism})" in plan
    assert sorted(map(tuple, found.collect())) == plain(rows, 50)


def test_packed_products_are_exact():
    rng = np.random.default_rng(1)
    for size in (1, 200, 2 ** 15, 2 ** 24, 2 ** 28):
        a, b = (np.floor(rng.normal(size=(n, 16)) * size) for n in (7, 50))
        exact = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a]
        assert hard_negatives.scores(a, b).tolist() == exact
    huge = np.full((2, 3), 1e30)
    assert hard_negatives.scores(huge, -huge).tolist() == [[-2 ** 63] * 2] * 2

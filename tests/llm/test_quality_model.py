import os

import numpy as np
from pyspark.sql import functions as F

from capwise.llm import quality_model as Q


def test_sum_of_squares_equals_all_pairs():
    rng = np.random.default_rng(1)
    machine = Q.Machine(0.3, rng.normal(size=40), rng.normal(size=(40, 3)))
    number, feature, value = np.repeat([0, 1], [6, 1]), rng.integers(0, 40, 7), rng.normal(size=7)
    got, _ = Q.margins(machine, number, feature, value)
    for text in (0, 1):
        f, x = feature[number == text], value[number == text]
        odds = 0.3 + (machine.weights[f] * x).sum() + sum(
            machine.factors[f[i]] @ machine.factors[f[j]] * x[i] * x[j] for i in range(len(f)) for j in range(i))
        assert abs(got[text] - odds) < 1e-9


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    machine = Q.fit(docs, labels.where(~held), sample=2000)
    rows = Q.score(docs, machine).join(labels.where(held), "doc_id").select("score", "quality").toPandas()
    good, bad = rows.score[rows.quality == 1].values, rows.score[rows.quality == 0].values
    assert (good[:, None] > bad).mean() > 0.95
    assert (good >= 0.3).mean() > 0.97 and (bad < 0.3).mean() > 0.8


def test_odd_rows_have_a_score(spark):
    docs = spark.createDataFrame([(1, None, 0.1), (1, "", 0.1), (None, " \n", 0.1), (2, "x " * 90000, 0.1)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    rows = Q.score(docs, Q.fit(docs, labels)).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert Q.score(docs.limit(0), Q.fit(docs, labels.limit(0))).count() == 0

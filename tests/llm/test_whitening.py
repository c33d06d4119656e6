import math

import numpy as np
import pytest

from capwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def result(spark, rows, top=4):
    return whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), top).collect()


def test_equals_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * [1, 0.9, 0.5, 0.4, 0.2, 0.1]).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0].tolist(), None, None) for i in range(500)]  # one vector, very often
    rows += [(7, vectors[7].tolist(), "x", 1), (2000, None, "x", 1), (2001, [0.1, None] * 3, "x", 1), (2002, [math.inf] * 6, "x", 1), (2003, [math.nan] * 6, "x", 1)]
    got = result(spark, rows)
    x = np.unique(np.floor(256 * vectors.astype(float)), axis=0)
    e, v = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * 801
    signs = {}
    for r in got:
        at = 256 * np.array(next(a for i, a, *_ in rows if i == r.vec_id))
        value = (np.floor(at) - x.mean(0)) @ v[:, -r.component] / e[-r.component] ** 0.5
        sign = signs.setdefault(r.component, 1 if value * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * value, abs=1e-9)
        assert r.explained == pytest.approx(e[-r.component] / e.sum(), rel=1e-9)
        assert r.n == len(x) and r.deviation == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(np.floor(at), x.sum(0)))
        assert r.identity_error < 1e-9


def test_few_directions_and_odd_vectors(spark):
    assert result(spark, []) == [] and result(spark, [(1, [0.5, 0.5], "x", 1)] * 3) == []
    assert result(spark, [(1, [], "x", 1), (2, None, "x", 1)]) == []
    line = result(spark, [(i, [i / 256, 0.0, i / 256], "x", 1) for i in range(5)] + [(9, [2 / 256], "x", 1)])
    assert {r.component for r in line} == {1, 2} and len(line) == 12
    huge = result(spark, [(0, [1e9, 1.0], "x", 1), (1, [-1e9, 2.0], "x", 1)], top=1)
    assert [r.deviation for r in huge] == [None, None] and sorted(abs(r.whitened) for r in huge) == pytest.approx([1, 1])


def test_counts_and_components_equal_a_full_decomposition():
    rng = np.random.default_rng(8)
    for width in (1, 2, 5, 40):
        a = rng.normal(size=(width, width))
        a = a + a.T
        for shift in (*rng.normal(size=5), 0.0):
            assert whitening.eigenvalues_above(a, shift) == (np.linalg.eigvalsh(a) > shift).sum()
        square = a @ a
        values, vectors = np.linalg.eigh(square)
        for k, (value, vector) in enumerate(whitening.leading_components(square, 3), 1):
            assert value == pytest.approx(values[-k], rel=1e-12) and abs(vector @ vectors[:, -k]) == pytest.approx(1, abs=1e-9)
    assert whitening.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1
    equal = np.array([v for _, v in whitening.leading_components(np.eye(5), 4)])
    assert np.allclose(equal @ equal.T, np.eye(4))

"""Whitening against numpy and against plain integer arithmetic, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from creditlab.llm import whitening


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(3)
    for roots in ([5, 3, 3, 3, 0, 0], [7, 7], [2 ** 70, 2 ** 70 - 1, 1], [0], [9]):
        # The exact polynomial of a matrix with these eigenvalues.
        wanted = [1]
        for r in roots:
            wanted = [a - r * b for a, b in zip([0, *wanted], [*wanted, 0])]
        assert whitening.characteristic_polynomial(spark, np.diag(np.array(roots, object))) == wanted
        assert [(r + 2 ** 127) >> 128 for r in whitening.largest_roots(wanted, len(roots))] == roots
    a = rng.integers(-50, 50, (7, 4)).astype(object)
    matrix = a @ a.T  # of rank 4
    got = whitening.characteristic_polynomial(spark, matrix)
    assert got[7] == 1 and got[6] == -np.trace(matrix) and got[:3] == [0, 0, 0]
    found = [r / 2 ** 128 for r in whitening.largest_roots(got, 7)]
    assert np.allclose(found, np.linalg.eigvalsh(matrix.astype(float))[::-1], atol=1e-6)


def test_vectors_for_equal_roots():
    vectors = whitening.null_vectors(np.diag(np.array([4, 9, 9, 9, 1], object)), [9 << 128] * 3 + [4 << 128])
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-15) and np.allclose(abs(vectors[3]), [1, 0, 0, 0, 0], atol=1e-15)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype("f4")
    vectors[200:] = vectors[7]
    rows = [(i, v.tolist(), 0.5) for i, v in enumerate(vectors)]
    rows += [(900, None, 1.0), (901, [float("nan")] * 6, 1.0), (902, [None] * 6, 1.0), (903, [1.0, float("inf")] + [0.0] * 4, 1.0), (904, [1.0], 1.0), (None, [0.0] * 6, 1.0)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double")).collect()
    x = np.floor(np.r_[vectors, np.zeros((1, 6))].astype("f8") * 256).astype("i8")
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * 301 and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    signs = {}
    for r in got:
        own = x[-1 if r.vec_id is None else r.vec_id]
        want = (own - sums / n) @ axes[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, 1 if r.whitened * want > 0 else -1)
        assert abs(r.whitened * sign - want) < 1e-9 and abs(r.explained - values[-r.component] / values.sum()) < 1e-12
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(own, sums))


def test_vectors_that_hardly_vary(spark):
    schema = "vec_id long, embedding array<double>"
    flat = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [3.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.whitened and abs(r.whitened), r.explained) for r in flat) == [
        (1, 1, 1.0, 1.0), (1, 2, None, 0.0), (2, 1, 1.0, 1.0), (2, 2, None, 0.0), (3, 1, 1.0, 1.0), (3, 2, None, 0.0)]
    one = whitening.whiten(spark.createDataFrame([(1, [1e300, -1e300])], schema)).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained) for r in one] == [(1, 1, 0, None, None), (2, 1, 0, None, None)]
    wide = whitening.whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 1.0])], schema)).collect()
    assert {r.deviation for r in wide} == {None} and all(abs(r.identity_error) < 1e-9 for r in wide)
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0

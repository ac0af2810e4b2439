import math

import numpy as np
import pytest

from tidewater.llm import whitening


def spectrum(values, seed=0):
    """A symmetric matrix with these eigenvalues."""
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return (turn * np.array(values, float)) @ turn.T


@pytest.mark.parametrize("values", [
    range(1, 65), [1e6, 1e3, 1, 0.5, 1e-2], [5] * 40, [3], [2, 2, 2, 1, 1, 1] * 6, [9, 8] + [0] * 30,
    [1 + 1e-6 * i for i in range(50)], np.geomspace(1e-7, 1e7, 70), np.random.default_rng(5).uniform(0, 1, 130)])
def test_components_match_a_dense_solver(values):
    matrix = spectrum(list(values))
    want = np.linalg.eigvalsh(matrix)[::-1]
    want = want[want > want[0] * 1e-11][:32]
    got, vectors = whitening.top_components(matrix)
    assert len(got) >= len(want) and got[:len(want)] == pytest.approx(want, abs=want[0] * 1e-13, rel=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(len(got))).max() < 1e-7
    assert np.abs(matrix @ vectors - vectors * got).max() < want[0] * 1e-12


def test_inertia_counts():
    matrix = spectrum([-3, -1, 0.5, 2, 2, 7])
    assert whitening.count_above(whitening.tridiagonal(matrix), np.array([-4, -2, 0, 1, 3, 8])).tolist() == [6, 5, 4, 3, 1, 0]


def test_report_matches_plain_numpy(spark):
    draw = np.random.default_rng(1)
    good = (draw.normal(size=(400, 40)) * np.linspace(0.2, 2, 40) + 0.7).astype("f4")
    good[5] = good[6]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)]
    bad = [None, [], [None] * 40, [math.nan] * 40, [1.0] * 39 + [math.inf], [1.0, 2.0]]
    rows += [(1000 + i, v, "x") for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(3)
    got = whitening.whitening_report(table).collect()
    x = np.floor(good.astype("f8") * 64).astype("i8") + 1_000_000
    n = len(x)
    values, vectors = np.linalg.eigh(np.cov(x.T - x.mean(1).mean(), bias=True))
    white = (x - x.mean(0)) @ (vectors / np.sqrt(values))[:, ::-1][:, :32]
    assert len(got) == n * 32 and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    found = np.zeros((n, 32))
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    assert np.abs(np.abs(found) - np.abs(white)).max() < 1e-7
    exact = {i: int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0)))) for i, row in enumerate(x)}
    assert {r.vec_id: r.deviation for r in got} == exact


def test_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitening_report(table).collect() == []
    assert whitening.whitening_report(table.limit(0)).collect() == []

"""Whitened embeddings against numpy over all rows at once, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from lakeforge.llm.whitening import whiten
from tests.conftest import spark

__all__ = ["spark"]

ROWS = "vec_id long, embedding array<float>, copies string, x string"  # the last two clash with names used inside


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "c", None) for i, v in vectors], ROWS).repartition(3)


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_equals_numpy(spark, by_copies):
    rng = np.random.default_rng(5)
    points = (rng.normal(0, 1, (60, 6)) @ rng.normal(0, 1, (6, 6))).astype(np.float32).tolist()
    rows = [*enumerate(points), *((100 + i, points[0]) for i in range(50)), (None, points[1])]
    odd = [(200, None), (201, [1.0, None, 1.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6)]
    got = whiten(table(spark, rows + odd), by_copies=by_copies).collect()
    assert sorted(str(r.vec_id) for r in got) == sorted(str(i) for i, _ in rows)

    x = np.floor(np.array([v for _, v in rows], np.float64) * 256).astype(int)
    fit = x if by_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    cov = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(cov)
    by_vector = {(i, tuple(v)): row for (i, v), row in zip(rows, x)}
    want = {i: row for (i, _), row in by_vector.items()}
    for r in got:
        row = want[r.vec_id]
        assert (r.n, int(r.deviation)) == (n, int(((n * row - sums) ** 2).sum()))
        expected = (row - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(r.whitened), np.abs(expected))
        assert np.allclose(r.explained, values[::-1][:4] / np.trace(cov))
        assert r.identity_error < 1e-9


def test_vectors_without_components(spark):
    assert whiten(table(spark, [])).count() == 0
    same = whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.vec_id, r.n, int(r.deviation), r.whitened, r.identity_error) for r in sorted(same)] == [
        (1, 1, 0, [], None), (2, 1, 0, [], None)]
    assert len(whiten(table(spark, [(1, []), (2, [])])).collect()) == 2


def test_short_and_huge_vectors(spark):
    got = {r.vec_id: r for r in whiten(table(spark, [(1, [1.0]), (2, [0.0, 2.0]), (3, [3e38, -3e38])])).collect()}
    assert len(got) == 3 and got[3].deviation is None or got[3].deviation > 10**30
    small = {r.vec_id: r for r in whiten(table(spark, [(1, [1.0]), (2, [0.0, 2.0])])).collect()}
    assert int(small[1].deviation) == int(small[2].deviation) == 256**2 + 512**2

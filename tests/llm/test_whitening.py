"""Whitened components against exact sums and a direct solution."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import whitening


@pytest.mark.parametrize("spread", [np.arange(1.0, 21.0), np.repeat([5.0, 5.0 + 1e-9, 1.0, 0.0], 5), np.geomspace(1e-9, 1e3, 20), np.ones(20)])
def test_refined_eigenvectors(spread):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(20, 20)))[0]
    matrix = (turn * spread) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.refined_eigenvectors(matrix)
    size = spread.max()
    assert np.abs(values - np.sort(spread)[::-1]).max() < 1e-14 * size
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * size


def test_whitening_matches_direct_solution(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(300, 6)) * [9, 8, 4, 3, 2, 0.5]).tolist()
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [1e30] * 6)]
    rows = [(i, p) for i, p in enumerate(points)] + [(500 + i, points[0]) for i in range(50)] + [(None, points[1])] + odd
    table = spark.createDataFrame(rows, "id long, c array<float>").select("id", whitening.numbered(F.col("c")).alias("vector"), F.lit(1).alias("n"))
    got = whitening.whiten(table, components=4).toPandas()
    assert len(got) == 351 * 4

    x = np.floor(np.array(points, np.float32).astype(float) * 64).astype(int) + 1_000_000
    x = np.unique(x, axis=0)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    first = np.floor(np.float32(points[0]).astype(float) * 64).astype(int) + 1_000_000
    want = (first - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    mine = got[got.id == 520].sort_values("component")
    assert np.allclose(np.abs(mine.whitened), np.abs(want), atol=1e-8)
    assert np.allclose(mine.explained, values[::-1][:4] / values.sum())
    assert set(got.n) == {len(x)} and got.identity_error.max() < 1e-9
    assert set(mine.deviation) == {sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(first, x.sum(axis=0)))}


def test_odd_tables(spark):
    frame = lambda rows: spark.createDataFrame(rows, "id long, vector array<int>")
    assert whitening.whiten(frame([])).count() == 0
    assert whitening.whiten(frame([(1, None), (2, [])])).count() == 0
    alone = whitening.whiten(frame([(1, [3, 4])])).collect()
    assert [(r.component, r.n, r.deviation, r.whitened, r.identity_error) for r in alone] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)]
    uneven = whitening.whiten(frame([(1, [3, 4]), (2, [5]), (3, [7, 7])])).collect()
    assert len(uneven) == 6 and all(math.isfinite(r.whitened) for r in uneven)
    far = whitening.whiten(frame([(1, [-(2**31)]), (2, [2**31 - 1])] + [(3 + i, [i]) for i in range(9)])).where("id = 1").first()
    assert far.deviation is None or far.deviation > 0

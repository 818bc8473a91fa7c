"""Whitened vectors against numpy. All vectors are made up for the tests."""

import numpy as np

from wxlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, row int"


def test_coordinates_agree_with_numpy(spark):
    rng = np.random.default_rng(7)
    made = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    made[250:] = made[0]
    rows = [(i % 290, v.tolist(), "clash", 1) for i, v in enumerate(made)]
    odd = [(900, None, "x", 1), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x", 1), (902, [float("nan")] * 6, "x", 1), (903, [float("-inf")] * 6, "x", 1)]
    got = whitening.whitened(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), components=3).toPandas()
    assert len(got) == 900 and set(got.vec_id) == {r[0] for r in rows} and set(got.component) == {1, 2, 3}
    x = np.floor(made.astype(float) * 256)
    fit = np.unique(x, axis=0)
    variance, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ directions[:, ::-1][:, :3] / np.sqrt(variance[::-1][:3])
    for k, part in got.groupby("component"):
        column, found = np.sort(want[:, k - 1]), np.sort(part.whitened)
        assert np.allclose(column, found) or np.allclose(-column[::-1], found)
        assert np.allclose(part.explained, variance[::-1][k - 1] / variance.sum())
        assert sorted(map(int, part.deviation)) == sorted(map(int, ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)))
    assert set(got.n) == {len(fit)} and got.identity_error.max() < 1e-9


def test_what_does_not_vary_has_no_component(spark):
    flat = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert whitening.whitened(flat).select("component").distinct().count() == 1
    assert whitening.whitened(flat.limit(1)).isEmpty()
    assert whitening.whitened(flat.limit(0)).isEmpty()

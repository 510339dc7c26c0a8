"""Several k-means runs at once, on made-up points."""

import numpy as np

from kiln.operators.clustering import best_clusterings, matrices, silhouettes


def test_all_runs_share_their_passes(spark, monkeypatch):
    rng = np.random.default_rng(3)
    middles = np.array([[0.0, 0.0], [9.0, 0.0], [0.0, 9.0]])
    x = np.vstack([m + rng.normal(size=(60, 2)) for m in middles])
    rows = matrices(spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double").repartition(5), ["a", "b"])
    passes, reduce = [], type(rows).treeReduce
    monkeypatch.setattr("pyspark.RDD.treeReduce", lambda self, *a, **b: passes.append(1) or reduce(self, *a, **b))
    found = best_clusterings(rows, x, (2, 3), restarts=10, max_steps=25)
    assert len(passes) <= 25

    group = np.repeat([0, 1, 2], 60)
    means = np.array([x[group == g].mean(axis=0) for g in range(3)])
    assert np.allclose(sorted(found[3].centres.tolist()), sorted(means.tolist()))
    assert np.isclose(found[3].inertia, ((x - means[group]) ** 2).sum()) and found[3].sizes.tolist() == [60, 60, 60]
    assert found[2].inertia > found[3].inertia

    gaps = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    to = np.array([gaps[:, group == g].sum(axis=1) for g in range(3)]).T
    own = to[np.arange(180), group] / 59
    other = np.where(np.eye(3)[group] > 0, np.inf, to / 60).min(axis=1)
    got = silhouettes(rows, x, [found[2], found[3]])
    assert np.isclose(got[1], ((other - own) / np.maximum(own, other)).mean()) and got[0] < got[1]


def test_equal_points_and_more_clusters_than_points(spark):
    rows = matrices(spark.createDataFrame([(1.0,)] * 6 + [(2.0,)], "a double"), ["a"])
    sample = np.array([[1.0]] * 6 + [[2.0]])
    found = best_clusterings(rows, sample, (2, 3), restarts=2)
    assert found[2].inertia == found[3].inertia == 0
    assert np.allclose(silhouettes(rows, sample, [found[2]]), 6 / 7)

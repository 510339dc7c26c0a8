import numpy as np

from kiln.operators.neighbors import _nearest, knn_join


def _brute(X, ids, k, exclude_self, null_aware=False):
    out = {}
    D = X.shape[1]
    for a in range(len(X)):
        cands = []
        for b in range(len(X)):
            if exclude_self and ids[a] == ids[b]:
                continue
            both = ~np.isnan(X[a]) & ~np.isnan(X[b])
            m = both.sum()
            if null_aware:
                if m == 0:
                    continue
                d = np.sqrt(D / m * ((X[a, both] - X[b, both]) ** 2).sum())
            else:
                d = np.sqrt(((X[a] - X[b]) ** 2).sum())
            cands.append((d, ids[b]))
        cands.sort()
        out[ids[a]] = cands[:k]
    return out


def _run(spark, X, k, exclude_self, null_aware=False, rows_per_box=4):
    ids = list(range(100, 100 + len(X)))
    rows = [(i, *[None if np.isnan(v) else float(v) for v in x]) for i, x in zip(ids, X)]
    cols = [f"f{j}" for j in range(X.shape[1])]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in cols))
    got = knn_join(df, df, "id", "id", cols, k, exclude_self=exclude_self, null_aware=null_aware,
                   rows_per_box=rows_per_box).collect()
    want = _brute(X, ids, k, exclude_self, null_aware)
    by = {}
    for r in got:
        by.setdefault(r.id, []).append((r.rank, r.distance))
    for q, cands in want.items():
        g = sorted(by.get(q, []))
        assert len(g) == len(cands), (q, g, cands)
        for (_, gd), (wd, _) in zip(g, cands):
            assert abs(gd - wd) < 1e-9


def test_knn_matches_brute_force_with_duplicates_and_outliers(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(120, 4))
    X[5] = X[6]  # an exact duplicate row
    X[7] = [25, -30, 40, 1]  # a far outlier
    _run(spark, X, 5, exclude_self=True)
    _run(spark, X, 3, exclude_self=False)


def test_knn_null_aware_distance(spark):
    rng = np.random.default_rng(4)
    X = rng.normal(size=(80, 3))
    X[rng.random(X.shape) < 0.1] = np.nan
    _run(spark, X, 4, exclude_self=True, null_aware=True)


def test_knn_counts_repeated_rows_and_bounds_a_shared_point(spark):
    rows = [(i % 40, 1.0, 1.0, float(i % 40)) for i in range(200)] + [(100 + i, float(i), 3.0, 5.0) for i in range(20)]
    df = spark.createDataFrame(rows, "id long, a double, b double, y double")
    ask = spark.createDataFrame([(1, 1.0, 1.0), (2, 1.0, 1.0), (3, None, 2.0)], "q long, a double, b double")
    got = knn_join(ask, df, "q", "id", ["a", "b"], 7, carry="y", rows_per_box=8).collect()
    for q in (1, 2):
        assert [r.id for r in sorted((r for r in got if r.q == q), key=lambda r: r["rank"])] == [0] * 5 + [1] * 2
    assert {r.q for r in got} == {1, 2} and all(r.y == r.id for r in got)


def test_knn_values_survive_many_boxes(spark):
    rng = np.random.default_rng(5)
    rows = [(i, *map(float, x), None if i % 3 else float(i)) for i, x in enumerate(rng.normal(size=(300, 2)))]
    df = spark.createDataFrame(rows, "id long, a double, b double, y double")
    got = knn_join(df, df.withColumnRenamed("id", "near"), "id", "near", ["a", "b"], 20, carry="y", rows_per_box=30).collect()
    assert len(got) == 6000 and all(r.y == (None if r.near % 3 else r.near) for r in got)


def test_rows_beyond_the_known_reach_are_not_returned():
    x = np.arange(10.0)[:, None]
    reach = np.array([1.0, np.inf])
    found = [(int(a), int(b)) for i, j, _ in _nearest(np.array([[4.0], [4.0]]), x, reach, 4, False) for a, b in zip(i, j)]
    assert found == [(0, 4), (0, 3), (0, 5), (1, 4), (1, 3), (1, 5), (1, 2)]

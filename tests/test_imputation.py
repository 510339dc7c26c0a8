import os

import numpy as np

from kiln.plans.turbine import FEATURES
from kiln.plans.turbine_models import knn_fill, turbine_knn_impute


def test_fill_from_nearest_donors(spark):
    rows = [(1, 1.0, 10.0), (2, 2.0, 20.0), (3, 9.0, 90.0), (4, 1.5, None)]
    df = spark.createDataFrame(rows, "reading_id long, a double, b double")
    got = {r.reading_id: r.b for r in knn_fill(df, df, ["a", "b"], 2).collect()}
    assert got == {1: 10.0, 2: 20.0, 3: 90.0, 4: 15.0}


def test_imputation_equals_brute_force_with_repeated_readings(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    cols = FEATURES + ["co"]
    raw = spark.read.parquet(f"{base}/turbine_readings.parquet").select("reading_id", *cols).toPandas().sort_values("reading_id")
    ids, x = raw["reading_id"].to_numpy(), raw[cols].to_numpy(float)
    x[x[:, -1] == -1, -1] = np.nan
    want = x.copy()
    for i, c in zip(*np.nonzero(np.isnan(x))):
        known = ~np.isnan(x) & ~np.isnan(x[i])
        gap = np.where(known, x - x[i], 0)
        with np.errstate(divide="ignore"):
            d = np.sqrt(len(cols) / known.sum(axis=1) * (gap ** 2).sum(axis=1))
        ok = ~np.isnan(x[:, c]) & known.any(axis=1)
        near = np.lexsort((ids[ok], d[ok]))[:5]
        want[i, c] = x[ok, c][near].mean()
    got = turbine_knn_impute(spark, base).toPandas().sort_values("reading_id")
    assert np.array_equal(got["reading_id"], ids)
    order = lambda a: a[np.lexsort((*a.T[::-1], ids))]
    assert np.allclose(order(got[cols].to_numpy(float)), order(want), atol=1e-9)

"""Forests of a parameter search read from the largest one, on made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from kiln.operators import selection
from kiln.operators.models import fit_model


def rows(spark, n=400):
    df = spark.range(n).select(F.col("id"), F.rand(1).alias("a"), F.rand(2).alias("b"), (F.col("id") % 3).cast("int").alias("fold"))
    return df.withColumn("label", 3 * F.col("a") + F.when(F.col("b") > 0.5, 1.0).otherwise(0.0)).persist()


def test_whole_and_smaller_forests_predict_as_fitted_ones(spark):
    df = rows(spark)
    fitted = fit_model("regressor", "random_forest", df, ["a", "b"], "label", "id", trees=6, max_depth=5)
    forest = fitted.model.stages[-1]
    trees = selection.grown_trees(forest)
    want = fitted.transform(df).toPandas()
    x = want[["a", "b"]].to_numpy()
    got = selection.smaller_forests(trees, x, [(6, 5), (1, 5), (6, 0)])
    assert np.allclose(got[:, 0], want["prediction"])
    assert np.allclose(got[:5, 1], [forest.trees[0].predict(v) for v in _vectors(x[:5])])
    assert np.ptp(got[:, 2]) < 1e-12 and abs(got[0, 2] - want["label"].mean()) < 0.3


def _vectors(x):
    from pyspark.ml.linalg import Vectors
    return [Vectors.dense(v) for v in x]


def test_search_fits_once_for_all_sizes_of_a_forest(spark, monkeypatch):
    fits = []
    monkeypatch.setattr(selection, "fit_model", lambda *a, **b: fits.append(b) or fit_model(*a, **b))
    settings = selection.grid({"trees": [2, 5], "max_depth": [1, 6], "min_leaf": [1, 4], "subset": ["all"]})
    res = selection.forest_cv_scores(rows(spark), "fold", 3, ["a", "b"], "label", "id", settings)
    assert len(fits) == 2 * 3 and [{k: r[k] for k in s} for r, s in zip(res, settings)] == settings
    assert all(len(r["folds"]) == 3 for r in res)
    assert min(r["mean"] for r in res if r["max_depth"] == 6) > max(r["mean"] for r in res if r["max_depth"] == 1)

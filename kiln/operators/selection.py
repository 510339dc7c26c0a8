"""Model selection: leaderboards, fold loops and parameter searches.

Each fold or setting is an independent Spark job; they are submitted from a small
thread pool so the cluster runs several fits at once (Spark schedules concurrent jobs
from one session fairly). Inputs are persisted once and reused by every fit.
"""

from __future__ import annotations

import itertools
import math
import random
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.metrics import classification_metrics, regression_metrics
from kiln.operators.models import fit_model
from kiln.session import shared_dir, training_rows


def run_parallel(tasks: Sequence[Callable], parallelism: int = 4) -> list:
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda t: t(), tasks))


def evaluate(kind: str, name: str, train: DataFrame, test: DataFrame, features, label: str, key: str,
             classes=(0.0, 1.0), positive=1.0, **params) -> dict:
    """Fit on ``train``, score ``test``; returns metrics with fit and predict wall times."""
    m = fit_model(kind, name, train, features, label, key, classes, **params)
    t0 = time.perf_counter()
    out_df = m.transform(test)
    pred = out_df.select(label, "prediction", *(["p1"] if "p1" in out_df.columns else [])).persist()
    pred.count()
    secs = time.perf_counter() - t0
    if kind == "classifier":
        out = classification_metrics(pred, label, "prediction", list(classes), positive)
    else:
        out = regression_metrics(pred, label, "prediction")
    pred.unpersist()
    out.update({"model": name, "fit_seconds": max(m.fit_seconds, 1e-6), "predict_seconds": max(secs, 1e-6)})
    return out


def grid(spec: dict) -> list[dict]:
    keys = list(spec)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[spec[k] for k in keys])]


def sample_settings(spec: dict, n: int, seed: int) -> list[dict]:
    """A seeded sample of n settings from the grid (all of it when the grid is smaller)."""
    full = grid(spec)
    if len(full) <= n:
        return full
    return random.Random(seed).sample(full, n)


NODES = """treeID int, nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int,
           split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def grown_trees(model) -> list[tuple[np.ndarray, ...]]:
    """Each tree of a fitted forest as arrays over its nodes: feature, threshold, left and right child (itself for a leaf) and mean target."""
    folder = shared_dir(SparkSession.active(), f"forests/{uuid.uuid4().hex}")
    model.write().save(folder)
    nodes = SparkSession.active().read.schema(NODES).parquet(f"{folder}/data").select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.prediction",
        F.col("nodeData.split.featureIndex").alias("feature"), F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"))
    trees = []
    for _, t in nodes.toPandas().sort_values(["treeID", "id"]).groupby("treeID"):
        own, leaf = t["id"].to_numpy(), t["leftChild"].to_numpy() < 0
        trees.append((np.where(leaf, 0, t["feature"]), np.where(leaf, 0.0, t["threshold"]), np.where(leaf, own, t["leftChild"]),
                      np.where(leaf, own, t["rightChild"]), t["prediction"].to_numpy()))
    return trees


def smaller_forests(trees: list[tuple[np.ndarray, ...]], x: np.ndarray, sizes: list[tuple[int, int]]) -> np.ndarray:
    """Predictions for the rows of ``x`` of the forests of the first ``n`` trees, cut at depth ``d``, for each ``(n, d)`` of ``sizes``."""
    out, rows = np.zeros((len(x), len(sizes))), np.arange(len(x))
    for i, (feature, threshold, left, right, mean) in enumerate(trees):
        node = np.zeros(len(x), dtype=int)
        for depth in range(max(d for _, d in sizes) + 1):
            for j, (n, d) in enumerate(sizes):
                if d == depth and i < n:
                    out[:, j] += mean[node] / n
            node = np.where(x[rows, feature[node]] <= threshold[node], left[node], right[node])
    return out


def forest_cv_scores(data: DataFrame, fold_col: str, k: int, features, label: str, key: str, settings: list[dict],
                     parallelism: int = 4) -> list[dict]:
    """``cv_scores`` (r2) of regression forests over ``trees``, ``max_depth``, ``min_leaf`` and ``subset``, with few fits.

    Trees grow level by level and on their own, so the largest forest of a fold, ``min_leaf`` and ``subset`` holds every smaller one:
    its first trees, cut at a lower depth. One fit and one pass over the held-out rows serve them all.
    """
    data = training_rows(data)
    groups: dict[tuple, list[int]] = {}
    for i, s in enumerate(settings):
        groups.setdefault((s["min_leaf"], s["subset"]), []).append(i)

    def one(fold: int, kind: tuple, members: list[int]) -> list[tuple]:
        sizes = [(settings[i]["trees"], settings[i]["max_depth"]) for i in members]
        largest = dict(zip(("trees", "max_depth"), map(max, zip(*sizes))), min_leaf=kind[0], subset=kind[1])
        fitted = fit_model("regressor", "random_forest", data.where(F.col(fold_col) != fold), features, label, key, **largest)
        trees = grown_trees(fitted.model.stages[-1])

        @F.pandas_udf("array<double>")
        def predicted(*columns: pd.Series) -> pd.Series:
            return pd.Series(list(smaller_forests(trees, np.column_stack([c.to_numpy(float) for c in columns]), sizes)), dtype=object)

        held = data.where(F.col(fold_col) == fold).select(F.col(label).alias("_y"), predicted(*features).alias("_p"))
        r = held.agg(F.var_pop("_y"), *[F.avg((F.col("_y") - F.col("_p")[j]) ** 2) for j in range(len(sizes))]).first()
        return [(i, fold, 1 - mse / r[0] if r[0] else None) for i, mse in zip(members, r[1:])]

    done = run_parallel([lambda f=f, g=g: one(f, *g) for g in groups.items() for f in range(k)], parallelism)
    data.unpersist()
    scores = {(i, fold): r2 for part in done for i, fold, r2 in part}
    return ranked_scores(settings, [[scores[i, f] for f in range(k)] for i in range(len(settings))])


def cv_scores(kind: str, name: str, data: DataFrame, fold_col: str, k: int, features, label: str, key: str,
              settings: list[dict], score: str, classes=(0.0, 1.0), positive=1.0, parallelism: int = 4) -> list[dict]:
    """Mean and population std of ``score`` over k folds for every setting."""
    data = training_rows(data)
    tasks = []
    for s in settings:
        for f in range(k):
            def task(s=s, f=f):
                tr = data.where(F.col(fold_col) != f)
                te = data.where(F.col(fold_col) == f)
                return evaluate(kind, name, tr, te, features, label, key, classes, positive, **s)[score]
            tasks.append(task)
    res = run_parallel(tasks, parallelism)
    return ranked_scores(settings, [res[i * k:(i + 1) * k] for i in range(len(settings))])


def ranked_scores(settings: list[dict], folds: list[list]) -> list[dict]:
    """Every setting with its fold scores, their mean and population deviation, and its rank by the mean."""
    out = []
    for s, scores in zip(settings, folds):
        vals = [v for v in scores if v is not None]
        mean = sum(vals) / len(vals) if vals else None
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals)) if vals else None
        out.append({**s, "mean": mean, "std": std, "folds": scores})
    for o in out:
        better = [o2 for o2 in out if o2["mean"] is not None and o["mean"] is not None and o2["mean"] > o["mean"]]
        o["rank"] = 1 + len(better)
    return out

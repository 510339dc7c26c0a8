"""Model families behind one interface: ``fit_model(kind, name, train, features, label)``.

Most families are MLlib estimators. k-nearest neighbours uses the exact grid kNN join,
the ridge classifier is a ridge regression on +-1 targets, AdaBoost is rounds of
weighted depth-one trees, and kernel regression uses random Fourier features with a
linear model (a stand-in for an exact kernel machine). Every fitted model exposes
``transform(df)`` returning ``prediction`` (and ``p1``, the positive-class probability,
for binary classifiers that have one).
"""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.neighbors import knn_join, knn_mean, knn_vote

CLASSIFIERS = ["logistic_regression", "linear_svm", "ridge_classifier", "decision_tree", "random_forest",
               "extra_trees", "gradient_boosting", "adaboost", "knn", "naive_bayes"]
REGRESSORS = ["linear", "decision_tree", "random_forest", "extra_trees", "gradient_boosting", "knn", "kernel"]


class Fitted:
    """A fitted model: ``transform(df)`` adds ``prediction`` (and ``p1`` where defined)."""

    def __init__(self, fn, fit_seconds: float, model=None):
        self._fn = fn
        self.fit_seconds = fit_seconds
        self.model = model

    def transform(self, df: DataFrame) -> DataFrame:
        return self._fn(df)


def with_class_weights(train: DataFrame, label: str) -> DataFrame:
    """``train`` with ``_weight``, by which all classes weigh the same in total."""
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    even = sum(counts.values()) / max(len(counts), 1)
    return train.withColumn("_weight", F.coalesce(*[F.when(F.col(label) == c, even / n) for c, n in counts.items()], F.lit(1.0)))


def _assembled(features: Sequence[str]):
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def _mllib(est, train: DataFrame, features, label: str, binary: bool) -> Fitted:
    pipe = Pipeline(stages=[_assembled(features), est.setFeaturesCol("features").setLabelCol(label)])
    t0 = time.perf_counter()
    model = pipe.fit(train)
    secs = time.perf_counter() - t0

    def apply(df):
        out = model.transform(df)
        if binary and "probability" in out.columns:
            out = out.withColumn("p1", vector_to_array("probability")[1])
        return out.drop("features", "rawPrediction", "probability")
    return Fitted(apply, secs, model)


def _ridge_classifier(train, features, label, classes, reg=1.0) -> Fitted:
    """Ridge regression on +-1 targets per class; the class with the largest score wins."""
    t0 = time.perf_counter()
    asm = _assembled(features)
    data = asm.transform(train).persist()
    n = data.count()
    models = {}
    for c in classes:
        t = data.withColumn("_t", F.when(F.col(label) == c, 1.0).otherwise(-1.0))
        models[c] = LinearRegression(featuresCol="features", labelCol="_t", regParam=reg / max(n, 1),
                                     elasticNetParam=0.0).fit(t)
    secs = time.perf_counter() - t0

    def apply(df):
        out = asm.transform(df)
        for c, m in models.items():
            out = m.setPredictionCol(f"_s{int(c)}").transform(out)
        if len(classes) == 2:
            pred = F.when(F.col(f"_s{int(classes[1])}") > 0, float(classes[1])).otherwise(float(classes[0]))
        else:
            best = F.greatest(*[F.col(f"_s{int(c)}") for c in classes])
            pred = F.coalesce(*[F.when(F.col(f"_s{int(c)}") == best, float(c)) for c in classes])
        return out.withColumn("prediction", pred).drop("features", *[f"_s{int(c)}" for c in classes])
    return Fitted(apply, secs, models)


def _stump(model, features):
    """A depth-one tree as a column expression (feature <= threshold -> left prediction)."""
    root = model._java_obj.rootNode()
    if not hasattr(root, "split") or root.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(root.prediction()))
    split = root.split()
    col = F.col(features[split.featureIndex()])
    return F.when(col <= F.lit(float(split.threshold())), float(root.leftChild().prediction())).otherwise(
        float(root.rightChild().prediction()))


def _adaboost(train, features, label, classes, rounds=50, seed=42) -> Fitted:
    """Multi-class AdaBoost (SAMME) with depth-one trees; row weights live in a column.

    Each fitted stump is turned into a column expression, so reweighting and prediction
    are plain projections instead of a chain of model transforms.
    """
    t0 = time.perf_counter()
    K = len(classes)
    n = train.count()
    asm = _assembled(features)
    base = asm.transform(train).select(*features, "features", F.col(label).alias("_y")).persist()
    stumps, log_z = [], 0.0
    for i in range(rounds):
        # row weights from the rounds so far, as one expression over the cached base rows
        logw = F.lit(-math.log(n) - log_z)
        for e, a in stumps:
            logw = logw + F.when(e != F.col("_y"), a).otherwise(0.0)
        data = base.withColumn("_w", F.exp(logw))
        tree = DecisionTreeClassifier(featuresCol="features", labelCol="_y", weightCol="_w", maxDepth=1, seed=seed + i)
        expr = _stump(tree.fit(data), features)
        miss = expr != F.col("_y")
        err = data.agg((F.sum(F.when(miss, F.col("_w")).otherwise(0.0)) / F.sum("_w")).alias("e")).first()["e"]
        err = min(max(err, 1e-10), 1 - 1e-10)
        alpha = math.log((1 - err) / err) + math.log(K - 1)
        if alpha <= 0:
            break
        stumps.append((expr, alpha))
        log_z += math.log((1 - err) + err * math.exp(alpha))
    base.unpersist()
    secs = time.perf_counter() - t0

    def apply(df):
        votes = {c: sum((F.when(e == float(c), a).otherwise(0.0) for e, a in stumps), F.lit(0.0)) for c in classes}
        best = F.greatest(*votes.values()) if len(votes) > 1 else list(votes.values())[0]
        pred = F.coalesce(*[F.when(v == best, float(c)) for c, v in votes.items()])
        res = df.withColumn("prediction", pred)
        if K == 2:
            tot = sum(a for _, a in stumps) or 1.0
            res = res.withColumn("p1", votes[classes[1]] / tot)
        return res
    return Fitted(apply, secs, stumps)


def _knn(train, features, label, k, key, classify: bool, weights="uniform", metric="euclidean") -> Fitted:
    t0 = time.perf_counter()
    data = train.select(key, *features, label).persist()
    data.count()
    secs = time.perf_counter() - t0

    def apply(df):
        q = df.select(key, *features)
        nb = knn_join(q, data.withColumnRenamed(key, "_did"), key, "_did", features, k, metric=metric)
        lab = data.select(F.col(key).alias("_did"), F.col(label))
        if classify:
            p = knn_vote(nb, lab, key, "_did", label, k, weights)
            share = (nb.join(lab, "_did").groupBy(key).agg(F.avg(F.col(label).cast("double")).alias("p1")))
            p = p.join(share, key, "left")
        else:
            p = knn_mean(nb, lab, key, "_did", label, k, weights)
        return df.join(p, key, "left")
    return Fitted(apply, secs, data)


def _rff(features, dim: int, gamma: float, seed: int):
    rng = np.random.default_rng(seed)
    W = rng.normal(scale=math.sqrt(2 * gamma), size=(dim, len(features)))
    b = rng.uniform(0, 2 * math.pi, size=dim)
    scale = math.sqrt(2.0 / dim)
    cols = []
    for j in range(dim):
        lin = sum((F.col(c) * float(W[j, i]) for i, c in enumerate(features)), F.lit(float(b[j])))
        cols.append((F.cos(lin) * scale).alias(f"_rff{j}"))
    return cols


def _kernel(train, features, label, dim=200, gamma=None, seed=42, reg=0.01) -> Fitted:
    """Ridge regression on random Fourier features of an RBF kernel, target centred and scaled."""
    gamma = gamma if gamma is not None else 1.0 / max(len(features), 1)
    cols = _rff(features, dim, gamma, seed)
    names = [f"_rff{j}" for j in range(dim)]
    t0 = time.perf_counter()
    st = train.agg(F.avg(label).alias("m"), F.stddev_pop(label).alias("s")).first()
    ym, ys = st["m"], st["s"] or 1.0
    lr = LinearRegression(featuresCol="features", labelCol="_z", regParam=reg, elasticNetParam=0.0,
                          standardization=False)
    pipe = Pipeline(stages=[_assembled(names), lr])
    model = pipe.fit(train.select("*", *cols).withColumn("_z", (F.col(label) - ym) / ys))
    secs = time.perf_counter() - t0

    def apply(df):
        out = model.transform(df.select("*", *cols))
        return out.withColumn("prediction", F.col("prediction") * ys + ym).drop("features", *names)
    return Fitted(apply, secs, model)


def fit_model(kind: str, name: str, train: DataFrame, features: Sequence[str], label: str = "label",
              key: str = "id", classes: Sequence = (0.0, 1.0), seed: int = 42, **params) -> Fitted:
    """Fit model family ``name`` ('classifier' or 'regressor') on ``train``."""
    features = list(features)
    binary = len(classes) == 2
    if kind == "classifier":
        if name == "logistic_regression":
            return _mllib(LogisticRegression(maxIter=100, regParam=params.get("reg", 0.0)), train, features, label, binary)
        if name == "linear_svm":
            svc = LinearSVC(maxIter=100, regParam=params.get("reg", 0.0))
            return _mllib(svc if binary else OneVsRest(classifier=svc), train, features, label, False)
        if name == "ridge_classifier":
            return _ridge_classifier(train, features, label, list(classes))
        if name == "decision_tree":
            return _mllib(DecisionTreeClassifier(maxDepth=params.get("max_depth", 10), seed=seed), train, features, label, binary)
        if name == "random_forest":
            forest = RandomForestClassifier(numTrees=params.get("trees", 100), maxDepth=params.get("max_depth", 12),
                                            minInstancesPerNode=params.get("min_leaf", 1), seed=seed)
            if params.get("balanced"):
                train, forest = with_class_weights(train, label), forest.setWeightCol("_weight")
            return _mllib(forest, train, features, label, binary)
        if name == "extra_trees":
            return _mllib(RandomForestClassifier(numTrees=params.get("trees", 100), maxDepth=params.get("max_depth", 12),
                                                 bootstrap=False, featureSubsetStrategy="sqrt", seed=seed),
                          train, features, label, binary)
        if name == "gradient_boosting":
            return _mllib(GBTClassifier(maxIter=params.get("trees", 30), maxDepth=params.get("max_depth", 4),
                                        stepSize=params.get("step", 0.3), seed=seed), train, features, label, binary)
        if name == "adaboost":
            return _adaboost(train, features, label, list(classes), params.get("rounds", 50), seed)
        if name == "knn":
            return _knn(train, features, label, params.get("k", 5), key, True, params.get("weights", "uniform"),
                        params.get("metric", "euclidean"))
        if name == "naive_bayes":
            return _mllib(NaiveBayes(modelType="gaussian"), train, features, label, binary)
        if name == "mlp":
            mlp = MultilayerPerceptronClassifier(layers=[len(features), params.get("hidden", 256), len(classes)],
                                                 maxIter=params.get("max_iter", 200), seed=seed)
            return _mllib(mlp, train, features, label, binary)
    else:
        if name == "linear":
            return _mllib(LinearRegression(regParam=params.get("reg", 0.0)), train, features, label, False)
        if name == "decision_tree":
            return _mllib(DecisionTreeRegressor(maxDepth=params.get("max_depth", 10), seed=seed), train, features, label, False)
        if name == "random_forest":
            return _mllib(RandomForestRegressor(numTrees=params.get("trees", 100), maxDepth=params.get("max_depth", 12),
                                                minInstancesPerNode=params.get("min_leaf", 1),
                                                featureSubsetStrategy=params.get("subset", "auto"), seed=seed),
                          train, features, label, False)
        if name == "extra_trees":
            return _mllib(RandomForestRegressor(numTrees=params.get("trees", 100), maxDepth=params.get("max_depth", 12),
                                                minInstancesPerNode=params.get("min_leaf", 1), bootstrap=False,
                                                featureSubsetStrategy="onethird", seed=seed), train, features, label, False)
        if name == "gradient_boosting":
            return _mllib(GBTRegressor(maxIter=params.get("trees", 30), maxDepth=params.get("max_depth", 4),
                                       stepSize=params.get("step", 0.3), seed=seed), train, features, label, False)
        if name == "knn":
            return _knn(train, features, label, params.get("k", 5), key, False, params.get("weights", "uniform"))
        if name == "kernel":
            return _kernel(train, features, label, seed=seed)
    raise ValueError(f"unknown {kind} {name}")

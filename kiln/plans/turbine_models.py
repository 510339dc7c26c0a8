"""Turbine emission models: the NOx model behind the stream scorer, and the CO regression job.

Every fitted statistic (imputation means, fences, scaling, vocabularies of settings)
comes from training rows only; splits and folds are seeded hashes of ``reading_id``.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.numeric import parse_decimal, repair_numeric, sentinel_to_null
from kiln.operators import profiling as prof
from kiln.operators.metrics import regression_metrics
from kiln.operators.models import fit_model
from kiln.operators.neighbors import knn_join
from kiln.operators.sampling import random_split
from kiln.operators.selection import evaluate, forest_cv_scores, run_parallel, sample_settings
from kiln.operators.stats import literal_rows
from kiln.plans.fruit import pca_fit, standardize
from kiln.plans.turbine import FEATURES, readings, turbine_prune_correlated
from kiln.session import shared_dir, short_plan, training_rows

NOX_FEATURES = FEATURES + ["co"]
METRIC_COLUMNS = "n_train bigint, n_test bigint, mse double, rmse double, mae double, r2 double, explained_variance double"


# ---- NOx model ----------------------------------------------------------------------------

def nox_training_rows(df: DataFrame) -> DataFrame:
    """Distinct readings with a numeric NOx label; co = -1 becomes unknown."""
    d = df.dropDuplicates(["reading_id"]).withColumn("label", parse_decimal("nox")).where(F.col("label").isNotNull())
    return d.withColumn("co", sentinel_to_null("co", -1.0))


def nox_pipeline() -> Pipeline:
    """Mean imputation fitted on training rows, then a random forest."""
    imp = Imputer(inputCols=NOX_FEATURES, outputCols=[f"{c}_f" for c in NOX_FEATURES], strategy="mean")
    asm = VectorAssembler(inputCols=[f"{c}_f" for c in NOX_FEATURES], outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=60, maxDepth=10, seed=7)
    return Pipeline(stages=[imp, asm, forest])


def fit_nox_model(spark: SparkSession, base: str, seed: int = 42):
    rows = random_split(nox_training_rows(readings(spark, base)), "reading_id", 0.2, seed)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = nox_pipeline().fit(train)
    pred = model.transform(test)
    m = regression_metrics(pred, "label", "prediction")
    n_train = train.count()
    return model, n_train, m


def save_model(spark: SparkSession, model: PipelineModel, name: str) -> str:
    """Save under the shared folder in a fresh directory; returns its path."""
    path = shared_dir(spark, f"models/{name}/{uuid.uuid4().hex}")
    model.write().save(path)
    return path


def nox_model_training(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Fit and save the NOx model; one row of hold-out metrics."""
    model, n_train, m = fit_nox_model(spark, base, seed)
    save_model(spark, model, "nox")
    row = (n_train, m["n"], m["mse"], m["rmse"], m["mae"], m["r2"], m["explained_variance"])
    return literal_rows(spark, [row], METRIC_COLUMNS)


def trained_nox_model_path(spark: SparkSession, base: str) -> str:
    model, _, _ = fit_nox_model(spark, base)
    return save_model(spark, model, "nox")


def score_readings(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Predicted NOx, rounded half to even to 3 places; features prepared as in training."""
    d = df.withColumn("co", sentinel_to_null("co", -1.0))
    return model.transform(d).select("reading_id", F.bround("prediction", 3).alias("predicted_nox"))


def readings_batch_scoring(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Score every distinct reading with the saved model on the executors.

    The model is loaded once on the driver and shipped with the tasks (trees travel in
    the task closure once per task), never re-read per row.
    """
    path = model_path or trained_nox_model_path(spark, base)
    model = PipelineModel.load(path)
    return score_readings(model, readings(spark, base).dropDuplicates(["reading_id"]))


# ---- CO regression ------------------------------------------------------------------------

def development_rows(df: DataFrame) -> DataFrame:
    d = df.dropDuplicates(["reading_id"]).where(F.col("co").isNotNull() & (F.col("co") != -1.0))
    return d.withColumn("nox", repair_numeric("nox")).withColumn("label", F.col("co"))


def co_features(spark: SparkSession, base: str) -> list[str]:
    """at..cdp and repaired nox, less the features pruned for correlation."""
    pruned = {r.column_name for r in turbine_prune_correlated(spark, base).where("dropped").collect()}
    return [c for c in FEATURES + ["nox"] if c not in pruned]


def clean_train_test(train: DataFrame, test: DataFrame, features, outliers: str = "median"):
    """Outlier treatment and mean imputation of the features, fitted on training rows and applied to both parts.

    The measured target is never changed.
    """
    bounds = prof.fences(train, list(features))
    means = train.agg(*[F.avg(c).alias(c) for c in features]).first().asDict()

    def treat(df):
        if outliers in ("median", "mean", "null"):
            df = df.select(*[c for c in df.columns if c not in features],
                           *prof.replace_beyond({c: F.col(c) for c in features}, bounds, outliers, means))
        return df

    tr, te = treat(train), treat(test)
    if outliers == "remove_rows":
        tr = prof.drop_rows_beyond(tr, {c: F.col(c) for c in features}, bounds)
    fill = tr.agg(*[F.avg(c).alias(c) for c in features]).first().asDict()
    tr = tr.fillna({c: v for c, v in fill.items() if v is not None})
    te = te.fillna({c: v for c, v in fill.items() if v is not None})
    return tr, te


def knn_fills(df: DataFrame, donors: DataFrame, features, ks, key: str = "reading_id") -> dict[int, DataFrame]:
    """For each k of ``ks``, ``df`` with each null cell as the mean of that feature over the k nearest donors having it
    (null-aware distance over all features, ties by smaller id); no donor gives the donors' mean.

    One search for the most neighbours serves all ``ks``.
    """
    fallback = donors.agg(*[F.avg(c).alias(c) for c in features]).first().asDict()
    found = df.withColumn("_row", F.xxhash64(F.array(*[F.col(c).cast("double") for c in features]).cast("string")))
    asked = found.select("_row", *features).dropDuplicates(["_row"])
    counts = asked.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features]).first().asDict()
    holes = [c for c in features if counts[c]]
    for c in holes:
        near = knn_join(asked.where(F.col(c).isNull()), donors.where(F.col(c).isNotNull()).withColumn("_value", F.col(c)),
                        "_row", key, features, max(ks), null_aware=True, carry="_value")
        means = [F.avg(F.when(F.col("rank") <= k, F.col("_value"))).alias(f"_{c}_{k}") for k in ks]
        found = found.join(near.groupBy("_row").agg(*means), "_row", "left")
    if len(ks) > 1:
        found = training_rows(found)
    return {k: found.select(*[F.coalesce(F.col(c), F.col(f"_{c}_{k}"), F.lit(fallback[c])).alias(c) if c in holes else c for c in df.columns])
            for k in ks}


def knn_fill(df: DataFrame, donors: DataFrame, features, k: int, key: str = "reading_id") -> DataFrame:
    """``knn_fills`` for a single k."""
    return knn_fills(df, donors, features, [k], key)[k]


def co_split(spark: SparkSession, base: str, seed: int = 42):
    dev = random_split(development_rows(readings(spark, base)), "reading_id", 0.2, seed)
    return dev.where(F.col("split") == "train").drop("split"), dev.where(F.col("split") == "test").drop("split")


# Random-search space of the CO forest: tree count, depth, minimum rows per leaf, features per split.
RF_SPACE = {"trees": [20, 40, 60], "max_depth": [6, 8, 10], "min_leaf": [1, 2, 4, 8], "subset": ["onethird", "sqrt", "all"]}


def random_search(train: DataFrame, features, n_settings: int = 100, seed: int = 42, k: int = 3,
                  space: dict = RF_SPACE, parallelism: int = 8) -> list[dict]:
    settings = sample_settings(space, n_settings, seed)
    folds = train.withColumn("_fold", (F.abs(F.xxhash64(F.lit(seed), "reading_id")) % k).cast("int"))
    return forest_cv_scores(folds, "_fold", k, features, "label", "reading_id", settings, parallelism)


def turbine_random_search(spark: SparkSession, base: str, n_settings: int = 100, seed: int = 42) -> DataFrame:
    """Every tried random-forest setting with mean and std of 3-fold r2; the best is refitted and saved."""
    feats = co_features(spark, base)
    train, test = co_split(spark, base, seed)
    train, _ = clean_train_test(train, test, feats)
    res = random_search(train, feats, n_settings, seed)
    best = min(res, key=lambda r: r["rank"])
    model = fit_model("regressor", "random_forest", train, feats, "label", "reading_id",
                      **{k: best[k] for k in RF_SPACE})
    save_model(spark, model.model, "co_forest")
    rows = [(i + 1, ", ".join(f"{k}={r[k]}" for k in RF_SPACE), r["mean"], r["std"], r["rank"]) for i, r in enumerate(res)]
    return literal_rows(spark, rows, "setting_id int, params string, mean_r2 double, std_r2 double, rank int")


def co_emission_regression(spark: SparkSession, base: str, seed: int = 42, n_settings: int = 100) -> DataFrame:
    """Whole CO job: repair, prune, split, clean on training rows, tune, test, predict evaluation rows."""
    feats = co_features(spark, base)
    raw, test = co_split(spark, base, seed)
    train, test = clean_train_test(raw, test, feats)
    train, test = train.persist(), test.persist()
    res = random_search(train, feats, n_settings, seed)
    best = min(res, key=lambda r: r["rank"])
    model = fit_model("regressor", "random_forest", train, feats, "label", "reading_id",
                      **{k: best[k] for k in RF_SPACE})
    m = regression_metrics(model.transform(test), "label", "prediction")
    evaluation = readings(spark, base).dropDuplicates(["reading_id"]).where(F.col("co") == -1.0)
    evaluation = evaluation.withColumn("nox", repair_numeric("nox"))
    _, ev = clean_train_test(raw, evaluation, feats)
    model.transform(ev).select("reading_id", F.col("prediction").alias("predicted_co")).write.parquet(
        shared_dir(spark, f"co_predictions/{uuid.uuid4().hex}"))
    row = (train.count(), m["n"], m["mse"], m["rmse"], m["mae"], m["r2"], m["explained_variance"])
    return literal_rows(spark, [row], METRIC_COLUMNS)


def turbine_feature_importance(spark: SparkSession, base: str, threshold: float = 0.30, top_n: int | None = None) -> DataFrame:
    feats = FEATURES + ["nox"]
    train, test = co_split(spark, base)
    train, _ = clean_train_test(train, test, feats)
    model = fit_model("regressor", "random_forest", train, feats, "label", "reading_id")
    imp = model.model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(feats, imp), key=lambda t: (-t[1], t[0]))
    rows = [(f, float(v), i + 1, bool((v >= threshold) if top_n is None else (i + 1 <= top_n)))
            for i, (f, v) in enumerate(ranked)]
    return literal_rows(spark, rows, "feature string, importance double, rank int, kept boolean")


def turbine_model_comparison(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """NOx regressors on one split, each fitted and scored anew, with fit and predict times."""
    rows = short_plan(random_split(nox_training_rows(readings(spark, base)), "reading_id", 0.2, seed))
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    fill = train.agg(*[F.avg(c).alias(c) for c in NOX_FEATURES]).first().asDict()
    known = train.fillna(fill)
    train, test = (training_rows(standardize(part.fillna(fill), NOX_FEATURES, fit=known)) for part in (train, test))
    names = ["linear", "decision_tree", "random_forest", "extra_trees", "gradient_boosting", "knn"]
    res = run_parallel([lambda n=n: evaluate("regressor", n, train, test, NOX_FEATURES, "label", "reading_id")
                        for n in names], 3)
    out = [(r["model"], r["r2"], r["mse"], r["mae"], r["fit_seconds"], r["predict_seconds"]) for r in res]
    return literal_rows(spark, out, "model string, r2 double, mse double, mae double, fit_seconds double, predict_seconds double")


def turbine_cleaning_comparison(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """CO forest under each cleaning variant; statistics from training rows, test rows untouched."""
    feats = co_features(spark, base)
    train, test = co_split(spark, base, seed)
    train, test = training_rows(train), training_rows(test)
    treated = {"none": "keep", "remove_rows": "remove_rows", "replace_median": "median", "replace_mean": "mean", "replace_null": "null"}
    variants = {name: clean_train_test(train, test, feats, how)[0] for name, how in treated.items()}
    variants |= {f"knn_{k}": filled for k, filled in knn_fills(train, train, feats, (1, 3, 5, 7, 9)).items()}
    fill_test = train.agg(*[F.avg(c).alias(c) for c in feats]).first().asDict()
    test_filled = test.fillna({c: v for c, v in fill_test.items() if v is not None})

    def one(name, tr):
        m = fit_model("regressor", "random_forest", tr, feats, "label", "reading_id", trees=60, max_depth=10)
        r = regression_metrics(m.transform(test_filled), "label", "prediction")
        return (name, tr.count(), r["r2"], r["mae"])
    rows = run_parallel([lambda v=v: one(*v) for v in variants.items()], 5)
    return literal_rows(spark, rows, "variant string, n_train bigint, r2 double, mae double")


def turbine_pca_variance(spark: SparkSession, base: str) -> DataFrame:
    r = readings(spark, base)
    dev = r.where(F.col("co").isNull() | (F.col("co") != -1.0)).dropna(subset=FEATURES)
    z = standardize(dev, FEATURES)
    vals, _ = pca_fit(z, FEATURES)
    total = float(sum(vals))
    rows, cum, hit = [], 0.0, False
    for i, v in enumerate(vals):
        share = float(v) / total
        cum += share
        reach = (not hit) and cum >= 0.80 - 1e-12
        hit = hit or reach
        rows.append((i + 1, float(v), share, cum, reach))
    return literal_rows(spark, rows, "component int, variance double, share double, cumulative_share double, reaches_80 boolean")


def turbine_knn_impute(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Fill null features from the k nearest readings that have them (null-aware distance, repeated readings count each)."""
    cols = FEATURES + ["co"]
    r = readings(spark, base).select("reading_id", *FEATURES, sentinel_to_null("co", -1.0).alias("co"))
    filled = knn_fill(r, r, cols, k)
    return filled.select("reading_id", *cols)


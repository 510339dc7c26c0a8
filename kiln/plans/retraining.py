"""Retraining of the NOx model on new readings, with one current model that only a better one replaces."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.metrics import regression_metrics
from kiln.operators.stats import global_rank, literal_rows
from kiln.plans.sensors import turbine_history
from kiln.plans.turbine_models import fit_nox_model, nox_pipeline, save_model
from kiln.session import shared_dir


def set_current_model(spark: SparkSession, name: str, path: str) -> None:
    """Make the model saved at ``path`` the current one of ``name``. Earlier entries stay, as a history."""
    spark.range(1).select(F.lit(path).alias("path"), F.lit(time.time_ns()).alias("since")).coalesce(1).write.mode("append").parquet(
        shared_dir(spark, f"current-models/{name}"))


def current_model(spark: SparkSession, name: str) -> str:
    """Where the current model of ``name`` is saved; the stream and batch scorers take it as ``model_path``."""
    entries = spark.read.schema("path string, since bigint").parquet(shared_dir(spark, f"current-models/{name}"))
    return entries.agg(F.max_by("path", "since")).first()[0]


def split_newest(history: DataFrame, share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """``(older, newest)``: the ``share`` of stream readings with the latest event times are the newest; export readings are older."""
    stream = global_rank(history.where("source = 'stream'"), ["event_time", "reading_id"], "place").persist()
    first = stream.count() - int(share * stream.count())
    older = history.where("source = 'export'").unionByName(stream.where(F.col("place") <= first).drop("place"))
    return older, stream.where(F.col("place") > first).drop("place")


def nox_model_retraining(spark: SparkSession, base: str, name: str = "nox") -> DataFrame:
    """Fit the NOx model anew on export and stream readings and keep the better of it and the one trained on the export.

    Both are tested on the newest stream readings, which neither has seen. The kept model becomes the current one of ``name``.
    """
    history = turbine_history(spark, base).where("nox is not null and (source = 'export' or event_time is not null)").withColumn("label", F.col("nox"))
    older, newest = (part.persist() for part in split_newest(history))
    trained, n_trained, _ = fit_nox_model(spark, base)
    models = {"current": (trained, n_trained), "retrained": (nox_pipeline().fit(older), older.count())}
    scores = {k: regression_metrics(model.transform(newest), "label", "prediction") for k, (model, _) in models.items()}
    errors = {k: m["rmse"] if m["rmse"] is not None else float("inf") for k, m in scores.items()}
    kept = "retrained" if errors["retrained"] < errors["current"] else "current"
    set_current_model(spark, name, save_model(spark, models[kept][0], name))
    older.unpersist(), newest.unpersist()
    rows = [(k, models[k][1], m["n"], m["rmse"], m["mae"], m["r2"], k == kept) for k, m in scores.items()]
    return literal_rows(spark, rows, "model string, n_train bigint, n_test bigint, rmse double, mae double, r2 double, kept boolean")

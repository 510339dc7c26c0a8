"""Session construction and shared-storage helpers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "kiln", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every kiln job assumes.

    UTC session time, adaptive execution with skew-join handling, Arrow transfer
    for pandas UDFs and no web UI. On a cluster pass ``master=None`` and let
    ``spark-submit`` decide.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    _ship_package(spark)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, whose Python workers import it."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="kiln-"), "kiln"), "zip", root, "kiln")
    spark.sparkContext.addPyFile(archive)


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder under the cluster's shared checkpoint location for ``name``.

    The location comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh temporary folder,
    which is what tests use; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="kiln-ckpt-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, name)


def short_plan(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder and read from there.

    Iterative fits run hundreds of small jobs, and each ships the plan behind its input to every task. After many joins and caches that
    takes far longer than the job itself; the files also outlive a lost executor.
    """
    shared_dir(df.sparkSession, "")  # names the checkpoint folder in a local session
    return df.checkpoint()


def training_rows(df: DataFrame, rows_a_task: int = 20_000) -> DataFrame:
    """``short_plan`` of ``df``, persisted in as many partitions as its rows need: a fit passes over
    them many times. Starting a task costs more than working on few rows, and many rows in one task leave other cores idle."""
    df = short_plan(df)
    tasks = df.count() // rows_a_task + 1
    return (df.coalesce(tasks) if df.rdd.getNumPartitions() >= tasks else df.repartition(tasks)).persist()


def training_vectors(df: DataFrame, rows_a_task: int = 20_000, vector: str = "features") -> DataFrame:
    """``training_rows`` of ``df``, whose column ``vector`` keeps its size but not the names of its entries.

    A text encoder names every term in the column's metadata, and each of the many jobs of a fit would send those names to its tasks.
    """
    size = df.schema[vector].metadata.get("ml_attr", {}).get("num_attrs")
    return training_rows(df.withMetadata(vector, {"ml_attr": {"num_attrs": size}}) if size else df, rows_a_task)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

"""Clip files: WAV files in a folder, named by a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_clip_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file, wav``: path below ``folder`` and bytes of every file in it and its sub-folders, read on the executors."""
    root = folder.removeprefix("file://").rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.expr("path").substr(F.locate(root, F.col("path")) + len(root), F.length("path")).alias("file"), F.col("content").alias("wav"))

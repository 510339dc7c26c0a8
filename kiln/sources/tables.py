"""Table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base``, a file or a folder that files are added to, as a stream."""
    schema = read_table(spark, base, name).schema
    files = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return files.option("pathGlobFilter", "*.parquet").parquet(f"{base.rstrip('/')}/{name}.parquet*")


def read_csv(spark: SparkSession, path: str, schema=None, sep: str = ",") -> DataFrame:
    """CSV with a header row; a fixed ``schema`` avoids the extra inference pass."""
    r = spark.read.option("header", True).option("escape", '"').option("sep", sep)
    if schema is not None:
        return r.schema(schema).csv(path)
    return r.option("inferSchema", True).csv(path)

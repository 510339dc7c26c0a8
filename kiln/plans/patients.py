"""Patient survival table: inspection, sparse columns, imputation, encoding, pooling and folds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators import encoding as enc
from kiln.operators import profiling as prof
from kiln.operators.sampling import assign_folds, oversample
from kiln.session import shared_dir
from kiln.sources.tables import read_table

UNLABELLED = -100
SPARSE_THRESHOLD = 800 / 9105
NEVER_DROPPED = ("patient_id", "death")


def patients(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "patients")


def patient_missing_report(spark: SparkSession, base: str) -> DataFrame:
    return prof.missing_report(patients(spark, base)).select("column_name", "null_count", "null_percent")


def column_inspection(df: DataFrame, seed: int = 42) -> DataFrame:
    """Rows, nulls, uniqueness, cardinality and two seeded sample values per column."""
    cols = df.columns
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "v")
    vals = long.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    vals = vals.withColumn("_h", F.xxhash64(F.lit(seed), "column_name", "v"))
    first = vals.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("cardinality"), F.max("n").alias("max_repeat"),
        F.min(F.struct("_h", "v")).alias("s1"))
    second = (vals.join(first.select("column_name", F.col("s1.v").alias("_v1")), "column_name")
              .where(F.col("v") != F.col("_v1")).groupBy("column_name").agg(F.min(F.struct("_h", "v")).alias("s2")))
    miss = prof.missing_report(df).select("ordinal", "column_name", "null_count")
    rows = df.count()
    out = miss.join(first, "column_name", "left").join(second, "column_name", "left")
    card = F.coalesce(F.col("cardinality"), F.lit(0))
    return out.orderBy("ordinal").select(
        "column_name", F.lit(rows).cast("long").alias("rows"), F.col("null_count").alias("nulls"),
        (F.col("null_count") > 0).alias("has_null"), F.coalesce(F.col("max_repeat") <= 1, F.lit(True)).alias("all_unique"),
        card.cast("long").alias("cardinality"), (card / F.lit(float(max(rows, 1)))).alias("cardinality_ratio"),
        F.col("s1.v").alias("sample_1"), F.col("s2.v").alias("sample_2"))


def patient_column_inspection(spark: SparkSession, base: str) -> DataFrame:
    return column_inspection(patients(spark, base))


def cardinality_split(df: DataFrame, max_distinct: int = 15) -> DataFrame:
    """Columns with at most ``max_distinct`` distinct non-null values are 'low', others 'high'."""
    numeric = {f.name: isinstance(f.dataType, T.NumericType) for f in df.schema.fields}
    d = prof.distinct_counts(df)
    meta = df.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), F.lit(numeric[c]).alias("numeric"))
        for i, c in enumerate(df.columns)])))
    out = meta.join(d, "column_name", "left").orderBy("ordinal")
    distinct = F.coalesce(F.col("distinct"), F.lit(0)).cast("long")
    return out.select("column_name", distinct.alias("distinct"),
                      F.when(distinct <= max_distinct, "low").otherwise("high").alias("group"), "numeric")


def patient_cardinality_split(spark: SparkSession, base: str, max_distinct: int = 15) -> DataFrame:
    return cardinality_split(patients(spark, base), max_distinct)


def sparse_column_report(df: DataFrame, threshold: float = SPARSE_THRESHOLD,
                         keep: tuple = NEVER_DROPPED) -> DataFrame:
    rep = prof.missing_report(df)
    dropped = (F.col("null_share") >= threshold) & ~F.col("column_name").isin(*keep)
    return rep.select("column_name", "null_count", "null_share", dropped.alias("dropped"))


def drop_sparse_columns(df: DataFrame, threshold: float = SPARSE_THRESHOLD, keep: tuple = NEVER_DROPPED) -> DataFrame:
    """The table without columns whose null share reaches ``threshold``."""
    drop = [r.column_name for r in sparse_column_report(df, threshold, keep).where("dropped").collect()]
    return df.drop(*drop)


def patient_drop_sparse_columns(spark: SparkSession, base: str, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    return sparse_column_report(patients(spark, base), threshold)


def patient_reduced_table(spark: SparkSession, base: str, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """The table without its sparse columns, written as Parquet and returned with one row per patient and column."""
    path = shared_dir(spark, f"patients_reduced/{uuid.uuid4().hex}")
    drop_sparse_columns(patients(spark, base), threshold).write.parquet(path)
    reduced = spark.read.parquet(path)
    values = []
    for f in reduced.schema.fields:
        if f.name != "patient_id":
            number = isinstance(f.dataType, T.NumericType)
            values.append(F.struct(F.lit(f.name).alias("column_name"),
                                   (F.col(f.name) if number else F.lit(None)).cast("double").alias("number_value"),
                                   (F.lit(None) if number else F.col(f.name)).cast("string").alias("text_value")))
    return reduced.select("patient_id", F.inline(F.array(*values)))


def impute_statistics(fit: DataFrame, exclude: tuple = NEVER_DROPPED) -> dict:
    """Mean per numeric column and most frequent value per text column (ties to the smallest)."""
    num = [f.name for f in fit.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    txt = [f.name for f in fit.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]
    stats = fit.agg(*[F.avg(c).alias(c) for c in num]).first().asDict() if num else {}
    if txt:
        long = fit.select(*txt).unpivot([], txt, "column_name", "v").where(F.col("v").isNotNull())
        counts = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        modes = counts.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("k"), "v")).alias("m"))
        stats.update({r.column_name: r.m.v for r in modes.collect()})
    return stats


def impute_simple(df: DataFrame, stats: dict) -> DataFrame:
    out = []
    for f in df.schema.fields:
        c = f.name
        if c not in stats or stats[c] is None:
            out.append(F.col(c))
            continue
        v = stats[c]
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            fill = F.bround(F.lit(float(v)), 0).cast(f.dataType)
        else:
            fill = F.lit(v).cast(f.dataType)
        out.append(F.coalesce(F.col(c), fill).alias(c))
    return df.select(*out)


def patient_impute_simple(spark: SparkSession, base: str) -> DataFrame:
    p = patients(spark, base)
    return impute_simple(p, impute_statistics(p))


def low_cardinality_text(df: DataFrame, max_distinct: int = 15) -> list[str]:
    split = cardinality_split(df, max_distinct).where((F.col("group") == "low") & ~F.col("numeric"))
    return [r.column_name for r in split.collect()]


def patient_one_hot(spark: SparkSession, base: str) -> DataFrame:
    p = patients(spark, base)
    return enc.one_hot_long(p, "patient_id", low_cardinality_text(p))


def pool_and_split(df: DataFrame, label: str = "death", sentinel: int = UNLABELLED) -> DataFrame:
    """Labelled and unlabelled rows by the sentinel label, which becomes null."""
    unl = F.col(label) == sentinel
    return df.withColumn("part", F.when(unl, "unlabelled").otherwise("labelled")).withColumn(
        label, F.when(~unl, F.col(label)))


def patient_pool_and_split(spark: SparkSession, base: str) -> DataFrame:
    return pool_and_split(patients(spark, base)).select("patient_id", "part", "death")


def labelled(spark: SparkSession, base: str) -> DataFrame:
    return patients(spark, base).where(F.col("death").isin(0, 1))


def patient_folds(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    return assign_folds(labelled(spark, base), "patient_id", "death", k, seed).select("patient_id", "death", "fold")


def patient_oversample(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    return oversample(labelled(spark, base), "patient_id", "death", seed).select("patient_id", "death", "is_copy")


PATIENT_COLUMNS = ["patient_id", "age", "sex", "disease_group", "comorbidities", "education_years", "income_band",
                   "coma_score", "charges", "blood_pressure", "heart_rate", "resp_rate", "temperature", "albumin",
                   "bilirubin", "creatinine", "sodium", "glucose", "urine_output", "daily_activity", "death"]

PATIENT_MISSING_REPORT_SQL = "\nunion all\n".join(
    f"select '{c}' as column_name, (count(*) filter (where {c} is null))::bigint as null_count, "
    f"100.0 * count(*) filter (where {c} is null) / count(*) as null_percent from patients"
    for c in PATIENT_COLUMNS)

PATIENT_POOL_AND_SPLIT_SQL = """
select patient_id, case when death = -100 then 'unlabelled' else 'labelled' end as part,
       case when death = -100 then null else death end as death
from patients
"""

"""Fruit quality table: cleaning, duplicates, stratified split, scaling and principal components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.numeric import parse_decimal
from kiln.operators.sampling import stratified_split
from kiln.operators.stats import quantile_columns, unpivot
from kiln.sources.tables import read_table

FEATURES = ["size", "weight", "sweetness", "crunchiness", "juiciness", "ripeness", "acidity"]
COLUMNS = ["a_id", "size", "weight", "sweetness", "crunchiness", "juiciness", "ripeness", "acidity", "quality"]
LABELS = ["bad", "good"]


def fruit(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fruit_quality")


def clean_fruit(df: DataFrame) -> DataFrame:
    """Rows with a quality and a numeric acidity, one per a_id; acidity as a number, label 0/1."""
    d = df.where(F.col("quality").isNotNull()).withColumn("acidity", parse_decimal("acidity"))
    d = d.where(F.col("acidity").isNotNull()).dropDuplicates(["a_id"])
    return d.withColumn("label", F.when(F.col("quality") == "good", 1.0).otherwise(0.0))


def fruit_drop_null_rows(spark: SparkSession, base: str) -> DataFrame:
    return fruit(spark, base).dropna("any")


def separate_duplicates(df: DataFrame, keep: str = "first") -> DataFrame:
    """Mark rows identical in every column (nulls equal) as duplicates of their group.

    Groups are counted with a partial aggregate and the rows regenerated from the count,
    so a group holding a large share of the table never lands in one task as rows.
    Identical copies are interchangeable, so which copy stays unmarked does not matter.
    """
    cols = df.columns
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    rows = g.select(*cols, "_n", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i"))
    if keep in ("first", "last"):
        dup = F.col("_i") > 1
    else:
        dup = F.col("_n") >= 2
    return rows.select(*cols, dup.alias("is_duplicate"))


def fruit_separate_duplicates(spark: SparkSession, base: str, keep: str = "first") -> DataFrame:
    return separate_duplicates(fruit(spark, base), keep)


def split_fruit(spark: SparkSession, base: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return stratified_split(clean_fruit(fruit(spark, base)), "a_id", "quality", test_share, seed)


def fruit_stratified_split(spark: SparkSession, base: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return split_fruit(spark, base, test_share, seed).select("a_id", "quality", "split")


def robust_scale(df: DataFrame, cols, fit: DataFrame | None = None) -> DataFrame:
    """(x - median) / IQR with linear quartiles of the fit rows; IQR 0 only centres."""
    fit = fit if fit is not None else df
    long = unpivot(fit, cols)
    q = {r.column_name: r for r in quantile_columns(long, "value", {"q1": 0.25, "med": 0.5, "q3": 0.75},
                                                    ["column_name"]).collect()}
    out = []
    for c in cols:
        r = q.get(c)
        if r is None:
            out.append(F.col(c))
            continue
        iqr = r.q3 - r.q1
        e = F.col(c) - F.lit(r.med)
        out.append((e / F.lit(iqr) if iqr else e).alias(c))
    return df.select(*[x for x in df.columns if x not in cols], *out)


def fruit_robust_scale(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_fruit(fruit(spark, base)).select("a_id", *FEATURES)
    return robust_scale(clean, FEATURES).select("a_id", *FEATURES)


def standardize(df: DataFrame, cols, fit: DataFrame | None = None) -> DataFrame:
    """(x - mean) / population std of the fit rows; std 0 divides by 1."""
    fit = fit if fit is not None else df
    st = fit.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    out = [((F.col(c) - F.lit(st[f"m{i}"])) / F.lit(st[f"s{i}"] or 1.0)).alias(c) for i, c in enumerate(cols)]
    return df.select(*[x for x in df.columns if x not in cols], *out)


def pca_fit(df: DataFrame, cols) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors of the sample covariance of ``cols``.

    The covariance is one aggregate of pairwise sums (k x k numbers); only that small
    matrix reaches the driver for the eigen-decomposition.
    """
    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    r = df.agg(*aggs).first()
    n = r["n"]
    s = np.array([r[f"s{i}"] for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = (r[f"p{i}_{j}"] - s[i] * s[j] / n) / (n - 1)
            cov[i, j] = cov[j, i] = v
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    return vals[order], vecs[:, order]


def project(df: DataFrame, cols, vecs: np.ndarray, n_components: int, prefix: str = "pc") -> list:
    return [sum((F.col(c) * float(vecs[i, j]) for i, c in enumerate(cols)), F.lit(0.0)).alias(f"{prefix}{j + 1}")
            for j in range(n_components)]


def fruit_pca_project(spark: SparkSession, base: str, n_components: int = 2) -> DataFrame:
    z = standardize(clean_fruit(fruit(spark, base)).select("a_id", *FEATURES).dropna(), FEATURES)
    _, vecs = pca_fit(z, FEATURES)
    return z.select("a_id", *project(z, FEATURES, vecs, n_components))


FRUIT_DROP_NULL_ROWS_SQL = """
select * from fruit_quality
where a_id is not null and size is not null and weight is not null and sweetness is not null
  and crunchiness is not null and juiciness is not null and ripeness is not null and acidity is not null
  and quality is not null
"""

"""Column profiles, outlier fences and frequency reports as distributed aggregates.

Every report is a long-format DataFrame with one row per column (or per column and
value). Statistics are computed in one pass where possible; only per-column
statistics (a handful of numbers per column) ever reach the driver, to be folded
into filter and replacement expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.numeric import pearson
from kiln.operators.stats import exact_quantiles, literal_rows, quantile_columns, unpivot


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std and variance, min, linear quartiles and max per column."""
    long = unpivot(df, cols)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.var_samp("value").alias("variance"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    q = quantile_columns(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, ["column_name"])
    out = basic.join(q, "column_name", "left")
    return out.select("column_name", F.col("count").cast("long").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      F.when(F.col("count") >= 2, F.col("variance")).alias("variance"),
                      "min", "q25", "q50", "q75", "max")


def iqr_bounds(df: DataFrame, cols: Sequence[str], q1: float = 0.25, q3: float = 0.75,
               whisker: float = 1.5) -> DataFrame:
    """Median, quartiles, IQR and fences ``q1 - 1.5 IQR`` and ``q3 + 1.5 IQR`` per column."""
    long = unpivot(df, cols)
    q = quantile_columns(long, "value", {"median": 0.5, "q1": q1, "q3": q3}, ["column_name"])
    iqr = F.col("q3") - F.col("q1")
    return q.select("column_name", "median", "q1", "q3", iqr.alias("iqr"),
                    (F.col("q1") - whisker * iqr).alias("lower_fence"),
                    (F.col("q3") + whisker * iqr).alias("upper_fence"))


def fences(df: DataFrame, cols: Sequence[str], q1: float = 0.25, q3: float = 0.75) -> dict[str, tuple]:
    """Fences per column as driver-side numbers (two per column), for building filters."""
    rows = iqr_bounds(df, cols, q1, q3).collect()
    return {r["column_name"]: (r["lower_fence"], r["upper_fence"], r["median"]) for r in rows}


def outlier_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Outliers are non-null values on or beyond a fence; nulls count only in ``rows``."""
    b = iqr_bounds(df, cols)
    long = unpivot(df, cols)
    j = long.join(F.broadcast(b.select("column_name", "lower_fence", "upper_fence")), "column_name", "left")
    is_out = (F.col("value") <= F.col("lower_fence")) | (F.col("value") >= F.col("upper_fence"))
    agg = j.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNotNull() & F.coalesce(is_out, F.lit(False))).alias("outliers"),
        F.count_if(F.col("value").isNotNull() & ~F.coalesce(is_out, F.lit(False))).alias("inliers"))
    return agg.select("column_name", "rows", "outliers", "inliers",
                      (100.0 * F.col("outliers") / F.col("rows")).alias("outlier_percent"),
                      (100.0 * F.col("inliers") / F.col("rows")).alias("inlier_percent"))


def keep_strictly_inside(df: DataFrame, value, lower: float | None, upper: float | None) -> DataFrame:
    """Rows whose ``value`` lies strictly between the fences; null values are removed."""
    if lower is None or upper is None:
        return df.limit(0)
    return df.where((value > F.lit(lower)) & (value < F.lit(upper)))


def drop_rows_beyond(df: DataFrame, values: dict, bounds: dict[str, tuple]) -> DataFrame:
    """Drop a row when any listed value is strictly beyond its fences; nulls never drop."""
    cond = F.lit(False)
    for name, expr in values.items():
        lo, hi = bounds.get(name, (None, None, None))[:2]
        if lo is None:
            continue
        cond = cond | F.coalesce((expr < F.lit(lo)) | (expr > F.lit(hi)), F.lit(False))
    return df.where(~cond)


def replace_beyond(values: dict, bounds: dict[str, tuple], method: str, means: dict[str, float]) -> list:
    """Expressions replacing values strictly beyond the fences by median, mean or null."""
    out = []
    for name, expr in values.items():
        lo, hi, med = bounds.get(name, (None, None, None))
        if lo is None:
            out.append(expr.alias(name))
            continue
        fill = {"median": F.lit(med), "mean": F.lit(means.get(name)), "null": F.lit(None)}[method]
        beyond = (expr < F.lit(lo)) | (expr > F.lit(hi))
        out.append(F.when(beyond, fill.cast("double")).otherwise(expr).alias(name))
    return out


def correlation_long(df: DataFrame, cols: Sequence[str], ordered_pairs: bool = True) -> DataFrame:
    """Pairwise-complete Pearson correlation in long form.

    Each row is expanded to one (pair, a, b) entry per column pair and the pairs are
    aggregated with a map-side partial aggregate, so the shuffle carries one small row
    per pair and partition whatever the table size. ``r`` is null with fewer than two
    complete pairs or a constant side, and is clamped to [-1, 1] against rounding.
    """
    if ordered_pairs:
        pairs = [(a, b) for a in cols for b in cols]
    else:
        pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    entries = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("va"), F.col(b).alias("vb"))
        for a, b in pairs])).alias("e")
    long = x.select(entries).select("e.*").where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    agg = long.groupBy("col_a", "col_b").agg(F.count(F.lit(1)).alias("n_pairs"), pearson("va", "vb").alias("r"))
    meta = literal_rows(df.sparkSession, pairs, "col_a string, col_b string")
    out = meta.join(agg, ["col_a", "col_b"], "left")
    r = F.col("r")
    clean = F.when((F.col("n_pairs") >= 2) & r.isNotNull() & ~F.isnan(r), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    return out.select("col_a", "col_b", F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long").alias("n_pairs"),
                      clean.alias("r"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bins per column, last bin closed; empty bins included, density integrates to 1."""
    long = unpivot(df, cols).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(F.min("value").alias("mn"), F.max("value").alias("mx"),
                                            F.count(F.lit(1)).alias("n"))
    same = F.col("mx") == F.col("mn")
    stats = stats.select("column_name", "n",
                         F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                         F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    j = long.join(F.broadcast(stats), "column_name")
    idx = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int"), F.lit(bins - 1))
    counts = j.groupBy("column_name", idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column_name", "n", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["column_name", "bin"], "left").fillna(0, ["count"])
    return out.select("column_name", "bin",
                      (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
                      F.col("count").cast("long").alias("count"),
                      (F.col("count") / (F.col("n") * F.col("w"))).alias("density"))


def column_overview(df: DataFrame, order_key: str) -> DataFrame:
    """Per column: type, first non-null value by ``order_key``, distinct values and nulls.

    Distinct counts go through a long (column, value) table and a two-level group-by,
    instead of one aggregate holding a distinct set per column.
    """
    cols = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    as_text = df.select(F.col(order_key).alias("_k"), *[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot(["_k"], cols, "column_name", "v")
    firsts = long.groupBy("column_name").agg(
        F.min(F.when(F.col("v").isNotNull(), F.col("_k"))).alias("first_key"),
        F.min_by("v", F.when(F.col("v").isNotNull(), F.col("_k"))).alias("first_value"),
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.count(F.lit(1)).alias("_rows"))
    distinct = (long.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.lit(1).alias("_one"))
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    meta = literal_rows(df.sparkSession, 
        [(i + 1, c, types[c]) for i, c in enumerate(cols)], "ordinal int, column_name string, data_type string")
    out = F.broadcast(meta).join(firsts, "column_name", "left").join(distinct, "column_name", "left")
    return out.select("ordinal", "column_name", "data_type",
                      F.col("first_key").cast("long").alias("first_reading_id"), "first_value",
                      F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
                      F.col("null_count").cast("long").alias("null_count"),
                      (F.col("null_count") / F.col("_rows")).alias("null_share"))


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and percent of rows per column, in one aggregate pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                                                     for i, c in enumerate(cols)])
    stack = F.explode(F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                                         F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)]))
    return agg.select("_rows", stack.alias("s")).select(
        "s.ordinal", "s.column_name", F.col("s.null_count").cast("long").alias("null_count"),
        (100.0 * F.col("s.null_count") / F.col("_rows")).alias("null_percent"),
        (F.col("s.null_count") / F.col("_rows")).alias("null_share"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count and share per distinct non-null value (exact text)."""
    kept = df.where(F.col(col).isNotNull())
    total = kept.count()
    c = kept.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return c.select("value", F.col("count").cast("long").alias("count"),
                    (F.col("count") / F.lit(float(max(total, 1)))).alias("share"))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null values per column via a long table and two-level grouping."""
    cols = list(cols or df.columns)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "v")
    d = long.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("_c"))
    return d.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct"), F.max("_c").alias("max_repeat"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


__all__ = ["describe", "iqr_bounds", "fences", "outlier_report", "keep_strictly_inside", "drop_rows_beyond",
           "replace_beyond", "correlation_long", "histogram", "column_overview", "missing_report",
           "value_counts", "distinct_counts", "numeric_columns", "exact_quantiles"]

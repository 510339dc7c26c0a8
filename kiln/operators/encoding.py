"""Category encodings: frequency shares, sorted integer codes and indicator columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.stats import global_rank


def frequency_encode(df: DataFrame, cols: Sequence[str], fit: DataFrame | None = None,
                     suffix: str = "_freq", keep: Sequence[str] = ()) -> DataFrame:
    """Replace each category by its share of the ``fit`` rows (default: ``df``); unseen values get 0."""
    fit = fit if fit is not None else df
    n = fit.count()
    out = df
    for c in cols:
        shares = fit.groupBy(F.col(c).alias(f"_v_{c}")).agg((F.count(F.lit(1)) / F.lit(float(n))).alias(c + suffix))
        out = out.join(shares, out[c].eqNullSafe(shares[f"_v_{c}"]), "left").drop(f"_v_{c}")
        out = out.withColumn(c + suffix, F.coalesce(F.col(c + suffix), F.lit(0.0)))
    return out.select(*keep, *[c + suffix for c in cols]) if keep else out


def sorted_levels(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of ``col`` with a 0-based code in code-point order."""
    levels = df.where(F.col(col).isNotNull()).select(F.col(col).alias("level")).distinct()
    return global_rank(levels, ["level"], "_r").select("level", (F.col("_r") - 1).cast("int").alias("code"))


def label_encode(df: DataFrame, cols: Sequence[str], suffix: str = "_code", keep: Sequence[str] = ()) -> DataFrame:
    """Each column's distinct values in code-point order get codes 0..k-1."""
    out = df
    for c in cols:
        lv = sorted_levels(df, c).select(F.col("level").alias(f"_l_{c}"), F.col("code").alias(c + suffix))
        out = out.join(lv, out[c] == lv[f"_l_{c}"], "left").drop(f"_l_{c}")
    return out.select(*keep, *[c + suffix for c in cols]) if keep else out


def label_decode(df: DataFrame, levels: DataFrame, code_col: str, name: str) -> DataFrame:
    """Map codes back to text with the table returned by ``sorted_levels``."""
    lv = levels.select(F.col("code").alias(code_col), F.col("level").alias(name))
    return df.join(lv, code_col, "left")


def fitted_levels(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Sorted distinct values per low-cardinality column, brought to the driver as category levels."""
    return {c: [r.level for r in sorted_levels(df, c).orderBy("code").collect()] for c in cols}


def one_hot_long(df: DataFrame, key: str, cols: Sequence[str], drop_first: bool = True,
                 levels: dict[str, list] | None = None) -> DataFrame:
    """Indicator encoding in long form: one row per key, column and kept level.

    Levels are the sorted distinct values (of ``df`` unless fitted ``levels`` are given);
    the first is dropped when ``drop_first``. A null value gives 0 for every level.
    """
    levels = levels or fitted_levels(df, cols)
    entries = []
    for c in cols:
        kept = levels.get(c, [])[1:] if drop_first else levels.get(c, [])
        for lvl in kept:
            hit = F.when(F.col(c).cast("string") == F.lit(lvl), 1).otherwise(0)
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(lvl).alias("level"), hit.alias("indicator")))
    if not entries:
        return df.select(key, F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast("string").alias("level"), F.lit(0).alias("indicator")).limit(0)
    rows = df.select(key, F.explode(F.array(*entries)).alias("_e"))
    return rows.select(key, "_e.column_name", "_e.level", F.col("_e.indicator").cast("int").alias("indicator"))


def one_hot_columns(df: DataFrame, cols: Sequence[str], levels: dict[str, list], drop_first: bool = True) -> DataFrame:
    """Wide indicator columns ``<col>_<place of the level>``: names that levels differing by case don't share."""
    out = df
    for c in cols:
        lv = levels.get(c, [])
        for k, lvl in list(enumerate(lv))[1 if drop_first else 0:]:
            out = out.withColumn(f"{c}_{k}", F.when(F.col(c) == F.lit(lvl), 1.0).otherwise(0.0))
    return out.drop(*cols)

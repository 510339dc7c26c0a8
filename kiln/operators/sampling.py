"""Seeded splits, folds, samples and rebalancing.

Randomness is a seeded 64-bit hash of the row key, so a row's part depends only on
its key and the seed: the result does not change with partitioning, and adding rows
never moves existing ones. Per-class positions come from the distributed global rank,
so a class holding half the table is still ranked by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.stats import literal_rows, running_before

_MASK53 = (1 << 53) - 1


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) that is a fixed pseudo-random function of ``keys`` and ``seed``."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return (h.bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53))


def random_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42, name: str = "split") -> DataFrame:
    """Hash threshold hold-out: a row is 'test' when its seeded number falls below ``test_share``."""
    return df.withColumn(name, F.when(seeded_uniform(seed, key) < test_share, "test").otherwise("train"))


def rank_within(df: DataFrame, group: str, key: str, seed: int) -> DataFrame:
    """Adds ``_class_rank`` (0-based) and ``_class_n``: position of each row in its group, in seeded order."""
    h = df.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(key)))
    ranked = running_before(h, [group, "_h", key], None, "_gb")
    counts = h.groupBy(group).agg(F.count(F.lit(1)).alias("_class_n"))
    starts = ranked.groupBy(group).agg(F.min("_gb").alias("_gs"))
    out = ranked.join(F.broadcast(starts), group).join(F.broadcast(counts), group)
    return out.withColumn("_class_rank", F.col("_gb") - F.col("_gs")).drop("_gb", "_gs", "_h")


def stratified_test_counts(class_counts: dict, test_share: float) -> dict:
    """Per-class test counts summing to ceil(share * n), each within 1 of share * class size."""
    n = sum(class_counts.values())
    total = math.ceil(test_share * n - 1e-9)
    base = {c: math.floor(test_share * k) for c, k in class_counts.items()}
    rest = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-(test_share * class_counts[c] - base[c]), str(c)))
    for c in order[:max(rest, 0)]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2, seed: int = 42,
                     name: str = "split", test_name: str = "test", train_name: str = "train") -> DataFrame:
    """Seeded hold-out that keeps class shares: the first t_c rows of each class in hash order are test."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quota = stratified_test_counts(counts, test_share)
    ranked = rank_within(df, label, key, seed)
    q = literal_rows(df.sparkSession, [(c, int(t)) for c, t in quota.items()],
                     f"{label} {df.schema[label].dataType.simpleString()}, _quota long")
    out = ranked.join(F.broadcast(q), label, "left")
    part = F.when(F.col("_class_rank") < F.col("_quota"), test_name).otherwise(train_name)
    return out.withColumn(name, part).drop("_class_rank", "_class_n", "_quota")


def assign_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Stratified folds: the seeded rank within the class, modulo k, so folds differ by at most one row per class."""
    ranked = rank_within(df, label, key, seed)
    return ranked.withColumn(name, (F.col("_class_rank") % k).cast("int")).drop("_class_rank", "_class_n")


def sample_rows(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """n distinct keys chosen uniformly by the smallest seeded hash (a top-n, no full sort)."""
    one = df.dropDuplicates([key])
    h = one.withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(key)))
    return h.orderBy("_h", key).limit(n).drop("_h")


def oversample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Repeat smaller-class rows until every class has the largest class's count.

    Each smaller-class row gets floor(M/m) or ceil(M/m) copies in total; which rows get
    the extra copy is a seeded choice. Output carries ``is_copy``.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    big = max(counts.values())
    plan = [(c, big // m, big % m) for c, m in counts.items()]
    p = literal_rows(df.sparkSession, plan, f"{label} {df.schema[label].dataType.simpleString()}, _times long, _extra long")
    ranked = rank_within(df, label, key, seed)
    j = ranked.join(F.broadcast(p), label)
    copies = F.col("_times") - 1 + F.when(F.col("_class_rank") < F.col("_extra"), 1).otherwise(0)
    originals = j.drop("_class_rank", "_class_n", "_times", "_extra").withColumn("is_copy", F.lit(False))
    extra = (j.where(copies > 0).withColumn("_rep", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
             .drop("_rep", "_class_rank", "_class_n", "_times", "_extra").withColumn("is_copy", F.lit(True)))
    return originals.unionByName(extra)


def split_report(df: DataFrame, label: str, part: str = "split") -> DataFrame:
    """Rows per class in each part."""
    return df.groupBy(part, label).agg(F.count(F.lit(1)).alias("rows"))


__all__: Sequence[str] = ["seeded_uniform", "random_split", "stratified_split", "assign_folds", "sample_rows",
                          "oversample", "split_report", "rank_within", "stratified_test_counts"]

"""Distributed building blocks: long-form unpivot, exact quantiles and global ranks.

Exact quantiles and global ranks both need the position of a row in a total order.
A single-partition window would put the whole table in one task, so both use the
same pattern: assign each row a range bucket of the sort key (boundaries from a small
sample, fixed once so every re-evaluation agrees), count each bucket, turn the small
table of bucket counts into offsets, and add the offset to a running position computed
inside each bucket.
Hot values are collapsed by a map-side pre-aggregation first, so one value held by
a third of all rows becomes a single weighted row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def unpivot(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), name: str = "column_name",
            value: str = "value", dtype: str = "double") -> DataFrame:
    """Wide to long: one row per input row and listed column, values cast to ``dtype``."""
    cast = df.select(*ids, *[F.col(c).cast(dtype).alias(c) for c in cols])
    return cast.unpivot(list(ids), list(cols), name, value)


def _sort_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


ROWS_PER_BUCKET = 2_000_000


def range_buckets(df: DataFrame, order: Sequence[Column | str], rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """A deterministic range-bucket id for the ascending sort key ``order``.

    The bucket count grows with the data so that no bucket holds much more than
    ``rows_per_bucket`` rows. Boundaries come from a bounded sample (about 40 rows per
    bucket) that is brought to the driver once, so re-evaluating the plan, for instance
    after an executor is lost, assigns every row to the same bucket.
    """
    cols = _sort_cols(order)
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(cols)])
    n = df.count()
    b = -(-n // rows_per_bucket)
    if b <= 1:
        return F.lit(0)
    frac = min(1.0, 40.0 * b / max(n, 1))
    sample = sorted((tuple(r[0]) for r in df.select(key).sample(fraction=frac, seed=7).collect()),
                    key=lambda t: tuple((v is not None, v) for v in t))
    if not sample:
        return F.lit(0)
    cuts = sorted({sample[(i * len(sample)) // b] for i in range(1, b)},
                  key=lambda t: tuple((v is not None, v) for v in t))
    bucket = F.lit(0)
    for c in cuts:
        lit = F.struct(*[F.lit(v).cast(df.select(cols[i]).schema[0].dataType).alias(f"k{i}") for i, v in enumerate(c)])
        bucket = bucket + F.when(key >= lit, 1).otherwise(0)
    return bucket


def running_before(df: DataFrame, order: Sequence[Column | str], weight: str | None = None,
                   name: str = "_before") -> DataFrame:
    """Add ``name``: total weight (or row count) of the rows that sort strictly before each row.

    ``order`` is ascending; negate a column to sort it descending. Ties are broken
    arbitrarily, so give a total order when positions matter.
    """
    cols = _sort_cols(order)
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    r = df.withColumn("_w", w).withColumn("_bk", range_buckets(df, cols))
    within = Window.partitionBy("_bk").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    r2 = r.withColumn("_local", F.coalesce(F.sum("_w").over(within), F.lit(0)))
    totals = r.groupBy("_bk").agg(F.sum("_w").alias("_t"))
    prev = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bk", F.coalesce(F.sum("_t").over(prev), F.lit(0)).alias("_off"))
    out = r2.join(F.broadcast(offsets), "_bk")
    return out.withColumn(name, F.col("_off") + F.col("_local")).drop("_bk", "_local", "_off", "_w")


def global_rank(df: DataFrame, order: Sequence[Column | str], name: str = "rank") -> DataFrame:
    """1-based position of every row in the total order ``order`` (ties broken arbitrarily)."""
    return running_before(df, order, None, "_b").withColumn(name, (F.col("_b") + 1).cast("long")).drop("_b")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolation quantiles per group: value at position p*(n-1) of the sorted non-null values.

    Returns ``keys..., p, q``. Matches the default method of pandas and NumPy and
    ``quantile_cont`` in SQL engines; groups without values give no row.
    """
    keys = list(keys) or ["_g"]
    base = df if keys != ["_g"] else df.withColumn("_g", F.lit(0))
    v = base.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    d = v.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    groups = d.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    ranked = running_before(d, [*keys, "_v"], "_c", "_gb")
    gorder = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    goff = groups.withColumn("_go", F.coalesce(F.sum("_n").over(gorder), F.lit(0)))
    targets = goff.select(*keys, "_n", "_go", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    targets = targets.select(*keys, "p", (F.col("p") * (F.col("_n") - 1)).alias("_pos"), "_go")
    targets = targets.select(*keys, "p", "_pos", "_go",
                             F.floor("_pos").cast("long").alias("_lo"), F.ceil("_pos").cast("long").alias("_hi"))
    # each distinct value covers in-group ranks [start, start + count)
    ranked = ranked.select(*keys, "_v", "_c", "_gb")
    j = ranked.join(F.broadcast(targets), keys)
    start = F.col("_gb") - F.col("_go")
    end = start + F.col("_c")
    j = j.where(((F.col("_lo") >= start) & (F.col("_lo") < end)) | ((F.col("_hi") >= start) & (F.col("_hi") < end)))
    lo_v = F.max(F.when((F.col("_lo") >= start) & (F.col("_lo") < end), F.col("_v")))
    hi_v = F.max(F.when((F.col("_hi") >= start) & (F.col("_hi") < end), F.col("_v")))
    res = j.groupBy(*keys, "p").agg(lo_v.alias("_a"), hi_v.alias("_b"), F.first("_pos").alias("_pos"))
    q = F.col("_a") + (F.col("_pos") - F.floor("_pos")) * (F.col("_b") - F.col("_a"))
    res = res.select(*keys, "p", q.alias("q"))
    return res.drop("_g") if keys == ["_g"] else res


def quantile_columns(df: DataFrame, value: str, probs: dict[str, float], keys: Sequence[str] = ()) -> DataFrame:
    """``exact_quantiles`` pivoted to one column per named probability."""
    q = exact_quantiles(df, value, list(probs.values()), keys)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(n) for n, p in probs.items()]
    if keys:
        return q.groupBy(*keys).agg(*aggs)
    return q.agg(*aggs)


def literal_rows(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small constant table built from literals inside the JVM (no Python worker round trip)."""
    fields = [f.strip().split(" ", 1) for f in schema.split(",")]
    structs = [F.struct(*[F.lit(v).cast(t.strip()).alias(n.strip()) for v, (n, t) in zip(r, fields)]) for r in rows]
    if not structs:
        return spark.range(0).select(*[F.lit(None).cast(t.strip()).alias(n.strip()) for n, t in fields])
    return spark.range(1).select(F.inline(F.array(*structs)))


def top_n(df: DataFrame, order: Sequence[Column | str], n: int, name: str = "rank") -> DataFrame:
    """The first n rows in ``order`` with a 1-based ``rank``.

    The limit runs as a per-partition top-n followed by a merge of n rows per
    partition, so only n rows per partition cross the network before ranking.
    """
    cols = _sort_cols(order)
    top = df.orderBy(*cols).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*cols)).cast("int"))

"""Data-science salaries: frequency reports, title filters, encodings, splits and box statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import encoding as enc
from kiln.operators import profiling as prof
from kiln.operators.sampling import random_split
from kiln.operators.stats import exact_quantiles, literal_rows, quantile_columns, top_n
from kiln.sources.tables import read_table

CATEGORIES = ["experience_level", "employment_type", "job_title", "employee_residence", "work_models",
              "company_location", "company_size"]
ORDINAL = ["experience_level", "employment_type", "work_models", "company_size"]


def salaries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "salaries")


def salary_value_counts(spark: SparkSession, base: str, column: str = "job_title") -> DataFrame:
    return prof.value_counts(salaries(spark, base), column)


def frequent_values(df: DataFrame, col: str, n: int = 10, order: str = "most") -> DataFrame:
    """The n most (or least) frequent values, ties by value in code-point order."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    key = -F.col("count") if order == "most" else F.col("count")
    top = top_n(counts, [key, F.col(col)], n)
    return top.select("rank", col, F.col("count").cast("long").alias("count"))


def salary_frequent_titles(spark: SparkSession, base: str, n: int = 10, order: str = "most") -> DataFrame:
    return frequent_values(salaries(spark, base), "job_title", n, order)


def keep_frequent(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows whose value is among the n most frequent (a semi join with the n-row top list)."""
    top = frequent_values(df, col, n).select(col)
    return df.join(F.broadcast(top), col, "left_semi")


def salary_keep_frequent_titles(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return keep_frequent(salaries(spark, base), "job_title", n).select("row_id", "job_title", "salary_in_usd")


def null_rare(df: DataFrame, col: str, m: int) -> DataFrame:
    """Values seen fewer than m times become null."""
    counts = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    j = df.join(counts, df[col].eqNullSafe(counts["_v"]), "left")
    return j.withColumn(col, F.when(F.col("_n") >= m, F.col(col))).drop("_v", "_n")


def salary_null_rare_titles(spark: SparkSession, base: str, m: int = 50) -> DataFrame:
    return null_rare(salaries(spark, base), "job_title", m).select("row_id", "job_title")


def salary_frequency_encode(spark: SparkSession, base: str) -> DataFrame:
    return enc.frequency_encode(salaries(spark, base), CATEGORIES, keep=["row_id"])


def salary_label_encode(spark: SparkSession, base: str) -> DataFrame:
    return enc.label_encode(salaries(spark, base), ORDINAL, keep=["row_id"])


def salary_mean_by_level_year(spark: SparkSession, base: str) -> DataFrame:
    return (salaries(spark, base).groupBy("experience_level", "work_year")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("salary_in_usd").alias("mean_salary_usd")))


def crosstab_long(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts for every (a, b) combination of observed levels, zeros included, with the a-total."""
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("count"))
    levels_b = [r[0] for r in df.select(b).distinct().collect()]
    totals = counts.groupBy(a).agg(F.sum("count").alias("level_total"))
    grid = totals.select(a, "level_total", F.explode(F.array(*[F.lit(v) for v in levels_b])).alias(b))
    out = grid.join(counts, [a, b], "left")
    return out.select(a, b, F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      F.col("level_total").cast("long").alias("level_total"))


def salary_level_size_crosstab(spark: SparkSession, base: str) -> DataFrame:
    return crosstab_long(salaries(spark, base), "experience_level", "company_size")


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, Tukey whiskers (most extreme values inside the 1.5-IQR fences) and outlier counts."""
    q = quantile_columns(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, [group])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = df.select(group, F.col(value).cast("double").alias("_x")).join(F.broadcast(q), group)
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    agg = j.groupBy(group, "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.when(F.col("_x") >= lo, F.col("_x"))).alias("whisker_low"),
        F.max(F.when(F.col("_x") <= hi, F.col("_x"))).alias("whisker_high"),
        # below the low whisker is exactly below the low fence (and likewise above)
        F.count_if((F.col("_x") < lo) | (F.col("_x") > hi)).alias("outliers"))
    return agg.select(group, F.col("rows").cast("long").alias("rows"), "q1", "median", "q3", "iqr",
                      "whisker_low", "whisker_high", F.col("outliers").cast("long").alias("outliers"))


def salary_box_by_level(spark: SparkSession, base: str) -> DataFrame:
    return box_stats(salaries(spark, base), "experience_level", "salary_in_usd")


def letter_values(df: DataFrame, group: str, value: str) -> DataFrame:
    """Ever wider quantile boxes per group, each leaving half the tail of the one before outside: ``depth, tail_share, lower, upper, outside``.

    The deepest box still leaves about eight rows on each side; a small group has the quartile box only. Quantiles are exact.
    Rows without ``value`` don't count; null is a group like any other.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).cast("double").alias("x")).agg(F.count("*").alias("n")).persist()
    sizes = counts.groupBy(group).agg(F.sum("n").alias("rows")).withColumn(
        "depths", F.greatest(F.lit(1), F.length(F.bin("rows")) - 4))  # the binary digits give the whole logarithm
    most = sizes.agg(F.max("depths")).first()[0] or 0
    if not most:
        return literal_rows(df.sparkSession, [], f"{group} string, depth int, tail_share double, lower double, upper double, outside bigint")
    shares = [0.5 ** (d + 1) for d in range(1, most + 1)]
    named = df.select(F.struct(group).alias("of"), value)  # a struct is never null, so that the null group joins
    q = exact_quantiles(named, value, [p for s in shares for p in (s, 1 - s)], ["of"])
    tail = F.least("p", 1 - F.col("p"))
    boxes = q.groupBy("of", tail.alias("tail_share")).agg(F.min("q").alias("lower"), F.max("q").alias("upper")).withColumn(
        "depth", F.round(-F.log2("tail_share") - 1).cast("int")).join(sizes.select(F.struct(group).alias("of"), "depths"), "of").where("depth <= depths")
    met = counts.select(F.struct(group).alias("of"), "x", "n").join(F.broadcast(boxes), "of")
    outside = F.sum(F.when((F.col("x") < F.col("lower")) | (F.col("x") > F.col("upper")), F.col("n")).otherwise(0))
    return met.groupBy("of", "depth", "tail_share", "lower", "upper").agg(outside.alias("outside")).select(
        f"of.{group}", "depth", "tail_share", "lower", "upper", "outside")


def salary_letter_values(spark: SparkSession, base: str) -> DataFrame:
    """Tails of US-dollar salaries per experience level."""
    return letter_values(salaries(spark, base), "experience_level", "salary_in_usd")


def salary_top_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    top = top_n(salaries(spark, base), [-F.col("salary_in_usd"), F.col("row_id")], n)
    return top.select("rank", "row_id", "job_title", "experience_level", "salary_in_usd")


def salary_random_split(spark: SparkSession, base: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return random_split(salaries(spark, base), "row_id", test_share, seed).select("row_id", "split")


SALARY_VALUE_COUNTS_SQL = """
select job_title as value, count(*)::bigint as count, count(*) / sum(count(*)) over () as share
from salaries group by job_title
"""

SALARY_FREQUENT_TITLES_SQL = """
select (row_number() over (order by count(*) desc, job_title))::int as rank, job_title, count(*)::bigint as count
from salaries group by job_title order by count(*) desc, job_title limit 10
"""

SALARY_KEEP_FREQUENT_TITLES_SQL = """
with top as (select job_title from salaries group by job_title order by count(*) desc, job_title limit 10)
select row_id, job_title, salary_in_usd from salaries where job_title in (select job_title from top)
"""

SALARY_NULL_RARE_TITLES_SQL = """
select row_id, case when count(*) over (partition by job_title) >= 50 then job_title end as job_title
from salaries
"""

SALARY_FREQUENCY_ENCODE_SQL = """
select row_id,
  count(*) over (partition by experience_level) / count(*) over () as experience_level_freq,
  count(*) over (partition by employment_type) / count(*) over () as employment_type_freq,
  count(*) over (partition by job_title) / count(*) over () as job_title_freq,
  count(*) over (partition by employee_residence) / count(*) over () as employee_residence_freq,
  count(*) over (partition by work_models) / count(*) over () as work_models_freq,
  count(*) over (partition by company_location) / count(*) over () as company_location_freq,
  count(*) over (partition by company_size) / count(*) over () as company_size_freq
from salaries
"""

SALARY_LABEL_ENCODE_SQL = """
select row_id,
  (dense_rank() over (order by experience_level) - 1)::int as experience_level_code,
  (dense_rank() over (order by employment_type) - 1)::int as employment_type_code,
  (dense_rank() over (order by work_models) - 1)::int as work_models_code,
  (dense_rank() over (order by company_size) - 1)::int as company_size_code
from salaries
"""

SALARY_MEAN_BY_LEVEL_YEAR_SQL = """
select experience_level, work_year, count(*)::bigint as rows, avg(salary_in_usd) as mean_salary_usd
from salaries group by experience_level, work_year
"""

SALARY_LEVEL_SIZE_CROSSTAB_SQL = """
with l as (select distinct experience_level from salaries), s as (select distinct company_size from salaries),
c as (select experience_level, company_size, count(*) as n from salaries group by 1, 2)
select l.experience_level, s.company_size, coalesce(c.n, 0)::bigint as count,
       (select count(*) from salaries x where x.experience_level = l.experience_level)::bigint as level_total
from l cross join s left join c on c.experience_level = l.experience_level and c.company_size = s.company_size
"""

SALARY_BOX_BY_LEVEL_SQL = """
with q as (select experience_level, count(*) as rows, quantile_cont(salary_in_usd, 0.25) as q1,
                  quantile_cont(salary_in_usd, 0.5) as median, quantile_cont(salary_in_usd, 0.75) as q3
           from salaries group by experience_level),
w as (select q.*, q3 - q1 as iqr,
        (select min(salary_in_usd) from salaries s where s.experience_level = q.experience_level
           and salary_in_usd >= q1 - 1.5 * (q3 - q1))::double as whisker_low,
        (select max(salary_in_usd) from salaries s where s.experience_level = q.experience_level
           and salary_in_usd <= q3 + 1.5 * (q3 - q1))::double as whisker_high
      from q)
select experience_level, rows::bigint as rows, q1, median, q3, iqr, whisker_low, whisker_high,
  (select count(*) from salaries s where s.experience_level = w.experience_level
     and (salary_in_usd < whisker_low or salary_in_usd > whisker_high))::bigint as outliers
from w
"""

SALARY_TOP_ROWS_SQL = """
select (row_number() over (order by salary_in_usd desc, row_id))::int as rank, row_id, job_title,
       experience_level, salary_in_usd
from salaries order by salary_in_usd desc, row_id limit 10
"""

SALARY_LETTER_VALUES_SQL = """
with n as (select experience_level, greatest(1, floor(log2(count(*)))::int - 3) as depths from salaries group by 1),
d as (select experience_level, unnest(range(1, depths + 1))::int as depth from n),
b as (select d.experience_level, depth, pow(0.5, depth + 1) as tail_share,
        list_sort(list(salary_in_usd::double)) as v from d join salaries s on s.experience_level = d.experience_level group by 1, 2),
q as (select *, tail_share * (len(v) - 1) as lo, (1 - tail_share) * (len(v) - 1) as hi from b),
r as (select *, v[floor(lo)::int + 1] + (lo - floor(lo)) * (v[ceil(lo)::int + 1] - v[floor(lo)::int + 1]) as lower,
        v[floor(hi)::int + 1] + (hi - floor(hi)) * (v[ceil(hi)::int + 1] - v[floor(hi)::int + 1]) as upper from q)
select experience_level, depth, tail_share, lower, upper, len(list_filter(v, lambda x: x < lower or x > upper)) as outside from r
"""

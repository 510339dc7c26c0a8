"""Gas-turbine readings: repair, profile and clean the labelled export.

The export carries ten sensor features, CO and a text NOx column. ``co = -1`` marks
evaluation rows (CO not measured) and NOx holds dash placeholders. The profiled
view turns both into numbers or nulls once, and every report below works on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.numeric import is_dash_placeholder, repair_numeric, sentinel_to_null
from kiln.operators import profiling as prof
from kiln.operators.stats import literal_rows
from kiln.sources.tables import read_table

FEATURES = ["at", "ap", "ah", "afdp", "gtep", "tit", "tat", "tey", "cdp"]
PROFILED = FEATURES + ["co", "nox"]
RAW_COLUMNS = ["reading_id", *FEATURES, "co", "nox"]


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "turbine_readings")


def profiled_values(df: DataFrame) -> dict:
    """Expressions of the eleven profiled columns: co with -1 as null, nox repaired."""
    vals = {c: F.col(c) for c in FEATURES}
    vals["co"] = sentinel_to_null("co", -1.0)
    vals["nox"] = repair_numeric("nox")
    return vals


def profiled(df: DataFrame) -> DataFrame:
    return df.select("reading_id", *[e.alias(n) for n, e in profiled_values(df).items()])


def nox_repair(spark: SparkSession, base: str) -> DataFrame:
    """NOx text to numbers: whole-cell dash becomes 0.0 and is flagged; other text parses or is null."""
    r = readings(spark, base)
    return r.select("reading_id", repair_numeric("nox").alias("nox_value"),
                    is_dash_placeholder("nox").alias("placeholder"))


def turbine_describe(spark: SparkSession, base: str) -> DataFrame:
    return prof.describe(profiled(readings(spark, base)), PROFILED)


def turbine_iqr_bounds(spark: SparkSession, base: str, q1: float = 0.25, q3: float = 0.75) -> DataFrame:
    return prof.iqr_bounds(profiled(readings(spark, base)), PROFILED, q1, q3)


def turbine_outlier_report(spark: SparkSession, base: str) -> DataFrame:
    return prof.outlier_report(profiled(readings(spark, base)), PROFILED)


def turbine_remove_outliers(spark: SparkSession, base: str, column: str = "co") -> DataFrame:
    """Raw rows whose profiled ``column`` lies strictly inside its fences."""
    r = readings(spark, base)
    p = profiled(r)
    lo, hi, _ = prof.fences(p, [column]).get(column, (None, None, None))
    return prof.keep_strictly_inside(r, profiled_values(r)[column], lo, hi).select(*RAW_COLUMNS)


def turbine_outlier_rows_removed(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows with no profiled value strictly beyond its fences (values on a fence stay)."""
    r = readings(spark, base)
    bounds = prof.fences(profiled(r), PROFILED)
    return prof.drop_rows_beyond(r, profiled_values(r), bounds).select(*RAW_COLUMNS)


def turbine_outliers_replaced(spark: SparkSession, base: str, method: str = "median") -> DataFrame:
    """Values strictly beyond the fences become the column median, mean or null."""
    p = profiled(readings(spark, base))
    bounds = prof.fences(p, PROFILED)
    means = p.agg(*[F.avg(c).alias(c) for c in PROFILED]).first().asDict() if method == "mean" else {}
    return p.select("reading_id", *prof.replace_beyond({c: F.col(c) for c in PROFILED}, bounds, method, means))


def turbine_column_overview(spark: SparkSession, base: str) -> DataFrame:
    return prof.column_overview(readings(spark, base), "reading_id")


def turbine_correlation(spark: SparkSession, base: str) -> DataFrame:
    return prof.correlation_long(profiled(readings(spark, base)), PROFILED)


def turbine_prune_correlated(spark: SparkSession, base: str, threshold: float = 0.60) -> DataFrame:
    """A feature is dropped when |r| with any earlier feature is strictly above ``threshold``."""
    cols = FEATURES + ["co"]
    pos = {c: i + 1 for i, c in enumerate(cols)}
    corr = prof.correlation_long(profiled(readings(spark, base)), cols, ordered_pairs=False)
    posmap = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(pos[c]))])
    hits = corr.where(F.abs("r") > threshold).select(
        F.col("col_b").alias("column_name"), F.struct(posmap[F.col("col_a")].alias("p"), F.col("col_a").alias("c")).alias("s"))
    first = hits.groupBy("column_name").agg(F.min("s").alias("s"))
    meta = literal_rows(spark, [(c, pos[c]) for c in cols], "column_name string, position int")
    out = meta.join(first, "column_name", "left")
    return out.select("column_name", "position", F.col("s").isNotNull().alias("dropped"),
                      F.col("s.c").alias("correlated_with"))


def development_filter() -> F.Column:
    """Development rows: CO measured or unknown, i.e. not the -1 evaluation marker."""
    return F.col("co").isNull() | (F.col("co") != -1.0)


def turbine_standard_scale(spark: SparkSession, base: str) -> DataFrame:
    """Standardise with mean and population std of development rows; std 0 divides by 1."""
    r = readings(spark, base)
    stats = r.where(development_filter()).agg(
        *[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    cols = []
    for c in FEATURES:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        s = 1.0 if not s else s
        cols.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return r.select("reading_id", *cols)


def turbine_histogram(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    return prof.histogram(profiled(readings(spark, base)), PROFILED, bins)


# ---- equivalent SQL (DuckDB) stating the exact reports above ---------------------------------

_PROFILED_VIEW_SQL = """
with p as (
  select reading_id, "at", ap, ah, afdp, gtep, tit, tat, tey, cdp,
         case when co = -1 then null else co end as co,
         case when trim(nox) = '-' then 0.0
              when regexp_full_match(trim(nox), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              then cast(trim(nox) as double) end as nox
  from turbine_readings),
l as (unpivot p on "at", ap, ah, afdp, gtep, tit, tat, tey, cdp, co, nox
      into name column_name value value)
"""

NOX_REPAIR_SQL = """
select reading_id,
       case when trim(nox) = '-' then 0.0
            when regexp_full_match(trim(nox), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            then cast(trim(nox) as double) end as nox_value,
       coalesce(trim(nox) = '-', false) as placeholder
from turbine_readings
"""

TURBINE_DESCRIBE_SQL = _PROFILED_VIEW_SQL + """
select column_name, count(value)::bigint as count, avg(value) as mean,
       case when count(value) >= 2 then stddev_samp(value) end as std,
       case when count(value) >= 2 then var_samp(value) end as variance,
       min(value) as min, quantile_cont(value, 0.25) as q25, quantile_cont(value, 0.5) as q50,
       quantile_cont(value, 0.75) as q75, max(value) as max
from l group by column_name
"""

TURBINE_IQR_BOUNDS_SQL = _PROFILED_VIEW_SQL + """
, q as (select column_name, quantile_cont(value, 0.5) as median, quantile_cont(value, 0.25) as q1,
               quantile_cont(value, 0.75) as q3 from l group by column_name)
select column_name, median, q1, q3, q3 - q1 as iqr, q1 - 1.5 * (q3 - q1) as lower_fence,
       q3 + 1.5 * (q3 - q1) as upper_fence
from q
"""

TURBINE_OUTLIER_REPORT_SQL = _PROFILED_VIEW_SQL + """
, q as (select column_name, quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.75) as q3
      from l group by column_name),
f as (select column_name, q1 - 1.5 * (q3 - q1) as lo, q3 + 1.5 * (q3 - q1) as hi from q),
r as (select count(*) as n from turbine_readings),
c as (select l.column_name,
             count(*) filter (where value <= lo or value >= hi) as outliers,
             count(*) filter (where value > lo and value < hi) as inliers
      from l join f using (column_name) group by l.column_name)
select column_name, n::bigint as rows, outliers::bigint as outliers, inliers::bigint as inliers,
       100.0 * outliers / n as outlier_percent, 100.0 * inliers / n as inlier_percent
from c, r
"""

TURBINE_OUTLIER_ROWS_REMOVED_SQL = _PROFILED_VIEW_SQL + """
, q as (select column_name, quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.75) as q3
        from l group by column_name),
f as (select column_name, q1 - 1.5 * (q3 - q1) as lo, q3 + 1.5 * (q3 - q1) as hi from q),
bad as (select distinct p2.reading_id from
          (unpivot p on "at", ap, ah, afdp, gtep, tit, tat, tey, cdp, co, nox into name column_name value value) p2
          join f using (column_name) where p2.value < f.lo or p2.value > f.hi)
select t.reading_id, t."at", t.ap, t.ah, t.afdp, t.gtep, t.tit, t.tat, t.tey, t.cdp, t.co, t.nox
from turbine_readings t where t.reading_id not in (select reading_id from bad)
"""

TURBINE_CORRELATION_SQL = """
with p as (
  select row_number() over () as rid, "at", ap, ah, afdp, gtep, tit, tat, tey, cdp,
         case when co = -1 then null else co end as co,
         case when trim(nox) = '-' then 0.0
              when regexp_full_match(trim(nox), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              then cast(trim(nox) as double) end as nox
  from turbine_readings),
a as (unpivot p on "at", ap, ah, afdp, gtep, tit, tat, tey, cdp, co, nox into name col_a value va),
b as (unpivot p on "at", ap, ah, afdp, gtep, tit, tat, tey, cdp, co, nox into name col_b value vb)
select col_a, col_b, count(*)::bigint as n_pairs,
       case when count(*) >= 2 and var_pop(va) > 0 and var_pop(vb) > 0
            then greatest(-1.0, least(1.0, corr(va, vb))) end as r
from a join b using (rid) group by col_a, col_b
"""

TURBINE_STANDARD_SCALE_SQL = """
with s as (select avg("at") ma, stddev_pop("at") sa, avg(ap) mb, stddev_pop(ap) sb, avg(ah) mc, stddev_pop(ah) sc,
  avg(afdp) md, stddev_pop(afdp) sd, avg(gtep) me, stddev_pop(gtep) se, avg(tit) mf, stddev_pop(tit) sf,
  avg(tat) mg, stddev_pop(tat) sg, avg(tey) mh, stddev_pop(tey) sh, avg(cdp) mi, stddev_pop(cdp) si
  from turbine_readings where co is null or co <> -1)
select reading_id,
  ("at" - ma) / case when sa = 0 then 1 else sa end as "at", (ap - mb) / case when sb = 0 then 1 else sb end as ap,
  (ah - mc) / case when sc = 0 then 1 else sc end as ah, (afdp - md) / case when sd = 0 then 1 else sd end as afdp,
  (gtep - me) / case when se = 0 then 1 else se end as gtep, (tit - mf) / case when sf = 0 then 1 else sf end as tit,
  (tat - mg) / case when sg = 0 then 1 else sg end as tat, (tey - mh) / case when sh = 0 then 1 else sh end as tey,
  (cdp - mi) / case when si = 0 then 1 else si end as cdp
from turbine_readings, s
"""

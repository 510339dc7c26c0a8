"""Air-pollution death rates: an entity x year panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.numeric import pearson
from kiln.sources.tables import read_table

RATES = {"mean_total": "deaths_total_rate", "mean_indoor": "deaths_indoor_rate",
         "mean_particulate": "deaths_particulate_rate", "mean_ozone": "deaths_ozone_rate"}


def air_deaths(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "air_deaths")


def air_mean_by_year(spark: SparkSession, base: str, countries_only: bool = False) -> DataFrame:
    """Mean of each rate per year over non-null values; aggregate regions (no code) optional."""
    df = air_deaths(spark, base)
    if countries_only:
        df = df.where(F.col("code").isNotNull())
    return df.groupBy("year").agg(F.count_distinct("entity").alias("entities"),
                                  *[F.avg(c).alias(n) for n, c in RATES.items()])


def air_deadliest_cause(spark: SparkSession, base: str) -> DataFrame:
    """The kind of pollution with the highest death rate per entity and year, its share, and whether it took over.

    Years without any rate have no cause and don't count as a change.
    """
    kinds = {"indoor": "deaths_indoor_rate", "ozone": "deaths_ozone_rate", "particulate": "deaths_particulate_rate"}
    rates = F.array(*[F.struct((-F.col(c)).alias("order"), F.lit(k).alias("cause"), F.col(c).alias("rate")) for k, c in kinds.items()])
    known = F.filter(rates, lambda r: r["rate"].isNotNull())
    df = air_deaths(spark, base).select("entity", "year", F.array_min(known).alias("top"), F.aggregate(
        known, F.lit(0.0), lambda total, r: total + r["rate"]).alias("total"))
    earlier = Window.partitionBy("entity").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last("top.cause", ignorenulls=True).over(earlier)
    return df.select("entity", "year", "top.cause", "top.rate", (F.col("top.rate") / F.nullif("total", F.lit(0.0))).alias("share"),
                     F.coalesce(F.col("top.cause") != before, F.lit(False)).alias("changed"))


def linear_trend(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Least-squares line of y on x per group: slope, intercept, r2 (squared Pearson r) and points."""
    d = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    agg = d.groupBy(group).agg(
        F.count(F.lit(1)).alias("points"), F.regr_slope(F.col(y), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x).cast("double")).alias("intercept"),
        pearson(F.col(x).cast("double"), F.col(y)).alias("r"),
        F.var_pop(F.col(x).cast("double")).alias("vx"), F.var_pop(F.col(y)).alias("vy"))
    ok = (F.col("points") >= 2) & (F.col("vx") > 0)
    return agg.select(group, F.col("points").cast("long").alias("points"),
                      F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"),
                      F.when(ok & (F.col("vy") > 0), F.col("r") * F.col("r")).alias("r2"))


def air_trend_by_entity(spark: SparkSession, base: str) -> DataFrame:
    return linear_trend(air_deaths(spark, base), "entity", "year", "deaths_total_rate")


AIR_MEAN_BY_YEAR_SQL = """
select year, count(distinct entity)::bigint as entities, avg(deaths_total_rate) as mean_total,
       avg(deaths_indoor_rate) as mean_indoor, avg(deaths_particulate_rate) as mean_particulate,
       avg(deaths_ozone_rate) as mean_ozone
from air_deaths group by year
"""

AIR_TREND_BY_ENTITY_SQL = """
with d as (select entity, year::double as x, deaths_total_rate as y from air_deaths where deaths_total_rate is not null),
a as (select entity, count(*) as points, regr_slope(y, x) as slope, regr_intercept(y, x) as intercept,
             corr(x, y) as r, var_pop(x) as vx, var_pop(y) as vy from d group by entity)
select entity, points::bigint as points,
       case when points >= 2 and vx > 0 then slope end as slope,
       case when points >= 2 and vx > 0 then intercept end as intercept,
       case when points >= 2 and vx > 0 and vy > 0 then r * r end as r2
from a
"""

AIR_DEADLIEST_CAUSE_SQL = """
with kinds as (
  select entity, year, 'indoor' as cause, deaths_indoor_rate as rate from air_deaths
  union all select entity, year, 'ozone', deaths_ozone_rate from air_deaths
  union all select entity, year, 'particulate', deaths_particulate_rate from air_deaths),
ranked as (
  select *, row_number() over (partition by entity, year order by rate desc nulls last, cause) as place,
         sum(rate) over (partition by entity, year) as total from kinds),
top as (
  select entity, year, case when rate is not null then cause end as cause, rate,
         case when total <> 0 then rate / total end as share from ranked where place = 1)
select entity, year, cause, rate, share, coalesce(cause <> last_value(cause ignore nulls) over (
  partition by entity order by year rows between unbounded preceding and 1 preceding), false) as changed
from top
"""

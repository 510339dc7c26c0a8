"""Valid but awkward rows: constant columns, odd white space, broken messages, levels that differ by case."""

from pyspark.sql import functions as F

from kiln.functions.numeric import parse_decimal
from kiln.operators.encoding import one_hot_columns
from kiln.operators.profiling import correlation_long
from kiln.plans.air import linear_trend


def test_constant_columns_have_no_correlation(spark):
    df = spark.createDataFrame([("x", 1, 2.0, 5.0), ("x", 2, 3.0, 5.0), ("x", 3, 5.0, 5.0)], "g string, year int, a double, b double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in correlation_long(df, ["a", "b"]).collect()}
    assert r[("a", "b")] is None
    assert linear_trend(df, "g", "year", "b").first()["r2"] is None


def test_decimals_between_tabs(spark):
    df = spark.createDataFrame([("\t1.5\n",), (".5",), ("1 2",)], "t string")
    assert [r[0] for r in df.select(parse_decimal("t")).collect()] == [1.5, None, None]


def test_levels_that_differ_by_case_and_empty_clips(spark):
    df = spark.createDataFrame([("MALE",), ("male",), ("Female",)], "sex string")
    wide = one_hot_columns(df, ["sex"], {"sex": ["Female", "MALE", "male"]})
    assert sorted(tuple(r) for r in wide.collect()) == [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0)]

from pyspark.sql import functions as F

from kiln.plans import turbine as tb

def test_fence_examples(spark):
    from kiln.operators import profiling as prof
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 7]], "x double")
    b = prof.iqr_bounds(df, ["x"]).first()
    assert (b.q1, b.q3, b.lower_fence, b.upper_fence) == (2.0, 4.0, -1.0, 7.0)
    rep = prof.outlier_report(df, ["x"]).first()
    assert rep.outliers == 1
    same = spark.createDataFrame([(5.0,)] * 4, "x double")
    assert prof.outlier_report(same, ["x"]).first().outliers == 4


def test_quantiles_with_hot_value(spark):
    from kiln.operators.stats import exact_quantiles
    import numpy as np
    vals = [1.0] * 300 + [float(i) for i in range(600)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r.p: r.q for r in exact_quantiles(df, "v", [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]).collect()}
    arr = np.array([v for v in vals if v is not None])
    for p, q in got.items():
        assert abs(q - np.quantile(arr, p)) < 1e-9


def test_nox_signs_and_placeholders(spark):
    from kiln.functions.numeric import repair_numeric
    df = spark.createDataFrame([(" - ",), ("-5",), ("",), (None,), ("abc",), ("1e3",), ("2.5",)], "nox string")
    got = [r[0] for r in df.select(repair_numeric("nox")).collect()]
    assert got == [0.0, -5.0, None, None, None, 1000.0, 2.5]


def test_prune_and_histogram(spark, small):
    pr = {r.column_name: r for r in tb.turbine_prune_correlated(spark, small).collect()}
    assert len(pr) == 10 and not pr["at"].dropped
    h = tb.turbine_histogram(spark, small)
    dens = h.groupBy("column_name").agg(F.sum(F.col("density") * (F.col("bin_end") - F.col("bin_start"))).alias("a"))
    assert all(abs(r.a - 1) < 1e-9 for r in dens.collect())
    assert h.count() == 11 * 50


def test_column_overview(spark, small):
    ov = {r.column_name: r for r in tb.turbine_column_overview(spark, small).collect()}
    assert ov["nox"].data_type == "string" and ov["reading_id"].ordinal == 1 and len(ov) == 12

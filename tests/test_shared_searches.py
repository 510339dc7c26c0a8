"""Neighbour searches, fits and plans that several settings share, on made-up rows."""
from kiln.plans import turbine_models


def test_one_search_fills_nulls_for_every_k(spark, monkeypatch):
    rows = [(i, None if i % 5 == 0 else float(i * i % 17), float(i % 7)) for i in range(40)]
    df = spark.createDataFrame(rows, "reading_id long, a double, b double")
    alone = {k: sorted(turbine_models.knn_fill(df, df, ["a", "b"], k).collect()) for k in (1, 3)}
    searches, join = [], turbine_models.knn_join
    monkeypatch.setattr(turbine_models, "knn_join", lambda *a, **b: searches.append(a) or join(*a, **b))
    shared = turbine_models.knn_fills(df, df, ["a", "b"], (1, 3))
    assert len(searches) == 1 and {k: sorted(d.collect()) for k, d in shared.items()} == alone
    assert alone[1] != alone[3] and all(r["a"] is not None for r in alone[1])


def test_compared_models_do_not_carry_the_plan_of_the_split(spark, tmp_path, monkeypatch, capsys):
    rows = [(i, *[float(i * p % 13) for p in range(1, 11)], str(i % 9)) for i in range(50)]
    spark.createDataFrame(rows, ["reading_id", *turbine_models.NOX_FEATURES, "nox"]).write.parquet(f"{tmp_path}/turbine_readings.parquet")
    trained = []

    def scores(kind, name, train, *rest):
        trained.append(train)
        return {"model": name, "r2": 0.0, "mse": 0.0, "mae": 0.0, "fit_seconds": 1.0, "predict_seconds": 1.0}

    monkeypatch.setattr(turbine_models, "evaluate", scores)
    assert turbine_models.turbine_model_comparison(spark, str(tmp_path)).count() == 6
    trained[0].explain()
    assert "Scan parquet" not in capsys.readouterr().out

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators.bayes import nb_fit, nb_predict, nb_scores


def test_naive_bayes_small_case(spark):
    train = spark.createDataFrame([(0, 1.0), (0, 3.0), (1, 5.0), (1, 9.0), (1, 10.0)], "label int, x double")
    model = {r.label: r for r in nb_fit(train, ["x"]).collect()}
    assert (model[0].mean, model[0].variance, model[1].mean, model[1].variance) == (2.0, 2.0, 8.0, 7.0)
    rows = spark.createDataFrame([(1, 4.0), (2, 5.0)], "id int, x double")
    pred = {r.id: r.prediction for r in nb_predict(rows, nb_fit(train, ["x"]), ["x"]).collect()}
    assert pred == {1: 0, 2: 1}


def test_naive_bayes_scores_rows_without_a_shuffle_of_them(spark):
    train = spark.createDataFrame([(0, 1.0, 5.0), (0, 3.0, 5.0), (1, 5.0, 4.0), (1, 9.0, 6.0)], "label int, x double, y double")
    rows = spark.createDataFrame([(1, 2.0, 5.0), (2, None, 5.0), (3, 8.0, 5.0)], "id int, x double, y double")
    # y is constant in class 0: without a floor that class has no score.
    plain = {(r.id, r.label): r.score for r in nb_scores(rows, nb_fit(train, ["x", "y"]), ["x", "y"], ["id"], n_classes=2).collect()}
    assert plain[1, 0] is None and plain[2, 1] is None
    by_hand = np.log(0.5) - 0.5 * np.log(2 * np.pi * 8) - 25 / 16 - 0.5 * np.log(2 * np.pi * 2)
    assert plain[1, 1] == pytest.approx(by_hand)
    floored = nb_predict(rows, nb_fit(train, ["x", "y"], variance_floor=1e-9), ["x", "y"])
    assert {r.id: r.prediction for r in floored.collect()} == {1: 0, 2: None, 3: 0}
    assert "Exchange" not in floored._jdf.queryExecution().executedPlan().toString().split("Subquery")[0]

"""Jobs over the study tables: unseen people, unlabelled recordings, feature separation."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.bayes import nb_fit, nb_fit_without_own
from tessera.operators.intervals import merged_intervals
from tessera.plans import study
from tests.oracle import assert_same


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_feature_separation_equals_all_pairs(spark, request, tables):
    data = request.getfixturevalue(tables)
    assert_same(study.emg_feature_separation(spark, data), study.EMG_FEATURE_SEPARATION_SQL, data)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_block_is_judged_and_overlapping_gestures_count_once(spark, request, tables):
    data = request.getfixturevalue(tables)
    found = study.eating_detection(spark, data).cache()
    assert_same(found.drop("eating"), study.EATING_SHARES_SQL, data)
    clear = found.where("eating_share in (0, 1)")
    n, eating, right = clear.agg(F.count("*"), F.sum((F.col("eating_share") == 1).cast("int")), F.count_if(F.col("eating") == F.col("eating_share"))).first()
    assert found.where("eating is null").count() == 0
    if tables == "sf001":
        assert right > max(eating, n - eating)


def test_people_are_classified_by_models_of_others(spark, sf001):
    rows = {r.subject: r for r in study.emg_user_independent_evaluation(spark, sf001).collect()}
    everyone = rows.pop(None)
    assert len(rows) >= 5 and everyone.n == sum(r.n for r in rows.values())
    assert everyone.accuracy > max(everyone.n_eating, everyone.n - everyone.n_eating) / everyone.n
    assert abs(everyone.accuracy * everyone.n - sum(r.accuracy * r.n for r in rows.values())) < 1e-6


def test_models_without_a_group_equal_separate_fits(spark):
    rows = [(i % 4, i % 2 if i % 4 else 1, float(i * i % 37), float(i % 11)) for i in range(60)]
    data = spark.createDataFrame(rows, "g int, label int, a double, b double")
    found = {(r.g, r.label, r.feature): r for r in nb_fit_without_own(data, ["a", "b"], "g", 4).collect()}
    for group in range(4):
        others = data.where(F.col("g") != group)
        for r in nb_fit(others, ["a", "b"]).collect():
            got = found.pop((group, r.label, r.feature))
            assert got.n == r.n and abs(got.mean - r.mean) < 1e-9
            assert abs(got.variance - max(r.variance * (r.n - 1) / r.n, 1e-3)) < 1e-9
    assert not found


def test_merged_intervals(spark):
    rows = [("a", 1, 3), ("a", 2, 9), ("a", 4, 5), ("a", 10, 12), ("a", 14, 14), ("a", 8, 7), ("b", 3, 4), ("b", None, 9)]
    merged = merged_intervals(spark.createDataFrame(rows, "k string, start_sample long, stop_sample long"), ["k"])
    assert sorted(map(tuple, merged.collect())) == [("a", 1, 12), ("a", 14, 14), ("b", 3, 4)]

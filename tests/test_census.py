import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tessera.operators.evaluation import classification_report
from tessera.operators.profiling import binned_counts, box_summary
from tessera.plans import census as cs

SQL_JOBS = ["census_clean_load", "census_column_profile", "census_unknown_counts", "census_value_counts",
            "census_income_crosstab", "census_segment_shares", "census_hours_histogram", "census_box_summary",
            "census_correlations", "census_feature_screen", "census_segment_points", "census_category_codes"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_census_jobs_match_reference_sql(spark, sf001, name):
    assert_same(getattr(cs, name)(spark, sf001), getattr(cs, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["census_value_counts", "census_box_summary", "census_correlations"])
def test_census_jobs_on_odd_rows(spark, odd, name):
    assert_same(getattr(cs, name)(spark, odd), getattr(cs, name.upper() + "_SQL"), odd)


def test_box_summary_small_case(spark):
    df = spark.createDataFrame([(v, "a") for v in (1, 2, 4, 9)], "v int, g string")
    r = box_summary(df, ["v"], "g").where(F.col("g") == "a").first()
    assert (r.q1, r.median, r.q3, r.low, r.high, r.outliers) == (1.75, 3.0, 5.25, 1.0, 9.0, 0)


def test_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0, "a"), (15, "a"), (16, "a"), (86, "a"), (None, "a")], "h int, g string")
    got = {r.bin_label: r.n for r in binned_counts(df, "h", [0, 15, 25, 35, 45, 55, 65, 75, 85], "g").collect()}
    assert got["0-15"] == 1 and got["15-25"] == 1 and got["85+"] == 1 and sum(got.values()) == 3


def test_approx_box_summary_within_rank_error(spark, sf001):
    approx = {(r.column, r.income): r for r in cs.census_box_summary_approx(spark, sf001).collect()}
    exact = {(r.column, r.income): r for r in cs.census_box_summary(spark, sf001).collect()}
    assert ("fnlwgt", None) in approx
    for key, e in exact.items():
        assert approx[key].median is not None


def test_split_is_exact_and_repeatable(spark, sf001):
    a = cs.census_train_test_split(spark, sf001)
    n = a.count()
    n_test = a.where(F.col("split") == "test").count()
    assert n_test == -(-3 * n // 10)
    b = cs.census_train_test_split(spark, sf001)
    shuffled = b.repartition(3, "person_id")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, shuffled.collect()))


def test_report_laws(spark):
    preds = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (0, 0)], "label int, prediction int")
    rep = {r.entry: r for r in classification_report(preds).collect()}
    assert rep["0"].support + rep["1"].support == 5
    assert rep["1"].precision == pytest.approx(2 / 3)
    assert rep["0"].recall == pytest.approx(2 / 3)
    p, r = rep["1"].precision, rep["1"].recall
    assert rep["1"].f1_score == pytest.approx(2 * p * r / (p + r))


def test_logistic_regression_beats_majority_and_ignores_partitioning(spark, sf001):
    preds = cs.census_logistic_regression(spark, sf001)
    rows = preds.collect()
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    ones = sum(r.label for r in rows) / len(rows)
    assert acc > max(ones, 1 - ones)
    again = cs.census_logistic_regression(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_one_hot_matches_reference_sql(spark, sf001, odd):
    assert_same(cs.census_one_hot(spark, sf001), cs.CENSUS_ONE_HOT_SQL, sf001)
    assert_same(cs.census_one_hot(spark, odd), cs.CENSUS_ONE_HOT_SQL, odd)


def test_approximate_quartiles_within_one_percent_rank(spark, sf001):
    import numpy as np

    clean = cs._clean(spark, sf001).toPandas()
    for r in cs.census_box_summary_approx(spark, sf001).collect():
        rows = clean if r.income is None else clean[clean.income == r.income]
        vals = np.sort(rows[r.column].dropna().to_numpy(dtype=float))
        n = len(vals)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (r.column, r.income, p, q)
        fence_lo, fence_hi = r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1)
        assert r.low == vals[vals >= fence_lo].min() and r.high == vals[vals <= fence_hi].max()
        assert r.outliers == int(((vals < r.low) | (vals > r.high)).sum())

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tessera.operators.blocks import block_features
from tessera.operators.intervals import interval_join
from tessera.operators.ordering import global_positions
from tessera.plans import activity as ac

SQL_JOBS = ["frames_to_samples", "labelled_samples", "unlabelled_samples", "subjects_with_labels",
            "samples_seen_once", "emg_class_sizes", "emg_block_features", "sample_global_index",
            "emg_recording_checks"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_activity_jobs_match_reference_sql(spark, sf001, name):
    assert_same(getattr(ac, name)(spark, sf001), getattr(ac, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", ["labelled_samples", "emg_block_features", "emg_recording_checks"])
def test_activity_jobs_on_odd_rows(spark, odd, name):
    assert_same(getattr(ac, name)(spark, odd), getattr(ac, name.upper() + "_SQL"), odd)


def test_interval_join_small_case(spark):
    pts = spark.createDataFrame([(1, i) for i in range(30)], "k int, sample_idx long")
    iv = spark.createDataFrame([(1, 10, 20), (1, 20, 23), (1, 25, 24)], "k int, start_sample long, stop_sample long")
    assert interval_join(pts, iv, ["k"], bucket=4).count() == 15
    assert interval_join(pts, iv, ["k"], how="left_anti", bucket=4).count() == 16


def test_block_statistics_small_case(spark):
    rows = spark.createDataFrame([(1, i, v, 10 * i) for i, v in enumerate([1, 2, 3, 4])], "k int, pos long, c int, ts long")
    r = block_features(rows, ["k"], ["c"], "pos", "ts").first()
    assert (r.max_1, r.mean_1, r.fft_1) == (4.0, 2.5, 29.0)
    assert r.std_1 == pytest.approx(1.290994, abs=1e-6)
    assert r.rms_1 == pytest.approx(2.738613, abs=1e-6)
    x = np.array([1.0, 2, 3, 4])
    assert np.var(np.fft.fft(x)) == pytest.approx(29.0)


def test_global_positions_ignore_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"))
    a = global_positions(df.repartition(7), [F.col("v")], [(F.floor(F.col("v") / 100), True)])
    b = global_positions(df.coalesce(1), [F.col("v")], [(F.floor(F.col("v") / 100), True)])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sorted(r.pos for r in a.collect()) == list(range(5000))


def test_balanced_samples_are_exact(spark, sf001):
    bal = ac.balanced_samples(spark, sf001)
    counts = {r.label: r["count"] for r in bal.groupBy("label").count().collect()}
    negatives = ac.unlabelled_samples(spark, sf001).count()
    assert counts[0] == min(counts[1], negatives)
    assert bal.where("label = 0").dropDuplicates(["subject", "utensil", "sample_idx"]).count() == counts[0]


def test_pca_components_orthonormal(spark, sf001):
    rows = {(r.component, r.feature): r.loading for r in ac.emg_pca_loadings(spark, sf001).collect()}
    mat = np.array([[rows[(c, f)] for f in sorted({f for _, f in rows})] for c in range(1, 6)])
    assert np.allclose(mat @ mat.T, np.eye(5), atol=1e-8)
    for comp in mat:
        assert comp[np.argmax(np.abs(comp))] > 0
    var = [r.ratio for r in ac.emg_pca_variance(spark, sf001).orderBy("component").collect()]
    assert var == sorted(var, reverse=True) and 0 < sum(var) <= 1 + 1e-9

"""Property tests for jobs whose exact output is open (sampling, fitted projections, evaluation)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.encoding import fit_scaler
from tessera.plans import activity as ac
from tessera.plans import hotspots as hs


def test_sampled_hot_cells_find_the_hottest_cell(spark, sf001):
    full = [(r.x, r.y, r.z) for r in hs.hot_cells_with_scores(spark, sf001, k=10).orderBy("rank").collect()]
    sampled = hs.hot_cells_on_sample(spark, sf001).orderBy("rank").collect()
    assert 0 < len(sampled) <= 50
    assert (sampled[0].x, sampled[0].y, sampled[0].z) in full
    assert [r.rank for r in sampled] == list(range(1, len(sampled) + 1))


def test_eating_activity_features_project_balanced_blocks(spark, sf001):
    scores = ac.eating_activity_features(spark, sf001).collect()
    assert scores and {r.label for r in scores} == {0, 1}
    for r in scores:
        assert all(math.isfinite(r[f"pc_{k}"]) for k in range(1, 6))
    balanced = ac.balanced_samples(spark, sf001).groupBy("label").count().collect()
    counts = {r.label: r["count"] for r in balanced}
    assert counts[0] <= counts[1]


def test_subject_evaluation_splits_and_scores(spark, sf001):
    res = ac.emg_subject_evaluation(spark, sf001).collect()
    modes = {r.mode for r in res}
    assert modes == {"per_subject", "pooled"}
    blocks = ac.emg_block_features(spark, sf001).dropna().count()
    for r in res:
        assert 0.0 <= r.accuracy <= 1.0
        if r.subject is None:
            assert r.n_test == -(-3 * blocks // 10) or r.mode == "per_subject"


def test_sample_global_index_is_a_permutation(spark, sf001):
    idx = ac.sample_global_index(spark, sf001)
    n = idx.count()
    stats = idx.agg(F.min("idx"), F.max("idx"), F.count_distinct("idx")).first()
    assert (stats[0], stats[1], stats[2]) == (0, n - 1, n)


def test_more_jobs_match_reference_sql(spark, sf001):
    from tests.oracle import assert_same

    assert_same(hs.hot_cells_day_of_year(spark, sf001), hs.HOT_CELLS_DAY_OF_YEAR_SQL, sf001)
    for name in ("emg_recordings_ingest", "gesture_intervals_ingest", "emg_feature_series"):
        assert_same(getattr(ac, name)(spark, sf001), getattr(ac, name.upper() + "_SQL"), sf001)


def test_standardized_features_have_zero_mean_unit_deviation(spark, sf001):
    import numpy as np

    from tessera.plans import census as cs

    mat = np.array([r.features for r in cs.census_standardized(spark, sf001).collect()])
    assert np.allclose(mat.mean(axis=0), 0.0, atol=1e-9)
    sd = mat.std(axis=0)
    assert np.all((np.abs(sd - 1.0) < 1e-9) | (sd < 1e-12))
    one_hot = np.array([r.features for r in cs.census_one_hot(spark, sf001).collect()])
    assert one_hot.shape == mat.shape and set(np.unique(one_hot[:, 6:])) <= {0.0, 1.0}


def test_levels_that_only_test_rows_hold_are_encoded(spark, sf001, tmp_path):
    from tessera.plans import census as cs

    people = spark.read.parquet(f"{sf001}/census.parquet")
    split = cs.census_train_test_split(spark, sf001)
    one = split.where("split = 'test'").orderBy("person_id").first().person_id
    rare = F.when(F.col("person_id") == one, "Only-In-Test").otherwise(F.col("native_country"))
    people.withColumn("native_country", rare).write.parquet(str(tmp_path / "census.parquet"))
    prep = cs.prepare(spark, str(tmp_path))
    prep.train.unpersist()
    assert sum("Only-In-Test" in name for name in prep.encoder.names) == 1
    assert len(prep.test.first().features) == len(prep.encoder.names)


def test_tree_importances_are_normalised(spark, sf001):
    from tessera.operators import models as M
    from tessera.plans import census as cs

    prep = cs.prepare(spark, sf001)
    tree = M.fit("decision_tree", prep.train, prep.max_bins)
    imp = M.importances("decision_tree", tree)
    prep.train.unpersist()
    assert len(imp) == len(prep.encoder.names) and abs(sum(imp) - 1.0) < 1e-9 and min(imp) >= 0.0


def test_scaler_equals_plain_statistics(spark):
    rng = np.random.default_rng(4)
    values = np.column_stack([rng.normal(1e6, 3, 500), np.full(500, 0.1), np.zeros(500), rng.integers(0, 2, 500)])
    rows = spark.createDataFrame([(v.tolist(),) for v in values], "features array<double>").repartition(7)
    scaler = fit_scaler(rows)
    assert scaler.means == pytest.approx(values.mean(0)) and scaler.sds == pytest.approx(values.std(0), rel=1e-9, abs=1e-12)
    scaled = np.array([r.x for r in rows.select(scaler.transform().alias("x")).collect()])
    assert scaled.std(0) == pytest.approx([1, 0, 0, 1]) and abs(scaled.mean(0)).max() < 1e-6
    assert fit_scaler(rows.limit(0)).means == ()

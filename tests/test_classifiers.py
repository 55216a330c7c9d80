"""The census classifiers and the tables made from them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import models as M
from tessera.operators.linear import MAX_GAP, fit_linear
from tessera.operators.trees import Level, Members
from tessera.plans import activity, census as cs


def test_tree_thresholds_are_exact(spark):
    # 600 distinct values; the classes part between two neighbours, which 256 bins would miss.
    rows = spark.range(600).select(F.array(F.col("id").cast("double")).alias("features"), (F.col("id") > 136).cast("int").alias("label"), "id")
    train = M.with_vector(M.canonical_layout(rows, "id"))
    tree = M.fit("decision_tree", train, max_bins=601)
    assert tree.depth == 1
    assert M.predict(tree, train, ("label",)).where("label != prediction").count() == 0


def test_trees_are_the_same_for_any_partitions_and_search(spark, monkeypatch):
    monkeypatch.setattr(M, "FOREST_TREES", 5)
    draw = np.random.default_rng(5)
    # The second feature is mostly 0, so that its zeros lie in several partitions.
    x = np.column_stack([draw.normal(size=900), np.where(draw.random(900) < 0.9, 0, draw.integers(1, 500, 900)), draw.integers(0, 2, 900)])
    y = (x @ [1, 0.01, 0.5] + draw.normal(size=900) > 0.8).astype(int)
    rows = spark.createDataFrame([(i, r.tolist(), int(v)) for i, (r, v) in enumerate(zip(x, y))], "id long, features array<double>, label int")
    for name in ("decision_tree", "random_forest"):
        counted, ordered = M.fit(name, rows.repartition(2), max_bins=1024), M.fit(name, rows.repartition(5), max_bins=1)
        for part in ("features", "thresholds", "leaves", "importances"):
            assert np.array_equal(getattr(counted, part), getattr(ordered, part))


@pytest.mark.parametrize("max_bins", [1, 1024])
def test_first_split_gains_most(spark, max_bins):
    draw = np.random.default_rng(6)
    x = np.where(draw.random(500) < 0.6, 0.0, draw.integers(1, 300, 500))
    y = (draw.random(500) < np.where(x > 0, 0.7, 0.2)).astype(int)
    rows = spark.createDataFrame([(i, [float(v)], int(c)) for i, (v, c) in enumerate(zip(x, y))], "id long, features array<double>, label int")

    def bits(part):
        share = np.bincount(part, minlength=2) / len(part)
        return -len(part) * sum(s * np.log2(s) for s in share if s)

    values = np.unique(x)
    best = min((values[:-1] + values[1:]) / 2, key=lambda v: bits(y[x <= v]) + bits(y[x > v]))
    assert M.fit("decision_tree", rows.repartition(4), max_bins=max_bins).thresholds[0, 0] == best


def test_row_sets_weigh_the_members_of_each_node():
    draw = np.random.default_rng(7)
    x, label = np.stack([draw.normal(size=203), draw.integers(0, 2, 203)]), draw.integers(0, 2, 203)
    tree = Level(np.array([[0, 1, 1]]), np.array([[0.3, 0.5, np.inf]]), np.zeros((1, 4, 1), int), 2, 99)
    members = Members(tree, draw.integers(0, 2**63, 203).astype(np.uint64), label, x)
    members.grow(0)
    node = np.where(x[0] > 0.3, 2, x[1] > 0.5)
    assert members.weight.max() > 1
    for k in range(4):
        assert members.rows(k).tolist() == np.flatnonzero((node == k) & (members.weight > 0)).tolist()
        assert members.totals(k).tolist() == [members.weight[(node == k) & (label == c)].sum() for c in (0, 1)]
        assert members.shared(k, members.above(1, 0.5)[None])[0].tolist() == [
            members.weight[(node == k) & (label == c) & (x[1] > 0.5)].sum() for c in (0, 1)]


def test_models_read_stored_rows(spark, sf001):
    prep = cs.prepare(spark, sf001)
    assert not prep.test.inputFiles() and not prep.train.inputFiles()
    prep.train.unpersist()


def test_training_partitions_follow_the_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(M, "TRAIN_ROWS", 50)
    prep = cs.prepare(spark, sf001)
    n = cs.census_one_hot(spark, sf001).count()
    assert prep.train.rdd.getNumPartitions() == -(-n // 50) > M.TRAIN_PARTITIONS
    prep.train.unpersist()


@pytest.mark.parametrize("name", ["census_decision_tree", "census_random_forest", "census_linear_svm"])
def test_every_test_person_gets_a_class(spark, sf001, name):
    rows = getattr(cs, name)(spark, sf001).collect()
    split = cs.census_train_test_split(spark, sf001).where("split = 'test'").collect()
    assert sorted(r.person_id for r in rows) == sorted(r.person_id for r in split)
    right = sum(r.label == r.prediction for r in rows)
    ones = sum(r.label for r in rows)
    assert {r.prediction for r in rows} <= {0, 1}
    assert right >= max(ones, len(rows) - ones) - 0.1 * len(rows)


def test_importances_rank_and_compare(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(M, "MODEL_NAMES", ["logistic_regression", "decision_tree"])
    importances = cs.census_feature_importances(spark, sf001).collect()
    per_model = {m: {r.feature: r.importance for r in importances if r.model == m} for m in M.MODEL_NAMES}
    assert len(per_model["decision_tree"]) == len(per_model["logistic_regression"]) > 6
    assert sum(per_model["decision_tree"].values()) == pytest.approx(1)
    assert all(r.positive == (r.importance > 0) for r in importances)
    for r in cs.census_top_features(spark, sf001).collect():
        order = sorted(per_model[r.model].items(), key=lambda kv: (-kv[1], kv[0]))
        assert r.feature == order[r.rank - 1][0] and r.rank <= 5
    compared = {r.model: r for r in cs.census_income_models(spark, sf001, str(tmp_path / "out")).collect()}
    assert set(compared) == set(M.MODEL_NAMES)
    assert all(0.5 < r.accuracy <= 1 and r.recall == pytest.approx(r.accuracy) for r in compared.values())


@pytest.mark.parametrize("loss", ["logistic", "hinge"])
def test_linear_models_reach_the_optimum(spark, loss):
    draw = np.random.default_rng(11)
    x = draw.normal(size=(400, 5))
    y = (x @ [2, -1, 0.5, 0, 0] + draw.normal(size=400) > 0.4).astype(int)
    rows = spark.createDataFrame([(r.tolist(), int(v)) for r, v in zip(x, y)], "features array<double>, label int").cache()
    sign = 2 * y - 1

    def objective(w, b):
        margin = sign * (x @ w + b)
        losses = np.logaddexp(0, -margin) if loss == "logistic" else np.maximum(0, 1 - margin)
        return losses.sum() + w @ w / 2

    fitted = [fit_linear(rows.repartition(n), 5, loss) for n in (1, 7)]
    w, b = np.array(fitted[0].weights), fitted[0].intercept
    assert fitted[0].gap <= MAX_GAP[loss]
    assert np.allclose(w, fitted[1].weights, atol=1e-6)
    best = objective(w, b) * (1 - fitted[0].gap - 1e-12)
    for _ in range(300):  # no point nearby or further away is below the proven bound
        scale = 10 ** draw.uniform(-4, 0)
        assert objective(w + scale * draw.normal(size=5), b + scale * draw.normal()) >= best


def test_every_person_gets_a_probability(spark, sf001):
    found = cs.income_prediction_all_persons(spark, sf001).cache()
    people = spark.read.parquet(f"{sf001}/census.parquet")
    assert found.count() == found.select("person_id").distinct().count() == people.count()
    assert found.where("in_training").count() == cs.census_one_hot(spark, sf001).count() < people.count()
    # At the optimum of the intercept the mean probability of the trained rows is their share above 50K.
    means = found.where("in_training").agg(F.avg("probability"), F.avg("label")).first()
    assert means[0] == pytest.approx(means[1], abs=1e-6)
    assert found.where("probability is null or prediction != (probability > 0.5)::int").count() == 0


def test_report_counts_every_test_person(spark, sf001):
    report = {r.entry: r for r in cs.census_classification_report(spark, sf001).collect()}
    n = cs.census_train_test_split(spark, sf001).where("split = 'test'").count()
    assert report["0"].support + report["1"].support == report["macro avg"].support == n


def test_component_scores_are_centred_and_uncorrelated(spark, sf001):
    scores = activity.emg_pca_scores(spark, sf001)
    stats = scores.agg(F.avg("pc_1").alias("m"), F.corr("pc_1", "pc_2").alias("r"),
                       F.var_pop("pc_1").alias("a"), F.var_pop("pc_2").alias("b")).first()
    assert abs(stats.m) < 1e-6 and abs(stats.r) < 1e-6 and stats.a >= stats.b

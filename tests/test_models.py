import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from matframe.operators import forests, models
from matframe.operators.models import ModelSpec
from matframe.plans import crystal, modelling


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 400
    x = rng.uniform(size=(n, 4))
    y = 3 * x[:, 0] - 2 * x[:, 1] ** 2 + 0.05 * rng.normal(size=n)
    label = (x[:, 2] > 0.6).astype(int)
    rows = [(f"m{i}", *map(float, x[i]), float(y[i]), int(label[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "material_id string, a double, b double, c double, d double, y double, "
                                     "is_stable int")
    # A few missing feature values, filled from training medians.
    df = df.withColumn("d", F.when(F.col("material_id").endswith("7"), None).otherwise(F.col("d")))
    return df.withColumn("test", F.pmod(F.xxhash64("material_id"), F.lit(5)) == 0).persist()


def test_saved_model_predicts_the_same(spark, planted):
    train, test = planted.where(~F.col("test")), planted.where(F.col("test"))
    model = models.fit(train, ["a", "b", "c", "d"], "y", "random_forest", "regression", ModelSpec(n_trees=10))
    path = os.path.join(tempfile.mkdtemp(prefix="model-test-"), "m")
    model.save(spark, path)
    again = models.load_model(spark, path)
    a = models.regression_predictions(model, test).collect()
    b = models.regression_predictions(again, test).collect()
    assert sorted(a) == sorted(b)
    assert again.imputer.medians == model.imputer.medians


def test_forests_keep_to_a_depth_limit(spark, planted):
    for task_rows in (50_000, 60):
        forest = forests.fit_forest(planted, "material_id", ["a", "b"], "y", "extra_trees", n_trees=2, max_depth=2,
                                    task_rows=task_rows)
        found = forest.predict(planted, "material_id", ["a", "b"])
        assert 4 < found.select("prediction").distinct().count() <= 16


def test_large_constant_nodes_become_leaves(spark):
    rows = spark.range(300).select(F.col("id").alias("k"), F.lit(1.0).alias("a"), (F.col("id") % 2).alias("y"))
    for kind in ("random_forest", "extra_trees"):
        found = forests.fit_forest(rows, "k", ["a"], "y", kind, n_trees=3, task_rows=50).predict(rows, "k", ["a"])
        assert 0.3 < found.agg(F.min("prediction")).first()[0] == found.agg(F.max("prediction")).first()[0] < 0.7


def test_best_thresholds_equal_a_plain_search():
    rng = np.random.default_rng(3)
    x, y, w = rng.integers(0, 9, (80, 2)).astype(float), rng.normal(size=80), rng.integers(1, 4, 80).astype(float)
    at = np.sort(rng.integers(0, 3, 80))
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    sums = [np.add.reduceat(c, starts) for c in (w, w * y)]
    cuts = forests.best_cuts(x, at, starts, w, w * y, *sums)
    for node in range(3):
        for j in range(2):
            own = at == node

            def error(cut):
                sides = [own & (x[:, j] <= cut), own & (x[:, j] > cut)]
                return sum((w[s] * (y[s] - np.average(y[s], weights=w[s])) ** 2).sum() for s in sides)

            assert error(cuts[node, j]) == pytest.approx(min(error(c) for c in np.unique(x[own, j])[:-1]))


def test_importances_rank_the_planted_feature(spark, planted):
    model = models.fit(planted, ["a", "b", "c", "d"], "y", "random_forest", "regression", ModelSpec(n_trees=20))
    imp = dict(models.feature_importances(model))
    assert max(imp, key=imp.get) == "a" and abs(sum(imp.values()) - 1) < 1e-9


def test_predictions_for_missing_targets(spark, sf001):
    found = modelling.predict_missing_targets(spark, sf001, spec=models.ModelSpec(n_trees=5)).collect()
    complete = {r[0] for r in crystal.build_materials(spark, sf001).select("material_id").collect()}
    assert found and len({(r.material_id, r.target) for r in found}) == len(found)
    assert all(r.prediction is not None and r.material_id not in complete for r in found)


def test_scoring_leaves_subtrees_in_tasks_and_rows_with_equal_keys_apart(spark, planted, monkeypatch):
    rows = planted.withColumn("material_id", F.lit("m"))
    forest = forests.fit_forest(planted, "material_id", ["a", "b"], "y", "extra_trees", n_trees=3)
    plain, seen = type(rows).collect, []

    def collect(self):
        found = plain(self)
        seen.extend(found)
        return found

    monkeypatch.setattr(type(rows), "collect", collect)
    scored = forest.predict(rows, "material_id", ["a", "b"])
    assert all(r["node"] == forests.UPPER for r in seen if "node" in r)
    assert scored.where(F.abs(F.col("prediction") - F.col("y")) < 1e-9).count() == rows.count()


def test_training_rows_lie_in_no_more_tasks_than_run_at_once(spark):
    at_once = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, 4 * at_once)
    assert models.in_few_tasks(rows, task_rows=10).rdd.getNumPartitions() == at_once
    assert models.in_few_tasks(rows, task_rows=500).rdd.getNumPartitions() == 2
    assert models.in_few_tasks(rows, task_rows=1, most_rows=50).rdd.getNumPartitions() == 20

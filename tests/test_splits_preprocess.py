import numpy as np
import pytest
from pyspark.sql import functions as F

from matframe.operators import analysis, preprocess, splits
from matframe.operators.features import REDUCED_FEATURES
from matframe.plans import crystal, crystal_sql
from tests.conftest import assert_same_rows


def _ids(spark, n, prefix="m"):
    return spark.createDataFrame([(f"{prefix}{i}", float(i)) for i in range(n)], "material_id string, y double")


def test_holdout_sizes_and_independence_of_partitioning(spark):
    df = _ids(spark, 144)
    a = splits.holdout_split(df, "y")
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"train": 115, "test": 29}
    b = splits.holdout_split(df.repartition(7).orderBy(F.rand(3)), "y")
    assert sorted(a.collect()) == sorted(b.collect())


def test_kfold_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(144)], "mol_id bigint")
    folds = sorted(r["count"] for r in splits.kfold_assign(df, "mol_id").groupBy("fold").count().collect())
    assert folds == [28, 29, 29, 29, 29]


def test_grouped_split_example(spark):
    rows = [(f"m{i}", f) for i, f in enumerate(["A", "B", "C", "D", "E", "F", "G", None, "A", "A"])]
    df = spark.createDataFrame(rows, "material_id string, formula string")
    out = splits.grouped_split(df)
    sides = {r.formula: r.split for r in out.collect()}
    assert None not in sides
    assert sorted(sides.values()).count("train") == 5 and sorted(sides.values()).count("test") == 2
    assert out.count() == 9
    splits.check_no_leakage(out)


def test_stratified_split_keeps_class_shares(spark):
    rows = [(f"m{i}", i % 7 == 0) for i in range(503)] + [("z", None)]
    df = spark.createDataFrame(rows, "material_id string, is_stable boolean")
    out = splits.stratified_split(df)
    n = 503
    assert out.count() == n
    test = out.where(F.col("split") == "test")
    assert test.count() == -(-n * 20 // 100)
    for cls, n_c in ((True, 72), (False, 431)):
        t_c = test.where(F.col("is_stable") == cls).count()
        assert abs(t_c - 0.2 * n_c) < 1


def test_real_splits(spark, sf01):
    hold = crystal.holdout_split(spark, sf01)
    n = hold.count()
    assert hold.where(F.col("split") == "test").count() == -(-n // 5)
    grouped = crystal.grouped_split(spark, sf01)
    splits.check_no_leakage(grouped)


def test_standardize_and_impute(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None), (10.0, 5.0)], "a double, b double")
    imp = preprocess.fit_median_imputer(df, ["a", "b"])
    assert imp.medians == {"a": 2.5, "b": 5.0}
    sc = preprocess.fit_standard_scaler(df, ["a", "b"])
    out = sc.transform(df).collect()
    assert out[0].b == 0.0 and out[2].b is None
    assert np.isclose(out[0].a, (1 - 4) / np.std([1, 2, 3, 10]))


def test_ridge_keeps_small_spreads_around_large_means(spark):
    df = spark.range(500).selectExpr("1e9 + id % 7 as a", "double(id % 5) as b").selectExpr("*", "3 * (a - 1e9) - b as y")
    got = preprocess.fit_ridge(df.repartition(5), ["a", "b"], "y", alpha=1e-9)
    assert got["a"] == pytest.approx(3, abs=1e-5) and got["b"] == pytest.approx(-1, abs=1e-5)


def test_ridge_closed_form(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3)) * [1, 5, 0.1]
    y = 2 + x @ [1.0, -0.5, 3.0] + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)],
                               "a double, b double, c double, y double")
    got = preprocess.fit_ridge(df, ["a", "b", "c"], "y", alpha=1.0)
    xc = x - x.mean(0)
    beta = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ (y - y.mean()))
    assert np.allclose([got["a"], got["b"], got["c"]], beta)
    assert np.isclose(got["intercept"], y.mean() - x.mean(0) @ beta)


def test_class_weights_sum(spark, sf01):
    w = crystal.balanced_class_weights(spark, sf01)
    n = w.count()
    sums = w.groupBy("is_stable").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - n / len(sums)) < 1e-9 for r in sums)


def test_correlations(spark, sf01):
    assert_same_rows(crystal.target_correlations(spark, sf01), crystal_sql.TARGET_CORRELATIONS_SQL, sf01)
    pairs = crystal.correlated_feature_pairs(spark, sf01).collect()
    assert all(r.absolute_correlation >= 0.95 for r in pairs)
    const = spark.createDataFrame([(1.0, 2.0, 1.0), (1.0, 3.0, 2.0), (1.0, None, 3.0)], "k double, x double, z double")
    assert analysis.correlated_feature_pairs(const, ["k", "x", "z"]).count() == 1


def test_impute_and_standardize_queries(spark, sf001):
    imp = crystal.impute_median(spark, sf001)
    assert imp.columns[0] == "material_id"
    assert imp.where(F.greatest(*[F.col(c).isNull() for c in imp.columns[1:]])).count() == 0
    assert crystal.standardize(spark, sf001).columns == ["material_id", *REDUCED_FEATURES]
    terms = crystal.ridge_regression(spark, sf001).collect()
    assert terms[0].term == "intercept"


def test_filled_and_scaled_tables_are_not_derived_twice(spark, sf001):
    assert crystal.impute_median(spark, sf001).inputFiles() == []
    assert crystal.standardize(spark, sf001).inputFiles() == []


@pytest.mark.parametrize("name,sql", [("holdout_split", "HOLDOUT_SPLIT_SQL"), ("grouped_split", "GROUPED_SPLIT_SQL")])
def test_splits_match_global_order(spark, sf01, name, sql):
    assert_same_rows(getattr(crystal, name)(spark, sf01), getattr(crystal_sql, sql), sf01)


@pytest.mark.parametrize("name,sql", [("stratified_split", "STRATIFIED_SPLIT_SQL"),
                                      ("balanced_class_weights", "BALANCED_CLASS_WEIGHTS_SQL"),
                                      ("impute_median", "IMPUTE_MEDIAN_SQL"),
                                      ("standardize", "STANDARDIZE_SQL")])
def test_preprocessing_matches_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(crystal, name)(spark, sf01), getattr(crystal_sql, sql), sf01)


def test_exact_medians_in_narrow_steps(spark):
    rows = spark.range(5001).selectExpr(
        "double(pmod(xxhash64(id), 100003)) as a", "if(id % 3 = 0, null, double(id * id)) as b",
        "if(id < 3000, 7.0, double(id)) as c", "double(null) as d", "id % 2 as e")
    values = rows.toPandas()
    for few in (10, 100_000):
        found = preprocess.exact_medians(rows, rows.columns, few)
        assert found.pop("d") is None
        assert found == {c: values[c].median() for c in "abce"}

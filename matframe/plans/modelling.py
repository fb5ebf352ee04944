"""Crystal-track model jobs: holdout fits, benchmarks and feature importance.

Each job reads the modelling tables built by ``matframe.plans.crystal``,
splits them with the seeded splits, fits median imputation on the
training rows only and scores the held-out rows.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matframe.operators import features as feat
from matframe.operators import cleaning, metrics, models, splits
from matframe.operators.composition import composition_features
from matframe.operators.models import ModelSpec
from matframe.operators.preprocess import balanced_class_weights
from matframe.plans import crystal
from matframe.session import materialize, new_folder
from matframe.sources.tables import read_table

DEFAULT_TARGET = "formation_energy_per_atom"
KEY = "material_id"
#: Independent fits that run at the same time.
THREADS = 12


def _regression(reduced: DataFrame, features: list[str], target: str, kind: str,
                spec: ModelSpec | None = None, split: DataFrame | None = None) -> tuple[models.FittedModel, DataFrame]:
    rows = reduced.where(F.col(target).isNotNull())
    split = split if split is not None else splits.holdout_split(rows, target)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = models.fit(train, features, target, kind, "regression", spec)
    return model, models.regression_predictions(model, test)


def _classification(reduced: DataFrame, features: list[str], kind: str, spec: ModelSpec | None = None,
                    split: DataFrame | None = None, label: str = "is_stable") -> tuple[models.FittedModel, DataFrame]:
    rows = reduced.where(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("int"))
    split = split if split is not None else splits.stratified_split(rows, label)
    split = split.withColumn(label, F.col(label).cast("int"))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    weight = None
    if kind in ("random_forest", "extra_trees"):
        weights = balanced_class_weights(train, label, KEY).select(KEY, "weight")
        train = train.join(weights, KEY, "inner")
        weight = "weight"
    model = models.fit(train, features, label, kind, "classification", spec, weight_col=weight)
    return model, models.classification_predictions(model, test)


def _reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reduced table stored once with a short plan, since every fit starts from it."""
    return materialize(crystal.reduced_table(spark, data_dir))


def random_forest_regression(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Held-out predictions of a 150-tree random forest."""
    return _regression(_reduced(spark, data_dir), feat.REDUCED_FEATURES, target, "random_forest")[1]


def boosted_regression(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Held-out predictions of 150 rounds of depth-4 boosting at rate 0.05."""
    return _regression(_reduced(spark, data_dir), feat.REDUCED_FEATURES, target, "gradient_boosting")[1]


def extra_trees_regression(spark: SparkSession, data_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Held-out predictions of 150 extremely randomized trees."""
    return _regression(_reduced(spark, data_dir), feat.REDUCED_FEATURES, target, "extra_trees")[1]


def random_forest_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability predictions of a balanced 150-tree random forest."""
    return _classification(_reduced(spark, data_dir), feat.REDUCED_FEATURES, "random_forest")[1]


def boosted_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability predictions of unweighted gradient boosting."""
    return _classification(_reduced(spark, data_dir), feat.REDUCED_FEATURES, "gradient_boosting")[1]


def extra_trees_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability predictions of balanced extremely randomized trees."""
    return _classification(_reduced(spark, data_dir), feat.REDUCED_FEATURES, "extra_trees")[1]


RESULT_SCHEMA = ("target string, model string, test_rows bigint, mae double, rmse double, r2 double, "
                 "accuracy double, f1 double, roc_auc double")


def _score_regression(preds: DataFrame, target: str, kind: str) -> DataFrame:
    m = metrics.regression_metrics(preds, "actual", "prediction")
    return m.select(F.lit(target).alias("target"), F.lit(kind).alias("model"), F.col("n").alias("test_rows"),
                    "mae", "rmse", "r2", *[F.lit(None).cast("double").alias(c) for c in ("accuracy", "f1", "roc_auc")])


def _score_classification(preds: DataFrame, label: str, kind: str) -> DataFrame:
    c = metrics.classification_metrics(preds, "actual", "predicted")
    auc = metrics.roc_auc(preds, "actual", "probability").first()["auc"]
    return c.select(F.lit(label).alias("target"), F.lit(kind).alias("model"),
                    (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("test_rows"),
                    *[F.lit(None).cast("double").alias(x) for x in ("mae", "rmse", "r2")],
                    "accuracy", "f1", F.lit(auc).cast("double").alias("roc_auc"))


def run_benchmark(reduced: DataFrame, features: list[str], spec: ModelSpec | None = None,
                  model_dir: str | None = None, grouped: bool = False) -> DataFrame:
    """Twelve fits: three regressors per energy target and three stability classifiers.

    With ``grouped`` all fits share one formula-grouped split (checked for
    leakage); otherwise regression uses a holdout split per target and
    classification a stratified split.  Fitted models are saved under
    ``model_dir`` when given.
    """
    spark = reduced.sparkSession
    group_split = None
    if grouped:
        group_split = splits.grouped_split(reduced).persist()
        splits.check_no_leakage(group_split)

    def run(fit):
        target, kind = fit
        split = None if group_split is None else group_split.where(F.col(target).isNotNull())
        if target == "is_stable":
            model, preds = _classification(reduced, features, kind, spec, split)
            result = _score_classification(materialize(preds), target, kind).first()
        else:
            model, preds = _regression(reduced, features, target, kind, spec, split)
            result = _score_regression(materialize(preds), target, kind).first()
        if model_dir:
            model.save(spark, os.path.join(model_dir, f"{target}__{kind}"))
        return result

    fits = [(target, kind) for target in feat.TARGETS for kind in models.REGRESSORS]
    fits += [("is_stable", kind) for kind in models.CLASSIFIERS]
    with ThreadPoolExecutor(THREADS) as pool:
        results = list(pool.map(run, fits))
    return spark.createDataFrame([tuple(r) for r in results], RESULT_SCHEMA)


def benchmark_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark of twelve fits on the reduced table with seeded holdout splits."""
    return run_benchmark(_reduced(spark, data_dir), feat.REDUCED_FEATURES)


def benchmark_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve fits on one formula-grouped split, for the reduced and the advanced tables."""
    reduced = _reduced(spark, data_dir)
    advanced = materialize(feat.with_double_features(crystal.build_ml_table(spark, data_dir), feat.ADVANCED_FEATURES))
    a = run_benchmark(reduced, feat.REDUCED_FEATURES, grouped=True)
    b = run_benchmark(advanced, feat.ADVANCED_FEATURES, grouped=True)
    return a.select(F.lit("reduced").alias("feature_set"), "*").unionByName(
        b.select(F.lit("advanced").alias("feature_set"), "*"))


def importance_table(table: DataFrame, features: list[str], top: int, spec: ModelSpec | None = None) -> DataFrame:
    """Per energy target: forest impurity importances on all labelled rows, top ``top``."""
    spark = table.sparkSession
    rows_out = []
    for target in feat.TARGETS:
        rows = table.where(F.col(target).isNotNull())
        model = models.fit(rows, features, target, "random_forest", "regression", spec)
        imp = dict(models.feature_importances(model))
        for f in features:
            rows_out.append((target, f, float(imp.get(f, 0.0))))
    df = spark.createDataFrame(rows_out, "target string, feature string, importance double")
    w = Window.partitionBy("target").orderBy(F.desc("importance"), "feature")
    ranked = df.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("target", "rank", "feature", "importance")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 features by forest importance per target, on the 39-column table."""
    ml = materialize(feat.with_double_features(crystal.merge_structure_features(spark, data_dir), feat.ML_FEATURES))
    return importance_table(ml, feat.ML_FEATURES, 15)


def advanced_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 features by forest importance per target, on the advanced table."""
    adv = materialize(feat.with_double_features(crystal.build_ml_table(spark, data_dir), feat.ADVANCED_FEATURES))
    return importance_table(adv, feat.ADVANCED_FEATURES, 20)


def predict_missing_targets(spark: SparkSession, data_dir: str, folder: str | None = None,
                            spec: ModelSpec | None = None) -> DataFrame:
    """Forest predictions of the energy targets that source materials lack.

    One model per target is fitted on all materials that have it and saved
    under ``folder``; the loaded models predict.
    """
    folder = folder or new_folder(spark, "target-models")
    elements = crystal.elements_of(spark, data_dir)
    lacking = cleaning.incomplete_materials(read_table(spark, data_dir, "summary"), elements)
    lacking = feat.merge_structure_features(composition_features(lacking, elements),
                                            crystal.structure_features(spark, data_dir), "left")
    lacking = materialize(feat.with_double_features(feat.reduced_table(lacking), feat.REDUCED_FEATURES))
    known = _reduced(spark, data_dir)

    def run(target):
        models.fit(known.where(F.col(target).isNotNull()), feat.REDUCED_FEATURES, target, "random_forest",
                   spec=spec).save(spark, f"{folder}/{target}")

    with ThreadPoolExecutor(THREADS) as pool:
        list(pool.map(run, feat.TARGETS))
    return reduce(DataFrame.unionByName, [
        models.load_model(spark, f"{folder}/{target}").predict(lacking.where(F.col(target).isNull()), KEY)
        .select(KEY, F.lit(target).alias("target"), "prediction") for target in feat.TARGETS])

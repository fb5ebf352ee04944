"""Property models on feature tables: fit on training rows, score held-out rows.

Preprocessing (median imputation) is always fitted on the training rows
only.  Boosted trees come from MLlib; random forests and extremely randomized
trees, which grow until their leaves are pure, from ``matframe.operators.forests``.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matframe.operators.forests import Forest, fit_forest
from matframe.operators.preprocess import MedianImputerModel, fit_median_imputer
from matframe.session import materialize

SEED = 42
REGRESSORS = ["random_forest", "gradient_boosting", "extra_trees"]
CLASSIFIERS = ["random_forest", "gradient_boosting", "extra_trees"]
FORESTS = ("random_forest", "extra_trees")


@dataclass
class ModelSpec:
    """Named hyper-parameters; the defaults are the benchmark settings."""

    n_trees: int = 150
    max_depth: int | None = None
    learning_rate: float = 0.05
    boost_depth: int = 4
    subset: str = "sqrt"
    max_bins: int = 64
    seed: int = SEED
    extra: dict = field(default_factory=dict)


def make_regressor(kind: str, spec: ModelSpec):
    if kind == "gradient_boosting":
        # MLlib fits each squared-error tree to twice the residual, so half
        # the step gives the usual learning rate.
        return GBTRegressor(maxIter=spec.n_trees, maxDepth=spec.boost_depth, stepSize=spec.learning_rate / 2,
                            maxBins=spec.max_bins, seed=spec.seed, labelCol="label", featuresCol="features")
    if kind == "ridge":
        return LinearRegression(regParam=spec.extra.get("reg", 0.0), elasticNetParam=0.0, solver="normal",
                                standardization=False, labelCol="label", featuresCol="features")
    raise ValueError(f"unknown regressor {kind}")


def make_classifier(kind: str, spec: ModelSpec):
    if kind == "gradient_boosting":
        # MLlib fits each tree to four times the residual and doubles the sum for
        # the log-odds; a Newton step starts at four times, so half the step matches.
        return GBTClassifier(maxIter=spec.n_trees, maxDepth=spec.boost_depth, stepSize=spec.learning_rate / 2,
                             maxBins=spec.max_bins, seed=spec.seed, labelCol="label", featuresCol="features")
    raise ValueError(f"unknown classifier {kind}")


def in_few_tasks(rows: DataFrame, task_rows: int = 20_000, most_rows: int = 1_000_000) -> DataFrame:
    """Training rows in as few partitions as their number needs.

    Boosting runs several jobs per round over the same rows, so partitions that
    hold next to nothing cost more than the work itself.  Each partition also sends
    histograms of every node of every tree, so there are no more partitions than
    can run at once, unless they would hold more than ``most_rows``.  The rows are
    stored first, for only the stored table is read in fewer tasks.
    """
    stored = materialize(rows)
    count, at_once = stored.count(), rows.sparkSession.sparkContext.defaultParallelism
    return stored.coalesce(max(1, min(math.ceil(count / task_rows), at_once), math.ceil(count / most_rows)))


@dataclass
class FittedModel:
    """A fitted model with what is needed to score new rows."""

    kind: str
    task: str
    target: str
    features: list[str]
    imputer: MedianImputerModel
    pipeline: PipelineModel | None = None
    forest: Forest | None = None

    def prepare(self, df: DataFrame) -> DataFrame:
        return self.imputer.transform(df)

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Adds ``prediction`` (and ``probability`` of class 1 for classifiers)."""
        rows = self.prepare(df)
        if self.forest is not None:
            return self.forest.predict(rows, key, self.features)
        out = self.pipeline.transform(rows)
        if self.task == "classification":
            out = out.withColumn("probability", vector_to_array(F.col("probability"))[1])
        return out

    def save(self, spark, path: str) -> None:
        """Store the model with its imputation, feature names, target and kind."""
        meta = {"kind": self.kind, "task": self.task, "target": self.target, "features": self.features,
                "imputer": json.loads(self.imputer.to_json())}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(os.path.join(path, "metadata"))
        if self.pipeline is not None:
            self.pipeline.write().overwrite().save(os.path.join(path, "pipeline"))
        if self.forest is not None:
            self.forest.save(os.path.join(path, "forest"))


def load_model(spark, path: str) -> FittedModel:
    meta = json.loads(spark.read.text(os.path.join(path, "metadata")).first()[0])
    imp = MedianImputerModel(meta["imputer"]["medians"], meta["imputer"]["dropped"])
    pipeline = forest = None
    if meta["kind"] not in FORESTS:
        pipeline = PipelineModel.load(os.path.join(path, "pipeline"))
    else:
        forest = Forest.load(spark, os.path.join(path, "forest"))
    return FittedModel(meta["kind"], meta["task"], meta["target"], meta["features"], imp, pipeline, forest)


def fit(train: DataFrame, features: list[str], target: str, kind: str, task: str = "regression",
        spec: ModelSpec | None = None, weight_col: str | None = None, key: str = "material_id") -> FittedModel:
    """Fit imputation and a model on ``train`` (rows with a null target must be removed first)."""
    spec = spec or ModelSpec()
    imputer = fit_median_imputer(train, features)
    feats = imputer.features
    rows = imputer.transform(train).withColumn("label", F.col(target).cast("double"))
    if kind in FORESTS:
        forest = fit_forest(rows, key, feats, "label", kind, task, spec.n_trees, spec.subset, spec.seed,
                            weight_col, spec.max_depth)
        model = FittedModel(kind, task, target, feats, imputer, forest=forest)
    else:
        est = make_regressor(kind, spec) if task == "regression" else make_classifier(kind, spec)
        pipe = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features", handleInvalid="keep"), est])
        model = FittedModel(kind, task, target, feats, imputer, pipeline=pipe.fit(in_few_tasks(rows)))
    return model


def regression_predictions(model: FittedModel, test: DataFrame, key: str = "material_id") -> DataFrame:
    """(key, actual, prediction) for the scored rows."""
    out = model.predict(test, key)
    return out.select(key, F.col(model.target).cast("double").alias("actual"),
                      F.col("prediction").cast("double").alias("prediction"))


def classification_predictions(model: FittedModel, test: DataFrame, key: str = "material_id",
                               threshold: float = 0.5) -> DataFrame:
    """(key, actual 0/1, predicted 0/1, probability of class 1)."""
    out = model.predict(test, key)
    return out.select(key, F.col(model.target).cast("int").cast("bigint").alias("actual"),
                      F.when(F.col("probability") >= threshold, 1).otherwise(0).cast("bigint").alias("predicted"),
                      F.col("probability").cast("double").alias("probability"))


def feature_importances(model: FittedModel) -> list[tuple[str, float]]:
    """Impurity importance per feature, normalized to sum to 1 (empty if none)."""
    if model.forest is not None:
        return list(zip(model.features, model.forest.importances(len(model.features)).tolist()))
    est = model.pipeline.stages[-1]
    if not hasattr(est, "featureImportances"):
        return []
    values = est.featureImportances.toArray()
    total = float(values.sum())
    return [(f, float(v) / total if total > 0 else 0.0) for f, v in zip(model.features, values)]

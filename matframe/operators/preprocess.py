"""Fitted preprocessing: standardization, median imputation, class weights, ridge.

Fitting is one aggregation over the table; only the fitted statistics (a
few numbers per feature) reach the driver, and applying them is a
row-local projection.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matframe.session import materialize, ship_with_tasks


@dataclass
class StandardScalerModel:
    """Per-feature mean and population standard deviation (0 treated as 1)."""

    means: dict[str, float]
    stds: dict[str, float]

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        cols = []
        for c in df.columns:
            if c in self.means:
                m = self.means[c]
                s = self.stds[c]
                centred = F.col(c) - F.lit(m if m is not None else 0.0)
                cols.append((centred / F.lit(s) if s not in (None, 0.0) else centred).alias(c))
            elif keep is None or c in keep:
                cols.append(F.col(c))
        return df.select(*cols)

    def to_json(self) -> str:
        return json.dumps({"means": self.means, "stds": self.stds})

    @classmethod
    def from_json(cls, text: str) -> "StandardScalerModel":
        d = json.loads(text)
        return cls(d["means"], d["stds"])

    def stats_frame(self, spark) -> DataFrame:
        return spark.createDataFrame([(f, self.means[f], self.stds[f]) for f in self.means],
                                     "feature string, mean double, std double")


def fit_standard_scaler(df: DataFrame, features: list[str]) -> StandardScalerModel:
    row = df.agg(*[F.avg(F.col(c)).alias(f"m_{i}") for i, c in enumerate(features)],
                 *[F.stddev_pop(F.col(c)).alias(f"s_{i}") for i, c in enumerate(features)]).first()
    return StandardScalerModel({c: row[f"m_{i}"] for i, c in enumerate(features)},
                               {c: row[f"s_{i}"] for i, c in enumerate(features)})


@dataclass
class MedianImputerModel:
    """Per-feature medians; features with no value at all are dropped."""

    medians: dict[str, float]
    dropped: list[str] = field(default_factory=list)

    def transform(self, df: DataFrame) -> DataFrame:
        cols = []
        for c in df.columns:
            if c in self.dropped:
                continue
            if c in self.medians:
                cols.append(F.coalesce(F.col(c), F.lit(self.medians[c])).alias(c))
            else:
                cols.append(F.col(c))
        return df.select(*cols)

    @property
    def features(self) -> list[str]:
        return list(self.medians)

    def to_json(self) -> str:
        return json.dumps({"medians": self.medians, "dropped": self.dropped})

    @classmethod
    def from_json(cls, text: str) -> "MedianImputerModel":
        d = json.loads(text)
        return cls(d["medians"], d["dropped"])

    def stats_frame(self, spark) -> DataFrame:
        return spark.createDataFrame([(f, v) for f, v in self.medians.items()], "feature string, median double")


def exact_medians(df: DataFrame, columns: list[str], few: int = 10_000) -> dict[str, float | None]:
    """Median per column, the mean of the two middle values for an even count; None without values.

    Quantile sketches narrow the range around each middle value until at most
    ``few`` values lie inside it.  Only these are gathered, so no task holds a
    whole column.
    """
    df = materialize(df.select(*[F.col(c).cast("double").alias(c) for c in columns]))
    value = {c: F.col(c) for c in columns}
    counts = df.agg(*[F.count(value[c]).alias(c) for c in columns]).first()
    middles = {c: ((counts[c] - 1) // 2, counts[c] // 2) for c in columns if counts[c]}
    # Per column and rank: the range, the values up to its lower end, and those inside it.
    ranges = {(c, k): (None, None, 0, counts[c]) for c, ranks in middles.items() for k in ranks}
    found = {}

    def inside(c, low, high):
        return value[c] if low is None else F.when((value[c] > low) & (value[c] < high), value[c])

    while wide := [key for key, (*_, size) in ranges.items() if size > few]:
        sketches = []
        for i, (c, k) in enumerate(wide):
            low, high, before, size = ranges[c, k]
            shares = [max(0.0, (k - before) / size - 0.001), min(1.0, (k - before + 1) / size + 0.001)]
            sketches.append(F.percentile_approx(inside(c, low, high), shares, 10_000).alias(str(i)))
        ends = df.agg(*sketches).first()
        ranks = df.agg(*[F.count_if(test) for (c, _), (low, high) in zip(wide, ends)
                         for test in (value[c] <= low, value[c] < high)]).first()
        for i, (c, k) in enumerate(wide):
            (low, high), (to_low, to_high) = ends[i], ranks[2 * i:2 * i + 2]
            if to_low <= k < to_high:
                ranges[c, k] = low, high, to_low, to_high - to_low
            else:
                found[c, k] = low if k < to_low else high
                del ranges[c, k]
    if ranges:
        rest = df.agg(*[F.sort_array(F.collect_list(inside(c, low, high))).alias(f"{c} {k}")
                        for (c, k), (low, high, *_) in ranges.items()]).first()
        found |= {key: values[key[1] - ranges[key][2]] for key, values in zip(ranges, rest)}
    return {c: 0.5 * found[c, middles[c][0]] + 0.5 * found[c, middles[c][1]] if c in middles else None
            for c in columns}


def fit_median_imputer(df: DataFrame, features: list[str]) -> MedianImputerModel:
    """Exact medians; features without any value are dropped."""
    medians = exact_medians(df, features)
    return MedianImputerModel({c: medians[c] for c in features if medians[c] is not None},
                              [c for c in features if medians[c] is None])


def balanced_class_weights(df: DataFrame, label: str = "is_stable", key: str = "material_id") -> DataFrame:
    """weight = n / (k n_c) for each labelled row (k classes present)."""
    rows = df.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    w = Window.partitionBy(F.lit(0))
    # One row per class: tiny and bounded by the number of classes.
    weights = counts.select(label, (F.sum("n_c").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_c")))
                            .alias("weight"))
    return rows.join(F.broadcast(weights), label, "inner").select(key, label, "weight")


def triangular_factor(rows: DataFrame) -> np.ndarray:
    """Triangular factor R of the matrix of a constant 1 and all columns, joined from the tasks' factors.

    Unlike sums of products, it keeps the digits of columns that vary little around a large mean.
    """
    width = len(rows.columns) + 1

    def factor(batches):
        found = np.zeros((0, width))
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]
            found = np.linalg.qr(np.vstack([found, np.column_stack([np.ones(len(batch)), *columns])]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([found.reshape(-1)])], ["factor"])

    def join(table):
        parts = table["factor"].combine_chunks().flatten().to_numpy().reshape(-1, width)
        return pa.table({"factor": [np.linalg.qr(parts, mode="r").reshape(-1)]})

    parts = rows.mapInArrow(factor, "factor array<double>")
    share = F.pmod(F.spark_partition_id(), F.lit(64))
    joined = parts.groupBy(share).applyInArrow(join, "factor array<double>").collect()
    return np.linalg.qr(np.vstack([np.reshape(r.factor, (-1, width)) for r in joined]), mode="r")


def fit_ridge(df: DataFrame, features: list[str], target: str, alpha: float = 1.0) -> dict[str, float]:
    """L2-penalized least squares with an unpenalized intercept.

    The small system is solved on the driver from a triangular factor; below its
    first row, that factor is one of the centred columns.  Rows need non-null
    features and target.
    """
    p = len(features)
    r = triangular_factor(df.select(*[F.col(c).cast("double") for c in [*features, target]]))
    centred = np.vstack([r[1:, 1:p + 1], math.sqrt(alpha) * np.eye(p)])
    beta = np.linalg.lstsq(centred, np.append(r[1:, -1], np.zeros(p)), rcond=None)[0]
    out = {"intercept": float((r[0, -1] - r[0, 1:p + 1] @ beta) / r[0, 0])}
    out.update({c: float(b) for c, b in zip(features, beta)})
    return out


ship_with_tasks(__name__)

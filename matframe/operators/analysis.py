"""Feature analysis: correlations with targets and between features.

All correlations of a table come out of one pass.  Each uses only the rows
where both values are present, and is undefined (null, never an error)
with fewer than two such rows or with a constant side.

Tasks multiply matrices of centred values and of their presence masks, one
product per Arrow batch, and hand on only the summed products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matframe.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

RELATIVE_ZERO = 1e-12


def pairwise_sums(rows: DataFrame, means: np.ndarray) -> np.ndarray:
    """For every pair of columns: rows with both, and over those rows the sums of x, x * x and x * y."""
    k = len(means)

    def add_up(batches):
        total = np.zeros((4, k, k))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - means
            there = ~np.isnan(x)
            x, there = np.where(there, x, 0), there.astype(float)
            total += there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.reshape(-1)])], ["sums"])

    cells = rows.mapInArrow(add_up, "sums array<double>").select(F.posexplode("sums").alias("place", "value"))
    flat = np.zeros(4 * k * k)
    for cell in cells.groupBy("place").agg(F.sum("value").alias("value")).collect():  # four values per pair
        flat[cell.place] = cell.value
    return flat.reshape(4, k, k)


def pairwise_pearson(df: DataFrame, columns: list[str]) -> dict[tuple[int, int], float]:
    """Pearson r for every pair (i < j) over pairwise-complete rows; undefined pairs are absent."""
    k = len(columns)
    rows = materialize(df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]))
    means = np.array([m or 0.0 for m in rows.agg(*map(F.avg, rows.columns)).first()])
    n, a, b, pxy = pairwise_sums(rows, means)
    out = {}
    for i in range(k):
        for j in range(i + 1, k):
            nij = n[i, j]
            if nij < 2:
                continue
            sxx = b[i, j] - a[i, j] ** 2 / nij
            syy = b[j, i] - a[j, i] ** 2 / nij
            sxy = pxy[i, j] - a[i, j] * a[j, i] / nij
            if sxx <= RELATIVE_ZERO * max(b[i, j], 1e-300) or syy <= RELATIVE_ZERO * max(b[j, i], 1e-300):
                continue
            r = sxy / math.sqrt(sxx * syy)
            out[(i, j)] = float(min(1.0, max(-1.0, r)))
    return out


def pearson(y: Column, x: Column) -> Column:
    """Pearson r over rows where both are non-null; null when undefined."""
    sxy = F.regr_sxy(y, x)
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(F.regr_count(y, x) >= 2, F.try_divide(sxy, denom))


def target_correlations(df: DataFrame, features: list[str], targets: list[str], top: int = 10) -> DataFrame:
    """Per target, the ``top`` features by absolute correlation (ties by name)."""
    cols = targets + features
    r = pairwise_pearson(df, cols)
    nt = len(targets)
    rows = [(targets[i], features[j - nt], abs(v)) for (i, j), v in r.items() if i < nt <= j]
    long = df.sparkSession.createDataFrame(rows, "target string, feature string, absolute_correlation double")
    # ``long`` holds at most targets x features rows.
    w = Window.partitionBy("target").orderBy(F.desc("absolute_correlation"), "feature")
    ranked = long.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("target", "rank", "feature", "absolute_correlation")


def correlated_feature_pairs(df: DataFrame, features: list[str], threshold: float = 0.95) -> DataFrame:
    """Feature pairs (a before b in column order) with |r| >= threshold, strongest first."""
    r = pairwise_pearson(df, features)
    rows = [(features[i], features[j], i, j, abs(v)) for (i, j), v in r.items() if abs(v) >= threshold]
    out = df.sparkSession.createDataFrame(
        rows, "feature_a string, feature_b string, _ia int, _ib int, absolute_correlation double")
    return out.orderBy(F.desc("absolute_correlation"), "_ia", "_ib") \
        .select("feature_a", "feature_b", "absolute_correlation")

"""Whitens embeddings with an eigendecomposition that grows row by row.

Each task keeps the spectrum of what it has read and adds centred rank-one terms
to it: the new eigenvalues are the roots of a secular equation, after directions
that the term leaves alone are set aside.  Spectra of tasks are joined the same
way, term by term.  A last pass over the vectors refines the result to full
precision (Rayleigh-Ritz) and another one measures what is left to the identity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matframe.llm.vectors import finite_vectors, lists_of, matrix_of
from matframe.session import new_folder, ship_with_tasks

ship_with_tasks(__name__)

#: A component c becomes the whole number floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Components from here on are left out, as they would not fit a 64-bit number.
LIMIT = float(1 << 45)
#: Eigenvalues below this share of the largest count as zero.
FLAT = 1e-10
#: Spectra that one task joins at a time.
JOINED = 16


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each of the ascending poles.

    Each root comes as the pole nearest to it and the offset from there, which
    keeps small distances exact.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    away = poles - poles[:, None]
    middle = 1 + (weights / (away - gaps[:, None] / 2)).sum(1)
    right = (middle < 0) & (np.arange(len(poles)) < len(poles) - 1)
    origin = np.arange(len(poles)) + right
    away = poles - poles[origin][:, None]
    low = np.where(right, -gaps / 2, 0.0)
    high = np.where(right, 0.0, gaps)
    for _ in range(60):
        offset = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (weights / (away - offset[:, None])).sum(1) > 0
        low, high = np.where(above, low, offset), np.where(above, offset, high)
    return origin, (low + high) / 2


def add_term(values: np.ndarray, vectors: np.ndarray, term: np.ndarray):
    """Eigenvalues (ascending) and eigenvectors after adding ``term`` times its transpose."""
    share = vectors.T @ term
    scale = max(values[-1], share @ share)
    if scale == 0:
        return values, vectors
    vectors = vectors.copy()
    for group in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > 1e-14 * scale) + 1):
        length = np.linalg.norm(share[group])
        if len(group) > 1 and length > 0:  # turn equal directions so that one takes the whole share
            mirror = share[group] / length
            mirror[-1] += 1.0 if mirror[-1] >= 0 else -1.0
            mirror /= np.linalg.norm(mirror)
            vectors[:, group] -= 2 * np.outer(vectors[:, group] @ mirror, mirror)
            share[group] -= 2 * (share[group] @ mirror) * mirror
            share[group[:-1]] = 0
    moved = np.flatnonzero(share ** 2 > 1e-30 * scale)
    poles, pulls = values[moved], share[moved]
    origin, offset = secular_roots(poles, pulls ** 2)
    # Distance of each pole (row) to each root (column).
    apart = (poles[origin] - poles[:, None]) + offset
    # The pulls for which these roots are exact give orthogonal eigenvectors.
    steps = poles - poles[:, None]
    np.fill_diagonal(steps, 1.0)
    ratio = apart / np.where(np.eye(len(poles), dtype=bool), 1.0, steps)
    pulls = np.copysign(np.sqrt(np.abs(ratio.prod(1))), pulls)
    turn = pulls[:, None] / apart
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[moved] = poles[origin] + offset
    vectors[:, moved] = vectors[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter (as eigenvalues and eigenvectors) of some vectors."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Spectrum:
        return cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    def add(self, count: int, mean: np.ndarray, terms: np.ndarray) -> None:
        """Add ``count`` vectors given by their mean and the terms of their scatter."""
        step = mean - self.mean
        total = self.count + count
        between = step * np.sqrt(self.count * count / total)
        for term in (*terms, between):
            self.values, self.vectors = add_term(self.values, self.vectors, term)
        self.mean, self.count = self.mean + step * count / total, total

    def add_rows(self, rows: np.ndarray) -> None:
        """Add vectors; a triangular factor gives their scatter in at most one term a component."""
        mean = rows.mean(0)
        self.add(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def join(self, other: Spectrum) -> None:
        self.add(other.count, other.mean,
                 (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


SPECTRUM = "part int, count long, mean array<double>, spread array<double>, axes array<double>"


def spectrum_row(part: int, found: Spectrum) -> dict:
    lists = (found.mean, found.values, found.vectors.reshape(-1))
    return dict(zip(["part", "count", "mean", "spread", "axes"],
                    [pa.array([part], pa.int32()), pa.array([found.count]),
                     *(lists_of(x[None]) for x in lists)]))


def incremental_spectrum(vectors: DataFrame, dim: int) -> Spectrum:
    """Spectrum of all vectors: one per task, then joined in groups until one is left."""

    def per_task(batches):
        found = Spectrum.empty(dim)
        for batch in batches:
            if len(batch):
                found.add_rows(matrix_of(batch["vector"]).astype(np.float64) - OFFSET)
        if found.count:
            yield pa.RecordBatch.from_pydict(spectrum_row(TaskContext.get().partitionId(), found))

    def join(table):
        joined = Spectrum.empty(dim)
        for row in sorted(table.to_pylist(), key=lambda row: row["part"]):
            joined.join(Spectrum(row["count"], np.array(row["mean"]), np.array(row["spread"]),
                                 np.array(row["axes"]).reshape(dim, dim)))
        return pa.table(spectrum_row(table["part"][0].as_py() // JOINED, joined))

    parts = vectors.mapInArrow(per_task, SPECTRUM)
    left = vectors.rdd.getNumPartitions()
    while left > 1:
        parts = parts.groupBy(F.floor(F.col("part") / JOINED)).applyInArrow(join, SPECTRUM)
        left = -(-left // JOINED)
    row = parts.first()
    return Spectrum(row["count"], np.array(row["mean"]), np.array(row["spread"]),
                    np.array(row["axes"]).reshape(dim, dim))


@dataclass
class Centre:
    """The exact mean of whole-number vectors: their number and component sums."""

    count: int
    sums: list[int]

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean; the whole part goes first, so that nothing is lost."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s % self.count / self.count for s in self.sums])
        return (rows - whole) - rest

    def squared(self, rows: np.ndarray) -> pa.Array:
        """Exact squared length of ``count`` * row - sums; null where 64 bits do not hold it."""
        whole = np.array([s // self.count for s in self.sums], np.int64)
        rest = np.array([s % self.count for s in self.sums], np.int64)
        scaled = self.count * (rows - whole) - rest  # wraps around, and so does the sum:
        exact = (scaled * scaled).sum(1)  # right wherever the true sum fits
        rough = ((self.deviations(rows) * self.count) ** 2).sum(1)
        return pa.array(exact, mask=rough >= 2.0 ** 63 * (1 - 1e-9))


def projected_scatter(vectors: DataFrame, centre: Centre, axes: np.ndarray) -> np.ndarray:
    """Covariance of the vectors as seen along ``axes`` (columns)."""
    width = axes.shape[1]

    def per_task(batches):
        total = np.zeros((width, width))
        for batch in batches:
            seen = centre.deviations(matrix_of(batch["vector"])) @ axes
            total += seen.T @ seen
        yield pa.RecordBatch.from_arrays([lists_of(total.reshape(1, -1))], ["scatter"])

    parts = vectors.mapInArrow(per_task, "scatter array<double>")
    cells = parts.select(F.posexplode("scatter").alias("place", "value"))
    found = cells.groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(width * width)
    for row in found:  # as many as the matrix has cells
        total[row.place] = row.value
    return total.reshape(width, width) / centre.count


def whiten(rows: DataFrame, components: int = 16, vector: str = "embedding",
           key: str = "vec_id") -> DataFrame:
    """Project every vector on the leading principal components, scaled to unit variance.

    Components c become whole numbers floor(64 * c) + 1000000.  Mean and
    covariance are those of the distinct whole vectors, so copies do not count.
    Returns one row per vector and component: ``key``, component (from 1, by
    falling variance), n (distinct vectors), deviation (exact squared length of
    n * vector - sums; null where 64 bits do not hold it), whitened, explained
    (the component's share of the variance) and identity_error (largest
    difference between the covariance of the result and the identity).

    Left out are rows whose vector is null or empty, has another length than
    most, holds null or non-finite components or reaches 2 ** 45, and components
    without variance: an empty table, or copies of one vector, give no rows.
    """
    spark = rows.sparkSession
    found = finite_vectors(rows, vector, key)
    found = found.filter(F.forall("vector", lambda x: F.abs(x) < LIMIT))
    whole = found.select("id", F.transform(
        "vector", lambda x: F.floor(x * SCALE) + F.lit(OFFSET)).alias("vector"))
    path = new_folder(spark, "distinct-vectors")
    whole.select("vector").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    schema = f"`{key}` long, component int, n long, deviation long, whitened double, " \
             "explained double, identity_error double"
    sums = distinct.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(
        F.sum("x").alias("total"), F.count("x").alias("n")).orderBy("place").collect()
    if not sums or sums[0].n < 2:
        return spark.createDataFrame([], schema)
    centre = Centre(sums[0].n, [row.total for row in sums])
    axes = incremental_spectrum(distinct, len(sums)).vectors
    values, turn = np.linalg.eigh(projected_scatter(distinct, centre, axes))
    order = np.argsort(-values)[:components]
    order = order[values[order] > FLAT * values.max()]
    scaled = (axes @ turn[:, order]) / np.sqrt(values[order])
    left = projected_scatter(distinct, centre, scaled) - np.eye(len(order))
    explained = F.array(*map(F.lit, (values[order] / values.sum()).tolist()))

    def project(batches):
        for batch in batches:
            points = matrix_of(batch["vector"])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], centre.squared(points), lists_of(centre.deviations(points) @ scaled)],
                [key, "deviation", "whitened"])

    projected = whole.mapInArrow(project, f"`{key}` long, deviation long, whitened array<double>")
    return projected.select(key, "deviation", F.posexplode("whitened").alias("place", "whitened")) \
        .select(key, (F.col("place") + 1).alias("component"), F.lit(centre.count).cast("long").alias("n"),
                "deviation", "whitened", F.get(explained, F.col("place")).alias("explained"),
                F.lit(float(np.abs(left).max())).alias("identity_error"))

"""Clusters vectors around centroids, block by block along a space-filling curve.

Vectors are sorted along a Hilbert curve and stored in small blocks, each with
the box that encloses it.  A centroid whose least distance to a box exceeds
another one's greatest distance is nearest to no vector of that block, so only
the remaining candidates are compared with the block's vectors.  All arithmetic
is on whole numbers: results do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matframe.llm.vectors import finite_vectors, lists_of, matrix_of
from matframe.session import new_folder, ship_with_tasks

ship_with_tasks(__name__)

#: A component becomes the whole number below this many times its value.
SCALE = 1024
#: Whole components stay below this, so that squared distances fit a 64-bit number.
LIMIT = 1 << 27
#: Up to this size, products of 64-bit floats are exact too, and faster.
EXACT_FLOAT = 1 << 21
#: Vectors of one block.  A box of few vectors is small and rules out more centroids.
BLOCK_ROWS = 64
#: The curve tells apart 2 ** CURVE_BITS intervals of each component.
CURVE_BITS = 2


def curve_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (row of whole numbers below 2 ** ``bits``) on a Hilbert curve.

    A place is a row of bits, most significant first.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns of the sub-cubes, largest first
        lower = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(turned, lower, swapped)
            axis ^= swapped
    planes = (axes[None] >> np.arange(bits - 1, -1, -1)[:, None, None]) & 1
    # A place's bits are the running parity of the cell's bits, plane by plane.
    return (np.cumsum(planes.reshape(-1, len(cells)), axis=0) & 1).T.astype(np.uint8)


@dataclass
class Centroids:
    """Whole-number centroids, and the exact search for the nearest of them."""

    points: np.ndarray

    def candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each box, which centroids may be nearest to some point in it."""
        low, high = low[:, None].astype(np.int64), high[:, None].astype(np.int64)
        below, above = low - self.points, self.points - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
        return least <= most.min(1, keepdims=True)

    def nearest(self, rows: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smallest of equals) and its squared distance."""
        points = self.points[among]
        small = max(np.abs(rows).max(), np.abs(points).max()) < EXACT_FLOAT
        rows, points = (x.astype(np.float64 if small else np.int64) for x in (rows, points))
        gap = (points ** 2).sum(1) - 2 * (rows @ points.T)
        best = gap.argmin(1)
        distance = gap[np.arange(len(rows)), best] + (rows ** 2).sum(1)
        return among[best], distance.astype(np.int64)

    def assign(self, batch: pa.RecordBatch):
        """ids, vectors, centroid numbers and squared distances of each block in a batch."""
        dim = self.points.shape[1]
        low, high = (np.frombuffer(b"".join(batch[name].to_pylist()), np.int32).reshape(-1, dim)
                     for name in ("low", "high"))
        for ids, packed, near in zip(batch["ids"], batch["vectors"], self.candidates(low, high)):
            rows = np.frombuffer(packed.as_py(), np.int32).reshape(-1, dim)
            yield ids.values, rows, *self.nearest(rows, np.flatnonzero(near))


def whole_vectors(rows: DataFrame, vector: str, key: str, dim: int) -> DataFrame:
    """id and vector of the usable rows, components scaled to whole numbers."""
    found = finite_vectors(rows, vector, key, dim)
    fits = F.forall("vector", lambda x: F.abs(x) < LIMIT // SCALE)
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("int"))
    return found.filter(fits).select("id", whole.alias("vector"))


def curve_blocks(vectors: DataFrame) -> DataFrame:
    """Sort vectors along the curve and store them in blocks with their boxes.

    The curve's cells divide the range of two standard deviations around each
    component's mean.  Equal vectors are spread by id.
    """
    spread = vectors.select(Summarizer.metrics("mean", "std").summary(
        array_to_vector("vector")).alias("s")).select("s.*").first()
    mean, std = spread.mean.toArray(), np.maximum(spread.std.toArray(), 1)
    cells = 1 << CURVE_BITS

    def add_place(batches):
        for batch in batches:
            inside = (matrix_of(batch["vector"]) - mean) / (4 * std) + 0.5
            cell = np.clip(np.floor(inside * cells), 0, cells - 1)
            places = np.packbits(curve_places(cell, CURVE_BITS), axis=1)
            places = [row.tobytes() for row in places]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.binary())],
                                             ["id", "vector", "place"])

    def pack(batches):
        for batch in batches:
            rows = matrix_of(batch["vector"]).astype(np.int32)
            starts = range(0, len(rows), BLOCK_ROWS)
            parts = [rows[a:a + BLOCK_ROWS] for a in starts]
            ids = pa.array([batch["id"].slice(a, BLOCK_ROWS).to_pylist() for a in starts],
                           pa.list_(pa.int64()))
            packed = [[p.tobytes() for p in parts], [p.min(0).tobytes() for p in parts],
                      [p.max(0).tobytes() for p in parts]]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.binary()) for x in packed)],
                                             ["ids", "vectors", "low", "high"])

    sorted_rows = vectors.mapInArrow(add_place, "id long, vector array<int>, place binary") \
        .repartitionByRange("place", "id").sortWithinPartitions("place", "id").drop("place")
    path = new_folder(vectors.sparkSession, "curve-blocks")
    sorted_rows.mapInArrow(pack, "ids array<long>, vectors binary, low binary, high binary") \
        .write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def cluster_totals(blocks: DataFrame, centroids: Centroids) -> dict[int, list[int]]:
    """For each centroid with vectors: their number, summed distance and component sums."""
    count = len(centroids.points)

    def add_up(batches):
        totals = np.zeros((count, 2 + centroids.points.shape[1]), np.int64)
        for batch in batches:
            for _, rows, nearest, distance in centroids.assign(batch):
                row = np.column_stack([np.ones_like(distance), distance, rows])
                for number in np.unique(nearest):
                    totals[number] += row[nearest == number].sum(0)
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), lists_of(totals[used])],
                                         ["cluster", "totals"])

    parts = blocks.mapInArrow(add_up, "cluster int, totals array<long>")
    parts = parts.select("cluster", F.posexplode("totals").alias("place", "total"))
    sums = parts.groupBy("cluster", "place").agg(F.sum("total").alias("total"))
    found: dict[int, dict[int, int]] = {}
    for row in sums.collect():  # bounded by centroids and components
        found.setdefault(row.cluster, {})[row.place] = row.total
    return {number: [own[i] for i in range(len(own))] for number, own in found.items()}


def cluster_vectors(rows: DataFrame, clusters: int = 8, rounds: int = 10, dim: int = 64,
                    seed: int = 3, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Cluster the vectors with exactly ``dim`` finite components.

    Components become whole numbers, ``SCALE`` times as large and rounded down.
    The first centroids are the vectors whose id hashes lowest with ``seed``,
    fewer than ``clusters`` if there are fewer vectors.  Each of ``rounds``
    assigns every vector to the nearest centroid, the smaller number among
    equals, and moves each centroid to its vectors' mean, rounded down; one
    without vectors stays.  Then vectors are assigned once more.

    Returns ``key``, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256.  Rows whose vector is null, has another length, holds null
    or non-finite components or reaches 2 ** 17 are left out.  Repeated ids and
    vectors each give a row; an empty table gives none.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, vector, key, dim)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order, "vector").limit(clusters).collect()
    schema = f"`{key}` long, cluster int, distance long"
    more = "cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], f"{schema}, {more}")
    centroids = Centroids(np.array([row.vector for row in first], np.int64))
    blocks = curve_blocks(vectors)
    for _ in range(rounds):
        moved = centroids.points.copy()
        for number, (count, _, *sums) in cluster_totals(blocks, centroids).items():
            moved[number] = [total // count for total in sums]
        centroids = Centroids(moved)

    def label(batches):
        for batch in batches:
            for ids, _, nearest, distance in centroids.assign(batch):
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(nearest, pa.int32()), pa.array(distance)],
                    [key, "cluster", "distance"])

    inertia = {number: own[1] for number, own in cluster_totals(blocks, centroids).items()}
    digests = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest()
               for point in centroids.points.tolist()]
    facts = spark.createDataFrame(
        [(n, own, sum(inertia.values()), digests[n]) for n, own in inertia.items()],
        f"cluster int, {more}")
    return blocks.mapInArrow(label, schema).join(F.broadcast(facts), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

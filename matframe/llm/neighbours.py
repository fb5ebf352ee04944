"""Finds near neighbours with learned partitions.

A sample's neighbour graph is cut into equal parts with few links between them.
A small classifier learns from that which parts hold a vector's neighbours, files
every vector under its likeliest part, and sends each query to as many likely
parts as a measured recall asks for.  Two such levels, one inside the other, keep
parts small as tables grow.  Vectors met there are compared exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matframe.llm.vectors import finite_vectors, lists_of, matrix_of
from matframe.session import new_folder, ship_with_tasks

ship_with_tasks(__name__)

#: Vectors that a partition holds on average, while there are few enough partitions.
PART_ROWS = 4096
#: Parts of each level at most.  Bounds what is broadcast: this many classifiers of this many parts.
MOST_PARTS = 256
#: Sampled vectors that one neighbour graph is built from, on average and at most.
SAMPLE, MOST_SAMPLED = 6000, 8000
#: Links of each sampled vector.
LINKS = 10
#: Sampled queries that measure recall.
TRIALS = 500
#: Candidates and queries that meet in one task.
TASK_ROWS, TASK_QUERIES = 16_384, 4096


def nearest(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int):
    """For each query the places in ``rows`` and distances of its ``k`` nearest others.

    A matrix product with its error bounds leaves few rows to compare exactly.
    Rows whose id is the query's ``own`` are passed over; equal distances go by id.
    """
    lengths = (rows ** 2).sum(1)
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256]
        size = (part ** 2).sum(1)[:, None] + lengths
        rough, slack = size - 2 * (part @ rows.T), 1e-13 * size
        rough[own[start:start + 256, None] == ids] = np.inf
        reach = np.partition(rough + slack, min(k, len(rows)) - 1, axis=1)[:, min(k, len(rows)) - 1]
        close = (rough - slack <= reach[:, None]) & (rough < np.inf)
        for query, near in zip(part, close):
            places = np.flatnonzero(near)
            gaps = np.sqrt(((rows[places] - query) ** 2).sum(1))
            best = np.lexsort((ids[places], gaps))[:k]
            yield places[best], gaps[best]


def halve(ends: np.ndarray, size: int, first: int) -> np.ndarray:
    """Mark ``size`` - ``first`` nodes so that few links (pairs of ``ends``) are cut.

    Nodes are ordered by the slowest mode of a random walk; then pairs of nodes
    change sides while that cuts fewer links.
    """
    a, b = np.concatenate([ends, ends[::-1]], axis=1)
    degree = np.maximum(np.bincount(a, minlength=size), 1)
    mode = np.random.default_rng(size).normal(size=size)
    for _ in range(60):
        mode = mode + np.bincount(a, mode[b], size) / degree
        mode -= mode.mean()
        mode /= np.linalg.norm(mode) or 1
    marked = np.zeros(size, bool)
    marked[np.argsort(mode, kind="stable")[first:]] = True
    for _ in range(20):
        gain = np.bincount(a, np.where(marked[a] != marked[b], 1, -1), size)
        sides = [np.flatnonzero(marked == side) for side in (False, True)]
        sides = [side[np.argsort(-gain[side], kind="stable")] for side in sides]
        pairs = min(map(len, sides))
        worth = int((gain[sides[0][:pairs]] + gain[sides[1][:pairs]] > 0).sum() + 1) // 2
        if not worth:
            break
        marked[sides[0][:worth]], marked[sides[1][:worth]] = True, False
    return marked


def balanced_parts(links: np.ndarray, parts: int) -> np.ndarray:
    """Deal the nodes of a graph (one row of neighbours each) into equal parts, cutting few links."""
    found = np.zeros(len(links), np.int64)
    ends = np.stack([np.repeat(np.arange(len(links)), links.shape[1]), links.reshape(-1)])
    todo = [(np.arange(len(links)), ends, 0, parts)]
    while todo:
        nodes, ends, start, count = todo.pop()
        found[nodes] = start
        if count == 1 or len(nodes) < 2:
            continue
        marked = halve(ends, len(nodes), len(nodes) * (count // 2) // count)
        for side, shift, own in ((False, 0, count // 2), (True, count // 2, count - count // 2)):
            kept = marked == side
            inner = ends[:, kept[ends].all(0)]
            todo.append((nodes[kept], np.cumsum(kept)[inner] - 1, start + shift, own))
    return found


def learn_parts(rows: np.ndarray, parts: int) -> np.ndarray:
    """Weights (components and a constant, by part) of a classifier for the parts of a sample.

    It learns, for each sampled vector, how its neighbours are spread over the
    parts (softmax regression, whole batches with momentum).
    """
    dim = rows.shape[1]
    if parts == 1 or len(rows) < 2:
        return np.zeros((dim + 1, parts))
    places = np.arange(len(rows))
    links = min(LINKS, len(rows) - 1)
    graph = np.array([near for near, _ in nearest(rows, rows, places, places, links)])
    part = balanced_parts(graph, parts)
    wanted = np.zeros((len(rows), parts))
    for column in (*graph.T, *[places] * 2):
        wanted[places, part[column]] += 1
    wanted /= links + 2
    mean, scale = rows.mean(0), rows.std() or 1.0
    inputs = np.column_stack([(rows - mean) / scale, np.ones(len(rows))])
    weights = np.zeros((dim + 1, parts))
    speed, rate = np.zeros_like(weights), 4.0 / np.linalg.norm(inputs, 2) ** 2 * len(rows)
    for _ in range(200):
        slope = inputs.T @ (likelihoods(inputs @ weights, parts) - wanted) / len(rows) + 1e-4 * weights
        speed = 0.9 * speed - rate * slope / 2
        weights += speed
    weights[:-1] /= scale
    weights[-1] -= mean @ weights[:-1]
    return weights


def likelihoods(scores: np.ndarray, parts: int) -> np.ndarray:
    """Softmax over each run of ``parts`` columns."""
    runs = scores.reshape(len(scores), -1, parts)
    runs = np.exp(runs - runs.max(2, keepdims=True))
    return (runs / runs.sum(2, keepdims=True)).reshape(scores.shape)


@dataclass
class Router:
    """Two levels of classifiers; a partition is a part of the second inside one of the first."""

    outer: np.ndarray
    inner: np.ndarray  # the classifiers of all outer parts, side by side
    mass: float = 1.0

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """How likely each partition is to hold neighbours of each row."""
        inputs = np.column_stack([rows, np.ones(len(rows))])
        parts = self.inner.shape[1] // self.outer.shape[1]
        outer = likelihoods(inputs @ self.outer, self.outer.shape[1])
        return np.repeat(outer, parts, axis=1) * likelihoods(inputs @ self.inner, parts)

    def home(self, rows: np.ndarray) -> np.ndarray:
        """The partition under which each row is filed."""
        slices = range(0, len(rows), 256)
        return np.concatenate([self.chances(rows[i:i + 256]).argmax(1) for i in slices])

    def visits(self, rows: np.ndarray) -> np.ndarray:
        """Flags the partitions in which to search for each row's neighbours."""
        chances = self.chances(rows)
        order = np.argsort(-chances, axis=1, kind="stable")
        ranked = np.take_along_axis(chances, order, 1)
        flags = np.zeros(chances.shape, bool)
        np.put_along_axis(flags, order, np.cumsum(ranked, 1) - ranked < self.mass, 1)
        return flags

    def calibrate(self, rows: np.ndarray, k: int, recall: float) -> None:
        """Choose the probability mass to visit by the recall of sampled queries in a sample."""
        if len(rows) < 2:
            return
        places = np.arange(len(rows))
        queries, own = rows[:TRIALS], places[:TRIALS]
        home = self.home(rows)
        needed = []
        for chances, (near, _) in zip(self.chances(queries), nearest(queries, rows, places, own, k)):
            order = np.argsort(-chances, kind="stable")
            before = np.empty(len(order))
            before[order] = np.cumsum(chances[order]) - chances[order]
            needed += before[home[near]].tolist()
        self.mass = float(np.quantile(needed, recall)) + 1e-9


def spread(share: Column, column: str) -> Column:
    """Whether a hash of ``column`` falls into a share of all rows."""
    return F.pmod(F.xxhash64(F.lit(7), column), F.lit(1 << 30)) < share * (1 << 30)


def learn_router(entries: DataFrame, total: int, k: int, recall: float, part_rows: int) -> Router:
    """Fit both levels of classifiers, each on a bounded sample of the vectors it will see."""
    wanted = min(math.ceil(total / part_rows), MOST_PARTS ** 2)
    outer_parts = math.ceil(math.sqrt(wanted))
    inner_parts = math.ceil(wanted / outer_parts)

    def fit(parts: int):
        def run(table):
            rows = matrix_of(table["vector"].combine_chunks())[:MOST_SAMPLED]
            return pa.table({"part": table["part"][:1],
                             "weights": lists_of(learn_parts(rows, parts).reshape(1, -1))})
        return run

    model = "part int, weights array<double>"
    sample = entries.filter(spread(F.lit(SAMPLE / total), "id")).select(
        F.lit(0).alias("part"), "vector")
    first = sample.groupBy("part").applyInArrow(fit(outer_parts), model).first()
    trial = np.array([row.vector for row in sample.limit(MOST_SAMPLED).collect()])
    dim = len(entries.first().vector)
    outer = np.array(first.weights).reshape(dim + 1, -1) if first else np.zeros((dim + 1, outer_parts))
    top = Router(outer, np.zeros((dim + 1, outer_parts)))

    def file(batches):
        for batch in batches:
            home = top.home(matrix_of(batch["vector"])) if len(batch) else []
            yield pa.RecordBatch.from_arrays([pa.array(home, pa.int32()), batch["vector"]],
                                             ["part", "vector"])

    inner = np.zeros((outer_parts, dim + 1, inner_parts))
    wide = entries.filter(spread(F.lit(SAMPLE * outer_parts / total), "id")).select("vector")
    for row in wide.mapInArrow(file, "part int, vector array<double>").groupBy("part").applyInArrow(
            fit(inner_parts), model).collect():
        inner[row.part] = np.array(row.weights).reshape(dim + 1, -1)
    router = Router(outer, inner.transpose(1, 0, 2).reshape(dim + 1, -1))
    router.calibrate(trial, k, recall)
    return router


def shares(rows: DataFrame, most: int, name: str) -> DataFrame:
    """How many tasks share each partition's rows, so that none takes many more than ``most``."""
    return rows.groupBy("part").agg(F.ceil(F.count("*") / most).cast("int").alias(name))


def nearest_neighbours(rows: DataFrame, queries: Column, k: int = 10, recall: float = 0.97,
                       part_rows: int = PART_ROWS, vector: str = "embedding",
                       key: str = "vec_id") -> DataFrame:
    """The ``k`` nearest other rows (Euclidean distance) of the rows that ``queries`` selects.

    ``queries`` is a condition on the column id.  ``recall`` is the share of true
    neighbours that sampled queries must find within the sample; in the whole
    table neighbours are closer, so at least as many are found.  Fitting reads a
    sample of about ``SAMPLE`` vectors per classifier; every vector is filed.

    Returns query_id, rank (from 1), vec_id and score (the distance); equal
    distances go by vec_id.  A query gets all other rows if there are fewer than
    ``k``.  Vectors that are null, zero, of another length than most or hold null
    or non-finite components take no part; an empty table gives no rows.
    """
    spark = rows.sparkSession
    usable = finite_vectors(rows, vector, key).filter(F.exists("vector", lambda x: x != 0))
    # Of equal vectors only the k + 1 smallest ids can appear in an answer.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    path = new_folder(spark, "neighbour-entries")
    usable.withColumn("place", place).filter(F.col("place") <= k + 1).drop("place").write.parquet(path)
    entries = spark.read.parquet(path)
    total = entries.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    learned = learn_router(entries, total, k, recall, part_rows)
    # Plain arrays travel: workers need not have this package installed.
    model = spark.sparkContext.broadcast((learned.outer, learned.inner, learned.mass))
    filed = "part int, id long, vector array<double>"

    def file(batches):
        router = Router(*model.value)
        for batch in batches:
            if len(batch):
                home = pa.array(router.home(matrix_of(batch["vector"])), pa.int32())
                yield pa.RecordBatch.from_arrays([home, batch["id"], batch["vector"]],
                                                 ["part", "id", "vector"])

    def visit(batches):
        router = Router(*model.value)
        for batch in batches:
            points = matrix_of(batch["vector"])
            for start in range(0, len(points), 256):
                row, part = np.nonzero(router.visits(points[start:start + 256]))
                row = pa.array(row + start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), batch["id"].take(row), batch["vector"].take(row)],
                    ["part", "id", "vector"])

    def compare(own, others):
        if not len(own) or not len(others):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        ids, names = (t["id"].to_numpy() for t in (others, own))
        points, asked = (matrix_of(t["vector"].combine_chunks()) for t in (others, own))
        found = list(nearest(asked, points, ids, names, k))
        return pa.table({"query_id": np.repeat(names, [len(near) for near, _ in found]),
                         "vec_id": ids[np.concatenate([near for near, _ in found])],
                         "score": np.concatenate([gaps for _, gaps in found])})

    members = entries.mapInArrow(file, filed)
    visits = usable.filter(queries).mapInArrow(visit, filed)
    split = shares(members, TASK_ROWS, "row_tasks").join(shares(visits, TASK_QUERIES, "query_tasks"), "part")
    pick = lambda tasks: F.pmod(F.xxhash64("id"), F.col(tasks)).cast("int")
    every = lambda tasks: F.explode(F.sequence(F.lit(0), F.col(tasks) - 1))
    members = members.join(F.broadcast(split), "part").select(
        "part", pick("row_tasks").alias("a"), every("query_tasks").alias("b"), "id", "vector")
    visits = visits.join(F.broadcast(split), "part").select(
        "part", every("row_tasks").alias("a"), pick("query_tasks").alias("b"), "id", "vector")
    met = visits.groupBy("part", "a", "b").cogroup(members.groupBy("part", "a", "b")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return met.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

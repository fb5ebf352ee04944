"""Random forests and extremely randomized trees, grown without a depth limit.

A node tries a few random features and takes the split that reduces the weighted
squared error most; for a 0/1 label this ranks splits as the Gini impurity does.
Random forests draw rows with replacement for each tree and search the best
threshold; extremely randomized trees (Geurts et al., 2006) use all rows and try
one random threshold.  Nodes that are pure, constant or single rows become leaves.

Rows stay where they are while histograms split the nodes that are too large for
a task.  Then the rows of each remaining node meet in one task, which grows the
rest of that subtree; in a table of up to ``TASK_ROWS`` rows that is the whole
tree.  New rows meet the stored subtrees in the same way, so only the few splits
above them pass through the driver.  Rows travel in compressed blocks.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matframe.session import materialize, ship_with_tasks

ship_with_tasks(__name__)

#: Rows that one task grows a tree from.
TASK_ROWS = 50_000
#: Intervals into which histograms cut each feature.
BINS = 256
#: Large nodes whose histograms are gathered at a time.
NODES_AT_ONCE = 1000
#: Nodes above the subtrees that are sent to tasks at a time (24 bytes each).
NODES_SENT = 2_500_000
#: Rows that a task packs at a time.
PACKED_ROWS = 100_000
#: How features are packed.
KINDS = {"double": "f8", "float": "f4"}
#: In place of a left child: a leaf, or a node whose subtree is stored apart.
LEAF, BELOW = -1, -2
#: The part of a tree above its subtrees is stored under this node number.
UPPER = -1
#: ``number`` is the threshold of a split or, where ``feature`` is ``LEAF``, the value of a leaf;
#: ``left`` is stored for the upper part only, and ``gain`` has one sum per feature.
TREE = "tree int, node int, feature array<smallint>, number array<double>, left array<int>, gain array<double>"
#: Rows on their way to a subtree, in the order of ``part``.
PACKED = "part long, tree int, node int, rows int, x binary, rest binary"
PACKED_ARROW = pa.schema([("part", pa.int64()), ("tree", pa.int32()), ("node", pa.int32()), ("rows", pa.int32()),
                          ("x", pa.binary()), ("rest", pa.binary())])
TREE_ARROW = pa.schema([("tree", pa.int32()), ("node", pa.int32()), ("feature", pa.list_(pa.int16())),
                        ("number", pa.list_(pa.float64())), ("left", pa.list_(pa.int32())),
                        ("gain", pa.list_(pa.float64()))])
#: Chances of being drawn at most 0, 1, 2, ... times in as many draws as there are rows.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


@dataclass(frozen=True)
class Growth:
    """How trees grow: features tried per node, depth limit, and the two kinds' differences."""

    tried: int
    depth: int | None
    random_cuts: bool
    bootstrap: bool
    seed: int

    def draws(self, ids: np.ndarray, tree: int) -> np.ndarray:
        """How often each row takes part in a tree, whichever task asks."""
        if not self.bootstrap:
            return np.ones(len(ids))
        mixed = ids.astype(np.uint64) ^ np.random.default_rng([self.seed, tree]).integers(2 ** 64, size=1, dtype=np.uint64)
        for _ in range(2):
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return np.searchsorted(DRAWN, (mixed >> np.uint64(11)) * 2.0 ** -53).astype(float)


def split_gain(left_weight, left_total, weight, total):
    """Reduction of the weighted squared error, for totals of the label less a constant."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return (left_total ** 2 / left_weight + (total - left_total) ** 2 / (weight - left_weight)
                - total ** 2 / weight)


def best_cuts(seen: np.ndarray, at: np.ndarray, starts: np.ndarray, w: np.ndarray, wy: np.ndarray,
              weight: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Best threshold of each node for each column of ``seen``; rows are sorted by node (``at``)."""
    cuts = np.empty((len(starts), seen.shape[1]))
    for j, column in enumerate(seen.T):
        order = np.lexsort((column, at))
        value, own, own_y = column[order], w[order], wy[order]
        left, left_y = np.cumsum(own), np.cumsum(own_y)
        left -= (left[starts] - own[starts])[at]
        left_y -= (left_y[starts] - own_y[starts])[at]
        gain = split_gain(left, left_y, weight[at], total[at])
        gain[np.append((at[1:] != at[:-1]) | (value[1:] == value[:-1]), True)] = -np.inf
        hits = np.flatnonzero(gain == np.maximum.reduceat(gain, starts)[at])
        first = hits[np.searchsorted(at[hits], np.arange(len(starts)))]
        above = value[np.minimum(first + 1, len(value) - 1)]
        middle = (value[first] + above) / 2
        cuts[:, j] = np.where(middle < above, middle, value[first])
    return cuts


def grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, how: Growth, depth: int | None,
         rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Grow a subtree, a level at a time: feature, threshold, left child, value and gain by node.

    The right child follows the left one.
    """
    levels, size = [], 1
    at, mean = np.zeros(len(y), np.int64), np.average(y, weights=w)
    while len(at):
        order = np.argsort(at, kind="stable")
        x, y, w, at = x[order], y[order], w[order], at[order]
        wy = w * (y - mean)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        low, high = np.minimum.reduceat(x, starts), np.maximum.reduceat(x, starts)
        weight, total = np.add.reduceat(w, starts), np.add.reduceat(wy, starts)
        chance = np.where(high > low, rng.random(low.shape), 2.0)
        tries = np.argsort(chance, axis=1)[:, :how.tried]
        varies = np.take_along_axis(chance, tries, 1) < 2
        seen = np.take_along_axis(x, tries[at], 1)
        if how.random_cuts:
            low, high = np.take_along_axis(low, tries, 1), np.take_along_axis(high, tries, 1)
            cuts = low + rng.random(low.shape) * (high - low)
            cuts = np.where(cuts < high, cuts, low)
        else:
            cuts = best_cuts(seen, at, starts, w, wy, weight, total)
        goes_left = seen <= cuts[at]
        gain = split_gain(np.add.reduceat(w[:, None] * goes_left, starts),
                          np.add.reduceat(wy[:, None] * goes_left, starts), weight[:, None], total[:, None])
        best = np.where(varies, gain, -np.inf).argmax(1)
        node = np.arange(len(starts))
        splits = varies.any(1) & (np.minimum.reduceat(y, starts) < np.maximum.reduceat(y, starts))
        if depth is not None and len(levels) >= depth:
            splits[:] = False
        left = np.where(splits, size + 2 * (np.cumsum(splits) - 1), LEAF)
        levels.append((tries[node, best], cuts[node, best], left, total / weight + mean,
                       np.where(splits, np.maximum(gain[node, best], 0), 0)))
        stays = splits[at]
        child = left[at] - size + ~goes_left[np.arange(len(at)), best[at]]
        x, y, w, at = x[stays], y[stays], w[stays], child[stays]
        size += 2 * int(splits.sum())
    return tuple(np.concatenate(column) for column in zip(*levels))


def last_node(x: np.ndarray, feature, threshold, left) -> np.ndarray:
    """The node at which each row's way down ends."""
    at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
    while (inner := left[at] >= 0).any():
        at = np.where(inner, left[at] + (x[rows, feature[at]] > threshold[at]), at)
    return at


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def squeezed(columns: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(columns.T), "zstd", asbytes=True)


def restored(table: pa.Table, column: str, width: int, kind: str) -> np.ndarray:
    """All rows packed in a column of blocks, as one matrix."""
    parts = []
    for block, rows in zip(table[column], table["rows"].to_pylist()):
        data = pa.decompress(block.as_buffer(), rows * width * np.dtype(kind).itemsize, "zstd")
        parts.append(np.frombuffer(data, kind).reshape(width, rows).T)
    return np.concatenate(parts)


def subtree(tree: int, node: int, grown, features: int) -> dict:
    feature, threshold, left, value, gain = grown
    ends = left < 0
    return {"tree": tree, "node": node, "feature": np.where(ends, LEAF, feature).tolist(),
            "number": np.where(ends, value, threshold).tolist(), "left": None,
            "gain": np.bincount(feature, gain, features).tolist()}


def left_children(feature: np.ndarray) -> np.ndarray:
    """Left child of each node of a subtree, whose nodes are numbered level by level."""
    splits = feature != LEAF
    return np.where(splits, 2 * np.cumsum(splits) - 1, LEAF)


class UpperTree:
    """The splits of one tree down to nodes that fit a task."""

    def __init__(self) -> None:
        self.feature, self.threshold, self.left, self.value, self.gain = [0], [0.0], [BELOW], [0.0], [0.0]
        self.depth, self.attempts, self.large = [0], [0], {0}

    def arrays(self) -> list[np.ndarray]:
        return [np.array(c) for c in (self.feature, self.threshold, self.left, self.value, self.gain)]

    def split(self, found, how: Growth, task_rows: int, features: int) -> None:
        """Take in the split found for a large node, or give it other features to try."""
        node = found["node"]
        self.value[node] = found["value"]
        if found["feature"] is None:
            self.attempts[node] += 1
            if self.attempts[node] * how.tried >= features:
                self.left[node] = LEAF
                self.large.remove(node)
            return
        self.feature[node], self.threshold[node], self.gain[node] = found["feature"], found["threshold"], found["gain"]
        self.left[node] = len(self.left)
        self.large.remove(node)
        for rows in (found["left_rows"], found["right_rows"]):
            ends = how.depth is not None and self.depth[node] + 1 >= how.depth
            if rows > task_rows and not ends:
                self.large.add(len(self.left))
            for column, start in ((self.feature, 0), (self.threshold, 0.0), (self.left, BELOW), (self.value, 0.0),
                                  (self.gain, 0.0), (self.depth, self.depth[node] + 1), (self.attempts, 0)):
                column.append(start)


def tried_features(how: Growth, tree: int, node: int, attempt: int, features: int) -> np.ndarray:
    order = np.random.default_rng([how.seed, tree, node]).permutation(features)
    return order[attempt * how.tried:(attempt + 1) * how.tried]


def split_large_nodes(base: DataFrame, upper: list[UpperTree], edges: np.ndarray, how: Growth) -> list:
    """Best split of each large node, from histograms that every task adds up for its own rows."""
    every = [(tree, node) for tree, own in enumerate(upper) for node in sorted(own.large)]
    found = []
    for start in range(0, len(every), NODES_AT_ONCE):
        chosen = every[start:start + NODES_AT_ONCE]
        trees = {tree: upper[tree].arrays()[:3] for tree, _ in chosen}
        tries = {key: tried_features(how, *key, upper[key[0]].attempts[key[1]], len(edges)) for key in chosen}

        def count(batches):
            totals = {key: np.zeros((3, len(own), BINS)) for key, own in tries.items()}
            for batch in batches:
                x, y, w = matrix(batch["x"]), batch["y"].to_numpy(), batch["w"].to_numpy()
                ids = batch["id"].to_numpy()
                place = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
                for tree, splits in trees.items():
                    at, own = last_node(x, *splits), w * how.draws(ids, tree)
                    for node in np.unique(at):
                        if (tree, node) in tries:
                            rows = np.flatnonzero((at == node) & (own > 0))
                            for j, feature in enumerate(tries[tree, node]):
                                bins = place[rows, feature]
                                for k, weights in enumerate((None, own[rows], own[rows] * y[rows])):
                                    totals[tree, node][k, j] += np.bincount(bins, weights, BINS)
            for (tree, node), total in totals.items():
                if total[0].any():
                    yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()),
                                                      "node": pa.array([node], pa.int32()),
                                                      "totals": pa.array([total.reshape(-1)])})

        def choose(names, table):
            key = tuple(name.as_py() for name in names)
            rows, weight, total = matrix(table["totals"]).sum(0).reshape(3, -1, BINS)
            mean = total[0].sum() / weight[0].sum()
            left = [np.cumsum(c, axis=1)[:, :-1] for c in (rows, weight, total - mean * weight)]
            valid = (left[0] > 0) & (left[0] < rows[0].sum())
            if how.random_cuts:  # one threshold between the least and the greatest bin in use
                rng = np.random.default_rng([how.seed, *key, 1])
                for row in valid:
                    cuts = np.flatnonzero(row)
                    row[:] = False
                    if len(cuts):
                        row[rng.choice(cuts)] = True
            gain = np.where(valid, split_gain(left[1], left[2], weight[0].sum(), 0.0), -np.inf)
            j, b = np.unravel_index(gain.argmax(), gain.shape)
            feature = int(tries[key][j])
            split = {"feature": feature, "threshold": float(edges[feature][b]), "gain": float(gain[j, b]),
                     "left_rows": int(left[0][j, b]), "right_rows": int(rows[0].sum() - left[0][j, b])}
            split = {name: [value if valid.any() else None] for name, value in split.items()}
            return pa.table({"tree": [key[0]], "node": [key[1]], "value": [float(mean)], **split}).cast(pa.schema([
                ("tree", pa.int32()), ("node", pa.int32()), ("value", pa.float64()), ("feature", pa.int32()),
                ("threshold", pa.float64()), ("gain", pa.float64()), ("left_rows", pa.int64()),
                ("right_rows", pa.int64())]))

        found += base.mapInArrow(count, "tree int, node int, totals array<double>").groupBy(
            "tree", "node").applyInArrow(choose, "tree int, node int, value double, feature int, threshold double, "
                                                 "gain double, left_rows long, right_rows long").collect()
    return found


def to_subtrees(base: DataFrame, splits: list, columns: list[str], weigh, all_rows: bool = False) -> DataFrame:
    """Pack the rows of ``base`` by the node at which each tree's upper part leaves them.

    ``splits`` holds feature, threshold and left child of each upper part.  ``weigh``
    gives the rows' weights in a tree; rows without one are left out unless ``all_rows``.
    ``columns`` and then the weights travel beside the features.
    """
    def dealing(first, portion):
        def deal(batches):
            part, waiting = TaskContext.get().partitionId() << 32, []
            for batch in chain(batches, [None]):
                if batch is not None:
                    waiting.append(batch)
                if not waiting or batch is not None and sum(map(len, waiting)) < PACKED_ROWS:
                    continue
                table, waiting, part = pa.Table.from_batches(waiting), [], part + 1
                x, rest = matrix(table["x"]), [table[c].to_numpy() for c in columns]
                for tree, upper in enumerate(portion, first):
                    at, own = last_node(x, *upper), weigh(table, tree)
                    rows = np.flatnonzero((own > 0) | all_rows)
                    rows = rows[np.argsort(at[rows], kind="stable")]
                    groups = np.split(rows, np.flatnonzero(np.diff(at[rows])) + 1) if len(rows) else []
                    yield pa.RecordBatch.from_pylist([
                        {"part": part, "tree": tree, "node": at[g[0]], "rows": len(g), "x": squeezed(x[g]),
                         "rest": squeezed(np.column_stack([c[g] for c in (*rest, own)]))}
                        for g in groups if upper[2][at[g[0]]] == BELOW], PACKED_ARROW)
        return deal

    portions, sent = [[]], 0
    for upper in splits:
        if sent + len(upper[0]) > NODES_SENT and portions[-1]:
            portions.append([])
            sent = 0
        portions[-1].append(upper)
        sent += len(upper[0])
    firsts = np.cumsum([0, *map(len, portions)]).tolist()
    return reduce(DataFrame.unionByName, [base.mapInArrow(dealing(first, portion), PACKED)
                                          for first, portion in zip(firsts, portions)])


def tasks_for(spark: SparkSession, groups: int) -> int:
    """Tasks for as many subtrees: enough to share them out evenly, and few subtrees in each."""
    return max(1, min(groups, 8 * spark.sparkContext.defaultParallelism), groups // 16)


@dataclass
class Forest:
    """A fitted forest: one row per tree (``UPPER``) and per subtree stored apart."""

    trees: DataFrame
    n_trees: int
    task: str
    precision: str = "double"

    def predict(self, rows: DataFrame, key: str, features: list[str]) -> DataFrame:
        """Adds ``prediction`` (and ``probability``): the mean of what the trees say."""
        rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
        upper = self.trees.filter(F.col("node") == UPPER).orderBy("tree").collect()
        splits = [[np.array(c) for c in (r.feature, r.number, r.left)] for r in upper]
        base = rows.select(F.col("_row").alias("id"), F.array(
            *[F.col(c).cast(self.precision) for c in features]).alias("x"))
        sent = to_subtrees(base, splits, ["id"], lambda table, _: np.ones(len(table), np.int64))
        below = self.trees.filter(F.col("node") != UPPER)
        groups, width, kind = below.count(), len(features), KINDS[self.precision]
        # Where many rows are scored, each subtree meets them in several shares.
        shares = math.ceil(rows.count() * self.n_trees / groups / TASK_ROWS) or 1
        tasks, by = tasks_for(rows.sparkSession, groups * shares), ["tree", "node", "share"]
        sent = sent.withColumn("share", F.pmod(F.xxhash64("part"), F.lit(shares)).cast("int"))
        below = below.select("tree", "node", "feature", "number", F.explode(
            F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))

        def vote(blocks, stored):
            if not blocks.num_rows:
                return pa.table({"_row": pa.array([], pa.int64()), "vote": pa.array([], pa.float64())})
            feature, number = (stored[c].combine_chunks().flatten().to_numpy() for c in ("feature", "number"))
            at = last_node(restored(blocks, "x", width, kind), feature, number, left_children(feature))
            return pa.table({"_row": restored(blocks, "rest", 2, "i8")[:, 0], "vote": number[at]})

        votes = sent.repartition(tasks, *by).groupBy(*by).cogroup(below.repartition(tasks, *by).groupBy(*by)) \
            .applyInArrow(vote, "_row long, vote double")
        mean = votes.groupBy("_row").agg((F.sum("vote") / self.n_trees).alias("prediction"))
        out = rows.join(mean, "_row", "left").drop("_row")
        if self.task == "classification":
            return out.withColumn("probability", F.col("prediction")) \
                .withColumn("prediction", F.when(F.col("probability") >= 0.5, 1.0).otherwise(0.0))
        return out

    def importances(self, features: int) -> np.ndarray:
        """Mean share of each feature in the error that a tree's splits remove."""
        gains = self.trees.select("tree", F.posexplode("gain").alias("feature", "gain")).groupBy(
            "tree", "feature").agg(F.sum("gain").alias("gain")).collect()
        found = np.zeros((self.n_trees, features))
        for row in gains:
            found[row.tree, row.feature] = row.gain
        whole = found.sum(1, keepdims=True)
        return (found / np.where(whole > 0, whole, 1)).mean(0)

    def save(self, path: str) -> None:
        self.trees.write.mode("overwrite").parquet(os.path.join(path, "trees"))
        self.trees.sparkSession.createDataFrame(
            [(self.n_trees, self.task, self.precision)], "n_trees int, task string, precision string") \
            .coalesce(1).write.mode("overwrite").json(os.path.join(path, "settings"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        settings = spark.read.json(os.path.join(path, "settings")).first()
        return cls(spark.read.parquet(os.path.join(path, "trees")), settings["n_trees"], settings["task"],
                   settings["precision"])


def features_tried(max_features: str | int | None, count: int) -> int:
    if max_features == "sqrt":
        return max(1, int(math.sqrt(count)))
    return count if max_features in (None, "all") else max(1, min(count, int(max_features)))


def grow_trees(base: DataFrame, how: Growth, n_trees: int, features: int, rows: int, task_rows: int,
               kind: str) -> DataFrame:
    """Split large nodes where the rows are, then grow each subtree in one task."""
    spark = base.sparkSession
    upper = [UpperTree() for _ in range(n_trees)]
    if rows > task_rows:
        columns = base.select(*[F.get("x", F.lit(j)).alias(f"x{j}") for j in range(features)])
        shares = [i / BINS for i in range(1, BINS)]
        edges = [np.unique(e) for e in columns.approxQuantile(columns.columns, shares, 1 / (4 * BINS))]
        while any(tree.large for tree in upper):
            for found in split_large_nodes(base, upper, edges, how):
                upper[found.tree].split(found, how, task_rows, features)
    splits, depths = [tree.arrays() for tree in upper], [tree.depth for tree in upper]

    def finish(names, table):
        tree, node = (name.as_py() for name in names)
        table = table.sort_by("part")
        x, (y, w, own) = restored(table, "x", features, kind).astype(float), restored(table, "rest", 3, "f8").T
        if not own.any():  # a handful of rows may all miss the draw
            own = w
        drawn, depth = own > 0, None if how.depth is None else how.depth - depths[tree][node]
        grown = grow(x[drawn], y[drawn], own[drawn], how, depth, np.random.default_rng([how.seed, tree, node]))
        return pa.Table.from_pylist([subtree(tree, node, grown, features)], TREE_ARROW)

    sent = to_subtrees(base, [own[:3] for own in splits], ["y", "w"], lambda table, tree: table["w"].to_numpy()
                       * how.draws(table["id"].to_numpy(), tree), all_rows=rows <= 100)
    groups = sum(int((own[2] == BELOW).sum()) for own in splits)
    below = sent.repartition(tasks_for(spark, groups), "tree", "node").groupBy("tree", "node").applyInArrow(finish, TREE)
    above = []
    for tree, (feature, threshold, left, value, gain) in enumerate(splits):
        above.append((tree, UPPER, feature.tolist(), threshold.tolist(), np.where(left == LEAF, BELOW, left).tolist(),
                      np.bincount(feature, gain, features).tolist()))
        above += [(tree, int(node), [LEAF], [float(value[node])], None, [0.0] * features)
                  for node in np.flatnonzero(left == LEAF)]
    return spark.createDataFrame(above, TREE).unionByName(below)


def fit_forest(train: DataFrame, key: str, features: list[str], label: str, kind: str = "random_forest",
               task: str = "regression", n_trees: int = 150, max_features: str | int | None = "sqrt", seed: int = 42,
               weight_col: str | None = None, max_depth: int | None = None, task_rows: int = TASK_ROWS) -> Forest:
    """Grow a ``random_forest`` or ``extra_trees``.

    ``train`` needs non-null features and label (impute first).  Rows without a
    positive weight are ignored.  For classification the label is 0/1 and leaf
    values are the weighted share of class 1.
    """
    how = Growth(features_tried(max_features, len(features)), max_depth, kind == "extra_trees",
                 kind == "random_forest", seed)
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    base = materialize(train.select(
        F.xxhash64(key).alias("id"), F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
        F.col(label).cast("double").alias("y"), weight.alias("w")).filter("w > 0"))
    count = base.count()
    if not count:
        raise ValueError("no training rows with a positive weight")
    # In a large table, seven digits are enough to split on and halve what travels.
    precision = "float" if count > task_rows else "double"
    parts = max(base.sparkSession.sparkContext.defaultParallelism, math.ceil(count / PACKED_ROWS))
    base = materialize(base.withColumn("x", F.col("x").cast(f"array<{precision}>"))
                       .repartitionByRange(parts, "id").sortWithinPartitions("id"))
    trees = grow_trees(base, how, n_trees, len(features), count, task_rows, KINDS[precision])
    return Forest(materialize(trees), n_trees, task, precision)

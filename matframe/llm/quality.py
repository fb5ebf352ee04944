"""Quality classifier learned from trusted positives and unlabelled web text.

Positive-unlabelled learning needs no trusted negatives: the loss on negatives
is the loss on unlabelled text less the share that positives cause in it, and
is kept from falling below zero.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matframe.llm.texts import map_texts, mix
from matframe.session import ship_with_tasks

ship_with_tasks(__name__)

BUCKETS = 1024


def bucket_of_pairs() -> np.ndarray:
    """Hash bucket of each pair of neighbouring bytes."""
    return (mix(np.arange(1, 65537, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)


def describe(text: str, buckets: np.ndarray) -> np.ndarray:
    """Hashed shares of byte pairs and a few measures of repetition and form."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.int64)
    out = np.zeros(BUCKETS + 8, np.float32)
    words = text.split()
    if len(data) > 1:
        counts = np.bincount(buckets[data[:-1] * 256 + data[1:]], minlength=BUCKETS)
        out[:BUCKETS] = np.sqrt(counts / (len(data) - 1))
    if words:
        count = len(words)
        upper = np.count_nonzero((data >= 65) & (data <= 90)) / len(data)
        letters = np.count_nonzero((data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122))
        out[BUCKETS:] = [len(set(words)) / count ** 0.9, len(text) / count / 10, upper,
                         sum(map(str.__eq__, words, words[1:])) / count, letters / len(data),
                         np.log(count) / 10, text.count("\n") / count, 1]
    return out


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 400, rate: float = 0.03, decay: float = 1e-5) -> dict:
    """Minimise the non-negative risk of a logistic model by full-batch Adam steps."""
    centre, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    positive, unlabelled = (positive - centre) / spread, (unlabelled - centre) / spread
    weights = np.zeros(positive.shape[1] + 1, np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    chance = lambda rows: 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30)))
    loss = lambda p: -np.log(np.maximum(p, 1e-12)).mean()

    def slope(rows, residual):
        return np.append(rows.T @ residual, residual.sum()) / len(rows)

    for step in range(1, steps + 1):
        p, u = chance(positive), chance(unlabelled)
        negative = loss(1 - u) - prior * loss(1 - p)
        gradient = slope(unlabelled, u) - prior * slope(positive, p)
        if negative >= 0:
            gradient += prior * slope(positive, p - 1)
        else:
            gradient = -gradient
        gradient = gradient + decay * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)
                           / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    scaled = weights[:-1] / spread
    return {"weights": scaled, "bias": float(weights[-1] - centre @ scaled)}


def score_quality(docs: DataFrame, labels: DataFrame, learn_from, rows: int = 12_000) -> DataFrame:
    """Chance that each whole text of ``docs`` (doc_id, text) is of good quality.

    ``labels`` (doc_id, quality) marks trusted positives (1); ``learn_from`` is
    a condition on doc_id that admits rows to learning.  At most ``rows``
    positives and ``rows`` unlabelled texts are fitted.  The class prior is the
    share of positives among labelled rows.  Returns doc_id and score (0 to
    1); null counts as empty.  Without any positive, every score is 0.5.
    """
    order = F.xxhash64("doc_id")
    usable = labels.filter(learn_from & F.col("quality").isNotNull())
    prior = usable.agg(F.avg("quality")).first()[0]
    texts = docs.filter(learn_from).select("doc_id", "text")
    chosen = usable.filter("quality = 1").select("doc_id").distinct().orderBy(order).limit(rows)
    web = texts.select("doc_id").orderBy(order).limit(rows).select("doc_id", F.lit(0).alias("sure"))
    picked = chosen.select("doc_id", F.lit(1).alias("sure")).unionByName(web)
    buckets = bucket_of_pairs()
    sample = texts.join(F.broadcast(picked), "doc_id")

    def describe_all(found):
        return [[describe(t, buckets).astype(np.float16).tobytes() for t in found]]

    sample = sample.withColumn("doc_id", F.col("sure"))
    got = map_texts(sample, describe_all, "features binary").collect() if prior else []
    matrix = {sure: np.array([np.frombuffer(r.features, np.float16) for r in got
                              if r.doc_id == sure], np.float32) for sure in (0, 1)}
    model = {"weights": np.zeros(BUCKETS + 8, np.float32), "bias": 0.0}
    if len(matrix[1]) and len(matrix[0]):
        model = fit_positive_unlabelled(matrix[1], matrix[0], min(prior, 0.99))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(found):
        weights, bias = shared.value["weights"], shared.value["bias"]
        margin = np.array([describe(t, buckets) @ weights for t in found], np.float64) + bias
        return [1 / (1 + np.exp(-np.clip(margin, -30, 30)))]

    return map_texts(docs, score, "score double")

"""The operators on embedding vectors against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from matframe.llm import clusters, neighbours, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, vector int"


def frame(spark, vectors):
    """Rows with extra columns whose names clash with those the operators use inside."""
    rows = [(i, v, 1, "x", 2) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def vectors_of(count: int, dim: int, centres: int = 3, seed: int = 1) -> list:
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(centres, dim))
    found = middles[rng.integers(0, centres, count)] + 0.3 * rng.normal(size=(count, dim))
    return found.astype(np.float32).tolist()


def odd_vectors(dim: int) -> list:
    """Vectors that no operator can use."""
    return [None, [], [1.0] * (dim - 1), [None] * dim, [float("nan")] + [1.0] * (dim - 1),
            [float("-inf")] + [0.0] * (dim - 1)]


def test_curve_visits_neighbouring_cells():
    for dim, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dim)))
        places = clusters.curve_places(cells, bits)
        order = np.lexsort(places.T[::-1])
        assert len(np.unique(places, axis=0)) == len(cells)
        assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def plain_clusters(vectors: dict, k: int, rounds: int, seed: int):
    points = {i: [int(np.floor(x * 1024)) for x in v] for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in first]
    gap = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    for turn in range(rounds + 1):
        own = {i: min((gap(p, c), n) for n, c in enumerate(centroids)) for i, p in points.items()}
        if turn == rounds:
            return own, centroids
        for n in range(len(centroids)):
            if members := [points[i] for i in own if own[i][1] == n]:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]


def test_clusters_equal_plain_search(spark):
    vectors = vectors_of(700, 5) + [[0.5] * 5] * 90 + [[1000.0, -9000.0, 0.0, 1.0, 2.0]] + odd_vectors(5)
    usable = {i: v for i, v in enumerate(vectors[:791])}
    found = clusters.cluster_vectors(frame(spark, vectors), clusters=6, rounds=4, dim=5).collect()
    own, centroids = plain_clusters(usable, 6, 4, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == own and len(found) == 791
    for r in found:
        assert r.inertia == sum(d for d, _ in own.values())
        assert r.cluster_inertia == sum(d for d, n in own.values() if n == r.cluster)
        text = ",".join(map(str, centroids[r.cluster]))
        assert r.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_clusters_of_few_vectors(spark):
    few = frame(spark, [[1.0, 2.0], [1.0, 2.0], None])
    assert {(r.cluster, r.distance) for r in clusters.cluster_vectors(few, dim=2).collect()} == {(0, 0)}
    assert clusters.cluster_vectors(few.limit(0), dim=2).count() == 0


def test_boxes_rule_out_centroids_only_where_they_may():
    rng = np.random.default_rng(2)
    rows = rng.integers(-50, 50, (64, 3)) + np.array([400, 0, 0])
    centroids = clusters.Centroids(rng.integers(-500, 500, (20, 3)))
    near = np.flatnonzero(centroids.candidates(rows.min(0)[None], rows.max(0)[None])[0])
    every = centroids.nearest(rows, np.arange(20))
    assert len(near) < 10
    assert all((a == b).all() for a, b in zip(centroids.nearest(rows, near), every))


def test_rank_one_terms_give_the_spectrum_of_the_sum():
    rng = np.random.default_rng(3)
    values, vectors, plain = np.zeros(9), np.eye(9), np.zeros((9, 9))
    terms = [*rng.normal(size=(12, 9)), np.zeros(9), *np.eye(9)[:3], *(1e-9 * rng.normal(size=(3, 9)))]
    for term in [*terms, *terms[:4]]:
        values, vectors = whitening.add_term(values, vectors, term)
        plain += np.outer(term, term)
        assert np.allclose(vectors.T @ vectors, np.eye(9), atol=1e-12)
        assert np.allclose((vectors * values) @ vectors.T, plain, atol=1e-12 * max(1, values[-1]))


def test_spectra_of_parts_join_to_that_of_the_whole():
    rows = np.random.default_rng(4).normal(size=(500, 6)) * [1, 2, 3, 3, 0, 9] + 7
    joined = whitening.Spectrum.empty(6)
    for part in np.split(rows, [3, 4, 250]):
        own = whitening.Spectrum.empty(6)
        own.add_rows(part)
        joined.join(own)
    assert joined.count == 500 and np.allclose(joined.mean, rows.mean(0))
    assert np.allclose(joined.values / 500, np.linalg.eigvalsh(np.cov(rows.T, bias=True)), atol=1e-9)


def test_whitening_equals_plain_decomposition(spark):
    vectors = vectors_of(600, 7)
    vectors = [[*v[:6], v[0] / 2] for v in vectors] + [vectors[0][:6] + [1.0]] * 200
    found = whitening.whiten(frame(spark, vectors + odd_vectors(7)), components=5).collect()
    whole = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(whole, axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    assert len(found) == 5 * len(vectors)
    for r in found:
        x, e = whole[r.vec_id], values[-r.component]
        assert r.n == n and r.deviation == sum(int(n * a - s) ** 2 for a, s in zip(x, total))
        assert r.explained == pytest.approx(e / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        assert abs(r.whitened) == pytest.approx(
            abs((x - total / n) @ axes[:, -r.component]) / np.sqrt(e), abs=1e-7)


def test_whitening_without_variance(spark):
    same = frame(spark, [[1.0, 2.0]] * 3)
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0
    line = whitening.whiten(frame(spark, [[1.0, 2.0], [3.0, 2.0]])).collect()
    assert sorted(abs(r.whitened) for r in line) == [1.0, 1.0] and {r.component for r in line} == {1}


def test_squares_beyond_a_long_are_null():
    centre = whitening.Centre(1 << 20, [0, 5])
    assert centre.squared(np.array([[1 << 12, 0], [1, 1]])).to_pylist() == [None, (1 << 40) + ((1 << 20) - 5) ** 2]


def plain_neighbours(vectors: list, query: int, k: int) -> list:
    points = np.array([v for v in vectors], np.float32).astype(float)
    gaps = np.sqrt(((points - points[query]) ** 2).sum(1))
    return [(int(i), gaps[i]) for i in np.lexsort((np.arange(len(gaps)), gaps)) if i != query][:k]


@pytest.mark.parametrize("part_rows,least", [(10_000, 1.0), (100, 0.95)])
def test_neighbours_against_plain_search(spark, monkeypatch, part_rows, least):
    monkeypatch.setattr(neighbours, "TASK_ROWS", 150)
    monkeypatch.setattr(neighbours, "TASK_QUERIES", 7)
    vectors = vectors_of(1200, 6, centres=12) + [[0.25] * 6] * 400
    rows = frame(spark, vectors + odd_vectors(6) + [[0.0] * 6])
    found = {}
    for r in neighbours.nearest_neighbours(rows, F.col("id") % 10 == 0, 10, part_rows=part_rows).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 1600, 10))
    hits = 0
    for query, own in found.items():
        ranked = [own[rank] for rank in sorted(own)]
        wanted = plain_neighbours(vectors, query, 10)
        assert ranked == sorted(ranked, key=lambda r: (r[1], r[0])) and len(ranked) <= 10
        hits += len({i for i, _ in ranked} & {i for i, _ in wanted})
        gaps = dict(plain_neighbours(vectors, query, len(vectors)))
        assert all(gaps[i] == pytest.approx(gap, abs=1e-12) for i, gap in ranked)
    assert hits >= least * 10 * len(found)


def test_neighbours_of_few_vectors(spark):
    rows = frame(spark, [[1.0, 0.0], [1.0, 0.0], [0.0, 2.0], None])
    found = neighbours.nearest_neighbours(rows, F.col("id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.rank, r.score) for r in found] == [(1, 1, 0.0), (2, 2, 5 ** 0.5)]
    assert neighbours.nearest_neighbours(rows.limit(0), F.lit(True)).count() == 0


def test_graph_parts_are_equal_and_keep_groups_together():
    groups = np.repeat(np.arange(8), 50)
    rng = np.random.default_rng(6)
    links = np.array([rng.choice(np.flatnonzero(groups == g), 6) for g in groups])
    order = rng.permutation(400)
    links = np.argsort(order)[links[order]]
    part = neighbours.balanced_parts(links, 4)
    assert np.bincount(part).tolist() == [100] * 4
    assert (part[links] == part[:, None]).mean() > 0.95

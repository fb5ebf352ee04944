"""Candidate screens: filter materials by constraints and rank them.

Ranking uses ``orderBy(...).limit(n)``, which Spark runs as a top-k
(``TakeOrderedAndProject``): every task keeps only its best ``n`` rows and
the final merge sees ``n`` rows per task, so no full sort or shuffle of
the candidates is needed.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matframe.session import materialize, ship_with_tasks


def filter_candidates(df: DataFrame, max_hull: float | None = None,
                      max_formation_energy: float | None = None,
                      stable_only: bool = False) -> DataFrame:
    """Apply the optional constraints, joined by AND.

    Bounds are inclusive, 0 is a real bound, and a null value fails a
    constraint that is set.  Unset constraints are not applied.
    """
    out = df
    if max_hull is not None:
        out = out.where(F.col("energy_above_hull") <= F.lit(float(max_hull)))
    if max_formation_energy is not None:
        out = out.where(F.col("formation_energy_per_atom") <= F.lit(float(max_formation_energy)))
    if stable_only:
        out = out.where(F.col("is_stable") == F.lit(True))
    return out


def _numbered(df: DataFrame, top_n: int, order: list, columns: list[str]) -> DataFrame:
    top = df.orderBy(*order).limit(top_n)
    # ``top`` holds at most top_n rows, so numbering it is cheap; the
    # window runs on the already-reduced result only.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), *columns)


def rank_by_band_gap(df: DataFrame, target_band_gap: float = 1.5, max_hull: float | None = 0.05,
                     max_formation_energy: float | None = None, stable_only: bool = True,
                     top_n: int = 10) -> DataFrame:
    """Materials closest to a band-gap target, after the constraints.

    Adds ``band_gap_error = |band_gap_ev - target|`` and orders by it, then
    by hull energy, then by id text, nulls last at every level.
    """
    cands = filter_candidates(df, max_hull, max_formation_energy, stable_only) \
        .withColumn("band_gap_error", F.abs(F.col("band_gap_ev") - F.lit(float(target_band_gap))))
    order = [F.col("band_gap_error").asc_nulls_last(), F.col("energy_above_hull").asc_nulls_last(),
             F.col("material_id").asc_nulls_last()]
    cols = ["material_id", "formula", "band_gap_ev", "energy_above_hull",
            "formation_energy_per_atom", "is_stable", "band_gap_error"]
    return _numbered(cands.select(*cols), top_n, order, cols)


def rank_by_stability(df: DataFrame, max_hull: float | None = None,
                      max_formation_energy: float | None = None, stable_only: bool = False,
                      top_n: int = 10) -> DataFrame:
    """Most stable materials: lowest hull energy, then formation energy, then id."""
    cands = filter_candidates(df, max_hull, max_formation_energy, stable_only)
    order = [F.col("energy_above_hull").asc_nulls_last(),
             F.col("formation_energy_per_atom").asc_nulls_last(),
             F.col("material_id").asc_nulls_last()]
    cols = ["material_id", "formula", "energy_above_hull", "formation_energy_per_atom", "is_stable"]
    return _numbered(cands.select(*cols), top_n, order, cols)


def unbeaten(points: np.ndarray) -> np.ndarray:
    """Which rows of (x, y, z), all different, no other row matches or undercuts in all three."""
    keep, ys, zs = np.zeros(len(points), bool), [], []
    for row in np.lexsort(points.T[::-1]).tolist():
        _, y, z = points[row].tolist()
        at = bisect_right(ys, y)
        if at and zs[at - 1] <= z:
            continue
        keep[row] = True
        # The front over y and z falls from left to right; drop what the new point covers.
        at -= bool(at and ys[at - 1] == y)
        end = at
        while end < len(ys) and zs[end] >= z:
            end += 1
        ys[at:end], zs[at:end] = [y], [z]
    return keep


def pareto_front(df: DataFrame, objectives: list[str], block: int = 100_000) -> DataFrame:
    """Rows of ``df`` that no other row beats on three ``objectives``, smaller being better.

    Each task first keeps the front of its own rows.  What is left is small as a
    rule; it is compared in blocks of about ``block`` points, each with each.
    """
    x = ", ".join(f"{c} double" for c in objectives)

    def front(batches):
        best = pd.DataFrame(columns=objectives, dtype=float)
        for batch in batches:
            both = pd.concat([best, batch]).drop_duplicates()
            best = both[unbeaten(both.to_numpy(float))]
        yield best

    def judge(rows):
        points = rows.drop_duplicates(objectives)
        return rows[["part", *objectives]].merge(points[unbeaten(points[objectives].to_numpy(float))][objectives])

    points = materialize(df.select(*objectives).mapInPandas(front, x).distinct())
    blocks = points.count() // block + 1
    parts = F.sequence(F.lit(0), F.lit(blocks - 1))
    part = F.pmod(F.xxhash64(*objectives), F.lit(blocks)).cast("int")
    pairs = points.withColumn("part", part).withColumn("other", F.explode(parts)).select(
        F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", *objectives)
    kept = pairs.groupBy("first", "second").applyInPandas(judge, f"part int, {x}")
    front_points = kept.groupBy(*objectives).count().where(F.col("count") == blocks).drop("count")
    return df.join(front_points, objectives, "left_semi")


def pareto_candidates(clean: DataFrame, target_gap: float = 1.5) -> DataFrame:
    """Materials that none beats on band-gap error, hull energy and formation energy at once."""
    rows = clean.withColumn("band_gap_error", F.abs(F.col("band_gap_ev") - target_gap)) \
        .withColumn("hull", F.greatest("energy_above_hull", F.lit(0.0)))
    return pareto_front(rows, ["band_gap_error", "hull", "formation_energy_per_atom"]).select(
        "material_id", "formula", "band_gap_ev", "band_gap_error", "energy_above_hull", "formation_energy_per_atom")


ship_with_tasks(__name__)

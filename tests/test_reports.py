"""Reports, delivery checks and candidate searches on small rows made up for the tests."""

import os
import tempfile
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.operators import cleaning, composition, features, molecule_tables, ranking, splits, structures
from matframe.plans import crystal, jobs
from matframe.sources.tables import CORRECTIONS, MOLECULES, STRUCTURE_LINES, SUMMARY, read_table


@pytest.fixture(scope="module")
def elements(spark, sf001):
    return ElementLookup.from_table(read_table(spark, sf001, "elements"))


def test_formulas_that_fail(spark, elements):
    good = ["Ca(OH)2", "Li0.5CoO2", "NaN", "Mg(Al(OH)3)2", "H0O"]
    bad = ["sio2", "Ca(OH2", "TiO2 (film)", "", "NaCl\n", " NaCl", "Xx2", "Li.5", "Li1.", "H0", "()", "2"]
    rows = spark.createDataFrame([(f,) for f in [*good, *bad, *bad[:2], None]], "formula string")
    found = {r.formula: r.rows for r in composition.formula_parse_failures(rows, elements).collect()}
    assert found == {f: 1 + (f in bad[:2]) for f in bad}


def test_merge_report(spark):
    left = spark.createDataFrame([("a", None, 1), ("b", "x", 2), ("b", "x", 2), ("c", "y", 3)],
                                 "material_id string, formula string, nsites int")
    left = left.select("material_id", *[F.col(c) if c in left.columns else F.lit(1).alias(c)
                                        for c in features.ID_TARGET_COLUMNS + features.COMPOSITION_FEATURES
                                        if c != "material_id"])
    right = spark.createDataFrame([("a",), ("b",), ("d",)], "material_id string").select(
        "material_id", *[(F.lit(None) if c == "lattice_a" else F.lit(1.0)).cast("double").alias(c)
                         for c in features.STRUCTURE_FEATURES])
    found = {r.source_table: tuple(r)[1:] for r in features.merge_report(left, right).collect()}
    assert found == {"composition": (4, 1, 1, {"formula": 1}), "structure": (3, 0, 1, {"lattice_a": 3})}


def test_split_report(spark):
    rows = spark.createDataFrame([("A", "train"), ("A", "train"), ("B", "train"), ("B", "test")],
                                 "formula string, split string")
    assert {tuple(r) for r in splits.split_report(rows).collect()} == {("train", 2, 3, 1), ("test", 1, 1, 1)}
    assert {tuple(r) for r in splits.split_report(rows.limit(0)).collect()} == {("train", 0, 0, 0), ("test", 0, 0, 0)}


def test_clean_molecule_counts(spark, elements):
    smiles = ["CCO", "CCO", "bad", "CC", "CC", "CC", "zz"]
    rows = spark.createDataFrame([(i, s, *[None] * 6) for i, s in enumerate(smiles)], MOLECULES)
    fixes = spark.createDataFrame([("bad", "CCO")], CORRECTIONS)
    clean = molecule_tables.clean_molecules(rows, fixes, elements)
    assert [r.rows for r in clean.stage_counts().orderBy("stage_no").collect()] == [7, 3, 1, 1, 3, 1]
    assert {(r.mol_id, r.smiles) for r in clean.table.collect()} == {(0, "CCO"), (3, "CC"), (6, "zz")}
    none = molecule_tables.clean_molecules(rows.limit(0), fixes, elements)
    assert [r.rows for r in none.stage_counts().collect()] == [0] * 6


def test_delivery_checks(spark, elements):
    matrix = [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]

    def structure(matrix, species):
        return (matrix, *[None] * 8), [(species, None, None, None)]

    cases = [("admitted", {}), ("missing_target", {"band_gap": None}), ("unphysical", {"density": 0.0}),
             ("unphysical", {"energy_above_hull": -1.0}), ("formula", {"formula_pretty": "sio2"}),
             ("admitted", {"formula_pretty": None, "structure": None}),
             ("structure", {"structure": structure(matrix[:2], [("Na", 1.0)])}),
             ("structure", {"structure": structure(None, [("Na", 1.0)])}),
             ("structure", {"structure": structure(matrix, [])}), ("structure", {"structure": structure(matrix, None)}),
             ("admitted", {"structure": (structure(matrix, [])[0], [])})]
    sound = dict(zip(SUMMARY.names, ["", "NaCl", 1.0, -1.0, 0.0, True, 1.0, 1.0, 2, 2, None,
                                     structure(matrix, [("Na", 1.0)]), datetime(2024, 1, 1)]))
    rows = [tuple({**sound, **change, "material_id": str(i)}.values()) for i, (_, change) in enumerate(cases)]
    judged = cleaning.judge_delivery(spark.createDataFrame(rows + rows[:1], SUMMARY), elements)
    assert judged.columns == [*SUMMARY.names, "status"]
    found = {int(r.material_id): r.status for r in cleaning.delivery_statuses(judged).collect()}
    assert found == {i: status for i, (status, _) in enumerate(cases)}


def test_looked_up_structures(spark):
    good = '{"material_id": "%s", "structure": {"lattice": {"matrix": [[2,0,0],[0,2,0],[0,0,2]]}, "sites": [{}]}}'
    lines = [good % "a", '{"material_id": "b", "structure": {"lattice": {"matrix": "1 2"}}}', good % "b",
             good % "c" + " {}", '{"material_id": "d", "structure": 5}', good % "d", "{}", "[{}]", "", None]
    lines = spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], STRUCTURE_LINES)
    ids = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("d",)], "material_id string")
    found = {r.material_id: r for r in structures.look_up_structures(ids, lines).collect()}
    assert {k: r.status for k, r in found.items()} == {"a": "saved", "b": "rejected", "c": "missing", "d": "saved"}
    assert found["a"].volume == pytest.approx(8.0) and found["a"].nsites == 1
    assert all(v is None for v in tuple(found["b"])[2:])
    reasons = {r.line_no: r.reason for r in structures.structure_features(lines)[1].collect()}
    assert [reasons[i] for i in (3, 6, 7, 8, 9)] == ["not_an_object", "no_material_id"] + ["not_an_object"] * 3


def test_pareto_front(spark):
    points = np.random.default_rng(3).integers(0, 9, (300, 3)).astype(float)
    beaten = ((points[:, None] >= points).all(2) & (points[:, None] > points).any(2)).any(1)
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points.tolist())], "id int, x double, y double, z double")
    for block in (100_000, 2):
        found = ranking.pareto_front(rows.repartition(4), ["x", "y", "z"], block)
        assert {r.id for r in found.collect()} == set(np.flatnonzero(~beaten).tolist())
    assert ranking.pareto_front(rows.limit(0), ["x", "y", "z"]).count() == 0


def test_delivery_and_candidate_jobs(spark, sf001):
    out = tempfile.mkdtemp(prefix="reports-test-")
    statuses = jobs.run_admit_delivery(spark, sf001, out)
    assert sum(statuses.values()) == crystal.admit_delivery(spark, sf001).count()
    assert sum(jobs.run_candidate_structures(spark, sf001, out).values()) == 10
    assert os.path.isdir(os.path.join(out, "candidates_without"))

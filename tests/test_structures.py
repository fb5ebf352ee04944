import json

import pytest
from pyspark.sql import functions as F

from matframe.operators import structures
from matframe.plans import crystal, crystal_sql
from matframe.sources.tables import SUMMARY, STRUCTURE_LINES
from tests.conftest import assert_same_rows


def _summary(spark, rows):
    """Summary rows for tests: (material_id, structure, last_updated text)."""
    data = [(mid, None, None, None, None, None, None, None, None, None, None, st, None) for mid, st in rows]
    df = spark.createDataFrame(data, SUMMARY)
    return df.withColumn("last_updated", F.lit("2020-01-01 00:00:00").cast("timestamp"))


def _site(el, abc, props=None, occu=1.0):
    return {"species": [{"element": el, "occu": occu}], "abc": abc, "xyz": None, "properties": props}


def test_lattice_hand_case(spark):
    m = [[3.0, 0.0, 0.0], [0.0, 4.0, 0.0], [3.0, 0.0, 4.0]]
    st = {"lattice": {"matrix": m, "pbc": [True, True, True]}, "sites": [_site("Fe", [0.0, 0.0, 0.0])]}
    row = structures.lattice_parameters(_summary(spark, [("x", st)])).collect()[0]
    assert (row.a, row.b, row.c) == pytest.approx((3, 4, 5))
    assert (row.alpha, row.beta, row.gamma) == pytest.approx((90, 53.130102, 90), abs=1e-6)
    assert row.volume == pytest.approx(48)


def test_export_drops_partial_properties_and_fails_bad_matrix(spark):
    m = [[2.0, 0.0, 0.0], [0.0, 2.0, 0.0], [0.0, 0.0, 2.0]]
    good = {"lattice": {"matrix": m, "pbc": [True, True, True]},
            "sites": [_site("Fe", [0.5, 0.5, 0.5], {"magmom": "1.0", "tag": "a"}), _site("O", [0.0, 0.0, 0.25], {"tag": "b"})]}
    bad = {"lattice": {"matrix": [[1.0, 0.0], [0.0, 1.0]], "pbc": None}, "sites": []}
    summary = _summary(spark, [("g", good), ("b", bad)])
    clean = spark.createDataFrame([("g",), ("b",), ("none",)], "material_id string")
    exported, failed, missing = structures.export_structures(clean, summary)
    row = exported.collect()[0]
    assert row.material_id == "g"
    assert [s.properties for s in row.sites] == [{"tag": "a"}, {"tag": "b"}]
    assert row.sites[0].xyz == [1.0, 1.0, 1.0]
    assert row.volume == pytest.approx(8.0)
    assert [r.material_id for r in failed.collect()] == ["b"]
    assert sorted(r.material_id for r in missing.collect()) == ["b", "none"]
    line = json.loads(structures.structure_json_lines(exported).collect()[0].value)
    assert line["material_id"] == "g" and len(line["structure"]["sites"]) == 2


def _lines(spark, texts):
    # Made-up structure lines for the test, including damaged ones.
    return spark.createDataFrame([("structures_1.jsonl", i + 1, t) for i, t in enumerate(texts)],
                                 STRUCTURE_LINES)


def test_structure_lines_are_parsed_once(spark):
    feats, _ = structures.structure_features(_lines(spark, ["{}"]))
    assert feats._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson") == 1


def test_structure_features_quarantine_and_first_line(spark):
    lat = {"a": 1.0, "b": 2.0, "c": 3.0, "alpha": 90, "beta": 90, "gamma": 90, "volume": 6.0}
    texts = [
        json.dumps({"material_id": "m1", "structure": {"lattice": lat, "sites": [{}, {}]}}),
        json.dumps({"material_id": "m1", "structure": {"lattice": dict(lat, volume=9.0), "sites": []}}),
        json.dumps({"material_id": 7, "structure": {"lattice": lat}}),
        json.dumps({"material_id": "m2", "structure": {"lattice": dict(lat, a=None)}}),
        '{"material_id": "m3", "struct',
        "{}",
        "",
        json.dumps({"material_id": "m4", "structure": {"lattice": lat}}),
    ]
    feats, rejected = structures.structure_features(_lines(spark, texts))
    rows = {r.material_id: r for r in feats.collect()}
    assert set(rows) == {"m1", "m4"}
    assert rows["m1"].structure_nsites == 2 and rows["m1"].structure_volume_per_atom == 3.0
    assert rows["m4"].structure_nsites == 0 and rows["m4"].structure_volume_per_atom is None
    reasons = {r.line_no: r.reason for r in rejected.collect()}
    assert reasons == {3: "no_material_id", 4: "no_lattice_value", 5: "not_an_object",
                       6: "no_material_id", 7: "not_an_object"}


def test_repair_text_matrix_and_pbc(spark):
    base = {"a": 1.0}
    texts = [
        json.dumps({"material_id": "t1", "structure": {"lattice": dict(base, matrix="[[1 0 0]\n [0 2.5e0 0]\n [0 0 -3]]",
                                                                      pbc="[ True False True]"), "sites": [{}]}}),
        json.dumps({"material_id": "t2", "structure": {"lattice": dict(base, matrix="[[1 0 0] [0 1 0] [0 1]]"), "sites": []}}),
        json.dumps({"material_id": "t3", "structure": {"lattice": dict(base, matrix=[[1, 0, 0], [0, 1, 0], [0, 0, 1]])}}),
        json.dumps({"material_id": "t4", "structure": {"lattice": dict(base, matrix=[[1, 0, 0], [0, 1, 0], [0, 0, 1]], pbc="[True maybe]")}}),
        json.dumps({"material_id": "t5", "structure": {"lattice": dict(base, matrix=[["1", "0", "0"], ["0", "1", "0"], ["0", "0", "1"]])}}),
        json.dumps({"material_id": "t6", "structure": {"lattice": dict(base, matrix=[[1, 0, 0], [0, 1, 0], [0, 0, 1]], pbc=[1, 1, 1])}}),
    ]
    accepted, rejected = structures.repair_structure_records(_lines(spark, texts))
    acc = {r.material_id: r for r in accepted.collect()}
    assert acc["t1"].matrix == [[1.0, 0.0, 0.0], [0.0, 2.5, 0.0], [0.0, 0.0, -3.0]]
    assert acc["t1"].pbc == [True, False, True] and acc["t1"].volume == pytest.approx(7.5)
    assert acc["t3"].pbc == [True, True, True] and acc["t3"].nsites == 0
    assert {r.material_id: r.reason for r in rejected.collect()} == {
        "t2": "bad_matrix", "t4": "bad_pbc", "t5": "bad_matrix", "t6": "bad_pbc"}


@pytest.mark.parametrize("name,sql", [("lattice_parameters", "LATTICE_PARAMETERS_SQL"),
                                      ("first_sites", "FIRST_SITES_SQL"),
                                      ("structure_features", "STRUCTURE_FEATURES_SQL")])
def test_structures_match_sql(spark, sf01, odd, name, sql):
    for d in (sf01, odd):
        assert_same_rows(getattr(crystal, name)(spark, d), getattr(crystal_sql, sql), d)


def test_structure_consistency_matches_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same_rows(crystal.structure_consistency_check(spark, d), crystal_sql.STRUCTURE_CONSISTENCY_SQL, d)


def test_structure_formulas_match_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same_rows(crystal.structure_formulas(spark, d), crystal_sql.STRUCTURE_FORMULAS_SQL, d)

import math

import pytest
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.functions.formulas import format_formula, parse_formula, reduced_formula_of_composition
from matframe.operators import composition
from matframe.plans import crystal, crystal_sql
from matframe.sources.tables import read_table
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def elements(spark, sf001):
    return ElementLookup.from_table(read_table(spark, sf001, "elements"))


def _parse(spark, elements, text):
    df = spark.createDataFrame([(text,)], "f string")
    row = df.select(parse_formula(F.col("f"), elements).alias("p")).collect()[0]
    return None if row.p is None else {e.element: e.amount for e in row.p}


@pytest.mark.parametrize("text,expected", [
    ("NaN", {"Na": 1.0, "N": 1.0}),
    ("Ca(OH)2", {"Ca": 1.0, "O": 2.0, "H": 2.0}),
    ("CH3COOH", {"C": 2.0, "H": 4.0, "O": 2.0}),
    ("Li0.5CoO2", {"Li": 0.5, "Co": 1.0, "O": 2.0}),
    ("Mg3(PO4)2", {"Mg": 3.0, "P": 2.0, "O": 8.0}),
    ("K4(Fe(CN)6)", {"K": 4.0, "Fe": 1.0, "C": 6.0, "N": 6.0}),
    ("CO", {"C": 1.0, "O": 1.0}),
    ("Co", {"Co": 1.0}),
    ("2x(", None), ("", None), (None, None), ("Ca(OH", None), ("CaOH)2", None), ("Xx2", None),
    ("Ca()2", None),
])
def test_parse_formula(spark, elements, text, expected):
    assert _parse(spark, elements, text) == expected


@pytest.mark.parametrize("comp,expected", [
    ({"Fe": 4.0, "O": 6.0}, "Fe2O3"),
    ({"Na": 2.0, "N": 2.0}, "NaN"),
    ({"Li": 0.5, "Co": 1.0, "O": 2.0}, "Li0.5CoO2"),
    ({"O": 2.0, "Si": 1.0, "He": 0.0}, "SiO2"),
    ({}, None), (None, None),
])
def test_reduced_formula(spark, elements, comp, expected):
    df = spark.createDataFrame([(comp,)], "c map<string,double>")
    got = df.select(reduced_formula_of_composition(F.col("c"), elements).alias("r")).collect()[0].r
    assert got == expected


def test_stoich_hand_cases(spark, elements):
    df = spark.createDataFrame([("m1", "Fe2O3"), ("m2", "Si"), ("m3", "2x(")], "material_id string, formula string")
    rows = {r.material_id: r for r in composition.stoich_features(df, elements).collect()}
    fe = rows["m1"]
    assert fe.stoich_max_fraction == pytest.approx(0.6)
    assert fe.stoich_min_fraction == pytest.approx(0.4)
    assert fe.stoich_fraction_std == pytest.approx(0.1)
    assert fe.stoich_entropy == pytest.approx(0.673012, abs=1e-6)
    assert fe.stoich_normalized_entropy == pytest.approx(0.970951, abs=1e-6)
    assert fe.effective_element_count == pytest.approx(1.960132, abs=1e-6)
    si = rows["m2"]
    assert si.stoich_entropy == 0.0 and math.copysign(1, si.stoich_entropy) == 1
    assert si.stoich_normalized_entropy == 0.0 and si.effective_element_count == 1.0
    assert rows["m3"].stoich_entropy is None and rows["m3"].composition_element_count is None


def test_weighted_mean_is_null_when_a_property_is_missing(spark, elements):
    df = spark.createDataFrame([("NaHe",), ("NaCl",)], "formula string")
    parsed = df.withColumn("e", parse_formula(F.col("formula"), elements))
    rows = parsed.select("formula", *composition.composition_feature_columns(F.col("e"), elements)).collect()
    by = {r.formula: r for r in rows}
    assert by["NaHe"].avg_electronegativity is None
    assert by["NaHe"].electronegativity_mean == pytest.approx(0.60)
    assert by["NaHe"].electronegativity_std == 0.0
    assert by["NaCl"].avg_electronegativity == pytest.approx((0.60 + 3.16) / 2)


def test_explode_compositions_fractions_sum_to_one(spark, sf01):
    df = crystal.explode_compositions(spark, sf01)
    sums = df.groupBy("formula").agg(F.sum("fraction").alias("s")).collect()
    assert sums and all(abs(r.s - 1) < 1e-9 for r in sums)


def test_reduced_formulas_match_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same_rows(crystal.reduced_formulas(spark, d), crystal_sql.REDUCED_FORMULAS_SQL, d)


def test_composition_consistency_matches_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same_rows(crystal.composition_consistency_check(spark, d),
                         crystal_sql.COMPOSITION_CONSISTENCY_SQL, d)


def test_composition_features_match_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same_rows(crystal.composition_features(spark, d), crystal_sql.COMPOSITION_FEATURES_SQL, d)


def test_stoich_features_match_sql(spark, sf01):
    assert_same_rows(crystal.stoich_features(spark, sf01), crystal_sql.STOICH_FEATURES_SQL, sf01)


def test_explode_compositions_match_sql(spark, sf01):
    assert_same_rows(crystal.explode_compositions(spark, sf01), crystal_sql.EXPLODE_COMPOSITIONS_SQL, sf01)

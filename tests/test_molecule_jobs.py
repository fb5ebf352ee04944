"""Jobs over the molecule tables against plain versions."""

import pytest
from pyspark.sql import functions as F
from matframe.operators import features, molecules, rings
from matframe.operators.models import ModelSpec
from matframe.plans import crystal, modelling
from matframe.plans import molecules as jobs
from matframe.session import materialize
from matframe.sources.tables import read_table


def bits_of(spark, elements, smiles, fingerprint) -> dict:
    rows = spark.createDataFrame(list(enumerate(smiles)), "mol_id bigint, smiles string")
    graphs = molecules.molecule_graphs(rows, elements)
    return {smiles[r.mol_id]: r.bits for r in fingerprint(graphs, rings.graph_metrics(graphs, False)).collect()}


def test_similar_molecules_equal_a_plain_search(spark, sf001):
    library = {r.mol_id: r for r in jobs.similarity_index(spark, sf001).collect()}
    assert all((r.bits is None) == (r.status != "valid") for r in library.values())
    bits = {r.smiles: set(r.bits) for r in library.values() if r.bits is not None}
    asked = {r.example_id: bits[r.smiles] for r in read_table(spark, sf001, "examples").collect() if r.smiles in bits}
    found = {}
    for r in jobs.similar_molecules(spark, sf001).collect():
        assert r.smiles == library[r.mol_id].smiles
        found.setdefault(r.example_id, []).append((r["rank"], r.mol_id, r.similarity))
    assert asked
    for example, own in asked.items():
        ranked = sorted((-len(own & set(r.bits)) / len(own | set(r.bits)), r.mol_id)
                        for r in library.values() if r.bits)[:5]
        assert [(i, m) for i, m, _ in sorted(found[example])] == [(i, m) for i, (_, m) in enumerate(ranked, 1)]
        assert [s for *_, s in sorted(found[example])] == pytest.approx([-s for s, _ in ranked])


def test_counts_and_audit_agree_with_the_rows(spark, sf001):
    rows = jobs.validate_molecules(spark, sf001).collect()
    counts = {r.status: r.rows for r in jobs.validity_counts(spark, sf001).collect()}
    assert counts == {s: sum(r.status == s for r in rows) for s in {r.status for r in rows}}
    audit = {(r.section, r.column_name, r.metric): r.value for r in jobs.audit_molecules(spark, sf001).collect()}
    table = read_table(spark, sf001, "molecules").toPandas()
    assert {s: audit["validity", s, "rows"] for s in counts} == counts
    for target in ("band_gap_ev", "melting_point_k"):
        assert audit["statistics", target, "median"] == pytest.approx(table[target].median())
        assert audit["nulls", target, "null_count"] == table[target].isna().sum()
    assert audit["duplicates", "row_without_id", "duplicates"] == table.drop(columns="mol_id").duplicated().sum()


def test_formula_check_and_respelled_molecules(spark, sf001):
    stated = {r.mol_id: r for r in read_table(spark, sf001, "molecules").collect()}
    derived = {r.mol_id: r.formula for r in jobs.molecular_formulas(spark, sf001).collect()}
    differing = {i for i, f in derived.items() if f != "Unknown" and stated[i].formula not in (None, f)}
    assert {r.mol_id for r in jobs.molecule_formula_check(spark, sf001).collect()} == differing
    first = {}
    for r in jobs.structure_keys(spark, sf001).collect():
        first[r.structure_key] = min(r.mol_id, first.get(r.structure_key, r.mol_id))
    assert {r.mol_id for r in jobs.dedupe_respelled_molecules(spark, sf001).collect()} == set(first.values())


def test_importances_of_formation_energy(spark, sf01):
    table = materialize(features.with_double_features(crystal.merge_structure_features(spark, sf01), features.ML_FEATURES))
    ranked = modelling.importance_table(table, features.ML_FEATURES, 15, ModelSpec(n_trees=40)).collect()
    shares = {}
    for r in sorted(ranked, key=lambda r: r["rank"]):
        shares.setdefault(r.target, []).append((r.feature, r.importance))
    for own in shares.values():
        assert len(own) == 15 and sorted(own, key=lambda x: (-x[1], x[0])) == own and sum(i for _, i in own) <= 1 + 1e-9
    assert any("electronegativity" in f for f, _ in shares["formation_energy_per_atom"][:3])

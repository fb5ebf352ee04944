import pytest
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.operators import molecule_tables, molecules
from matframe.plans import molecules as mplans
from matframe.sources.tables import MOLECULES, read_table


@pytest.fixture(scope="module")
def elements(spark, sf001):
    return ElementLookup.from_table(read_table(spark, sf001, "elements"))


def _mols(spark, smiles):
    return spark.createDataFrame([(i, s, None, None, None, None, None, None) for i, s in enumerate(smiles)], MOLECULES)


STATUS_CASES = [
    ("CCO", "valid", "C2H6O"), ("OCC", "valid", "C2H6O"), ("C1CC", "unparseable", "Unknown"),
    ("", "empty", "Unknown"), ("   ", "empty", "Unknown"), (None, "empty", "Unknown"),
    ("C(C)(C)(C)(C)C", "chemistry", "Unknown"), ("c1ccccc1", "valid", "C6H6"), ("C1=CC=CC=C1", "valid", "C6H6"),
    ("c1ccncc1", "valid", "C5H5N"), ("[NH4+]", "valid", "H4N+"), ("[Na+].[Cl-]", "valid", "ClNa"),
    ("c1ccsc1", "valid", "C4H4S"), ("c1cccc1", "chemistry", "Unknown"), ("C11", "unparseable", "Unknown"),
    ("C(", "unparseable", "Unknown"), ("CC)", "unparseable", "Unknown"), ("C()C", "unparseable", "Unknown"),
    ("[Xx]", "unparseable", "Unknown"), (" CCO", "unparseable", "Unknown"), ("C=", "unparseable", "Unknown"),
    (".C", "unparseable", "Unknown"), ("C..C", "unparseable", "Unknown"), ("[O-][N+](=O)C", "valid", "CH3NO2"),
    ("[C-]#[O+]", "valid", "CO"), ("C%12CC%12", "valid", "C3H6"), ("O=C=O", "valid", "CO2"),
    ("[CH4]", "valid", "CH4"), ("[Fe+2]", "valid", "Fe+2"), ("c1ccc2ccccc2c1", "valid", "C10H8"),
    ("c1cc[nH]c1", "valid", "C4H5N"), ("FC(F)(F)F", "valid", "CF4"), ("OS(=O)(=O)O", "valid", "H2O4S"),
]


def test_status_and_formula_cases(spark, elements):
    df = _mols(spark, [c[0] for c in STATUS_CASES])
    g = molecules.molecule_graphs(df, elements)
    got = {r.mol_id: (r.status, r.formula) for r in g.select("mol_id", "status")
           .join(molecules.molecular_formulas(g), "mol_id").collect()}
    for i, (s, status, formula) in enumerate(STATUS_CASES):
        assert got[i] == (status, formula), s


def test_graph_law_bonds_at_both_ends(spark, sf01):
    atoms = mplans.molecule_graphs(spark, sf01)
    ends = atoms.select("mol_id", "atom_no", F.arrays_zip("neighbours", "bond_orders").alias("z")) \
        .select("mol_id", "atom_no", F.explode("z").alias("e")) \
        .select("mol_id", F.col("atom_no").alias("x"), F.col("e.neighbours").alias("y"), F.col("e.bond_orders").alias("o"))
    mirrored = ends.select("mol_id", F.col("y").alias("x"), F.col("x").alias("y"), "o")
    assert ends.exceptAll(mirrored).count() == 0


def test_atom_counts_and_mass(spark, elements):
    g = molecules.molecule_graphs(_mols(spark, ["CCO"]), elements)
    r = molecules.atom_count_descriptors(g).collect()[0]
    assert (r.heavy_atom_count, r.num_heteroatoms, r.fraction_csp3) == (3, 1, 1.0)
    m = molecules.mass_descriptors(g, elements).collect()[0]
    mass = {e["symbol"]: e["atomic_mass"] for e in elements.rows}
    assert m.mol_wt == pytest.approx(2 * mass["C"] + mass["O"] + 6 * mass["H"])
    assert m.heavy_atom_mol_wt == pytest.approx(2 * mass["C"] + mass["O"])


def test_clean_molecules_is_idempotent(spark, sf01):
    result = mplans.clean_result(spark, sf01)
    clean = result.table
    counts = {r.stage: r.rows for r in result.stage_counts().collect()}
    assert counts["read"] - counts["duplicates"] - counts["duplicates_after_correction"] == counts["kept"]
    corrections = read_table(spark, sf01, "corrections")
    again = molecule_tables.clean_molecules(clean.drop("status"), corrections,
                                            ElementLookup.from_table(read_table(spark, sf01, "elements"))).table
    assert sorted(clean.collect()) == sorted(again.collect())
    assert clean.where(F.col("smiles").isin([r.bad_smiles for r in corrections.collect()])).count() == 0


def test_histogram_rows_sum_to_counts(spark, sf01):
    h = mplans.property_histogram(spark, sf01)
    clean = mplans.clean_molecules(spark, sf01)
    for prop in molecule_tables.TARGETS:
        rows = h.where(F.col("property") == prop)
        assert rows.count() == 30
        assert rows.agg(F.sum("rows")).first()[0] == clean.where(F.col(prop).isNotNull()).count()


def test_lookups(spark, sf01):
    lf = mplans.lookup_by_formula(spark, sf01)
    assert lf.agg(F.sum("matches")).first()[0] == mplans.clean_molecules(spark, sf01).count()
    assert lf.groupBy("formula_key").count().where("count > 1").count() == 0
    rc = mplans.resolve_common_formulas(spark, sf01)
    n_formula = read_table(spark, sf01, "lookups").where(F.col("kind") == "formula").count()
    assert rc.count() == n_formula


def test_kfold_sizes(spark, sf01):
    folds = [r["count"] for r in mplans.kfold_assign(spark, sf01).groupBy("fold").count().collect()]
    assert max(folds) - min(folds) <= 1

import random

import pyarrow as pa
import pytest

from matframe.functions.elements import ElementLookup
from matframe.operators import descriptors as ds
from matframe.operators import molecules, rings
from matframe.sources.tables import MOLECULES, read_table


@pytest.fixture(scope="module")
def analysed(spark, sf001):
    elements = ElementLookup.from_table(read_table(spark, sf001, "elements"))
    smiles = ["CCCC", "c1ccc2ccccc2c1", "C1CCOC1", "CCO", "OCC", "c1ccccc1", "C1=CC=CC=C1", "[Na+].[Cl-]", "C",
              "c1ccncc1", "C1=CC=NC=C1", "CCCCCCCCO", "CCCCCCCOC", "C12CCCCC1CCCC2"]
    df = spark.createDataFrame([(i, s, None, None, None, None, None, None) for i, s in enumerate(smiles)], MOLECULES)
    g = molecules.molecule_graphs(df, elements).persist()
    m = rings.graph_metrics(g).persist()
    return g, m, elements


def test_balaban_examples(analysed):
    _, m, _ = analysed
    j = {r.mol_id: r.balaban_j for r in m.collect()}
    assert j[0] == pytest.approx(1.974745, abs=1e-6)
    assert j[7] is None and j[8] == 0.0


def test_ring_examples(analysed):
    g, m, _ = analysed
    r = {x.mol_id: tuple(x)[1:] for x in rings.ring_descriptors(g, m).collect()}
    assert r[1] == (2, 2, 0, 0, 2, 0)
    assert r[2] == (1, 0, 1, 1, 0, 0)
    assert r[6] == (1, 1, 0, 0, 1, 0)
    assert r[10] == (1, 1, 0, 0, 0, 1)
    assert r[13][0] == 2 and r[13][3] == 2


def test_descriptor_table_is_finite(analysed):
    g, m, elements = analysed
    rows = ds.descriptor_table(ds.descriptor_frame(g, m, elements)).collect()
    assert len(rows) == 14
    assert all(v is not None and v == v for r in rows for v in r[1:])
    with pytest.raises(ValueError):
        ds.descriptor_table(ds.descriptor_frame(g, m, elements), ["NoSuchDescriptor"])


def test_fused_rings_and_written_hydrogens(spark, analysed):
    _, _, elements = analysed
    smiles = ["c1ccc2[nH]ccc2c1", "c1ccc2CCCc2c1", "C1CCC2CCCC2C1", "[H]C([H])([H])C", "CC", "CCO\n"]
    df = spark.createDataFrame([(i, s, None, None, None, None, None, None) for i, s in enumerate(smiles)], MOLECULES)
    g = molecules.molecule_graphs(df, elements)
    m = rings.graph_metrics(g).persist()
    found = {x.mol_id: tuple(x)[1:] for x in rings.ring_descriptors(g, m).collect()}
    assert found[0] == (2, 2, 0, 0, 1, 1) and found[1] == (2, 1, 1, 0, 1, 0)
    assert sorted(len(r) for r in {x.mol_id: x.rings for x in m.collect()}[2]) == [5, 6]
    index = {r.mol_id: r.balaban_j for r in m.collect()}
    assert index[3] == index[4] == pytest.approx(1.0)
    atoms = [tuple(r)[1:3] for r in molecules.atom_rows(g).filter("mol_id = 3").orderBy("atom_no").collect()]
    assert atoms == [(0, "C"), (1, "C")]
    assert 5 not in index


# Published values: logP and molar refractivity (Wildman and Crippen), polar surface area (Ertl), Bertz index.
PUBLISHED = {
    "CCO": (-0.0014, 12.7598, 20.23, None), "c1ccccc1": (1.6866, 26.442, 0.0, 71.96100505779535),
    "Cc1ccccc1": (1.99502, 31.179, 0.0, None), "c1ccncc1": (1.0816, 24.237, 12.89, None),
    "CC(=O)Oc1ccccc1C(=O)O": (1.3101, 44.7103, 63.60, 343.2228677267164),
    "O=[N+]([O-])c1ccccc1": (1.5948, None, 43.14, None), "CS(=O)C": (-0.0053, None, 17.07, None),
    "C=Cc1ccccc1": (2.3296, None, 0.0, None), "CC(=O)O": (0.0909, None, 37.30, None),
    "Clc1ccccc1": (2.34, 31.452, 0.0, None), "CC": (1.0262, None, 0.0, 0.0), "CN": (-0.4251, None, 26.02, None),
    "Cn1cccc1": (None, None, 4.93, None), "C[NH+](C)C": (None, None, 4.44, None)}


def described(spark, elements, smiles):
    rows = spark.createDataFrame(list(enumerate(smiles)), "mol_id bigint, smiles string")
    graphs = molecules.molecule_graphs(rows, elements)
    found = ds.descriptor_frame(graphs, rings.graph_metrics(graphs), elements)
    return {smiles[r.mol_id]: r for r in found.collect()}


def test_published_descriptor_values(spark, analysed):
    found = described(spark, analysed[2], list(PUBLISHED))
    for smiles, wanted in PUBLISHED.items():
        r = found[smiles]
        for got, value in zip((r.MolLogP, r.MolMR, r.TPSA, r.BertzCT), wanted):
            assert value is None or got == pytest.approx(value, abs=1e-3), smiles


def test_written_hydrogens_change_no_count(spark, analysed):
    pairs = {"O": "[H]O[H]", "CC": "[H]C([H])([H])C([H])([H])[H]", "CCN": "CCN([H])[H]", "CC(=O)O": "CC(=O)O[H]"}
    found = described(spark, analysed[2], [*pairs, *pairs.values()])
    names = ["NumHDonors", "NumHAcceptors", "NumRotatableBonds", "TPSA", "MolLogP", "MolMR", "BertzCT", "LabuteASA"]
    for plain, written in pairs.items():
        assert [found[plain][n] for n in names] == pytest.approx([found[written][n] for n in names])
    assert found["O"].NumHDonors == 1 and found["CC"].NumRotatableBonds == 0
    assert found["CC(=O)O"].NumHAcceptors == 1 and found["CCN"].NumHAcceptors == 1


def test_matching_equals_exhaustive_search():
    def possible(free):
        return not free or any(possible(free - {free_min, u}) for free_min in [min(free)]
                               for u in links[free_min] if u in free)

    rng = random.Random(4)
    for _ in range(400):
        size = rng.choice([4, 6, 8, 10])
        edges = {tuple(sorted(rng.sample(range(size), 2))) for _ in range(rng.randint(size // 2, 2 * size))}
        links = {v: [a + b - v for a, b in edges if v in (a, b)] for v in range(size)}
        found = molecules._perfect_matching(list(range(size)), links)
        assert (found is not None) == possible(frozenset(range(size)))
        assert found is None or all(found[found[v]] == v and found[v] in links[v] for v in range(size))


def test_matching_of_a_large_sheet_is_quick():
    # A board without two corners of one colour has no perfect matching, which a plain search takes ages to find out.
    cells = {(i, j) for i in range(20) for j in range(20)} - {(0, 0), (19, 19)}
    links = {(i, j): [c for c in ((i + 1, j), (i - 1, j), (i, j + 1), (i, j - 1)) if c in cells] for i, j in cells}
    assert molecules._perfect_matching(sorted(links), links) is None


def test_few_molecules_become_python_objects_at_a_time():
    batch = pa.RecordBatch.from_pydict({"mol_id": list(range(1200))})
    pieces = list(molecules.few_at_once([batch]))
    assert max(map(len, pieces)) <= 500 and sum((p["mol_id"].to_pylist() for p in pieces), []) == list(range(1200))

"""Ring scaffolds of known molecules, and their groups over the whole library."""

from __future__ import annotations

from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.operators import molecules, rings, scaffolds
from matframe.plans import molecules as jobs
from matframe.sources.tables import MOLECULES, read_table

#: Spellings that share a scaffold stand in one list.
ALIKE = [["c1ccccc1", "Cc1ccccc1", "C1=CC=CC=C1O", "CCCCc1ccc(O)cc1", "[H]c1ccccc1"],
         ["c1ccccc1-c1ccccc1", "c1ccc(cc1)c1ccc(C)cc1"], ["c1ccccc1CCC1CC1", "C1CC1CC(C)c1ccccc1"],
         ["C1CCCCC1", "OC1CCCCC1"], ["C1=CCCCC1", "CC1C=CCCC1"], ["c1ccncc1", "C1=CC=NC=C1"],
         ["CCO", "[Na+].[Cl-]", "C", "C=CC#N"]]


def test_side_chains_do_not_change_a_scaffold(spark, sf001):
    elements = ElementLookup.from_table(read_table(spark, sf001, "elements"))
    smiles = [(s, group) for group, spellings in enumerate(ALIKE) for s in spellings]
    rows = [(i, s, None, float(group), None, None, None, None) for i, (s, group) in enumerate(smiles)]
    library = spark.createDataFrame([*rows, (99, "not a molecule", *[None] * 6)], MOLECULES)
    graphs = molecules.molecule_graphs(library, elements)
    keys = scaffolds.scaffold_keys(graphs, rings.graph_metrics(graphs, indices=False))
    found = scaffolds.scaffold_groups(library, keys, ["band_gap_ev"]).orderBy("scaffold_id").collect()
    assert [r.molecules for r in found] == [len(spellings) for spellings in ALIKE]
    firsts = [next(i for i, (_, g) in enumerate(smiles) if g == group) for group in range(len(ALIKE))]
    assert [r.scaffold_id for r in found] == firsts
    assert [r.mean_band_gap_ev for r in found] == list(range(len(ALIKE)))
    assert scaffolds.scaffold_groups(library.limit(0), keys, ["band_gap_ev"]).count() == 0


def test_every_valid_molecule_is_in_one_group(spark, sf001):
    found = jobs.scaffold_groups(spark, sf001)
    valid = jobs.clean_molecules(spark, sf001).filter("status = 'valid'")
    total = found.agg(F.sum("molecules"), F.count_distinct("scaffold_id"), F.count("*"), F.min("scaffold_id")).first()
    assert total[0] == valid.count() and total[1] == total[2]
    assert total[3] == valid.agg(F.min("mol_id")).first()[0]

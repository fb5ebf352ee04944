"""Ring scaffolds: what is left of a molecule without its side chains.

A scaffold is a small graph.  Its canonical text form is found inside the task
that holds the molecule, so that molecules are grouped by one short key.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matframe.operators.molecule_keys import canonical_form
from matframe.operators.rings import with_ring_flags
from matframe.session import ship_with_tasks

ship_with_tasks(__name__)


def scaffold_form(elements: list[str], bonds: list[tuple[int, int, float]], aromatic: list[set[int]]) -> str:
    """Text form of a scaffold, equal for equal ones; empty for a molecule without rings.

    Atoms with at most one bonded neighbour go until none is left.  A bond in an
    aromatic ring is aromatic, however it was written; charges and hydrogens
    play no part.
    """
    near = {i: {} for i, element in enumerate(elements) if element != "H"}
    for a, b, order in bonds:
        if a in near and b in near:
            shared = any(a in ring and b in ring for ring in aromatic)
            near[a][b] = near[b][a] = 1.5 if shared else 1.0 if order == 1.5 else order
    ends = [i for i in near if len(near[i]) < 2]
    while ends:
        end = ends.pop()
        for other in near.pop(end, {}):
            del near[other][end]
            if len(near[other]) < 2:
                ends.append(other)
    if not near:
        return ""
    number = {old: new for new, old in enumerate(near)}
    return canonical_form([elements[i] for i in near],
                          [[(number[j], order) for j, order in near[i].items()] for i in near])


def scaffold_keys(graphs: DataFrame, metrics: DataFrame) -> DataFrame:
    """(mol_id, scaffold): a key per valid molecule, equal exactly for equal scaffolds."""
    rings = F.transform(F.filter("ring_info", lambda r: r["aromatic"]), lambda r: r["atoms"])
    rows = with_ring_flags(graphs, metrics).select(
        "mol_id", F.col("atoms.element").alias("elements"), "bonds", rings.alias("aromatic"))

    def run(batches):
        for pdf in batches:
            forms = [scaffold_form(list(elements), [(b["a"], b["b"], float(b["order"])) for b in bonds],
                                   [set(ring.tolist()) for ring in aromatic])
                     for elements, bonds, aromatic in zip(pdf["elements"], pdf["bonds"], pdf["aromatic"])]
            yield pd.DataFrame({"mol_id": pdf["mol_id"],
                                "scaffold": [hashlib.sha256(form.encode()).hexdigest() for form in forms]})

    return rows.mapInPandas(run, "mol_id bigint, scaffold string")


def scaffold_groups(molecules: DataFrame, keys: DataFrame, properties: list[str]) -> DataFrame:
    """Size and mean properties of the molecules on each scaffold.

    Returns scaffold_id (the smallest mol_id on it), molecules and a column
    ``mean_...`` for each of ``properties``, null where no molecule has a value.
    All molecules without rings form one group.
    """
    return molecules.join(keys, "mol_id").groupBy("scaffold").agg(
        F.min("mol_id").alias("scaffold_id"), F.count("*").alias("molecules"),
        *[F.avg(name).alias(f"mean_{name}") for name in properties]).drop("scaffold")

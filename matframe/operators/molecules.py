"""Molecule tables: validity, graphs, formulas and simple descriptors.

``molecule_graphs`` turns every row's SMILES into atom and bond arrays
(Spark expressions, see ``matframe.functions.smiles``), then a small
per-row helper assigns Kekulé double bonds to aromatic atoms (a matching
among its aromatic atoms), checks valences and fills implicit hydrogens.
Everything downstream (formulas, masses, counts, descriptors) is built
from those arrays with column expressions or from exploded atom and bond
tables with joins and aggregations keyed by ``mol_id``.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.functions.smiles import bond_order, parse_smiles
from matframe.session import ship_with_tasks

ATOM_T = ("struct<atom_no:int,element:string,aromatic:boolean,bracket:boolean,charge:int,"
          "written_h:int,h_count:int,double:boolean>")
BOND_T = "struct<a:int,b:int,order:double,aromatic:boolean>"
ATOM_ARROW = pa.struct([("atom_no", pa.int32()), ("element", pa.string()), ("aromatic", pa.bool_()),
                        ("bracket", pa.bool_()), ("charge", pa.int32()), ("written_h", pa.int32()),
                        ("h_count", pa.int32()), ("double", pa.bool_())])
BOND_ARROW = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("order", pa.float64()), ("aromatic", pa.bool_())])
#: Molecules whose atoms and bonds a task holds as Python objects at a time.
MOLECULES_AT_ONCE = 500
STATUSES = ["valid", "empty", "unparseable", "chemistry"]
CHARGED_VALENCE = {"N", "O", "P", "S"}


def _perfect_matching(nodes: list[int], adj: dict[int, list[int]]) -> dict[int, int] | None:
    """A perfect matching of ``nodes`` over ``adj`` edges, or None if none exists.

    Each free node looks for a path to another one along edges that are in turn
    outside and inside the matching.  An odd ring met on the way shrinks to one
    node (Edmonds' blossoms), so the time stays within the cube of the atoms.
    """
    match: dict[int, int] = {}
    for v in nodes:  # most atoms find a partner at once
        if v not in match and (free := [u for u in adj[v] if u not in match]):
            u = min(free, key=lambda u: sum(w not in match for w in adj[u]))
            match[v], match[u] = u, v

    def extend(start: int) -> bool:
        base, came, even, queue = {v: v for v in nodes}, {}, {start}, deque([start])

        def shared_base(a: int, b: int) -> int:
            seen = set()
            while True:
                seen.add(a := base[a])
                if a == start:
                    break
                a = came[match[a]]
            while (b := base[b]) not in seen:
                b = came[match[b]]
            return b

        def shrink(v: int, top: int, child: int, ring: set) -> None:
            while base[v] != top:
                ring |= {base[v], base[match[v]]}
                came[v], child = child, match[v]
                v = came[child]

        while queue:
            v = queue.popleft()
            for u in adj[v]:
                if base[v] == base[u] or match.get(v) == u:
                    continue
                if u in even:
                    top, ring = shared_base(v, u), set()
                    shrink(v, top, u, ring)
                    shrink(u, top, v, ring)
                    for w in nodes:
                        if base[w] in ring:
                            base[w] = top
                            if w not in even:
                                even.add(w)
                                queue.append(w)
                elif u not in came:
                    came[u] = v
                    if u not in match:
                        while u is not None:  # swap the edges along the path
                            v = came[u]
                            after = match.get(v)
                            match[u], match[v] = v, u
                            u = after
                        return True
                    even.add(match[u])
                    queue.append(match[u])
        return False

    return match if all(v in match or extend(v) for v in nodes) else None


def few_at_once(batches):
    """Batches cut into pieces whose atoms and bonds take little memory as Python objects."""
    for batch in batches:
        for start in range(0, len(batch), MOLECULES_AT_ONCE):
            yield batch.slice(start, MOLECULES_AT_ONCE)


def _chemistry(atoms, bonds, valences: dict[str, list[int]]):
    """Kekulé assignment, valence check and implicit hydrogens for one molecule."""
    n = len(atoms)
    degree = [0] * n
    for b in bonds:
        degree[b["a"]] += 1
        degree[b["b"]] += 1
    needs = []
    for i, a in enumerate(atoms):
        if not a["arom"]:
            continue
        if a["sym"] == "C" or (a["sym"] in ("N", "B", "P") and degree[i] == 2 and not a["h"]):
            needs.append(i)
    need_set = set(needs)
    adj = {i: [] for i in needs}
    for b in bonds:
        if b["order"] == 1.5 and b["a"] in need_set and b["b"] in need_set:
            adj[b["a"]].append(b["b"])
            adj[b["b"]].append(b["a"])
    match = _perfect_matching(needs, adj) if needs else {}
    ok = match is not None
    match = match or {}
    bond_sum = [0.0] * n
    for b in bonds:
        if b["order"] == 1.5:
            double = match.get(b["a"]) == b["b"]
            inc = 2.0 if double else 1.0
        else:
            inc = b["order"]
        bond_sum[b["a"]] += inc
        bond_sum[b["b"]] += inc
    out = []
    for i, a in enumerate(atoms):
        vals = valences.get(a["sym"])
        written = a["h"] or 0
        charge = a["charge"] or 0
        if vals:
            limit = max(vals) + (charge if a["sym"] in CHARGED_VALENCE else -abs(charge))
            if bond_sum[i] + written > limit:
                ok = False
        if a["bracket"]:
            h = written
        elif vals:
            fits = [v for v in vals if v >= bond_sum[i]]
            h = int(min(fits) - bond_sum[i]) if fits else 0
        else:
            h = 0
        out.append({"atom_no": i, "element": a["sym"], "aromatic": bool(a["arom"]), "bracket": bool(a["bracket"]),
                    "charge": int(charge), "written_h": int(written), "h_count": h, "double": i in match})
    return ok, out


def molecule_graphs(molecules: DataFrame, elements: ElementLookup, smiles_col: str = "smiles") -> DataFrame:
    """Every input row with ``status``, ``atoms`` and ``bonds`` arrays added.

    Status is 'empty' (null or blank), 'unparseable' (breaks the grammar),
    'chemistry' (no Kekulé assignment, or a valence is exceeded) or
    'valid'.  Atoms and bonds are filled for valid rows only.
    """
    parsed = molecules.withColumn("_p", parse_smiles(F.col(smiles_col), elements.symbol_set()))
    atoms = F.col("_p.atoms")
    bonds = F.transform(F.col("_p.bonds"), lambda b: F.struct(
        b["a"].alias("a"), b["b"].alias("b"),
        bond_order(b["sym"], F.element_at(atoms, b["a"] + 1)["arom"], F.element_at(atoms, b["b"] + 1)["arom"])
        .alias("order")))
    empty = F.col(smiles_col).isNull() | F.col(smiles_col).rlike(r"^\s*$")
    pre = parsed.select(*molecules.columns,
                        F.when(empty, F.lit("empty")).when(F.col("_p.err").isNotNull(), F.lit("unparseable"))
                        .alias("_pre"),
                        atoms.alias("_atoms"), bonds.alias("_bonds"))
    valences = {r["symbol"]: [int(v) for v in r["valences"]] for r in elements.rows if r["valences"]}
    out_schema = pre.drop("_pre", "_atoms", "_bonds").schema.simpleString()[len("struct<"):-1]
    schema = f"{out_schema},status:string,atoms:array<{ATOM_T}>,bonds:array<{BOND_T}>"
    keep = [c for c in molecules.columns]

    def run(batches):
        for batch in few_at_once(batches):
            status, atom_col, bond_col = [], [], []
            for pre_s, at, bd in zip(*(batch[c].to_pylist() for c in ("_pre", "_atoms", "_bonds"))):
                if pre_s is not None:
                    status.append(pre_s)
                    atom_col.append(None)
                    bond_col.append(None)
                    continue
                ok, out_atoms = _chemistry(at, bd, valences)
                status.append("valid" if ok else "chemistry")
                atom_col.append(out_atoms if ok else None)
                bond_col.append([{"a": int(b["a"]), "b": int(b["b"]), "order": float(b["order"]),
                                  "aromatic": b["order"] == 1.5} for b in bd] if ok else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), pa.array(status, pa.string()), pa.array(atom_col, pa.list_(ATOM_ARROW)),
                 pa.array(bond_col, pa.list_(BOND_ARROW))], [*keep, "status", "atoms", "bonds"])

    return pre.mapInArrow(run, schema)


def validate_molecules(graphs: DataFrame) -> DataFrame:
    return graphs.select("mol_id", "smiles", "status")


def validity_counts(graphs: DataFrame) -> DataFrame:
    return graphs.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def valid(graphs: DataFrame) -> DataFrame:
    return graphs.where(F.col("status") == "valid")


def atom_rows(graphs: DataFrame) -> DataFrame:
    """One row per heavy atom of each valid molecule, with sorted neighbours.

    Hydrogens written as atoms of their own are left out, and the other atoms
    are numbered without them.
    """
    g = valid(graphs)
    hydrogens = F.transform(F.filter("atoms", lambda a: a["element"] == "H"), lambda a: a["atom_no"])

    def heavy_no(atom_no):
        return atom_no - F.size(F.filter("hydrogens", lambda h: h < atom_no))

    def ends(atom_no):
        return F.array_sort(F.transform(
            F.filter(F.col("bonds"), lambda b: ((b["a"] == atom_no) | (b["b"] == atom_no))
                     & ~F.array_contains("hydrogens", F.when(b["a"] == atom_no, b["b"]).otherwise(b["a"]))),
            lambda b: F.struct(F.when(b["a"] == atom_no, b["b"]).otherwise(b["a"]).alias("n"), b["order"].alias("o"))))
    exploded = g.select("mol_id", "bonds", hydrogens.alias("hydrogens"), F.explode("atoms").alias("at")) \
        .filter("at.element != 'H'")
    nb = ends(F.col("at.atom_no"))
    return exploded.select(
        "mol_id", heavy_no(F.col("at.atom_no")).cast("bigint").alias("atom_no"), F.col("at.element").alias("element"),
        F.col("at.aromatic").alias("aromatic"), F.col("at.charge").cast("bigint").alias("charge"),
        F.col("at.h_count").cast("bigint").alias("h_count"),
        F.transform(nb, lambda x: heavy_no(x["n"]).cast("bigint")).alias("neighbours"),
        F.transform(nb, lambda x: x["o"]).alias("bond_orders"))


def _hill_formula(atoms: Column) -> Column:
    heavy = F.filter(F.transform(atoms, lambda a: a["element"]), lambda s: s != "H")
    n_h = F.aggregate(atoms, F.lit(0), lambda acc, a: acc + a["h_count"] + F.when(a["element"] == "H", 1).otherwise(0))
    keys = F.array_distinct(heavy)
    counted = F.transform(keys, lambda k: F.struct(k.alias("s"), F.size(F.filter(heavy, lambda x: x == k)).alias("c")))
    entries = F.when(n_h > 0, F.concat(counted, F.array(F.struct(F.lit("H").alias("s"), n_h.alias("c"))))) \
        .otherwise(counted)
    has_c = F.array_contains(keys, "C")
    keyed = F.transform(entries, lambda e: F.struct(
        F.when(has_c & (e["s"] == "C"), 0).when(has_c & (e["s"] == "H"), 1).otherwise(2).alias("r"),
        e["s"].alias("s"), e["c"].alias("c")))
    text = F.array_join(F.transform(F.array_sort(keyed), lambda e: F.concat(
        e["s"], F.when(e["c"] == 1, F.lit("")).otherwise(e["c"].cast("string")))), "")
    charge = F.aggregate(atoms, F.lit(0), lambda acc, a: acc + a["charge"])
    suffix = F.when(charge == 0, F.lit("")) \
        .otherwise(F.concat(F.when(charge > 0, F.lit("+")).otherwise(F.lit("-")),
                            F.when(F.abs(charge) > 1, F.abs(charge).cast("string")).otherwise(F.lit(""))))
    return F.concat(text, suffix)


def molecular_formulas(graphs: DataFrame) -> DataFrame:
    """Hill formula with implicit hydrogens and net charge; 'Unknown' unless valid."""
    return graphs.select("mol_id", F.when(F.col("status") == "valid", _hill_formula(F.col("atoms")))
                         .otherwise(F.lit("Unknown")).alias("formula"))


def molecule_formula_check(graphs: DataFrame) -> DataFrame:
    """Valid rows whose stated formula differs from the derived one."""
    v = valid(graphs).where(F.col("formula").isNotNull())
    derived = _hill_formula(F.col("atoms"))
    return v.select("mol_id", "smiles", F.col("formula").alias("stated_formula"), derived.alias("derived_formula")) \
        .where(F.col("stated_formula") != F.col("derived_formula"))


def mass_descriptors(graphs: DataFrame, elements: ElementLookup) -> DataFrame:
    """Average, heavy-atom and monoisotopic weights from the element table."""
    mass = elements.property_map("atomic_mass")
    mono = elements.property_map("monoisotopic_mass")
    h_mass = F.try_element_at(mass, F.lit("H"))
    h_mono = F.try_element_at(mono, F.lit("H"))

    def total(m, hm, heavy_only=False):
        return F.aggregate(F.col("atoms"), F.lit(0.0), lambda acc, a: acc + (
            F.when(a["element"] == "H", F.lit(0.0) if heavy_only else F.try_element_at(m, a["element"]))
            .otherwise(F.try_element_at(m, a["element"]))
            + (F.lit(0.0) if heavy_only else a["h_count"] * hm)))
    return valid(graphs).select("mol_id", total(mass, h_mass).alias("mol_wt"),
                                total(mass, h_mass, True).alias("heavy_atom_mol_wt"),
                                total(mono, h_mono).alias("exact_mol_wt"))


def atom_count_descriptors(graphs: DataFrame) -> DataFrame:
    """Heavy atoms, heteroatoms and the share of carbons with only single bonds."""
    atoms = F.col("atoms")
    bonds = F.col("bonds")
    heavy = F.size(F.filter(atoms, lambda a: a["element"] != "H"))
    hetero = F.size(F.filter(atoms, lambda a: ~a["element"].isin("C", "H")))
    carbons = F.filter(atoms, lambda a: a["element"] == "C")
    sp3 = F.size(F.filter(carbons, lambda a: ~a["aromatic"] & F.forall(bonds, lambda b: (
        ((b["a"] != a["atom_no"]) & (b["b"] != a["atom_no"])) | ((b["order"] == 1.0) & ~b["aromatic"])))))
    frac = F.when(F.size(carbons) > 0, sp3 / F.size(carbons)).otherwise(F.lit(0.0))
    return valid(graphs).select("mol_id", heavy.cast("bigint").alias("heavy_atom_count"),
                                hetero.cast("bigint").alias("num_heteroatoms"), frac.alias("fraction_csp3"))

ship_with_tasks(__name__)

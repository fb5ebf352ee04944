"""Molecular descriptors from atom and bond arrays.

Each valid molecule row carries its atoms (with hydrogens), bonds and rings.
Every atom first gets a short summary of its surroundings; ordered rules on
these summaries then give its contributions, so one pass over the molecules
computes the whole table with no shuffle.  Hydrogens written as atoms of their
own count as hydrogens of the atom they are bonded to.

Contributions are the published ones: logP and molar refractivity by Wildman and
Crippen (1999), topological polar surface area by Ertl et al. (2000).  The
approximate surface area follows Labute (2000) with rounded radii.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.operators.rings import with_ring_flags

DESCRIPTORS_21 = ["MolWt", "MolLogP", "NumHDonors", "NumHAcceptors", "TPSA", "NumRotatableBonds",
                  "NumAromaticRings", "FractionCSP3", "HeavyAtomCount", "NumHeteroatoms", "RingCount",
                  "NumAliphaticRings", "NumSaturatedRings", "NumAromaticCarbocycles", "NumAromaticHeterocycles",
                  "HeavyAtomMolWt", "ExactMolWt", "MolMR", "LabuteASA", "BalabanJ", "BertzCT"]
DESCRIPTORS_8 = DESCRIPTORS_21[:8]

# Ordered rules on an atom's surroundings: condition, logP and molar refractivity contribution.
# el element, ar aromatic, h hydrogens, chg charge, n heavy neighbours; numbers of bonds: s single, d double,
# t triple, r aromatic; neighbours by single bond: c aliphatic carbons, het aliphatic N, O, P, S and halogens,
# a aromatic atoms, ac aromatic carbons; dc double bonds to carbon, dx double bonds to N, O, P or S outside rings.
# sub is the neighbour outside an aromatic ring; q is the first neighbour's summary.
CRIPPEN_ATOMS = {
    "C": [("ar and r >= 3", 0.2955, 4.346), ("ar and h > 0", 0.1581, 3.350), ("ar and d > 0", -0.8186, 3.135),
          ("ar and a > 0", 0.2713, 3.904), ("ar and sub = 'C'", 0.1360, 3.509), ("ar and sub = 'N'", 0.4619, 4.067),
          ("ar and sub = 'O'", 0.5437, 3.853), ("ar and sub = 'S'", 0.1893, 2.673), ("ar and sub = 'F'", 0.0, 3.257),
          ("ar and sub = 'Cl'", 0.2450, 3.564), ("ar and sub = 'Br'", 0.1980, 3.180), ("ar and sub = 'I'", 0.0, 3.104),
          ("ar", -0.5443, 4.041), ("t > 0", 0.0017, 3.888), ("d > dc", -0.2783, 5.007),
          ("d > 0 and a = 0", 0.1551, 3.513), ("d > 0", 0.2640, 4.305), ("h >= 2 and h + c = 4", 0.1441, 2.503),
          ("h + c = 4", 0.0, 2.433), ("h = 3 and ac = 1", 0.08452, 2.464), ("h = 3 and a = 1", -0.1444, 2.412),
          ("h = 2 and a > 0", -0.0516, 2.488), ("h >= 2 and het > 0", -0.2035, 2.753),
          ("het > 0 and a = 0", -0.2051, 2.731), ("h = 1 and a > 0", 0.1193, 2.582), ("a > 0", -0.0967, 2.576),
          ("true", 0.2148, 2.693)],
    "N": [("ar and chg = 0", -0.3239, 2.202), ("ar", -1.119, 0.0), ("chg < 0 or chg > 0 and t > 0", 0.2887, 3.359),
          ("chg > 0 and h > 0", -1.950, 0.0), ("chg > 0", -0.3396, 0.2604), ("t > 0", 0.01508, 1.725),
          ("d > 0 and h > 0", 0.08387, 1.757), ("d > 0", 0.1836, 2.428), ("h = 2 and a = 1", -1.0270, 2.827),
          ("h = 2", -1.0190, 2.262), ("h = 1 and a > 0", -0.5188, 3.000), ("h = 1", -0.7096, 2.173),
          ("n = 3 and a > 0", -0.4458, 2.819), ("n = 3", -0.3187, 1.839), ("true", -0.4806, 2.134)],
    "O": [("ar", 0.1552, 1.080), ("q.el in ('N', 'O') and (d > 0 or chg < 0)", 0.0335, 3.367),
          ("q.el = 'S' and (d > 0 or chg < 0)", -0.3339, 0.7774), ("chg < 0 and q.dx > 0", -1.326, 0.0),
          ("chg < 0", -1.189, 0.0), ("h > 0", -0.2893, 0.8238), ("d > 0 and q.ar", 0.1788, 3.135),
          ("d > 0 and q.h = 0 and q.n = 3 and q.c + q.ac = 0", 0.4833, 0.3890),
          ("d > 0 and q.a > 0", 0.1129, 0.2215), ("d > 0", -0.1526, 0.0), ("n = 2 and a > 0", -0.4195, 1.182),
          ("n = 2", -0.0684, 1.085), ("true", -0.1188, 0.6865)],
    "S": [("ar", 0.6237, 6.691), ("chg != 0 or d > dc", -0.0024, 7.365), ("true", 0.6482, 7.591)],
    "F": [("chg < 0", -2.996, 0.0), ("true", 0.4202, 1.108)],
    "Cl": [("chg < 0", -2.996, 0.0), ("true", 0.6895, 5.853)],
    "Br": [("chg < 0", -2.996, 0.0), ("true", 0.8456, 8.927)],
    "I": [("chg < 0", -2.996, 0.0), ("true", 0.8857, 14.02)],
    "P": [("true", 0.8612, 6.920)],
    "other": [("el in ('B', 'Al', 'Si', 'Ga', 'Ge', 'As', 'Se', 'Sn', 'Sb', 'Te')", -0.3808, 5.754),
              ("true", -0.0025, 0.0)]}
# The same for each hydrogen of an atom.
CRIPPEN_HYDROGENS = {
    "C": [("true", 0.1230, 1.057)], "N": [("true", 0.2142, 0.9627)],
    "O": [("q.el = 'N'", 0.2142, 0.9627), ("q.el in ('O', 'S') or q.el = 'C' and not q.ar and q.d > 0", 0.2980, 1.805),
          ("q.el = 'C' and q.t > 0", 0.1125, 1.112), ("true", -0.2677, 1.395)],
    "other": [("true", -0.2677, 1.395)]}
# Polar surface area of nitrogen and oxygen atoms; in3 tells atoms of three-membered rings.
ERTL = {
    "N": [("ar and n = 2 and h = 0 and chg = 0", 12.89), ("ar and n = 2 and h = 1 and chg = 0", 15.79),
          ("ar and n = 2 and chg = 1", 14.14), ("ar and r = 3 and chg = 0", 4.41), ("ar and r = 3", 4.10),
          ("ar and d = 1", 8.39), ("ar and chg = 0", 4.93), ("ar", 3.88), ("t = 1 and n = 1", 23.79),
          ("t = 1 and d = 1", 13.60), ("t = 1", 4.36), ("n = 1 and d = 1 and h = 1", 23.85),
          ("n = 1 and d = 1", 25.59), ("n = 1 and h = 2", 26.02), ("n = 1 and h = 3", 27.64),
          ("n = 2 and d = 1 and h = 0", 12.36), ("n = 2 and d = 1", 13.97), ("n = 2 and h = 1 and in3", 21.94),
          ("n = 2 and h = 1", 12.03), ("n = 2 and h = 2", 16.61), ("n = 3 and d = 2", 11.68), ("n = 3 and d = 1", 3.01),
          ("n = 3 and h = 1", 4.44), ("n = 3 and in3", 3.01), ("n = 3", 3.24), ("n = 4", 0.0)],
    "O": [("ar", 13.14), ("d = 1", 17.07), ("chg < 0", 23.06), ("n = 1 and h = 1", 20.23), ("n = 2 and in3", 12.53),
          ("n = 2", 9.23)]}
# Atoms in none of these classes: area less a share per neighbour, more per hydrogen, 0 at least.
ERTL_REST = {"N": (30.5, 8.2, 1.5), "O": (28.5, 8.6, 1.5)}
# Atomic radii (Angstrom) for surface area, and covalent radii for bond lengths.
ASA_RADIUS = {"H": 1.10, "C": 1.70, "N": 1.55, "O": 1.52, "F": 1.47, "P": 1.80, "S": 1.80, "Cl": 1.75,
              "Br": 1.85, "I": 1.98, "B": 1.92}
COVALENT = {"H": 0.31, "C": 0.76, "N": 0.71, "O": 0.66, "F": 0.57, "P": 1.07, "S": 1.05, "Cl": 1.02,
            "Br": 1.20, "I": 1.39, "B": 0.84}


def _lit_map(d: dict) -> Column:
    pairs = []
    for k, v in d.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.create_map(*pairs)


def _surroundings(base: DataFrame) -> DataFrame:
    """Adds ``around``: a summary of every atom's surroundings, in the order of ``atoms``."""
    share = lambda rings, i, j: F.exists(rings, lambda r: F.array_contains(r, i) & F.array_contains(r, j))
    base = base.withColumn("aromatic_rings", F.transform(
        F.filter("ring_info", lambda r: r["aromatic"]), lambda r: r["atoms"]))
    aromatic = lambda i: F.exists("aromatic_rings", lambda r: F.array_contains(r, i))
    atom = lambda i: F.get("atoms", i)

    def neighbour(i, b):
        j = F.when(b["a"] == i, b["b"]).otherwise(b["a"])
        order = F.when(share(F.col("aromatic_rings"), i, j), 1.5).when(b["order"] == 1.5, 1.0).otherwise(b["order"])
        return F.struct(j.alias("i"), order.alias("ord"), atom(j)["element"].alias("el"), aromatic(j).alias("ar"),
                        share(F.col("rings"), i, j).alias("ring"))

    base = base.withColumn("linked", F.transform("atoms", lambda a: F.transform(F.filter(
        "bonds", lambda b: (b["a"] == a["atom_no"]) | (b["b"] == a["atom_no"])), lambda b: neighbour(a["atom_no"], b))))

    def summary(a):
        every = F.get("linked", a["atom_no"])
        nb = F.filter(every, lambda n: n["el"] != "H")
        count = lambda test: F.size(F.filter(nb, test))
        single = lambda n: n["ord"] == 1.0
        double = lambda n: n["ord"] == 2.0
        return F.struct(
            a["element"].alias("el"), aromatic(a["atom_no"]).alias("ar"), a["charge"].alias("chg"),
            (a["h_count"] + F.size(every) - F.size(nb)).alias("h"), F.size(nb).alias("n"), nb.alias("nb"),
            F.exists("rings", lambda r: (F.size(r) == 3) & F.array_contains(r, a["atom_no"])).alias("in3"),
            count(single).alias("s"), count(double).alias("d"), count(lambda n: n["ord"] == 3.0).alias("t"),
            count(lambda n: n["ord"] == 1.5).alias("r"),
            count(lambda n: single(n) & ~n["ar"] & (n["el"] == "C")).alias("c"),
            count(lambda n: single(n) & ~n["ar"] & n["el"].isin("N", "O", "P", "S", "F", "Cl", "Br", "I")).alias("het"),
            count(lambda n: single(n) & n["ar"]).alias("a"),
            count(lambda n: single(n) & n["ar"] & (n["el"] == "C")).alias("ac"),
            count(lambda n: double(n) & (n["el"] == "C")).alias("dc"),
            count(lambda n: double(n) & ~n["ring"] & n["el"].isin("N", "O", "P", "S")).alias("dx"),
            F.get(F.filter(nb, lambda n: n["ord"] != 1.5), F.lit(0))["el"].alias("sub"))

    return base.withColumn("around", F.transform("atoms", summary))


def _rules(kinds: dict[str, list[tuple]], place: int) -> str:
    """SQL that finds the first rule of an atom's element that holds and gives its value at ``place``."""
    chains = {el: "CASE " + " ".join(f"WHEN {rule[0]} THEN {rule[place]}D" for rule in rules) + " END"
              for el, rules in kinds.items()}
    rest = chains.pop("other", "0D")
    return "CASE el " + " ".join(f"WHEN '{el}' THEN {chain}" for el, chain in chains.items()) + f" ELSE {rest} END"


def _total(expression: str) -> Column:
    """Sum of a rule expression over the heavy atoms; ``q`` is the first neighbour."""
    names = ["el", "ar", "chg", "h", "n", "in3", "d", "t", "r", "c", "het", "a", "ac", "dc", "sub"]
    for name in names:
        expression = re.sub(rf"(?<![\w.']){name}(?![\w'])", f"x.{name}", expression)
    expression = re.sub(r"(?<![\w.'])q\.", "get(around, get(x.nb, 0).i).", expression)
    return F.expr(f"aggregate(filter(around, x -> x.el != 'H'), 0D, (total, x) -> total + coalesce({expression}, 0D))")


def _count(arr: Column, pred) -> Column:
    return F.size(F.filter(arr, pred))


def _sum(arr: Column, fn) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + fn(x))


def _polar_area() -> str:
    rest = {el: [*rules, ("true", None)] for el, rules in ERTL.items()}
    text = _rules(rest, 1)
    for el, (area, bond, hydrogen) in ERTL_REST.items():
        text = text.replace("NoneD", f"greatest(0D, {area}D - {bond}D * n + {hydrogen}D * h)", 1)
    return text


def _asa_atom(x, radius: Column, covalent: Column) -> Column:
    """Labute-style exposed area: sphere area less the caps cut by bonded atoms."""
    ri = F.coalesce(F.try_element_at(radius, x["el"]), F.lit(1.8))
    ci = F.coalesce(F.try_element_at(covalent, x["el"]), F.lit(0.8))
    rh = F.lit(ASA_RADIUS["H"])
    dh = ci + F.lit(COVALENT["H"])

    def cap(rj, d):
        return F.lit(math.pi) * ri * (rj * rj - (ri - d) * (ri - d)) / d

    heavy_caps = _sum(x["nb"], lambda n: cap(
        F.coalesce(F.try_element_at(radius, n["el"]), F.lit(1.8)),
        ci + F.coalesce(F.try_element_at(covalent, n["el"]), F.lit(0.8))
        - F.when(n["ord"] == 2.0, 0.2).when(n["ord"] == 3.0, 0.34).when(n["ord"] == 1.5, 0.1).otherwise(0.0)))
    h_area = x["h"] * (F.lit(4 * math.pi) * rh * rh - F.lit(math.pi) * rh * (ri * ri - (rh - dh) * (rh - dh)) / dh)
    return F.lit(4 * math.pi) * ri * ri - heavy_caps - x["h"] * cap(rh, dh) + h_area


def descriptor_frame(graphs: DataFrame, metrics: DataFrame, elements: ElementLookup) -> DataFrame:
    """All 21 descriptors (raw values) for every valid molecule."""
    staged = _surroundings(with_ring_flags(graphs, metrics))
    atoms, around = F.col("atoms"), F.col("around")
    heavy = F.filter("around", lambda x: x["el"] != "H")
    mass = elements.property_map("atomic_mass")
    mono = elements.property_map("monoisotopic_mass")
    h_mass = F.try_element_at(mass, F.lit("H"))
    h_mono = F.try_element_at(mono, F.lit("H"))
    ring_info = F.col("ring_info")

    def turns(x, n):
        """Whether the bond from an atom to a neighbour turns freely."""
        y = F.get(around, n["i"])
        amide = lambda a, b: (a["el"] == "N") & (b["el"] == "C") & F.exists(
            b["nb"], lambda o: (o["el"] == "O") & (o["ord"] == 2.0))
        return ((n["ord"] == 1.0) & ~n["ring"] & (x["n"] > 1) & (y["n"] > 1) & (x["t"] + y["t"] == 0)
                & ~amide(x, y) & ~amide(y, x))

    def accepts(x):
        first = F.get(around, F.get(x["nb"], F.lit(0))["i"])
        acid = F.coalesce(first["dx"] > 0, F.lit(False))
        chalcogen = (x["chg"] < 0) | (x["chg"] == 0) & (x["ar"] | (x["h"] > 0) & ~acid
                                                        | (x["h"] == 0) & (x["s"] + 2 * x["d"] == 2))
        withdrawn = F.exists(x["nb"], lambda n: (n["ord"] == 1.0) & (F.get(around, n["i"])["dx"] > 0))
        amine = (x["chg"] == 0) & F.when(x["ar"], x["h"] == 0).otherwise(
            (x["s"] + 2 * x["d"] + 3 * x["t"] + x["h"] == 3) & ~withdrawn)
        return F.when(x["el"].isin("O", "S"), chalcogen).when(x["el"] == "N", amine).otherwise(False)

    rotatable = F.aggregate(around, F.lit(0), lambda total, x: total + _count(x["nb"], lambda n: turns(x, n))) / 2
    carbons = F.filter(around, lambda x: x["el"] == "C")
    sp3 = _count(carbons, lambda x: ~x["ar"] & (x["d"] + x["t"] == 0))
    donors = _count(heavy, lambda x: (x["el"] == "N") & (x["h"] > 0)
                    | x["el"].isin("O", "S") & (x["h"] > 0) & (x["chg"] == 0))
    acceptors = _count(heavy, accepts)
    radius, covalent = _lit_map(ASA_RADIUS), _lit_map(COVALENT)
    cols = {
        "MolWt": _sum(atoms, lambda a: F.try_element_at(mass, a["element"]) + a["h_count"] * h_mass),
        "MolLogP": _total(f"{_rules(CRIPPEN_ATOMS, 1)} + h * {_rules(CRIPPEN_HYDROGENS, 1)}"),
        "NumHDonors": donors.cast("double"),
        "NumHAcceptors": acceptors.cast("double"),
        "TPSA": _total(_polar_area()),
        "NumRotatableBonds": rotatable.cast("double"),
        "NumAromaticRings": _count(ring_info, lambda r: r["aromatic"]).cast("double"),
        "FractionCSP3": F.when(F.size(carbons) > 0, sp3 / F.size(carbons)).otherwise(F.lit(0.0)),
        "HeavyAtomCount": _count(atoms, lambda a: a["element"] != "H").cast("double"),
        "NumHeteroatoms": _count(atoms, lambda a: ~a["element"].isin("C", "H")).cast("double"),
        "RingCount": F.size(ring_info).cast("double"),
        "NumAliphaticRings": _count(ring_info, lambda r: ~r["aromatic"]).cast("double"),
        "NumSaturatedRings": _count(ring_info, lambda r: r["saturated"]).cast("double"),
        "NumAromaticCarbocycles": _count(ring_info, lambda r: r["aromatic"] & r["carbocycle"]).cast("double"),
        "NumAromaticHeterocycles": _count(ring_info, lambda r: r["aromatic"] & ~r["carbocycle"]).cast("double"),
        "HeavyAtomMolWt": _sum(atoms, lambda a: F.when(a["element"] == "H", 0.0)
                               .otherwise(F.try_element_at(mass, a["element"]))),
        "ExactMolWt": _sum(atoms, lambda a: F.try_element_at(mono, a["element"]) + a["h_count"] * h_mono),
        "MolMR": _total(f"{_rules(CRIPPEN_ATOMS, 2)} + h * {_rules(CRIPPEN_HYDROGENS, 2)}"),
        "LabuteASA": _sum(heavy, lambda v: _asa_atom(v, radius, covalent)),
        "BalabanJ": F.col("balaban_j"),
        "BertzCT": F.col("bertz_ct"),
    }
    return staged.select("mol_id", *[c.alias(n) for n, c in cols.items()])


def descriptor_table(desc: DataFrame, names: list[str] | None = None) -> DataFrame:
    """The named descriptors in order; a failed or non-finite value becomes 0."""
    names = names or DESCRIPTORS_21
    unknown = [n for n in names if n not in DESCRIPTORS_21]
    if unknown:
        raise ValueError(f"unknown descriptors: {unknown}")
    return desc.select("mol_id", *[F.coalesce(F.nanvl(F.col(n), F.lit(0.0)), F.lit(0.0)).alias(n) for n in names])


def basic_properties(desc: DataFrame) -> DataFrame:
    """Nine display properties under plain names."""
    return descriptor_table(desc).select(
        "mol_id", F.col("MolWt").alias("molecular_weight"), F.col("MolLogP").alias("logp"),
        F.col("NumHDonors").cast("bigint").alias("h_bond_donors"),
        F.col("NumHAcceptors").cast("bigint").alias("h_bond_acceptors"), F.col("TPSA").alias("polar_surface_area"),
        F.col("NumRotatableBonds").cast("bigint").alias("rotatable_bonds"),
        F.col("NumAromaticRings").cast("bigint").alias("aromatic_rings"),
        F.col("HeavyAtomCount").cast("bigint").alias("heavy_atoms"), F.col("FractionCSP3").alias("fraction_sp3"))

"""Ring perception and distance-based indices of molecular graphs.

Shortest paths are a per-molecule graph search over a few dozen atoms, so
a small helper runs them inside each task (``mapInArrow``) on the atom and
bond arrays of each row; Spark partitions the molecules.  Everything the
helper returns (rings as atom lists, the Balaban index) is then used with
column expressions.
"""

from __future__ import annotations

from collections import Counter, deque
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matframe.operators.molecules import ATOM_T, BOND_T, few_at_once
from matframe.session import ship_with_tasks


def _components(n, adj):
    comp = [-1] * n
    c = 0
    for s in range(n):
        if comp[s] >= 0:
            continue
        comp[s] = c
        todo = [s]
        while todo:
            v = todo.pop()
            for u, _ in adj[v]:
                if comp[u] < 0:
                    comp[u] = c
                    todo.append(u)
        c += 1
    return comp, c


def smallest_rings(n, bonds):
    """A minimum cycle basis: independent rings with the fewest atoms in total.

    Every ring closed by one bond between two shortest paths from an atom is
    a candidate.  Taken by size, each one that is no sum of earlier ones stays.
    """
    adj = [set() for _ in range(n)]
    for a, b, _ in bonds:
        adj[a].add(b)
        adj[b].add(a)
    ends = [v for v in range(n) if len(adj[v]) == 1]
    while ends:  # chains hold no ring
        v = ends.pop()
        if len(adj[v]) == 1:
            u = adj[v].pop()
            adj[u].discard(v)
            if len(adj[u]) == 1:
                ends.append(u)
    edges = {e: 1 << i for i, e in enumerate(
        sorted({(min(a, b), max(a, b)) for a in range(n) for b in adj[a]}))}
    candidates = {}
    for root in (v for v in range(n) if adj[v]):
        path, atoms, queue = {root: 0}, {root: 0}, deque([root])
        while queue:
            v = queue.popleft()
            for u in sorted(adj[v]):
                if u not in path:
                    path[u] = path[v] | edges[min(u, v), max(u, v)]
                    atoms[u] = atoms[v] | 1 << u
                    queue.append(u)
        for (a, b), bit in edges.items():
            if a in path and not (path[a] | path[b]) & bit and not atoms[a] & atoms[b]:
                candidates[path[a] | path[b] | bit] = atoms[a] | atoms[b] | 1 << root
    rings, kept = [], {}
    for ring in sorted(candidates, key=lambda r: (r.bit_count(), r)):
        rest = ring
        while rest and (lead := rest.bit_length()) in kept:
            rest ^= kept[lead]
        if rest:
            kept[lead] = rest
            rings.append([v for v in range(n) if candidates[ring] >> v & 1])
    return rings


def without_hydrogens(atoms, bonds):
    """Number of heavy atoms, and the bonds between them in their own numbering."""
    heavy = [i for i, a in enumerate(atoms) if a["element"] != "H"]
    number = {old: new for new, old in enumerate(heavy)}
    return len(heavy), [(number[a], number[b], o) for a, b, o in bonds if a in number and b in number]


def path_lengths(n, bonds):
    """Shortest paths between all atoms, a bond being 1 / order long."""
    d = np.full((n, n), np.inf)
    np.fill_diagonal(d, 0.0)
    for a, b, order in bonds:
        d[a, b] = d[b, a] = min(d[a, b], 1.0 / order)
    for k in range(n):
        d = np.minimum(d, d[:, k:k + 1] + d[k:k + 1, :])
    return d


def balaban_j(n, bonds, parts, d):
    """Balaban J; 0 without bonds, None for several parts."""
    if parts > 1:
        return None
    m = len(bonds)
    if m == 0:
        return 0.0
    s = d.sum(axis=1)
    mu = m - n + 1
    total = sum(1.0 / np.sqrt(s[a] * s[b]) for a, b, _ in bonds)
    return float(m / (mu + 1) * total)


def information(counts):
    """Total information content of classes with these sizes, in bits, less that of their sum."""
    counts = np.array([c for c in counts if c], float)
    total = counts.sum()
    return float(total * np.log2(total) - (counts * np.log2(counts)).sum()) if len(counts) else 0.0


def bertz_complexity(elements, bonds, d):
    """Bertz (1981) index: information in the kinds of bond pairs and of atoms.

    Atoms with the same distances to all others are alike; pairs of bonds that
    meet at an atom are alike if their atoms are.  A bond of order k holds
    k (k - 1) / 2 pairs of its own.
    """
    alike = {}
    kind = [alike.setdefault(tuple(row), len(alike)) for row in np.round(np.sort(d), 4).tolist()]
    linked = [[] for _ in elements]
    pairs = Counter()
    for a, b, order in bonds:
        linked[a].append((kind[b], order))
        linked[b].append((kind[a], order))
        pairs[min(kind[a], kind[b]), max(kind[a], kind[b])] += order * (order - 1) / 2
    for middle, ends in zip(kind, linked):
        for (one, first), (other, second) in combinations(ends, 2):
            pairs[min(one, other), middle, max(one, other)] += first * second
    total = sum(pairs.values())
    return (information(pairs.values()) + (total * np.log2(total) if total else 0.0)
            + information(Counter(elements).values()))


def graph_metrics(graphs: DataFrame, indices: bool = True) -> DataFrame:
    """(mol_id, atoms, bonds, parts, rings, balaban_j, bertz_ct) for every valid molecule.

    Atoms and bonds pass through, so later steps need no join back to the
    graph table.  Without ``indices`` the two distance-based ones stay null.
    """
    valid = graphs.where(F.col("status") == "valid").select("mol_id", "atoms", "bonds")

    def run(batches):
        for batch in few_at_once(batches):
            parts_col, rings_col, j_col, ct_col = [], [], [], []
            for atoms, bonds in zip(batch["atoms"].to_pylist(), batch["bonds"].to_pylist()):
                n = len(atoms)
                bl = [(int(b["a"]), int(b["b"]), float(b["order"])) for b in bonds]
                adj = [[] for _ in range(n)]
                for a, b, _ in bl:
                    adj[a].append((b, None))
                    adj[b].append((a, None))
                _, parts = _components(n, adj)
                parts_col.append(parts)
                rings = smallest_rings(n, bl)
                rings_col.append(rings)
                if not indices:
                    j_col.append(None)
                    ct_col.append(None)
                    continue
                # Between rings, a bond written without a sign is a single one.
                heavy, heavy_bonds = without_hydrogens(atoms, [
                    (a, b, 1.0 if o == 1.5 and not any(a in r and b in r for r in rings) else o) for a, b, o in bl])
                lengths = path_lengths(heavy, heavy_bonds)
                j_col.append(balaban_j(heavy, heavy_bonds, parts, lengths))
                ct_col.append(bertz_complexity([a["element"] for a in atoms if a["element"] != "H"],
                                               heavy_bonds, lengths))
            yield pa.RecordBatch.from_arrays(
                [batch["mol_id"], batch["atoms"], batch["bonds"], pa.array(parts_col, pa.int32()),
                 pa.array(rings_col, pa.list_(pa.list_(pa.int32()))), pa.array(j_col, pa.float64()),
                 pa.array(ct_col, pa.float64())],
                ["mol_id", "atoms", "bonds", "parts", "rings", "balaban_j", "bertz_ct"])

    return valid.mapInArrow(run, f"mol_id bigint, atoms array<{ATOM_T}>, bonds array<{BOND_T}>, parts int, "
                                  "rings array<array<int>>, balaban_j double, bertz_ct double")


def with_ring_flags(graphs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Valid graphs joined to their rings, each ring classified.

    A ring is aromatic when all its atoms are written lower-case, or when it
    has six C or N atoms and three double bonds alternating inside it.
    """
    if "atoms" in metrics.columns:
        g = metrics
    else:
        g = graphs.where(F.col("status") == "valid").select("mol_id", "atoms", "bonds").join(metrics, "mol_id")

    def ring_bonds(r):
        return F.filter(F.col("bonds"), lambda b: F.array_contains(r, b["a"]) & F.array_contains(r, b["b"]))

    def classify(r):
        atoms = F.transform(r, lambda i: F.element_at(F.col("atoms"), i + 1))
        rb = ring_bonds(r)
        doubles = F.filter(rb, lambda b: b["order"] == 2.0)
        alternating = (F.size(r) == 6) & F.forall(atoms, lambda a: a["element"].isin("C", "N")) \
            & (F.size(doubles) == 3) \
            & F.forall(r, lambda i: F.size(F.filter(doubles, lambda b: (b["a"] == i) | (b["b"] == i))) == 1)
        aromatic = F.forall(atoms, lambda a: a["aromatic"]) | alternating
        return F.struct(
            r.alias("atoms"), aromatic.alias("aromatic"),
            F.forall(rb, lambda b: (b["order"] == 1.0) & ~b["aromatic"]).alias("saturated"),
            F.forall(atoms, lambda a: a["element"] == "C").alias("carbocycle"))
    return g.withColumn("ring_info", F.transform(F.col("rings"), classify))


def ring_descriptors(graphs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Counts of rings by class per valid molecule."""
    r = with_ring_flags(graphs, metrics)
    info = F.col("ring_info")

    def count(pred):
        return F.size(F.filter(info, pred)).cast("bigint")
    return r.select(
        "mol_id", F.size(info).cast("bigint").alias("ring_count"),
        count(lambda x: x["aromatic"]).alias("num_aromatic_rings"),
        count(lambda x: ~x["aromatic"]).alias("num_aliphatic_rings"),
        count(lambda x: x["saturated"]).alias("num_saturated_rings"),
        count(lambda x: x["aromatic"] & x["carbocycle"]).alias("num_aromatic_carbocycles"),
        count(lambda x: x["aromatic"] & ~x["carbocycle"]).alias("num_aromatic_heterocycles"))


def balaban_index(metrics: DataFrame) -> DataFrame:
    return metrics.select("mol_id", "balaban_j")

ship_with_tasks(__name__)

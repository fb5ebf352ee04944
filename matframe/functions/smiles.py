"""SMILES text to molecular graphs, as Spark column expressions.

A SMILES string is split into tokens with one regular expression; a single
``aggregate`` pass over the tokens then acts as a small stack machine
(branch points on a stack, open ring labels in a list) and yields, per
row, the atom list, the bond list and the first syntax error.  It runs in
the JVM on each row where it lives, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens: bracket atoms, two-letter organic atoms, two-digit ring labels,
# one-letter organic and aromatic atoms, digits, bonds, branches, dots,
# and any other single character (which makes the text unparseable).
TOKEN = r"(\[[^\]]*\]|Br|Cl|%[0-9]{2}|[BCNOPSFI]|[bcnops]|[0-9]|[=#:().\-]|[\s\S])"
ORGANIC = r"^(Br|Cl|[BCNOPSFI]|[bcnops])$"
BRACKET = r"^\[([A-Z][a-z]?|[bcnops])(H[0-9]?)?([+-][0-9]?|\+\+|--)?\]$"
RING = r"^(%[0-9]{2}|[0-9])$"

ATOM_T = "struct<sym:string,arom:boolean,bracket:boolean,h:int,charge:int>"
BOND_T = "struct<a:int,b:int,sym:string>"
RING_T = "struct<label:string,atom:int,bond:string>"


def _state(n, prev, stack, bond, rings, atoms, bonds, last, err) -> Column:
    return F.struct(n.alias("n"), prev.alias("prev"), stack.alias("stack"), bond.alias("bond"),
                    rings.alias("rings"), atoms.alias("atoms"), bonds.alias("bonds"), last.alias("last"),
                    err.alias("err"))


def _keep(s, **changes) -> Column:
    fields = ["n", "prev", "stack", "bond", "rings", "atoms", "bonds", "last", "err"]
    return _state(*[changes.get(f, s[f]) for f in fields])


def _atom_struct(t: Column, symbols: Column) -> Column:
    organic = t.rlike(ORGANIC)
    bsym = F.regexp_extract(t, BRACKET, 1)
    hpart = F.regexp_extract(t, BRACKET, 2)
    cpart = F.regexp_extract(t, BRACKET, 3)
    raw = F.when(organic, t).otherwise(bsym)
    arom = raw.rlike("^[bcnops]$")
    sym = F.when(arom, F.upper(raw)).otherwise(raw)
    h = F.when(organic, F.lit(None).cast("int")).when(hpart == "", F.lit(0)) \
        .when(hpart == "H", F.lit(1)).otherwise(F.substring(hpart, 2, 1).cast("int"))
    mag = F.when(cpart == "", F.lit(0)).when(cpart.isin("++", "--"), F.lit(2)) \
        .when(F.length(cpart) == 1, F.lit(1)).otherwise(F.substring(cpart, 2, 1).cast("int"))
    charge = F.when(cpart.startswith("-"), -mag).otherwise(mag)
    ok = organic | (t.rlike(BRACKET) & F.array_contains(symbols, sym))
    return F.when(ok, F.struct(sym.alias("sym"), arom.alias("arom"), (~organic).alias("bracket"),
                               h.alias("h"), charge.alias("charge")))


def parse_smiles(smiles: Column, symbols: Column) -> Column:
    """Parse SMILES into struct(atoms, bonds, err).

    ``err`` is null for text that follows the grammar: atoms of the organic
    subset, aromatic b c n o p s or bracket atoms [symbol, H count, charge]
    whose symbol is in ``symbols``; bonds - = # :; balanced, non-empty
    branches after an atom; ring labels closed exactly once and never on
    one atom; '.' between parts.  Bond symbols are kept as written ('' for
    none).
    """
    tokens = F.regexp_extract_all(smiles, F.lit(TOKEN), 1)
    init = _state(F.lit(0), F.lit(-1), F.array().cast("array<int>"), F.lit(""),
                  F.array().cast(f"array<{RING_T}>"), F.array().cast(f"array<{ATOM_T}>"),
                  F.array().cast(f"array<{BOND_T}>"), F.lit("start"), F.lit(None).cast("string"))

    def step(s, t):
        last = s["last"]
        after_atom = last.isin("atom", "ring", "close")
        atom = _atom_struct(t, symbols)
        new_bond = F.struct(s["prev"].alias("a"), s["n"].alias("b"), s["bond"].alias("sym"))
        add_atom = _keep(
            s, n=s["n"] + 1, prev=s["n"], bond=F.lit(""),
            atoms=F.concat(s["atoms"], F.array(atom)),
            bonds=F.when(s["prev"] >= 0, F.concat(s["bonds"], F.array(new_bond))).otherwise(s["bonds"]),
            last=F.lit("atom"))
        is_atom = t.rlike(ORGANIC) | t.startswith("[")
        atom_step = F.when(atom.isNull(), _keep(s, err=F.lit("bad atom"))) \
            .when(last == "bond", F.when(s["prev"] >= 0, add_atom).otherwise(_keep(s, err=F.lit("misplaced bond")))) \
            .otherwise(add_atom)
        open_step = F.when(after_atom & (s["bond"] == ""),
                           _keep(s, stack=F.concat(F.array(s["prev"]), s["stack"]), last=F.lit("open"))) \
            .otherwise(_keep(s, err=F.lit("branch without atom")))
        close_step = F.when(after_atom & (s["bond"] == "") & (F.size(s["stack"]) > 0),
                            _keep(s, prev=F.element_at(s["stack"], 1),
                                  stack=F.filter(s["stack"], lambda x, i: i > 0), last=F.lit("close"))) \
            .otherwise(_keep(s, err=F.lit("bad branch close")))
        bond_step = F.when((after_atom | (last == "open")) & (s["bond"] == ""),
                           _keep(s, bond=t, last=F.lit("bond"))) \
            .otherwise(_keep(s, err=F.lit("misplaced bond")))
        opened = F.filter(s["rings"], lambda r: r["label"] == t)
        other = F.element_at(opened, 1)
        close_sym = F.when(s["bond"] != "", s["bond"]).otherwise(other["bond"])
        already = F.exists(s["bonds"], lambda b: ((b["a"] == other["atom"]) & (b["b"] == s["prev"]))
                           | ((b["b"] == other["atom"]) & (b["a"] == s["prev"])))
        ring_close = F.when((other["atom"] == s["prev"]) | already, _keep(s, err=F.lit("ring on one atom"))) \
            .when((s["bond"] != "") & (other["bond"] != "") & (s["bond"] != other["bond"]),
                  _keep(s, err=F.lit("conflicting ring bonds"))) \
            .otherwise(_keep(s, rings=F.filter(s["rings"], lambda r: r["label"] != t),
                             bonds=F.concat(s["bonds"], F.array(F.struct(
                                 other["atom"].alias("a"), s["prev"].alias("b"), close_sym.alias("sym")))),
                             bond=F.lit(""), last=F.lit("ring")))
        ring_open = _keep(s, rings=F.concat(s["rings"], F.array(F.struct(
            t.alias("label"), s["prev"].alias("atom"), s["bond"].alias("bond")))), bond=F.lit(""), last=F.lit("ring"))
        ring_step = F.when(~(after_atom | ((last == "bond") & (s["prev"] >= 0))),
                           _keep(s, err=F.lit("ring label without atom"))) \
            .when(F.size(opened) > 0, ring_close).otherwise(ring_open)
        dot_step = F.when(after_atom & (s["bond"] == "") & (F.size(s["stack"]) == 0),
                          _keep(s, prev=F.lit(-1), last=F.lit("dot"))) \
            .otherwise(_keep(s, err=F.lit("misplaced dot")))
        return F.when(s["err"].isNotNull(), s) \
            .when(is_atom, atom_step) \
            .when(t == "(", open_step) \
            .when(t == ")", close_step) \
            .when(t.isin("-", "=", "#", ":"), bond_step) \
            .when(t.rlike(RING), ring_step) \
            .when(t == ".", dot_step) \
            .otherwise(_keep(s, err=F.lit("bad character")))

    done = F.aggregate(tokens, init, step)
    final_err = F.when(done["err"].isNotNull(), done["err"]) \
        .when(F.size(done["stack"]) > 0, F.lit("unclosed branch")) \
        .when(F.size(done["rings"]) > 0, F.lit("unclosed ring")) \
        .when(~done["last"].isin("atom", "ring", "close"), F.lit("incomplete"))
    return F.struct(done["atoms"].alias("atoms"), done["bonds"].alias("bonds"), final_err.alias("err"))


def bond_order(sym: Column, arom_a: Column, arom_b: Column) -> Column:
    """1, 2, 3, or 1.5 for an aromatic bond (':' or unwritten between aromatic atoms)."""
    return (F.when(sym == "=", 2.0).when(sym == "#", 3.0).when(sym == "-", 1.0).when(sym == ":", 1.5)
            .when(arom_a & arom_b, 1.5).otherwise(1.0))

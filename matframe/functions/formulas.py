"""Chemical formula parsing and formatting as Spark column expressions.

Formulas are parsed with regular expressions and higher-order array
functions, so the work runs inside the JVM on each row where it lives and
needs no shuffle: a formula that fills a third of the table costs the same
per row as any other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup

# An amount: digits with an optional fraction.
_NUM = r"(?:\d+(?:\.\d+)?)"
# One token: an element symbol or a bracket, each with an optional amount.
_TOKEN = r"(?:[A-Z][a-z]?|\(|\))" + _NUM + "?"
FORMULA_SYNTAX = r"\A(?:" + _TOKEN + r")+\z"

ENTRY_TYPE = "array<struct<element:string,amount:double>>"


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_formula(formula: Column, elements: ElementLookup) -> Column:
    """Element amounts of a formula, or null when it cannot be parsed.

    Symbols must be in the element table and are case-sensitive; amounts
    may be decimal; bracketed groups multiply their contents; repeated
    elements are summed.  The result is an array of (element, amount)
    structs in order of first appearance.
    """
    tokens = F.regexp_extract_all(formula, F.lit("(" + _TOKEN + ")"), 1)
    symbols = elements.symbol_set()

    def add_element(items, el, amount):
        # Repeated elements are summed into the entry already present.
        seen = F.exists(items, lambda e: e["element"] == el)
        bumped = F.transform(items, lambda e: F.when(e["element"] == el, F.struct(
            e["element"].alias("element"), (e["amount"] + amount).alias("amount"))).otherwise(e))
        return F.when(seen, bumped).otherwise(
            F.concat(items, F.array(F.struct(el.alias("element"), amount.alias("amount")))))

    # Walk the tokens right to left keeping a stack of group multipliers,
    # so every element learns the product of the groups around it.
    def step(acc, t):
        top = F.element_at(acc["stack"], 1)
        close = F.struct(
            F.concat(F.array(F.coalesce(F.regexp_extract(t, "^\\)(.*)$", 1).try_cast("double"), F.lit(1.0)) * top),
                     acc["stack"]).alias("stack"),
            acc["items"].alias("items"), acc["ok"].alias("ok"))
        open_ = F.struct(
            F.when(F.size(acc["stack"]) > 1, F.filter(acc["stack"], lambda x, i: i > 0))
            .otherwise(acc["stack"]).alias("stack"),
            acc["items"].alias("items"), (acc["ok"] & (F.size(acc["stack"]) > 1)).alias("ok"))
        el = F.regexp_extract(t, "^([A-Z][a-z]?)", 1)
        amount = F.coalesce(F.regexp_extract(t, "^[A-Z][a-z]?(.*)$", 1).try_cast("double"), F.lit(1.0)) * top
        atom = F.struct(acc["stack"].alias("stack"), add_element(acc["items"], el, amount).alias("items"),
                        acc["ok"].alias("ok"))
        return F.when(t.startswith(")"), close).when(t == "(", open_).otherwise(atom)

    def finish(acc):
        kept = F.filter(F.reverse(acc["items"]), lambda e: e["amount"] > 0)
        valid = (acc["ok"] & (F.size(acc["stack"]) == 1)
                 & F.forall(acc["items"], lambda e: F.array_contains(symbols, e["element"]))
                 & (F.size(kept) > 0))
        return F.when(valid, kept)

    init = F.struct(F.array(F.lit(1.0)).alias("stack"), F.array().cast(ENTRY_TYPE).alias("items"),
                    F.lit(True).alias("ok"))
    syntax_ok = formula.isNotNull() & formula.rlike(FORMULA_SYNTAX) & ~formula.contains("()")
    return F.when(syntax_ok, F.aggregate(F.reverse(tokens), init, step, finish))


def composition_entries(composition: Column) -> Column:
    """Map entries with a positive amount, as (element, amount) structs."""
    entries = F.transform(F.map_entries(composition), lambda e: F.struct(
        e["key"].alias("element"), e["value"].alias("amount")))
    return F.filter(entries, lambda e: e["amount"].isNotNull() & (e["amount"] > 0))


def _gcd_pair(a: Column, b: Column) -> Column:
    # Euclid's algorithm unrolled over a fixed number of steps; 90 steps
    # cover every pair of 64-bit integers.
    state = F.aggregate(
        F.sequence(F.lit(1), F.lit(90)),
        F.struct(a.alias("x"), b.alias("y")),
        lambda s, _: F.when(s["y"] == 0, s).otherwise(
            F.struct(s["y"].alias("x"), F.pmod(s["x"], s["y"]).alias("y"))),
    )
    return state["x"]


def format_amount(amount: Column) -> Column:
    """Amount as written in a formula: nothing for 1, integers bare."""
    whole = amount == F.floor(amount)
    return (F.when(amount == 1, F.lit(""))
            .when(whole, amount.cast("decimal(38,0)").cast("string"))
            .otherwise(amount.cast("string")))


def format_formula(entries: Column, elements: ElementLookup, reduce: bool = True) -> Column:
    """Write (element, amount) entries as a formula string.

    Elements are ordered by electronegativity (unknown last, ties by
    symbol).  With ``reduce`` whole-number amounts are divided by their
    greatest common divisor; fractional amounts are kept as they are.
    Empty or null input gives null.
    """
    en = elements.property_map("electronegativity")
    all_whole = F.forall(entries, lambda e: e["amount"] == F.floor(e["amount"]))
    as_long = F.transform(entries, lambda e: e["amount"].cast("bigint"))
    divisor = F.aggregate(as_long, F.lit(0).cast("bigint"), lambda g, v: _gcd_pair(g, v))
    scale = F.when(F.lit(reduce) & all_whole & (divisor > 0), divisor.cast("double")).otherwise(F.lit(1.0))
    keyed = F.transform(entries, lambda e: F.struct(
        F.try_element_at(en, e["element"]).isNull().alias("no_en"),
        F.try_element_at(en, e["element"]).alias("en"),
        e["element"].alias("element"),
        (e["amount"] / scale).alias("amount")))
    ordered = F.array_sort(keyed)
    text = F.array_join(F.transform(ordered, lambda e: F.concat(e["element"], format_amount(e["amount"]))), "")
    return F.when(entries.isNotNull() & (F.size(entries) > 0), text)


def reduced_formula_of_composition(composition: Column, elements: ElementLookup) -> Column:
    """Reduced formula of a composition map (null for a null or empty map)."""
    return format_formula(composition_entries(composition), elements, reduce=True)

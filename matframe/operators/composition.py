"""Composition features: element amounts, fractions and property statistics.

All features are computed row-locally from the parsed formula with array
expressions and a literal element map, so a table of any size is
featurized in one pass with no shuffle; a formula repeated across a third
of the table costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.functions.formulas import parse_formula, reduced_formula_of_composition
from matframe.operators.cleaning import earliest_per_key

PROPERTIES = ["atomic_mass", "electronegativity", "atomic_radius"]
ID_TARGET_COLUMNS = ["material_id", "formula", "band_gap_ev", "formation_energy_per_atom",
                     "energy_above_hull", "is_stable"]
BULK_COLUMNS = ["density", "volume", "nsites", "nelements"]

COMPOSITION_FEATURES = (
    ["composition_nelements", "avg_atomic_mass", "avg_electronegativity", "avg_atomic_radius"]
    + [f"{p}_{s}" for p in PROPERTIES for s in ("mean", "min", "max", "std", "range")]
    + BULK_COLUMNS + ["volume_per_atom"])

STOICH_FEATURES = ["stoich_max_fraction", "stoich_min_fraction", "stoich_fraction_std",
                   "stoich_fraction_range", "stoich_entropy", "stoich_normalized_entropy",
                   "dominant_element_fraction", "effective_element_count", "composition_element_count"]


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)


def _pop_std(arr: Column) -> Column:
    n = F.size(arr)
    mean = _sum(arr) / n
    return F.sqrt(F.aggregate(arr, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean)) / n)


def _lookup(prop_map: Column):
    """Function from an (element, amount) struct to its element's property."""
    return lambda e: F.try_element_at(prop_map, e["element"])


def composition_feature_columns(entries: Column, elements: ElementLookup) -> list[Column]:
    """Weighted means and unweighted statistics of element properties.

    ``entries`` is a parsed formula (see ``parse_formula``); it should be a
    column computed once upstream, since every feature reads it.
    """
    total = F.aggregate(entries, F.lit(0.0), lambda a, e: a + e["amount"])
    cols = [F.when(entries.isNotNull(), F.size(entries)).cast("bigint").alias("composition_nelements")]
    prop_maps = {p: elements.property_map(p) for p in PROPERTIES}
    for p in PROPERTIES:
        value_of = _lookup(prop_maps[p])
        weighted = F.aggregate(entries, F.lit(0.0), lambda a, e: a + e["amount"] / total * value_of(e))
        complete = F.forall(entries, lambda e: value_of(e).isNotNull())
        cols.append(F.when(complete, weighted).alias(f"avg_{p}"))
    for p in PROPERTIES:
        value_of = _lookup(prop_maps[p])
        vals = F.filter(F.transform(entries, lambda e: value_of(e)), lambda v: v.isNotNull())
        has = F.size(vals) > 0
        cols += [
            F.when(has, _sum(vals) / F.size(vals)).alias(f"{p}_mean"),
            F.when(has, F.array_min(vals)).alias(f"{p}_min"),
            F.when(has, F.array_max(vals)).alias(f"{p}_max"),
            F.when(has, _pop_std(vals)).alias(f"{p}_std"),
            F.when(has, F.array_max(vals) - F.array_min(vals)).alias(f"{p}_range"),
        ]
    return cols


def composition_features(materials: DataFrame, elements: ElementLookup) -> DataFrame:
    """Ids and targets, 24 composition features and the bulk properties.

    Rows whose formula is null, empty or unparseable stay, with null
    features; ``volume_per_atom`` is null when ``nsites`` is null or 0.
    """
    vpa = F.when(F.col("nsites") != 0, F.col("volume") / F.col("nsites"))
    parsed = materials.withColumn("_entries", parse_formula(F.col("formula"), elements))
    feats = composition_feature_columns(F.col("_entries"), elements)
    return parsed.select(*ID_TARGET_COLUMNS, *feats, *BULK_COLUMNS, vpa.alias("volume_per_atom"))


def formula_parse_failures(materials: DataFrame, elements: ElementLookup) -> DataFrame:
    """Distinct formulas that fail to parse, with the number of rows carrying each."""
    formulas = materials.where("formula is not null").groupBy("formula").agg(F.count(F.lit(1)).alias("rows"))
    return formulas.where(parse_formula(F.col("formula"), elements).isNull())


def stoich_feature_columns(entries: Column) -> list[Column]:
    """Fraction statistics of a parsed formula column."""
    total = F.aggregate(entries, F.lit(0.0), lambda a, e: a + e["amount"])
    fr = F.transform(entries, lambda e: e["amount"] / total)
    n = F.size(fr)
    entropy = -F.aggregate(fr, F.lit(0.0), lambda a, f: a + f * F.ln(f)) + F.lit(0.0)
    ok = entries.isNotNull()
    return [
        F.when(ok, F.array_max(fr)).alias("stoich_max_fraction"),
        F.when(ok, F.array_min(fr)).alias("stoich_min_fraction"),
        F.when(ok, _pop_std(fr)).alias("stoich_fraction_std"),
        F.when(ok, F.array_max(fr) - F.array_min(fr)).alias("stoich_fraction_range"),
        F.when(ok, entropy).alias("stoich_entropy"),
        F.when(ok, F.when(n > 1, entropy / F.ln(n.cast("double"))).otherwise(F.lit(0.0)))
        .alias("stoich_normalized_entropy"),
        F.when(ok, F.array_max(fr)).alias("dominant_element_fraction"),
        F.when(ok, F.exp(entropy)).alias("effective_element_count"),
        F.when(ok, n.cast("bigint")).alias("composition_element_count"),
    ]


def stoich_features(materials: DataFrame, elements: ElementLookup) -> DataFrame:
    """Fraction spread, mixing entropy and effective element count per material."""
    parsed = materials.withColumn("_entries", parse_formula(F.col("formula"), elements))
    return parsed.select("material_id", "formula", *stoich_feature_columns(F.col("_entries")))


def explode_compositions(materials: DataFrame, elements: ElementLookup) -> DataFrame:
    """(formula, element, amount, fraction) rows for each distinct parseable formula."""
    formulas = materials.where(F.col("formula").isNotNull()).select("formula").distinct()
    entries = formulas.select("formula", parse_formula(F.col("formula"), elements).alias("entries"))
    total = F.aggregate(F.col("entries"), F.lit(0.0), lambda a, e: a + e["amount"])
    return entries.where(F.col("entries").isNotNull()) \
        .select("formula", total.alias("_total"), F.explode("entries").alias("e")) \
        .select("formula", F.col("e.element").alias("element"), F.col("e.amount").alias("amount"),
                (F.col("e.amount") / F.col("_total")).alias("fraction"))


def reduced_formulas(summary: DataFrame, elements: ElementLookup) -> DataFrame:
    """Reduced formula of each material's earliest composition."""
    first = earliest_per_key(summary, "material_id", "last_updated", ["composition"])
    return first.select("material_id",
                        reduced_formula_of_composition(F.col("composition"), elements).alias("reduced_formula"))


def composition_consistency_check(summary: DataFrame, elements: ElementLookup) -> DataFrame:
    """Materials whose stated formula differs from the one their composition gives."""
    first = earliest_per_key(summary, "material_id", "last_updated", ["formula_pretty", "composition"])
    derived = first.select("material_id", "formula_pretty",
                           reduced_formula_of_composition(F.col("composition"), elements)
                           .alias("composition_formula"))
    return derived.where(F.col("formula_pretty").isNotNull() & F.col("composition_formula").isNotNull()
                         & (F.col("formula_pretty") != F.col("composition_formula")))

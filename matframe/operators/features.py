"""Modelling tables: composition, structure and stoichiometry features joined per material.

Both sides of each join are already hash-partitioned by ``material_id``
(each comes out of a per-material aggregation), so the joins reuse that
partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matframe.operators.composition import COMPOSITION_FEATURES, ID_TARGET_COLUMNS, STOICH_FEATURES
from matframe.operators.structures import STRUCTURE_FEATURES

DROPPED_FOR_REDUCED = ["composition_nelements", "structure_volume", "structure_nsites",
                       "structure_volume_per_atom"]

ML_COLUMNS = ID_TARGET_COLUMNS + COMPOSITION_FEATURES + STRUCTURE_FEATURES
ML_FEATURES = COMPOSITION_FEATURES + STRUCTURE_FEATURES
REDUCED_FEATURES = [c for c in ML_FEATURES if c not in DROPPED_FOR_REDUCED]
ADVANCED_FEATURES = REDUCED_FEATURES + STOICH_FEATURES
TARGETS = ["band_gap_ev", "formation_energy_per_atom", "energy_above_hull"]


def merge_structure_features(composition: DataFrame, structure: DataFrame, how: str = "inner") -> DataFrame:
    """Join on material_id: 30 composition columns, then 9 structure columns."""
    right = structure.select("material_id", *STRUCTURE_FEATURES)
    return composition.join(right, "material_id", how).select(*ML_COLUMNS)


def merge_report(composition: DataFrame, structure: DataFrame) -> DataFrame:
    """What joining the two feature tables on material_id meets, one row per table.

    Gives the table's rows, those that repeat an id, those that the join loses,
    and the nulls of each of its columns that has any among the joined rows.
    """
    sides = {"composition": composition, "structure": structure}
    ids = [df.groupBy("material_id").agg(F.count("*").alias(name)) for name, df in sides.items()]
    counts = ids[0].join(ids[1], "material_id", "full").agg(*[x for name, other in (
        ("composition", "structure"), ("structure", "composition")) for x in (
        F.coalesce(F.sum(name), F.lit(0)).alias(f"{name}_rows"), F.count(name).alias(f"{name}_ids"),
        F.coalesce(F.sum(F.when(F.col(other).isNull(), F.col(name))), F.lit(0)).alias(f"{name}_lost"))])
    columns = {name: [c for c in df.columns if c != "material_id"] for name, df in sides.items()}
    nulls = merge_structure_features(composition, structure).agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns["composition"] + columns["structure"]])
    # Both sides of this join hold one row.
    return counts.join(nulls, F.lit(True)).select(F.explode(F.array(*[F.struct(
        F.lit(name).alias("source_table"), F.col(f"{name}_rows").alias("rows"),
        (F.col(f"{name}_rows") - F.col(f"{name}_ids")).alias("repeated_rows"),
        F.col(f"{name}_lost").alias("lost_rows"),
        F.map_filter(F.create_map(*[x for c in columns[name] for x in (F.lit(c), F.col(c))]),
                     lambda _, n: n > 0).alias("null_counts")) for name in sides])).alias("r")).select("r.*")


def reduced_table(ml: DataFrame) -> DataFrame:
    """The 35-column table: the merged table without four redundant features."""
    return ml.drop(*DROPPED_FOR_REDUCED)


def build_ml_table(reduced: DataFrame, stoich: DataFrame) -> DataFrame:
    """The 44-column advanced table: reduced table plus nine stoichiometry features."""
    right = stoich.select("material_id", F.col("formula").alias("_formula_stoich"), *STOICH_FEATURES)
    joined = reduced.join(right, "material_id", "inner")
    return joined.select(*ID_TARGET_COLUMNS, *REDUCED_FEATURES, *STOICH_FEATURES, "_formula_stoich")


def formula_mismatches(advanced_with_right_formula: DataFrame) -> DataFrame:
    """Rows whose two formulas differ (null-safe, exact text), counted, never dropped."""
    return advanced_with_right_formula.agg(
        F.count_if(~F.col("formula").eqNullSafe(F.col("_formula_stoich"))).alias("formula_mismatches"))


def with_double_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Read every feature as a double; unparseable values become null."""
    return df.select(*[F.nanvl(F.col(c).try_cast("double"), F.lit(None).cast("double")).alias(c)
                       if c in features else F.col(c) for c in df.columns])

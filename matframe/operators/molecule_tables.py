"""Molecule-table jobs: cleaning, overviews, histograms and lookup indexes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.operators.molecules import molecule_graphs

DATA_COLUMNS = ["smiles", "formula", "band_gap_ev", "formation_energy", "stability_score", "melting_point_k", "name"]
TARGETS = ["band_gap_ev", "formation_energy", "stability_score", "melting_point_k"]


def drop_repeats(df: DataFrame, key: str = "mol_id", columns: list[str] | None = None) -> DataFrame:
    """Rows equal in every column but ``key`` collapse to the smallest key.

    A grouped aggregation (combined map-side), so a row repeated across a
    third of the table costs one small partial per task.
    """
    cols = columns or [c for c in df.columns if c != key]
    return df.groupBy(*cols).agg(F.min(key).alias(key)).select(key, *cols)


def apply_corrections(df: DataFrame, corrections: DataFrame, column: str = "smiles") -> DataFrame:
    """Replace exact matches of ``bad_smiles`` by ``fixed_smiles``; adds ``corrected``."""
    fixes = corrections.select(F.col("bad_smiles").alias("_bad"), F.col("fixed_smiles").alias("_fix")) \
        .dropDuplicates(["_bad"])
    joined = df.join(fixes, df[column] == F.col("_bad"), "left")
    return joined.select(*[F.coalesce(F.col("_fix"), F.col(c)).alias(c) if c == column else F.col(c)
                           for c in df.columns], F.col("_fix").isNotNull().alias("corrected"))


STAGES = ["read", "duplicates", "corrected", "duplicates_after_correction", "kept", "invalid"]


@dataclass
class CleanMolecules:
    """Clean molecule rows with their status and the numbers of rows behind each."""

    tagged: DataFrame

    @property
    def table(self) -> DataFrame:
        return self.tagged.select("mol_id", *DATA_COLUMNS, "status")

    def stage_counts(self) -> DataFrame:
        """Rows read, removed by each de-duplication, corrected, kept and found invalid."""
        counts = [F.sum("rows_read"), F.sum(F.col("rows_read") - F.col("distinct_rows")), F.sum("corrected_rows"),
                  F.sum(F.col("distinct_rows") - 1), F.count("*"), F.count_if(F.col("status") != "valid")]
        total = self.tagged.agg(*[F.coalesce(c, F.lit(0)).alias(s) for s, c in zip(STAGES, counts)])
        return total.select(F.explode(F.array(*[F.struct(
            F.lit(i).cast("bigint").alias("stage_no"), F.lit(s).alias("stage"), F.col(s).alias("rows"))
            for i, s in enumerate(STAGES, 1)])).alias("r")).select("r.*")


def distinct_molecules(molecules: DataFrame, corrections: DataFrame) -> DataFrame:
    """The clean rows without their validity: repeats removed before and after SMILES corrections."""
    first = molecules.groupBy(*DATA_COLUMNS).agg(F.min("mol_id").alias("mol_id"), F.count("*").alias("rows_read"))
    return apply_corrections(first, corrections).groupBy(*DATA_COLUMNS).agg(
        F.min("mol_id").alias("mol_id"), F.sum("rows_read").alias("rows_read"),
        F.count("*").alias("distinct_rows"), F.count_if("corrected").alias("corrected_rows"))


def clean_molecules(molecules: DataFrame, corrections: DataFrame, elements: ElementLookup) -> CleanMolecules:
    """Remove repeated rows, apply SMILES corrections, remove repeats again, label validity."""
    return CleanMolecules(molecule_graphs(distinct_molecules(molecules, corrections), elements).drop("atoms", "bonds"))


def dataset_overview(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count(F.lit(1)).cast("bigint").alias("compounds"),
                     F.avg("band_gap_ev").alias("mean_band_gap_ev"),
                     F.avg("stability_score").alias("mean_stability_score"),
                     F.avg("melting_point_k").alias("mean_melting_point_k"))


def property_histogram(df: DataFrame, properties: list[str] | None = None, bins: int = 30) -> DataFrame:
    """Equal-width histograms with every bin listed (empty ones with 0 rows)."""
    props = properties or TARGETS
    ranges = df.agg(*[F.min(p).alias(f"lo_{i}") for i, p in enumerate(props)],
                    *[F.max(p).alias(f"hi_{i}") for i, p in enumerate(props)])
    grid = ranges.select(F.explode(F.array(*[F.struct(
        F.lit(p).alias("property"), F.col(f"lo_{i}").alias("lo"),
        ((F.col(f"hi_{i}") - F.col(f"lo_{i}")) / bins).alias("w")) for i, p in enumerate(props)])).alias("g")) \
        .select("g.*").where(F.col("lo").isNotNull())
    bins_df = grid.select("property", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    long = df.select(F.explode(F.array(*[F.struct(F.lit(p).alias("property"), F.col(p).cast("double").alias("x"))
                                         for p in props])).alias("v")).select("v.*").where(F.col("x").isNotNull())
    # ``grid`` holds one row per property, so the join below is a broadcast of a tiny table.
    placed = long.join(F.broadcast(grid), "property").select(
        "property", F.when(F.col("w") > 0, F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")), F.lit(bins - 1)))
        .otherwise(F.lit(0)).cast("int").alias("bin"))
    counts = placed.groupBy("property", "bin").agg(F.count(F.lit(1)).alias("rows"))
    out = bins_df.join(counts, ["property", "bin"], "left")
    return out.select("property", F.col("bin").cast("bigint").alias("bin"),
                      (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                      (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def formula_key(col):
    """Lookup key of a formula: spaces removed, upper-cased, null as empty."""
    return F.upper(F.replace(F.coalesce(col, F.lit("")), F.lit(" "), F.lit("")))


def lookup_by_formula(clean: DataFrame) -> DataFrame:
    keyed = clean.withColumn("formula_key", formula_key(F.col("formula")))
    return keyed.groupBy("formula_key").agg(
        F.min_by(F.struct("smiles", "name"), F.col("mol_id")).alias("first"),
        F.count(F.lit(1)).cast("bigint").alias("matches")) \
        .select("formula_key", F.col("first.smiles").alias("smiles"), F.col("first.name").alias("name"), "matches")


def lookup_by_name(examples: DataFrame) -> DataFrame:
    named = examples.where(F.col("name").isNotNull())
    return named.groupBy("name").agg(F.min_by(F.col("smiles"), F.col("example_id")).alias("smiles"),
                                     F.count(F.lit(1)).cast("bigint").alias("matches"))


def resolve_common_formulas(lookups: DataFrame, aliases: DataFrame) -> DataFrame:
    reqs = lookups.where(F.col("kind") == "formula").select(
        "request_id", F.replace(F.col("query"), F.lit(" "), F.lit("")).alias("formula_key"))
    table = aliases.select(F.col("formula").alias("_f"), F.col("smiles")).dropDuplicates(["_f"])
    return reqs.join(table, reqs["formula_key"] == F.col("_f"), "left").select("request_id", "formula_key", "smiles")

"""Building and cleaning the crystal materials table.

``build_materials`` extracts one row per material from the source
collection; ``clean_materials`` removes repeats, recovers missing formulas
and drops rows that break physical sanity rules, while counting what each
stage removed.  Both pick "the earliest version" with a grouped
``min_by`` rather than a window: the aggregation combines map-side, so a
material (or formula) that fills a third of the table never lands whole
in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.functions.formulas import parse_formula, reduced_formula_of_composition
from matframe.functions.lattice import is_3x3

TARGETS = ["band_gap_ev", "formation_energy_per_atom", "energy_above_hull"]
SOURCE_TARGETS = ["band_gap", "formation_energy_per_atom", "energy_above_hull"]

MATERIAL_COLUMNS = [
    "material_id", "formula", "band_gap_ev", "formation_energy_per_atom",
    "energy_above_hull", "is_stable", "density", "volume", "nsites", "nelements",
]

# Source column -> materials column, for the two renamed columns.
RENAMES = {"formula_pretty": "formula", "band_gap": "band_gap_ev"}

# Physical sanity rules: (name, predicate that marks a violation).
# A null never violates a rule.
HULL_TOLERANCE = -1e-8


def sanity_rules() -> list[tuple[str, Column]]:
    """The five physical rules shared by the audit and the cleaner."""
    return [
        ("negative_band_gap", F.col("band_gap_ev") < 0),
        ("nonpositive_density", F.col("density") <= 0),
        ("nonpositive_volume", F.col("volume") <= 0),
        ("nonpositive_nsites", F.col("nsites") <= 0),
        ("nonpositive_nelements", F.col("nelements") <= 0),
    ]


def physical_violation() -> Column:
    """True when a row breaks any cleaning rule; nulls never count."""
    rules = [rule for _, rule in sanity_rules()]
    rules.append(F.col("energy_above_hull") < HULL_TOLERANCE)
    return F.greatest(*[F.coalesce(r, F.lit(False)) for r in rules])


def earliest_per_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value.

    Rows that tie on the key and order are assumed to be copies.
    """
    picked = df.groupBy(key).agg(F.min_by(F.struct(*columns), F.col(order)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in columns])


def build_materials(summary: DataFrame) -> DataFrame:
    """Raw materials table: rows with all three targets, earliest version per id.

    Rows missing a target are dropped *before* choosing the version, so a
    material whose newest version lacks a target keeps its older complete
    one.  Values are copied as they are; nothing is validated here.
    """
    complete = summary.where(F.greatest(*[F.col(c).isNull() for c in SOURCE_TARGETS]) == F.lit(False))
    src_cols = ["formula_pretty", "band_gap", "formation_energy_per_atom", "energy_above_hull",
                "is_stable", "density", "volume", "nsites", "nelements"]
    earliest = earliest_per_key(complete, "material_id", "last_updated", src_cols)
    return earliest.select(*[F.col(c).alias(RENAMES.get(c, c)) for c in ["material_id"] + src_cols])


def build_report(summary: DataFrame) -> DataFrame:
    """Rows read, rows dropped for missing targets and repeated ids removed."""
    missing = F.greatest(*[F.col(c).isNull() for c in SOURCE_TARGETS])
    counts = summary.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(missing).alias("missing_targets"),
        F.count_distinct(F.when(~missing, F.col("material_id"))).alias("rows_kept"),
    )
    return counts.select(
        "rows_read", "missing_targets",
        (F.col("rows_read") - F.col("missing_targets") - F.col("rows_kept")).alias("repeated_ids_removed"),
        "rows_kept")


def incomplete_materials(summary: DataFrame, elements: ElementLookup) -> DataFrame:
    """Earliest version of each material that no version gives all three targets.

    It has the columns of the materials table, its formula recovered as in cleaning.
    """
    complete = F.greatest(*[F.col(c).isNull() for c in SOURCE_TARGETS]) == F.lit(False)
    names = [c for c in summary.columns if c not in ("material_id", "structure")]
    rows = summary.groupBy("material_id").agg(
        F.max(complete).alias("complete"), F.min_by(F.struct(*names), "last_updated").alias("row"))
    formula = F.coalesce("formula_pretty", reduced_formula_of_composition(F.col("composition"), elements))
    return rows.where(~F.col("complete")).select("material_id", "row.*").withColumn("formula_pretty", formula) \
        .withColumnsRenamed(RENAMES).select(*MATERIAL_COLUMNS)


@dataclass
class CleanResult:
    """The clean table together with the per-material audit trail."""

    tagged: DataFrame

    @property
    def clean(self) -> DataFrame:
        return (self.tagged.where(F.col("drop_reason").isNull())
                .select(*MATERIAL_COLUMNS))

    @property
    def unrecovered(self) -> DataFrame:
        """Materials whose formula stayed null (whether or not later dropped)."""
        return self.tagged.where(F.col("formula_was_null") & F.col("formula").isNull()).select("material_id")

    def stage_counts(self) -> DataFrame:
        return clean_stage_counts(self.tagged)


STAGES = [
    "read", "exact_duplicates", "duplicate_ids", "formula_recovered",
    "formula_unrecovered", "missing_targets", "physical_filter", "kept",
]


def _recover_formulas(need: DataFrame, summary: DataFrame, elements: ElementLookup) -> DataFrame:
    """Formula for each id in ``need`` from its earliest source version."""
    src = summary.select("material_id", "formula_pretty", "composition", "last_updated") \
        .join(need, "material_id", "left_semi")
    earliest = earliest_per_key(src, "material_id", "last_updated", ["formula_pretty", "composition"])
    return earliest.select(
        "material_id",
        F.coalesce(F.col("formula_pretty"),
                   reduced_formula_of_composition(F.col("composition"), elements)).alias("recovered_formula"))


def clean_materials(raw: DataFrame, summary: DataFrame | None, elements: ElementLookup) -> CleanResult:
    """Clean the raw materials table.

    Steps, in order: drop exact repeats, keep one row per material_id, fill
    null formulas from the source (its formula, else the reduced formula of
    its composition), drop rows missing a target, drop rows breaking a
    physical rule.  Nulls never trigger the physical rules.  ``summary`` is
    only scanned for the ids whose formula is missing.
    """
    row = F.struct(*[F.col(c) for c in MATERIAL_COLUMNS])
    per_id = raw.groupBy("material_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(row).alias("n_distinct"),
        F.min(row).alias("_row"),
    ).select("n_rows", "n_distinct", *[F.col("_row")[c].alias(c) for c in MATERIAL_COLUMNS])
    per_id = per_id.withColumn("formula_was_null", F.col("formula").isNull())
    if summary is not None:
        need = per_id.where(F.col("formula_was_null")).select("material_id")
        recovered = _recover_formulas(need, summary, elements)
        per_id = per_id.join(recovered, "material_id", "left") \
            .withColumn("formula", F.coalesce(F.col("formula"), F.col("recovered_formula"))) \
            .drop("recovered_formula")
    missing = F.greatest(*[F.col(c).isNull() for c in TARGETS])
    tagged = per_id.withColumn(
        "drop_reason",
        F.when(missing, F.lit("missing_targets"))
        .when(physical_violation(), F.lit("physical_filter")))
    return CleanResult(tagged.select(*MATERIAL_COLUMNS, "n_rows", "n_distinct", "formula_was_null", "drop_reason"))


def clean_stage_counts(tagged: DataFrame) -> DataFrame:
    """Rows read, removed, repaired and kept at each cleaning stage."""
    totals = tagged.agg(
        F.sum("n_rows").alias("read"),
        F.sum(F.col("n_rows") - F.col("n_distinct")).alias("exact_duplicates"),
        F.sum(F.col("n_distinct") - 1).alias("duplicate_ids"),
        F.count_if(F.col("formula_was_null") & F.col("formula").isNotNull()).alias("formula_recovered"),
        F.count_if(F.col("formula_was_null") & F.col("formula").isNull()).alias("formula_unrecovered"),
        F.count_if(F.col("drop_reason") == "missing_targets").alias("missing_targets"),
        F.count_if(F.col("drop_reason") == "physical_filter").alias("physical_filter"),
        F.count_if(F.col("drop_reason").isNull()).alias("kept"),
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i + 1).cast("bigint").alias("stage_no"), F.lit(s).alias("stage"),
                 F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("rows"))
        for i, s in enumerate(STAGES)]))
    return totals.select(stacked.alias("s")).select("s.*")


def judge_delivery(delivery: DataFrame, elements: ElementLookup) -> DataFrame:
    """The rows of a source delivery with ``status``: 'admitted', or the first check that fails.

    A row needs all three targets and physical values.  A formula must parse
    and a structure must have a 3x3 matrix and species on every site, where
    they are stated at all.
    """
    renamed = delivery.withColumnsRenamed(RENAMES)
    site_without_species = F.exists("structure.sites", lambda s: F.coalesce(F.size(s["species"]), F.lit(0)) < 1)
    bad_structure = ~F.coalesce(is_3x3(F.col("structure.lattice.matrix")), F.lit(False)) | F.coalesce(
        site_without_species, F.lit(False))
    status = (F.when(F.greatest(*[F.col(c).isNull() for c in TARGETS]), "missing_target")
              .when(physical_violation(), "unphysical")
              .when(F.col("formula").isNotNull() & parse_formula(F.col("formula"), elements).isNull(), "formula")
              .when(F.col("structure").isNotNull() & bad_structure, "structure")
              .otherwise("admitted"))
    return renamed.withColumn("status", status).withColumnsRenamed({new: old for old, new in RENAMES.items()})


def delivery_statuses(judged: DataFrame) -> DataFrame:
    """Status of each version of a material; exact copies count once."""
    return judged.groupBy("material_id", "last_updated").agg(F.max("status").alias("status"))

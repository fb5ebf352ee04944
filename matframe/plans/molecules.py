"""Molecule-track jobs over the molecules, examples and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.operators import (audit, molecule_keys, molecule_tables, molecules, rings, scaffolds, similarity,
                                splits)
from matframe.operators import descriptors as ds
from matframe.session import materialize
from matframe.sources.tables import read_table


def _elements(spark: SparkSession, data_dir: str) -> ElementLookup:
    return ElementLookup.from_table(read_table(spark, data_dir, "elements"))


def graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every molecules row with status, atoms and bonds."""
    return molecules.molecule_graphs(read_table(spark, data_dir, "molecules"), _elements(spark, data_dir))


def validate_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.validate_molecules(graphs(spark, data_dir))


def validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.validity_counts(graphs(spark, data_dir))


def molecule_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per heavy atom of each valid molecule."""
    return molecules.atom_rows(graphs(spark, data_dir))


def molecular_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.molecular_formulas(graphs(spark, data_dir))


def molecule_formula_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.molecule_formula_check(graphs(spark, data_dir))


def mass_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.mass_descriptors(graphs(spark, data_dir), _elements(spark, data_dir))


def atom_count_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecules.atom_count_descriptors(graphs(spark, data_dir))


def clean_result(spark: SparkSession, data_dir: str) -> molecule_tables.CleanMolecules:
    return molecule_tables.clean_molecules(read_table(spark, data_dir, "molecules"),
                                           read_table(spark, data_dir, "corrections"), _elements(spark, data_dir))


def clean_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean molecule rows with their validity status."""
    return clean_result(spark, data_dir).table


def distinct_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean molecule rows for jobs that do not ask whether they are valid."""
    return molecule_tables.distinct_molecules(read_table(spark, data_dir, "molecules"),
                                              read_table(spark, data_dir, "corrections"))


def clean_molecule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each stage of cleaning the molecules together with the newest delivery."""
    rows = read_table(spark, data_dir, "molecules").unionByName(read_table(spark, data_dir, "molecule_delivery"))
    return molecule_tables.clean_molecules(rows, read_table(spark, data_dir, "corrections"),
                                           _elements(spark, data_dir)).stage_counts()


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecule_tables.dataset_overview(distinct_molecules(spark, data_dir))


def property_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecule_tables.property_histogram(distinct_molecules(spark, data_dir))


def lookup_by_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecule_tables.lookup_by_formula(distinct_molecules(spark, data_dir))


def lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecule_tables.lookup_by_name(read_table(spark, data_dir, "examples"))


def resolve_common_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecule_tables.resolve_common_formulas(read_table(spark, data_dir, "lookups"),
                                                   read_table(spark, data_dir, "formula_aliases"))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five seeded folds over the valid clean molecules."""
    rows = materialize(clean_molecules(spark, data_dir).where(F.col("status") == "valid").select("mol_id"))
    return splits.kfold_assign(rows, "mol_id")


def audit_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report on the molecule table: size, columns, repeats, nulls, statistics, validity."""
    m = read_table(spark, data_dir, "molecules")
    g = graphs(spark, data_dir)
    cols = molecule_tables.DATA_COLUMNS

    def tidy(section, frame, column, metrics_, detail=None):
        return frame.select(F.explode(F.array(*[F.struct(
            F.lit(section).alias("section"),
            (F.col(column) if column else F.lit(None).cast("string")).alias("column_name"),
            F.lit(mt).alias("metric"), F.col(mt).cast("double").alias("value"),
            (F.col(detail).cast("string") if detail else F.lit(None).cast("string")).alias("detail"))
            for mt in metrics_])).alias("r")).select("r.*")
    parts = [
        tidy("profile", audit.table_profile(m), "column_name", ["row_count", "column_no"], "data_type"),
        tidy("duplicates", audit.duplicate_counts(m, {"row_without_id": cols, "smiles": ["smiles"]}),
             "subset", ["duplicates"]),
        tidy("nulls", audit.null_counts(m), "column_name", ["null_count"]),
        tidy("distinct", audit.distinct_counts(m, cols), "column_name", ["distinct_count"]),
        tidy("statistics", audit.numeric_summary(m, molecule_tables.TARGETS), "column_name",
             ["n", "min", "max", "mean", "median", "std", "distinct_count"]),
        tidy("validity", molecules.validity_counts(g), "status", ["rows"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- graph analytics: rings, keys, fingerprints and descriptors ------------------

def _graphs_and_metrics(spark: SparkSession, data_dir: str, table: DataFrame | None = None, indices: bool = False):
    """Graphs and ring metrics (with distance indices if asked); these carry atoms and bonds, so each is read once."""
    src = table if table is not None else read_table(spark, data_dir, "molecules")
    g = molecules.molecule_graphs(src, _elements(spark, data_dir))
    return g, rings.graph_metrics(g, indices)


def ring_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    g, m = _graphs_and_metrics(spark, data_dir)
    return rings.ring_descriptors(g, m)


def balaban_index(spark: SparkSession, data_dir: str) -> DataFrame:
    _, m = _graphs_and_metrics(spark, data_dir, indices=True)
    return rings.balaban_index(m)


def structure_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    _, m = _graphs_and_metrics(spark, data_dir)
    return molecule_keys.structure_keys(m)


def dedupe_respelled_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    g, m = _graphs_and_metrics(spark, data_dir)
    return molecule_keys.dedupe_respelled(molecules.valid(g), molecule_keys.structure_keys(m))


def circular_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    g, m = _graphs_and_metrics(spark, data_dir)
    return molecule_keys.circular_fingerprints(g, m)


def feature_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    g, m = _graphs_and_metrics(spark, data_dir)
    return molecule_keys.feature_fingerprints(g, m)


def descriptors(spark: SparkSession, data_dir: str, table: DataFrame | None = None) -> DataFrame:
    """All 21 raw descriptors of every valid row of ``table`` (default: molecules)."""
    g, m = _graphs_and_metrics(spark, data_dir, table, indices=True)
    return ds.descriptor_frame(g, m, _elements(spark, data_dir))


def descriptor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.descriptor_table(descriptors(spark, data_dir))


def basic_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.basic_properties(descriptors(spark, data_dir))


def hbond_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    d = descriptors(spark, data_dir)
    return d.select("mol_id", F.col("NumHDonors").cast("bigint").alias("num_h_donors"),
                    F.col("NumHAcceptors").cast("bigint").alias("num_h_acceptors"))


def rotatable_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    return descriptors(spark, data_dir).select("mol_id", F.col("NumRotatableBonds").cast("bigint")
                                               .alias("num_rotatable_bonds"))


def polar_surface_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return descriptors(spark, data_dir).select("mol_id", F.col("TPSA").alias("tpsa"))


def logp_and_refractivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return descriptors(spark, data_dir).select("mol_id", F.col("MolLogP").alias("mol_logp"),
                                               F.col("MolMR").alias("mol_mr"))


def approx_surface_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return descriptors(spark, data_dir).select("mol_id", F.col("LabuteASA").alias("labute_asa"))


def complexity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return descriptors(spark, data_dir).select("mol_id", F.col("BertzCT").alias("bertz_ct"))


def scaffold_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean properties of the valid clean molecules on each ring scaffold."""
    library = materialize(distinct_molecules(spark, data_dir))
    keys = scaffolds.scaffold_keys(*_graphs_and_metrics(spark, data_dir, library))
    return scaffolds.scaffold_groups(library, keys, molecule_tables.TARGETS)


# --- similarity search over the clean library ------------------------------------

def _fingerprinted(spark: SparkSession, data_dir: str, table: DataFrame) -> DataFrame:
    g, m = _graphs_and_metrics(spark, data_dir, table)
    return molecule_keys.circular_fingerprints(g, m)


def similarity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean library rows with their set fingerprint bits; invalid rows keep null bits."""
    clean = clean_molecules(spark, data_dir)
    fps = _fingerprinted(spark, data_dir, clean.drop("status"))
    return clean.join(fps, "mol_id", "left").withColumn("n_bits", F.size(F.col("bits")))


def similar_molecules(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each valid example, its ``k`` most similar valid library molecules with their rows."""
    clean = materialize(clean_molecules(spark, data_dir))
    library = _fingerprinted(spark, data_dir, clean.where(F.col("status") == "valid").drop("status")) \
        .withColumnRenamed("mol_id", "id")
    examples = read_table(spark, data_dir, "examples")
    ex_rows = examples.select(F.col("example_id").alias("mol_id"), "smiles", F.lit(None).cast("string").alias("formula"),
                              *[F.lit(None).cast("double").alias(t) for t in molecule_tables.TARGETS], "name")
    queries = _fingerprinted(spark, data_dir, ex_rows).withColumnRenamed("mol_id", "id")
    top = similarity.top_k_neighbours(queries, library, k=k, n_bits=2048)
    return top.join(clean.drop("status"), top["neighbour_id"] == clean["mol_id"], "inner").select(
        F.col("query_id").alias("example_id"), "rank", F.col("neighbour_id").alias("mol_id"), "similarity",
        "smiles", "name", *molecule_tables.TARGETS)

"""Declared schemas of the input tables and a reader that enforces them.

Every table is read with its schema stated up front, so a change in the
files shows up as an error instead of silently inferred types, and Spark
can prune nested columns at the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPECIES = T.StructType([
    T.StructField("element", T.StringType()),
    T.StructField("occu", T.DoubleType()),
])

SITE = T.StructType([
    T.StructField("species", T.ArrayType(SPECIES)),
    T.StructField("abc", T.ArrayType(T.DoubleType())),
    T.StructField("xyz", T.ArrayType(T.DoubleType())),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
])

LATTICE = T.StructType([
    T.StructField("matrix", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("pbc", T.ArrayType(T.BooleanType())),
    T.StructField("a", T.DoubleType()),
    T.StructField("b", T.DoubleType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
])

STRUCTURE = T.StructType([
    T.StructField("lattice", LATTICE),
    T.StructField("sites", T.ArrayType(SITE)),
])

SUMMARY = T.StructType([
    T.StructField("material_id", T.StringType()),
    T.StructField("formula_pretty", T.StringType()),
    T.StructField("band_gap", T.DoubleType()),
    T.StructField("formation_energy_per_atom", T.DoubleType()),
    T.StructField("energy_above_hull", T.DoubleType()),
    T.StructField("is_stable", T.BooleanType()),
    T.StructField("density", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("nsites", T.LongType()),
    T.StructField("nelements", T.LongType()),
    T.StructField("composition", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("structure", STRUCTURE),
    T.StructField("last_updated", T.TimestampType()),
])

STRUCTURE_LINES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MOLECULES = T.StructType([
    T.StructField("mol_id", T.LongType()),
    T.StructField("smiles", T.StringType()),
    T.StructField("formula", T.StringType()),
    T.StructField("band_gap_ev", T.DoubleType()),
    T.StructField("formation_energy", T.DoubleType()),
    T.StructField("stability_score", T.DoubleType()),
    T.StructField("melting_point_k", T.DoubleType()),
    T.StructField("name", T.StringType()),
])

EXAMPLES = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("smiles", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
])

LOOKUPS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("query", T.StringType()),
])

ELEMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("atomic_number", T.LongType()),
    T.StructField("atomic_mass", T.DoubleType()),
    T.StructField("monoisotopic_mass", T.DoubleType()),
    T.StructField("electronegativity", T.DoubleType()),
    T.StructField("atomic_radius", T.DoubleType()),
    T.StructField("valences", T.ArrayType(T.LongType())),
])

CORRECTIONS = T.StructType([
    T.StructField("bad_smiles", T.StringType()),
    T.StructField("fixed_smiles", T.StringType()),
])

FORMULA_ALIASES = T.StructType([
    T.StructField("formula", T.StringType()),
    T.StructField("smiles", T.StringType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "summary": SUMMARY,
    "summary_delivery": SUMMARY,
    "structure_lines": STRUCTURE_LINES,
    "molecules": MOLECULES,
    "molecule_delivery": MOLECULES,
    "examples": EXAMPLES,
    "lookups": LOOKUPS,
    "elements": ELEMENTS,
    "corrections": CORRECTIONS,
    "formula_aliases": FORMULA_ALIASES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema (inferred only for unknown names).

    ``fmt`` names any Spark source format (for example ``delta`` where that
    connector is installed); the path is ``<data_dir>/<name>.parquet`` for
    Parquet and ``<data_dir>/<name>`` otherwise.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(table_path(data_dir, name))
    return reader.format(fmt).load(os.path.join(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables at once, in the order given."""
    return [read_table(spark, data_dir, n) for n in names]

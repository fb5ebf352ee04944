"""Streaming jobs: materials upsert, structure-line ingest and lookup answers.

Each job reads its source as a stream with a declared schema and applies
every micro-batch with ``foreachBatch`` to versioned tables (see
``matframe.streaming.snapshots``).  The streaming checkpoint records which
batches were planned; the tables record which were applied, so a job
stopped at any point resumes without losing or repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.operators import molecule_tables, molecules, structures
from matframe.operators.cleaning import MATERIAL_COLUMNS, RENAMES, SOURCE_TARGETS
from matframe.sources.tables import LOOKUPS, STRUCTURE_LINES, SUMMARY
from matframe.streaming import snapshots

MATERIAL_SCHEMA = ("material_id string, formula string, band_gap_ev double, formation_energy_per_atom double, "
                   "energy_above_hull double, is_stable boolean, density double, volume double, nsites bigint, "
                   "nelements bigint, last_updated timestamp")


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming Parquet source over a folder, or over one file by name within its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        return reader.option("pathGlobFilter", fs_path.getName()).parquet(fs_path.getParent().toString())
    return reader.parquet(path)


def _run(query_writer, trigger_once: bool = True):
    writer = query_writer.trigger(availableNow=True) if trigger_once else query_writer
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def upsert_materials(spark: SparkSession, source_path: str, table_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Stream source versions into the materials table, earliest version per material winning.

    Rows lacking any of the three targets are ignored.  A later-arriving row
    with an earlier ``last_updated`` replaces the stored one.
    """
    src = stream_source(spark, source_path, SUMMARY, max_files_per_trigger)
    complete = src.where(F.greatest(*[F.col(c).isNull() for c in SOURCE_TARGETS]) == F.lit(False))
    rows = complete.select(*[F.col(c).alias(RENAMES.get(c, c)) for c in
                             ["material_id", "formula_pretty", "band_gap", "formation_energy_per_atom",
                              "energy_above_hull", "is_stable", "density", "volume", "nsites", "nelements"]],
                           "last_updated")

    def apply(batch: DataFrame, batch_id: int) -> None:
        snapshots.merge_earliest(batch.sparkSession, table_dir, batch, batch_id, "material_id", ["last_updated"])

    _run(rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def current_materials(spark: SparkSession, table_dir: str) -> DataFrame:
    return snapshots.latest(spark, table_dir, MATERIAL_SCHEMA).select(*MATERIAL_COLUMNS)


FEATURE_SCHEMA = ("material_id string, lattice_a double, lattice_b double, lattice_c double, lattice_alpha double, "
                  "lattice_beta double, lattice_gamma double, structure_volume double, structure_nsites bigint, "
                  "structure_volume_per_atom double, source_file string, line_no bigint")
QUARANTINE_SCHEMA = "source_file string, line_no bigint, reason string"


def ingest_structure_lines(spark: SparkSession, source_path: str, table_dir: str, quarantine_dir: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Stream structure lines: quarantine bad ones, upsert one feature row per material.

    Per material the accepted line earliest in file order wins, so a line
    arriving later but earlier in file order replaces the stored row.
    """
    src = stream_source(spark, source_path, STRUCTURE_LINES, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        versions = snapshots.committed_versions(s, table_dir)
        if versions and versions[-1] >= batch_id:
            return
        batch = batch.persist()
        parsed = structures.parse_structure_lines(batch)
        snapshots.append_once(s, quarantine_dir,
                              parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason"),
                              batch_id)
        feats, _ = structures.structure_features(batch)
        firsts = structures.parse_structure_lines(batch).where(F.col("reason").isNull()).select(
            F.variant_get(F.col("v"), "$.material_id", "string").alias("material_id"), "source_file", "line_no")
        pos = firsts.groupBy("material_id").agg(F.min(F.struct("source_file", "line_no")).alias("p")) \
            .select("material_id", F.col("p.source_file").alias("source_file"), F.col("p.line_no").alias("line_no"))
        rows = feats.join(pos, "material_id", "inner")
        snapshots.merge_earliest(s, table_dir, rows, batch_id, "material_id", ["source_file", "line_no"])
        batch.unpersist()

    _run(src.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def current_structure_features(spark: SparkSession, table_dir: str) -> DataFrame:
    return snapshots.latest(spark, table_dir, FEATURE_SCHEMA).select("material_id", *structures.STRUCTURE_FEATURES)


ANSWER_SCHEMA = ("request_id bigint, kind string, resolved_smiles string, resolved_name string, matches bigint, "
                 "valid boolean")


def answer_lookups(spark: SparkSession, source_path: str, examples: DataFrame, clean: DataFrame,
                   elements: ElementLookup, answers_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Answer streamed property-app requests against the molecule indexes.

    'smiles' requests resolve to the trimmed text; 'formula' requests to the
    first clean molecule with that normalized formula; 'example' requests to
    the first example with that exact name.  A blank SMILES or formula finds nothing.  Each answer says whether the
    resolved SMILES is valid.  Answers are appended once per request.
    """
    formula_index = molecule_tables.lookup_by_formula(clean).select(
        "formula_key", F.col("smiles").alias("f_smiles"), F.col("name").alias("f_name"),
        F.col("matches").alias("f_matches")).persist()
    name_index = examples.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.min_by(F.struct("smiles", "name"), F.col("example_id")).alias("first"),
        F.count(F.lit(1)).alias("e_matches")).select(
        F.col("name").alias("e_key"), F.col("first.smiles").alias("e_smiles"), F.col("first.name").alias("e_name"),
        "e_matches").persist()
    src = stream_source(spark, source_path, LOOKUPS, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        blank = F.col("kind").isin("smiles", "formula") & F.col("query").rlike(r"^\s*$")
        keyed = batch.withColumn("query", F.when(~F.coalesce(blank, F.lit(False)), F.col("query"))).select(
            "request_id", "kind", "query",
            molecule_tables.formula_key(F.col("query")).alias("_fkey"))
        joined = keyed.join(formula_index, (F.col("kind") == "formula") & F.col("query").isNotNull()
                            & (F.col("_fkey") == F.col("formula_key")), "left") \
            .join(name_index, (F.col("kind") == "example") & (F.col("query") == F.col("e_key")), "left")
        smiles = F.when(F.col("query").isNull(), F.lit(None)) \
            .when(F.col("kind") == "smiles", F.regexp_replace("query", r"^\s+|\s+$", "")) \
            .when(F.col("kind") == "formula", F.col("f_smiles")) \
            .when(F.col("kind") == "example", F.col("e_smiles"))
        name = F.when(F.col("query").isNull(), F.lit(None)) \
            .when(F.col("kind") == "formula", F.col("f_name")).when(F.col("kind") == "example", F.col("e_name"))
        matches = F.when(F.col("query").isNull(), F.lit(0)).when(F.col("kind") == "smiles", F.lit(1)) \
            .when(F.col("kind") == "formula", F.coalesce(F.col("f_matches"), F.lit(0))) \
            .when(F.col("kind") == "example", F.coalesce(F.col("e_matches"), F.lit(0))).otherwise(F.lit(0))
        answers = joined.select("request_id", "kind", smiles.alias("resolved_smiles"), name.alias("resolved_name"),
                                matches.cast("bigint").alias("matches"))
        answers = answers.withColumn("resolved_smiles", F.when(F.col("matches") > 0, F.col("resolved_smiles")))
        status = molecules.molecule_graphs(
            answers.select(F.col("request_id").alias("mol_id"), F.col("resolved_smiles").alias("smiles")), elements) \
            .select(F.col("mol_id").alias("request_id"), "status")
        out = answers.join(status, "request_id", "left").select(
            "request_id", "kind", "resolved_smiles", "resolved_name", "matches",
            F.when(F.col("resolved_smiles").isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.col("status") == "valid").alias("valid"))
        snapshots.append_once(s, answers_dir, out, batch_id)

    _run(src.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))


def current_answers(spark: SparkSession, answers_dir: str) -> DataFrame:
    """One answer per request (a request answered twice keeps its first answer)."""
    rows = snapshots.read_appended(spark, answers_dir, ANSWER_SCHEMA + ", batch int")
    return rows.groupBy("request_id").agg(F.min_by(F.struct(*[c for c in rows.columns if c not in ("request_id", "batch")]),
                                                   F.col("batch")).alias("r")) \
        .select("request_id", "r.kind", "r.resolved_smiles", "r.resolved_name", "r.matches", "r.valid")

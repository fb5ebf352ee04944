"""Jobs that write their tables and reports to an output folder.

Each ``run_*`` function reads the raw tables under ``data_dir``, writes its
results under ``out_dir`` (a folder apart from the inputs) and returns a
small report as a dict.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from matframe.operators import (audit, cleaning, composition, features, molecule_tables, preprocess, ranking, splits,
                                structures)
from matframe.plans import crystal, modelling
from matframe.plans import molecules as molecule_jobs
from matframe.sources.sinks import write_documents, write_json_lines, write_table
from matframe.session import materialize
from matframe.sources.tables import read_table


def _path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def run_build_materials(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the raw materials table ordered by id; report rows read, dropped and de-duplicated."""
    summary = read_table(spark, data_dir, "summary")
    write_table(cleaning.build_materials(summary), _path(out_dir, "materials_raw"), order_by="material_id")
    return cleaning.build_report(summary).first().asDict()


def run_clean_materials(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the clean table, the ids left without a formula, stage counts and null counts."""
    result = crystal.clean_result(spark, data_dir)
    tagged = result.tagged.persist()
    result = cleaning.CleanResult(tagged)
    write_table(result.clean, _path(out_dir, "materials_clean"), order_by="material_id")
    write_table(result.unrecovered, _path(out_dir, "clean_unrecovered_formulas"), order_by="material_id")
    stages = result.stage_counts()
    write_table(stages, _path(out_dir, "clean_stage_counts"), order_by="stage_no")
    write_table(audit.null_counts(result.clean), _path(out_dir, "clean_null_counts"))
    report = {r.stage: r.rows for r in stages.collect()}
    tagged.unpersist()
    return report


def run_export_structures(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write one JSON line per exported structure; report missing and failed materials."""
    exported, failed, missing = structures.export_structures(crystal.clean_materials(spark, data_dir),
                                                             read_table(spark, data_dir, "summary"))
    exported = exported.persist()
    write_json_lines(structures.structure_json_lines(exported), _path(out_dir, "structures_jsonl"))
    write_table(missing, _path(out_dir, "structures_missing"), order_by="material_id")
    write_table(failed, _path(out_dir, "structures_failed"), order_by="material_id")
    return {"exported": exported.count(), "missing": missing.count(), "failed": failed.count()}


def run_structure_features(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the structure feature table ordered by id and the quarantined lines."""
    lines = read_table(spark, data_dir, "structure_lines")
    feats, rejected = structures.structure_features(lines)
    write_table(feats, _path(out_dir, "structure_features"), order_by="material_id")
    write_table(rejected, _path(out_dir, "structure_quarantine"))
    return structures.structure_ingest_report(lines).first().asDict()


def run_repair_structure_records(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write one JSON document per repaired structure, named by id; list rejected ids with reasons."""
    accepted, rejected = structures.repair_structure_records(read_table(spark, data_dir, "structure_lines"))
    accepted = accepted.persist()
    write_documents(accepted, _path(out_dir, "structure_documents"), "material_id")
    write_table(rejected, _path(out_dir, "structure_rejects"), order_by="material_id")
    return {"documents": accepted.count(), "rejected": rejected.count()}


def run_screen_candidates(spark: SparkSession, data_dir: str, out_dir: str, top_n: int = 10) -> dict:
    """Build and write the clean, ml, reduced and advanced tables, then the ranked shortlist."""
    el = crystal.elements_of(spark, data_dir)
    clean = crystal.clean_materials(spark, data_dir)
    write_table(clean, _path(out_dir, "materials_clean"), order_by="material_id")
    clean = spark.read.parquet(_path(out_dir, "materials_clean"))
    comp = composition.composition_features(clean, el)
    failures = composition.formula_parse_failures(clean, el).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    feats, _ = structures.structure_features(read_table(spark, data_dir, "structure_lines"))
    ml = features.merge_structure_features(comp, feats)
    write_table(ml, _path(out_dir, "ml"), order_by="material_id")
    ml = spark.read.parquet(_path(out_dir, "ml"))
    reduced = features.reduced_table(ml)
    write_table(reduced, _path(out_dir, "ml_reduced"), order_by="material_id")
    advanced = features.build_ml_table(reduced, composition.stoich_features(clean, el)).persist()
    mismatches = features.formula_mismatches(advanced).first()[0]
    write_table(advanced.drop("_formula_stoich"), _path(out_dir, "ml_advanced"), order_by="material_id")
    shortlist = ranking.rank_by_band_gap(spark.read.parquet(_path(out_dir, "ml_advanced")), top_n=top_n)
    write_table(shortlist, _path(out_dir, "shortlist"), order_by="rank")
    advanced.unpersist()
    return {"formula_parse_failures": int(failures), "formula_mismatches": int(mismatches)}


def run_fit_preprocessing(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Fit and store the medians and the scaling statistics of the reduced features."""
    reduced = crystal.reduced_table(spark, data_dir).persist()
    imputer = preprocess.fit_median_imputer(reduced, features.REDUCED_FEATURES)
    scaler = preprocess.fit_standard_scaler(reduced, features.REDUCED_FEATURES)
    write_table(imputer.stats_frame(spark), _path(out_dir, "feature_medians"))
    write_table(scaler.stats_frame(spark), _path(out_dir, "feature_scaling"))
    return {"features": len(imputer.medians), "dropped": imputer.dropped}


def run_grouped_split(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Split by formula, fail on leakage, write the split and report sizes per side."""
    split = splits.grouped_split(crystal.reduced_table(spark, data_dir)).persist()
    splits.check_no_leakage(split)
    write_table(split.select("material_id", "formula", "split"), _path(out_dir, "grouped_split"),
                order_by="material_id")
    return {r.split: {"formulas": r.formulas, "rows": r.rows} for r in splits.split_report(split).collect()}


def run_benchmarks(spark: SparkSession, data_dir: str, out_dir: str, grouped: bool = False,
                   spec: modelling.ModelSpec | None = None) -> dict:
    """Run the twelve-fit benchmark, saving every model and the result tables."""
    if grouped:
        reduced = modelling._reduced(spark, data_dir)
        advanced = materialize(features.with_double_features(crystal.build_ml_table(spark, data_dir),
                                                             features.ADVANCED_FEATURES))
        tables = {"reduced": modelling.run_benchmark(reduced, features.REDUCED_FEATURES, spec,
                                                     _path(out_dir, "models_reduced"), grouped=True),
                  "advanced": modelling.run_benchmark(advanced, features.ADVANCED_FEATURES, spec,
                                                      _path(out_dir, "models_advanced"), grouped=True)}
    else:
        tables = {"holdout": modelling.run_benchmark(modelling._reduced(spark, data_dir), features.REDUCED_FEATURES,
                                                     spec, _path(out_dir, "models"))}
    for name, table in tables.items():
        table = table.persist()
        write_table(table.where(F.col("r2").isNotNull()).select("target", "model", "test_rows", "mae", "rmse", "r2"),
                    _path(out_dir, f"regression_results_{name}"), fmt="csv")
        write_table(table.where(F.col("accuracy").isNotNull())
                    .select("target", "model", "test_rows", "accuracy", "f1", "roc_auc"),
                    _path(out_dir, f"classification_results_{name}"), fmt="csv")
    return {name: len(t.collect()) for name, t in tables.items()}


def run_predict_missing_targets(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the models of the energy targets and the predictions for materials that lack them."""
    write_table(modelling.predict_missing_targets(spark, data_dir, _path(out_dir, "target_models")),
                _path(out_dir, "predicted_targets"), order_by="material_id")


def run_feature_importance(spark: SparkSession, data_dir: str, out_dir: str, advanced: bool = False) -> dict:
    table = modelling.advanced_feature_importance(spark, data_dir) if advanced \
        else modelling.feature_importance(spark, data_dir)
    name = "advanced_feature_importance" if advanced else "feature_importance"
    write_table(table, _path(out_dir, name), order_by="target", fmt="csv")
    return {"rows": spark.read.option("header", True).csv(_path(out_dir, name)).count()}


def run_clean_molecules(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Clean the molecule table; write it only when every SMILES is valid."""
    tagged = molecule_jobs.clean_result(spark, data_dir).tagged.persist()
    result = molecule_tables.CleanMolecules(tagged)
    report = {r.stage: r.rows for r in result.stage_counts().collect()}
    if report["invalid"]:
        write_table(result.table.where("status != 'valid'"), _path(out_dir, "molecules_invalid"), order_by="mol_id")
    else:
        write_table(result.table, _path(out_dir, "molecules_clean"), order_by="mol_id")
    tagged.unpersist()
    return report


def run_merge_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the composition and stoichiometry tables, unparseable formulas and the merge report."""
    clean = materialize(crystal.clean_materials(spark, data_dir))
    elements = crystal.elements_of(spark, data_dir)
    write_table(composition.composition_features(clean, elements), _path(out_dir, "composition"), "material_id")
    write_table(composition.stoich_features(clean, elements), _path(out_dir, "stoichiometry"), "material_id")
    write_table(composition.formula_parse_failures(clean, elements), _path(out_dir, "formula_failures"), "formula")
    report = features.merge_report(spark.read.parquet(_path(out_dir, "composition")),
                                   crystal.structure_features(spark, data_dir))
    write_table(report, _path(out_dir, "merge_report"))


def run_admit_delivery(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the sound rows of a delivery apart from the others; report versions per status."""
    judged = materialize(cleaning.judge_delivery(read_table(spark, data_dir, "summary_delivery"),
                                                 crystal.elements_of(spark, data_dir)))
    write_table(judged.where("status = 'admitted'").drop("status"), _path(out_dir, "admitted"))
    write_table(judged.where("status != 'admitted'"), _path(out_dir, "quarantine"))
    return {r.status: r["count"] for r in cleaning.delivery_statuses(judged).groupBy("status").count().collect()}


def run_candidate_structures(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write one document per shortlisted structure, and the ids without a usable one."""
    found = materialize(crystal.candidate_structures(spark, data_dir))
    write_documents(found.where("status = 'saved'").drop("status"), _path(out_dir, "candidate_documents"),
                    "material_id")
    write_table(found.where("status != 'saved'").select("material_id", "status"), _path(out_dir, "candidates_without"))
    return {r.status: r["count"] for r in found.groupBy("status").count().collect()}

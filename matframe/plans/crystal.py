"""Crystal-track jobs: from the source collection to ranked candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.operators import (analysis, audit, cleaning, composition, environments, features, hull, preprocess, ranking,
                                splits, structures)
from matframe.session import materialize
from matframe.sources.tables import read_table


def elements_of(spark: SparkSession, data_dir: str) -> ElementLookup:
    return ElementLookup.from_table(read_table(spark, data_dir, "elements"))


def raw_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw materials table built from ``summary``."""
    return cleaning.build_materials(read_table(spark, data_dir, "summary"))


def clean_result(spark: SparkSession, data_dir: str) -> cleaning.CleanResult:
    summary = read_table(spark, data_dir, "summary")
    return cleaning.clean_materials(cleaning.build_materials(summary), summary,
                                    elements_of(spark, data_dir))


def clean_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean materials table."""
    return clean_result(spark, data_dir).clean


def clean_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, removed, repaired and kept per stage of the clean job."""
    return clean_result(spark, data_dir).stage_counts()


def rank_by_band_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten clean stable materials near the hull with band gap closest to 1.5 eV."""
    return ranking.rank_by_band_gap(clean_materials(spark, data_dir))


def rank_by_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most stable clean materials."""
    return ranking.rank_by_stability(clean_materials(spark, data_dir))


# --- audits of the raw materials table -------------------------------------

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.table_profile(raw_materials(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.null_counts(raw_materials(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_counts(raw_materials(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.distinct_counts(raw_materials(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_distinct_counts(raw_materials(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.numeric_summary(raw_materials(spark, data_dir))


def quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.quartile_summary(raw_materials(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_quartiles(raw_materials(spark, data_dir))


def stability_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.stability_distribution(raw_materials(spark, data_dir))


def sanity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.sanity_counts(raw_materials(spark, data_dir))


def formation_sign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.formation_sign_counts(raw_materials(spark, data_dir))


def hull_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.hull_band_counts(raw_materials(spark, data_dir))


def element_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.element_count_distribution(raw_materials(spark, data_dir))


def extreme_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.extreme_values(raw_materials(spark, data_dir))


def audit_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read-only quality report on the raw materials table."""
    return audit.audit_report(raw_materials(spark, data_dir))


def build_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw materials table (one row per material with all three targets)."""
    return raw_materials(spark, data_dir)


# --- composition -------------------------------------------------------------

def composition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-property features of every clean material."""
    return composition.composition_features(clean_materials(spark, data_dir), elements_of(spark, data_dir))


def stoich_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stoichiometry statistics of every clean material."""
    return composition.stoich_features(clean_materials(spark, data_dir), elements_of(spark, data_dir))


def explode_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element rows of each distinct clean formula."""
    return composition.explode_compositions(clean_materials(spark, data_dir), elements_of(spark, data_dir))


def reduced_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduced formula from each material's composition map."""
    return composition.reduced_formulas(read_table(spark, data_dir, "summary"), elements_of(spark, data_dir))


def composition_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials whose stated formula disagrees with their composition."""
    return composition.composition_consistency_check(read_table(spark, data_dir, "summary"),
                                                     elements_of(spark, data_dir))


# --- structures -----------------------------------------------------------------

def lattice_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lattice lengths, angles and volume from each material's matrix."""
    return structures.lattice_parameters(read_table(spark, data_dir, "summary"))


def structure_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full and reduced formulas and site count from each material's sites."""
    return structures.structure_formulas(read_table(spark, data_dir, "summary"), elements_of(spark, data_dir))


def first_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five sites of each material's structure."""
    return structures.first_sites(read_table(spark, data_dir, "summary"))


def site_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour distances and coordination numbers in each material's structure."""
    return environments.site_environments(read_table(spark, data_dir, "summary"))


def structure_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated site count, volume and element count checked against the structure."""
    return structures.structure_consistency_check(read_table(spark, data_dir, "summary"))


def export_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized structures of the clean materials."""
    exported, _, _ = structures.export_structures(clean_materials(spark, data_dir),
                                                  read_table(spark, data_dir, "summary"))
    return exported


def structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lattice and site-count features from the exported structure lines."""
    feats, _ = structures.structure_features(read_table(spark, data_dir, "structure_lines"))
    return feats


def repair_structure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """First structure record per material with repaired matrix and flags."""
    accepted, _ = structures.repair_structure_records(read_table(spark, data_dir, "structure_lines"))
    return accepted


# --- modelling tables -----------------------------------------------------------

def merge_structure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 39-column modelling table (composition and structure features)."""
    return features.merge_structure_features(composition_features(spark, data_dir),
                                             structure_features(spark, data_dir))


def reduced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 35-column reduced modelling table, with counts read as doubles."""
    return features.with_double_features(features.reduced_table(merge_structure_features(spark, data_dir)),
                                         features.REDUCED_FEATURES)


def build_ml_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 44-column advanced modelling table."""
    reduced = features.reduced_table(merge_structure_features(spark, data_dir))
    return features.build_ml_table(reduced, stoich_features(spark, data_dir)).drop("_formula_stoich")


def screen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship ranking applied to the advanced modelling table."""
    return ranking.rank_by_band_gap(build_ml_table(spark, data_dir))


# --- analysis, splits and preprocessing of the modelling tables ---------------------

def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten features by absolute Pearson correlation per energy target."""
    return analysis.target_correlations(merge_structure_features(spark, data_dir), features.ML_FEATURES,
                                        features.TARGETS)


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature pairs with absolute correlation of at least 0.95."""
    return analysis.correlated_feature_pairs(merge_structure_features(spark, data_dir), features.ML_FEATURES)


def holdout_split(spark: SparkSession, data_dir: str, target: str = "formation_energy_per_atom") -> DataFrame:
    """Seeded 80/20 split of the reduced table's rows carrying ``target``."""
    return splits.holdout_split(reduced_table(spark, data_dir), target).select("material_id", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split keeping the stable share on both sides."""
    return splits.stratified_split(reduced_table(spark, data_dir)).select("material_id", "is_stable", "split")


def grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formula-grouped split: no formula on both sides."""
    return splits.grouped_split(reduced_table(spark, data_dir)).select("material_id", "formula", "split")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduced-table features as z-scores (population std, zero std as one)."""
    reduced = materialize(reduced_table(spark, data_dir))
    model = preprocess.fit_standard_scaler(reduced, features.REDUCED_FEATURES)
    return model.transform(reduced.select("material_id", *features.REDUCED_FEATURES))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduced-table features with nulls replaced by each feature's median."""
    reduced = materialize(reduced_table(spark, data_dir))
    model = preprocess.fit_median_imputer(reduced, features.REDUCED_FEATURES)
    return model.transform(reduced.select("material_id", *features.REDUCED_FEATURES))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weight per labelled material of the reduced table."""
    return preprocess.balanced_class_weights(reduced_table(spark, data_dir))


def ridge_regression(spark: SparkSession, data_dir: str, target: str = "formation_energy_per_atom",
                     alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients for ``target`` on the median-imputed reduced features."""
    rows = materialize(reduced_table(spark, data_dir)).where(F.col(target).isNotNull())
    imputer = preprocess.fit_median_imputer(rows, features.REDUCED_FEATURES)
    coef = preprocess.fit_ridge(imputer.transform(rows), imputer.features, target, alpha)
    return spark.createDataFrame(list(coef.items()), "term string, coefficient double")


# --- deliveries, reports and further searches ---------------------------------------

def formula_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean formulas of the source and of the newest delivery that fail to parse."""
    elements = elements_of(spark, data_dir)
    formulas = []
    for name in ("summary", "summary_delivery"):
        source = read_table(spark, data_dir, name)
        clean = cleaning.clean_materials(cleaning.build_materials(source), source, elements).clean
        formulas.append(clean.select("formula"))
    return composition.formula_parse_failures(formulas[0].unionByName(formulas[1]), elements)


def merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids, lost rows and nulls of the composition and structure join."""
    return features.merge_report(composition_features(spark, data_dir), structure_features(spark, data_dir))


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formulas and rows on each side of the formula-grouped split."""
    return splits.split_report(grouped_split(spark, data_dir))


def structure_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure lines that the reader rejects, with the reason."""
    _, rejected = structures.structure_features(read_table(spark, data_dir, "structure_lines"))
    return rejected


def admit_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each delivered material version: admitted, or the check that it fails."""
    return cleaning.delivery_statuses(cleaning.judge_delivery(read_table(spark, data_dir, "summary_delivery"),
                                                              elements_of(spark, data_dir)))


def candidate_structures(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Repaired structures of the requested materials (default: the shortlist)."""
    ids = rank_by_band_gap(spark, data_dir) if ids is None else ids
    return structures.look_up_structures(ids, read_table(spark, data_dir, "structure_lines"))


def pareto_candidates(spark: SparkSession, data_dir: str, target_gap: float = 1.5) -> DataFrame:
    """Clean materials that no other beats on all three objectives."""
    return ranking.pareto_candidates(clean_materials(spark, data_dir), target_gap)


def hull_energies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every clean material to the convex hull, computed from formation energies."""
    return hull.hull_energies(clean_materials(spark, data_dir), elements_of(spark, data_dir))


def delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean materials that the admitted rows of the newest delivery make less stable."""
    elements = elements_of(spark, data_dir)
    judged = cleaning.judge_delivery(read_table(spark, data_dir, "summary_delivery"), elements)
    admitted = judged.filter("status = 'admitted'").drop("status")
    delivered = cleaning.clean_materials(cleaning.build_materials(admitted), admitted, elements).clean
    return hull.delivery_impact(clean_materials(spark, data_dir), delivered, elements)

"""Crystal structures: lattice geometry, site tables, export and repair.

Structures are nested records (a lattice and an array of sites).  All work
on them is done with nested-field access and higher-order array functions,
row by row, so it needs no shuffle beyond picking each material's version.
Exported structure lines are validated with Spark's variant type, which
keeps JSON types (a number is not silently a string) while staying in the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matframe.functions.elements import ElementLookup
from matframe.functions.formulas import format_formula
from matframe.functions.lattice import fractional_to_cartesian, is_3x3, lattice_columns
from matframe.operators.cleaning import earliest_per_key

STRUCTURE_FEATURES = ["lattice_a", "lattice_b", "lattice_c", "lattice_alpha", "lattice_beta",
                      "lattice_gamma", "structure_volume", "structure_nsites", "structure_volume_per_atom"]

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def first_structures(summary: DataFrame) -> DataFrame:
    """Each material's earliest version among rows with a non-null structure."""
    return earliest_per_key(summary.where(F.col("structure").isNotNull()), "material_id", "last_updated", ["structure"])


def first_fields(summary: DataFrame, fields: dict[str, Column], require: Column | None = None) -> DataFrame:
    """Fields of each material's earliest version with a structure.

    They are taken out of the structure first, so that only they are read and shuffled.
    """
    rows = summary.where(F.col("structure").isNotNull())
    if require is not None:
        rows = rows.where(require)
    rows = rows.select("material_id", "last_updated", *[value.alias(name) for name, value in fields.items()])
    return earliest_per_key(rows, "material_id", "last_updated", list(fields))


def lattice_parameters(summary: DataFrame) -> DataFrame:
    """Lengths, angles and volume derived from each material's lattice matrix."""
    matrix = F.col("structure.lattice.matrix")
    first = first_fields(summary, {"matrix": matrix}, require=is_3x3(matrix))
    return first.select("material_id", *lattice_columns(F.col("matrix")))


def _species_amounts(sites: Column) -> Column:
    """(element, amount) entries summing occupancy over all species of all sites."""
    species = F.flatten(F.transform(F.coalesce(sites, F.array()), lambda s: F.coalesce(
        s["species"], F.array().cast("array<struct<element:string,occu:double>>"))))
    keys = F.array_distinct(F.filter(F.transform(species, lambda x: x["element"]), lambda k: k.isNotNull()))
    summed = F.transform(keys, lambda k: F.struct(
        k.alias("element"),
        F.aggregate(F.filter(species, lambda x: x["element"] == k), F.lit(0.0),
                    lambda a, x: a + F.coalesce(x["occu"], F.lit(0.0))).alias("amount")))
    return F.filter(summed, lambda e: e["amount"] > 0)


def structure_formulas(summary: DataFrame, elements: ElementLookup) -> DataFrame:
    """Full and reduced formulas and site count derived from the sites."""
    sites = F.col("structure.sites")
    first = first_fields(summary, {"amounts": _species_amounts(sites), "nsites": F.coalesce(F.size(sites), F.lit(0))})
    return first.select(
        "material_id",
        format_formula(F.col("amounts"), elements, reduce=False).alias("full_formula"),
        format_formula(F.col("amounts"), elements, reduce=True).alias("reduced_formula"),
        F.col("nsites").cast("bigint").alias("nsites"))


def first_sites(summary: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` sites of each structure, numbered from 1."""
    sites = F.transform(F.slice(F.col("structure.sites"), 1, k), lambda s: F.struct(
        F.get(s["species"], F.lit(0))["element"].alias("element"), s["abc"].alias("abc")))
    rows = first_fields(summary, {"sites": sites}).select("material_id", F.posexplode("sites").alias("pos", "s"))
    return rows.select(
        "material_id", (F.col("pos") + 1).cast("bigint").alias("site_no"), F.col("s.element").alias("element"),
        *[F.get("s.abc", F.lit(i)).alias(f"frac_{axis}") for i, axis in enumerate("abc")])


def structure_consistency_check(summary: DataFrame, volume_tolerance: float = 1e-6) -> DataFrame:
    """Compare stated site count, volume and element count with the structure."""
    sites = F.col("structure.sites")
    species = F.flatten(F.transform(sites, lambda s: s["species"]))
    n_elements = F.size(F.array_distinct(F.filter(F.transform(species, lambda x: x["element"]),
                                                  lambda e: e.isNotNull())))
    first = first_fields(summary, {
        "nsites": F.col("nsites"), "volume": F.col("volume"), "nelements": F.col("nelements"),
        "matrix": F.col("structure.lattice.matrix"), "sites": F.size(sites),
        "elements": F.when(sites.isNotNull(), n_elements)})
    ok = is_3x3(F.col("matrix"))
    volume_v = lattice_columns(F.col("matrix"))[-1]
    return first.select(
        "material_id",
        F.when(ok, F.col("nsites") == F.col("sites")).alias("nsites_matches"),
        F.when(ok, F.abs(F.col("volume") - volume_v) <= F.lit(volume_tolerance) * volume_v)
        .alias("volume_matches"),
        F.when(ok & F.col("elements").isNotNull(), F.col("nelements") == F.col("elements"))
        .alias("nelements_matches"))


# --- export of normalized structures ------------------------------------------

def normalize_structures(structures: DataFrame) -> DataFrame:
    """Rebuild structures as exported: first species per site, Cartesian coordinates.

    Input has ``material_id`` and ``structure``.  A site property survives only
    when it is non-null on every site.  Adds ``failed`` (matrix missing or
    not 3x3, or a site without species) so the caller can count failures.
    """
    m = F.col("structure.lattice.matrix")
    sites = F.coalesce(F.col("structure.sites"), F.array())

    def keep_property(k):
        return F.forall(sites, lambda s: F.try_element_at(s["properties"], k).isNotNull())

    norm_sites = F.transform(sites, lambda s: F.struct(
        F.try_element_at(s["species"], F.lit(1))["element"].alias("element"),
        s["abc"].alias("abc"),
        fractional_to_cartesian(s["abc"], m).alias("xyz"),
        F.map_filter(F.coalesce(s["properties"], F.create_map().cast("map<string,string>")),
                     lambda k, v: keep_property(k)).alias("properties")))
    bad_site = F.exists(sites, lambda s: F.coalesce(F.size(s["species"]), F.lit(0)) < 1)
    return structures.select(
        "material_id",
        (~is_3x3(m) | bad_site).alias("failed"),
        m.alias("matrix"),
        F.col("structure.lattice.pbc").alias("pbc"),
        lattice_columns(m)[-1].alias("volume"),
        norm_sites.alias("sites"))


def export_structures(clean: DataFrame, summary: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Normalized structures of clean materials, plus the ids left without one.

    Returns (exported, failed, missing): ``exported`` has one row per
    exported material, ``failed`` the structures that could not be
    normalized, ``missing`` the clean ids with no exported structure.
    """
    ids = clean.select("material_id")
    candidates = summary.join(ids, "material_id", "left_semi")
    normalized = normalize_structures(first_structures(candidates))
    exported = normalized.where(~F.col("failed")).drop("failed")
    failed = normalized.where(F.col("failed")).select("material_id")
    missing = ids.join(exported.select("material_id"), "material_id", "left_anti").distinct()
    return exported, failed, missing


def structure_json_lines(exported: DataFrame) -> DataFrame:
    """One compact JSON text per material: {material_id, structure}."""
    structure = F.struct(F.struct(F.col("matrix"), F.col("pbc"), F.col("volume")).alias("lattice"),
                         F.col("sites"))
    return exported.select(F.to_json(F.struct(F.col("material_id"), structure.alias("structure")))
                           .alias("value"))


# --- reading exported structure lines -----------------------------------------

def _variant_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """File position and ``v``: the one JSON value that a line holds, or null when it holds anything else.

    ``explode`` stores each parsed line as a row.  Without it, Spark would parse a
    line anew for every value that later filters read from it.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    parsed = lines.select("source_file", "line_no", F.explode(F.array(whole)).alias("whole"))
    only = F.when(F.try_variant_get(F.col("whole"), "$[1]", "variant").isNull(), F.try_variant_get(F.col("whole"), "$[0]", "variant"))
    return parsed.select("source_file", "line_no", F.explode(F.array(only)).alias("v"))


def parse_structure_lines(lines: DataFrame) -> DataFrame:
    """Parse lines to variants and classify each as accepted or rejected.

    A line is rejected when it is not a JSON object, lacks a text
    ``material_id``, or lacks any numeric lattice value among a, b, c,
    alpha, beta, gamma and volume.  Output keeps the file position, the
    parsed value and the ``reason`` (null when accepted).
    """
    parsed = parsed_lines(lines)
    is_object = F.coalesce(F.schema_of_variant(F.col("v")).startswith("OBJECT"), F.lit(False))
    id_is_text = F.coalesce(_variant_type(F.col("v"), "$.material_id") == "STRING", F.lit(False))
    lattice_ok = F.lit(True)
    for name in ("a", "b", "c", "alpha", "beta", "gamma", "volume"):
        lattice_ok = lattice_ok & F.coalesce(
            _variant_type(F.col("v"), f"$.structure.lattice.{name}").rlike(NUMERIC_VARIANT), F.lit(False))
    reason = (F.when(~is_object, F.lit("not_an_object"))
              .when(~id_is_text, F.lit("no_material_id"))
              .when(~lattice_ok, F.lit("no_lattice_value")))
    return parsed.withColumn("reason", reason)


def _lattice_value(name: str) -> Column:
    return F.try_variant_get(F.col("v"), f"$.structure.lattice.{name}", "double")


def structure_features(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lattice and site-count features per material, and the quarantined lines.

    Every line is classified; from accepted lines the stored lattice values
    and the site count are taken, and per material the first accepted line
    in file order (source_file, line_no) wins.
    """
    parsed = parse_structure_lines(lines)
    rejected = parsed.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
    sites = F.try_variant_get(F.col("v"), "$.structure.sites", "array<variant>")
    nsites = F.coalesce(F.size(sites), F.lit(0)).cast("bigint")
    accepted = parsed.where(F.col("reason").isNull()).select(
        F.variant_get(F.col("v"), "$.material_id", "string").alias("material_id"),
        F.struct("source_file", "line_no").alias("_pos"),
        _lattice_value("a").alias("lattice_a"), _lattice_value("b").alias("lattice_b"),
        _lattice_value("c").alias("lattice_c"), _lattice_value("alpha").alias("lattice_alpha"),
        _lattice_value("beta").alias("lattice_beta"), _lattice_value("gamma").alias("lattice_gamma"),
        _lattice_value("volume").alias("structure_volume"), nsites.alias("structure_nsites"))
    feats = accepted.withColumn(
        "structure_volume_per_atom",
        F.when(F.col("structure_nsites") != 0, F.col("structure_volume") / F.col("structure_nsites")))
    first = earliest_per_key(feats, "material_id", "_pos", STRUCTURE_FEATURES)
    return first, rejected


def structure_ingest_report(lines: DataFrame) -> DataFrame:
    """Lines read, rejected, kept, and repeated ids removed, as one row."""
    parsed = parse_structure_lines(lines)
    mid = F.when(F.col("reason").isNull(), F.variant_get(F.col("v"), "$.material_id", "string"))
    agg = parsed.agg(F.count(F.lit(1)).alias("lines_read"),
                     F.count_if(F.col("reason").isNotNull()).alias("rejected"),
                     F.count_distinct(mid).alias("kept"))
    return agg.select("lines_read", "rejected", "kept",
                      (F.col("lines_read") - F.col("rejected") - F.col("kept")).alias("repeated_ids_removed"))


# --- fetching and repairing structure records ---------------------------------

NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def _repair_matrix(v: Column) -> Column:
    as_array = F.try_variant_get(v, "$.structure.lattice.matrix", "array<array<double>>")
    text = F.try_variant_get(v, "$.structure.lattice.matrix", "string")
    is_text = _variant_type(v, "$.structure.lattice.matrix") == "STRING"
    nums = F.transform(F.regexp_extract_all(text, F.lit("(" + NUMBER + ")"), 1), lambda x: x.cast("double"))
    from_text = F.when(F.size(nums) == 9, F.array(F.slice(nums, 1, 3), F.slice(nums, 4, 3), F.slice(nums, 7, 3)))
    numeric = ~_variant_type(v, "$.structure.lattice.matrix").rlike("STRING|BOOLEAN|VARIANT")
    chosen = F.when(F.coalesce(is_text, F.lit(False)), from_text).otherwise(F.when(numeric, as_array))
    return F.when(is_3x3(chosen), chosen)


def _repair_pbc(v: Column) -> Column:
    kind = _variant_type(v, "$.structure.lattice.pbc")
    as_array = F.try_variant_get(v, "$.structure.lattice.pbc", "array<boolean>")
    text = F.try_variant_get(v, "$.structure.lattice.pbc", "string")
    words = F.filter(F.split(F.regexp_replace(text, r"[\[\],]", " "), r"\s+"), lambda w: w != "")
    words_ok = (F.size(words) == 3) & F.forall(words, lambda w: w.isin("True", "False"))
    from_text = F.when(words_ok, F.transform(words, lambda w: w == "True"))
    all_true = F.array(F.lit(True), F.lit(True), F.lit(True))
    array_ok = (kind == "ARRAY<BOOLEAN>") & (F.size(as_array) == 3) & F.forall(as_array, lambda b: b.isNotNull())
    return (F.when(kind.isNull() | (kind == "VOID"), all_true)
            .when(kind == "STRING", from_text)
            .when(F.coalesce(array_ok, F.lit(False)), as_array))


def repaired_records(lines: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """First record per material in file order, with text matrices and flags repaired.

    ``reason`` says why a record cannot be used and is null for the others,
    which carry lattice parameters and the site count.  With ``ids``
    (material_id) only the records of these materials are repaired.
    """
    parsed = parsed_lines(lines)
    usable = (F.coalesce(F.schema_of_variant(F.col("v")).startswith("OBJECT"), F.lit(False))
              & F.coalesce(_variant_type(F.col("v"), "$.material_id") == "STRING", F.lit(False))
              & F.coalesce(_variant_type(F.col("v"), "$.structure").startswith("OBJECT"), F.lit(False)))
    records = parsed.where(usable).select(
        F.variant_get(F.col("v"), "$.material_id", "string").alias("material_id"),
        F.struct("source_file", "line_no").alias("_pos"), "v")
    if ids is not None:
        records = records.join(ids, "material_id", "left_semi")
    first = earliest_per_key(records, "material_id", "_pos", ["v"])
    repaired = first.select(
        "material_id", _repair_matrix(F.col("v")).alias("matrix"), _repair_pbc(F.col("v")).alias("pbc"),
        F.coalesce(F.size(F.try_variant_get(F.col("v"), "$.structure.sites", "array<variant>")), F.lit(0))
        .cast("bigint").alias("nsites"))
    reason = (F.when(F.col("matrix").isNull(), F.lit("bad_matrix"))
              .when(F.col("pbc").isNull(), F.lit("bad_pbc")))
    return repaired.select("material_id", "matrix", "pbc", *lattice_columns(F.col("matrix")), "nsites",
                           reason.alias("reason"))


def repair_structure_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The usable first records of all materials, and the others' ids with the reason."""
    tagged = repaired_records(lines)
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()).select("material_id", "reason"))


def look_up_structures(ids: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per requested material_id: its repaired structure and whether there is one.

    ``status`` is 'saved', 'rejected' (the first record cannot be repaired) or
    'missing'; the structure is null unless it is 'saved'.
    """
    wanted = ids.select("material_id").distinct()
    found = repaired_records(lines, wanted)
    usable = F.col("status") == "saved"
    status = F.when(F.col("nsites").isNull(), "missing").when(F.col("reason").isNull(), "saved").otherwise("rejected")
    return wanted.join(found, "material_id", "left").withColumn("status", status).select(
        "material_id", "status", *[F.when(usable, F.col(c)).alias(c) for c in found.columns[1:-1]])

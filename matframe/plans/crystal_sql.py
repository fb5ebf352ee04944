"""Expected results of the crystal-track jobs, stated as DuckDB SQL.

Each constant states, over the raw tables registered as views under their
own names, what the matching job returns.  They are independent
restatements used by the tests to check the Spark jobs; the jobs never run
them.
"""

# The raw materials table: rows with all three targets, earliest version per id.
RAW_MATERIALS_CTE = """
raw AS (
  SELECT material_id, formula_pretty AS formula, band_gap AS band_gap_ev,
         formation_energy_per_atom, energy_above_hull, is_stable, density, volume,
         nsites, nelements
  FROM (
    SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY last_updated) AS rn
    FROM summary
    WHERE band_gap IS NOT NULL AND formation_energy_per_atom IS NOT NULL
      AND energy_above_hull IS NOT NULL)
  WHERE rn = 1)"""

# Earliest source version of every material, all columns.
FIRST_VERSION_CTE = """
first_version AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY last_updated) AS rn
    FROM summary)
  WHERE rn = 1)"""


def _amount_text(x: str) -> str:
    return (f"CASE WHEN {x} = 1 THEN '' WHEN {x} = floor({x}) "
            f"THEN CAST(CAST({x} AS HUGEINT) AS VARCHAR) ELSE CAST({x} AS VARCHAR) END")


# Reduced formula of each first-version composition map.
COMPOSITION_FORMULA_CTE = f"""
comp_entries AS (
  SELECT material_id, element, amount FROM (
    SELECT material_id, unnest(map_keys(composition)) AS element,
           unnest(map_values(composition)) AS amount
    FROM first_version WHERE composition IS NOT NULL)
  WHERE amount IS NOT NULL AND amount > 0),
comp_scale AS (
  SELECT material_id,
         CASE WHEN bool_and(amount = floor(amount))
              THEN list_reduce(list(CAST(amount AS BIGINT)), lambda a, b: gcd(a, b)) ELSE 1 END AS g
  FROM comp_entries GROUP BY material_id),
comp_formula AS (
  SELECT c.material_id,
         string_agg(c.element || {_amount_text('c.amount / s.g')}, ''
                    ORDER BY e.electronegativity IS NULL, e.electronegativity, c.element) AS reduced_formula
  FROM comp_entries c JOIN comp_scale s USING (material_id)
  LEFT JOIN elements e ON e.symbol = c.element
  GROUP BY c.material_id)"""

CLEAN_MATERIALS_CTE = f"""
{RAW_MATERIALS_CTE},
{FIRST_VERSION_CTE},
{COMPOSITION_FORMULA_CTE},
filled AS (
  SELECT r.material_id, coalesce(r.formula, f.formula_pretty, cf.reduced_formula) AS formula,
         r.band_gap_ev, r.formation_energy_per_atom, r.energy_above_hull, r.is_stable,
         r.density, r.volume, r.nsites, r.nelements
  FROM raw r LEFT JOIN first_version f USING (material_id)
  LEFT JOIN comp_formula cf USING (material_id)),
clean AS (
  SELECT * FROM filled
  WHERE band_gap_ev IS NOT NULL AND formation_energy_per_atom IS NOT NULL
    AND energy_above_hull IS NOT NULL
    AND NOT coalesce(band_gap_ev < 0, false) AND NOT coalesce(energy_above_hull < -1e-8, false)
    AND NOT coalesce(density <= 0, false) AND NOT coalesce(volume <= 0, false)
    AND NOT coalesce(nsites <= 0, false) AND NOT coalesce(nelements <= 0, false))"""

RAW_MATERIALS_SQL = f"WITH {RAW_MATERIALS_CTE} SELECT * FROM raw"

CLEAN_MATERIALS_SQL = f"WITH {CLEAN_MATERIALS_CTE} SELECT * FROM clean"

RANK_BY_BAND_GAP_SQL = f"""
WITH {CLEAN_MATERIALS_CTE}
SELECT CAST(row_number() OVER (ORDER BY band_gap_error NULLS LAST, energy_above_hull NULLS LAST,
                               material_id NULLS LAST) AS BIGINT) AS rank,
       material_id, formula, band_gap_ev, energy_above_hull, formation_energy_per_atom,
       is_stable, band_gap_error
FROM (SELECT *, abs(band_gap_ev - 1.5) AS band_gap_error FROM clean
      WHERE energy_above_hull <= 0.05 AND is_stable)
ORDER BY rank LIMIT 10"""

RANK_BY_STABILITY_SQL = f"""
WITH {CLEAN_MATERIALS_CTE}
SELECT CAST(row_number() OVER (ORDER BY energy_above_hull NULLS LAST,
                               formation_energy_per_atom NULLS LAST, material_id NULLS LAST) AS BIGINT) AS rank,
       material_id, formula, energy_above_hull, formation_energy_per_atom, is_stable
FROM clean ORDER BY rank LIMIT 10"""

REDUCED_FORMULAS_SQL = f"""
WITH {FIRST_VERSION_CTE}, {COMPOSITION_FORMULA_CTE}
SELECT f.material_id, cf.reduced_formula
FROM first_version f LEFT JOIN comp_formula cf USING (material_id)"""

COMPOSITION_CONSISTENCY_SQL = f"""
WITH {FIRST_VERSION_CTE}, {COMPOSITION_FORMULA_CTE}
SELECT f.material_id, f.formula_pretty, cf.reduced_formula AS composition_formula
FROM first_version f JOIN comp_formula cf USING (material_id)
WHERE f.formula_pretty IS NOT NULL AND f.formula_pretty <> cf.reduced_formula"""

TABLE_PROFILE_SQL = f"""
WITH {RAW_MATERIALS_CTE}, n AS (SELECT CAST(count(*) AS BIGINT) AS row_count FROM raw)
SELECT CAST(column_no AS BIGINT) AS column_no, column_name, data_type, row_count
FROM (VALUES (1, 'material_id', 'string'), (2, 'formula', 'string'), (3, 'band_gap_ev', 'double'),
             (4, 'formation_energy_per_atom', 'double'), (5, 'energy_above_hull', 'double'),
             (6, 'is_stable', 'boolean'), (7, 'density', 'double'), (8, 'volume', 'double'),
             (9, 'nsites', 'bigint'), (10, 'nelements', 'bigint')) AS c(column_no, column_name, data_type),
     n"""

_RAW_COLUMNS = ["material_id", "formula", "band_gap_ev", "formation_energy_per_atom", "energy_above_hull",
                "is_stable", "density", "volume", "nsites", "nelements"]

NULL_COUNTS_SQL = f"WITH {RAW_MATERIALS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM raw"
    for c in _RAW_COLUMNS)

DISTINCT_COUNTS_SQL = f"WITH {RAW_MATERIALS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM raw"
    for c in _RAW_COLUMNS)

DUPLICATE_COUNTS_SQL = f"""
WITH {RAW_MATERIALS_CTE}
SELECT 'row' AS subset, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS BIGINT) AS duplicates FROM raw
UNION ALL
SELECT 'material_id', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT material_id FROM raw)) AS BIGINT) FROM raw
UNION ALL
SELECT 'formula', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT formula FROM raw)) AS BIGINT) FROM raw"""

NUMERIC_SUMMARY_SQL = f"WITH {RAW_MATERIALS_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, CAST(min({c}) AS DOUBLE) AS min,
       CAST(max({c}) AS DOUBLE) AS max, avg({c}) AS mean, CAST(median({c}) AS DOUBLE) AS median,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std,
       CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM raw"""
    for c in ["band_gap_ev", "formation_energy_per_atom", "energy_above_hull", "density", "volume",
              "nsites", "nelements"])

QUARTILE_SUMMARY_SQL = f"""
WITH {RAW_MATERIALS_CTE}
SELECT CAST(count(nsites) AS BIGINT) AS n, avg(nsites) AS mean,
       CASE WHEN count(nsites) >= 2 THEN stddev_samp(nsites) END AS std,
       CAST(min(nsites) AS DOUBLE) AS min,
       quantile_cont(nsites, 0.25) AS q25, quantile_cont(nsites, 0.5) AS q50,
       quantile_cont(nsites, 0.75) AS q75, CAST(max(nsites) AS DOUBLE) AS max
FROM raw"""

STABILITY_DISTRIBUTION_SQL = f"""
WITH {RAW_MATERIALS_CTE}
SELECT is_stable, CAST(count(*) AS BIGINT) AS rows,
       100.0 * count(*) / (SELECT count(*) FROM raw) AS percent
FROM raw GROUP BY is_stable"""

SANITY_COUNTS_SQL = f"""
WITH {RAW_MATERIALS_CTE}
SELECT 'negative_band_gap' AS rule, CAST(count(*) FILTER (WHERE band_gap_ev < 0) AS BIGINT) AS violations FROM raw
UNION ALL SELECT 'nonpositive_density', CAST(count(*) FILTER (WHERE density <= 0) AS BIGINT) FROM raw
UNION ALL SELECT 'nonpositive_volume', CAST(count(*) FILTER (WHERE volume <= 0) AS BIGINT) FROM raw
UNION ALL SELECT 'nonpositive_nsites', CAST(count(*) FILTER (WHERE nsites <= 0) AS BIGINT) FROM raw
UNION ALL SELECT 'nonpositive_nelements', CAST(count(*) FILTER (WHERE nelements <= 0) AS BIGINT) FROM raw"""

FORMATION_SIGN_COUNTS_SQL = f"""
WITH {RAW_MATERIALS_CTE}
SELECT CAST(count(*) FILTER (WHERE formation_energy_per_atom > 0) AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE formation_energy_per_atom = 0) AS BIGINT) AS zero,
       CAST(count(*) FILTER (WHERE formation_energy_per_atom < 0) AS BIGINT) AS negative
FROM raw"""

HULL_BAND_COUNTS_SQL = f"""
WITH {RAW_MATERIALS_CTE}
SELECT CAST(count(*) FILTER (WHERE energy_above_hull < 0) AS BIGINT) AS below_zero,
       CAST(count(*) FILTER (WHERE abs(energy_above_hull) <= 1e-8) AS BIGINT) AS near_zero,
       CAST(count(*) FILTER (WHERE energy_above_hull <= 0.05) AS BIGINT) AS within_0_05
FROM raw"""

ELEMENT_COUNT_DISTRIBUTION_SQL = f"""
WITH {RAW_MATERIALS_CTE}
SELECT nelements, CAST(count(*) AS BIGINT) AS rows FROM raw WHERE nelements IS NOT NULL
GROUP BY nelements ORDER BY nelements LIMIT 20"""

EXTREME_VALUES_SQL = f"""
WITH {RAW_MATERIALS_CTE},
long AS (
  SELECT material_id, formula, column_name, value FROM (
    SELECT material_id, formula, 'band_gap_ev' AS column_name, band_gap_ev AS value FROM raw
    UNION ALL SELECT material_id, formula, 'formation_energy_per_atom', formation_energy_per_atom FROM raw
    UNION ALL SELECT material_id, formula, 'energy_above_hull', energy_above_hull FROM raw
    UNION ALL SELECT material_id, formula, 'density', density FROM raw
    UNION ALL SELECT material_id, formula, 'volume', volume FROM raw)
  WHERE value IS NOT NULL),
ranked AS (
  SELECT column_name, 'lowest' AS direction,
         row_number() OVER (PARTITION BY column_name ORDER BY value, material_id) AS position,
         material_id, formula, value FROM long
  UNION ALL
  SELECT column_name, 'highest',
         row_number() OVER (PARTITION BY column_name ORDER BY value DESC, material_id),
         material_id, formula, value FROM long)
SELECT column_name, direction, CAST(position AS BIGINT) AS position, material_id, formula, value
FROM ranked WHERE position <= 5"""

# Flat formulas (no bracketed groups) parsed into summed element amounts, for
# every distinct clean formula whose symbols are all known elements.
FORMULA_ENTRIES_CTE = r"""
distinct_formulas AS (SELECT DISTINCT formula FROM clean WHERE formula IS NOT NULL),
formula_tokens AS (
  SELECT formula,
         unnest(regexp_extract_all(formula, '([A-Z][a-z]?)(\d+(?:\.\d*)?|\.\d+)?', 1)) AS element,
         unnest(regexp_extract_all(formula, '([A-Z][a-z]?)(\d+(?:\.\d*)?|\.\d+)?', 2)) AS amount_text
  FROM distinct_formulas
  WHERE regexp_full_match(formula, '(?:[A-Z][a-z]?(?:\d+(?:\.\d*)?|\.\d+)?)+')),
formula_summed AS (
  SELECT formula, element, sum(coalesce(TRY_CAST(nullif(amount_text, '') AS DOUBLE), 1.0)) AS amount
  FROM formula_tokens GROUP BY formula, element),
good_formulas AS (
  SELECT s.formula FROM formula_summed s LEFT JOIN elements e ON e.symbol = s.element
  GROUP BY s.formula HAVING bool_and(e.symbol IS NOT NULL) AND sum(s.amount) > 0),
entries AS (
  SELECT s.formula, s.element, s.amount, s.amount / sum(s.amount) OVER (PARTITION BY s.formula) AS fraction,
         e.atomic_mass, e.electronegativity, e.atomic_radius
  FROM formula_summed s JOIN good_formulas g USING (formula) JOIN elements e ON e.symbol = s.element
  WHERE s.amount > 0)"""


def _prop_stats(p: str) -> str:
    return (f"CASE WHEN count({p}) = count(*) THEN sum(fraction * {p}) END AS avg_{p}, "
            f"avg({p}) AS {p}_mean, min({p}) AS {p}_min, max({p}) AS {p}_max, "
            f"stddev_pop({p}) AS {p}_std, max({p}) - min({p}) AS {p}_range")


_PROPS = ["atomic_mass", "electronegativity", "atomic_radius"]

COMPOSITION_FEATURES_SQL = f"""
WITH {CLEAN_MATERIALS_CTE}, {FORMULA_ENTRIES_CTE},
per_formula AS (
  SELECT formula, CAST(count(*) AS BIGINT) AS composition_nelements,
         {", ".join(_prop_stats(p) for p in _PROPS)}
  FROM entries GROUP BY formula)
SELECT c.material_id, c.formula, c.band_gap_ev, c.formation_energy_per_atom, c.energy_above_hull, c.is_stable,
       f.composition_nelements, f.avg_atomic_mass, f.avg_electronegativity, f.avg_atomic_radius,
       {", ".join(f"f.{p}_{s}" for p in _PROPS for s in ("mean", "min", "max", "std", "range"))},
       c.density, c.volume, c.nsites, c.nelements,
       CASE WHEN c.nsites <> 0 THEN c.volume / c.nsites END AS volume_per_atom
FROM clean c LEFT JOIN per_formula f USING (formula)"""

STOICH_FEATURES_SQL = f"""
WITH {CLEAN_MATERIALS_CTE}, {FORMULA_ENTRIES_CTE},
per_formula AS (
  SELECT formula, max(fraction) AS mx, min(fraction) AS mn, stddev_pop(fraction) AS sd,
         -sum(fraction * ln(fraction)) + 0.0 AS h, count(*) AS n
  FROM entries GROUP BY formula)
SELECT c.material_id, c.formula, mx AS stoich_max_fraction, mn AS stoich_min_fraction,
       sd AS stoich_fraction_std, mx - mn AS stoich_fraction_range, h AS stoich_entropy,
       CASE WHEN n IS NULL THEN NULL WHEN n > 1 THEN h / ln(n) ELSE 0.0 END AS stoich_normalized_entropy,
       mx AS dominant_element_fraction, exp(h) AS effective_element_count,
       CAST(n AS BIGINT) AS composition_element_count
FROM clean c LEFT JOIN per_formula f USING (formula)"""

EXPLODE_COMPOSITIONS_SQL = f"""
WITH {CLEAN_MATERIALS_CTE}, {FORMULA_ENTRIES_CTE}
SELECT formula, element, amount, fraction FROM entries"""


def _is_3x3(m: str) -> str:
    rows = " AND ".join(f"{m}[{i}] IS NOT NULL AND len({m}[{i}]) = 3 AND list_count({m}[{i}]) = 3"
                        for i in (1, 2, 3))
    return f"({m} IS NOT NULL AND len({m}) = 3 AND {rows})"


def _dot(m: str, i: int, k: int) -> str:
    return " + ".join(f"{m}[{i}][{j}] * {m}[{k}][{j}]" for j in (1, 2, 3))


def _angle(m: str, i: int, k: int) -> str:
    return (f"degrees(acos(greatest(-1.0, least(1.0, ({_dot(m, i, k)}) / "
            f"(sqrt({_dot(m, i, i)}) * sqrt({_dot(m, k, k)}))))))")


_M = "structure.lattice.matrix"

LATTICE_PARAMETERS_SQL = f"""
WITH first_s AS (
  SELECT material_id, structure FROM (
    SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY last_updated) AS rn
    FROM summary WHERE structure IS NOT NULL AND {_is_3x3(_M)})
  WHERE rn = 1)
SELECT material_id, sqrt({_dot(_M, 1, 1)}) AS a, sqrt({_dot(_M, 2, 2)}) AS b, sqrt({_dot(_M, 3, 3)}) AS c,
       {_angle(_M, 2, 3)} AS alpha, {_angle(_M, 1, 3)} AS beta, {_angle(_M, 1, 2)} AS gamma,
       abs({_M}[1][1] * ({_M}[2][2] * {_M}[3][3] - {_M}[2][3] * {_M}[3][2])
           - {_M}[1][2] * ({_M}[2][1] * {_M}[3][3] - {_M}[2][3] * {_M}[3][1])
           + {_M}[1][3] * ({_M}[2][1] * {_M}[3][2] - {_M}[2][2] * {_M}[3][1])) AS volume
FROM first_s"""

FIRST_SITES_SQL = """
WITH first_s AS (
  SELECT material_id, structure FROM (
    SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY last_updated) AS rn
    FROM summary WHERE structure IS NOT NULL)
  WHERE rn = 1),
sites AS (
  SELECT material_id, unnest(structure.sites) AS s, generate_subscripts(structure.sites, 1) AS site_no
  FROM first_s)
SELECT material_id, CAST(site_no AS BIGINT) AS site_no, s.species[1].element AS element,
       s.abc[1] AS frac_a, s.abc[2] AS frac_b, s.abc[3] AS frac_c
FROM sites WHERE site_no <= 5"""

_NUMERIC_JSON = "('DOUBLE', 'BIGINT', 'UBIGINT')"

STRUCTURE_FEATURES_SQL = f"""
WITH parsed AS (
  SELECT source_file, line_no, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j
  FROM structure_lines),
accepted AS (
  SELECT source_file, line_no, j FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.material_id') = 'VARCHAR'
    AND {" AND ".join(f"coalesce(json_type(j, '$.structure.lattice.{k}') IN {_NUMERIC_JSON}, false)"
                      for k in ("a", "b", "c", "alpha", "beta", "gamma", "volume"))}),
feats AS (
  SELECT json_extract_string(j, '$.material_id') AS material_id, source_file, line_no,
         CAST(json_extract(j, '$.structure.lattice.a') AS DOUBLE) AS lattice_a,
         CAST(json_extract(j, '$.structure.lattice.b') AS DOUBLE) AS lattice_b,
         CAST(json_extract(j, '$.structure.lattice.c') AS DOUBLE) AS lattice_c,
         CAST(json_extract(j, '$.structure.lattice.alpha') AS DOUBLE) AS lattice_alpha,
         CAST(json_extract(j, '$.structure.lattice.beta') AS DOUBLE) AS lattice_beta,
         CAST(json_extract(j, '$.structure.lattice.gamma') AS DOUBLE) AS lattice_gamma,
         CAST(json_extract(j, '$.structure.lattice.volume') AS DOUBLE) AS structure_volume,
         CAST(CASE WHEN json_type(j, '$.structure.sites') = 'ARRAY'
                   THEN json_array_length(j, '$.structure.sites') ELSE 0 END AS BIGINT) AS structure_nsites
  FROM accepted)
SELECT material_id, lattice_a, lattice_b, lattice_c, lattice_alpha, lattice_beta, lattice_gamma,
       structure_volume, structure_nsites,
       CASE WHEN structure_nsites <> 0 THEN structure_volume / structure_nsites END AS structure_volume_per_atom
FROM (SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY source_file, line_no) AS rn FROM feats)
WHERE rn = 1"""

MERGE_STRUCTURE_FEATURES_SQL = f"""
WITH comp AS ({COMPOSITION_FEATURES_SQL}), struct AS ({STRUCTURE_FEATURES_SQL})
SELECT comp.*, struct.* EXCLUDE (material_id) FROM comp JOIN struct USING (material_id)"""

BUILD_ML_TABLE_SQL = f"""
WITH merged AS ({MERGE_STRUCTURE_FEATURES_SQL}), stoich AS ({STOICH_FEATURES_SQL})
SELECT merged.* EXCLUDE (composition_nelements, structure_volume, structure_nsites, structure_volume_per_atom),
       stoich.* EXCLUDE (material_id, formula)
FROM merged JOIN stoich USING (material_id)"""

SCREEN_CANDIDATES_SQL = f"""
WITH ml AS ({BUILD_ML_TABLE_SQL})
SELECT CAST(row_number() OVER (ORDER BY band_gap_error NULLS LAST, energy_above_hull NULLS LAST,
                               material_id NULLS LAST) AS BIGINT) AS rank,
       material_id, formula, band_gap_ev, energy_above_hull, formation_energy_per_atom, is_stable, band_gap_error
FROM (SELECT *, abs(band_gap_ev - 1.5) AS band_gap_error FROM ml WHERE energy_above_hull <= 0.05 AND is_stable)
ORDER BY rank LIMIT 10"""

_ML_FEATURES = (["composition_nelements", "avg_atomic_mass", "avg_electronegativity", "avg_atomic_radius"]
                + [f"{p}_{s}" for p in _PROPS for s in ("mean", "min", "max", "std", "range")]
                + ["density", "volume", "nsites", "nelements", "volume_per_atom",
                   "lattice_a", "lattice_b", "lattice_c", "lattice_alpha", "lattice_beta", "lattice_gamma",
                   "structure_volume", "structure_nsites", "structure_volume_per_atom"])
_ENERGY_TARGETS = ["band_gap_ev", "formation_energy_per_atom", "energy_above_hull"]


def _abs_corr(a: str, b: str) -> str:
    return (f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
            f"THEN abs(regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))) END")


TARGET_CORRELATIONS_SQL = f"""
WITH ml AS ({MERGE_STRUCTURE_FEATURES_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT '{t}' AS target, '{f}' AS feature, {_abs_corr(t, f)} AS absolute_correlation FROM ml"
                      for t in _ENERGY_TARGETS for f in _ML_FEATURES)}),
ranked AS (
  SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY absolute_correlation DESC, feature) AS BIGINT) AS rank,
         feature, absolute_correlation
  FROM long WHERE absolute_correlation IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10"""


def _hash_order(key: str, seed: int = 42) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 15)) AS BIGINT)"


HOLDOUT_SPLIT_SQL = f"""
WITH ml AS ({MERGE_STRUCTURE_FEATURES_SQL}),
rows_ AS (SELECT material_id FROM ml WHERE formation_energy_per_atom IS NOT NULL),
ranked AS (SELECT material_id, row_number() OVER (ORDER BY {_hash_order('material_id')}, material_id) - 1 AS r,
                  count(*) OVER () AS n FROM rows_)
SELECT material_id, CASE WHEN r < (n * 20 + 99) // 100 THEN 'test' ELSE 'train' END AS split FROM ranked"""

GROUPED_SPLIT_SQL = f"""
WITH ml AS ({MERGE_STRUCTURE_FEATURES_SQL}),
groups AS (SELECT DISTINCT formula FROM ml WHERE formula IS NOT NULL),
ranked AS (SELECT formula, row_number() OVER (ORDER BY {_hash_order('formula')}, formula) - 1 AS r,
                  count(*) OVER () AS g FROM groups)
SELECT m.material_id, m.formula, CASE WHEN r < (g * 80) // 100 THEN 'train' ELSE 'test' END AS split
FROM ml m JOIN ranked USING (formula)"""

_REDUCED_FEATURES = [f for f in _ML_FEATURES if f not in (
    "composition_nelements", "structure_volume", "structure_nsites", "structure_volume_per_atom")]

STRATIFIED_SPLIT_SQL = f"""
WITH ml AS ({MERGE_STRUCTURE_FEATURES_SQL}),
rows_ AS (SELECT material_id, is_stable FROM ml WHERE is_stable IS NOT NULL),
classes AS (SELECT is_stable, count(*) AS n_c FROM rows_ GROUP BY is_stable),
quota AS (SELECT is_stable, (n_c * 20) // 100 AS base,
                 row_number() OVER (ORDER BY (n_c * 20) % 100 DESC, is_stable) AS extra_rank,
                 ((sum(n_c) OVER ()) * 20 + 99) // 100 - sum((n_c * 20) // 100) OVER () AS spare
          FROM classes),
ranked AS (SELECT material_id, is_stable,
                  row_number() OVER (PARTITION BY is_stable ORDER BY {_hash_order('material_id')}, material_id) - 1 AS r
           FROM rows_)
SELECT r.material_id, r.is_stable,
       CASE WHEN r.r < q.base + CASE WHEN q.extra_rank <= q.spare THEN 1 ELSE 0 END THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quota q USING (is_stable)"""

BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH ml AS ({MERGE_STRUCTURE_FEATURES_SQL}),
rows_ AS (SELECT material_id, is_stable FROM ml WHERE is_stable IS NOT NULL),
classes AS (SELECT is_stable, count(*) AS n_c FROM rows_ GROUP BY is_stable)
SELECT r.material_id, r.is_stable,
       (SELECT count(*) FROM rows_) / ((SELECT count(*) FROM classes) * c.n_c) AS weight
FROM rows_ r JOIN classes c USING (is_stable)"""

IMPUTE_MEDIAN_SQL = f"""
WITH ml AS ({MERGE_STRUCTURE_FEATURES_SQL}),
med AS (SELECT {", ".join(f"median(CAST({f} AS DOUBLE)) AS m_{f}" for f in _REDUCED_FEATURES)} FROM ml)
SELECT material_id, {", ".join(f"coalesce(CAST({f} AS DOUBLE), m_{f}) AS {f}" for f in _REDUCED_FEATURES)}
FROM ml, med"""

STANDARDIZE_SQL = f"""
WITH ml AS ({MERGE_STRUCTURE_FEATURES_SQL}),
st AS (SELECT {", ".join(f"avg(CAST({f} AS DOUBLE)) AS m_{f}, stddev_pop(CAST({f} AS DOUBLE)) AS s_{f}"
                        for f in _REDUCED_FEATURES)} FROM ml)
SELECT material_id, {", ".join(f"CASE WHEN s_{f} = 0 OR s_{f} IS NULL THEN CAST({f} AS DOUBLE) - m_{f} "
                              f"ELSE (CAST({f} AS DOUBLE) - m_{f}) / s_{f} END AS {f}" for f in _REDUCED_FEATURES)}
FROM ml, st"""

STRUCTURE_CONSISTENCY_SQL = f"""
WITH first_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY last_updated) AS rn
    FROM summary WHERE structure IS NOT NULL)
  WHERE rn = 1),
v AS (
  SELECT material_id, nsites, volume, nelements, structure.sites AS sites, {_is_3x3(_M)} AS ok,
         abs({_M}[1][1] * ({_M}[2][2] * {_M}[3][3] - {_M}[2][3] * {_M}[3][2])
             - {_M}[1][2] * ({_M}[2][1] * {_M}[3][3] - {_M}[2][3] * {_M}[3][1])
             + {_M}[1][3] * ({_M}[2][1] * {_M}[3][2] - {_M}[2][2] * {_M}[3][1])) AS vol
  FROM first_s)
SELECT material_id,
       CASE WHEN ok THEN nsites = len(sites) END AS nsites_matches,
       CASE WHEN ok THEN abs(volume - vol) <= 1e-6 * vol END AS volume_matches,
       CASE WHEN ok AND sites IS NOT NULL THEN nelements = len(list_distinct(flatten(
           list_transform(sites, lambda s: list_transform(s.species, lambda x: x.element))))) END AS nelements_matches
FROM v"""

STRUCTURE_FORMULAS_SQL = f"""
WITH first_s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY last_updated) AS rn
    FROM summary WHERE structure IS NOT NULL)
  WHERE rn = 1),
site_rows AS (SELECT material_id, unnest(structure.sites) AS s FROM first_s),
species AS (SELECT material_id, unnest(s.species) AS sp FROM site_rows),
amt AS (SELECT material_id, sp.element AS element, sum(coalesce(sp.occu, 0)) AS amount
        FROM species WHERE sp.element IS NOT NULL GROUP BY material_id, sp.element
        HAVING sum(coalesce(sp.occu, 0)) > 0),
scale AS (SELECT material_id,
                 CASE WHEN bool_and(amount = floor(amount))
                      THEN list_reduce(list(CAST(amount AS BIGINT)), lambda a, b: gcd(a, b)) ELSE 1 END AS g
          FROM amt GROUP BY material_id),
formulas AS (
  SELECT a.material_id,
         string_agg(a.element || {_amount_text('a.amount')}, ''
                    ORDER BY e.electronegativity IS NULL, e.electronegativity, a.element) AS full_formula,
         string_agg(a.element || {_amount_text('a.amount / s.g')}, ''
                    ORDER BY e.electronegativity IS NULL, e.electronegativity, a.element) AS reduced_formula
  FROM amt a JOIN scale s USING (material_id) LEFT JOIN elements e ON e.symbol = a.element
  GROUP BY a.material_id)
SELECT f.material_id, x.full_formula, x.reduced_formula,
       CAST(coalesce(len(f.structure.sites), 0) AS BIGINT) AS nsites
FROM first_s f LEFT JOIN formulas x USING (material_id)"""

CLEAN_STAGE_COUNTS_SQL = f"""
WITH {CLEAN_MATERIALS_CTE},
c AS (
  SELECT (SELECT count(*) FROM raw) AS n_read,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS n_distinct,
         (SELECT count(DISTINCT material_id) FROM raw) AS n_ids,
         (SELECT count(*) FROM raw r JOIN filled f USING (material_id)
          WHERE r.formula IS NULL AND f.formula IS NOT NULL) AS n_recovered,
         (SELECT count(*) FROM raw r JOIN filled f USING (material_id)
          WHERE r.formula IS NULL AND f.formula IS NULL) AS n_unrecovered,
         (SELECT count(*) FROM filled WHERE band_gap_ev IS NULL OR formation_energy_per_atom IS NULL
                                          OR energy_above_hull IS NULL) AS n_missing,
         (SELECT count(*) FROM filled) AS n_filled,
         (SELECT count(*) FROM clean) AS n_kept)
SELECT CAST(stage_no AS BIGINT) AS stage_no, stage, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 1 AS stage_no, 'read' AS stage, n_read AS rows FROM c
  UNION ALL SELECT 2, 'exact_duplicates', n_read - n_distinct FROM c
  UNION ALL SELECT 3, 'duplicate_ids', n_distinct - n_ids FROM c
  UNION ALL SELECT 4, 'formula_recovered', n_recovered FROM c
  UNION ALL SELECT 5, 'formula_unrecovered', n_unrecovered FROM c
  UNION ALL SELECT 6, 'missing_targets', n_missing FROM c
  UNION ALL SELECT 7, 'physical_filter', n_filled - n_missing - n_kept FROM c
  UNION ALL SELECT 8, 'kept', n_kept FROM c)"""

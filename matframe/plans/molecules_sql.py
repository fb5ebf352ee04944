"""Expected results of molecule-track jobs, stated as DuckDB SQL over the raw tables."""

_DATA = "smiles, formula, band_gap_ev, formation_energy, stability_score, melting_point_k, name"

# Molecule rows after removing repeats, applying corrections and removing repeats again.
CLEAN_ROWS_CTE = f"""
first AS (SELECT min(mol_id) AS mol_id, {_DATA} FROM molecules GROUP BY {_DATA}),
fixed AS (SELECT f.mol_id, coalesce(c.fixed_smiles, f.smiles) AS smiles, f.formula, f.band_gap_ev,
                 f.formation_energy, f.stability_score, f.melting_point_k, f.name
          FROM first f LEFT JOIN corrections c ON c.bad_smiles = f.smiles),
clean AS (SELECT min(mol_id) AS mol_id, {_DATA} FROM fixed GROUP BY {_DATA})"""

DATASET_OVERVIEW_SQL = f"""
WITH {CLEAN_ROWS_CTE}
SELECT CAST(count(*) AS BIGINT) AS compounds, avg(band_gap_ev) AS mean_band_gap_ev,
       avg(stability_score) AS mean_stability_score, avg(melting_point_k) AS mean_melting_point_k
FROM clean"""

_PROPS = ["band_gap_ev", "formation_energy", "stability_score", "melting_point_k"]

PROPERTY_HISTOGRAM_SQL = f"""
WITH {CLEAN_ROWS_CTE},
vals AS ({" UNION ALL ".join(f"SELECT '{p}' AS property, {p} AS x FROM clean WHERE {p} IS NOT NULL" for p in _PROPS)}),
ranges AS (SELECT property, min(x) AS lo, (max(x) - min(x)) / 30 AS w FROM vals GROUP BY property),
placed AS (SELECT v.property, CASE WHEN r.w > 0 THEN least(CAST(floor((v.x - r.lo) / r.w) AS BIGINT), 29) ELSE 0 END AS bin
           FROM vals v JOIN ranges r USING (property)),
counts AS (SELECT property, bin, count(*) AS n FROM placed GROUP BY property, bin),
grid AS (SELECT r.property, r.lo, r.w, CAST(b.range AS BIGINT) AS bin FROM ranges r, range(30) b)
SELECT g.property, g.bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM grid g LEFT JOIN counts c ON c.property = g.property AND c.bin = g.bin"""

LOOKUP_BY_FORMULA_SQL = f"""
WITH {CLEAN_ROWS_CTE},
keyed AS (SELECT upper(replace(coalesce(formula, ''), ' ', '')) AS formula_key, mol_id, smiles, name,
                 row_number() OVER (PARTITION BY upper(replace(coalesce(formula, ''), ' ', '')) ORDER BY mol_id) AS rn,
                 count(*) OVER (PARTITION BY upper(replace(coalesce(formula, ''), ' ', ''))) AS matches
          FROM clean)
SELECT formula_key, smiles, name, CAST(matches AS BIGINT) AS matches FROM keyed WHERE rn = 1"""

LOOKUP_BY_NAME_SQL = """
SELECT name, smiles, CAST(matches AS BIGINT) AS matches FROM (
  SELECT name, smiles, row_number() OVER (PARTITION BY name ORDER BY example_id) AS rn,
         count(*) OVER (PARTITION BY name) AS matches
  FROM examples WHERE name IS NOT NULL)
WHERE rn = 1"""

RESOLVE_COMMON_FORMULAS_SQL = """
SELECT l.request_id, replace(l.query, ' ', '') AS formula_key, a.smiles
FROM lookups l LEFT JOIN formula_aliases a ON a.formula = replace(l.query, ' ', '')
WHERE l.kind = 'formula'"""

import pytest
from pyspark.sql import functions as F

from matframe.operators import audit
from matframe.plans import crystal, crystal_sql
from tests.conftest import assert_same_rows

CASES = [
    ("table_profile", "TABLE_PROFILE_SQL"),
    ("null_counts", "NULL_COUNTS_SQL"),
    ("duplicate_counts", "DUPLICATE_COUNTS_SQL"),
    ("distinct_counts", "DISTINCT_COUNTS_SQL"),
    ("numeric_summary", "NUMERIC_SUMMARY_SQL"),
    ("quartile_summary", "QUARTILE_SUMMARY_SQL"),
    ("stability_distribution", "STABILITY_DISTRIBUTION_SQL"),
    ("sanity_counts", "SANITY_COUNTS_SQL"),
    ("formation_sign_counts", "FORMATION_SIGN_COUNTS_SQL"),
    ("hull_band_counts", "HULL_BAND_COUNTS_SQL"),
    ("element_count_distribution", "ELEMENT_COUNT_DISTRIBUTION_SQL"),
    ("extreme_values", "EXTREME_VALUES_SQL"),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_audit_matches_sql(spark, sf01, odd, name, sql):
    for d in (sf01, odd):
        assert_same_rows(getattr(crystal, name)(spark, d), getattr(crystal_sql, sql), d)


def test_duplicates_and_distinct_treat_nulls_as_stated(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "formula string")
    dup = audit.duplicate_counts(df, {"formula": ["formula"]}).collect()
    assert dup[0].duplicates == 2
    assert audit.distinct_counts(df).collect()[0].distinct_count == 1


def test_approx_distinct_within_bounds(spark, sf01):
    exact = {r.column_name: r.distinct_count for r in crystal.distinct_counts(spark, sf01).collect()}
    approx = {r.column_name: r.distinct_count for r in crystal.approx_distinct_counts(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for c, n in exact.items():
        if n <= 100:
            assert approx[c] == n
        else:
            assert abs(approx[c] - n) <= 0.05 * n


def test_approx_quartiles_rank_error(spark, sf01):
    raw = crystal.raw_materials(spark, sf01)
    values = sorted(r.nsites for r in raw.where(F.col("nsites").isNotNull()).select("nsites").collect())
    row = crystal.approx_quartiles(spark, sf01).collect()[0]
    n = len(values)
    assert row.n == n
    assert row.q25 <= row.q50 <= row.q75
    for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        positions = [i for i, v in enumerate(values) if v == q]
        assert positions, "quartile must be a data value"
        assert min(abs(i - p * (n - 1)) for i in positions) <= 0.01 * n + 1


def test_audit_report_has_all_sections(spark, sf001):
    sections = {r.section for r in crystal.audit_materials(spark, sf001).select("section").distinct().collect()}
    assert {"profile", "nulls", "duplicates", "statistics", "sanity", "formation_sign", "hull_bands",
            "element_counts", "extremes", "stability"} <= sections

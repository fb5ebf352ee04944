from pyspark.sql import functions as F

from matframe.operators import ranking
from matframe.plans import crystal, crystal_sql
from tests.conftest import assert_same_rows


def test_rank_by_band_gap_matches_sql(spark, sf01):
    assert_same_rows(crystal.rank_by_band_gap(spark, sf01), crystal_sql.RANK_BY_BAND_GAP_SQL, sf01)


def test_rank_by_stability_matches_sql(spark, sf01):
    assert_same_rows(crystal.rank_by_stability(spark, sf01), crystal_sql.RANK_BY_STABILITY_SQL, sf01)


def test_clean_materials_matches_sql(spark, sf01):
    assert_same_rows(crystal.clean_materials(spark, sf01), crystal_sql.CLEAN_MATERIALS_SQL, sf01)


def test_clean_materials_on_odd_rows(spark, odd):
    assert_same_rows(crystal.clean_materials(spark, odd), crystal_sql.CLEAN_MATERIALS_SQL, odd)


def test_constraints_are_inclusive_and_nulls_fail(spark):
    rows = [("m1", "A", 1.5, 0.0, 0.0, True), ("m2", "B", 1.4, 0.05, -1.0, True),
            ("m3", "C", 1.5, None, 0.0, True), ("m4", "D", 1.5, 0.0, 0.0, None),
            ("m5", "E", None, 0.0, 0.0, True)]
    df = spark.createDataFrame(rows, "material_id string, formula string, band_gap_ev double, "
                                     "energy_above_hull double, formation_energy_per_atom double, is_stable boolean")
    got = ranking.rank_by_band_gap(df, max_formation_energy=0.0).collect()
    assert [r.material_id for r in got] == ["m1", "m2", "m5"]
    assert got[-1].band_gap_error is None
    got0 = ranking.rank_by_band_gap(df, max_hull=0.0, stable_only=False).select("material_id").collect()
    assert [r.material_id for r in got0] == ["m1", "m4", "m5"]
    assert ranking.rank_by_band_gap(df).where(F.col("rank") > 0).count() == 3


def test_clean_stage_counts_match_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same_rows(crystal.clean_stage_counts(spark, d), crystal_sql.CLEAN_STAGE_COUNTS_SQL, d)

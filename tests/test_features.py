import pytest

from matframe.operators import features
from matframe.plans import crystal, crystal_sql
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("name,sql", [("merge_structure_features", "MERGE_STRUCTURE_FEATURES_SQL"),
                                      ("build_ml_table", "BUILD_ML_TABLE_SQL"),
                                      ("screen_candidates", "SCREEN_CANDIDATES_SQL")])
def test_feature_tables_match_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(crystal, name)(spark, sf01), getattr(crystal_sql, sql), sf01)


def test_column_counts(spark, sf001):
    assert len(crystal.merge_structure_features(spark, sf001).columns) == 39
    assert len(crystal.reduced_table(spark, sf001).columns) == 35
    assert len(crystal.build_ml_table(spark, sf001).columns) == 44
    assert len(features.ADVANCED_FEATURES) == 38

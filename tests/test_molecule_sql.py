import pytest

from matframe.plans import molecules as mplans
from matframe.plans import molecules_sql
from tests.conftest import assert_same_rows

CASES = [
    ("dataset_overview", "DATASET_OVERVIEW_SQL"),
    ("property_histogram", "PROPERTY_HISTOGRAM_SQL"),
    ("lookup_by_formula", "LOOKUP_BY_FORMULA_SQL"),
    ("lookup_by_name", "LOOKUP_BY_NAME_SQL"),
    ("resolve_common_formulas", "RESOLVE_COMMON_FORMULAS_SQL"),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_molecule_tables_match_sql(spark, sf01, odd, name, sql):
    for d in (sf01, odd):
        assert_same_rows(getattr(mplans, name)(spark, d), getattr(molecules_sql, sql), d)

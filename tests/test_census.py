import pytest

from tablekit.plans import census
from tests.oracle import assert_same

CASES = [
    (census.census_first_rows, census.FIRST_ROWS_SQL),
    (census.census_filter_counts, census.FILTER_COUNTS_SQL),
    (census.census_marital_counts, census.MARITAL_COUNTS_SQL),
    (census.census_income_by_education, census.INCOME_BY_EDUCATION_SQL),
    (census.census_column_profile, census.COLUMN_PROFILE_SQL),
    (census.census_occupation_index, census.OCCUPATION_INDEX_SQL),
    (census.government_workers, census.GOVERNMENT_WORKERS_SQL),
    (census.census_credit_zip, census.CENSUS_CREDIT_ZIP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_census_query_matches_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), tables, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_census_query_on_odd_rows(spark, odd_tables, query, sql):
    assert_same(query(spark, odd_tables), odd_tables, sql)

"""Physical plans stay JVM-side and never pair every row with every row."""

import pytest

from tablekit.plans import bike, census, customers, employees, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [
    customers.customer_segment_counts, customers.order_sales_tax, census.census_column_profile,
    census.census_marital_counts, census.census_income_by_education, census.government_workers,
    census.census_credit_zip,
     text.word_count_nonword,
    text.line_positions, text.line_successor_pairs, text.catalog_extraction, text.properties_extraction,
    text.whole_file_text, text.payroll_file_totals, employees.employee_field_validation,
    employees.contact_normalization, employees.rule_net_pay, employees.profile_typed_fields,
    employees.record_map_reshape,
    
    bike.station_rider_totals, bike.temperature_buckets,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_is_jvm_only_and_has_no_cross_product(spark, tables, query):
    plan = _plan(query(spark, tables))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in CROSS_NODES if n in plan]


def test_filters_reach_the_scan(spark, tables):
    from tablekit.operators.relational import where_op
    from tablekit.sources.tables import load
    plan = _plan(where_op(load(spark, tables, "customer"), "c_acctbal", ">", 5000).select("c_mktsegment"))
    assert "PushedFilters: [IsNotNull(c_acctbal), GreaterThan(c_acctbal,5000.0)]" in plan
    assert "ReadSchema: struct<c_acctbal:double,c_mktsegment:string>" in plan

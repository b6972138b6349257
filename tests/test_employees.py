import json

import pytest

from tablekit.plans import employees as E
from tests.oracle import assert_same

CASES = [
    (E.employee_field_validation, E.FIELD_VALIDATION_SQL),
    (E.employee_first_failure, E.FIRST_FAILURE_SQL),
    (E.contact_normalization, E.CONTACTS_SQL),
    (E.age_in_months, E.AGE_IN_MONTHS_SQL),
    (E.record_field_projection, E.RECORD_PROJECTION_SQL),
    (E.record_field_filter, E.RECORD_FILTER_SQL),
    (E.state_tax_net_pay, E.STATE_TAX_NET_SQL),
    (E.state_rate_with_default, E.RATE_WITH_DEFAULT_SQL),
    (E.weekly_payroll_report, E.WEEKLY_PAYROLL_SQL),
    (E.staged_net_pay, E.STAGED_NET_SQL),
    (E.pay_rule_deductions, E.PAY_RULE_DEDUCTIONS_SQL),
    (E.rule_net_pay, E.RULE_NET_PAY_SQL),
    (E.payroll_net_by_state, E.NET_BY_STATE_SQL),
    (E.record_map_reshape, E.RECORD_RESHAPE_SQL),
    (E.profile_typed_fields, E.PROFILE_TYPED_SQL),
    (E.profile_value_kinds, E.PROFILE_KINDS_SQL),
    (E.profile_json_schema, E.PROFILE_SCHEMA_SQL),
    (E.name_normalization, E.NAME_FORMS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_employee_query_matches_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), tables, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_employee_query_on_odd_rows(spark, odd_tables, query, sql):
    assert_same(query(spark, odd_tables), odd_tables, sql)


def test_json_export_round_trips(spark, tables):
    got = {r["emp_id"]: r["json"] for r in E.employee_json_export(spark, tables).collect()}
    src = {r["emp_id"]: r for r in E._emp(spark, tables).collect()}
    for k, j in got.items():
        d = json.loads(j)
        assert d["emp_id"] == k
        assert d["name"] == {"first": src[k]["first_name"], "last": src[k]["last_name"]}
        assert {a: b for a, b in d["extra"].items() if b is not None} == {a: b for a, b in src[k]["extra"].items() if b is not None}


def test_name_normalization_reverses(spark, tables):
    for r in E.name_normalization(spark, tables).join(E._emp(spark, tables), "emp_id").collect():
        assert r["reversed"][::-1] == r["first_name"]
        assert r["upper"] == r["first_name"].upper()


def test_profile_kinds_sum_to_documents(spark, tables):
    kinds = E.profile_value_kinds(spark, tables).collect()
    assert all(r["kind"] in ("int", "double", "string", "other") for r in kinds)
    schema = {r["field"]: r for r in E.profile_json_schema(spark, tables).collect()}
    per_field = {}
    for r in kinds:
        per_field[r["field"]] = per_field.get(r["field"], 0) + r["n"]
    for f, n in per_field.items():
        assert schema[f]["n_present"] == n
    assert schema[None]["n_malformed"] >= 0


def test_profile_documents_are_parsed_once(spark, tmp_path):
    # made-up profile documents for the test: repeated employees, no document, no text, odd and broken ones
    docs = [(1, '{"level": 3, "rating": 3.0, "desk": "A"}'), (1, '{"level": 3, "rating": 3.0, "desk": "A"}'), (2, None),
            (3, ""), (None, ' {"desk": null, "rating": "4", "level": 3.0} '), (4, '{"level": 1} {}'), (5, "{}"), (6, "[{}]"),
            (7, '{"level": 3000000000, "rating": 12345678901234567890, "desk": ""}')]
    spark.createDataFrame(docs, "emp_id long, profile_json string").write.parquet(str(tmp_path / "employees.parquet"))
    found = E.profile_typed_fields(spark, str(tmp_path))
    good, bad = (1, 3, 3.0, "A", []), (None, None, None, ["malformed"])
    want = [good, good, (2, *bad), (3, *bad), (None, None, None, None, ["level wrong type", "rating wrong type", "desk missing"]),
            (4, *bad), (5, None, None, None, ["level missing", "rating missing", "desk missing"]), (6, *bad),
            (7, None, 12345678901234567890.0, "", ["level wrong type"])]
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, want))
    top = found._jdf.queryExecution().executedPlan().toString().split("\n")[0]
    assert "parseJson" not in top and "get_json_object" not in top


def test_rule_net_pay_example(spark):
    # made-up employee for the test: rule 20%, 3%, $250, 15% on a salary of 52,000
    df = spark.createDataFrame(
        [(1, 52000.0, "biweekly {federal tax 20 percent, state tax 3 percent, insurance premiums 250 dollars, "
                      "retirement savings 15 percent}"),
         (2, 52000.0, "biweekly { }"), (3, 52000.0, "biweekly {federal tax twenty percent}"),
         (4, 52000.0, "biweekly {state tax 5 percent,}")], "emp_id long, salary double, pay_rule string")
    got = {r["emp_id"]: r for r in E.rule_net(df).collect()}
    assert set(got) == {1, 2}
    assert abs(got[1]["net"] - (0.62 * 52000 / 26 - 250)) < 1e-9
    assert got[2]["net"] == 2000.0

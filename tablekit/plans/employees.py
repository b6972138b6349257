"""Employee records: validation, contact cleanup, sparse attributes, JSON profiles,
rule-based pay and state tax lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.digits import ASCII_EQUIVALENTS, NON_ASCII_DIGITS, parse_int32
from tablekit.operators.clean import clean_contacts, errors_array, validate_chain
from tablekit.operators.columns import (field_kind, normalize_strings, object_fields, parse_object, reshape_maps,
                                        to_json_records, trim_ws, type_profile, typed_fields)
from tablekit.operators.relational import project_records, record_test
from tablekit.operators.reports import (DEDUCTION_PATTERN, RULE_PATTERN, extract_deductions, lookup_or_default,
                                        lookup_strict, payroll, rule_is_valid, staged_payroll,
                                        weekly_payroll)
from tablekit.session import fresh_dir, reliable_checkpoint
from tablekit.sources.tables import load

WS_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _emp(spark, tables):
    return load(spark, tables, "employees")


def validate_employee_fields(df: DataFrame) -> DataFrame:
    """First name, last name and age checked in rule order, every failure collected."""
    first = trim_ws(F.coalesce(F.col("first_name"), F.lit("")))
    last = trim_ws(F.coalesce(F.col("last_name"), F.lit("")))
    age_text = F.col("age_text")
    age = parse_int32(age_text, any_script=True)
    checks = [
        F.when(~first.rlike("^[A-Za-z]+\\z"), F.concat(F.lit("Invalid first-name <"), first, F.lit(">"))),
        F.when(~last.rlike("^[A-Za-z]+\\z"), F.concat(F.lit("Invalid last-name <"), last, F.lit(">"))),
        F.when(age_text.isNull(), F.lit("age is missing"))
         .when(age.isNull(), F.concat(age_text, F.lit(" is not an integer")))
         .when(age <= 0, F.concat(F.lit("Invalid age "), age.cast("string"))),
    ]
    return df.withColumn("errors", errors_array(checks)).withColumn("is_valid", F.size("errors") == 0)


FIELD_VALIDATION_SQL = rf"""
WITH t AS (
  SELECT emp_id, trim(coalesce(first_name, ''), {WS_SQL}) AS f, trim(coalesce(last_name, ''), {WS_SQL}) AS l, age_text,
         CASE WHEN regexp_full_match(age_text, '[+-]?\p{{Nd}}+')
              THEN TRY_CAST(translate(age_text, '{NON_ASCII_DIGITS}', '{ASCII_EQUIVALENTS}') AS INTEGER) END AS age
  FROM employees)
SELECT emp_id, list_filter([
    CASE WHEN NOT regexp_full_match(f, '[A-Za-z]+') THEN 'Invalid first-name <' || f || '>' END,
    CASE WHEN NOT regexp_full_match(l, '[A-Za-z]+') THEN 'Invalid last-name <' || l || '>' END,
    CASE WHEN age_text IS NULL THEN 'age is missing' WHEN age IS NULL THEN age_text || ' is not an integer'
         WHEN age <= 0 THEN 'Invalid age ' || CAST(age AS VARCHAR) END], lambda m: m IS NOT NULL) AS errors,
  len(list_filter([
    CASE WHEN NOT regexp_full_match(f, '[A-Za-z]+') THEN 1 END,
    CASE WHEN NOT regexp_full_match(l, '[A-Za-z]+') THEN 1 END,
    CASE WHEN age_text IS NULL OR age IS NULL OR age <= 0 THEN 1 END], lambda m: m IS NOT NULL)) = 0 AS is_valid
FROM t
"""


def employee_field_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Every failure of the first-name, last-name and age rules, in rule order."""
    return validate_employee_fields(_emp(spark, tables)).select("emp_id", "errors", "is_valid")


FIRST_FAILURE_SQL = """
WITH t AS (SELECT e.emp_id, e.salary, e.salary / 26 AS gross, e.salary / 26 - 2 * e.weekly_insurance AS after_ins,
                  r.rate, r.state IS NOT NULL AS found
           FROM employees e LEFT JOIN state_tax_rates r ON e.state = r.state)
SELECT emp_id,
  CASE WHEN NOT coalesce(salary > 0, false) THEN 'salary' WHEN NOT coalesce(gross > 0, false) THEN 'gross'
       WHEN NOT coalesce(after_ins > 0, false) THEN 'after_insurance' WHEN NOT found THEN 'state'
       WHEN NOT coalesce(after_ins * (1 - rate) > 0, false) THEN 'after_tax' END AS failed_step,
  CASE WHEN NOT coalesce(salary > 0, false) THEN salary WHEN NOT coalesce(gross > 0, false) THEN gross
       WHEN NOT coalesce(after_ins > 0, false) THEN after_ins WHEN NOT found THEN NULL
       WHEN NOT coalesce(after_ins * (1 - rate) > 0, false) THEN after_ins * (1 - rate) END AS failed_value,
  CASE WHEN coalesce(salary > 0 AND gross > 0 AND after_ins > 0 AND found AND after_ins * (1 - rate) > 0, false)
       THEN after_ins * (1 - rate) END AS net
FROM t
"""


def employee_first_failure(spark: SparkSession, tables: str) -> DataFrame:
    """The pay chain salary -> gross -> after insurance -> state rate -> after tax, with
    the first failing step."""
    emp = _emp(spark, tables)
    rates = load(spark, tables, "state_tax_rates").select("state", "rate")
    j = lookup_or_default(emp, rates, "state", "rate", None, matched="_found")
    gross = F.col("salary") / 26.0
    after_ins = gross - 2 * F.col("weekly_insurance")
    after_tax = after_ins * (F.lit(1.0) - F.col("rate"))
    out = validate_chain(j, [
        ("salary", F.col("salary"), None),
        ("gross", gross, None),
        ("after_insurance", after_ins, None),
        ("state", F.lit(None).cast("double"), F.col("_found")),
        ("after_tax", after_tax, None),
    ])
    return out.select("emp_id", "failed_step", "failed_value",
                      F.when(F.col("failed_step").isNull(), after_tax).alias("net"))


def employee_json_export(spark: SparkSession, tables: str) -> DataFrame:
    """Compact JSON per employee: id, name (first, last) and the attribute map."""
    emp = _emp(spark, tables)
    rec = F.struct("emp_id", F.struct(F.col("first_name").alias("first"), F.col("last_name").alias("last")).alias("name"),
                   "extra")
    return emp.select("emp_id", to_json_records(rec).alias("json"))


CONTACTS_SQL = """
WITH t AS (SELECT emp_id, regexp_replace(phone, '[^0-9]', '', 'g') AS d, zip, ext FROM employees)
SELECT emp_id,
  CASE WHEN length(d) >= 10 THEN '(' || d[1:3] || ') ' || d[4:6] || '-' || d[7:10] END AS phone_norm,
  CASE WHEN zip BETWEEN 1 AND 99999 THEN CAST(zip AS VARCHAR) ||
       CASE WHEN ext BETWEEN 1 AND 9999 THEN '-' || CAST(ext AS VARCHAR) ELSE '' END END AS zip_code,
  list_filter([CASE WHEN coalesce(length(d) >= 10, false) THEN NULL ELSE 'invalid phone' END,
               CASE WHEN coalesce(zip BETWEEN 1 AND 99999, false) THEN NULL ELSE 'invalid zip' END,
               CASE WHEN ext IS NOT NULL AND NOT (ext BETWEEN 1 AND 9999) THEN 'invalid extension' END],
              lambda m: m IS NOT NULL) AS errors
FROM t
"""


def contact_normalization(spark: SparkSession, tables: str) -> DataFrame:
    """Normalized phone and ZIP(+extension) per employee, with what is invalid."""
    return clean_contacts(_emp(spark, tables)).select("emp_id", "phone_norm", "zip_code", "errors")


def name_normalization(spark: SparkSession, tables: str) -> DataFrame:
    """Upper-cased, capitalized and reversed first names; 'Mc' stripped from last names."""
    emp = _emp(spark, tables)
    fn = F.col("first_name")
    return emp.select("emp_id", normalize_strings(fn, "upper").alias("upper"),
                      normalize_strings(fn, "capitalize").alias("capitalized"),
                      normalize_strings(fn, "reverse").alias("reversed"),
                      normalize_strings(F.col("last_name"), "strip_prefix", "Mc").alias("last_stripped"))


AGE_IN_MONTHS_SQL = """
SELECT emp_id, CAST(TRY_CAST(age_text AS INTEGER) AS BIGINT) * 12 AS age_months FROM employees
WHERE regexp_full_match(age_text, '[+-]?[0-9]+') AND TRY_CAST(age_text AS INTEGER) IS NOT NULL
"""


def age_in_months(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ASCII-integer ages times 12; absent or unparsable ages dropped."""
    emp = _emp(spark, tables)
    age = parse_int32(F.col("age_text"), any_script=False)
    return emp.select("emp_id", (age.cast("long") * 12).alias("age_months")).filter(F.col("age_months").isNotNull())


RECORD_PROJECTION_SQL = """
SELECT emp_id, record FROM (
  SELECT emp_id, map_from_entries(list_filter(map_entries(extra), lambda e: e.key IN ('team', 'floor'))) AS record
  FROM employees) WHERE cardinality(record) > 0
"""


def record_field_projection(spark: SparkSession, tables: str) -> DataFrame:
    """Attribute records cut to 'team' and 'floor'; records left empty are dropped."""
    return project_records(_emp(spark, tables), "extra", ["team", "floor"]).select("emp_id", "record")


RECORD_FILTER_SQL = """
SELECT emp_id, extra['floor'] AS floor FROM employees
WHERE list_contains(map_keys(extra), 'floor') AND extra['floor'] IS DISTINCT FROM '12'
"""


def record_field_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose 'floor' exists and differs from '12'."""
    emp = _emp(spark, tables)
    return emp.filter(record_test("extra", "floor", "NE", "12")).select("emp_id", F.col("extra")["floor"].alias("floor"))


def record_map_reshape(spark: SparkSession, tables: str) -> DataFrame:
    """Attribute maps cleaned (empties dropped, trimmed, upper-cased, source=HR) as rows."""
    emp = _emp(spark, tables)
    m = reshape_maps(F.col("extra"), [
        ("filter", lambda k, v: trim_ws(v) != ""),
        ("values", lambda v: F.upper(trim_ws(v))),
        ("upsert", "source", F.lit("HR")),
    ])
    return emp.select("emp_id", F.explode(m).alias("key", "value"))


PROFILE_SPECS = [("level", "int32"), ("rating", "number"), ("desk", "string")]


def profile_typed_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Typed level, rating and desk from profile JSON, with every missing or mistyped field."""
    emp = _emp(spark, tables)
    doc, parsed = F.col("profile_json"), F.col("_parsed")
    kinds = {field: F.col(f"_{field}_kind") for field, _ in PROFILE_SPECS}
    # Columns of their own, so that each document is parsed once however often the results refer to it.
    emp = emp.select("emp_id", doc, parse_object(doc).alias("_parsed"))
    emp = emp.withColumns({f"_{field}_kind": field_kind(doc, parsed, field) for field in kinds})
    values, errs = typed_fields(doc, PROFILE_SPECS, parsed, kinds)
    return emp.select("emp_id", *values, errs.alias("errors"))


def profile_value_kinds(spark: SparkSession, tables: str) -> DataFrame:
    """Per profile field, how many values are ints, doubles, strings or other."""
    return type_profile(object_fields(_emp(spark, tables), "profile_json", ["emp_id"]))


def profile_json_schema(spark: SparkSession, tables: str) -> DataFrame:
    """One schema inferred across all profile documents, plus the malformed count.

    Kinds per field are gathered from the exploded documents; a field is bigint when all
    its non-null values are integers, double when all are numbers, boolean when all are
    booleans, string otherwise.
    """
    emp = _emp(spark, tables)
    fields = object_fields(emp, "profile_json", ["emp_id"])
    kinds = fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"))
    k = F.col("kinds")
    dtype = (F.when(F.size(k) == 0, F.lit("string"))
             .when(F.forall(k, lambda x: x == "int"), F.lit("bigint"))
             .when(F.forall(k, lambda x: x.isin("int", "double")), F.lit("double"))
             .when(F.forall(k, lambda x: x == "boolean"), F.lit("boolean"))
             .otherwise(F.lit("string")))
    per_field = kinds.select("field", dtype.alias("data_type"), "n_present", F.lit(None).cast("long").alias("n_malformed"))
    malformed = emp.agg(F.count_if(parse_object(F.col("profile_json")).isNull()).alias("n_malformed")).select(
        F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("data_type"),
        F.lit(None).cast("long").alias("n_present"), "n_malformed")
    return per_field.unionByName(malformed).orderBy(F.col("field").asc_nulls_last())


def pay_rule_deductions(spark: SparkSession, tables: str) -> DataFrame:
    """Deduction rows parsed from each valid pay rule; invalid rules are quarantined."""
    emp = _emp(spark, tables)
    emp.filter(~rule_is_valid(F.col("pay_rule"))).select("emp_id", "pay_rule") \
        .write.parquet(fresh_dir(spark, "pay_rule_quarantine"))
    return extract_deductions(emp, "pay_rule", ["emp_id"])


def rule_net(emp: DataFrame) -> DataFrame:
    valid = emp.filter(F.col("salary").isNotNull() & rule_is_valid(F.col("pay_rule")))
    return payroll(valid, "pay_rule", "salary", 26)


def rule_net_pay(spark: SparkSession, tables: str) -> DataFrame:
    """Biweekly gross and net from salary and the parsed rule; percentages never compound."""
    return rule_net(_emp(spark, tables)).select("emp_id", "gross", "net", "percent_total", "dollars_total")


def payroll_net_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Rule-based gross and net totals per state as stored; known marks a rate-table state."""
    pay = rule_net(_emp(spark, tables))
    rates = load(spark, tables, "state_tax_rates").select(F.col("state").alias("_st")).distinct()
    j = pay.join(rates, F.col("state") == F.col("_st"), "left")
    return j.groupBy("state").agg(F.bool_or(F.col("_st").isNotNull()).alias("known"),
                                  F.count(F.lit(1)).alias("n_employees"),
                                  F.sum("gross").alias("total_gross"), F.sum("net").alias("total_net"))


STATE_TAX_NET_SQL = """
SELECT e.emp_id, e.state, r.rate, e.salary - 0.25 * e.salary - e.salary * r.rate AS net, r.state IS NULL AS is_error
FROM employees e LEFT JOIN state_tax_rates r ON e.state = r.state
"""


def state_tax_net_pay(spark: SparkSession, tables: str) -> DataFrame:
    """Annual net after a 25% federal cut and the state rate; unknown states are errors
    and are reported with their row counts."""
    emp = _emp(spark, tables)
    rates = load(spark, tables, "state_tax_rates").select("state", "rate")
    j = lookup_strict(emp, rates, "state", "rate")
    out = reliable_checkpoint(j.select("emp_id", "state", "rate",
                                       (F.col("salary") - 0.25 * F.col("salary") - F.col("salary") * F.col("rate")).alias("net"),
                                       "is_error"))
    out.filter("is_error").groupBy("state").count().write.parquet(fresh_dir(spark, "unknown_states"))
    return out


RATE_WITH_DEFAULT_SQL = """
SELECT e.emp_id, e.state, coalesce(r.rate, 0.05) AS rate, r.state IS NOT NULL AS matched
FROM employees e LEFT JOIN state_tax_rates r ON e.state = r.state
"""


def state_rate_with_default(spark: SparkSession, tables: str) -> DataFrame:
    """State tax rate per employee, 0.05 when the state is unknown or null."""
    emp = _emp(spark, tables)
    rates = load(spark, tables, "state_tax_rates").select("state", "rate")
    return lookup_or_default(emp, rates, "state", "rate", 0.05).select("emp_id", "state", "rate", "matched")


WEEKLY_PAYROLL_SQL = """
SELECT e.emp_id, e.salary / 52 AS weekly_gross, (1 - r.rate) * e.salary / 52 - e.weekly_insurance AS weekly_net,
       e.weekly_insurance
FROM employees e JOIN state_tax_rates r ON e.state = r.state WHERE e.salary IS NOT NULL
"""


def weekly_payroll_report(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly gross and net after state tax and insurance; totals written beside it."""
    emp = _emp(spark, tables).filter(F.col("salary").isNotNull())
    rates = load(spark, tables, "state_tax_rates").select("state", "rate")
    j = emp.join(rates, "state", "inner")
    out = reliable_checkpoint(weekly_payroll(j).select("emp_id", "weekly_gross", "weekly_net", "weekly_insurance"))
    out.agg(F.sum("weekly_gross").alias("total_weekly_gross"), F.sum("weekly_net").alias("total_weekly_net"),
            F.sum("weekly_insurance").alias("total_weekly_insurance")).write.parquet(fresh_dir(spark, "weekly_totals"))
    return out


STAGED_NET_SQL = """
SELECT emp_id, salary / 26 AS gross, ((salary / 26) * (1 - 0.10) - 200) * (1 - 0.25) - 0.05 AS net
FROM employees WHERE salary IS NOT NULL
"""

PAY_STAGES = [("retirement", 0.10), ("insurance", 200.0), ("tax", 0.25), ("final", 0.05)]


def staged_net_pay(spark: SparkSession, tables: str) -> DataFrame:
    """Compounding stages in fixed order: retirement, insurance, tax, final deduction."""
    emp = _emp(spark, tables).filter(F.col("salary").isNotNull())
    return staged_payroll(emp, "salary", PAY_STAGES).select("emp_id", "gross", "net")


# Reference SQL for the rule-based pay jobs: the same grammar written for RE2.
# The SQL engine matches without backtracking and has no possessive form; the same rules match.
_RULE_RE = RULE_PATTERN[1:-2].replace("*+", "*")
_DED_RE = DEDUCTION_PATTERN
_DEDUCTIONS_CTE = f"""
v AS (SELECT emp_id, salary, state, pay_rule FROM employees WHERE coalesce(regexp_full_match(pay_rule, '{_RULE_RE}'), false)),
d AS (SELECT emp_id, salary, state, regexp_extract_all(pay_rule, '{_DED_RE}', 1) AS k,
             regexp_extract_all(pay_rule, '{_DED_RE}', 2) AS n, regexp_extract_all(pay_rule, '{_DED_RE}', 3) AS u FROM v),
rows AS (SELECT emp_id, CAST(i - 1 AS INTEGER) AS position,
                regexp_replace(k[i], '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS kind, u[i] AS unit, CAST(n[i] AS DOUBLE) AS amount
         FROM d, LATERAL (SELECT unnest(generate_series(1, len(k))) AS i))
"""

PAY_RULE_DEDUCTIONS_SQL = f"WITH {_DEDUCTIONS_CTE} SELECT emp_id, position, kind, unit, amount FROM rows"

_RULE_NET_CTE = f"""{_DEDUCTIONS_CTE},
net AS (SELECT v.emp_id, v.state, v.salary / 26 AS gross,
               coalesce(sum(amount) FILTER (WHERE unit = 'percent'), 0) AS percent_total,
               coalesce(sum(amount) FILTER (WHERE unit = 'dollars'), 0) AS dollars_total
        FROM v LEFT JOIN rows USING (emp_id) WHERE v.salary IS NOT NULL GROUP BY v.emp_id, v.state, v.salary)
"""

RULE_NET_PAY_SQL = f"""WITH {_RULE_NET_CTE}
SELECT emp_id, gross, gross - gross * percent_total / 100 - dollars_total AS net, percent_total, dollars_total FROM net
"""

NET_BY_STATE_SQL = f"""WITH {_RULE_NET_CTE}
SELECT state, coalesce(bool_or(state IN (SELECT state FROM state_tax_rates)), false) AS known, count(*) AS n_employees,
       sum(gross) AS total_gross, sum(gross - gross * percent_total / 100 - dollars_total) AS total_net
FROM net GROUP BY state
"""

RECORD_RESHAPE_SQL = """
WITH e AS (SELECT emp_id, unnest(map_entries(extra)) AS kv FROM employees)
SELECT emp_id, kv.key AS key,
       upper(trim(kv.value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS value
FROM e WHERE kv.key <> 'source' AND trim(kv.value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
UNION ALL SELECT emp_id, 'source', 'HR' FROM employees
"""

_JSON_DOCS_CTE = """
p AS (SELECT emp_id, profile_json AS j,
             CASE WHEN coalesce(json_valid(profile_json), false) THEN json_type(profile_json) = 'OBJECT' ELSE false END AS ok FROM employees),
kv AS (SELECT emp_id, j, unnest(json_keys(j)) AS field FROM (SELECT emp_id, CASE WHEN ok THEN j END AS j FROM p)
       WHERE j IS NOT NULL),
kinds AS (SELECT emp_id, field, json_type(j, '$."' || field || '"') AS t FROM kv)
"""

PROFILE_TYPED_SQL = """
WITH p AS (SELECT emp_id, profile_json AS j,
                  CASE WHEN coalesce(json_valid(profile_json), false) THEN json_type(profile_json) = 'OBJECT' ELSE false END AS ok FROM employees),
f AS (SELECT emp_id, ok, CASE WHEN ok THEN j END AS j FROM p),
g AS (SELECT *, json_type(j, '$.level') AS tl, json_type(j, '$.rating') AS tr, json_type(j, '$.desk') AS td FROM f),
v AS (SELECT *,
        CASE WHEN tl IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.level') AS INTEGER) END AS level,
        CASE WHEN tr IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.rating') AS DOUBLE) END AS rating,
        CASE WHEN td = 'VARCHAR' THEN json_extract_string(j, '$.desk') END AS desk FROM g)
SELECT emp_id, CASE WHEN ok THEN level END AS level, CASE WHEN ok THEN rating END AS rating,
       CASE WHEN ok THEN desk END AS desk,
       CASE WHEN NOT ok THEN ['malformed'] ELSE list_filter([
         CASE WHEN tl IS NULL OR tl = 'NULL' THEN 'level missing' WHEN level IS NULL THEN 'level wrong type' END,
         CASE WHEN tr IS NULL OR tr = 'NULL' THEN 'rating missing' WHEN rating IS NULL THEN 'rating wrong type' END,
         CASE WHEN td IS NULL OR td = 'NULL' THEN 'desk missing' WHEN desk IS NULL THEN 'desk wrong type' END],
         lambda m: m IS NOT NULL) END AS errors
FROM v
"""

PROFILE_KINDS_SQL = f"""WITH {_JSON_DOCS_CTE}
SELECT field, CASE WHEN t IN ('BIGINT', 'UBIGINT') THEN 'int' WHEN t = 'DOUBLE' THEN 'double'
                   WHEN t = 'VARCHAR' THEN 'string' ELSE 'other' END AS kind, count(*) AS n
FROM kinds GROUP BY 1, 2
"""

PROFILE_SCHEMA_SQL = f"""WITH {_JSON_DOCS_CTE},
per AS (SELECT field, count(*) AS n_present,
               list_distinct(list(t) FILTER (WHERE t <> 'NULL')) AS ts FROM kinds GROUP BY field)
SELECT field, CASE WHEN len(ts) = 0 THEN 'string'
                   WHEN list_bool_and(list_transform(ts, lambda x: x IN ('BIGINT', 'UBIGINT'))) THEN 'bigint'
                   WHEN list_bool_and(list_transform(ts, lambda x: x IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) THEN 'double'
                   WHEN list_bool_and(list_transform(ts, lambda x: x = 'BOOLEAN')) THEN 'boolean'
                   ELSE 'string' END AS data_type, n_present, NULL::BIGINT AS n_malformed FROM per
UNION ALL
SELECT NULL, NULL, NULL, count(*) FILTER (WHERE NOT ok) FROM p
"""

NAME_FORMS_SQL = """
SELECT emp_id, upper(replace(first_name, 'ß', 'ss')) AS upper,
       CASE WHEN first_name[1] = 'ß' THEN 'ß' ELSE upper(first_name[1]) END || first_name[2:] AS capitalized,
       reverse(first_name) AS reversed,
       CASE WHEN starts_with(last_name, 'Mc') THEN last_name[3:] ELSE last_name END AS last_stripped
FROM employees
"""

"""Census survey exploration: first rows, filters, group counts, profiles, indexing."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.text import ws_trim
from tablekit.operators.aggregates import value_counts
from tablekit.operators.relational import describe_schema, where_in
from tablekit.operators.sequences import head_distinct, zip_rows
from tablekit.sources.files import read_csv
from tablekit.sources.tables import load

# DuckDB spelling of the white-space class (space, tab, LF, VT, FF, CR).
WS_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

FIRST_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY person_id) AS INTEGER) AS rank, person_id, age,
       trim(education, {WS_SQL}) AS education, trim(marital_status, {WS_SQL}) AS marital_status,
       trim(label, {WS_SQL}) AS label
FROM (SELECT DISTINCT ON (person_id) * FROM census_people ORDER BY person_id) ORDER BY person_id LIMIT 20
"""


def census_first_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 responses with the smallest person_id (copies counted once), ranked 1..20."""
    people = load(spark, tables, "census_people").select(
        "person_id", "age", ws_trim(F.col("education")).alias("education"),
        ws_trim(F.col("marital_status")).alias("marital_status"), ws_trim(F.col("label")).alias("label"))
    top = head_distinct(people, 20, ["person_id"])
    return top.select(F.row_number().over(Window.orderBy("person_id")).cast("int").alias("rank"), *top.columns)


FILTER_COUNTS_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE age > 50) AS n_age_over_50,
       count(*) FILTER (WHERE education_num > 10) AS n_education_over_10,
       count(*) FILTER (WHERE race IS NULL OR trim(race, {WS_SQL}) = '') AS n_race_missing
FROM census_people
"""


def census_filter_counts(spark: SparkSession, tables: str) -> DataFrame:
    """All rows, age over 50, education number over 10, and race missing -- one scan."""
    p = load(spark, tables, "census_people")
    return p.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("age") > 50).alias("n_age_over_50"),
                 F.count_if(F.col("education_num") > 10).alias("n_education_over_10"),
                 F.count_if(F.col("race").isNull() | (ws_trim(F.col("race")) == "")).alias("n_race_missing"))


MARITAL_COUNTS_SQL = f"""
SELECT marital_status, n_rows,
       CAST(row_number() OVER (ORDER BY n_rows DESC, marital_status ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT nullif(trim(marital_status, {WS_SQL}), '') AS marital_status, count(*) AS n_rows
      FROM census_people GROUP BY 1)
"""


def census_marital_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Responses per trimmed marital status, largest group first; null and empty are one group."""
    p = load(spark, tables, "census_people")
    status = F.nullif(ws_trim(F.col("marital_status")), F.lit(""))
    out = value_counts(p, status, name="marital_status", count_name="n_rows")
    return out.select("marital_status", "n_rows", F.col("rank").cast("int"))


INCOME_BY_EDUCATION_SQL = f"""
WITH t AS (
  SELECT trim(education, {WS_SQL}) AS education, education_num,
         regexp_replace(trim(label, {WS_SQL}), '\\.$', '') AS label
  FROM census_people)
SELECT education, min(education_num) AS education_num, count(*) AS n_rows,
       count(*) FILTER (WHERE label = '>50K') AS n_high,
       count(*) FILTER (WHERE label = '>50K') / count(*) AS high_share
FROM t WHERE education IS NOT NULL AND label IN ('<=50K', '>50K') GROUP BY education
"""


def census_income_by_education(spark: SparkSession, tables: str) -> DataFrame:
    """Share of '>50K' responses per education level, labels normalized ('>50K.' is '>50K')."""
    p = load(spark, tables, "census_people")
    label = F.regexp_replace(ws_trim(F.col("label")), "\\.\\z", "")
    t = p.select(ws_trim(F.col("education")).alias("education"), "education_num", label.alias("label"))
    t = t.filter(F.col("education").isNotNull() & F.col("label").isin("<=50K", ">50K"))
    return (t.groupBy("education").agg(F.min("education_num").alias("education_num"),
                                       F.count(F.lit(1)).alias("n_rows"),
                                       F.count_if(F.col("label") == ">50K").alias("n_high"))
            .withColumn("high_share", F.col("n_high") / F.col("n_rows")))


COLUMN_PROFILE_COLUMNS = ["person_id", "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
                          "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
                          "hours_per_week", "native_country", "label"]


def _profile_sql(cols, text_cols):
    parts = []
    for c in cols:
        if c in text_cols:
            v = f"trim({c}, {WS_SQL})"
            parts.append(f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
                         f"count(*) FILTER (WHERE {v} = '') AS n_empty, count(*) FILTER (WHERE {v} = '?') AS n_unknown, "
                         f"count(DISTINCT {v}) AS n_distinct FROM census_people")
        else:
            parts.append(f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS n_null, 0 AS n_empty, "
                         f"0 AS n_unknown, count(DISTINCT {c}) AS n_distinct FROM census_people")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql(COLUMN_PROFILE_COLUMNS, {
    "workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country", "label"})


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: nulls, empty and '?' text values (after trimming) and distinct non-null
    values, in one scan. The table is unpivoted to (column, value) pairs, partially
    aggregated per distinct pair, then rolled up per column."""
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), (ws_trim(F.col(c)) if c in text else F.col(c).cast("string")).alias("value"),
                 F.lit(c in text).alias("is_text"))
        for c in df.columns]))
    long = df.select(pairs.alias("p")).select("p.*")
    per_value = long.groupBy("column", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("is_text") & (F.col("value") == ""), F.col("n"))), F.lit(0)).alias("n_empty"),
        F.coalesce(F.sum(F.when(F.col("is_text") & (F.col("value") == "?"), F.col("n"))), F.lit(0)).alias("n_unknown"),
        F.count("value").alias("n_distinct"))


def census_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Missing values, unknown markers and distinct counts of all sixteen census columns."""
    return profile_columns(load(spark, tables, "census_people"))


OCCUPATION_INDEX_SQL = f"""
SELECT occupation, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, occupation) - 1 AS INTEGER) AS "index",
       occupation AS restored
FROM (SELECT trim(occupation, {WS_SQL}) AS occupation, count(*) AS n_rows FROM census_people
      WHERE occupation IS NOT NULL GROUP BY 1)
"""


def census_occupation_index(spark: SparkSession, tables: str) -> DataFrame:
    """Occupations indexed most frequent first (ties by value), and mapped back.

    A ``StringIndexer`` learns the label order; ``IndexToString`` restores the names
    from the fitted labels. Both run as projections over the (occupation, count) table.
    """
    p = load(spark, tables, "census_people").select(ws_trim(F.col("occupation")).alias("occupation"))
    p = p.filter(F.col("occupation").isNotNull())
    counts = p.groupBy("occupation").agg(F.count(F.lit(1)).alias("n_rows"))
    model = StringIndexer(inputCol="occupation", outputCol="_idx", stringOrderType="frequencyDesc").fit(p)
    indexed = model.transform(counts)
    restored = IndexToString(inputCol="_idx", outputCol="restored", labels=model.labels).transform(indexed)
    return restored.select("occupation", "n_rows", F.col("_idx").cast("int").alias("index"), "restored")


GOVERNMENT_WORKERS_SQL = f"""
SELECT DISTINCT person_id, trim(workclass, {WS_SQL}) AS workclass FROM census_people
WHERE trim(workclass, {WS_SQL}) IN ('Federal-gov', 'Local-gov', 'State-gov')
"""

GOVERNMENT_CLASSES = ("Federal-gov", "Local-gov", "State-gov")


def government_workers(spark: SparkSession, tables: str) -> DataFrame:
    """Responses whose trimmed work class is a government class (copies once)."""
    p = load(spark, tables, "census_people").select("person_id", ws_trim(F.col("workclass")).alias("workclass"))
    return where_in(p, "workclass", GOVERNMENT_CLASSES).distinct()


CENSUS_CREDIT_ZIP_SQL = """
WITH a AS (SELECT person_id, row_number() OVER (ORDER BY person_id) - 1 AS position
           FROM (SELECT DISTINCT person_id FROM census_people)),
     b AS (SELECT account_id, row_number() OVER (ORDER BY account_id) - 1 AS position FROM credit_accounts)
SELECT a.position, person_id, account_id FROM a JOIN b USING (position)
"""


def census_credit_zip(spark: SparkSession, tables: str) -> DataFrame:
    """Pair census respondents and credit accounts by position in id order."""
    people = load(spark, tables, "census_people").select("person_id").distinct()
    accounts = load(spark, tables, "credit_accounts").select("account_id")
    return zip_rows(people, accounts, ["person_id"], ["account_id"]).select("position", "person_id", "account_id")


CENSUS_CSV_NAMES = ["person_id", "age", "workclass", "fnlwgt", "education", "education-num", "marital-status",
                    "occupation", "relationship", "race", "sex", "capital-gain", "capital-loss", "hours-per-week",
                    "native-country", "label"]


def census_csv_schema_from(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a headerless census CSV with inferred types, give the columns their names
    (hyphens kept) and report the schema: position, name, data type, nullability."""
    df = read_csv(spark, csv_path, header=False, names=CENSUS_CSV_NAMES)
    return describe_schema(df)

"""Very long sample lines, pay rules and runs of separators."""

import pytest
from pyspark.sql import functions as F

from tablekit.functions.text import NONWORD_RUN, PUNCT_CHAR, java_split
from tablekit.operators.reports import extract_deductions


def test_a_rule_of_many_deductions(spark):
    # Made-up pay rules.
    parts = ", ".join(f"federal tax {i} percent" for i in range(10_000))
    rules = [(1, "biweekly { " + parts + " }"), (2, "biweekly { " + parts + ", }")]
    found = extract_deductions(spark.createDataFrame(rules, "emp_id int, rule string"), "rule", ["emp_id"])
    assert {tuple(r) for r in found.groupBy("emp_id").count().collect()} == {(1, 10_000)}


@pytest.mark.parametrize("sep", [NONWORD_RUN, PUNCT_CHAR, " *, *"])
def test_a_line_that_ends_in_many_separators(spark, sep):
    many = "," * 20_000
    lines = [(1, "a,b" + many), (2, many), (3, ",a"), (4, ""), (5, None)]
    split = spark.createDataFrame(lines, "id int, line string").select("id", java_split(F.col("line"), sep))
    assert dict(split.collect()) == {1: ["a", "b"], 2: [], 3: ["", "a"], 4: [""], 5: None}

"""Operator-level checks on small made-up tables, including odd rows."""

from decimal import Decimal

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from tablekit.operators import features as FE
from tablekit.operators import relational as R
from tablekit.operators import sequences as S
from tablekit.operators.reports import staged_payroll, weekly_payroll


def test_expand_and_map_present(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (0,), (None,)], "n int")
    got = [r["slot"] for r in R.expand(df, F.col("n"), "slot").orderBy("n", "slot").collect()]
    assert got == [1, 1, 2, 1, 2, 3]
    df2 = spark.createDataFrame([(10,), (None,), (20,)], "n int")
    assert sorted(r["d"] for r in R.map_present(df2, F.col("n"), lambda c: c * 2, "d").collect()) == [20, 40]


def test_records(spark):
    # Made-up shelf records.
    df = spark.createDataFrame([({"shelf": "north", "keeper": "Ida", "opened": "2011"},),
                                ({"shelf": "south", "opened": "2004"},), ({"keeper": "Bo"},)],
                               "record map<string,string>")
    assert R.where_records(df, "record", "shelf", "NE", "north").count() == 1
    assert R.where_records(df, "record", "opened", "EQ", "2004").count() == 1
    assert R.project_records(df, "record", ["opened"], "p").count() == 2
    assert R.project_records(df, "record", "all", "p").count() == 3


def test_pay_examples(spark):
    df = spark.createDataFrame([(100000.0,)], "salary double")
    net = staged_payroll(df, "salary", [("retirement", 0.10), ("insurance", 200.0), ("tax", 0.25), ("final", 0.05)]).first()["net"]
    assert round(net, 2) == 2446.10
    wk = spark.createDataFrame([(200000.0, 0.25, 100.0)], "salary double, rate double, weekly_insurance double")
    assert round(weekly_payroll(wk).first()["weekly_net"], 2) == 2784.62


def test_feature_examples(spark):
    df = spark.createDataFrame([(i, k) for i, k in enumerate(["oak", "elm", "oak", "fir", "elm", "oak"])], "id int, category string")
    out, model = FE.index_strings(df, "category")
    assert model.labels == ["oak", "elm", "fir"]
    back = FE.restore_labels(out, "category_index", model.labels).select("category", "category_index_label").collect()
    assert all(r[0] == r[1] for r in back)
    v = spark.createDataFrame([(Vectors.dense([1.0, 2.0, 3.0, 4.0, 5.0]),)], ["features"])
    n = FE.normalize(v, "features").first()["normalized"].toArray()
    assert abs(sum(x * x for x in n) - 1) < 1e-12
    h = spark.createDataFrame([(i, x) for i, x in enumerate([18.0, 19.0, 8.0, 5.0, 2.2])], "id int, hour double")
    got = [r["bucket"] for r in FE.quantile_bins(h, "hour", 3).orderBy("id").collect()]
    assert got == [2, 2, 1, 1, 0]


def test_global_sequences(spark):
    df = spark.createDataFrame([(i,) for i in [5, 1, 4, 2, 3]], "n int")
    pairs = S.adjacent_pairs(df.withColumn("k", F.lit(1)), ["k"], "n", F.col("n"), "next").orderBy("n").collect()
    assert [(r["n"], r["next"]) for r in pairs] == [(1, 2), (2, 3), (3, 4), (4, 5), (5, None)]
    z = S.zip_rows(df, spark.createDataFrame([(10,), (30,), (20,)], "m int"), ["n"], ["m"]).orderBy("position").collect()
    assert [(r["n"], r["m"]) for r in z] == [(1, 10), (2, 20), (3, 30)]


def test_relational_basics(spark):
    df = spark.createDataFrame([(1, "a", "2"), (2, "b", None), (3, "", "5")], "id int, name string, n string")
    assert R.project(df, slice(0, 2)).columns == ["id", "name"]
    assert R.rename(df, {"n": "n-value"}).columns == ["id", "name", "n-value"]
    cast = R.cast_columns(df, {"n": "int"})
    assert cast.columns == ["id", "name", "n"] and cast.schema["n"].dataType.simpleString() == "int"
    assert [r["name"] for r in R.describe_schema(df).collect()] == ["id", "name", "n"]
    assert R.where_op(df, "id", ">=", 2).count() == 2
    assert R.where_in(df, "name", ["a", "b"]).count() == 2
    assert R.where_missing(df, "name").count() == 1 and R.where_missing(df, "n").count() == 1
    assert R.where_text(df, "name", starts="a").count() == 1


def test_sets_and_sorts(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    assert S.append(a, b).count() == 4 and S.union_distinct(a, b).count() == 3
    assert [r["x"] for r in S.sort_by(S.append(a, b), -F.col("x")).collect()] == [3, 2, 2, 1]
    assert [r["x"] for r in S.head(S.append(a, b), 2, ["x"]).collect()] == [1, 2]
    assert [r["x"] for r in S.head_distinct(S.append(a, b), 2, ["x"]).collect()] == [1, 2]


def test_catalog_values_keep_line_ends(spark):
    from tablekit.operators.text import extract_records
    lines = ["Book: title=T,\n author=A\r", "Book: title=,  author=A", "Book: title=T,author=A", "Magazine: title=M, issue=", "Magazine: title=M,\tissue=3 "]
    got = extract_records(spark.createDataFrame([(x,) for x in lines], "line string"), "line",
                          {"book": ("Book", "title", "author"), "magazine": ("Magazine", "title", "issue")}).collect()
    assert [(r.kind, r.title, r.author, r.issue) for r in got] == [
        ("book", "T", "A\r", None), *[("unknown", None, None, None)] * 3, ("magazine", "M", None, "3 ")]

from tablekit.plans import customers
from tests.oracle import assert_same


def test_customer_segment_counts(spark, tables):
    assert_same(customers.customer_segment_counts(spark, tables), tables, customers.SEGMENT_COUNTS_SQL)


def test_order_sales_tax(spark, tables):
    assert_same(customers.order_sales_tax(spark, tables), tables, customers.ORDER_SALES_TAX_SQL)


def test_register_function_in_sql(spark):
    import pandas as pd

    from tablekit.functions.udf import register_function

    def shout(s: pd.Series) -> pd.Series:
        return s.str.upper() + "!"

    register_function(spark, "shout", shout, "string")
    got = spark.sql("SELECT shout(x) AS y FROM VALUES ('a'), ('bc') AS t(x)").collect()
    assert sorted(r["y"] for r in got) == ["A!", "BC!"]

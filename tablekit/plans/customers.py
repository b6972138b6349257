"""Customer and order queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.aggregates import value_counts, value_profile
from tablekit.operators.relational import where_op
from tablekit.operators.reports import sales_tax
from tablekit.sources.tables import load

SEGMENT_COUNTS_SQL = """
SELECT c_mktsegment, n_customers,
       CAST(row_number() OVER (ORDER BY n_customers DESC, c_mktsegment ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT c_mktsegment, count(*) AS n_customers FROM customer WHERE c_acctbal > 5000 GROUP BY c_mktsegment)
"""


def customer_segment_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Customers with a balance over 5,000 per market segment, largest segment first.

    The filter reaches the parquet scan; the count is partially aggregated before the
    shuffle, and the ranking window sees one row per segment.
    """
    rich = where_op(load(spark, tables, "customer"), "c_acctbal", ">", 5000)
    out = value_counts(rich, "c_mktsegment", name="c_mktsegment", count_name="n_customers")
    return out.select("c_mktsegment", "n_customers", F.col("rank").cast("int"))


ORDER_SALES_TAX_SQL = """
SELECT o_orderkey, o_totalprice AS amount,
       strftime(o_orderdate, '%m-%d') IN ('07-04', '11-29') AS holiday,
       CASE WHEN strftime(o_orderdate, '%m-%d') IN ('07-04', '11-29') THEN 0.0
            ELSE o_totalprice * (0.05 + 0.0) END AS tax
FROM orders
"""


def order_sales_tax(spark: SparkSession, tables: str) -> DataFrame:
    """Sales tax per order at a 5% base rate plus the store extra (0 for every store),
    with no tax on the tax-holiday dates."""
    orders = load(spark, tables, "orders").select("o_orderkey", F.col("o_totalprice").alias("amount"),
                                                   F.col("o_orderdate").alias("date"))
    return sales_tax(orders, base_rate=0.05, holidays=("07-04", "11-29")).select("o_orderkey", "amount", "holiday", "tax")


#: Days in a mean month.
MONTH = 365.25 / 12

ORDER_MONTHS_SQL = f"""
WITH o AS (SELECT o_custkey, CAST(o_orderdate AS DATE) AS day FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT o_custkey, min(day) AS first, CAST(floor((max(day) - min(day)) / {MONTH}) AS BIGINT) AS last FROM o GROUP BY o_custkey),
s AS (SELECT o_custkey, first, unnest(range(0, last + 1)) AS period FROM f)
SELECT s.o_custkey, s.period, CAST(s.period * {MONTH} AS DOUBLE) AS from_day, count(o.day) AS n_orders
FROM s LEFT JOIN o ON o.o_custkey = s.o_custkey AND o.day - s.first >= s.period * {MONTH} AND o.day - s.first < (s.period + 1) * {MONTH}
GROUP BY s.o_custkey, s.period
"""


def customer_order_months(spark: SparkSession, tables: str) -> DataFrame:
    """Orders per customer and mean month since the first order, months without orders included.

    Orders are counted per day first, so a customer with very many orders is few rows from then on.
    """
    orders = load(spark, tables, "orders").select("o_custkey", F.to_date("o_orderdate").alias("day")).dropna()
    days = orders.groupBy("o_custkey", "day").agg(F.count(F.lit(1)).alias("n"))
    since = F.datediff("day", F.min("day").over(Window.partitionBy("o_custkey")))
    counts = (days.select("o_custkey", F.floor(since / F.lit(MONTH)).alias("period"), "n")
              .groupBy("o_custkey", "period").agg(F.sum("n").alias("n")))
    by_period = F.map_from_entries(F.collect_list(F.struct("period", "n")))
    series = counts.groupBy("o_custkey").agg(by_period.alias("found"), F.max("period").alias("last")).select(
        "o_custkey", "found", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("period"))
    return series.select("o_custkey", "period", (F.col("period") * F.lit(MONTH)).alias("from_day"),
                         F.coalesce(F.try_element_at("found", F.col("period")), F.lit(0)).alias("n_orders"))


ORDER_LINE_COLUMNS = ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount",
                      "l_tax", "l_returnflag", "l_linestatus", "l_shipdate")
ORDER_LINE_VALUES_SQL = ("WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM lineitem" for c in ORDER_LINE_COLUMNS) + """),
c AS (SELECT "column", value, count(*) AS n FROM v GROUP BY ALL)
SELECT "column", value, n, rank() OVER (PARTITION BY "column" ORDER BY n DESC) AS rank FROM c""")


def order_line_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How often each value of every order-line column occurs, with its rank in the column."""
    return value_profile(load(spark, tables, "lineitem"))

"""Deterministic queries give the same rows however their input files are split."""

import os

import pytest

from tablekit.plans import bike, census, text

QUERIES = [
    (text.line_positions, ["text_lines"]),
    (text.line_successor_pairs, ["text_lines"]),
    (census.census_credit_zip, ["census_people", "credit_accounts"]),
    (bike.temperature_buckets, ["bike_hours"]),
]


@pytest.fixture(scope="module")
def split_tables(spark, tables, tmp_path_factory):
    """The same tables rewritten as many small, shuffled files."""
    out = str(tmp_path_factory.mktemp("split"))
    for name in {t for _, ts in QUERIES for t in ts}:
        spark.read.parquet(os.path.join(tables, f"{name}.parquet")).repartition(13) \
            .write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.mark.parametrize("query,_", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_same_rows_after_repartition(spark, tables, split_tables, query, _):
    a = query(spark, tables)
    b = query(spark, split_tables)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_global_index_with_many_partitions(spark):
    from tablekit.operators.sequences import with_index
    df = spark.range(0, 5000).selectExpr("id * 7 % 5003 as k")
    idx = with_index(df, ["k"], num_partitions=17).collect()
    got = sorted((r["k"], r["position"]) for r in idx)
    assert [p for _, p in got] == list(range(5000))


def test_blocked_scans_match_plain_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from tablekit.operators.sequences import adjacent_pairs, last_before, later_min
    # made-up keyed events for the test: one hot key holding most rows
    df = spark.range(0, 3000).selectExpr("id as seq", "case when id % 5 = 0 then id % 7 else 42 end as key",
                                         "case when id % 3 = 0 then cast(id as string) end as v",
                                         "(id * 7919) % 1000 as t")
    got = last_before(df, ["key"], "seq", F.col("v"), "prev", block_size=64)
    want = df.withColumn("prev", F.last("v", ignorenulls=True).over(
        Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
    assert got.exceptAll(want.select(got.columns)).count() == 0
    got = adjacent_pairs(df, ["key"], "seq", F.col("seq"), "nxt", block_size=64)
    want = df.withColumn("nxt", F.lead("seq").over(Window.partitionBy("key").orderBy("seq")))
    assert got.exceptAll(want.select(got.columns)).count() == 0
    got = later_min(df, "seq", "t", "m", block_size=64)
    want = df.withColumn("m", F.min("t").over(Window.orderBy("seq").rowsBetween(1, Window.unboundedFollowing)))
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_only_large_keys_are_divided_into_blocks(spark):
    from pyspark.sql import functions as F
    from tablekit.operators.sequences import adjacent_pairs, large_key
    # made-up keyed events for the test: one large key, many small ones, some rows without key or order
    df = spark.range(0, 6000).selectExpr("case when id % 500 = 1 then null when id % 4 = 0 then -1 else id * 7919 % 1500 end as key",
                                         "case when id % 97 > 0 then id end as seq", "id as v").filter("seq is not null or v % 2 = 0")
    large = large_key(df, "key")
    assert df.filter("key = -1").filter(~large).count() == 0
    assert df.filter(large).select("key").distinct().count() <= 100
    got = adjacent_pairs(df.filter("seq is not null"), ["key"], "seq", F.col("v"), "nxt", 64, large)
    want = adjacent_pairs(df.filter("seq is not null"), ["key"], "seq", F.col("v"), "nxt", 64)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    unordered = adjacent_pairs(df, ["key"], "seq", F.col("seq"), "nxt", 64, large).filter("seq is null")
    assert unordered.count() > 0 and unordered.filter("nxt is not null").count() == 0
    nothing = df.limit(0)
    assert adjacent_pairs(nothing, ["key"], "seq", F.col("v"), "nxt", 64, large_key(nothing, "key")).count() == 0

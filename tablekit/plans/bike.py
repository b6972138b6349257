"""Hourly bike rentals: baselines, feature vectors, calendar flags, station folds, bins."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.keys import is_test

from tablekit.operators.aggregates import fold, strict_sum
from tablekit.operators.columns import calendar_flags
from tablekit.operators.features import exact_quantile_bins
from tablekit.operators.evaluate import regression_metrics
from tablekit.operators.models import fit_forest_regressor, fit_gbt_regressor, fit_tree_regressor
from tablekit.session import fresh_dir, reliable_checkpoint
from tablekit.sources.tables import load

BIKE_FEATURES = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit", "temp", "atemp",
                 "hum", "windspeed"]


def distinct_hours(spark: SparkSession, tables: str, cols=None) -> DataFrame:
    """bike_hours with repeated instants (identical copies) counted once, keeping
    ``cols`` (which must include instant; all columns by default)."""
    t = load(spark, tables, "bike_hours")
    return (t.select(*cols) if cols else t).distinct()


def complete_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct hours with all twelve features present; label = cnt as double."""
    return (distinct_hours(spark, tables).na.drop(subset=BIKE_FEATURES)
            .withColumn("label", F.col("cnt").cast("double")))


BASELINE_SQL = """
WITH d AS (SELECT DISTINCT ON (instant) * FROM bike_hours),
p AS (SELECT cnt, avg(cnt) OVER (PARTITION BY hr) AS pred, avg(cnt) OVER () AS m FROM d)
SELECT count(*) AS n, sqrt(avg((cnt - pred) ^ 2)) AS rmse,
       1 - sum((cnt - pred) ^ 2) / sum((cnt - m) ^ 2) AS r2, avg(abs(cnt - pred)) AS mae FROM p
"""


def bike_baseline_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """RMSE, R squared and MAE of predicting each hour's rentals by its hour-of-day mean.

    The 24 hour means are a table of bounded size and are broadcast; the overall mean is
    one number taken from a first aggregate.
    """
    d = distinct_hours(spark, tables, ("instant", "hr", "cnt")).select("hr", F.col("cnt").cast("double").alias("cnt"))
    means = d.groupBy("hr").agg(F.avg("cnt").alias("pred"))
    overall = d.agg(F.avg("cnt")).first()[0]
    j = d.join(means, "hr")
    res = F.col("cnt") - F.col("pred")
    return j.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(res * res)).alias("rmse"),
                 (F.lit(1.0) - F.sum(res * res) / F.sum((F.col("cnt") - F.lit(overall)) ** 2)).alias("r2"),
                 F.avg(F.abs(res)).alias("mae"))


FEATURE_VECTORS_SQL = """
SELECT DISTINCT ON (instant) instant,
       [season, yr, mnth, hr, holiday, weekday, workingday, weathersit, temp, atemp, hum, windspeed]::DOUBLE[] AS features,
       CAST(cnt AS DOUBLE) AS label
FROM bike_hours WHERE hum IS NOT NULL AND windspeed IS NOT NULL AND temp IS NOT NULL AND atemp IS NOT NULL
  AND season IS NOT NULL AND yr IS NOT NULL AND mnth IS NOT NULL AND hr IS NOT NULL AND holiday IS NOT NULL
  AND weekday IS NOT NULL AND workingday IS NOT NULL AND weathersit IS NOT NULL
"""


def bike_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The twelve features assembled into one vector per hour record."""
    hours = complete_hours(spark, tables)
    vec = VectorAssembler(inputCols=BIKE_FEATURES, outputCol="_vec").transform(hours)
    return vec.select("instant", vector_to_array("_vec").alias("features"), "label")


CALENDAR_SQL = """
SELECT DISTINCT dteday, dayname(dteday) AS day_name, dayofweek(dteday) NOT IN (0, 6) AS is_working_day,
       dayofweek(dteday) = 5 AND day(dteday) = 13 AS is_friday_13
FROM bike_hours
"""


def rental_calendar_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Day name, working day and Friday-the-13th per distinct rental date."""
    dates = load(spark, tables, "bike_hours").select("dteday").distinct()
    return calendar_flags(dates, "dteday").select("dteday", "day_name", "is_working_day", "is_friday_13")


RIDER_TOTALS_SQL = """
SELECT station_id, CAST(coalesce(sum(casual), 0) AS BIGINT) AS casual_total,
       CAST(coalesce(sum(registered), 0) AS BIGINT) AS registered_total, count(*) AS hours
FROM (SELECT DISTINCT ON (instant) * FROM bike_hours) GROUP BY station_id
"""


def station_rider_totals(spark: SparkSession, tables: str) -> DataFrame:
    """(casual, registered) summed element-wise per station from the seed (0, 0)."""
    d = distinct_hours(spark, tables, ("instant", "station_id", "casual", "registered")) \
        .withColumn("casual", F.col("casual").cast("long")) \
        .withColumn("registered", F.col("registered").cast("long"))
    sums = fold(d, ["station_id"], ["casual", "registered"], "sum", seed=(0, 0), names=["casual_total", "registered_total"],
                extra=[F.count(F.lit(1)).alias("hours")])
    return sums.select("station_id", F.col("casual_total").cast("long"), F.col("registered_total").cast("long"), "hours")


STRICT_HUMIDITY_SQL = """
SELECT station_id, CASE WHEN count(hum) = count(*) THEN coalesce(sum(hum), 0) END AS hum_total,
       count(*) - count(hum) AS n_missing
FROM (SELECT DISTINCT ON (instant) * FROM bike_hours) GROUP BY station_id
"""


def station_strict_humidity(spark: SparkSession, tables: str) -> DataFrame:
    """Humidity summed per station, null when any reading is missing."""
    return strict_sum(distinct_hours(spark, tables, ("instant", "station_id", "hum")), ["station_id"], "hum", "hum_total")


TEMPERATURE_BUCKETS_SQL = """
WITH d AS (SELECT DISTINCT ON (instant) instant, temp FROM bike_hours),
v AS (SELECT temp, row_number() OVER (ORDER BY temp) AS r, count(*) OVER () AS n FROM d WHERE temp IS NOT NULL),
s AS (SELECT DISTINCT temp AS s FROM v WHERE r = (n + 2) // 3 OR r = (2 * n + 2) // 3)
SELECT instant, temp, CASE WHEN temp IS NULL THEN NULL ELSE CAST((SELECT count(*) FROM s WHERE s <= temp) AS INTEGER) END AS bucket FROM d
"""


def temperature_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Three equal-frequency temperature buckets with exact discrete split points."""
    d = distinct_hours(spark, tables, ("instant", "temp"))
    return exact_quantile_bins(d, "temp", 3, name="bucket")


def _bike_split(spark, tables):
    data = reliable_checkpoint(complete_hours(spark, tables))
    return data.filter(~is_test("instant", 70)), data.filter(is_test("instant", 70))


def _regress(spark, tables, regressor, max_categories=None, name="bike"):
    train, test = _bike_split(spark, tables)
    stages = [VectorAssembler(inputCols=BIKE_FEATURES, outputCol="raw_features" if max_categories else "features")]
    if max_categories:
        stages.append(VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=max_categories,
                                    handleInvalid="keep"))
    model = Pipeline(stages=stages + [regressor]).fit(train)
    pred = reliable_checkpoint(model.transform(test).select("instant", F.col("label").alias("cnt"), "prediction"))
    m = regression_metrics(pred, "cnt", "prediction")
    spark.createDataFrame([(m["n"], m["rmse"], m["r2"], m["mae"])], "n long, rmse double, r2 double, mae double") \
        .write.parquet(fresh_dir(spark, f"{name}_metrics"))
    return pred


def bike_demand_regression(spark: SparkSession, tables: str) -> DataFrame:
    """30-round boosted regression trees (features with at most 24 training values are
    categorical); held-out predictions, with RMSE written beside."""
    return _regress(spark, tables, fit_gbt_regressor(30, maxBins=32), 24, "bike_gbt")


def bike_tree_regressor(spark: SparkSession, tables: str) -> DataFrame:
    """One regression tree (depth 5, 32 bins); held-out predictions."""
    return _regress(spark, tables, fit_tree_regressor(5, 32), None, "bike_tree")


def bike_forest_regressor(spark: SparkSession, tables: str) -> DataFrame:
    """A random forest of 20 regression trees of depth 5; held-out predictions."""
    return _regress(spark, tables, fit_forest_regressor(20, 5), None, "bike_forest")


FEATURE_CORRELATIONS_SQL = "WITH d AS (SELECT DISTINCT ON (instant) * FROM bike_hours), p AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST({a} AS DOUBLE) AS a, CAST({b} AS DOUBLE) AS b FROM d"
    for a, b in combinations([*BIKE_FEATURES, "cnt"], 2)) + """),
v AS (SELECT column_a, column_b, a, b, a IS NOT NULL AND NOT isnan(a) AND b IS NOT NULL AND NOT isnan(b) AS ok FROM p)
SELECT column_a, column_b, count(*) FILTER (WHERE ok) AS n,
       CASE WHEN min(a) FILTER (WHERE ok) < max(a) FILTER (WHERE ok) AND min(b) FILTER (WHERE ok) < max(b) FILTER (WHERE ok)
            THEN corr(a, b) FILTER (WHERE ok) END AS correlation
FROM v GROUP BY column_a, column_b"""


def bike_feature_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson's correlation of every pair of feature columns and the rental count, over the hours that have both."""
    columns = [*BIKE_FEATURES, "cnt"]
    hours = load(spark, tables, "bike_hours").select("instant", *columns).distinct()
    value = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.when(value[b].isNotNull(), value[a]).alias("a"),
                 F.when(value[a].isNotNull(), value[b]).alias("b")) for a, b in combinations(columns, 2)]))
    spread = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    r = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return hours.select(pairs.alias("p")).select("p.*").groupBy("column_a", "column_b").agg(
        F.count("a").alias("n"), F.when(spread, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))

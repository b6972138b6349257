"""Training files for other learning tools."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.relational import cast_columns, project
from tablekit.plans.credit import LABEL
from tablekit.session import fresh_dir
from tablekit.sources.libsvm import read_libsvm
from tablekit.sources.tables import load


def libsvm_line(label: Column, features: Column) -> Column:
    """``LABEL INDEX:VALUE ...`` from an array of finite numbers, indices from 1, zeros left out."""
    pairs = F.transform(features, lambda x, i: F.when(x != 0, F.concat_ws(":", i + 1, x)))
    return F.concat_ws(" ", label, F.array_compact(pairs))


def credit_training_export(spark: SparkSession, tables: str) -> DataFrame:
    """``label, features`` of all usable accounts by way of LIBSVM files.

    The features are the table's columns between the id and the label, chosen by position. Accounts with a
    missing or non-finite one are left out and reported beside the files.
    """
    accounts = load(spark, tables, "credit_accounts")
    names = project(accounts, slice(1, 24)).columns
    numbers = cast_columns(project(accounts, ["account_id", *names, LABEL]), dict.fromkeys([*names, LABEL], "double"))
    rows = numbers.select("account_id", F.col(LABEL).alias("label"), F.array(*names).alias("features"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf)
    usable = F.forall("features", finite) & F.coalesce(finite(F.col("label")), F.lit(False))
    path = fresh_dir(spark, "credit_training")
    rows.filter(usable).select(libsvm_line(F.col("label"), F.col("features"))).write.text(path)
    rows.filter(~usable).select("account_id").write.parquet(fresh_dir(spark, "credit_unusable"))
    return read_libsvm(spark, path, len(names)).select("label", vector_to_array("features").alias("features"))


_FEATURES = ["limit_bal", "sex", "education", "marriage", "age", *[f"pay_{i}" for i in (0, 2, 3, 4, 5, 6)],
             *[f"bill_amt{i}" for i in range(1, 7)], *[f"pay_amt{i}" for i in range(1, 7)]]
TRAINING_EXPORT_SQL = f"""
SELECT CAST({LABEL} AS DOUBLE) AS label, [{", ".join(f"CAST({c} AS DOUBLE) + 0" for c in _FEATURES)}] AS features
FROM credit_accounts WHERE {" AND ".join(f"isfinite(CAST({c} AS DOUBLE))" for c in [*_FEATURES, LABEL])}
"""

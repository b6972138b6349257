"""Registering user functions for SQL.

Built-in expressions are preferred everywhere in the library; this is only for code a
user brings. Functions are registered as Arrow-batched pandas UDFs, never row-at-a-time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf


def register_function(spark: SparkSession, name: str, fn: Callable[..., pd.Series], return_type: str):
    """Register ``fn`` (taking and returning pandas Series, one or two arguments) under
    ``name`` for SQL and return the UDF for DataFrame use."""
    udf = pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf

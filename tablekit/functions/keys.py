"""Deterministic, partitioning-independent row splits.

``randomSplit`` depends on partition layout, so held-out rows are chosen by a hash of
the row key instead: the first 8 hex digits of MD5('11:' + key) read as an unsigned
number, taken modulo 100.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SALT = "11:"


def split_hash(key) -> Column:
    """Unsigned 32-bit hash of the key's decimal text (0 .. 2**32-1) as a bigint."""
    digest = F.md5(F.concat(F.lit(SPLIT_SALT), F.col(key).cast("string") if isinstance(key, str) else key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def split_bucket(key) -> Column:
    """The key's bucket in 0..99."""
    return split_hash(key) % 100


def is_test(key, train_percent: int) -> Column:
    """True for held-out rows: bucket >= train_percent."""
    return split_bucket(key) >= train_percent


def split_hash_sql(key_sql: str) -> str:
    """The same hash written for DuckDB, for reference queries."""
    return (f"CAST(('0x' || substr(md5('{SPLIT_SALT}' || CAST({key_sql} AS VARCHAR)), 1, 8)) AS BIGINT)")

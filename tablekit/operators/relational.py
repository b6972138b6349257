"""Projections, renames, filters, predicates, case labelling and generators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_OPS = {
    "=": lambda c, v: c == v, "==": lambda c, v: c == v, "!=": lambda c, v: c != v, "<>": lambda c, v: c != v,
    "<": lambda c, v: c < v, "<=": lambda c, v: c <= v, ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
}


def project(df: DataFrame, names_or_slice) -> DataFrame:
    """Columns by name, or by a half-open position range ``slice(a, b)``."""
    if isinstance(names_or_slice, slice):
        return df.select(*df.columns[names_or_slice])
    return df.select(*names_or_slice)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Bulk rename; new names may contain hyphens."""
    return df.withColumnsRenamed(dict(mapping))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; each cast column moves to the end under its own name."""
    keep = [c for c in df.columns if c not in types]
    return df.select(*keep, *[F.col(c).cast(t).alias(c) for c, t in types.items()])


def describe_schema(df: DataFrame) -> DataFrame:
    """Position, name, type and nullability of every column, as a table."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, name string, data_type string, nullable boolean")


def where_op(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Filter on one comparison; the predicate is pushed into the scan when possible."""
    if op not in _OPS:
        raise ValueError(f"unsupported operator {op!r}")
    return df.filter(_OPS[op](F.col(col), F.lit(value)))


def where_in(df: DataFrame, col: Column | str, values: Sequence) -> DataFrame:
    """Membership in a non-empty list."""
    if not values:
        raise ValueError("values must not be empty")
    c = F.col(col) if isinstance(col, str) else col
    return df.filter(c.isin(list(values)))


def is_missing(df: DataFrame, col: str, trim: bool = False) -> Column:
    """Null, or (text columns only) empty -- comparing numbers with '' fails under ANSI."""
    c = F.col(col)
    if isinstance(df.schema[col].dataType, StringType):
        v = F.regexp_replace(c, "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+\\z", "") if trim else c
        return c.isNull() | (v == "")
    return c.isNull()


def where_missing(df: DataFrame, col: str, trim: bool = False) -> DataFrame:
    """Rows whose value is null or an empty string."""
    return df.filter(is_missing(df, col, trim))


def text_test(col: Column, starts: str | None = None, contains: str | None = None,
              not_ends: str | None = None) -> Column:
    """Starts-with AND contains AND NOT ends-with, exact and case-sensitive."""
    cond = F.lit(True)
    if starts is not None:
        cond = cond & col.startswith(starts)
    if contains is not None:
        cond = cond & col.contains(contains)
    if not_ends is not None:
        cond = cond & ~col.endswith(not_ends)
    return cond


def where_text(df: DataFrame, col: str, starts=None, contains=None, not_ends=None) -> DataFrame:
    """Filter by combined text tests."""
    return df.filter(text_test(F.col(col), starts, contains, not_ends))


def project_records(df: DataFrame, col: str, fields: Sequence[str] | str, name: str = "record") -> DataFrame:
    """Keep the named keys of each map record and drop records left with none.

    ``"all"`` keeps every key (the identity on non-empty records); unknown field names
    are simply never present.
    """
    if fields == "all":
        rec = F.col(col)
    else:
        keep = F.array(*[F.lit(f) for f in fields])
        rec = F.map_filter(F.col(col), lambda k, v: F.array_contains(keep, k))
    return df.withColumn(name, rec).filter(F.size(name) > 0)


def record_test(col: str, field: str, op: str, value: str) -> Column:
    """``EQ``/``NE`` on one key of a map record; a record without the key fails both."""
    has = F.map_contains_key(F.col(col), field)
    v = F.col(col)[field]
    if op == "EQ":
        return has & v.eqNullSafe(F.lit(value))
    if op == "NE":
        return has & ~v.eqNullSafe(F.lit(value))
    raise ValueError(f"unsupported record operator {op!r}")


def where_records(df: DataFrame, col: str, field: str, op: str, value: str) -> DataFrame:
    """Select map records by a test on one key."""
    return df.filter(record_test(col, field, op, value))


def classify(cases: Sequence[tuple[Column, str]], default: str) -> Column:
    """First matching case wins; a comparison with null does not match."""
    expr = None
    for cond, label in cases:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(label)) if expr is None else expr.when(c, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def expand(df: DataFrame, count: Column, name: str = "slot", guard=None, start: int = 1) -> DataFrame:
    """Flat-map each row into ``start .. start+count-1``; empty ranges give no rows.

    ``guard`` is a function of the generated column that keeps a slot when true.
    """
    n = F.coalesce(count, F.lit(0))
    seq = F.when(n >= 1, F.sequence(F.lit(start), F.lit(start) + n - 1)).otherwise(F.array().cast("array<int>"))
    out = df.withColumn(name, F.explode(seq))
    return out.filter(guard(F.col(name))) if guard is not None else out


def map_present(df: DataFrame, col: Column, fn, name: str) -> DataFrame:
    """Drop absent or failed values and map the rest."""
    return df.withColumn("_tk_v", col).filter(F.col("_tk_v").isNotNull()).withColumn(name, fn(F.col("_tk_v"))).drop("_tk_v")

"""Text jobs: word counts with four tokenizer presets, line cleanup, key/value and
record extraction from lines, and file-level rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.text import (NONWORD_RUN, PUNCT_CHAR, WS_CLASS, WS_RUN, java_split, java_trim,
                                     split_nonempty)

WORD_COUNT_PRESETS = ("nonword", "whitespace", "trimmed", "punctuation")


def tokens(col: Column, preset: str) -> Column:
    """Token array of one line under a word-count preset.

    * ``nonword``: lower-case, split on runs of non-[A-Za-z0-9_] (Java split rules).
    * ``whitespace``: split on white-space runs, drop empty tokens, lower-case.
    * ``trimmed``: Java-trim, lower-case, split on white-space runs; a blank line is one
      empty token.
    * ``punctuation``: split at each single space, bracket, parenthesis, comma or period
      (Java split rules), case kept.
    """
    if preset == "nonword":
        return java_split(F.lower(col), NONWORD_RUN)
    if preset == "whitespace":
        return split_nonempty(F.lower(col), WS_RUN)
    if preset == "trimmed":
        t = F.lower(java_trim(col))
        return F.when(t == "", F.array(F.lit(""))).otherwise(F.split(t, WS_RUN, -1))
    if preset == "punctuation":
        return java_split(col, PUNCT_CHAR)
    raise ValueError(f"unknown preset {preset!r}")


def word_count(df: DataFrame, col: str, preset: str) -> DataFrame:
    """Occurrences of every token: explode, then a partially aggregated group count."""
    words = df.select(F.explode(tokens(F.col(col), preset)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def write_lines(df: DataFrame, path: str, fmt: str = "tuple") -> None:
    """Text sink of (word, n): ``(word,n)`` lines or ``word<TAB>n`` lines."""
    if fmt == "tuple":
        line = F.format_string("(%s,%d)", F.col("word"), F.col("n"))
    elif fmt == "tsv":
        line = F.concat_ws("\t", F.col("word"), F.col("n").cast("string"))
    else:
        raise ValueError(f"unknown format {fmt!r}")
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def is_blank(col: Column) -> Column:
    return col.rlike(f"^{WS_CLASS}*\\z")


def remove_blank_lines(df: DataFrame, col: str, compress: bool = True) -> DataFrame:
    """Drop white-space-only lines; optionally collapse white-space runs to one space
    without trimming."""
    out = df.filter(~is_blank(F.col(col)))
    if compress:
        out = out.withColumn(col, F.regexp_replace(F.col(col), WS_RUN, " "))
    return out


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WS_CLASS}+|{WS_CLASS}+\\z", "")


PROPERTY_PATTERN = "(?s)^([^=]+)=([^#].*)$"


def extract_properties(df: DataFrame, col: str) -> DataFrame:
    """``key = value`` lines to (key, value, is_error).

    Lines empty after leading white space, or then starting with '#', are skipped. A
    setting has '=' with a character before it and a non-'#' character right after it;
    the value stops at the first '#'. Keys and values are trimmed.
    """
    line = F.col(col)
    lead = F.regexp_replace(line, f"^{WS_CLASS}+", "")
    body = df.filter(~((lead == "") | lead.startswith("#")))
    ok = line.rlike(PROPERTY_PATTERN)
    key = _trim_ws(F.regexp_extract(line, PROPERTY_PATTERN, 1))
    rest = F.regexp_extract(line, PROPERTY_PATTERN, 2)
    value = _trim_ws(F.regexp_extract(rest, "(?s)^([^#]*)", 1))
    return body.select(*df.columns, F.when(ok, key).alias("key"), F.when(ok, value).alias("value"),
                       (~ok).alias("is_error"))


def extract_records(df: DataFrame, col: str, kinds: dict[str, tuple[str, str, str]]) -> DataFrame:
    """Read lines of the form ``label: first=..., second=...`` by kind; the first kind that fits wins.

    ``kinds`` maps a kind to its label and the names of its two fields. The first value ends at the
    first comma; white space must follow, and the second value takes the rest of the line as it
    is. Neither may be empty. Other lines are kept with kind ``unknown`` and null fields.
    """
    line, kind, values = F.col(col), F.lit(None).cast("string"), {}
    for name, (label, first, second) in reversed(kinds.items()):
        head = f"{label}: {first}="
        comma = F.locate(",", line, len(head) + 1)
        after = F.substring(line, comma + 1, F.length(line))
        rest = F.ltrim(after, F.lit(" \t\n\x0b\f\r"))
        fits = (line.startswith(head) & (comma > len(head) + 1) & (rest != after) & rest.startswith(f"{second}=")
                & (F.length(rest) > len(second) + 1))
        kind = F.when(fits, F.lit(name)).otherwise(kind)
        values.setdefault(first, []).append((name, F.substring(line, F.lit(len(head) + 1), comma - len(head) - 1)))
        values.setdefault(second, []).append((name, F.substring(rest, len(second) + 2, 1 << 30)))
    out = df.withColumn("kind", F.coalesce(kind, F.lit("unknown")))
    return out.withColumns({field: F.coalesce(*[F.when(F.col("kind") == name, value) for name, value in found])
                            for field, found in values.items()})


def line_counts(df: DataFrame, path: str = "path", line_no: str = "line_no", limit: int = 20) -> DataFrame:
    """Distinct lines per file and whether a file exceeds ``limit`` lines."""
    return (df.groupBy(path).agg(F.count_distinct(line_no).alias("n_lines"))
            .withColumn("over_limit", F.col("n_lines") > limit))

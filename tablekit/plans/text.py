"""Jobs over the lines of text files: word counts, cleanup, extraction, file rollups."""

from __future__ import annotations

from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import WS_RUN, split_nonempty
from tablekit.operators.aggregates import ordered_concat
from tablekit.operators.embeddings import mean_vectors, word_vectors
from tablekit.operators.reports import format_report, payroll_totals, read_payroll_records
from tablekit.operators.sequences import adjacent_pairs, auto_block_size, with_index
from tablekit.operators.text import (extract_properties, extract_records, line_counts, remove_blank_lines,
                                     word_count, write_lines)
from tablekit.operators.relational import where_text
from tablekit.session import fresh_dir, reliable_checkpoint
from tablekit.sources.tables import load


def distinct_lines(spark: SparkSession, tables: str, cols=("path", "line_no", "line")) -> DataFrame:
    """text_lines with repeated (path, line_no) rows -- identical copies -- counted once,
    keeping only ``cols`` (which must include path and line_no)."""
    return load(spark, tables, "text_lines").select(*cols).distinct()


DEDUP_SQL = "(SELECT DISTINCT path, line_no, line FROM text_lines)"


def _lower_sql(s: str) -> str:
    """Full Unicode lower-casing as Java does it: capital dotted I becomes i + combining dot."""
    return f"lower(replace({s}, chr(304), 'i' || chr(775)))"

WS_RE = r"[ \t\n\v\f\r]"


def _word_count_sql(tokens_sql: str) -> str:
    return f"SELECT word, count(*) AS n FROM (SELECT unnest({tokens_sql}) AS word FROM {DEDUP_SQL}) GROUP BY word"


def _java_split_sql(s: str, sep: str) -> str:
    stripped = f"regexp_replace({s}, '(?:{sep})+$', '')"
    return (f"CASE WHEN {s} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array({stripped}, '{sep}') END")


WORD_COUNT_NONWORD_SQL = _word_count_sql(_java_split_sql(_lower_sql("line"), "[^A-Za-z0-9_]+"))
WORD_COUNT_WHITESPACE_SQL = _word_count_sql(
    f"list_filter(regexp_split_to_array({_lower_sql('line')}, '{WS_RE}+'), lambda t: t <> '')")
_TRIMMED_LINE_SQL = "regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
WORD_COUNT_TRIMMED_SQL = _word_count_sql(
    f"CASE WHEN {_TRIMMED_LINE_SQL} = '' THEN [''] "
    f"ELSE regexp_split_to_array({_lower_sql(_TRIMMED_LINE_SQL)}, '{WS_RE}+') END")
WORD_COUNT_PUNCTUATION_SQL = _word_count_sql(_java_split_sql("line", r"[ \[\]\(\),\.]"))


def _counted(spark: SparkSession, tables: str, preset: str, fmt: str, name: str) -> DataFrame:
    counts = reliable_checkpoint(word_count(distinct_lines(spark, tables), "line", preset))
    write_lines(counts, fresh_dir(spark, name), fmt)
    return counts


def word_count_nonword(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-cased words split on runs of non-word characters; writes '(word,n)' lines."""
    return _counted(spark, tables, "nonword", "tuple", "word_count_nonword")


def word_count_whitespace(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-cased white-space tokens, empties dropped; writes 'word<TAB>n' lines."""
    return _counted(spark, tables, "whitespace", "tsv", "word_count_whitespace")


def word_count_trimmed(spark: SparkSession, tables: str) -> DataFrame:
    """Trimmed, lower-cased white-space tokens; a blank line is one empty word."""
    return _counted(spark, tables, "trimmed", "tsv", "word_count_trimmed")


def word_count_punctuation(spark: SparkSession, tables: str) -> DataFrame:
    """Case-kept tokens split at each space, bracket, parenthesis, comma or period."""
    return _counted(spark, tables, "punctuation", "tsv", "word_count_punctuation")


BLANK_LINE_REMOVAL_SQL = f"""
SELECT path, line_no, regexp_replace(line, '{WS_RE}+', ' ', 'g') AS line FROM {DEDUP_SQL}
WHERE NOT regexp_full_match(line, '{WS_RE}*')
"""


def blank_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Blank lines dropped; white-space runs inside the others collapsed to one space."""
    return remove_blank_lines(distinct_lines(spark, tables), "line", compress=True).select("path", "line_no", "line")


PROPERTIES_SQL = f"""
SELECT path, line_no,
  CASE WHEN ok THEN trim(regexp_extract(line, '^([^=]+)=', 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS key,
  CASE WHEN ok THEN trim(regexp_extract(regexp_extract(line, '^[^=]+=(.*)$', 1, 's'), '^([^#]*)', 1, 's'),
                         ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS value,
  NOT ok AS is_error
FROM (SELECT *, regexp_full_match(line, '^[^=]+=[^#].*$', 's') AS ok FROM {DEDUP_SQL}
      WHERE path LIKE '%.properties')
WHERE NOT (regexp_replace(line, '^{WS_RE}+', '') = '' OR starts_with(regexp_replace(line, '^{WS_RE}+', ''), '#'))
"""


def properties_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Settings files to trimmed keys and values; malformed lines flagged and quarantined."""
    lines = distinct_lines(spark, tables).filter(F.col("path").endswith(".properties"))
    out = reliable_checkpoint(extract_properties(lines, "line"))
    out.filter("is_error").select("path", "line_no", "line").write.parquet(fresh_dir(spark, "properties_quarantine"))
    return out.select("path", "line_no", "key", "value", "is_error")


_SPACES = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
CATALOG_SQL = f"""
WITH l AS (SELECT path, line_no, CASE WHEN starts_with(line, 'Book: title=') THEN 'book' WHEN starts_with(line, 'Magazine: title=')
             THEN 'magazine' END AS kind, line[strpos(line, '=') + 1:] AS body FROM {DEDUP_SQL} WHERE starts_with(path, 'catalog/')),
p AS (SELECT *, left(body, strpos(body, ',') - 1) AS title, body[strpos(body, ',') + 1:] AS after,
             ltrim(body[strpos(body, ',') + 1:], {_SPACES}) AS rest FROM l),
k AS (SELECT *, strpos(body, ',') > 1 AND rest <> after AND ((kind = 'book' AND starts_with(rest, 'author=') AND length(rest) > 7)
             OR (kind = 'magazine' AND starts_with(rest, 'issue=') AND length(rest) > 6)) AS ok FROM p)
SELECT path, line_no, CASE WHEN ok THEN kind ELSE 'unknown' END AS kind, CASE WHEN ok THEN title END AS title,
       CASE WHEN ok AND kind = 'book' THEN rest[8:] END AS author, CASE WHEN ok AND kind = 'magazine' THEN rest[7:] END AS issue
FROM k
"""


def catalog_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog lines read as books or magazines; lines of neither form stay as unknown."""
    lines = distinct_lines(spark, tables).filter(F.col("path").startswith("catalog/"))
    out = extract_records(lines, "line", {"book": ("Book", "title", "author"), "magazine": ("Magazine", "title", "issue")})
    return out.select("path", "line_no", "kind", "title", "author", "issue")


CATALOG_FILTER_SQL = f"""
SELECT path, line_no, line FROM {DEDUP_SQL}
WHERE starts_with(path, 'catalog/') AND starts_with(line, 'Book:') AND contains(line, 'author=')
  AND NOT ends_with(line, ' ')
"""


def catalog_text_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Catalog lines starting with 'Book:', containing 'author=', not ending with a space."""
    lines = distinct_lines(spark, tables).filter(F.col("path").startswith("catalog/"))
    return where_text(lines, "line", starts="Book:", contains="author=", not_ends=" ").select("path", "line_no", "line")


FILE_LINE_COUNTS_SQL = """
SELECT path, count(DISTINCT line_no) AS n_lines, count(DISTINCT line_no) > 20 AS over_limit FROM text_lines GROUP BY path
"""


def file_line_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct lines per file, flagged over the 20-line limit."""
    return line_counts(load(spark, tables, "text_lines"), limit=20)


WHOLE_FILE_TEXT_SQL = f"""
SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS text, count(*) AS n_lines FROM {DEDUP_SQL} GROUP BY path
"""


def whole_file_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each file's text rebuilt from its lines in order (one output value per file)."""
    lines = distinct_lines(spark, tables)
    out = ordered_concat(lines, ["path"], ["line_no"], F.col("line"), "\n", "text", block_on="line_no")
    return out.select("path", "text", F.col("n").alias("n_lines"))


SUCCESSOR_PAIRS_SQL = f"""
SELECT path, line_no, line, lead(line_no) OVER w AS next_line_no, lead(line) OVER w AS next_line
FROM {DEDUP_SQL} WINDOW w AS (PARTITION BY path ORDER BY line_no)
"""


def line_successor_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Every line with the next line of its file; the last line stays unpaired."""
    lines = distinct_lines(spark, tables)
    block = auto_block_size(load(spark, tables, "text_lines").select("line_no"), "line_no")
    out = adjacent_pairs(lines, ["path"], "line_no", F.struct("line_no", "line"), "_next", block)
    return out.select("path", "line_no", "line", F.col("_next.line_no").alias("next_line_no"),
                      F.col("_next.line").alias("next_line"))


LINE_POSITIONS_SQL = f"""
SELECT path, line_no, row_number() OVER (ORDER BY path COLLATE "binary", line_no) - 1 AS position FROM {DEDUP_SQL}
"""


def line_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Zero-based global position of every distinct line in (path, line_no) order."""
    lines = distinct_lines(spark, tables, ("path", "line_no"))
    return with_index(lines, ["path", "line_no"], name="position")


LINE_REGEX_TOKENS_SQL = f"""
SELECT path, line_no, list_filter(regexp_split_to_array({_lower_sql('line')}, '[^a-z0-9_]+'), lambda t: t <> '') AS tokens
FROM {DEDUP_SQL}
"""


def line_regex_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-cased tokens of every line, split on runs of non-[a-z0-9_] characters."""
    lines = distinct_lines(spark, tables)
    tok = RegexTokenizer(inputCol="line", outputCol="tokens", pattern="[^a-z0-9_]+", gaps=True,
                         toLowercase=True, minTokenLength=1)
    return tok.transform(lines).select("path", "line_no", "tokens")


VOCABULARY_UNION_SQL = f"""
WITH w AS (SELECT starts_with(path, 'corpus/') AS c, starts_with(path, 'conf/') AS f,
                  unnest(list_filter(regexp_split_to_array({_lower_sql('line')}, '{WS_RE}+'), lambda t: t <> '')) AS word
           FROM text_lines WHERE starts_with(path, 'corpus/') OR starts_with(path, 'conf/'))
SELECT word, bool_or(c) AS in_corpus, bool_or(f) AS in_conf FROM w GROUP BY word
"""


def settings_vocabulary_union(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct words of the prose and settings folders; the union collapses repeats."""
    lines = load(spark, tables, "text_lines")

    def words(prefix):
        return (lines.filter(F.col("path").startswith(prefix))
                .select(F.explode(split_nonempty(F.lower(F.col("line")), WS_RUN)).alias("word")).distinct())

    corpus = words("corpus/").withColumn("in_corpus", F.lit(True)).withColumn("in_conf", F.lit(False))
    conf = words("conf/").withColumn("in_corpus", F.lit(False)).withColumn("in_conf", F.lit(True))
    return corpus.unionByName(conf).groupBy("word").agg(F.bool_or("in_corpus").alias("in_corpus"),
                                                       F.bool_or("in_conf").alias("in_conf"))


def payroll_lines(spark: SparkSession, tables: str) -> DataFrame:
    lines = distinct_lines(spark, tables).filter(F.col("path").startswith("payroll/"))
    return read_payroll_records(lines, "line")


def payroll_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Biweekly gross, net and deductions per payroll record, with the formatted report
    line; error lines are quarantined and the report lines written as text."""
    recs = payroll_lines(spark, tables)
    out = recs.select("path", "line_no", "name", "gross", "net",
                      F.when(~F.col("is_error"), F.col("deductions")).alias("deductions"), "is_error",
                      F.when(~F.col("is_error"), format_report(F.col("name"), F.col("gross"), F.col("net"),
                                                                F.col("deductions"))).alias("report_line"))
    out = reliable_checkpoint(out)
    out.filter("is_error").select("path", "line_no").write.parquet(fresh_dir(spark, "payroll_quarantine"))
    out.filter("not is_error").orderBy("path", "line_no").select(F.col("report_line").alias("value")) \
        .write.text(fresh_dir(spark, "payroll_report"))
    return out


PAYROLL_TOTALS_COLUMNS = ["n_records", "total_gross", "total_net", "total_deductions"]


def payroll_file_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Totals over all valid payroll records from unrounded values."""
    recs = payroll_lines(spark, tables).filter(~F.col("is_error"))
    return payroll_totals(recs).select(*PAYROLL_TOTALS_COLUMNS)


def line_word_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Three-dimensional word vectors learned from the prose lines (every word kept);
    each line is the mean of its words' vectors, zeros for a line without words."""
    lines = distinct_lines(spark, tables).filter(F.col("path").startswith("corpus/"))
    words = lines.select("path", "line_no", split_nonempty(F.lower(F.col("line")), WS_RUN).alias("tokens"))
    return mean_vectors(words, ["path", "line_no"], word_vectors(words, 3), 3)


_PAY_WS = "[ \\t\\n\\x0B\\f\\r]"
_PAY_NUM = f"{_PAY_WS}*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+){_PAY_WS}*"
_PAYROLL_CTE = f"""
l AS (SELECT DISTINCT path, line_no, line FROM text_lines WHERE starts_with(path, 'payroll/')),
b AS (SELECT * FROM l WHERE NOT regexp_matches(line, '^{_PAY_WS}*#')),
f AS (SELECT path, line_no, {_java_split_sql("line", f"{_PAY_WS}*,{_PAY_WS}*")} AS fs FROM b),
e AS (SELECT *, NOT (len(fs) = 6 AND list_bool_and(list_transform(fs[2:6], lambda x: regexp_full_match(x, '{_PAY_NUM}'))))
                AS is_error FROM f),
r AS (SELECT path, line_no, is_error, CASE WHEN NOT is_error THEN fs[1] END AS name,
             CASE WHEN NOT is_error THEN CAST(trim(fs[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) / 26 END AS gross,
             CASE WHEN NOT is_error THEN list_transform(fs[3:6], lambda x: CAST(trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) END AS p
      FROM e),
n AS (SELECT *, gross - gross * (p[1] + p[2] + p[4]) / 100 - p[3] AS net FROM r)
"""

def _half_up_sql(x: str) -> str:
    """DuckDB's printf rounds exact ties to even; nudge them away from zero. A double is
    an exact tie at two decimals only when 8x is an odd integer."""
    return f"CASE WHEN {x} * 8 = floor({x} * 8) AND abs({x} * 8) % 2 = 1 THEN {x} + sign({x}) * 0.0001 ELSE {x} END"


PAYROLL_REPORT_SQL = f"""WITH {_PAYROLL_CTE}
SELECT path, line_no, name, gross, net, gross - net AS deductions, is_error,
       CASE WHEN NOT is_error THEN printf('%-10s %6.2f  %5.2f  %5.2f', name, {_half_up_sql("gross")}, {_half_up_sql("net")},
                                          {_half_up_sql("(gross - net)")}) END AS report_line
FROM n
"""

PAYROLL_TOTALS_SQL = f"""WITH {_PAYROLL_CTE}
SELECT count(*) AS n_records, coalesce(sum(gross), 0) AS total_gross, coalesce(sum(net), 0) AS total_net,
       coalesce(sum(gross), 0) - coalesce(sum(net), 0) AS total_deductions
FROM n WHERE NOT is_error
"""

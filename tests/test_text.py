import pytest
from pyspark.sql import functions as F

from tablekit.operators.text import tokens
from tablekit.plans import text as T
from tests.oracle import assert_same

CASES = [
    (T.word_count_nonword, T.WORD_COUNT_NONWORD_SQL),
    (T.word_count_whitespace, T.WORD_COUNT_WHITESPACE_SQL),
    (T.word_count_trimmed, T.WORD_COUNT_TRIMMED_SQL),
    (T.word_count_punctuation, T.WORD_COUNT_PUNCTUATION_SQL),
    (T.blank_line_removal, T.BLANK_LINE_REMOVAL_SQL),
    (T.properties_extraction, T.PROPERTIES_SQL),
    (T.catalog_extraction, T.CATALOG_SQL),
    (T.catalog_text_filter, T.CATALOG_FILTER_SQL),
    (T.file_line_counts, T.FILE_LINE_COUNTS_SQL),
    (T.whole_file_text, T.WHOLE_FILE_TEXT_SQL),
    (T.line_successor_pairs, T.SUCCESSOR_PAIRS_SQL),
    (T.line_positions, T.LINE_POSITIONS_SQL),
    (T.line_regex_tokens, T.LINE_REGEX_TOKENS_SQL),
    (T.settings_vocabulary_union, T.VOCABULARY_UNION_SQL),
    (T.payroll_file_report, T.PAYROLL_REPORT_SQL),
    (T.payroll_file_totals, T.PAYROLL_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_text_query_matches_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), tables, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_text_query_on_odd_rows(spark, odd_tables, query, sql):
    assert_same(query(spark, odd_tables), odd_tables, sql)


def test_words_are_runs_of_ascii_letters_digits_and_underscores(spark):
    lines = [("Été_1, x2!",), ("\u212a\u0661 \U0001f600",), ("?!",), ("",), (None,)]
    found = spark.createDataFrame(lines, "line string").select(tokens(F.col("line"), "nonword")).collect()
    assert [r[0] for r in found] == [["", "t", "_1", "x2"], ["k"], [], [""], None]

"""A search index over a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import NONWORD_RUN, split_nonempty
from tablekit.session import fresh_dir
from tablekit.sources.tables import load


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write ``path, line_no, line`` as one UTF-8 text file per path, in a folder ``path=...`` of its own."""
    (lines.select("path", "line_no", F.col("line").alias("value")).repartition("path").sortWithinPartitions("path", "line_no")
     .drop("line_no").write.partitionBy("path").option("lineSep", "\n").option("maxRecordsPerFile", 0).text(folder))


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """``value, path``: the lines of such files, each with its file's path; large files are read in parallel."""
    return spark.read.schema("value string, path string").option("lineSep", "\n").text(folder)


def word_index(lines: DataFrame) -> DataFrame:
    """``word, path, n, n_files, weight`` for every word and file that holds it.

    Words are runs of ASCII letters, digits and underscores in the lower-cased lines (``value``). ``weight`` is the word's
    count in the file times ln(all files / files with the word): 0 for words that are everywhere. Tasks
    count before they exchange anything, so common words and large files cost no more than others.
    """
    n_all = lines.select("path").distinct().count()
    counts = lines.select("path", F.explode(split_nonempty(F.lower("value"), NONWORD_RUN)).alias("word")).groupBy("word", "path").agg(
        F.count("*").alias("n"))
    files = counts.groupBy("word").agg(F.count("*").alias("n_files"))
    return counts.join(files, "word").select(
        "word", "path", "n", "n_files", (F.col("n") * F.log(F.lit(float(n_all)) / F.col("n_files"))).alias("weight"))


def text_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """The index of all text files, which are written to a folder and read back first. Lines delivered twice count once."""
    folder = fresh_dir(spark, "text_files")
    write_text_files(load(spark, tables, "text_lines").dropDuplicates(["path", "line_no"]), folder)
    return word_index(read_text_files(spark, folder))


TEXT_FILE_INDEX_SQL = """
WITH lines AS (SELECT path, line_no, any_value(line) AS line FROM text_lines GROUP BY ALL),
words AS (SELECT path, unnest(regexp_split_to_array(lower(replace(line, chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+')) AS word FROM lines),
counts AS (SELECT word, path, count(*) AS n FROM words WHERE word <> '' GROUP BY ALL),
held AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM counts)
SELECT word, path, n, n_files, n * ln((SELECT count(DISTINCT path) FROM lines) / n_files) AS weight FROM held
"""

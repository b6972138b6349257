"""A training corpus from raw documents: quality, near copies, benchmark passages, secrets and the mix of sources.

Each stage takes the documents that the one before it kept, as a stored table with the columns
``doc_id, text, lang, source, n_chars``, and returns those it keeps, in the same columns. The last one adds how
often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import decontaminate, hosts, mixing, secrets, simhash
from tablekit.llm.staging import stored, text_key
from tablekit.sources.tables import load


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that do."""
    judged = hosts.judge(stored(docs.withColumn("stats", hosts.text_stats("text")), "text-stats"), "source", "stats")
    return judged.filter("verdict.kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or without one if none has an id."""
    found = simhash.near_duplicates(docs, shingle=3, max_bits=3)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = found.groupBy("root").agg(F.min(rank).alias("first")).select("first.doc_id", "first.text_key")
    keyed = docs.withColumn("text_key", text_key(F.col("text")))
    kept = keyed.join(first, keyed["doc_id"].eqNullSafe(first["doc_id"]) & (keyed["text_key"] == first["text_key"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text_key"]).select(*docs.columns)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark passages."""
    hits = decontaminate.benchmark_hits(docs, load(spark, folder, "benchmark"), window=13)
    bad = stored(hits.filter(decontaminate.contaminated(F.col("n_hit"), F.col("n_words"), percent=5))
                 .select("doc_id", "text_key").distinct(), "contaminated")
    keyed = docs.withColumn("text_key", text_key(F.col("text")))
    return keyed.join(bad, keyed["doc_id"].eqNullSafe(bad["doc_id"]) & (keyed["text_key"] == bad["text_key"]), "left_anti").select(
        *docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    scanned = docs.withColumn("secrets", secrets.secret_spans(F.col("text")))
    clean = scanned.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
    size = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", size).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with how often each is taken when the sources are mixed at weights 1, 2, 3, 1, ..."""
    sized = mixing.sized(docs, mixing.quality_weights(load(spark, folder, "labels")), keep=("text", "lang", "n_chars"))
    mixed = mixing.mix(sized, mixing.weights_by_rank(1, 2, 3), max_epochs=3)
    return mixed.select(*docs.columns, "size", "source_size", "target", "times", "taken")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("secrets", redacted_documents),
    ("source mix", mixed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents in ``folder``; each starts from the stored result of the one before."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

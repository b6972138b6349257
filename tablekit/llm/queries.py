"""The operators with production parameters, each over its whole table: ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import (decontaminate, hosts, importance, licenses, mixing, pieces, secrets, simhash, substrings,
                          token_counts)
from tablekit.llm.staging import stored
from tablekit.sources.tables import load


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(load(spark, folder, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document, hosts with mostly bad documents included."""
    docs = load(spark, folder, "documents").select("doc_id", "source", hosts.text_stats("text").alias("stats"))
    judged = hosts.judge(stored(docs, "text-stats"), "source", "stats")
    return judged.select("doc_id", "stats.*", "verdict.base_failed", "verdict.kept", "verdict.host_failed")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources at weights 1, 2, 3, 1, ... takes of every document."""
    quality = mixing.quality_weights(load(spark, folder, "labels"))
    docs = mixing.sized(load(spark, folder, "documents"), quality)
    mixed = mixing.mix(docs, mixing.weights_by_rank(1, 2, 3), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "times")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every document."""
    docs = load(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s.kind.isin([r.kind for r in secrets.BASE_RULES]))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", *[count(r.kind) for r in secrets.BASE_RULES],
                       F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = load(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of the text that they give back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = load(spark, folder, "documents").select("doc_id", pieces.piece_ids(F.col("text"), model).alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(pieces.piece_text(F.col("ids"), model), 256).alias("decoded_sha256"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents that resembles those labelled good, as large as the labels say that these are."""
    examples, share = importance.clean_examples(load(spark, folder, "labels"), most=20_000)
    drawn = importance.resample(load(spark, folder, "documents"), examples, share)
    return drawn.withColumn("kept", F.lit(True))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words that occur elsewhere, and a digest of the rest."""
    cut = substrings.remove_repeats(load(spark, folder, "documents"), length=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is made of 13-word passages of the benchmark, and of which items."""
    hits = decontaminate.benchmark_hits(load(spark, folder, "documents"), load(spark, folder, "benchmark"), window=13)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       decontaminate.contaminated(F.col("n_hit"), F.col("n_words"), percent=5).alias("contaminated"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences that every document is or holds."""
    return licenses.scan_licenses(load(spark, folder, "documents"), licenses.known_licenses(spark))

"""Documents like a target set, by importance resampling."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.staging import stored, text_key
from tablekit.operators.sequences import with_index

#: Hash slots of each kind of n-gram.
SLOTS = 1 << 19
#: Letters of a word's beginning that count as an n-gram of their own, as inflected forms share it.
STEM = 5
#: Words whose n-grams are numbered at once.
BLOCK = 1 << 20


def grams(text: str) -> Iterator[np.ndarray]:
    """The slots of a text's n-grams, repeats included: each word and each word's first letters."""
    words = text.lower().split()
    for at in range(0, len(words), BLOCK):
        part = words[at:at + BLOCK]
        whole = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in part), np.int64, len(part))
        stem = np.fromiter((zlib.crc32(w[:STEM].encode("utf-8", "surrogatepass")) for w in part), np.int64, len(part))
        yield np.concatenate((whole % SLOTS, SLOTS + stem % SLOTS))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What one task has read: for each slot the n-grams of all texts and of the target's."""
    total = np.zeros((2, 2 * SLOTS), dtype=np.int64)
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            for slots in grams(text or ""):
                counts = np.bincount(slots) if len(slots) > SLOTS else None
                for row in ((0, 1) if wanted else (0,)):
                    if counts is None:
                        np.add.at(total[row], slots, 1)
                    else:
                        total[row, :len(counts)] += counts
    slot = np.flatnonzero(total[0])
    yield pd.DataFrame({"slot": slot, "raw": total[0, slot], "wanted": total[1, slot]})


def gram_weights(docs: DataFrame, wanted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """For each slot the log ratio of its probability in the target's texts to that in all texts.

    ``wanted`` has the ids of the target's documents; it is broadcast, so its size must be
    bounded. The n-grams of every document are counted; the driver gets one row per slot.
    Each kind of n-gram is a distribution of its own, with one occurrence added to each slot.
    """
    marked = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        F.broadcast(wanted.select(F.col(doc_id).alias("id"), F.lit(True).alias("wanted")).distinct()), "id", "left")
    counts = (marked.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
              .mapInPandas(_count, "slot long, raw long, wanted long")
              .groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted")).toPandas())
    total = np.zeros((2, 2, SLOTS))
    total.reshape(2, -1)[:, counts["slot"]] = counts[["raw", "wanted"]].to_numpy().T
    raw, target = total
    share = target.sum(axis=1, keepdims=True) / np.maximum(raw.sum(axis=1, keepdims=True), 1)
    return np.log((target + 1) / (raw * share + 1)).reshape(-1).astype(np.float32)


def log_weight(text: Column, weights: np.ndarray) -> Column:
    """The log importance weight of a text: the sum of its n-grams' log ratios; 0 without words."""
    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([float(sum(weights[slots].sum(dtype=np.float64) for slots in grams(t or ""))) for t in texts],
                         dtype="float64")

    return weigh(text)


def resample(docs: DataFrame, wanted: DataFrame, share: float, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Draw ``share`` of the documents without replacement, in proportion to their importance weights.

    The weight of a document says how much likelier its n-grams are in the target's texts
    (``wanted``, see ``gram_weights``) than in all texts. A Gumbel variate is added to its
    log, and the largest sums are taken, which is the same as drawing one by one by weight.
    The variates come from a hash of id and text, so a rerun draws the same documents.

    Returns ``doc_id, log_weight`` and ``sampling_rank`` (from 1) of the drawn documents.
    Repeated rows are drawn on their own; null and empty texts have log weight 0.
    """
    weights = gram_weights(docs, wanted, doc_id, text)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), "doc_id", "text_key"), 11) + 0.5) / float(1 << 53)
    scored = stored(docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"),
                                log_weight(F.col(text), weights).alias("log_weight")), "log-weights")
    drawn = scored.withColumn("drawn", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked = with_index(drawn, [F.col("drawn").desc(), F.col("doc_id"), F.col("text_key")], name="sampling_rank")
    return (ranked.filter(F.col("sampling_rank") < round(share * scored.count()))
            .select("doc_id", "log_weight", (F.col("sampling_rank") + 1).alias("sampling_rank")))


def clean_examples(labels: DataFrame, most: int = 20_000) -> tuple[DataFrame, float]:
    """Up to ``most`` ids of documents labelled good and not toxic, and the share of these among all labelled.

    With repeated labels the worst counts. The examples are spread over all ids by a hash.
    """
    good = (F.min(F.coalesce("quality", F.lit(0))) == 1) & (F.max(F.coalesce("toxic", F.lit(0))) == 0)
    rated = labels.filter("doc_id is not null").groupBy("doc_id").agg(good.alias("good"))
    share = rated.agg(F.avg(F.col("good").cast("double"))).first()[0] or 0.0
    return rated.filter("good").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id"), share

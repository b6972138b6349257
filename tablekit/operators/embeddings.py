"""Word vectors from the words that stand near each other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tablekit.session import reliable_checkpoint

#: Hash slots that neighbouring words are counted in.
SLOTS = 256
#: Vectors are whole multiples of this, so that sums don't depend on the order of their terms.
STEP = 1e-9
#: Copies of each word's vector that its occurrences are spread over, as one word may be a third of all.
SPREAD = 16


@F.pandas_udf(ArrayType(DoubleType()))
def _unit_rows(slots: pd.Series, weights: pd.Series) -> pd.Series:
    rows = np.zeros((len(slots), SLOTS))
    for row, at, weight in zip(rows, slots, weights):
        row[at] = weight
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return pd.Series(list(rows / np.where(size > 0, size, 1)))


def word_vectors(texts: DataFrame, size: int, window: int = 4, tokens: str = "tokens") -> DataFrame:
    """``word, vector`` for each word that has a neighbour in ``texts``, an array column of words.

    The neighbours of a word, up to ``window`` places away, are counted in hash slots. A slot weighs as
    much as it is commoner near the word than in general (positive pointwise mutual
    information); the principal components of these weights are the vector. The
    vocabulary stays distributed; the driver gets one matrix of ``SLOTS`` squared.
    """
    words = F.col(tokens)
    pairs = [F.arrays_zip(F.slice(words, F.lit(1), F.greatest(F.size(words) - d, F.lit(0))).alias("a"),
                          F.slice(words, F.lit(d + 1), F.greatest(F.size(words) - d, F.lit(0))).alias("b"))
             for d in range(1, window + 1)]
    near = texts.select(F.explode(F.flatten(F.array(*pairs))).alias("p")).select("p.*").toDF("a", "b")
    both = near.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other")),
                                         F.struct(F.col("b").alias("word"), F.col("a").alias("other")))).alias("p"))
    counts = reliable_checkpoint(both.groupBy("p.word", F.pmod(F.xxhash64("p.other"), F.lit(SLOTS)).cast("int").alias("slot"))
                                 .agg(F.count(F.lit(1)).alias("n")))
    slots = counts.groupBy("slot").agg(F.sum("n").alias("slot_n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.join(F.broadcast(slots), "slot").groupBy("word").agg(
        F.sum("n").alias("word_n"), F.collect_list(F.struct("slot", "n", "slot_n")).alias("near"))  # SLOTS entries at most
    weight = F.transform("near", lambda s: F.greatest(F.log(s["n"] * F.lit(float(total)) / (F.col("word_n") * s["slot_n"])), F.lit(0.0)))
    wide = rows.select("word", array_to_vector(_unit_rows(F.col("near.slot"), weight)).alias("wide"))
    if counts.select("word").distinct().limit(2).count() < 2:
        return rows.select("word", F.array_repeat(F.lit(0.0), size).alias("vector"))
    wide = reliable_checkpoint(wide)
    return PCA(k=size, inputCol="wide", outputCol="short").fit(wide).transform(wide).select(
        "word", vector_to_array("short").alias("vector"))


def mean_vectors(texts: DataFrame, keys: list[str], vectors: DataFrame, size: int, tokens: str = "tokens") -> DataFrame:
    """``keys`` and ``vector``, the mean of the vectors of each text's words; words without one count as zeros, and
    so does a text without words. Texts with the same words in another order get exactly the same."""
    steps = [F.round(F.get("vector", F.lit(i)) / STEP).cast("long").alias(f"v{i}") for i in range(size)]
    spread = vectors.select("word", *steps, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("copy"))
    words = texts.select(*keys, F.pmod(F.xxhash64(*keys), F.lit(SPREAD)).cast("int").alias("copy"), F.explode_outer(tokens).alias("word"))
    sums = words.join(spread, ["word", "copy"], "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(f"v{i}"), F.lit(0)).alias(f"v{i}") for i in range(size)])
    return sums.select(*keys, F.array(*[F.col(f"v{i}") * STEP / F.col("n") for i in range(size)]).alias("vector"))

"""Feature engineering: tokens, hashing, embeddings, PCA, indexing, scaling, assembly, bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.sequences import with_index


def bucket_by_splits(col, splits: Sequence[float]):
    """Number of (distinct, sorted) split points <= value."""
    pts = sorted(set(splits))
    expr = F.lit(0)
    for s in pts:
        expr = expr + F.when(col >= F.lit(s), 1).otherwise(0)
    return F.when(col.isNull(), F.lit(None)).otherwise(expr).cast("int")


def approx_quantile_bins(df: DataFrame, col: str, n: int, rel_error: float = 0.001, name: str = "bucket") -> DataFrame:
    """Equal-frequency buckets from Spark's distributed quantile sketch.

    Split points are at q = 1/n .. (n-1)/n with rank error ``rel_error * N``; equal split
    points merge. Only the ``n - 1`` split values reach the driver.
    """
    qs = [i / n for i in range(1, n)]
    splits = df.approxQuantile(col, qs, rel_error)
    return df.withColumn(name, bucket_by_splits(F.col(col), splits))


def exact_quantile_bins(df: DataFrame, col: str, n: int, name: str = "bucket") -> DataFrame:
    """Equal-frequency buckets with exact discrete split points ``v_r``, ``r = ceil(q N)``.

    Rows are counted per distinct value first, so a value that most rows share costs one
    row; running totals of the counts show where each split point lies.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count("*").alias("_n"))
    upto = running_totals(counts, ["_v"], ["_n"]).select("_v", "_n_cum")
    total = upto.agg(F.max("_n_cum")).first()[0]
    if total is None:
        return df.withColumn(name, F.lit(None).cast("int"))
    ranks = sorted({max(1, (i * total + n - 1) // n) for i in range(1, n)})
    splits = upto.agg(*[F.min(F.when(F.col("_n_cum") >= r, F.col("_v"))) for r in ranks]).first() if ranks else []
    return df.withColumn(name, bucket_by_splits(F.col(col), splits))


def running_totals(df: DataFrame, order, cols, suffix: str = "_cum", num_partitions: int | None = None) -> DataFrame:
    """Running sums of ``cols`` in ``order`` (inclusive), without a single-task window.

    Rows are range partitioned on the order and numbered (``with_index``); each
    partition's totals form a table with one row per partition, whose prefix sums are
    added back. Ties in ``order`` must not occur (aggregate them first).
    """
    from pyspark.sql import Window
    idx = with_index(df, order, name="_tk_pos", num_partitions=num_partitions)
    block = idx.withColumn("_tk_blk", F.spark_partition_id())
    w = Window.partitionBy("_tk_blk").orderBy("_tk_pos").rowsBetween(Window.unboundedPreceding, 0)
    local = block.select("*", *[F.sum(c).over(w).alias(c + "_tk_local") for c in cols])
    totals = block.groupBy("_tk_blk").agg(*[F.sum(c).alias(c + "_tk_tot") for c in cols])
    prior = Window.orderBy("_tk_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_tk_blk", *[F.coalesce(F.sum(c + "_tk_tot").over(prior), F.lit(0)).alias(c + "_tk_off")
                                         for c in cols])
    out = local.join(F.broadcast(offsets), "_tk_blk")
    for c in cols:
        out = out.withColumn(c + suffix, F.col(c + "_tk_local") + F.col(c + "_tk_off"))
    return out.drop("_tk_blk", "_tk_pos", *[c + "_tk_local" for c in cols], *[c + "_tk_off" for c in cols])


# Thin, column-named entry points to the ML feature transformers used by the jobs.

def tokenize(df: DataFrame, col: str, out: str = "tokens") -> DataFrame:
    """Lower-case and split at every white-space character (commas stay in tokens)."""
    from pyspark.ml.feature import Tokenizer
    return Tokenizer(inputCol=col, outputCol=out).transform(df)


def regex_tokenize(df: DataFrame, col: str, pattern: str, out: str = "tokens") -> DataFrame:
    """Lower-case and split at matches of ``pattern``, dropping empty tokens."""
    from pyspark.ml.feature import RegexTokenizer
    return RegexTokenizer(inputCol=col, outputCol=out, pattern=pattern, gaps=True, minTokenLength=1).transform(df)


def hash_terms(df: DataFrame, col: str, n: int = 1000, out: str = "tf") -> DataFrame:
    """Term counts hashed into ``n`` buckets (sparse vectors)."""
    from pyspark.ml.feature import HashingTF
    return HashingTF(inputCol=col, outputCol=out, numFeatures=n).transform(df)


def embed_documents(df: DataFrame, col: str, size: int = 3, min_count: int = 0, out: str = "vector", seed: int = 1):
    """Learn word vectors and represent each token list by the mean of its words."""
    from pyspark.ml.feature import Word2Vec
    model = Word2Vec(vectorSize=size, minCount=min_count, inputCol=col, outputCol=out, seed=seed).fit(df)
    return model.transform(df), model


def pca(df: DataFrame, col: str, k: int, out: str = "pca"):
    """Projection on the top ``k`` principal components (not centred)."""
    from pyspark.ml.feature import PCA
    model = PCA(k=k, inputCol=col, outputCol=out).fit(df)
    return model.transform(df), model


def index_strings(df: DataFrame, col: str, out: str | None = None):
    """Category to index, most frequent first (ties by value)."""
    from pyspark.ml.feature import StringIndexer
    model = StringIndexer(inputCol=col, outputCol=out or f"{col}_index", stringOrderType="frequencyDesc",
                          handleInvalid="keep").fit(df)
    return model.transform(df), model


def restore_labels(df: DataFrame, col: str, labels, out: str | None = None) -> DataFrame:
    """Index back to category from a label list."""
    from pyspark.ml.feature import IndexToString
    return IndexToString(inputCol=col, outputCol=out or f"{col}_label", labels=list(labels)).transform(df)


def index_vectors(df: DataFrame, col: str, max_categories: int, out: str = "features"):
    """Re-code vector features with at most ``max_categories`` values; the model exposes
    ``categoryMaps``."""
    from pyspark.ml.feature import VectorIndexer
    model = VectorIndexer(inputCol=col, outputCol=out, maxCategories=max_categories, handleInvalid="keep").fit(df)
    return model.transform(df), model


def normalize(df: DataFrame, col: str, p: float = 2.0, out: str = "normalized") -> DataFrame:
    """Scale each vector to unit p-norm (zero vectors unchanged)."""
    from pyspark.ml.feature import Normalizer
    return Normalizer(inputCol=col, outputCol=out, p=p).transform(df)


def assemble(df: DataFrame, cols, out: str = "features") -> DataFrame:
    """Concatenate scalar and vector columns, in order, into one vector."""
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def one_hot(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Category index to an indicator vector that drops the last category."""
    from pyspark.ml.feature import OneHotEncoder
    plain = df.withColumn(col, F.col(col).alias(col, metadata={}))
    return OneHotEncoder(inputCol=col, outputCol=out or f"{col}_vec", dropLast=True).fit(plain).transform(plain)


def quantile_bins(df: DataFrame, col: str, n: int = 3, exact: bool = True, name: str = "bucket") -> DataFrame:
    """Equal-frequency buckets: exact discrete split points, or a bounded-error sketch."""
    return exact_quantile_bins(df, col, n, name) if exact else approx_quantile_bins(df, col, n, name=name)

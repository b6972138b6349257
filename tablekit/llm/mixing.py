"""Mixing document sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.staging import stored, text_key

#: Documents that are sorted together to find where a source's budget ends.
SORTED_TOGETHER = 20_000


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Share out the words of all sources by their weights.

    ``sources`` has one row per source with ``source_size`` and ``weight``; ``target`` is added.
    The total stays the same. No source gets more than ``max_epochs`` times its size; what
    it can't take goes to the others by weight, until none is above. So every source
    either is full or has the same ratio of target to weight, and sorting the sources by
    the ratio at which they fill up gives the ratio from two running sums.

    The sources are the rows of a mixing recipe, so one task sorts them.
    """
    fill = max_epochs * F.col("source_size") / F.col("weight")
    before = Window.orderBy("fill", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (sources.withColumn("fill", fill)
              .withColumn("full", F.coalesce(F.sum(F.col("source_size") * max_epochs).over(before), F.lit(0.0)))
              .withColumn("rest", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("ratio", (F.sum("source_size").over(everything) - F.col("full")) / F.col("rest")))
    # The first source, in this order, that its share doesn't fill sets the ratio for all after it.
    level = F.min(F.when(F.col("ratio") <= F.col("fill"), F.struct("fill", "source", "ratio"))).over(everything)
    return (ranked.withColumn("level", level.getField("ratio"))
            .withColumn("target", F.least(F.col("source_size") * max_epochs,
                                          F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))))
            .drop("fill", "full", "rest", "ratio", "level"))


def sampling_key(quality: Column, *identity: Column) -> Column:
    """A document's place in the weighted sample of its source, in [0, 1); the smallest are taken first.

    An exponential variate ``e`` divided by the quality weight ``w``, squeezed to ``e / (e + w)``. That keeps
    the order, so the chance to be next is in proportion to the weight, and spreads documents of
    any common weight over the whole range. The variate comes from a hash of ``identity``, so a
    rerun draws the same sample. A null weight counts as 1, one below a millionth as a millionth.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("sampling key"), *identity), 11) + 0.5) / float(1 << 53)
    exponential = -F.log(uniform)
    return exponential / (exponential + F.greatest(F.coalesce(quality.cast("double"), F.lit(1.0)), F.lit(1e-6)))


def mix(docs: DataFrame, weights, max_epochs: float = 3.0) -> DataFrame:
    """Decide how often each document is taken so that the sources reach their target sizes.

    ``docs`` has ``doc_id, source, size`` (long, in any unit, not null) and ``key`` (see
    ``sampling_key``); it is read several times, so pass a stored table. ``weights`` turns the
    table of sources (``source, source_size``) into one with a positive ``weight`` column. The
    null source is a source of its own. Other columns are kept.

    Returns ``docs`` with ``source_size, target, times`` and ``taken`` (``times`` x ``size``).
    A source is first taken whole as often as its target allows; the rest of the target is
    filled by a sample in the order of ``key``, up to the document at which the sum of
    sizes comes closest. So each source ends within half a document of its target.

    No source is sorted as a whole: keys are cut into ranges, the sums of ranges show in
    which one the budget ends, and only that range is sorted.
    """
    size = stored(docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")), "sources")
    plan = source_targets(weights(size.drop("n_docs")), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = stored(plan.withColumn("epochs", epochs.cast("long"))
                  .withColumn("budget", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
                  .select(F.struct("source").alias("of"), "source_size", "target", "epochs", "budget"), "targets")

    ranges = max(1, -(-(size.agg(F.max("n_docs")).first()[0] or 1) // SORTED_TOGETHER))
    cut = docs.select(F.struct(*docs.columns).alias("doc"), F.struct("source").alias("of"),
                      F.least(F.floor(F.col("key") * ranges), F.lit(ranges - 1)).alias("range"), "size", "key",
                      F.xxhash64("doc_id").alias("tie"))
    sums = cut.groupBy("of", "range").agg(F.sum("size").alias("range_size"))
    running = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    marks = stored(sums.withColumn("before", F.coalesce(F.sum("range_size").over(running), F.lit(0)))
                   .join(plan, "of").withColumn("left", F.col("budget") - F.col("before"))
                   .withColumn("all", F.col("left") >= F.col("range_size"))
                   .withColumn("part", ~F.col("all") & (F.col("left") > 0)), "key-ranges")
    dealt = cut.join(marks, ["of", "range"])
    whole = dealt.filter(~F.col("part")).withColumn("more", F.col("all").cast("long"))
    order = Window.partitionBy("of").orderBy("key", "tie", "size").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum("size").over(order)
    split = dealt.filter("part").withColumn("more", (upto - F.col("size") / 2 <= F.col("left")).cast("long"))
    kept = [c for c in docs.columns if c not in ("source_size", "target", "times", "taken")]
    times = F.col("epochs") + F.col("more")
    return whole.unionByName(split).select(*[F.col("doc").getField(c).alias(c) for c in kept], "source_size", "target",
                                           times.alias("times"), (times * F.col("size")).alias("taken"))


def weights_by_rank(*weights: float):
    """Weights dealt to the sources in code point order, null last, starting over when they run out."""
    def weigh(sources: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                         (rank % len(weights) + 1).cast("int")))
    return weigh


def quality_weights(labels: DataFrame) -> DataFrame:
    """A sampling weight per ``doc_id`` from quality and toxicity labels: good ones 2, others 0.25, averaged over repeats."""
    good = (F.col("quality") == 1) & ~(F.coalesce("toxic", F.lit(0)) == 1)
    return labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.avg(F.when(good, 2.0).otherwise(0.25)).alias("weight"))


def sized(docs: DataFrame, quality: DataFrame, doc_id: str = "doc_id", source: str = "source",
          text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The stored input of ``mix`` for documents: ``doc_id, source, size, key`` and the columns to ``keep``.

    ``quality`` has a ``weight`` per doc_id.
    """
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       text_key(F.col(text)).alias("text_key"), *keep)
    rated = slim.join(quality, "doc_id", "left")
    return stored(rated.select("doc_id", "source", "size", sampling_key(
        F.col("weight"), F.col("doc_id"), F.col("text_key")).alias("key"), *keep), "sizes")

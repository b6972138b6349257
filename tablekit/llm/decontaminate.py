"""Benchmark passages in documents, found by winnowed fingerprints.

From every window of consecutive k-grams the one with the smallest hash is kept, in the
documents and in the benchmark. Texts that share a span as long as the window then share a
fingerprint, for certain, so a join on fingerprints finds every document worth a look. In
those the hits are extended: their full windows of words are joined with the benchmark's.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.staging import bound, stored, text_key

#: What stands between words, once A-Z are lower-case: ASCII other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """The words of a text as an array: runs of digits, letters and any non-ASCII characters, with A-Z lowered."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), BETWEEN), "")


def _starts(words: Column, length: int) -> Column:
    """The places, from 1, at which a run of ``length`` elements starts; null if there is none."""
    last = F.size(words) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last))


def _run(values: Column, start: Column, length: int) -> list[Column]:
    """The elements of a run, one by one: unlike ``slice``, this doesn't copy the array for each run."""
    return [F.get(values, start + (j - 1)) for j in range(length)]


def fingerprints(words: Column, span: int) -> Column:
    """The winnowed k-gram hashes of an array of words; any ``span`` consecutive words hold one of them.

    With ``k + w - 1 = span``, every run of ``w`` k-grams gives its smallest hash.
    """
    k = span // 2 if span > 1 else 1
    w = span - k + 1

    def least(runs: Column) -> Column:
        return F.array_distinct(F.transform(_starts(runs, w), lambda i: F.array_min(F.array(*_run(runs, i, w)))))

    def grams(hashes: Column) -> Column:
        return bound(F.transform(_starts(hashes, k), lambda i: F.xxhash64(*_run(hashes, i, k))), least)

    return bound(F.transform(words, lambda x: F.xxhash64(x)), grams)


def _windows(words: Column, lengths: list[int]) -> Column:
    """Every window of each of the ``lengths``: its first word's place, its length and its words."""
    none = F.array().cast("array<struct<start:int,length:int,words:string>>")

    def of_length(words: Column, n: int) -> Column:
        return F.coalesce(F.transform(_starts(words, n), lambda i: F.struct(
            i.alias("start"), F.lit(n).alias("length"), F.concat_ws(" ", *_run(words, i, n)).alias("words"))), none)

    return bound(words, lambda w: F.concat(*[of_length(w, n) for n in lengths]))


def _covered(spans: Column) -> Column:
    """How many places the spans cover; ``spans`` is a sorted array of ``start, length``."""
    def step(so_far: Column, s: Column) -> Column:
        end = s.start + s.length
        return F.struct((so_far.n + F.greatest(F.lit(0), end - F.greatest(s.start, so_far.upto))).alias("n"),
                        F.greatest(so_far.upto, end).alias("upto"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), step, lambda x: x.n.cast("long"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document occurs in the benchmark.

    A document word is hit if it lies in ``window`` consecutive words that a benchmark item
    has too; an item with fewer words counts as one shorter window. Returns one row per row
    of ``docs``: ``doc_id, text_key`` (tells apart texts with the same id), ``n_words, n_hit`` and
    ``items``, the ids, as sorted strings, of the items with a window in the document. Null and
    empty texts have no words and no hits; items without words are ignored. Items without id
    count for ``n_hit`` but can't be listed in ``items``. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), benchmark_words(F.col(item_text)).alias("words"))
    items = stored(items.filter("size(words) > 0").distinct(), "benchmark-words")
    short = [r[0] for r in items.filter(F.size("words") < window).select(F.size("words")).distinct().collect()]
    #: The spans to guarantee: full windows, and the shortest of the short items if there are any.
    spans = [window] + ([min(short)] if short else [])

    words = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"),
                        benchmark_words(F.col(text)).alias("words"))
    mark = lambda words: F.concat(*[F.coalesce(fingerprints(words, s), F.array().cast("array<bigint>")) for s in spans])
    known = stored(items.select(F.explode(mark(F.col("words"))).alias("mark")).distinct(), "benchmark-fingerprints")
    read = bound(F.col("words"), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), mark(w).alias("marks")))
    prints = stored(words.select("doc_id", "text_key", read.alias("read")).select("doc_id", "text_key", "read.*"),
                    "document-fingerprints")
    suspects = stored(prints.select("doc_id", "text_key", F.explode("marks").alias("mark")).join(known, "mark")
                      .select("doc_id", "text_key").distinct(), "suspects")

    item_windows = items.select("item", F.explode(_windows(F.col("words"), [window])).alias("w")).union(
        items.filter(F.size("words") < window).select("item", F.struct(
            F.lit(1).alias("start"), F.size("words").alias("length"), F.array_join("words", " ").alias("words"))))
    item_windows = stored(item_windows.select("item", F.col("w.length").alias("length"), F.col("w.words").alias("passage"))
                          .distinct(), "benchmark-windows")
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    checked = texts.join(suspects, same(texts, suspects), "left_semi")
    lengths = sorted({window, *short})
    placed = checked.select("doc_id", "text_key", F.explode(_windows(benchmark_words(F.col("text")), lengths)).alias("w"))
    hits = placed.select("doc_id", "text_key", "w.start", "w.length", F.col("w.words").alias("passage")).join(
        item_windows, ["length", "passage"])
    found = hits.groupBy("doc_id", "text_key").agg(
        _covered(F.array_sort(F.collect_set(F.struct("start", "length")))).alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"))
    return prints.join(found, same(prints, found), "left").select(
        prints["doc_id"], prints["text_key"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated(n_hit: Column, n_words: Column, percent: int = 5) -> Column:
    """Whether at least ``percent`` of a document's words, and not none, are benchmark passages."""
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)

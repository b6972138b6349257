"""Spelling variants: words of a corpus that differ by one letter, grouped under their usual form."""

from __future__ import annotations

import os.path
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablekit.llm.staging import stored
from tablekit.session import fresh_dir

#: Words are maximal runs of these letters, of which only A-Z are lower-cased.
LETTERS = "a-zA-ZÀ-ÿ"
#: Most words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 1 << 19


def lower_ascii(text: str) -> str:
    """``text`` with A-Z, and no other letter, in lower case."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """``word, n`` for the words of ``shortest`` letters or more that occur ``least`` times or more in all texts.

    Null and empty texts have no words; repeated rows count each. Tasks send on their own
    counts, so a very common word costs no more than others.
    """
    words = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                found.update(words.findall(lower_ascii(value.as_py() or "")))
                if len(found) > COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                         ["word", "n"])

    partial = docs.select(text).mapInArrow(counted, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


@F.arrow_udf(StringType())
def common_start(a: pa.Array, b: pa.Array) -> pa.Array:
    """What both texts begin with."""
    pairs = zip(a.to_pylist(), b.to_pylist())
    return pa.array([x if x == y else os.path.commonprefix([x, y]) for x, y in pairs], pa.string())


def near_words(words: DataFrame, shortest: int = 6) -> DataFrame:
    """All pairs ``word, other`` of different words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has one row per ``word``, each of ``shortest`` letters or more (null and shorter words have no partner
    here). Each pair comes once, and may come twice where letters repeat.

    The words go down a trie together, one level a step. Its edges are not kept: those of a level come
    from the words that have reached it, as the common start of all words that go on with the same letter. A word
    that stands at a node, having used no edit, goes on three ways: with its own
    next letter; without that letter; and with any later letter of the alphabet in its place. The last two have
    used their edit and must match from there on. Those who reach the end of another word are its neighbours.

    Near the root, nearly every edit would lead on. So edits are tried in the second half of a word only,
    and a second trie of all words spelled backwards finds those in the first half.
    """
    root = shortest // 2
    words = words.filter(F.length("word") >= shortest)
    here = words.select(F.lit(False).alias("back"), "word").union(words.select(F.lit(True), F.reverse("word"))).select(
        "back", "word", F.lit(root).alias("at"), F.substring("word", 1, root).alias("node"))
    letter = lambda at: F.substr("word", at + 1, F.lit(1))
    at, label = F.col("at"), F.substr("child", F.length("node") + 1)
    spark = words.sparkSession
    folder, level, visitors = fresh_dir(spark, "trie"), 0, None
    while True:
        edges = (here.groupBy("back", "node", letter(at).alias("letter")).agg(F.min("word").alias("first"), F.max("word").alias("last"))
                 .withColumn("child", common_start("first", "last"))
                 .select("back", "node", F.explode(F.array("letter", F.lit(""))).alias("letter"), "child",
                         (F.col("first") == F.col("child")).alias("is_word"), (F.col("first") == F.col("last")).alias("leaf")))
        keep = lambda df, at, letter, edited: df.select("back", "word", at.alias("at"), "node", letter.alias("letter"),
                                                        F.lit(edited).alias("edited"))
        free = here.filter(at >= F.floor(F.length("word") / 2))
        shorter = free.filter(at + 1 < F.length("word"))
        going = keep(here, at, letter(at), False).union(keep(shorter, at + 1, letter(at + 1), True)).union(
            keep(free, at, F.lit(""), True))
        if visitors is not None:
            going = going.union(keep(visitors, at, letter(at), True))
        # Under the letter "" come the edges for a replaced letter: only what follows it must match.
        replaced = (F.col("letter") == "") & (F.substr(label, F.lit(1), F.lit(1)) > letter(at)) & (
            F.substr(label, F.lit(2)) == F.substr("word", at + 2, F.length(label) - 1))
        matched = (F.col("letter") != "") & (F.substr("word", at + 1, F.length(label)) == label)
        moved = going.join(edges, ["back", "node", "letter"]).filter(replaced | matched).select(
            "back", "word", (at + F.length(label)).alias("at"), F.col("child").alias("node"), "edited", "is_word", "leaf")
        path = f"{folder}/level={level}"
        moved.write.parquet(path)
        moved = spark.read.schema(moved.schema).parquet(path)
        here = moved.filter(~F.col("edited") & (at < F.length("word")))
        visitors = moved.filter(F.col("edited") & ~F.col("leaf") & (at < F.length("word")))
        level += 1
        if here.isEmpty():
            break
    # A word may also end by leaving out its last letter.
    ended = F.length("word") == at + F.when(F.col("edited"), 0).otherwise(1)
    spelled = lambda name: F.when(F.col("back"), F.reverse(name)).otherwise(F.col(name))
    return spark.read.schema(moved.schema).parquet(f"{folder}/level=*").filter(ended & F.col("is_word")).select(
        spelled("word").alias("word"), spelled("node").alias("other"))


def spelling_forms(words: DataFrame, times: int = 5, shortest: int = 6) -> DataFrame:
    """Each word's usual form: ``word, n, form, root, n_near, form_n``.

    ``words`` has one row per ``word`` with its number of occurrences ``n``. A word's form is the commonest
    of its near words (see ``near_words``; the first in code-point order among equals) if that is at least ``times`` times as
    common as the word; otherwise null. ``root`` follows the forms to the last one; a word without a form is its own.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = stored(near_words(words, shortest), "near-words")
    pairs = pairs.union(pairs.select("other", "word")).distinct()
    best = F.min(F.struct((-F.col("n")).alias("n"), "other"))
    near = pairs.join(words.withColumnRenamed("word", "other"), "other").groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.n") >= times * F.col("n"), F.struct(F.col("best.other").alias("word"), (-F.col("best.n")).alias("n")))
    found = stored(words.join(near, "word", "left").select(
        "word", "n", form.alias("form"), F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near")), "forms")
    roots = last_of_chains(found.filter("form is not null").select("word", F.col("form.word").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "n", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n_near", F.col("form.n").alias("form_n"))


def last_of_chains(links: DataFrame) -> DataFrame:
    """``links`` (``word, root``; one row per word, no cycles) with the end of the chain that starts there as ``root``.

    Each step doubles how far a link reaches.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "chains")
        done = links.filter("moved").isEmpty()
        links = links.select("word", "root")
        if done:
            return links

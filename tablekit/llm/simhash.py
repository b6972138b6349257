"""Near-duplicate documents by SimHash fingerprints and a pigeonring filter."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.components import components
from tablekit.llm.staging import stored, text_key

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def _hashes(words: list[bytes], shingle: int):
    """XXH64 of each run of ``shingle`` words joined by one space; of all words if they are fewer."""
    text = b" ".join(words)
    if len(words) <= shingle:
        yield xxhash.xxh64_intdigest(text, SEED)
        return
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    for a, b in zip(starts[:len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist()):
        yield digest(text[a:b], SEED)


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text as a signed number; 0 without words.

    A-Z count as a-z, words are split at ASCII white space, and a bit is set if it is set in
    over half of the shingle hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(_hashes(words, shingle), dtype=">u8", count=total)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, total, BLOCK):
        block = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of a string column, as a long."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return simhash(text)


def _turned(value: Column, by: int) -> Column:
    """``value`` with its bits rotated left."""
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by)) if by else value


def _masks(bits: int) -> Column:
    """All ways to flip up to ``bits`` of the 64 bits."""
    flips = [sum(1 << j for j in at) for n in range(bits + 1) for at in combinations(range(BITS), n)]
    return F.array(*[F.lit(int(np.uint64(m).astype(np.int64))) for m in flips])


def _dense_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``value`` rows that connect exactly those within ``max_bits``, without listing pairs.

    Every value visits the points near it: half of the bits away as a host, the other half
    as a guest. Two values within ``max_bits`` meet at some point as host and guest, and all
    that meet at a point with a host are truly linked to that host. A point has as many
    visitors as there are ways to flip bits, however many values there are.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    visits = (values.select("value", F.explode(_masks(far)).alias("mask"))
              .select("value", F.col("value").bitwiseXOR(F.col("mask")).alias("point"),
                      (F.bit_count("mask") <= near).alias("host")))
    met = visits.groupBy("point").agg(F.min(F.when(F.col("host"), F.col("value"))).alias("a"),
                                      F.collect_set("value").alias("all"))
    return (met.filter("a is not null and size(all) > 1").select("a", F.explode("all").alias("b"))
            .filter("a != b").distinct())


def near_links(values: DataFrame, max_bits: int = 3, crowd: int = 1000) -> DataFrame:
    """Links ``a, b`` that connect the distinct 64-bit ``value`` rows differing in up to ``max_bits`` bits.

    The bits form a ring of ``max_bits + 1`` segments. If two values differ in at most
    ``max_bits`` bits, then from some segment on every chain of consecutive segments stays
    within its proportional share of the differences: none in the first segment, at most one
    in the first two, and so on. Candidates are joined on the first two segments, one side
    with every single flip in the second; longer chains prune them before the full distance.

    Values in a key shared by over ``crowd`` of them are linked through common
    neighbours instead (``_dense_links``); this finds the same components at a cost in
    proportion to their number.
    """
    if max_bits == 0:
        return values.select(F.col("value").alias("a"), F.col("value").alias("b")).limit(0)
    parts = max_bits + 1
    bounds = [BITS * j // parts for j in range(parts + 1)]
    width = [b - a for a, b in zip(bounds, bounds[1:])]
    homes, visits = [], []
    for s in range(parts):
        second = width[(s + 1) % parts]
        key = F.shiftrightunsigned(_turned(F.col("value"), bounds[s]), BITS - width[s] - second)
        homes.append(F.struct(F.lit(s).alias("start"), key.alias("key")))
        visits += [F.struct(F.lit(s).alias("start"), key.bitwiseXOR(F.lit(flip)).alias("key"))
                   for flip in [0, *(1 << j for j in range(second))]]
    home = values.select("value", F.explode(F.array(*homes)).alias("at")).select("at.*", F.col("value").alias("a"))
    visit = values.select("value", F.explode(F.array(*visits)).alias("at")).select("at.*", F.col("value").alias("b"))

    crowded = stored(home.groupBy("start", "key").count().filter(F.col("count") > crowd).select("start", "key"),
                     "crowded")
    many = not crowded.isEmpty()
    if many:
        home = home.join(crowded, ["start", "key"], "left_anti")
    apart = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for s in range(parts):
        chain, bits = F.lit(True), 0
        for n in range(1, parts + 1):
            bits += width[(s + n - 1) % parts]
            chain = chain & (F.bit_count(F.shiftrightunsigned(_turned(apart, bounds[s]), BITS - bits))
                             <= n * max_bits // parts)
        within = within | ((F.col("start") == s) & chain)
    # Both sides have many rows for each value, which Spark's size estimates leave out: it would broadcast one of them.
    pairs = home.join(visit.hint("merge"), ["start", "key"])
    links = pairs.filter((F.col("a") < F.col("b")) & within).select("a", "b").distinct()
    if many:
        members = (visit.join(crowded, ["start", "key"], "left_semi").select(F.col("b").alias("value")).distinct())
        links = links.union(_dense_links(members, max_bits))
    return links


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and its group of near copies.

    Returns one row per row of ``docs``: ``doc_id``, ``text_key`` (tells apart texts with the
    same id), ``fingerprint`` (long), ``component_id``, the smallest id that can be
    reached over links of at most ``max_bits`` differing bits, the document's own included, and
    ``root``, the smallest fingerprint in the group. Only ``root`` tells groups apart for certain:
    groups without ids share the null ``component_id``, and so do groups that use one id twice.
    Texts without words, null ones too, have fingerprint 0 and are linked like any other.
    Null ids never name a group unless all of its ids are null. Other columns are ignored.

    Equal fingerprints are one node, so exact copies cost nothing in the search.
    """
    prints = stored(docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"),
                                fingerprints(F.col(text), shingle).alias("fingerprint")), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-nodes")
    group = components(near_links(nodes.select(F.col("fingerprint").alias("value")), max_bits))
    rooted = nodes.join(group, nodes.fingerprint == group.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "root")

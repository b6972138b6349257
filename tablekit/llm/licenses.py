"""Known licences in documents, by digests of their canonical text.

A text is brought to a canonical form in which two copies of one licence are equal although
their case, punctuation, line breaks, copyright lines or spelling differ. The digest of that form
is joined with those of known licences. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.license_names import notices, titles
from tablekit.llm.staging import bound, stored, text_key

#: Spellings that licences use for one another; the second replaces the first.
SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("copyright holder", "copyright owner"),
    ("per cent", "percent"),
    ("favour", "favor"),
    ("merchantibility", "merchantability"),
    ("whilst", "while"),
    ("organisation", "organization"),
    ("share alike", "sharealike"),
    ("no derivatives", "noderivatives"),
)

#: How a notice leads up to the licence's name; "licensed under" stands for all of these.
LEAD = (r"^(?:(?:unless|except where) otherwise (?:noted|stated|specified) )?"
        r"(?:(?:this|the|these|all|our) (?:\p{L}+ ){1,3}(?:is|are) )?"
        r"(?:licensed|released|distributed|published|provided|shared|(?:made )?available) under "
        r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?")
#: What may follow the name: where to find the full text.
TAIL = r" see (?:the )?(?:license|copying)(?: [\p{L}\p{N}]+){0,6}$"
#: The holder's name and the numbers of the conditions in licences of the BSD kind.
BEFORE_HOLDER = "neither the name of|provided by|in no event shall"
HOLDER = rf"({BEFORE_HOLDER}) (?:(?!{BEFORE_HOLDER}).)+?(?= (?:nor the names|as is|be liable))"
NUMBER = r"\b[0-9] (?=redistributions|neither)"


#: A line that names who holds the copyright: the word or sign, then a year, another sign or a blank to fill in.
COPYRIGHT_LINE = r"(?m)^[\s*#/;-]*+(?:copyright|\(c\)|©)(?=[^a-z\n]*(?:[0-9]|\(c\)|©|<|\[)).*$"


def plain_lines(text: Column) -> Column:
    """Lower-case words with single spaces between them; line breaks stay, copyright lines go."""
    def without_holders(lower: Column) -> Column:
        named = lower.contains("copyright") | lower.contains("(c)") | lower.contains("©")
        return F.when(named, F.regexp_replace(lower, COPYRIGHT_LINE, "")).otherwise(lower)

    return F.regexp_replace(bound(F.lower(text), without_holders), r"[^\p{L}\p{N}\n]++", " ")


def common_form(plain: Column) -> Column:
    """A part of ``plain_lines`` as one line, with one spelling for each word and without the holders' names."""
    words = F.trim(F.regexp_replace(plain, r"\s*\n\s*", " "))
    for old, new in SPELLINGS:
        words = F.replace(words, F.lit(old), F.lit(new))
    return bound(words, lambda w: F.when(
        w.contains("redistributions of source code"), F.regexp_replace(F.regexp_replace(w, HOLDER, "$1"), NUMBER, "")).otherwise(w))


def digest(plain: Column) -> Column:
    """The digest of a part of ``plain_lines`` in its common form, notices without lead and tail; null if it has no words."""
    def notice(w: Column) -> Column:
        return F.when(w.contains(" under "), F.regexp_replace(F.regexp_replace(w, LEAD, "licensed under "), TAIL, "")).otherwise(w)

    return bound(bound(common_form(plain), notice), lambda w: F.when(w != "", F.sha2(w, 256)))


#: Words from which a known text counts as a licence of its own that may stand anywhere in a document.
FULL_TEXT = 50


def full_texts(known: DataFrame) -> list[tuple[str, str]]:
    """The common forms of the known full texts, without those that hold another text of their licence."""
    rows = known.select("license", common_form(plain_lines(F.col("text"))).alias("words")).filter(
        F.size(F.split("words", " ")) >= FULL_TEXT).distinct().collect()
    kept: list[tuple[str, str]] = []
    for license, words in sorted(((r["license"], r["words"]) for r in rows), key=lambda r: (len(r[1]), r)):
        if not any(license == name and short in words for name, short in kept):
            kept.append((license, words))
    return kept


def telling_words(texts: list[str]) -> list[str]:
    """A few long words of which each text holds one, so that other documents need no comparison."""
    respelled = " ".join(new for _, new in SPELLINGS)
    left = [{w for w in t.split() if w not in respelled} for t in texts]
    found = []
    while left:
        best = max(set().union(*left), key=lambda w: (sum(w in t for t in left) * (len(w) > 9), len(w), w))
        found.append(best)
        left = [t for t in left if best not in t]
    return found


def held_licenses(text: Column, known: list[tuple[str, str]]) -> Column:
    """The names of the full texts that stand anywhere in a text, at whole words."""
    def held(words: Column) -> Column:
        padded = F.concat(F.lit(" "), words, F.lit(" "))
        return bound(padded, lambda w: F.array_compact(F.array(
            *[F.when(w.contains(f" {full} "), F.lit(license)) for license, full in known])))

    return bound(common_form(plain_lines(text)), held)


def copies(license: str, text: str) -> list[str]:
    """A licence's text as it stands, without its title, and under each title that copies bear."""
    paragraphs = text.strip().split("\n\n")
    while len(paragraphs) > 1 and len(paragraphs[0].split()) < 15 and not paragraphs[0].strip()[0].isdigit():
        del paragraphs[0]
    body = "\n\n".join(paragraphs)
    terms, end, _ = body.partition("END OF TERMS AND CONDITIONS")
    bodies = [body, terms, terms + end] if end else [body]  # advice on how to use the licence may follow the terms
    heads = ["", *titles(license)]
    if len(body) < 5000:  # the short ones follow a line of their holder's
        heads += [f"{head}\n\nAll rights reserved." for head in heads]
    return [text, *[f"{head}\n\n{part}" for head in heads for part in bodies],
            *[text[:text.index(end)] + tail for tail in ("", end) if end]]


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences and licence notices that come with this package: ``license, text``.

    Each file in ``license_texts`` is named by a licence's SPDX identifier and holds its text, or one
    notice to a line if its name ends in ``.notices``. A text comes once for each title that its copies bear.
    Short notices are made from the names of the licences.
    """
    rows = notices()
    for file in sorted(files("tablekit.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        if name.endswith(".notices"):
            rows += [(name.removesuffix(".notices"), line) for line in text.splitlines() if line.strip()]
        else:
            rows += [(name, copy) for copy in copies(name, text)]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The known licences that each document is or holds.

    Each document is compared as a whole, and so are its paragraphs (parted by empty lines) and
    its lines. Full texts of licences are also found between other words. ``known`` has ``license, text``; every
    task holds its full texts, so it must be a list of licences, not a corpus. Returns one row per row of ``docs``: ``doc_id``,
    ``whole_license`` (the document is nothing but this licence; the first by name if several are
    equal) and ``licenses`` (sorted, without repeats). Null and empty texts have none. Other columns are ignored.
    """
    digests = stored(known.select("license", digest(plain_lines(F.col("text"))).alias("digest")).filter("digest is not null")
                     .distinct(), "license-digests")
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))

    def parts(plain: Column) -> Column:
        smaller = F.when(plain.contains("\n"), F.array_distinct(F.concat(
            F.split(plain, r"\n"), F.when(plain.rlike(r"\n ?\n"), F.split(plain, r"\n ?\n")).otherwise(F.array()))))
        return F.concat(F.array(F.struct(F.lit(True).alias("whole"), plain.alias("part"))),
                        F.coalesce(F.transform(smaller, lambda t: F.struct(F.lit(False).alias("whole"), t.alias("part"))),
                                   F.array().cast("array<struct<whole:boolean,part:string>>")))

    full = full_texts(known)
    hits = (rows.filter("text is not null")
            .select("doc_id", "text_key", F.explode(bound(plain_lines(F.col("text")), parts)).alias("p"))
            .select("doc_id", "text_key", "p.whole", digest(F.col("p.part")).alias("digest")).join(digests, "digest")
            .select("doc_id", "text_key", "whole", "license"))
    if full:
        marks = [F.lower("text").contains(word) for word in telling_words([words for _, words in full])]
        hits = hits.unionByName(rows.filter(reduce(or_, marks)).select(
            "doc_id", "text_key", F.lit(False).alias("whole"), F.explode(held_licenses(F.col("text"), full)).alias("license")))
    found = stored(hits.groupBy("doc_id", "text_key").agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("whole_license"),
                                                          F.array_sort(F.collect_set("license")).alias("licenses")), "license-hits")
    keys = rows.select("doc_id", "text_key")
    return keys.join(found, keys["doc_id"].eqNullSafe(found["doc_id"]) & (keys["text_key"] == found["text_key"]), "left").select(
        keys["doc_id"], "whole_license", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))

"""Passages that repeat within or across documents, removed word by word.

A window of ``length`` words is repeated only if the half-length windows inside it are. So
windows of half the length are counted first, and only those repeated are extended to the full
length and counted again. On the first level one half-length window stands for all full
windows around it: the one with the smallest hash, which equal full windows share. That is
about a tenth of all windows.

A count finds windows that occur once, and where; what is left of the candidates is repeated.
So a passage that thousands of documents share never has its places gathered or joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes of a text that are split into words at once.
BLOCK = 1 << 20
WINDOWS = "hash long, row_key long, at int"


def word_blocks(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, split at ASCII white space, in lists of bounded size."""
    data, start = (text or "").encode("utf-8", "surrogatepass"), 0
    while start < len(data):
        cut = SPACE.search(data, min(start + BLOCK, len(data)))
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end + 1


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of each pair, in order."""
    h = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every window of ``length`` words, put together from windows of half the length."""
    hashes, reach = words, 1
    while 2 * reach <= length:
        hashes, reach = _mixed(hashes[:-reach], hashes[reach:]), 2 * reach
    rest = length - reach
    return _mixed(hashes[:len(hashes) - rest], hashes[rest:]) if rest else hashes


def first_least(values: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` values the place of its smallest, the first of equals."""
    at, reach = np.arange(len(values)), 1

    def smaller(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    while 2 * reach <= span:
        at, reach = smaller(at[:-reach], at[reach:]), 2 * reach
    rest = span - reach
    return smaller(at[:len(at) - rest], at[rest:]) if rest else at


class Windows:
    """The windows of one text on both levels."""

    def __init__(self, text: str | None, length: int):
        parts = [np.fromiter(map(xxhash.xxh3_64_intdigest, block), np.uint64, len(block)) for block in word_blocks(text)]
        self.words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        self.length, self.half = length, (length + 1) // 2
        self.anchor = np.zeros(0, np.int64)
        if len(self.words) >= length:
            self.halves = window_hashes(self.words, self.half)
            self.anchor = first_least(self.halves, length - self.half + 1)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The half-length windows that stand for the others: hashes and places."""
        at = self.anchor[np.flatnonzero(np.diff(self.anchor, prepend=-1))]
        return (self.halves[at] if len(at) else self.words[:0]), at

    def candidates(self, single_anchors) -> np.ndarray:
        """The full windows whose half-length window isn't among those that occur once."""
        if not len(self.anchor):
            return self.anchor
        single = np.zeros(len(self.halves), dtype=bool)
        if single_anchors is not None:
            single[np.asarray(single_anchors, dtype=np.int64)] = True
        return np.flatnonzero(~single[self.anchor])

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Which words lie in a window that begins at one of ``starts``."""
        edge = np.zeros(len(self.words) + 1, dtype=np.int64)
        edge[starts] += 1
        edge[starts + self.length] -= 1
        return np.cumsum(edge[:-1]) > 0


def _rows(hashes: np.ndarray, key: int, at: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"hash": hashes.view(np.int64), "row_key": np.full(len(at), key, np.int64),
                         "at": at.astype(np.int32)})


def _batched(frames: Iterator[pd.DataFrame], rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """The same rows in fewer and larger frames."""
    held, n = [], 0
    for frame in frames:
        held.append(frame)
        n += len(frame)
        if n >= rows:
            yield pd.concat(held)
            held, n = [], 0
    if held:
        yield pd.concat(held)


def _singles(windows: DataFrame, name: str) -> DataFrame:
    """Per ``row_key`` the places of its windows that occur nowhere else.

    Where the count is 1 the minima are those of the only row, so plain sums and minima, combined
    before the shuffle, are enough.
    """
    counted = windows.groupBy("hash").agg(F.count("*").alias("n"), F.min("row_key").alias("row_key"), F.min("at").alias("at"))
    return counted.filter("n = 1").groupBy("row_key").agg(F.collect_list("at").alias(name))


def remove_repeats(docs: DataFrame, length: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that lies in a repeated window of ``length`` words.

    A window is repeated if the same words also start anywhere else, in the same document or
    another one; all windows are judged on the input. Words are split at ASCII white space
    and compared as they are.

    Returns one row per row of ``docs``: ``doc_id, n_words, n_removed`` and ``kept_text``, the words left,
    joined by single spaces. Null and empty texts have no words and give an empty text. Rows
    repeated whole repeat each other's windows. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(doc_id), F.col(text)).alias("row_key"),
                       F.col(text).alias("text"))

    def halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield from _batched(_rows(hashes, key, at) for key, t in zip(b["row_key"], b["text"])
                                for hashes, at in [Windows(t, length).anchors()] if len(at))

    def extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def windows(b: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for key, t, single in zip(b["row_key"], b["text"], b["anchors"]):
                w = Windows(t, length)
                at = w.candidates(single)
                if len(at):
                    yield _rows(window_hashes(w.words, length)[at], key, at)

        for b in batches:
            yield from _batched(windows(b))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, anchors: pd.Series, singles: pd.Series) -> pd.DataFrame:
        out = []
        for t, anchor, single in zip(texts, anchors, singles):
            w = Windows(t, length)
            at = w.candidates(anchor)
            if single is not None and len(at):
                at = np.setdiff1d(at, single, assume_unique=True)
            gone, seen, kept = w.covered(at), 0, []
            for block in word_blocks(t):
                stay = (~gone[seen:seen + len(block)]).tolist()
                kept += [word for word, stays in zip(block, stay) if stays]
                seen += len(block)
            out.append((seen, int(gone.sum()), b" ".join(kept).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    anchors = _singles(rows.select("row_key", "text").mapInPandas(halves, WINDOWS), "anchors")
    halved = rows.join(anchors, "row_key", "left")
    # All columns go in: so both joins need the same shuffled texts, and Spark writes them once.
    singles = _singles(halved.mapInPandas(extended, WINDOWS), "singles")
    found = halved.join(singles, "row_key", "left").select("doc_id", cut("text", "anchors", "singles").alias("cut"))
    return found.select("doc_id", "cut.*")

"""Secrets in texts, found through a trigram index of the rules' patterns.

Most rules can only match a text that holds certain fixed strings. From each pattern a
Boolean query over trigrams is derived; each batch of documents gets an inverted index of the
trigrams in those queries, and only documents in the intersected postings are scanned with
the pattern itself. A rule whose pattern demands no trigram scans every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that are indexed at once.
INDEX_BYTES = 4 << 20
SPANS = "array<struct<kind:string,start:long,end:long,value_start:long,value_end:long>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern, and the group that holds its value, of ``least`` characters at least."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    def regex(self) -> re.Pattern:
        """The compiled pattern; only ASCII letters have two cases."""
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=12, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]+", least=16),
)
#: Formats that the services themselves publish.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

#: A query is a set of alternatives; each is a set of trigrams that must all occur. An empty alternative is always true.
Query = frozenset


def _all(a: Query, b: Query) -> Query:
    """Both queries."""
    return frozenset(x | y for x in a for y in b)


def trigram_query(pattern: str, most: int = 64) -> Query:
    """What every match of ``pattern`` must contain, as alternatives of lower-case trigrams.

    Walks the parsed pattern with the set of texts that the part so far can end on while it
    is fixed. Branches give alternatives, sequences join them, and whatever may vary
    ends the fixed text. With over ``most`` alternatives the part counts as free.
    """
    def close(texts: set[str] | None) -> Query:
        if texts is None:
            return frozenset([frozenset()])
        return frozenset(frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts)

    def walk(nodes) -> tuple[Query, set[str]]:
        """The query of a sequence up to its last fixed run, and the texts of that run."""
        query, run = frozenset([frozenset()]), {""}
        for kind, value in nodes:
            texts = None
            if kind is op.LITERAL and value < 128:
                texts = {chr(value).lower()}
            elif kind is op.IN and len(value) <= 8 and all(k is op.LITERAL and c < 128 for k, c in value):
                texts = {chr(c).lower() for _, c in value}
            elif kind is op.SUBPATTERN:
                texts, inner = exact(value[3]), value[3]
            elif kind is op.BRANCH:
                inner, each = None, [exact(x) for x in value[1]]
                texts = None if None in each else set().union(*each)
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
                low, high, inner = value
                once = exact(inner)
                texts = {""} | once if once is not None and (low, high) == (0, 1) else None
            elif kind is op.AT:
                texts = {""}
            if texts is not None and len(run) * len(texts) <= most:
                run = {a + b for a in run for b in texts}
                continue
            query, run = _all(query, close(run)), {""}
            if texts is not None:
                run = texts
            elif kind is op.SUBPATTERN or kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
                query = _all(query, whole(inner))
            elif kind is op.BRANCH:
                query = _all(query, frozenset().union(*map(whole, value[1])))
            if len(query) > most:
                query = frozenset([frozenset()])
        return query, run

    def exact(nodes) -> set[str] | None:
        """All texts that a sequence can match, if they are few and fixed."""
        texts = {""}
        for node in nodes:
            query, run = walk([node])
            fixed = node[0] in (op.LITERAL, op.IN, op.AT, op.SUBPATTERN, op.BRANCH, op.MAX_REPEAT, op.MIN_REPEAT)
            if not fixed or node[0] is op.LITERAL and node[1] >= 128 or query != frozenset([frozenset()]) or run == {""}:
                return None
            texts = {a + b for a in texts for b in run}
            if len(texts) > most:
                return None
        return texts

    def whole(nodes) -> Query:
        query, run = walk(nodes)
        return _all(query, close(run))

    return whole(parser.parse(pattern))


class TrigramIndex:
    """Which texts of a batch hold which of the wanted trigrams, upper-case ASCII letters counted as lower-case."""

    def __init__(self, wanted: frozenset[str]):
        self.number = {t: i + 1 for i, t in enumerate(sorted(wanted))}
        self.lookup = np.zeros(1 << 24, dtype=np.uint8 if len(wanted) < 256 else np.uint32)
        for trigram, i in self.number.items():
            a, b, c = trigram.encode()
            self.lookup[a << 16 | b << 8 | c] = i

    def postings(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """For each wanted trigram the ascending positions of the texts that hold it."""
        data = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0", dtype=np.uint8)
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 2)
        code = data[:-2].astype(np.uint32) << 16
        code |= data[1:-1].astype(np.uint32) << 8
        code |= data[2:]
        found = self.lookup[code]
        at = np.flatnonzero(found)
        holder, found = np.searchsorted(ends, at, side="right"), found[at]
        return {t: np.unique(holder[found == i]) for t, i in self.number.items()}


def _candidates(query: Query, postings: dict[str, np.ndarray], n: int) -> np.ndarray:
    """The texts that satisfy a trigram query."""
    hit = np.zeros(n, dtype=bool)
    for needed in query:
        if not needed:
            hit[:] = True
            break
        lists = sorted((postings[t] for t in needed), key=len)
        both = lists[0]
        for more in lists[1:]:
            both = np.intersect1d(both, more, assume_unique=True)
        hit[both] = True
    return np.flatnonzero(hit)


class Scanner:
    """Finds the spans of ``rules`` in batches of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(i, r, self._shortened(r).regex(), trigram_query(r.pattern)) for i, r in enumerate(rules)]
        self.index = TrigramIndex(frozenset(t for *_, q in self.rules for needed in q for t in needed))

    @staticmethod
    def _shortened(rule: Rule) -> Rule:
        """A single repeated character class needn't stop at each short run: the run is greedy, so its least length can go in."""
        parsed = parser.parse(rule.pattern)
        if rule.group == 0 and len(parsed) == 1 and rule.pattern.endswith("]+") and parsed[0][0] is op.MAX_REPEAT:
            return Rule(rule.kind, f"{rule.pattern[:-1]}{{{rule.least},}}", rule.least, 0, rule.any_case)
        return rule

    def scan(self, texts: list[str]) -> list[list[tuple]]:
        """For each text its spans ``(kind, start, end, value_start, value_end)``, by start, then in the rules' order."""
        found: list[list[tuple]] = [[] for _ in texts]
        begin = 0
        while begin < len(texts):
            block, total = [], 0
            while begin + len(block) < len(texts) and (not block or total < INDEX_BYTES):
                block.append(texts[begin + len(block)].encode("utf-8", "surrogatepass"))
                total += len(block[-1])
            postings = self.index.postings(block)
            for order, rule, regex, query in self.rules:
                for i in _candidates(query, postings, len(block)):
                    for m in regex.finditer(texts[begin + i]):
                        a, b = m.span(rule.group)
                        if b - a >= rule.least:
                            found[begin + i].append((m.start(), order, rule.kind, m.end(), a, b))
            begin += len(block)
        return [[(kind, start, end, a, b) for start, _, kind, end, a, b in sorted(spans)] for spans in found]


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets in a string column: an array of ``kind, start, end`` and the value's own ``value_start, value_end``.

    Positions count code points, ends are exclusive. Spans of one kind don't overlap; those
    of different kinds may. They are ordered by start, then by the order of the rules. Null
    and empty texts have none.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "value_start", "value_end")
        found = scanner().scan([t or "" for t in texts])
        return pd.Series([[dict(zip(names, s)) for s in each] for each in found], dtype=object)

    made: list[Scanner] = []

    def scanner() -> Scanner:
        if not made:  # once for each Python worker
            made.append(Scanner(rules))
        return made[0]

    return spans(text)


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with the value of each span replaced by ``mark``; overlapping values get one mark.

    The time grows with the text's length and its number of spans, not with their product.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array([_masked(t.as_py(), v.as_py(), mark) if v.is_valid and len(v) else t.as_py()
                         for t, v in zip(texts, values)], pa.string())

    return cut(text, F.transform(spans, lambda s: F.struct(s.value_start.alias("start"), s.value_end.alias("end"))))


def _masked(text: str, values: list[dict], mark: str) -> str:
    parts, done = [], 0
    for start, end in sorted((v["start"], v["end"]) for v in values):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])

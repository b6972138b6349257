"""Quality rules on documents and on the hosts they come from."""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.staging import stored

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list, window: int = 3) -> int:
    """How many words stand in a run of ``window`` words that the list holds twice or more."""
    total = len(words) - window + 1
    if total < 2:
        return 0
    number: dict = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    runs, kinds = ids[:total], len(number)
    for i in range(1, window):
        if kinds * len(number) >= 1 << 62:  # renumber the runs so far, lest the next product overflows
            runs = np.unique(runs, return_inverse=True)[1]
            kinds = total
        runs = runs * len(number) + ids[i:i + total]
        kinds *= len(number)
    order = np.sort(runs)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    repeated = np.isin(runs, again)
    covered = np.zeros(len(words), dtype=bool)
    for i in range(window):
        covered[i:i + total] |= repeated
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The figures of ``STATS`` for one text; words are split at ASCII white space, null counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def text_stats(text: Column) -> Column:
    """``measure`` of a string column, as a struct with the fields of ``STATS``."""
    @F.pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[f.split()[0] for f in STATS.split(", ")])

    return stats(text)


def rule_failures(stats: str, min_words: int = 50, max_repeated: int = 50) -> dict[str, Column]:
    """The rules of a document, by name: too few words; over ``max_repeated`` percent of the words in repeated runs."""
    s = F.col(stats)
    return {"short": s.n_words < min_words, "repetitive": 100 * s.n_repeat_words > max_repeated * s.n_words}


def _beta_prior(hosts: DataFrame, rules: list[str]) -> dict[str, tuple[float, float]]:
    """For each rule the beta distribution that host failure rates follow, by the method of moments.

    One aggregate over the hosts. The variance that small hosts have by chance is taken off.
    Without spread among the hosts the prior is worth as many documents as an average host has.
    """
    rate = {r: F.col(r) / F.col("n_docs") for r in rules}
    row = hosts.agg(F.count("*").alias("hosts"), F.avg("n_docs").alias("size"), F.avg(1 / F.col("n_docs")).alias("inverse"),
                    *[F.avg(rate[r]).alias(f"mean_{r}") for r in rules],
                    *[F.var_pop(rate[r]).alias(f"var_{r}") for r in rules]).first()
    prior = {}
    for r in rules:
        mean, var = row[f"mean_{r}"] or 0.0, row[f"var_{r}"] or 0.0
        mean = min(max(mean, 1e-6), 1 - 1e-6)
        spread = mean * (1 - mean)
        true_var = var - spread * (row["inverse"] or 0.0)
        weight = spread / true_var - 1 if 0 < true_var < spread else row["size"] or 1.0
        weight = min(max(weight, 1.0), max(row["size"] or 1.0, 1.0))
        prior[r] = (mean * weight, (1 - mean) * weight)
    return prior


def host_verdicts(docs: DataFrame, host: str, failures: dict[str, Column], min_share: float = 0.5) -> DataFrame:
    """Failure rates of the hosts in ``docs`` and whether each host is rejected.

    Returns one row per ``host``, the null host included: ``n_docs``, ``<rule>_rate`` for each
    rule, ``any_rate`` for documents that break at least one, and ``host_failed``. A rate is the host's
    share of failing documents, shrunk towards the other hosts' by a beta prior fitted to all of them.

    A host fails if its documents break rules clearly more often than usual, the usual rate being
    the mean of all hosts. Its shrunk rate must lie above that by three standard deviations, so a host
    with few documents needs more than its own bad luck to fail; and the share of its documents
    that break no rule must be less than ``min_share`` of the usual one, so a large host
    doesn't fail for a small difference.
    """
    broken = {**failures, "any": reduce(or_, failures.values(), F.lit(False))}
    counted = stored(docs.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), *[F.sum(fails.cast("long")).alias(r) for r, fails in broken.items()]), "hosts")
    prior = _beta_prior(counted, list(broken))
    rates = {r: (F.col(r) + a) / (F.col("n_docs") + a + b) for r, (a, b) in prior.items()}
    a, b = prior["any"]
    usual, rate = a / (a + b), rates["any"]
    deviation = F.sqrt(rate * (1 - rate) / (F.col("n_docs") + a + b + 1))
    failed = (rate - 3 * deviation > usual) & (1 - F.col("any") / F.col("n_docs") < min_share * (1 - usual))
    return counted.select("host", "n_docs", *[x.alias(f"{r}_rate") for r, x in rates.items()],
                          failed.alias("host_failed"))


def judge(docs: DataFrame, host: str = "source", stats: str = "stats", min_words: int = 50, max_repeated: int = 50,
          min_share: float = 0.5) -> DataFrame:
    """Add ``verdict`` to documents that carry their ``text_stats`` in the column ``stats``.

    ``verdict`` is a struct of ``base_failed`` (the document breaks a rule), ``host_failed``
    (its host does so far more often than others, see ``host_verdicts``) and ``kept`` (neither). A null host counts as one
    host. An input column named ``verdict`` is replaced; all others stay, whatever
    their names. ``docs`` is read twice, so pass a stored table: its statistics are costly.
    """
    rules = rule_failures(stats, min_words, max_repeated)
    hosts = host_verdicts(docs, host, rules, min_share)
    failed = reduce(or_, rules.values(), F.lit(False))
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col(host).alias("at_host"), failed.alias("base_failed"))
    joined = packed.join(hosts.select("host", "host_failed"), F.col("at_host").eqNullSafe(F.col("host")), "left")
    verdict = F.struct("base_failed", "host_failed", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))
    return joined.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns if c != "verdict"],
                         verdict.alias("verdict"))

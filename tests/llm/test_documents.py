"""Each operator against a plain version of itself, on small tables with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.llm import (chat, components, decontaminate, hosts, importance, licenses, mixing, secrets, simhash,
                          substrings, token_counts)

SPACE = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, source string, n_words string, value string, id string"


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, ties, repeated rows, null, empty and one long text."""
    rng = random.Random(5)
    shared, base = prose(rng, 60, 5000), prose(rng, 300, 5000)
    texts = [None, "", "   \n\t", "one", "one two", "a b c d", "Ä É x_y", shared, base, base]
    for i in range(30):
        words = base.split()
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words[:rng.choice([300, 299])]))
        texts.append(f"{prose(rng, 40, 5000)}\n{shared if i % 3 else ''}\n{prose(rng, rng.randrange(90), 5000)}")
    texts.append(prose(rng, 60_000, 100_000))
    out = [(i, t, f"host{i % 3}" if i % 7 else None, "x", "y", "z") for i, t in enumerate(texts)]
    return out + [(None, base, None, None, None, None), (None, None, "host1", None, None, None), out[8], out[8], out[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def same(got, want):
    order = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def groups(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return [find(x) for x in range(n)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1001), (1002, 1000)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in (1000, 1001, 1002)}


def test_fingerprints_and_groups(rows, docs, none):
    import xxhash

    def plain(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [plain(r[1]) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    root = groups(len(rows), links)
    least = {g: min((r[0] for r, h in zip(rows, root) if h == g and r[0] is not None), default=None) for g in root}
    got = simhash.near_duplicates(docs).collect()
    same([(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got],
         [(r[0], p, least[g]) for r, p, g in zip(rows, prints, root)])
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("crowd", [1000, 4])
def test_links_connect_all_near_values(spark, crowd):
    rng = random.Random(crowd)
    values = {rng.getrandbits(64) for _ in range(200)}
    for v in list(values)[:12]:
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4]))) for _ in range(20)}
    values = sorted(np.array(list(values), dtype=np.uint64).view(np.int64).tolist())
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 3
    want = groups(len(values), [(i, j) for i in range(len(values)) for j in range(i) if near(values[i], values[j])])
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "value long"), 3, crowd).collect()
    assert all(near(a, b) for a, b in links)
    place = {v: i for i, v in enumerate(values)}
    assert groups(len(values), [(place[a], place[b]) for a, b in links]) == want


def test_candidate_pairs_are_not_joined_by_broadcast(spark):
    values = spark.range(1000).select(F.xxhash64("id").alias("value"))
    plan = simhash.near_links(values)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("length", [5, 35])
def test_repeated_passages(rows, docs, none, length):
    texts = [(r[1] or "").encode().split() for r in rows]
    count = Counter(tuple(w[i:i + length]) for w in texts for i in range(len(w) - length + 1))
    want = []
    for r, w in zip(rows, texts):
        gone = {j for i in range(len(w) - length + 1) if count[tuple(w[i:i + length])] > 1 for j in range(i, i + length)}
        want.append((r[0], len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    same(substrings.remove_repeats(docs, length).collect(), want)
    assert substrings.remove_repeats(none, length).count() == 0


def test_text_statistics(rows):
    for text in [r[1] for r in rows[:-6]] + ["a b a b a b", "x\nx\n x\n\n\n", "# | <a> $5\nb", "a b c a b c d"]:
        words = (text or "").encode().split()
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, g in enumerate(zip(words, words[1:], words[2:])) if runs[g] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
        assert hosts.measure(text) == (len(words), sum(c not in SPACE for c in text or ""),
                                       sum(c in "#*$%&|<>" for c in text or ""),
                                       sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_bad_hosts_fail_and_small_ones_get_the_benefit_of_the_doubt(spark):
    good, bad = " ".join(map(str, range(60))), "too short"
    table = [(i, "farm", bad if i % 50 else good) for i in range(300)] + [(i, "press", good) for i in range(300)]
    table += [(i, f"small{i}", good if i % 4 else bad) for i in range(40)] + [(1, None, good), (2, "empty", None)]
    docs = spark.createDataFrame(table, "id long, host string, verdict string").withColumn("stats", hosts.text_stats("verdict"))
    got = hosts.judge(docs.withColumnRenamed("verdict", "text"), "host", "stats").collect()
    assert len(got) == len(table)
    for r in got:
        assert r.verdict.base_failed == (r.text != good)
        assert r.verdict.host_failed == (r.host == "farm")
        assert r.verdict.kept == (r.text == good and r.host != "farm")
    assert hosts.judge(docs.limit(0), "host", "stats").count() == 0


def test_a_few_junk_hosts_among_thousands_fail(spark):
    # Made-up figures: 5 hosts of 50 documents with 48 bad ones, one with 45 % short and 45 % repetitive ones, one slightly worse.
    def figures(host, i):
        if host < 5:
            return host, i < 48, False
        return (host, i < 23, 23 <= i < 45) if host == 5 else (host, i < 5, False)

    table = spark.range(3000 * 50).select((F.col("id") / 50).cast("int").alias("host"), (F.col("id") % 50).alias("i"))
    usual = table.filter("host > 6").select("host", (F.col("i") < 2 + F.col("host") % 2).alias("short"), F.lit(False).alias("again"))
    docs = usual.union(spark.createDataFrame([figures(h, i) for h in range(7) for i in range(50)],
                                             "host int, short boolean, again boolean"))
    found = hosts.host_verdicts(docs, "host", {"short": F.col("short"), "repetitive": F.col("again")})
    assert sorted(r.host for r in found.filter("host_failed").collect()) == [0, 1, 2, 3, 4, 5]


def test_source_mix(spark, rows, docs, none):
    quality = spark.createDataFrame([(8, 4.0), (9, None)], "doc_id long, weight double")
    mixed = lambda d: mixing.mix(mixing.sized(d, quality), mixing.weights_by_rank(1, 2, 3), 3)
    got = mixed(docs).collect()
    size = Counter()
    for r in rows:
        size[r[2]] += len((r[1] or "").split())
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight, full = {s: i % 3 + 1 for i, s in enumerate(order)}, {}
    while True:
        rest = sum(size.values()) - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in order if x not in full) for s in order if s not in full}
        over = {s: 3.0 * size[s] for s in share if share[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    target = full | share
    assert len(got) == len(rows)
    taken, largest = Counter(), Counter()
    for r in got:
        assert r.source_size == size[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in order)
    same(mixed(docs.repartition(3)).collect(), [tuple(r) for r in got])
    assert mixed(none).count() == 0


def test_larger_weights_are_drawn_more_often(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(1).cast("long").alias("size"),
                                      F.when(F.col("id") % 2 == 0, 3.0).otherwise(1.0).alias("w"))
    keyed = docs.withColumn("key", mixing.sampling_key(F.col("w"), F.col("doc_id")))
    first = keyed.orderBy("key").limit(2000).agg(F.avg((F.col("w") == 3).cast("int"))).first()[0]
    assert 0.70 < first < 0.79


def test_secrets(spark):
    # Made-up credentials.
    texts = ["password = 'abcdefghijkl1' and AKIA" + "A1" * 9, "PASSWORD:short, token=" + "x" * 12, "é secret: \"" + "z9" * 8,
             "api_key=" + "0123456789abcdef" * 2, "deadbeef" * 2, "deadbee", "passwd==", "ghp_" + "a1" * 18, "ſecret=" + "q" * 20,
             "AKIA" + "B" * 13, None, "", "nothing here", "pass word: aaaaaaaaaaaaaaaa", "apikey='" + "K" * 12 + "' apikey: " + "L" * 13]
    base = {
        "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                              re.I | re.A), 2, 12),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18), "hex": (re.compile("[0-9a-f]+"), 0, 16)}
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, text string, kind int")
    scanned = table.withColumn("spans", secrets.secret_spans(F.col("text")))
    for r in scanned.withColumn("clean", secrets.redacted(F.col("text"), F.col("spans"))).collect():
        want = sorted((m.start(), k, kind, m.end()) for k, (kind, (p, g, n)) in enumerate(base.items())
                      for m in p.finditer(r.text or "") if len(m[g]) >= n)
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in base] == [(kind, a, b) for a, _, kind, b in want]
        hidden = {i for s in r.spans for i in range(s.value_start, s.value_end)}
        left = "".join("\0" if i in hidden else c for i, c in enumerate(r.text or ""))
        assert re.sub("\0+", "[secret]", left) == (r.clean or "")
    assert [r.id for r in scanned.filter("exists(spans, s -> s.kind = 'github')").collect()] == [7]


def test_trigram_queries_never_lose_a_match():
    for rule in secrets.RULES:
        assert all(len(t) == 3 for needed in secrets.trigram_query(rule.pattern) for t in needed)
    assert secrets.trigram_query("abc+def") == {frozenset(["def"])}
    for pattern, text in [("x?abcd", "abcd"), ("(ab|cd)ef", "cdef"), ("a{3}b", "aaab"), ("(?:foo)?bar", "bar"), ("a.c|xyz", "abc")]:
        assert any(all(t in text for t in needed) for needed in secrets.trigram_query(pattern)), pattern


@pytest.mark.parametrize("short", [[], ["one", "Two words!"]])
def test_benchmark_hits(spark, rows, docs, none, short):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda t: word.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    source = [r[1] for r in rows]
    items = [(1, " ".join(source[8].split()[5:25])), (2, source[11]), (3, "not anywhere " * 9), (4, None), (5, "--"),
             (1, " ".join(source[8].split()[5:25])), (None, source[8])] + [(10 + i, t) for i, t in enumerate(short)]
    windows = {}
    for i, t in items:
        w = cut(t)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).update([] if i is None else [str(i)])
    want = []
    for r in rows:
        w, hit, found = cut(r[1]), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (ids := windows.get(tuple(w[k:k + n]))) is not None:
                    hit |= set(range(k, k + n))
                    found |= ids
        want.append((r[0], len(w), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.benchmark_hits(docs, benchmark)
    same(got.select("doc_id", "n_words", "n_hit", "items").collect(), want)
    assert decontaminate.benchmark_hits(none, benchmark).count() == 0
    assert decontaminate.benchmark_hits(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()


def test_token_counts_of_chunks(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        counter = token_counts.PieceCounter(f.read(), chunk=64, overlap=8)
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice(["a", "the", " ", "  ", "\n", "é", "😀", "▁", "ing", "<s>", "x" * 40, " of "]) for _ in range(200))
        assert counter.count(text) == len(counter.model.encode(text))
    got = docs.select("text", token_counts.token_count(F.col("text"), path, chunk=500, overlap=20).alias("n")).collect()
    assert all(r.n == len(counter.model.encode(r.text or "")) for r in got)
    assert none.select(token_counts.token_count(F.col("text"), path)).count() == 0


def test_licenses(spark, none):
    known = licenses.known_licenses(spark)
    mit = known.filter("license = 'MIT' and length(text) > 500").first().text
    changed = "Copyright (c) 2020 Some One\n\n" + mit.upper().replace(" ", "\n  ", 40).replace("LICENSE", "Licence")
    table = [(1, mit, 0), (2, changed, 0), (3, "Intro.\n\n" + mit.split("\n\n")[0] + "\n\nOutro", 0), (4, mit[:-9], 0), (5, None, 0),
             (6, "", 0), (7, "Some text\n* Released under the MIT Licence!\nmore", 0), (7, "other", 0), (None, "SPDX-License-Identifier: MIT", 0)]
    found = licenses.scan_licenses(spark.createDataFrame(table, "doc_id long, text string, license int"), known)
    same([(r.doc_id, r.whole_license, r.licenses) for r in found.collect()],
         [(1, "MIT", ["MIT"]), (2, "MIT", ["MIT"]), (3, None, []), (4, None, []), (5, None, []), (6, None, []),
          (7, None, ["MIT"]), (7, None, []), (None, "MIT", ["MIT"])])
    assert licenses.scan_licenses(none, known).count() == 0


def test_complete_license_files_have_titles(spark):
    known = licenses.known_licenses(spark)
    text = {name: known.filter(F.col("license") == name).filter("length(text) > 500").first().text for name in ("MIT", "ISC")}
    holder = "\n\nCopyright (c) 2020 Some One\n\n"
    table = [(1, "MIT License" + holder + text["MIT"]), (2, "The MIT License (MIT)" + holder + text["MIT"]),
             (3, "ISC License" + holder + text["ISC"]), (4, "ISC License" + holder + text["MIT"])]
    found = licenses.scan_licenses(spark.createDataFrame(table, "doc_id long, text string"), known).collect()
    assert {r.doc_id: r.whole_license for r in found} == {1: "MIT", 2: "MIT", 3: "ISC", 4: None}


def test_common_licenses_and_their_notices(spark):
    known = licenses.known_licenses(spark)
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    want, table = {}, []

    def add(license, text):
        want[len(table)] = license
        table.append((len(table), text))

    for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "BSD-2-Clause", "BSD-3-Clause",
                 "Unlicense", "Zlib", "0BSD"):
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as f:
            add(name, f.read())
    add("Apache-2.0", table[0][1].split("   APPENDIX")[0])
    add("Apache-2.0", table[0][1].replace("[yyyy] [name of copyright owner]", "2020 Some One"))
    add("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\nAll rights reserved.\n\n" + table[8][1].replace(
        "the copyright holder nor", "Some One nor").replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "))
    for license, notice in [
            ("MIT", "This work is licensed under the MIT License."), ("CC-BY-NC-4.0", "Released under CC BY-NC 4.0."),
            ("MIT", "This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details"),
            ("CC-BY-SA-3.0", "The text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License"),
            ("GPL-2.0", "Distributed under the terms of the GNU General Public License v2 or later."), ("MPL-2.0", "License: MPL 2.0"),
            ("LGPL-2.1", "// SPDX-License-Identifier: LGPL-2.1-or-later"), (None, "This work is not licensed under the MIT License.")]:
        add(license, notice)
    found = licenses.scan_licenses(spark.createDataFrame(table, "doc_id long, text string"), known).collect()
    assert {r.doc_id: r.whole_license for r in found} == want


def test_resampling_leaves_out_what_the_target_lacks(spark):
    rng = random.Random(2)
    # Made-up insults mark a fifth of the texts.
    table = [(i, prose(rng, 150) + (" grumblefoo barnacle" * 3 if i % 5 == 0 else ""), "x") for i in range(1500)]
    table += [(None, None, None), (None, "", None)]
    docs = spark.createDataFrame(table, "doc_id long, text string, weight string")
    wanted = spark.createDataFrame([(i,) for i in range(0, 800) if i % 5], "doc_id long")
    got = importance.resample(docs, wanted, 0.8).collect()
    assert len(got) == round(0.8 * len(table)) and [*sorted(r.sampling_rank for r in got)] == [*range(1, len(got) + 1)]
    held = [r.doc_id for r in got if r.doc_id is not None and r.doc_id >= 800]
    assert sum(i % 5 == 0 for i in held) <= 5 and sum(i % 5 > 0 for i in held) >= 550
    assert importance.resample(docs.limit(0), wanted, 0.8).count() == 0


def test_conversations_read_back(spark):
    # Made-up turns that imitate the template.
    turns = [(1, 0, "user", "hi ### x: </turn>\n"), (1, 1, "assistant", r"\### a: </turn>\\ ok"), (1, 1, None, None),
             (2, 5, "ro:le\\", "#" * 7), (2, 3, "assistant", ""), (None, None, "assistant", "é\\"), (3, 0, "assistant", "a"),
             (3, 0, "assistant", "a")] + [(4, i, ("user", "assistant")[i % 2], f"{i}\\") for i in range(70)]
    want = []
    for conv in {t[0] for t in turns}:
        rows = sorted(((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv))
        said = "".join(t for _, r, t in rows if r == "assistant")
        want.append((conv, len(rows), hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in rows).encode()).hexdigest(),
                     len(said), hashlib.sha256(said.encode()).hexdigest()))
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, path int")
    got = chat.conversation_digests(table)
    same(got.drop("formatted_chars").collect(), want)
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_best_branches_of_a_reply_tree(spark):
    tree = [(1, 1, None, 1.0), (1, 2, 1, 0.0), (1, 3, 1, 5.0), (1, 4, 3, 5.0), (1, 5, 3, None), (1, 6, 99, 2.0), (2, 7, None, 0.0),
            (3, 8, 9, 0.0), (3, 9, 8, 0.0)]
    paths = chat.best_paths(spark.createDataFrame(tree, "tree long, id long, parent long, score double"), branches=2).collect()
    found = {}
    for r in sorted(paths, key=lambda r: -r.distance):
        found.setdefault((r.tree, r.path), []).append(r.id)
    assert found == {(1, 4): [1, 3, 4], (1, 5): [1, 3, 5], (2, 7): [7]}

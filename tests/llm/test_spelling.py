"""Near words and forms against comparing all words."""

import random
from collections import Counter

import pytest

from tablekit.llm.spelling import near_words, spelling_forms, word_counts


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) == len(a) + 1


def some_words(rng, letters, most):
    return {"".join(rng.choice(letters) for _ in range(rng.randint(1, most))) for _ in range(400)}


@pytest.mark.parametrize("letters,most,shortest", [("ab", 9, 1), ("abéÿz", 7, 2), ("aab", 14, 6)])
def test_all_near_pairs_are_found(spark, letters, most, shortest):
    words = [w for w in some_words(random.Random(most), letters, most) if len(w) >= shortest]
    words += ["a" * 3000, "a" * 3001, "a" * 1500 + "b" + "a" * 1500]
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string").repartition(3), shortest).collect()
    assert {frozenset(r) for r in found} == {frozenset((a, b)) for a in words for b in words if near(a, b)}


def test_forms_and_roots(spark):
    # Made-up words: a chain of misspellings, a tie between two forms, and one too rare for its neighbour.
    counts = {"station": 5000, "statoin": 7, "stations": 900, "statins": 30, "statinse": 5, "kitten": 50, "mitten": 50,
              "bitten": 10, "alone": 9, "garden": 40, "gardon": 9}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: r for r in spelling_forms(words, times=5, shortest=5).collect()}
    assert set(found) == set(counts)
    form = {}
    for word in counts:
        others = sorted((v for v in counts if near(word, v)), key=lambda v: (-counts[v], v))
        assert found[word].n_near == len(others)
        form[word] = others[0] if others and counts[others[0]] >= 5 * counts[word] else None
        assert (found[word].form, found[word].form_n) == (form[word], counts.get(form[word]))
    assert found["statinse"].root == "station" and found["bitten"].form == "kitten" and found["gardon"].form is None
    for word, row in found.items():
        while form[word]:
            word = form[word]
        assert row.root == word


def test_words_of_odd_texts(spark):
    long = "word " * 50_000
    texts = [None, "", "...", "Élan ÉLAN élan", "élan×", "tie tie", "Word", long, "x" * 100_000, "same row", "same row"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(4)
    want = Counter({"word": 50_001, "same": 2, "Élan": 2, "élan": 1, "élan×": 1, "x" * 100_000: 1})
    got = {r.word: r.n for r in word_counts(docs, shortest=4, least=1).collect()}
    assert got == dict(want)
    assert word_counts(docs.filter("false"), shortest=4, least=1).count() == 0


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0

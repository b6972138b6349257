import itertools

import numpy as np

from tablekit.operators.embeddings import mean_vectors, word_vectors

PLACES = {"sea": ("boat", "wave", "sail", "tide"), "farm": ("cow", "barn", "hay", "plough")}


def _texts(spark):
    """Made-up sentences: words of one place stand in the same surroundings, never in the other's."""
    rng = np.random.default_rng(3)
    rows = []
    for place, words in PLACES.items():
        around = [f"{place}{i}" for i in range(12)]
        rows += [([*rng.choice(around, 2), str(rng.choice(words)), *rng.choice(around, 2)],) for _ in range(400)]
    return spark.createDataFrame([(i, [str(w) for w in r[0]]) for i, r in enumerate(rows)], "id long, tokens array<string>")


def test_words_of_like_surroundings_lie_closer_whatever_the_partitions(spark):
    texts = _texts(spark)
    found = [{r["word"]: np.array(r["vector"]) for r in word_vectors(texts.repartition(n), 3).collect()} for n in (1, 7)]
    assert all(np.allclose(v, found[1][w], atol=1e-6) for w, v in found[0].items())

    def distance(pairs):
        return np.mean([np.linalg.norm(found[0][a] - found[0][b]) for a, b in pairs])

    same = [p for words in PLACES.values() for p in itertools.combinations(words, 2)]
    assert distance(same) < 0.5 * distance(itertools.product(*PLACES.values()))


def test_means_of_odd_texts(spark):
    texts = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["b", "a", "a"]), (3, []), (4, None), (5, ["alone"])],
                                  "id long, tokens array<string>")
    vectors = word_vectors(texts, 3)
    rows = {r["id"]: r["vector"] for r in mean_vectors(texts, ["id"], vectors, 3).collect()}
    assert rows[1] == rows[2] and rows[3] == rows[4] == rows[5] == [0.0] * 3
    one = texts.filter("id > 2")
    assert word_vectors(one, 3).count() == 0
    assert mean_vectors(one, ["id"], word_vectors(one, 3), 3).count() == 3

"""Stages of the corpus pipeline on small tables with odd ids."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(3)
    # Made-up texts: one to six have no id, seven and eight share an id, nine has a copy without id and one with a larger id.
    texts = [prose(rng, 80) for _ in range(9)]
    ids = [None] * 6 + [7, 7, 9]
    table = [*zip(ids, texts), (None, texts[0]), (None, texts[8]), (12, texts[8]), (7, texts[7])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in table], SCHEMA)
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted((t, i or 0) for i, t in zip(ids, texts))


def test_the_mix_keeps_the_documents_columns(spark, tmp_path):
    # Made-up documents; two are equal in id and text.
    table = [(i, f"text {i} " * (i + 1), "en", f"s{i % 2}", i) for i in range(8)] + [(None, "same", "de", "s0", 4)] * 2
    docs = spark.createDataFrame(table, SCHEMA)
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    mixed = corpus_pipeline.mixed_documents(spark, docs, str(tmp_path))
    order = lambda rows: sorted(map(tuple, rows), key=str)
    assert order(mixed.select(*docs.columns).collect()) == order(table)
    assert mixed.filter("times is null or taken != times * size").count() == 0

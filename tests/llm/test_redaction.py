"""Masking secrets in texts with none, some and very many of them."""

import hashlib
import time

from pyspark.sql import functions as F

from tablekit.llm.secrets import redacted, secret_spans


def test_texts_are_masked_whole(spark):
    # Made-up credentials and a long list of checksums.
    sums = [hashlib.md5(str(i).encode()).hexdigest() for i in range(100_000)]
    texts = {1: None, 2: "", 3: "nothing here", 4: "é password = abcdefgh12345678, token: 'zyxwvuts87654321'",
             5: "\n".join(f"{s}  file" for s in sums)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(2)
    started = time.time()
    found = {r.doc_id: r.text for r in docs.select("doc_id", redacted(F.col("text"), secret_spans(F.col("text"))).alias("text")).collect()}
    assert time.time() - started < 60
    assert (found[1], found[2], found[3]) == (None, "", "nothing here")
    assert found[4] == "é password = [secret], token: '[secret]'"
    assert found[5] == "\n".join(["[secret]  file"] * len(sums))


def test_overlapping_values_get_one_mark(spark):
    # Made-up spans that overlap, touch and repeat.
    spans = [(2, 5), (4, 8), (8, 9), (2, 5)]
    row = spark.createDataFrame([("ab345678x-", [("k", 0, 0, a, b) for a, b in spans])],
                                "text string, s array<struct<kind:string,start:long,end:long,value_start:long,value_end:long>>")
    assert row.select(redacted(F.col("text"), F.col("s"), "#")).first()[0] == "ab##-"

import time

from tablekit.llm.licenses import full_texts, known_licenses, scan_licenses, telling_words


def test_full_texts_inside_longer_documents(spark):
    known = known_licenses(spark)
    text = {}
    for r in known.collect():
        if len(r["text"]) > len(text.get(r["license"], "")):
            text[r["license"]] = r["text"]
    full = full_texts(known)
    names = sorted({license for license, _ in full})
    assert {"MIT", "Apache-2.0", "BSD-3-Clause", "GPL-3.0"} <= set(names)
    marks = telling_words([words for _, words in full])
    assert all(any(m in words for m in marks) for _, words in full)

    # Made-up documents around real licence texts.
    rows = [(i, f"How to install the tool.\n\n{text[name]}\nThanks for reading to the end.") for i, name in enumerate(names)]
    holder = "the " + "very " * 80 + "long society"
    bsd = text["BSD-3-Clause"].replace("the copyright holder nor", f"{holder} nor")
    mit = text["MIT"]
    rows += [(100, "Intro " + " ".join(mit.split()) + " outro"), (101, bsd), (102, mit[:-60] + " and so on"), (103, None), (104, ""),
             (105, "This software is licensed under the MIT License. See the LICENSE file in " + "\n" * 500 + " the root"),
             (106, "provided by " * 200_000 + "redistributions of source code")]
    start = time.time()
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert time.time() - start < 60
    for i, name in enumerate(names):
        assert name in got[i]["licenses"] and got[i]["whole_license"] is None
    assert got[100]["licenses"] == ["MIT"]
    assert got[101]["whole_license"] == "BSD-3-Clause"
    assert got[105]["whole_license"] == "MIT"
    assert all(got[i]["licenses"] == [] for i in (102, 103, 104, 106))

"""The word index over written text files."""

import math
import re
from collections import Counter

from tablekit.plans.search import TEXT_FILE_INDEX_SQL, read_text_files, text_file_index, word_index, write_text_files

from .oracle import assert_same


def test_index_of_the_tables(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        assert_same(text_file_index(spark, folder), folder, TEXT_FILE_INDEX_SQL)


def test_index_against_plain_counting(spark, tmp_path):
    files = {"a/b=c.txt": ["The cat", None, "the END\r"], "1": ["cat, cat_1 the"], "ü %2F/x": ["", "THE long " * 20_000], "empty": ["", " ,"]}
    rows = [(path, i, line, 0) for path, lines in files.items() for i, line in enumerate(lines)]
    write_text_files(spark.createDataFrame(rows, "path string, line_no long, line string, word int").repartition(3), str(tmp_path / "files"))
    back = read_text_files(spark, str(tmp_path / "files"))
    assert Counter(map(tuple, back.collect())) == Counter((line or "", path) for path, lines in files.items() for line in lines)
    counts = {path: Counter(re.findall("[a-z0-9_]+", " ".join(x or "" for x in lines).lower())) for path, lines in files.items()}
    held = Counter(word for words in counts.values() for word in words)
    want = {(w, p): (n, held[w], n * math.log(4 / held[w])) for p, words in counts.items() for w, n in words.items()}
    found = {(r.word, r.path): (r.n, r.n_files, r.weight) for r in word_index(back).collect()}
    assert found.keys() == want.keys() and all(math.isclose(a, b) for k in want for a, b in zip(found[k], want[k]))

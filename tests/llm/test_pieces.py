"""Piece ids against the SentencePiece library itself."""

import os
import random

import pytest
import sentencepiece

from tablekit.llm.pieces import PieceEncoder, piece_ids, piece_text

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def texts():
    """Made-up texts that bring out ties, long runs, control marks and characters without a piece."""
    rng = random.Random(4)
    letters = ["ab  \n\tétheringn", " a", "aeinrst", "x²., ▁", "\U0001f600漢字\u0000é ½"]
    drawn = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randrange(60))) for _ in range(1000)]
    runs = [rng.choice(letters[k]) * rng.randrange(300) for k in (0, 1, 2, 3, 4) for _ in range(20)]
    return drawn + runs + ["<s> hi </s><unk><0x41>", "a" * 100_000, " " * 100_000, "the " * 30_000, "\n"]


def test_ids_and_texts_equal_the_librarys(spark, library):
    rows = [(i, t) for i, t in enumerate(texts())] + [(-1, None), (-2, ""), (5, "same id"), (5, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    encoded = docs.withColumn("ids", piece_ids(docs["text"], MODEL))
    found = encoded.withColumn("back", piece_text(encoded["ids"], MODEL)).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row.text or "")
        assert row.ids == ids and row.back == library.decode(ids), repr(row.text)[:100]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(piece_text(piece_ids(none["text"], MODEL), MODEL)).count() == 0


def test_pieces_equal_those_of_plain_merging(library):
    encoder = PieceEncoder(library.serialized_model_proto())
    for piece in list(encoder.ids)[14:3000]:
        word = piece.lstrip("▁") * 3
        assert not word or encoder._split(word) == encoder._merged(word)

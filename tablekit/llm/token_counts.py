"""Token counts of texts of any length."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the vocabulary writes a space.
SPACE_MARK = "▁"


class PieceCounter:
    """Counts the tokens that a SentencePiece BPE model gives a text, long texts in overlapping chunks.

    A text of over ``chunk`` characters is encoded in chunks that overlap by ``overlap``
    characters. Two neighbours are joined at a boundary in the overlap that both of them
    have and that no context can move: one where a space follows another character. As no
    piece of the vocabulary holds a space after another character, BPE never merges across
    it, so the tokens on either side are those of the whole text. Where the overlap has no
    such boundary, it is widened, up to all of the two chunks.
    """

    def __init__(self, model: bytes, chunk: int = 1 << 16, overlap: int = 256):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, min(overlap, chunk // 2)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.can_join = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.can_join:
            return len(self.model.encode(text))
        total, counted, start, end = 0, 0, 0, self.chunk
        left = self._starts(text, start, end)
        while end < len(text):
            overlap = self.overlap
            # One character before what is still to count: a chunk that began with a space would get another one.
            first = max(counted - 1, 0)
            while True:
                next_start = max(first, end - overlap)
                next_end = next_start + self.chunk + overlap
                right = self._starts(text, next_start, next_end)
                joint = self._joint(text, left, right, next_start, end)
                if joint or next_start == first:
                    break
                overlap *= 2
            if joint:
                total += int(np.count_nonzero((left >= counted) & (left < joint)))
                counted = joint
            # Without a joint, the right chunk covers all that isn't counted yet and takes the left one's place.
            left, end = right, next_end
        return total + int(np.count_nonzero(left >= counted))

    def _starts(self, text: str, start: int, end: int) -> np.ndarray:
        """Where in ``text`` the tokens of a part of it begin."""
        offsets = self.model.encode(text[start:end], return_type="offset_mapping")["offsets"]
        return np.fromiter((a for a, _ in offsets), np.int64, len(offsets)) + start

    @staticmethod
    def _joint(text: str, left: np.ndarray, right: np.ndarray, start: int, end: int) -> int:
        """The last stable boundary in ``start..end`` that both chunks have; 0 if there is none."""
        for at in np.intersect1d(left[left > start], right[right < end])[::-1].tolist():
            if text[at] == " " and text[at - 1] not in (" ", SPACE_MARK):
                return at
        return 0


def token_count(text: Column, model_file: str, chunk: int = 1 << 16, overlap: int = 256) -> Column:
    """The number of tokens of a string column by the SentencePiece model in ``model_file``.

    No begin, end or other special tokens are added, and their strings in a text are
    ordinary text. Null and empty texts have 0 tokens. The driver reads the file and sends
    its content along, so executors need no copy of it.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    made: list[PieceCounter] = []

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not made:  # once for each Python worker
            made.append(PieceCounter(model, chunk, overlap))
        return pd.Series([made[0].count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)

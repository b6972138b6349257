"""SentencePiece ids of texts of any length, and texts from ids."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the vocabulary writes a space.
SPACE_MARK = "▁"
#: Ways to cut a text, finest first. Each cuts only between certain neighbouring characters.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
CUTS = [re.compile(cut) for cut in (
    rf"{SPACE_MARK}*[{LATIN}]+|{SPACE_MARK}*[^{LATIN}{SPACE_MARK}]+|{SPACE_MARK}+",
    rf"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+",
    r"(?s:.+)")]
#: Most words and most pairs of pieces that a Python worker remembers.
REMEMBERED, PAIRS = 1 << 19, 1 << 17


class PieceEncoder(dict):
    """Encodes texts exactly as a SentencePiece BPE model does, without replaying its merges over the text.

    BPE splits a text in the one way in which each two neighbouring pieces stay apart when
    they are merged anew on their own. So the encoder takes the longest piece at each position,
    checks it against the piece before, tries shorter ones where the two would merge otherwise, and steps back
    where none fits. Positions from which no piece fits are marked, so none is tried twice and the time
    stays linear in the text's length.

    Where no piece of the vocabulary holds certain characters side by side, such as a letter and a comma, a text is
    cut between them into words that are encoded on their own. The encoder is the table of the words it remembers.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.model.get_piece_size())
        special = {i for i in every if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)}
        self.ids = {self.model.id_to_piece(i): i for i in every if i not in special}
        self.score = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = self.model.unk_id()
        self.longest = ahocorasick.Automaton()
        for piece in self.ids:
            if self._merged(piece) == [piece]:  # other pieces never come out of any text
                self.longest.add_word(piece, len(piece))
        self.longest.make_automaton()
        self.shorter = {piece: next((n for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.longest), 0)
                        for piece in self.longest}
        self.words = next(cut for cut in CUTS if all(len(cut.findall(piece)) == 1 for piece in self.ids))
        self.apart: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``, without begin and end."""
        words = self.words.findall(self.model.normalize(text))
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int32)

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = (self.ids[word],) if word in self.longest else tuple(self._to_ids(self._split(word)))
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def _to_ids(self, pieces: list[str]) -> list[int]:
        try:
            return [self.ids[piece] for piece in pieces]
        except KeyError:
            ids: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.unknown not in self.bytes:
                ids.extend(self.bytes[b] for b in piece.encode())
            elif not ids or ids[-1] != self.unknown:  # a run of unknown characters is one unknown piece
                ids.append(self.unknown)
        return ids

    def _split(self, text: str) -> list[str]:
        """The pieces of ``text``; a character that no piece holds is one of its own."""
        size = len(text)
        longest = np.ones(size, np.uint8) if size > 1 << 16 else [1] * size
        for end, length in self.longest.iter(text):
            longest[end - length + 1] = length  # of the pieces that start here, the longest ends last
        failed = bytearray(size // 8 + 1)
        apart, shorter = self.apart, self.shorter
        pieces: list[str] = []
        at, length, last = 0, int(longest[0]), ""
        while at < size:
            while length:
                end = at + length
                piece = text[at:end]
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = apart.get((last, piece)) if last else True
                    if fits or fits is None and self._stay_apart(last, piece):
                        break
                length = shorter.get(piece, 0)
            if length:
                pieces.append(piece)
                at, last = end, piece
                length = int(longest[at]) if at < size else 0
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(last)
                pieces.pop()
                length, last = shorter.get(last, 0), pieces[-1] if pieces else ""
        return pieces

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right``, merged anew from their characters, come out as the same two pieces."""
        if len(self.apart) >= PAIRS:
            self.apart.clear()
        found = self.apart[left, right] = self._merged(left + right) == [left, right]
        return found

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging, best pair first and leftmost among equals."""
        parts = list(text)
        while True:
            pairs = [(self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                return parts
            at = -max(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder a Python worker, kept from task to task with the words it knows."""
    return PieceEncoder(model)


def piece_ids(text: Column, model_file: str) -> Column:
    """The ids (array<int>) of a string column by the SentencePiece BPE model in ``model_file``.

    No begin, end or other special ids are added, and their names in a text are ordinary text. Null and empty
    texts have no ids. The driver reads the file and sends its content along, so executors need no copy of it.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_one, none = encoder(model).encode, np.empty(0, np.int32)
        for texts in batches:
            ids = [encode_one(t.as_py()) if t.is_valid else none for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([none, *ids])))

    return encode(text)


def piece_text(ids: Column, model_file: str) -> Column:
    """The text of an array of ids by the same model; no ids (null or empty) are an empty text."""
    with open(model_file, "rb") as f:
        model = f.read()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece

        decode_one = sentencepiece.SentencePieceProcessor(model_proto=model).decode
        for lists in batches:
            yield pa.array([decode_one(i.values.to_numpy().tolist()) if i.is_valid and len(i) else "" for i in lists], pa.string())

    return decode(ids)

"""Encoding texts into the pieces of a SentencePiece vocabulary, and decoding them again.

An Aho-Corasick automaton over all pieces reads a text once. At every position its output links list the pieces
that end there, longest first, and each extends the best path to where it begins: a Viterbi search without
backing up. No piece spans the start of a word or a character outside the vocabulary's alphabet, so the search runs
once for each distinct word, and its result is reused. Such characters become byte pieces, which makes decoding
exact for every text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.tables import texts_in_python

MODEL = "piece_bpe_32k.model"
# Distinct words a task remembers before it starts afresh.
MEMORY = 150_000


@dataclass
class Vocabulary:
    """The pieces of a model: the text each stands for and its score, without control pieces, and the byte pieces.

    A unigram model scores pieces by log probability. A BPE model only ranks them, as 0, -1, -2 and so on; by Zipf's
    law a piece's probability falls with its rank, which gives ranks a scale on which paths can be compared.
    """

    texts: dict[int, str]
    scores: dict[int, float]
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a model file; by default the one in the folder that ``TOKENIZER_DIR`` names."""
        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
        ids = range(model.get_piece_size())
        skipped = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        texts = {i: model.id_to_piece(i).replace("▁", " ") for i in ids if not any(test(i) for test in skipped)}
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("the vocabulary needs a piece for every byte")
        scores = {i: model.get_score(i) for i in texts}
        if all(score <= 0 and score.is_integer() for score in scores.values()):
            scores = {i: -math.log(2 - score) for i, score in scores.items()}
        return cls(texts, scores, byte_ids)

    def decoder(self) -> Callable[[Iterable[int]], str]:
        """A function from piece identifiers to their text, without the space before its first word."""
        known = {i: text.encode() for i, text in self.texts.items()}
        known |= {piece: bytes([value]) for value, piece in enumerate(self.byte_ids)}
        return lambda pieces: b"".join(map(known.__getitem__, pieces)).decode()[1:]


@dataclass
class Encoder:
    """Encoder for one vocabulary. It remembers the pieces of words as packed 32-bit integers."""

    vocabulary: Vocabulary
    known: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self):
        texts, scores = self.vocabulary.texts, self.vocabulary.scores
        # A lone character without a piece costs more than any piece and is spelled in bytes.
        spelled = min(scores.values(), default=0.0) - 10
        self.automaton = ahocorasick.Automaton()
        alphabet = {character for text in texts.values() for character in text}
        for character in alphabet - set(texts.values()):
            self.automaton.add_word(character, (1, -ord(character) - 1, spelled))
        for piece, text in texts.items():
            self.automaton.add_word(text, (len(text), piece, scores[piece]))
        if texts:
            self.automaton.make_automaton()
        escape = lambda characters: "".join(map(re.escape, sorted(characters))) or r"\0"
        visible, alpha = alphabet - {" "}, {character for character in alphabet if character.isalpha()}
        after_alpha = {pair[1] for text in texts.values() for pair in pairwise(text) if pair[0].isalpha()}
        if any(" " in text.lstrip(" ") for text in texts.values()):
            units = f"[ {escape(visible)}]+"
        else:
            # No piece spans a space, so every word is searched on its own, with the spaces before it; and it ends at
            # a character that no piece has after a letter, as most punctuation is.
            units = f" *[{escape(alpha)}]++(?![{escape(visible & after_alpha)}])| *[{escape(visible)}]+| +"
        self.units = re.compile(f"{units}|[^ {escape(visible)}]")
        self.alphabet = alphabet | {" "} if texts else set()
        self.ring = 1 << max((len(text) for text in texts.values()), default=1).bit_length()

    def _spell(self, text: str) -> list[int]:
        return [self.vocabulary.byte_ids[value] for value in text.encode()]

    def _search(self, unit: str) -> bytes:
        """The pieces of the best-scoring path through a unit; of equal paths, the one with the longest last piece."""
        if unit[0] not in self.alphabet:
            return array("i", self._spell(unit)).tobytes()
        ring = self.ring - 1
        score = [0.0] * self.ring
        chosen, last = array("i", bytes(4 * len(unit))), -1
        lengths = array("i", bytes(4 * len(unit)))
        for end, (length, piece, value) in self.automaton.iter(unit):
            total = score[end + 1 - length & ring] + value
            if end != last or total > score[end + 1 & ring]:
                score[end + 1 & ring] = total
                chosen[end], lengths[end], last = piece, length, end
        path, at = [], len(unit)
        while at:
            piece = chosen[at - 1]
            path += [piece] if piece >= 0 else self._spell(chr(-piece - 1))[::-1]
            at -= lengths[at - 1]
        return array("i", path[::-1]).tobytes()

    def __missing__(self, unit: str) -> bytes:
        if len(self.known) > MEMORY:
            self.known.clear()
        found = self.known[unit] = self._search(unit)
        return found

    def encode(self, text: str) -> np.ndarray:
        """Piece identifiers of a text, which is read as if a space stood before it; none for an empty text."""
        if not text:
            return np.empty(0, np.int32)
        known, search = self.known.get, self.__missing__
        return np.frombuffer(b"".join([known(unit) or search(unit) for unit in self.units.findall(f" {text}")]), np.int32)


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary)
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        rows = [encoder.encode(text.as_py() or "") for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
        values = pa.array(np.concatenate(rows) if rows else np.empty(0, np.int32))
        pieces = pa.ListArray.from_arrays(pa.array(offsets), values, mask=texts.is_null())
        kept = [batch.column(i) for i in range(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*kept, pieces], [*batch.schema.names[:-1], "pieces"])


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    decode = vocabulary.decoder()
    for batch in batches:
        pieces = batch.column(batch.num_columns - 1)
        texts = [decode(row.values.to_numpy()) if row.is_valid else None for row in pieces]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def _with(df: DataFrame, columns: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), columns])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document and ``pieces``, the identifiers of the pieces of its whole text.

    A null text has null pieces, an empty one none.
    """
    kept = docs.select(*(name for name in keep if name not in ("pieces", "text")))
    read = texts_in_python(docs).select(*kept.columns, "text")
    return read.mapInArrow(partial(_encode, vocabulary=vocabulary), _with(kept, "pieces array<int>"))


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``text`` that ``pieces``, the last column, stand for; null pieces give a null text."""
    return encoded.mapInArrow(partial(_decode, vocabulary=vocabulary), _with(encoded, "text string"))

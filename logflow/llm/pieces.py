"""SentencePiece encoding and decoding by way of distinct marked words."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for a space inside pieces
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
TABLE_CHARS = 4_000_000


class MarkedWords:
    """Table of distinct marked words with their ids and their decoded text.

    A marked word is a run of space marks and what follows up to the next mark. The model
    must have no piece with a mark behind another character. No merge then crosses into the
    next marked word, so the ids of a text are the ids of its marked words in a row. The table
    is emptied when it holds :data:`TABLE_CHARS` characters, which only costs time.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("the model has pieces that cross from one marked word into the next")
        self.mark_id = self.model.piece_to_id(MARK)
        self.table: dict[str, tuple[np.ndarray, str]] = {}
        self.chars = 0

    def segment(self, word: str) -> tuple[np.ndarray, str]:
        # The library puts a mark before every text but the empty one.
        ids = self.model.encode(word[1:], num_threads=1) if len(word) > 1 else [self.mark_id]
        entry = np.array(ids, np.int32), " " + (self.model.decode(ids) if len(word) > 1 else "")
        self.chars += len(word)
        if self.chars > TABLE_CHARS:
            self.table, self.chars = {}, len(word)
        self.table[word] = entry
        return entry

    def encode(self, text: str | None) -> tuple[np.ndarray, str]:
        """Ids and decoded text of a whole text; null is read as empty, which has no ids."""
        if not text:
            return np.zeros(0, np.int32), ""
        found = self.table
        entries = [found.get(word) or self.segment(word)
                   for word in MARKED_WORD.findall(MARK + text.replace(" ", MARK))]
        return np.concatenate([e[0] for e in entries]), "".join([e[1] for e in entries])[1:]


def _encoder(model: bytes) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = MarkedWords(model)
        for batch in batches:
            rows = [words.encode(text.as_py()) for text in batch.column(1)]
            ends = np.cumsum([0, *(len(ids) for ids, _ in rows)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in rows)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                 pa.array([decoded for _, decoded in rows], pa.string())], ["id", "ids", "decoded"])
    return run


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, ids, decoded)`` of every row: its piece ids, and the text those ids decode to.

    Ids are those of the sentencepiece library without begin and end ids. Each task segments a
    distinct marked word once and joins the ids back by position. Null and empty texts have no
    ids and decode to ''. ``model_path`` is read by the program that calls this.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_encoder(model), f"id {id_type}, ids array<int>, decoded string")

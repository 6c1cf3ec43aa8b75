"""Encoding and decoding with SentencePiece BPE models by a streaming Viterbi search.

Each position of a text has one best path to it: the one whose last piece the model
would never merge with the piece before it. Paths end within the longest piece's
length of the newest position, so only that window is kept. Wherever all of its paths
run through one boundary, the ids up to there are final and leave the window. Texts of
any length so need the same memory, and the ids are those of the model's own merges.

No piece goes past the beginning of a word, so each distinct word is searched once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.llm.words import WordTable, runs, spans
from blockweave.sources.tables import read_table

SPACE = "▁"
_ALL = np.ones(256, bool)


class PieceModel:
    """The pieces of a model file and the search for a text's ids."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.names = [model.id_to_piece(i) for i in every]
        self.ids = {self.names[i]: i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.score = {p: model.get_score(i) for p, i in self.ids.items()}
        self.of_byte = {int(self.names[i][3:5], 16): i for i in every if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.longest = max(map(len, self.ids), default=1)
        byte = {i: bytes([b]) for b, i in self.of_byte.items()}
        self.output = [byte.get(i, b"" if model.is_control(i) else self.names[i].replace(SPACE, " ").encode()) for i in every]
        self.apart = lru_cache(1 << 17)(self._apart)

    def _apart(self, left: str, right: str) -> bool:
        """Whether the model's merges of the two pieces' characters end in just these two pieces."""
        parts = list(left + right)
        while True:
            scores = [(self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.score]
            if not scores:
                return parts == ([left, right] if right else [left])
            at = -max(scores)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """The ids of a stream of characters (white space as SPACE), each as soon as it is final."""
        window, begin, last = "", 0, {0: ""}  # last: of each position in the window, the piece that ends there
        for end, c in enumerate(characters, 1):
            window += c
            last[end] = c
            for size in range(min(self.longest, end - begin), 1, -1):
                piece = window[-size:]
                if piece in self.ids and self.apart(piece, "") and (not last[end - size] or self.apart(last[end - size], piece)):
                    last[end] = piece
                    break
            if end - begin >= 4 * self.longest:
                paths = set(range(end - self.longest + 1, end + 1))
                while len(paths) > 1:  # step back from the farthest until all paths meet
                    farthest = max(paths)
                    paths.remove(farthest)
                    paths.add(farthest - len(last[farthest]))
                (meeting,) = paths
                if meeting > begin:
                    yield from self._final(last, begin, meeting)
                    window = window[meeting - begin :]
                    last = {k: v for k, v in last.items() if k >= meeting}
                    begin = meeting
        yield from self._final(last, begin, begin + len(window))

    def _final(self, last: dict[int, str], begin: int, end: int) -> Iterator[int]:
        path = []
        while end > begin:
            path.append(last[end])
            end -= len(last[end])
        for piece in reversed(path):
            if piece in self.ids:
                yield self.ids[piece]
            elif self.of_byte:
                yield from (self.of_byte[b] for b in piece.encode("utf-8", "replace"))
            else:
                yield self.unknown

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids, without the space that encoding puts first."""
        return b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[PieceModel, WordTable]:
    model = PieceModel(path)
    search = lambda word: np.fromiter(model.encode(word.decode("utf-8", "replace").replace(" ", SPACE)), np.int32)
    return model, WordTable(lambda new: list(map(search, new)))


def text_ids(texts: pa.Array, path: str) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, ids of each text) for runs of texts, which must begin with a space unless they are empty."""
    _, table = _loaded(path)
    for first, data, offsets in runs(texts):
        blank, line = data == 32, data == 10
        breaks = np.flatnonzero(blank[1:] & ~blank[:-1] | line[1:] | line[:-1]) + 1
        starts, ends, row = spans(data, offsets, _ALL, breaks)
        ids, sizes = table(data, starts, ends)
        yield first, np.split(ids, np.cumsum(np.bincount(row, sizes, len(offsets) - 1).astype(np.int64))[:-1])


def encoded(docs: DataFrame, model_path: str, read_back: bool = False) -> DataFrame:
    """doc_id and ids of every text; null and empty texts have no ids.

    With ``read_back`` also ``text``, decoded from the ids in the same step, so that a task
    needs one worker and one copy of the model.  Ids leave the worker run by run.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = _loaded(model_path)
        for batch in batches:
            for first, ids in text_ids(batch["text"], model_path):
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
                columns = {"doc_id": batch["doc_id"].slice(first, len(ids)), "ids": lists}
                if read_back:
                    columns["text"] = pa.array([model.decode(own.tolist()) for own in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    text = F.when(F.length("text") > 0, F.concat(F.lit(" "), "text"))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(encode, "doc_id bigint, ids array<int>" + ", text string" * read_back)


def decoded(rows: DataFrame, model_path: str) -> DataFrame:
    """``rows`` with ``text``, the text of column ``ids``, in place of a column of that name; null ids give an empty text."""
    @F.pandas_udf("string")
    def decode(ids):
        model, _ = _loaded(model_path)
        return ids.map(lambda own: model.decode(own.tolist()) if own is not None else "")

    return rows.withColumn("text", decode("ids"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, and the digest of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = encoded(read_table(spark, data_dir, "documents"), path, read_back=True)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", F.sha2("text", 256).alias("decoded_sha256"))

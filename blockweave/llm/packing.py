"""Packing tokenized documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents and attention cost (the
sum of the pieces' squared lengths, as attention does not cross documents). Pieces
are placed by falling length, each in the open sequence that it leaves with the
smallest weighted norm of what remains, among those where it fits every capacity.

Documents are tokenized where they are read. Only a few numbers per piece are then
shuffled, and each task packs its share in windows of a bounded number of pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockweave.llm.words import WordTable, runs, spans
from blockweave.sources.tables import read_table

SEQUENCE_LENGTH = 4096
END_ID = 1
#: So many pieces are packed together; a window leaves about one sequence half full.
WINDOW = 50_000
#: A window ends earlier at so many bytes, which counts where pieces carry their ids.
WINDOW_BYTES = 16 << 20
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

_LETTER_OR_DIGIT = np.zeros(256, bool)
_LETTER_OR_DIGIT[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b'.,!?#$%&*:;()"')] = True


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordTable:
    """Token ids by word, for a tokenizer that never joins words.

    The tokenizer must drop white space and treat each run of letters and each run
    of other signs by itself. Its ids for a text are then those of the words in turn,
    and most words of a batch are ones that the table already knows.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return WordTable(lambda new: [e.ids for e in tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)])


def text_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The token ids of each text, null texts as empty ones."""
    table = word_ids(path)
    for _, data, offsets in runs(texts):
        # "word." and "word" share their letters' ids, so sentence marks start a word of their own
        breaks = np.flatnonzero(_STOP[data[1:]] & _LETTER_OR_DIGIT[data[:-1]]) + 1
        starts, ends, row = spans(data, offsets, breaks=breaks)
        ids, sizes = table(data, starts, ends)
        ends = np.cumsum(np.bincount(row, sizes, len(offsets) - 1).astype(np.int64))
        yield from np.split(ids, ends[:-1])


def pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and cut those longer than ``length`` into pieces.

    Each document's ids end with ``end_id``, so an empty or null text has one id.
    Returns doc_id, piece, start, length and the CRC-32 of the ids as little-endian
    32-bit numbers; with ``keep_ids`` the ids too, as column ``ids``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kept = [], []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), text_ids(batch["text"], tokenizer_path), strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), length):
                    part = ids[start : start + length]
                    rows.append((doc_id, start // length, start, len(part), zlib.crc32(part)))
                    if keep_ids:
                        kept.append(part.astype(np.int32))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if rows:
                yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.list_(pa.int32()))] * keep_ids, names + ["ids"] * keep_ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES + ", ids array<int>" * keep_ids)


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence (from 0) and offset there."""
    capacity = np.array(capacities, float)
    weight = np.array(weights, float)[:, None]
    left, used = np.zeros((3, 0)), 0  # what remains of the open sequences, as shares of the capacities
    names = np.zeros(0, np.int64)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    smallest = int(lengths.min()) if len(lengths) else 0
    tokens = capacity[0]
    for i in order.tolist():
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        after = left - need[:, None]
        fits = np.flatnonzero((after >= 0).all(0))
        if len(fits):
            at = fits[np.argmin((weight * (after[:, fits] / capacity[:, None]) ** 2).sum(0))]
        else:
            left, names = np.hstack([left, capacity[:, None]]), np.append(names, used)
            used, at = used + 1, len(names) - 1
        sequence[i], offset[i] = names[at], tokens - left[0, at]
        left[:, at] -= need
        if left[0, at] < smallest or left[1, at] < 1:
            left, names = np.delete(left, at, 1), np.delete(names, at)
    return sequence, offset


def packed(parts: DataFrame, length: int = SEQUENCE_LENGTH, max_documents: int | None = None, max_attention: float | None = None,
           weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6), window: int = WINDOW) -> DataFrame:
    """``parts`` with ``sequence_id`` and ``offset``, which replace columns of those names.

    Without ``max_documents`` and ``max_attention`` these capacities are as large as
    ``length`` allows, and tokens alone decide. A piece must fit an empty sequence.
    """
    capacities = (length, max_documents or length, max_attention or float(length) ** 2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, used, waiting = TaskContext.get().partitionId(), 0, []
        full = lambda: sum(b.num_rows for b in waiting) >= window or sum(b.nbytes for b in waiting) >= WINDOW_BYTES

        def packed_window() -> pa.RecordBatch:
            nonlocal used, waiting
            table = pa.Table.from_batches(waiting).combine_chunks()
            sequence, offset = best_fit(table["length"].to_numpy(), capacities, weights)
            table = table.append_column("sequence_id", pa.array(sequence + used + (task << 40))).append_column("offset", pa.array(offset))
            used, waiting = used + int(sequence.max()) + 1, []
            return table.to_batches()[0]

        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
            if full():
                yield packed_window()
        if waiting:
            yield packed_window()

    rows = parts.drop("sequence_id", "offset")
    # no partition count: Spark joins small partitions, so that few sequences stay half full
    dealt = rows.repartition(F.xxhash64("doc_id", "piece", "ids_crc32"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", sequence_id bigint, offset bigint"
    return dealt.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(pieces(read_table(spark, data_dir, "documents"), path))

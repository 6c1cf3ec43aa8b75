"""Word hashing, piece encoding and packing against the plain libraries and brute force."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from blockweave.llm import packing, pieces, words

# made-up texts: white space of all kinds, long runs, combining marks, special tokens as text
TEXTS = ["", None, " ", "a", "  a\tb\nc  d ", "ab" * 3000 + " " * 50 + "x", "don't stop!!!", "<s> <|endoftext|> <0x41>",
         "É.é a.̸ b", "▁a▁▁b", "日本語のテキスト。" * 200, "word " * 9000, "the the. The"]


def test_words_are_split_and_hashed_alike_wherever_they_stand():
    found = {}
    for _, data, offsets in words.runs(pa.array(TEXTS), run_bytes=100):
        starts, ends, row = words.spans(data, offsets)
        raw = data.tobytes()
        for a, b, h in zip(starts, ends, words.hashes(data, starts, ends), strict=True):
            assert found.setdefault(raw[a:b], h) == h
    expected = {w for t in TEXTS if t for w in t.encode().split()}
    assert set(found) == expected and len(set(found.values())) == len(expected)


def test_a_full_word_table_starts_anew():
    table = words.WordTable(lambda new: [np.arange(len(w), dtype=np.int32) for w in new], limit=5)
    for text in ("a bb ccc", "a dddd eeeee f", "bb a a ccc"):
        (_, data, offsets), = words.runs(pa.array([text]))
        ids, sizes = table(data, *words.spans(data, offsets)[:2])
        assert sizes.tolist() == [len(w) for w in text.split()] and ids.tolist() == [i for w in text.split() for i in range(len(w))]


def test_piece_ids_are_those_of_the_library_and_decode_to_the_text():
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), pieces.PieceModel(path)
    found = [own for _, ids in pieces.text_ids(pa.array([" " + t if t else t for t in TEXTS]), path) for own in ids]
    for text, ids in zip(TEXTS, found, strict=True):
        assert ids.tolist() == library.encode(text or "")
        assert "▁" in (text or "") or model.decode(ids.tolist()) == (text or "")


def test_ids_come_out_before_a_long_text_ends():
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    read = []
    stream = model.encode(read.append(i) or "ab"[i % 2] for i in range(100_000))
    next(stream)
    assert len(read) < 500


def test_token_ids_by_word_are_those_of_the_whole_text():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, packing.text_ids(pa.array(TEXTS), path), strict=True):
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("capacities", [(100, 100, 1e4), (100, 3, 1e4), (100, 100, 4000)])
def test_best_fit_keeps_every_capacity_and_leaves_no_gaps(capacities):
    lengths = np.random.default_rng(1).integers(1, 60, 400)
    sequence, offset = packing.best_fit(lengths, capacities, (1, 1e-6, 1e-6))
    for s in np.unique(sequence):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == (np.cumsum(lengths[own]) - lengths[own]).tolist()
        assert lengths[own].sum() <= capacities[0] and len(own) <= capacities[1] and (lengths[own] ** 2).sum() <= capacities[2]
    if capacities[1:] == (100, 1e4):
        assert len(np.unique(sequence)) <= -(-lengths.sum() // 100) + 1


def test_pieces_cover_each_document(spark):
    docs = spark.createDataFrame([(1, "word " * 30, "x"), (2, None, "x"), (None, "", "x"), (1, "word " * 30, "x")], "doc_id bigint, text string, piece string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.packed(packing.pieces(docs, path, length=8, keep_ids=True), length=8).collect()
    assert sorted((r.doc_id or 0, r.piece, r.start, r.length) for r in rows) == sorted(
        [(0, 0, 0, 1), (2, 0, 0, 1)] + 2 * [(1, i, 8 * i, min(8, 31 - 8 * i)) for i in range(4)])
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)

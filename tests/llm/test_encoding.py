"""SentencePiece ids and token files against the libraries that define them."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest

from keelson.llm.sentence_pieces import PieceVocabulary, add_pieces
from keelson.llm.token_files import add_tokens, pack, read_token, read_tokens, token_at, unpack, write_tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_agenda_agrees_with_library(odd_rows):
    vocabulary = PieceVocabulary(MODEL)
    texts = [t or "" for _, t in odd_rows]
    ids, corrected = vocabulary.encode(texts)
    assert [np.frombuffer(x, np.int32).tolist() for x in ids] == vocabulary.library.encode(texts)
    assert not any(corrected)


def test_short_and_long_agendas_agree():
    vocabulary = PieceVocabulary(MODEL)
    text = "▁internationalization...thethethe日本" * 5
    assert vocabulary._merged_few(list(text)) == vocabulary._merged_many(text)


def test_pieces_round_trip(odd_docs, odd_rows, no_docs):
    rows = add_pieces(odd_docs, MODEL).collect()
    library = PieceVocabulary(MODEL).library
    expected = {i: library.encode(t or "") for i, t in odd_rows}
    assert {r.doc_id: r.ids for r in rows} == expected
    assert {r.doc_id: r.decoded for r in rows} == {i: library.decode(x) if x else "" for i, x in expected.items()}
    assert add_pieces(no_docs, MODEL).count() == 0


@pytest.mark.parametrize("top", [1, 200, 256, 70_000])
def test_codes_round_trip(top):
    ids = np.random.default_rng(1).integers(0, top, 5_000).astype(np.uint32)
    shard = pack(ids)
    assert (unpack(shard) == ids).all()
    assert [token_at(shard, i) for i in range(0, 5_000, 7)] == ids[::7].tolist()
    assert len(unpack(pack(ids[:0]))) == 0


def test_token_file(spark, odd_docs, odd_rows, no_docs, tmp_path):
    from tokenizers import Tokenizer

    path = str(tmp_path / "tokens")
    write_tokens(add_tokens(odd_docs, WORDS, end_id=2), path)
    rows = read_tokens(spark, path).orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(WORDS), 0
    by_id = sorted(odd_rows, key=lambda r: -1 if r[0] is None else r[0])
    for row, (doc_id, text) in zip(rows, by_id, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.ids) == (doc_id, at, ids)
        assert row.crc32 == crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    assert read_token(spark, path, at - 1) == 2 and read_token(spark, path, at) is None
    empty = str(tmp_path / "none")
    write_tokens(add_tokens(no_docs, WORDS), empty)
    assert read_tokens(spark, empty).count() == 0

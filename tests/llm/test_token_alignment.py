"""Aligned tokens against a plain comparison of all byte ranges."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keelson.llm import token_alignment
from keelson.llm.byte_vocabulary import byte_spelling
from keelson.llm.token_alignment import align, align_corpus, overlaps


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _tokens(text, a, b, spelling):
    """(id, start, end) of all tokens of both vocabularies, or none."""
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [bytes(spelling[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    out = []
    for ids, pieces in ((ids_a, bytes_a), (ids_b, bytes_b)):
        if not text or b"".join(pieces) != (" " + text).encode():
            return [], []
        ends = [sum(map(len, pieces[: i + 1])) for i in range(len(pieces))]
        out.append(list(zip(ids, [0, *ends], ends)))
    return out


def _expected(rows, byte_file, piece_file):
    a, b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    a.encode_special_tokens = True
    libraries, linked = (a, b, byte_spelling()), {}
    for i, (_, text) in enumerate(rows):
        a, b = _tokens(text or "", *libraries)
        linked[i] = a, b, [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
    count = Counter(pair for _, _, links in linked.values() for pair in links)
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    for i, (doc_id, _) in enumerate(rows):
        a, b, links = linked[i]
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [
            "|".join(",".join(str(t[0]) for t in side if start < t[2] <= end) for side in (a, b))
            for start, end in zip([0, *cuts], cuts)
        ]
        yield (
            doc_id, len(a), len(b), len(groups), len(links), sum(count[p] == best[p[1]] for p in links),
            sum(count[p] for p in links), sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )


def test_aligned_like_all_byte_ranges(spark, odd_rows, no_docs, vocabularies, monkeypatch):
    rows = [(i, t) for i, t in odd_rows if len(t or "") < 1_000]
    rows += [(7, "again and again"), (7, "again and again"), (8, "a\n\nb  c \n d\te.\nF 12.5,x it's 'LL <s>"), (9, "b" * 900)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_a int").repartition(3)
    expected = sorted(_expected(rows, *vocabularies), key=repr)
    assert sorted((tuple(r) for r in align_corpus(docs, *vocabularies).collect()), key=repr) == expected
    monkeypatch.setattr(token_alignment, "SHARD_BYTES", 400)  # many shards, which share pairs
    assert sorted((tuple(r) for r in align_corpus(docs, *vocabularies).collect()), key=repr) == expected
    assert align_corpus(no_docs, *vocabularies).count() == 0


def test_groups_and_links():
    a, b = [1, 3, 6, 7], [2, 3, 7]
    assert list(align(a, b)) == [(2, 2), (4, 3)]
    assert overlaps([1, 3], [2, 3]) == [(0, 0), (1, 0), (1, 1)] and overlaps([6, 7], [7]) == [(0, 0), (1, 0)]

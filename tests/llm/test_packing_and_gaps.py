"""Packed sequences against their limits; gap texts against a plain rendering."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm.best_fit_packing import Limits, pack, pack_documents, pack_pieces
from keelson.llm.fill_in_middle import TextBlocks, add_fill_in_middle, restored_text


@pytest.fixture(scope="module")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_documents_are_packed_whole(spark, odd_docs, odd_rows, no_docs, byte_vocabulary):
    library = Tokenizer.from_file(byte_vocabulary)
    pieces = [r.asDict() for r in pack_documents(odd_docs, byte_vocabulary, end_id=2, limits=Limits(64)).collect()]
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_doc[p["doc_id"]].append(p)
        of_sequence[p["sequence_id"]].append(p)
        assert p["crc32"] == crc32(np.array(p["ids"], "<u4").tobytes()) and p["length"] == len(p["ids"])
    for doc_id, text in odd_rows:
        mine = sorted(of_doc[doc_id], key=lambda p: p["piece"])
        ids = sum((p["ids"] for p in mine), [])
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [p["start"] for p in mine] == [sum(q["length"] for q in mine[:i]) for i in range(len(mine))]
        assert [p["piece"] for p in mine] == list(range(len(mine))) and all(p["length"] == 64 for p in mine[1:])
    for held in of_sequence.values():
        held.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in held] == [sum(q["length"] for q in held[:i]) for i in range(len(held))]
        assert sum(p["length"] for p in held) <= 64
    assert len(of_sequence) <= 1.02 * -(-sum(p["length"] for p in pieces) // 64) + 1
    assert pack_documents(no_docs, byte_vocabulary, 2).count() == 0


@pytest.mark.parametrize("documents, cost", [(None, None), (3, None), (None, 300_000), (4, 200_000)])
def test_every_limit_holds_and_few_sequences_are_used(documents, cost):
    lengths = np.random.default_rng(5).integers(1, 600, 4_000)
    sequence, offset = pack(lengths, Limits(1024, documents, cost))
    sums = lambda x: np.bincount(sequence, x)
    alone = np.bincount(sequence)[sequence] == 1
    assert sums(lengths).max() <= 1024 and np.bincount(sequence).max() <= (documents or 4_000)
    assert (sums(lengths**2)[sequence] <= (cost or 1024**2))[~alone].all()
    least = max(lengths.sum() / 1024, len(lengths) / (documents or 4_000), (lengths**2).sum() / (cost or 1024**2))
    assert sequence.max() + 1 <= 1.15 * least + 1
    for s in range(20):
        order = np.argsort(offset[sequence == s])
        held = lengths[sequence == s][order]
        assert (np.sort(offset[sequence == s]) == np.r_[0, held.cumsum()[:-1]]).all()


def test_many_equal_pieces_in_many_groups(spark):
    pieces = spark.range(40_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(256).alias("length"))
    sizes = pack_pieces(pieces).groupBy("sequence_id").agg(F.count("*").alias("n")).collect()
    assert sum(r.n for r in sizes) == 40_000
    assert sum(r.n != 4 for r in sizes) <= 3  # the last one of each of three groups


def _expected(doc_id, text):
    """The output as plain slices of the list of units."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_gap_texts(spark, odd_rows, no_docs):
    rows = [*odd_rows, (9_001, "a mark <S> in the text"), (9_002, "<P>"), (9_003, "é" * 3_000 + "ab" * 3_000), (5, "again"), (5, "again")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string")
    made = add_fill_in_middle(docs).withColumn("restored", restored_text("output", "form"))
    got = sorted((tuple(r) for r in made.collect()), key=repr)
    assert got == sorted(((i, *_expected(i, t), t or "") for i, t in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert add_fill_in_middle(no_docs).count() == 0


def test_cut_places_in_any_block():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice("aB é日🙂.\n") for _ in range(rng.randint(0, 60)))
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        blocks = TextBlocks(text.encode(), block_bytes=rng.choice([1, 3, 8, 64]))
        assert (blocks.n_units, blocks.n_points) == (len(units), len(text))
        for k in range(len(units) + 1):
            before = "".join(units[:k])
            assert blocks.cut_behind(k) == (len(before.encode()), len(before))

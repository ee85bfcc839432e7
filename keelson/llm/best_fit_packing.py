"""Packs tokenized documents into training sequences by vector best-fit.

A sequence has room for so many tokens, so many documents, and so much attention cost (the
squared lengths of its documents, as each attends to itself only).  Pieces are taken from
the longest to the shortest.  Each goes to the open sequence that it fits under every limit
and that it fills up best: the one whose remaining room, as a vector of shares of the three
limits, is left with the smallest norm; a limit weighs as much as all pieces need of it.

Pieces are dealt evenly into groups of bounded size, and each group is packed in one task, so
only the last few sequences of a group may stay less than full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keelson.llm.batches import ragged, slices
from keelson.llm.byte_vocabulary import ByteVocabulary
from keelson.session import materialize, shuffle_partitions

#: Pieces packed together.
GROUP_PIECES = 16_384


@dataclass(frozen=True)
class Limits:
    """What a sequence has room for.  None stands for no limit beyond that on tokens.  A piece
    that alone exceeds the attention cost gets a sequence of its own."""

    tokens: int = 1024
    documents: int | None = None
    attention_cost: int | None = None


@lru_cache(maxsize=1)
def _vocabulary(tokenizer_file: str) -> ByteVocabulary:
    return ByteVocabulary(tokenizer_file)


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tokens: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """``doc_id, piece, start, length, crc32`` and, if wanted, ``ids``: every whole text encoded
    with ``end_id`` behind it, in pieces of at most ``tokens``.

    Only longer documents are cut; their first piece takes what does not fill a sequence.
    ``start`` counts the document's tokens before the piece, and ``crc32`` covers its ids as
    little-endian unsigned 32-bit integers.  Null reads as empty, which leaves the end id.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    fields = "piece int, start long, length int, crc32 long" + ", ids array<int>" * with_ids
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), *T.StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _vocabulary(SparkFiles.get(name)).encode, np.array([end_id], "<u4")
        for batch in batches:
            for part in slices(batch, "text"):
                encoded = []
                for text in part.column("text").to_pylist():
                    encoded += [encode(text), end] if text else [end[:0], end]
                sizes = np.array([len(x) for x in encoded], np.int64).reshape(-1, 2).sum(axis=1)
                ids = np.concatenate(encoded).astype("<u4", copy=False)
                pieces = -(-sizes // tokens)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(pieces.cumsum() - pieces, pieces)
                first = sizes - (pieces - 1) * tokens
                length = np.where(piece == 0, first[doc], tokens)
                data, ends = memoryview(ids).cast("B"), length.cumsum()
                sums = [crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), length.tolist())]
                columns = [
                    part.column("doc_id").take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(np.where(piece == 0, 0, first[doc] + (piece - 1) * tokens)),
                    pa.array(length.astype(np.int32)),
                    pa.array(sums, pa.int64()),
                ]
                columns += [ragged(ids.view(np.int32), length)] if with_ids else []
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    named = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return named.mapInArrow(run, schema)


def pack(lengths: np.ndarray, limits: Limits) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the number of its sequence and its place there."""
    lengths = lengths.astype(np.int64)
    most = np.array([limits.tokens, limits.documents or limits.tokens, limits.attention_cost or limits.tokens**2], float)
    needs = np.column_stack([lengths, np.ones_like(lengths), lengths**2]) / most
    weights = needs.sum(axis=0)[:, None]
    least = needs.min(axis=0, initial=1) - 1e-12  # a sequence with less room than this is closed
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room, number, used = np.empty((3, 64)), np.empty(64, np.int64), np.empty(64, np.int64)
    n_open = n_sequences = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, length = needs[i, :, None], lengths[i]
        left = room[:, :n_open] - need
        fits = np.flatnonzero(left.min(axis=0) > -1e-9) if n_open else ()
        if len(fits):
            left = left[:, fits]
            best = int(fits[np.argmin((weights * left * left).sum(axis=0))])
        else:
            if n_open == len(number):
                room, number, used = np.tile(room, 2), np.tile(number, 2), np.tile(used, 2)
            best, n_open = n_open, n_open + 1
            room[:, best], number[best], used[best] = 1, n_sequences, 0
            n_sequences += 1
        sequence[i], offset[i] = number[best], used[best]
        room[:, best] -= need[:, 0]
        used[best] += length
        if (room[:, best] < least).any():
            n_open -= 1
            room[:, best], number[best], used[best] = room[:, n_open], number[n_open], used[n_open]
    return sequence, offset


def pack_pieces(pieces: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the token at which each starts in its
    sequence; sequences have no gaps.

    ``length`` (int) must be at most ``limits.tokens``; an empty piece counts as a document.
    ``pieces`` must be stored, since its rows are counted first.
    """
    groups = -(-pieces.count() // GROUP_PIECES)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = T.StructType([*(pieces.schema[c] for c in names), *T.StructType.fromDDL("sequence_id long, offset long")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, first = [], 0, TaskContext.get().partitionId() << 40

        def packed() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            sequence, offset = pack(rows.column("length").to_numpy(), limits)
            return pa.RecordBatch.from_arrays([*rows.columns, pa.array(first + sequence), pa.array(offset)], names=schema.names)

        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, GROUP_PIECES - size))
                size, batch = size + held[-1].num_rows, batch.slice(held[-1].num_rows)
                if size == GROUP_PIECES:
                    yield packed()
                    held, size, first = [], 0, first + GROUP_PIECES
        if size:
            yield packed()

    parts = max(1, min(groups, shuffle_partitions(pieces.sparkSession)))
    return pieces.select(names).repartition(parts).mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """The pieces of :func:`cut_documents` with the sequence that each belongs to and its place
    there.  An empty table has none."""
    pieces = cut_documents(docs, tokenizer_file, end_id, limits.tokens, id_col, text_col, with_ids)
    return pack_pieces(materialize(pieces), limits)

"""Aligns the tokens of two vocabularies over the same text.

Tokens of both kinds end at certain bytes of a text.  Where both have an end, the text can be
cut, which gives groups of tokens that stand for the same bytes; within a group, every token is
linked with those of the other vocabulary that it overlaps.  How often two token ids are linked
in the whole corpus tells how well one translates into the other.

Both vocabularies always cut a text at certain places, most of all before a word.  What stands
between two such places is aligned once and remembered.  Documents are kept in shards, as
numbers of their parts; a shard asks for the corpus-wide counts of its own pairs of ids only, so
no task and no machine needs the counts of all pairs.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from keelson.llm.batches import slices, texts
from keelson.llm.byte_vocabulary import ByteVocabulary
from keelson.session import materialize

#: Text bytes of a shard.
SHARD_BYTES = 4 << 20
#: Parts remembered by a worker process before it starts afresh, and the longest one in bytes.
REMEMBERED, _LONGEST = 120_000, 100

#: Numbers of parts and ids are mostly small, and take a fraction of their size when compressed.
_PACKED = pa.Codec("zstd")

_SPACE = "▁"
_LETTERS = rb"(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])++"
#: A word up to a mark or white space, marks up to white space, a line's end before a word, or
#: anything up to a space or a line's end behind an ASCII character.
_BY_WORDS = (
    rb"(?s: ?+" + _LETTERS + rb"(?=[\t\n !,.:;?]|\Z)|[!,.:;?]++(?=[\t\n ]|\Z)"
    rb"|\n(?=[!-~])|.+?(?:(?<=[!-~])(?=[\t\n ])|\Z))"
)
#: Pieces with this inside, spaces at their start aside, reach from one part into another.
_REACHES = rf"[\t\n {_SPACE}]|[A-Za-zÀ-ÖØ-öø-ÿ][!,.:;?]"
_WHOLE = rb"(?s:.+)"


def align(ends_a: Sequence[int], ends_b: Sequence[int]) -> Iterator[tuple[int, int]]:
    """How many tokens of each kind stand before each place where both kinds end.  Both lists
    name the byte at which each token ends, and end at the same one."""
    index_a, index_b = dict(zip(ends_a, count(1))), dict(zip(ends_b, count(1)))
    for end in sorted(index_a.keys() & index_b.keys()):
        yield index_a[end], index_b[end]


def overlaps(ends_a: Sequence[int], ends_b: Sequence[int]) -> list[tuple[int, int]]:
    """The places of overlapping tokens in the two lists of one group, whose tokens share no end
    but the last."""
    i = j = 0
    links = [(0, 0)]
    while i + 1 < len(ends_a) or j + 1 < len(ends_b):
        if ends_a[i] < ends_b[j]:
            i += 1
        else:
            j += 1
        links.append((i, j))
    return links


class Aligner:
    """A byte-level vocabulary (A) and a SentencePiece one (B) of the same text."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.a = ByteVocabulary(byte_file, special_as_text=True)
        model = sentencepiece_model_pb2.ModelProto()
        with open(piece_file, "rb") as f:
            model.ParseFromString(f.read())
        if not model.normalizer_spec.add_dummy_prefix:
            raise ValueError(f"{piece_file}: expected a vocabulary that puts a space before a text")
        model.normalizer_spec.add_dummy_prefix = False  # texts get their space here
        self.b = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.bytes_of_b = [
            bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace(_SPACE, " ").encode()
            for p in model.pieces
        ]
        self.size_of_a = {i: len(x) for i, x in self.a.token_bytes.items()}.__getitem__
        self.size_of_b = [len(x) for x in self.bytes_of_b].__getitem__
        # The places between parts are certain only if no piece reaches across one.
        pieces = [p.piece.lstrip(_SPACE) for p in model.pieces if p.type == p.NORMAL]
        reaches = any(re.search(_REACHES, p) for p in pieces)
        self.split = re.compile(_WHOLE if reaches else _BY_WORDS).findall
        self.known: dict[bytes, tuple] = {}
        self.long: list[bytes] = []

    def align_part(self, part: bytes, b: list[int]) -> tuple:
        """(tokens of A, tokens of B, groups, linked ids as 64-bit integers, groups as text) of a
        part; no tokens if B does not give back its bytes, as A always does."""
        if b"".join(map(self.bytes_of_b.__getitem__, b)) != part:
            return 0, 0, 0, b"", None
        a = self.a.ids(part.decode())
        ends_a, ends_b = list(accumulate(map(self.size_of_a, a))), list(accumulate(map(self.size_of_b, b)))
        i = j = 0
        groups, links = [], array("q")
        for x, y in align(ends_a, ends_b):
            if x == i + 1 and y == j + 1:
                groups.append(f"{a[i]}|{b[j]}")
                links.append(a[i] << 32 | b[j])
            else:
                groups.append(f"{','.join(map(str, a[i:x]))}|{','.join(map(str, b[j:y]))}")
                links.extend(a[i + m] << 32 | b[j + n] for m, n in overlaps(ends_a[i:x], ends_b[j:y]))
            i, j = x, y
        return len(a), len(b), len(groups), links.tobytes(), ";".join(groups)

    def parts_of(self, texts_now: list[bytes]) -> list[list[bytes]]:
        """Each text, with a space before it, in parts; ``known`` holds what they align to until
        the next call."""
        for part in self.long:
            self.known.pop(part, None)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.split(b" " + t) if t else [] for t in texts_now]
        new = [p for p in dict.fromkeys(chain.from_iterable(split)) if p not in self.known]
        pieces = self.b.encode([p.decode() for p in new], num_threads=1) if new else []
        self.known.update((p, self.align_part(p, ids)) for p, ids in zip(new, pieces))
        self.long = [p for p in new if len(p) > _LONGEST]
        return split


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """A worker process keeps its vocabularies, and the parts it knows, from task to task."""
    return Aligner(byte_file, piece_file)


class _Shard:
    """Documents as numbers of the distinct parts that they consist of."""

    def __init__(self):
        self.numbers, self.aligned = {}, []
        self.doc_ids, self.sizes, self.parts, self.digests, self.bytes = [], [], [], [], 0

    def add(self, doc_ids: pa.Array, split: list[list[bytes]], known: dict[bytes, tuple]) -> None:
        numbers, aligned = self.numbers, self.aligned
        for part in dict.fromkeys(chain.from_iterable(split)):
            if part not in numbers:
                numbers[part] = len(aligned)
                aligned.append(known[part])
        self.doc_ids.append(doc_ids)
        for parts in split:
            groups = [known[p][4] for p in parts]
            if None in groups:  # the document does not survive one of the vocabularies
                parts, groups = [], []
            self.parts.append(np.fromiter(map(numbers.__getitem__, parts), np.int32, len(parts)))
            self.sizes.append(len(parts))
            self.digests.append(sha256(";".join(groups).encode()).hexdigest() if groups else "")
        self.bytes += sum(map(len, chain.from_iterable(split)))

    def row(self, number: int, schema: pa.Schema) -> pa.RecordBatch:
        links = [x[3] for x in self.aligned]
        columns = {
            "shard": number,
            "doc_ids": pa.concat_arrays(self.doc_ids),
            "digests": self.digests,
            "sizes": np.array(self.sizes, "<i4").tobytes(),
            "parts": _PACKED.compress(np.concatenate(self.parts).astype("<i4"), asbytes=True),
            "counts": np.array([x[:3] for x in self.aligned], "<i4").tobytes(),
            "n_links": np.array([len(x) // 8 for x in links], "<i4").tobytes(),
            "links": _PACKED.compress(b"".join(links), asbytes=True),
        }
        return pa.RecordBatch.from_arrays([pa.array([columns[f.name]], f.type) for f in schema], schema=schema)


def _unpacked(packed: bytes, sizes: np.ndarray, kind: str) -> np.ndarray:
    """Packed numbers of a kind, as many as the sum of ``sizes``."""
    return np.frombuffer(_PACKED.decompress(packed, np.dtype(kind).itemsize * int(sizes.sum(dtype=np.int64))), kind)


def _per_part(values: np.ndarray, n_links: np.ndarray) -> np.ndarray:
    """The sum of each part's values, one for each of its links."""
    ends = n_links.cumsum(dtype=np.int64)
    sums = np.r_[0, values.cumsum(dtype=np.int64)]
    return sums[ends] - sums[ends - n_links]


def align_corpus(
    docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``.

    ``byte_file`` (A) reads a space and the text, ``piece_file`` (B) the text, before which it
    puts a space itself; strings of special tokens are ordinary text.  ``count_sum`` adds up how
    often the corpus links each link's pair of ids, and ``n_best`` counts the links whose pair is
    the most frequent one of its id of B, ties included.  ``groups_sha256`` covers the groups of
    ids, written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that one of the vocabularies does not give back byte by
    byte, has no tokens: zeros, and an empty digest.  Repeated rows stay repeated and all count.
    """
    spark = docs.sparkSession
    for file in (byte_file, piece_file):
        spark.sparkContext.addFile(file)
    names = [os.path.basename(f) for f in (byte_file, piece_file)]
    id_type = docs.schema[id_col].dataType
    schema = T.StructType.fromDDL(
        f"shard long, doc_ids array<{id_type.simpleString()}>, digests array<string>, sizes binary, parts binary, "
        "counts binary, n_links binary, links binary"
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, arrow = _aligner(*map(SparkFiles.get, names)), to_arrow_schema(schema)
        number, shard = TaskContext.get().partitionId() << 33, _Shard()
        for batch in batches:
            for part in slices(batch, "text"):
                split = aligner.parts_of(texts(part, "text"))
                shard.add(part.column("doc_id"), split, aligner.known)
                if shard.bytes >= SHARD_BYTES:
                    yield shard.row(number, arrow)
                    number, shard = number + 1, _Shard()
        if shard.sizes:
            yield shard.row(number, arrow)

    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shards = materialize(named.mapInArrow(build, schema))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct pairs of each shard and how many links it has of them."""
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                sizes, n_links = (np.frombuffer(row[c], "<i4") for c in ("sizes", "n_links"))
                parts, links = _unpacked(row["parts"], sizes, "<i4"), _unpacked(row["links"], n_links, "<i8")
                found, at = np.unique(links, return_inverse=True)
                times = np.repeat(np.bincount(parts, minlength=len(n_links)), n_links)
                n = np.bincount(at, times, minlength=len(found)).astype(np.int64)
                here = np.full(len(found), row["shard"])
                yield pa.RecordBatch.from_arrays([pa.array(here), pa.array(found), pa.array(n)], names=["shard", "pair", "n"])

    asked = shards.select("shard", "sizes", "parts", "n_links", "links").mapInArrow(pairs, "shard long, pair long, n long")
    asked = asked.where("n > 0")
    total = asked.groupBy("pair").agg(F.sum("n").alias("total"))
    # One number for each id of B, of which there are as many as its vocabulary has.
    id_b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    best = Window.partitionBy(id_b)
    ranked = total.withColumn("best", F.col("total") == F.max("total").over(best))
    answers = asked.select("shard", F.col("pair").alias("_pair")).join(ranked, F.col("_pair") == F.col("pair")).select(
        "shard", "pair", "total", "best"
    )
    result = T.StructType([
        T.StructField("doc_id", id_type),
        *T.StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"),
    ])

    def finish(shard: pa.Table, answers: pa.Table) -> pa.Table:
        row = {c: shard.column(c)[0] for c in shard.column_names}
        sizes, n_links, counts = (np.frombuffer(row[c].as_py(), "<i4") for c in ("sizes", "n_links", "counts"))
        parts, links = _unpacked(row["parts"].as_py(), sizes, "<i4"), _unpacked(row["links"].as_py(), n_links, "<i8")
        pair = answers.column("pair").to_numpy()
        order = np.argsort(pair)
        total, best = np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
        if len(pair):
            at = order[np.minimum(np.searchsorted(pair, links, sorter=order), len(pair) - 1)]
            there = pair[at] == links  # else a pair that only documents without tokens have
            total = np.where(there, answers.column("total").to_numpy()[at], 0)
            best = there & answers.column("best").to_numpy()[at]
        per_part = [*counts.reshape(-1, 3).T.astype(np.int64), n_links.astype(np.int64), _per_part(best, n_links), _per_part(total, n_links)]
        columns = [pa.array(_per_part(x[parts], sizes)) for x in per_part]
        return pa.Table.from_arrays([row["doc_ids"].values, *columns, row["digests"].values], names=result.names)

    return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(finish, result)

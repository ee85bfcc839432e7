"""Token files of directly addressable codes.

A token id is split into bytes.  The lowest bytes of all ids form the first level; a
bitmap marks the ids that go on, and their next bytes form the second level, and so on.
A rank directory counts the marks before each block of a bitmap, so the place of any id
on each level follows from a few lookups: one token can be read without decoding others.

A file holds shards, as rows of a Parquet table, so it can lie in any store that Spark
reaches.  Tokens are numbered through the whole file in ascending order of document id.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelson.llm.batches import add_columns, ragged
from keelson.session import shuffle_partitions

#: Tokens after which a shard ends (with the document that reaches it).
SHARD_TOKENS = 1 << 20
#: Bits of a bitmap per entry of its rank directory.
RANK_BITS = 512
#: Words remembered in a task before it starts afresh.
REMEMBERED = 800_000

#: Letters up to a mark or white space, marks up to white space, or anything up to it.
_MARKS = rb"!-/:-@\[-`{-~"
_LETTERS = rb"(?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])++"
_WORDS = _LETTERS + rb"(?=[\t-\r " + _MARKS + rb"])|[" + _MARKS + rb"]++(?=[\t-\r ]|\Z)|[^\t-\r ]++"

_LEVELS = "levels array<binary>, marks array<binary>, ranks array<binary>"


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """The levels, bitmaps and rank directories of non-negative ids."""
    out = {"levels": [], "marks": [], "ranks": []}
    rest = ids.astype(np.uint32)
    while True:
        out["levels"].append(rest.astype(np.uint8).tobytes())
        more = rest > 255
        if not more.any():
            return out
        bits = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(rest) // RANK_BITS) * RANK_BITS // 8, np.uint8)
        padded[: len(bits)] = bits
        ones = np.bitwise_count(padded.reshape(-1, RANK_BITS // 8)).sum(axis=1, dtype=np.uint32)
        out["marks"].append(padded.tobytes())
        out["ranks"].append((ones.cumsum(dtype=np.uint32) - ones).tobytes())
        rest = rest[more] >> 8


def unpack(shard: dict[str, list[bytes]]) -> np.ndarray:
    """All ids of a shard, as unsigned 32-bit integers."""
    ids = np.frombuffer(shard["levels"][-1], np.uint8).astype(np.uint32)
    for level, marks in zip(shard["levels"][-2::-1], shard["marks"][::-1]):
        upper, ids = ids, np.frombuffer(level, np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(marks, np.uint8), count=len(ids), bitorder="little").view(bool)
        ids[more] |= upper << 8
    return ids


def token_at(shard: dict[str, list[bytes]], place: int) -> int:
    """The id at ``place`` (from 0) of a shard, from one byte of each level it has."""
    value = shard["levels"][0][place]
    for depth, (marks, ranks) in enumerate(zip(shard["marks"], shard["ranks"]), 1):
        if not marks[place >> 3] >> (place & 7) & 1:
            break
        block = place // RANK_BITS
        before = int.from_bytes(marks[block * RANK_BITS // 8 : (place >> 3) + 1], "little")
        before &= (1 << place % RANK_BITS) - 1
        place = int.from_bytes(ranks[4 * block : 4 * block + 4], "little") + before.bit_count()
        value |= shard["levels"][depth][place] << 8 * depth
    return value


class WordEncoder:
    """Encodes texts with a file of the tokenizers library, word by word.

    Words between white space are encoded once and remembered.  A word of plain letters
    goes straight to the library's merge model, since normalizing and splitting it changes
    no more than its case and the library's spelling of its bytes.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(tokenizer_file)
        self.model = self.whole.model
        normal, split = self.whole.normalizer, self.whole.pre_tokenizer
        self.lowers = normal is not None and normal.normalize_str("AZÉ") == "azé"
        self.special = [t.content.encode() for t in self.whole.get_added_tokens_decoder().values()]
        letters = [chr(c) for c in range(256) if chr(c).isalpha() and chr(c).lower() == chr(c) and c not in (170, 181, 186)]
        spelled = {c: split.pre_tokenize_str(c) for c in letters} if self.lowers and split else {}
        joined = split.pre_tokenize_str("".join(letters)) if spelled else []
        # Only if letters are spelled one by one and never split apart.
        plain = [s for (s, _), in spelled.values()] if all(len(x) == 1 for x in spelled.values()) else []
        self.spelling = str.maketrans(dict(zip(letters, plain))) if [x[0] for x in joined] == ["".join(plain)] else None
        self.words_of = re.compile(_WORDS).findall
        self.is_plain = re.compile(_LETTERS).fullmatch
        self.known: dict[bytes, bytes] = {}

    def _encode_word(self, word: bytes) -> bytes:
        if self.spelling and self.is_plain(word):
            tokens = self.model.tokenize(word.decode().lower().translate(self.spelling))
            return array("i", [t.id for t in tokens]).tobytes()
        return array("i", self.whole.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The text's ids as 32-bit integers."""
        if self.lowers:  # then case makes no difference but to special tokens
            lowered = text.lower()
            text = text if any(s in lowered for s in self.special) else lowered
        words, known = self.words_of(text), self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self._encode_word(word)
            return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """A worker process keeps its encoder, and the words it knows, from task to task."""
    return WordEncoder(tokenizer_file)


def add_tokens(
    docs: DataFrame, tokenizer_file: str, end_id: int | None = None, text_col: str = "text", keep=None
) -> DataFrame:
    """``docs`` with ``ids`` (array<int>): whole texts encoded by a file of the tokenizers
    library whose words end at white space, without special tokens; ``end_id`` is appended.

    Null reads as empty.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def start():
        encode = _encoder(SparkFiles.get(name)).encode
        end = b"" if end_id is None else np.int32(end_id).tobytes()

        def compute(texts: list[bytes]) -> list:
            out = [encode(text) + end for text in texts]
            return [ragged(np.frombuffer(b"".join(out), np.int32), [len(x) // 4 for x in out])]

        return compute

    return add_columns(docs, text_col, "ids array<int>", start, keep)


def write_tokens(
    encoded: DataFrame, path: str, id_col: str = "doc_id", ids_col: str = "ids", keys: DataFrame | None = None
) -> None:
    """Writes the ids of all rows under ``path``, in ascending order of ``id_col``.

    ``keys`` may give a table with the same ``id_col`` that is cheaper to read than
    ``encoded``: the ranges of document ids are taken from it.
    Rows are dealt into ranges of document ids, so each task writes one stretch of the
    file.  Null ids come first; rows that share an id follow each other in any order.  A
    null list counts as empty.
    """
    spark = encoded.sparkSession
    parts = shuffle_partitions(spark)
    bounds = (keys or encoded).approxQuantile(id_col, [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    id_type = encoded.schema[id_col].dataType.simpleString()
    schema = f"stretch int, place int, start long, doc_ids array<{id_type}>, n_tokens array<int>, {_LEVELS}"
    to_arrow = to_arrow_schema(StructType.fromDDL(schema))
    bounds = sorted({int(b) for b in bounds})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, start, place, held = TaskContext.get().partitionId(), 0, 0, []

        def shard() -> pa.RecordBatch:
            docs, counts, ids = zip(*held)
            counts, ids = np.concatenate(counts), np.concatenate(ids)
            columns = {"stretch": stretch, "place": place, "start": start, "doc_ids": pa.concat_arrays(docs)}
            columns |= {"n_tokens": counts.astype(np.int32)} | pack(ids)
            return pa.RecordBatch.from_pydict({k: [v] for k, v in columns.items()}, schema=to_arrow)

        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            ends, ids, at = counts.cumsum(dtype=np.int64), batch.column(1).flatten().to_numpy(), 0
            while at < len(ends):
                before = int(ends[at - 1]) if at else 0
                space = SHARD_TOKENS - sum(len(x[2]) for x in held)
                stop = min(len(ends), int(np.searchsorted(ends, before + space)) + 1)
                held.append((batch.column(0).slice(at, stop - at), counts[at:stop], ids[before : ends[stop - 1]]))
                if (n := sum(len(x[2]) for x in held)) >= SHARD_TOKENS:
                    yield shard()
                    held, start, place = [], start + n, place + 1
                at = stop
        if held:
            yield shard()

    stretch_of = F.coalesce(sum((F.col(id_col) > b).cast("int") for b in bounds) if bounds else F.lit(0), F.lit(0))
    dealt = encoded.select(id_col, ids_col).repartitionById(len(bounds) + 1, stretch_of)
    dealt.sortWithinPartitions(id_col).mapInArrow(run, schema).write.parquet(f"{path}/shards")
    sizes = (
        spark.read.parquet(f"{path}/shards")
        .groupBy("stretch")
        .agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    )
    # One row per range of documents, however many tokens they have.
    ahead = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("stretch", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("offset")).write.parquet(f"{path}/offsets")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a token file; ``start`` is the number of tokens before each."""
    offsets = spark.read.parquet(f"{path}/offsets").withColumnRenamed("stretch", "_stretch")
    shards = spark.read.parquet(f"{path}/shards").join(F.broadcast(offsets), F.col("stretch") == F.col("_stretch"))
    return shards.withColumn("start", F.col("start") + F.col("offset")).drop("_stretch", "offset")


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, crc32`` and, if wanted, ``ids`` for every document of a
    token file, decoded from it.  ``start`` is the number of tokens of all documents before
    it, and ``crc32`` covers its ids as little-endian unsigned 32-bit integers."""
    shards = read_shards(spark, path).select("start", "doc_ids", "n_tokens", "levels", "marks")
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()
    names = ["doc_id", "start", "n_tokens", "crc32", "ids"][: 5 if with_ids else 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                counts = batch.column("n_tokens")[i].values.to_numpy().astype(np.int64)
                ids = unpack({n: batch.column(n)[i].as_py() for n in ("levels", "marks")}).astype("<u4")
                ends, data = counts.cumsum(), memoryview(ids.tobytes())
                sums = [crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist())]
                starts = batch.column("start")[i].as_py() + ends - counts
                columns = [batch.column("doc_ids")[i].values, pa.array(starts), pa.array(counts), pa.array(sums, pa.int64())]
                columns += [ragged(ids.view(np.int32), counts)] if with_ids else []
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"doc_id {id_type}, start long, n_tokens long, crc32 long" + ", ids array<int>" * with_ids
    return shards.mapInArrow(run, schema)


def read_token(spark: SparkSession, path: str, place: int) -> int | None:
    """The token at ``place`` of a token file, from the one shard that holds it."""
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    row = read_shards(spark, path).where((F.col("start") <= place) & (F.col("start") + size > place)).first()
    return row and token_at(row.asDict(), place - row["start"])

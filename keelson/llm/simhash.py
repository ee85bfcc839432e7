"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Two fingerprints with at most ``max_bits`` differing bits agree, in one of
``max_bits // 2 + 1`` segments, in all bits but one.  So each fingerprint is indexed
under its segments with one bit after another wiped out, an equality join on these
variants brings all close pairs together, and their exact distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import add_columns
from keelson.llm.components import connected_components
from keelson.session import materialize

#: Texts in which all pairs are compared; longer lists are split by their differing bits.
_COMPARE_AT_ONCE = 1024


def _fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    hashed, counts = [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = text.lower().split()
        if len(words) > shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        else:
            shingles = [b" ".join(words)] if words else []
        before = len(hashed)
        hashed += [digest(s, 42) for s in shingles]
        counts.append(len(hashed) - before)
    sizes = np.array(counts)
    out = np.zeros(len(texts), np.uint64)
    if hashed:
        bits = np.unpackbits(np.array(hashed, ">u8").view(np.uint8)).reshape(-1, 64)
        some = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[some]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * ones > sizes[some, None], axis=1).view(">u8")[:, 0]
    return out


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3, keep=None) -> DataFrame:
    """``docs`` with ``fingerprint`` (long): the SimHash of its word shingles.

    Words are separated by ASCII white space, with A-Z lower-cased; a text of fewer
    words is one shingle; one without words, null included, has the fingerprint 0.
    """

    def start():
        return lambda texts: [pa.array(_fingerprints(texts, shingle_words).view(np.int64))]

    return add_columns(docs, text_col, "fingerprint long", start, keep)


def _links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Links (positions, one position) that connect all ``prints`` at most ``max_bits``
    apart, without listing every pair.  The prints are distinct."""
    if len(prints) <= _COMPARE_AT_ONCE:
        rest = np.arange(len(prints))
        while len(rest):
            root, found, rest = rest[0], [rest[0]], rest[1:]
            while found and len(rest):
                near = np.bitwise_count(prints[rest] ^ prints[found.pop()]) <= max_bits
                if near.any():
                    yield rest[near], root
                    found += rest[near].tolist()
                    rest = rest[~near]
        return
    # Of max_bits + 1 groups of the bits that vary, close prints share one entirely.
    vary = int(np.bitwise_or.reduce(prints ^ prints[0]))
    places = [b for b in range(64) if vary >> b & 1]
    for g in range(max_bits + 1):
        part = prints & np.uint64(sum(1 << b for b in places[g :: max_bits + 1]))
        order = np.argsort(part, kind="stable")
        for run in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(run) > 1:
                for near, root in _links(prints[run], max_bits):
                    yield run[near], run[root]


def _link_buckets(max_bits: int):
    """Reads rows sorted by bucket and yields links between the ids of close prints."""

    def of_rows(bucket, prints, ids):
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        sizes = np.diff(np.r_[starts, len(bucket)])
        twos = starts[sizes == 2]
        close = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= max_bits]
        u, v = [ids[close]], [ids[close + 1]]
        for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            for near, root in _links(prints[s : s + n], max_bits):
                u.append(ids[s + near])
                v.append(np.full(len(near), ids[s + root]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))], names=["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # rows of the bucket that may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held and held[-1][0][-1] == now[0][0] == now[0][-1]:
                held.append(now)
                continue
            now = [np.concatenate(c) for c in zip(*held, now)]
            last = int(np.searchsorted(now[0], now[0][-1]))
            if last:
                yield of_rows(now[0][:last], now[1][:last].view(np.uint64), now[2][:last])
            held = [[c[last:] for c in now]]
        if held:
            bucket, prints, ids = (np.concatenate(c) for c in zip(*held))
            yield of_rows(bucket, prints.view(np.uint64), ids)

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``u, v`` between the ids of ``fingerprint, id`` rows (distinct fingerprints)
    that connect all fingerprints at most ``max_bits`` apart, and no others."""
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    wiped = [signed(m & ~(1 << b)) for m, a, z in zip(masks, edges, edges[1:]) for b in range(a, z)]
    variants = prints.select(
        "fingerprint", "id", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(w)) for w in wiped]))
    ).select(F.xxhash64("pos", "col").alias("bucket"), "fingerprint", "id")
    # A hash that two variants share only adds a pair to compare.
    return (
        variants.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_link_buckets(max_bits), "u long, v long")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 3,
    keep: Sequence[str] = (),
) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row: documents whose fingerprints
    differ in at most ``max_bits`` bits are linked, and a component is named after the
    smallest id in it.  Columns named in ``keep`` are carried along.

    Equal fingerprints are one node, so exact copies cost one row each and no pairs.
    Repeated rows stay repeated.  A row with a null id has a fingerprint, and the
    component of the documents that share it, if any has an id.
    """
    if max_bits > 7:
        raise ValueError("max_bits may be 7 at most: segments get too short to tell texts apart")
    prints = materialize(add_fingerprints(docs, text_col, shingle_words, keep=[id_col, *keep]))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("id")))
    components = connected_components(link_fingerprints(nodes.where("id is not null"), max_bits))
    # Only fingerprints that have links are renamed, by a join over distinct fingerprints.
    named = nodes.join(components, nodes["id"] == components["node"], "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, F.col("fingerprint") == F.col("_print"), "left").select(
        id_col, "fingerprint", "component_id", *keep
    )

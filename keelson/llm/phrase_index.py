"""A positional inverted index of a corpus, searched for passages of a test set.

The corpus is indexed once, in shards of a few megabytes of text: each shard lists its
terms and, for each term, the positions where it stands.  A phrase is looked up from the
word with the shortest list of positions; the other words' lists, adjusted by their
offsets in the phrase, are intersected with it one by one.  The index does not depend on
the test set, so a new benchmark needs a new search only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import WORD, slices, texts
from keelson.session import materialize

#: Test texts searched for in one pass; larger sets take more passes over the index.  Every word
#: starts a window, so windows of ten words take about seven times the memory of their text.
TESTS_PER_PASS_BYTES = 8 << 20


class _Numbers(dict):
    """Numbers terms in the order of their first use."""

    def __missing__(self, term: bytes) -> int:
        self[term] = number = len(self)
        return number


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per shard: its documents with the positions where they end, its terms, and
    the positions of each term in turn (``term_ends`` says where a term's list ends).
    Numbers are stored as 32-bit integers, and terms with spaces between them.

    Words have A-Z lower-cased and hold letters, digits and all non-ASCII characters.
    Null and empty texts are documents without words.
    """
    id_type = docs.schema[id_col].dataType
    schema = (
        f"shard long, doc_ids array<{id_type.simpleString()}>, "
        "doc_ends binary, terms binary, term_ends binary, positions binary"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = re.compile(WORD).findall
        shard = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, text_col):
                numbers, words, ends = _Numbers(), [], []
                for text in texts(part, text_col):
                    words += map(numbers.__getitem__, words_of(text.lower()))
                    ends.append(len(words))
                term = np.array(words, np.int32)
                counts = np.bincount(term, minlength=len(numbers))
                numeric = [np.array(ends), counts.cumsum(), np.argsort(term, kind="stable")]
                doc_ends, term_ends, positions = (pa.array([x.astype("<i4").tobytes()]) for x in numeric)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard]),
                        pa.ListArray.from_arrays([0, part.num_rows], part.column(id_col)),
                        doc_ends,
                        pa.array([b" ".join(numbers)]),
                        term_ends,
                        positions,
                    ],
                    names=["shard", "doc_ids", "doc_ends", "terms", "term_ends", "positions"],
                )
                shard += 1

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _passes(tests: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, bytes]]]:
    """The test items in lists of at most ``TESTS_PER_PASS_BYTES`` of text (or one item)."""
    held, size = [], 0
    for item, text in tests.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        text = (text or "").encode()
        if held and size + len(text) > TESTS_PER_PASS_BYTES:
            yield held
            held, size = [], 0
        held.append((item, text))
        size += len(text)
    yield held


def _windows(tests: list[tuple[str | None, bytes]], n: int):
    """The distinct windows of ``n`` words as rows of term numbers, -1 beyond a short item's
    end; their terms, joined by spaces; and per window the places in ``tests`` of the items
    that hold it, one window after the other, with the ends of these lists."""
    numbers, parts = _Numbers(), [np.empty((0, n), np.int32)]
    for _, text in tests:
        found = re.finditer(WORD, text.lower())
        words = np.fromiter((numbers[w[0]] for w in found), np.int32)
        if 0 < len(words) < n:
            words = np.r_[words, np.full(n - len(words), -1, np.int32)]
        parts.append(np.lib.stride_tricks.sliding_window_view(words, n) if len(words) else parts[0])
    holder = np.repeat(np.arange(len(tests), dtype=np.int32), [len(p) for p in parts[1:]])
    rows = np.concatenate(parts)
    _, first, window = np.unique(rows.view(f"V{4 * n}").ravel(), return_index=True, return_inverse=True)
    holders = holder[np.argsort(window, kind="stable")]
    return b" ".join(numbers), rows[first], holders, np.bincount(window, minlength=len(first)).cumsum()


def _search(shard: dict, terms: list[bytes], windows: np.ndarray, slop: int):
    """Yields (window number, starts of exact occurrences, places where its words are near)."""
    doc_ends, positions = shard["doc_ends"], shard["positions"]
    where = dict(zip(shard["terms"], range(len(shard["terms"]))))
    ends = np.r_[0, shard["term_ends"]].astype(np.int64)
    at = np.array([where.get(t, -1) for t in terms], np.int64)
    count = np.where(at >= 0, ends[at + 1] - ends[at], 0)
    alive = np.flatnonzero(((count > 0)[windows] | (windows < 0)).all(axis=1)) if terms else []
    used = np.where(windows[alive] >= 0, count[windows[alive]], np.iinfo(np.int64).max) if len(alive) else []
    listed = {}
    for w, rarest_first in zip(alive, np.argsort(used, axis=-1, kind="stable")):
        window = windows[w].tolist()
        size = len(window) - window.count(-1)
        rarest_first = rarest_first[:size].tolist()
        for t in window[:size]:
            if t not in listed:
                listed[t] = positions[ends[at[t]] : ends[at[t] + 1]]
        first = rarest_first[0]
        near = listed[window[first]]
        doc = np.searchsorted(doc_ends, near, side="right")
        opens, closes = np.r_[0, doc_ends][doc], doc_ends[doc]
        for i in rarest_first[1:]:  # words within `slop` places of the rarest one
            there = listed[window[i]]
            next_one = np.searchsorted(there, np.maximum(opens, near - slop))
            found = there[np.minimum(next_one, len(there) - 1)]
            good = (next_one < len(there)) & (found <= near + slop) & (found < closes)
            near, opens, closes = near[good], opens[good], closes[good]
            if not len(near):
                break
        else:
            exact = near - first
            exact = exact[(exact >= opens) & (exact + size <= closes)]
            for i in rarest_first[1:]:
                there = listed[window[i]]
                next_one = np.minimum(np.searchsorted(there, exact + i), len(there) - 1)
                exact = exact[there[next_one] == exact + i]
                if not len(exact):
                    break
            yield w, size, exact, near


def find_passages(
    index: DataFrame,
    tests: DataFrame,
    id_col: str = "item_id",
    text_col: str = "text",
    window_words: int = 10,
    slop: int = 20,
) -> DataFrame:
    """One row per indexed document: ``doc_id, n_words, n_hit, items, near_items``.

    Every ``window_words`` consecutive words of a test text are searched for; a shorter
    text is one window.  ``n_hit`` counts the document's words inside exact occurrences,
    ``items`` (strings, sorted) names the tests that have one, and ``near_items`` those
    with a window whose words all stand, in any order, within ``slop`` places of its
    rarest word.  Repeated test rows count once; a test with a null id adds hits but no
    name.  ``index`` must be stored (see ``build_index``): a large test set reads it in
    several passes.
    """
    if slop < window_words - 1:
        raise ValueError("slop must reach across a window")
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    schema = (
        f"shard long, place int, doc_id {id_type}, n_words int, spans array<struct<start:int,stop:int>>, "
        "items array<string>, near_items array<string>"
    )
    results = []
    for tests_now in _passes(tests, id_col, text_col):
        sent = index.sparkSession.sparkContext.broadcast(([item for item, _ in tests_now], *_windows(tests_now, window_words)))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items, terms, windows, holders, holder_ends = sent.value
            terms = terms.split()
            for batch in batches:
                for i in range(batch.num_rows):
                    row = {n: batch.column(n)[i] for n in batch.schema.names}
                    shard = {n: np.frombuffer(row[n].as_py(), "<i4") for n in ("doc_ends", "term_ends", "positions")}
                    shard["terms"] = row["terms"].as_py().split()
                    doc_ids, doc_ends = row["doc_ids"].values, shard["doc_ends"]
                    n_docs = len(doc_ids)
                    opens = np.r_[0, doc_ends[:-1]]
                    marks = np.zeros(len(shard["positions"]) + 1, np.int32)
                    exact_items, near_items = [{} for _ in opens], [{} for _ in opens]
                    for w, size, exact, near in _search(shard, terms, windows, slop):
                        np.add.at(marks, exact, 1)
                        np.add.at(marks, exact + size, -1)
                        held_by = holders[holder_ends[w - 1] if w else 0 : holder_ends[w]]
                        names = dict.fromkeys(items[i] for i in held_by if items[i] is not None)
                        for places, into in ((exact, exact_items), (near, near_items)):
                            for d in np.unique(np.searchsorted(doc_ends, places, side="right")).tolist():
                                into[d].update(names)
                    hit = marks[:-1].cumsum() > 0
                    # A span starts where a hit word follows a missed one or opens its document.
                    fresh, last = np.zeros(len(hit) + 1, bool), np.zeros(len(hit) + 1, bool)
                    fresh[opens] = last[doc_ends] = True
                    starts = np.flatnonzero(hit & (fresh[:-1] | ~np.r_[False, hit[:-1]]))
                    stops = np.flatnonzero(hit & (last[1:] | ~np.r_[hit[1:], False])) + 1
                    doc = np.searchsorted(doc_ends, starts, side="right")
                    spans = pa.StructArray.from_arrays(
                        [pa.array((x - opens[doc]).astype(np.int32)) for x in (starts, stops)], names=["start", "stop"]
                    )
                    offsets = np.r_[0, np.bincount(doc, minlength=n_docs).cumsum()].astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(n_docs, row["shard"].as_py())),
                            pa.array(np.arange(n_docs, dtype=np.int32)),
                            doc_ids,
                            pa.array((doc_ends - opens).astype(np.int32)),
                            pa.ListArray.from_arrays(pa.array(offsets), spans),
                            pa.array([sorted(x) for x in exact_items], pa.list_(pa.string())),
                            pa.array([sorted(x) for x in near_items], pa.list_(pa.string())),
                        ],
                        names=["shard", "place", "doc_id", "n_words", "spans", "items", "near_items"],
                    )

        results.append(index.mapInArrow(run, schema))
    if len(results) == 1:
        found = results[0]
    else:
        found = materialize(results[0])
        for more in results[1:]:
            found = found.union(materialize(more))
        found = found.groupBy("shard", "place").agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            *[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("items", "near_items")],
        )
    zero = F.struct(F.lit(0).alias("reached"), F.lit(0).alias("n"))
    covered = F.aggregate(
        F.array_sort("spans"),
        zero,
        lambda a, s: F.struct(
            F.greatest(a["reached"], s["stop"]).alias("reached"),
            (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["reached"]))).alias("n"),
        ),
        lambda a: a["n"].cast("long"),
    )
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        covered.alias("n_hit"),
        F.array_sort("items").alias("items"),
        F.array_sort("near_items").alias("near_items"),
    )


def search_corpus(docs: DataFrame, tests: DataFrame, window_words: int = 10) -> DataFrame:
    """Indexes ``docs`` in the checkpoint folder and finds the passages of ``tests`` in it."""
    return find_passages(materialize(build_index(docs)), tests, window_words=window_words)

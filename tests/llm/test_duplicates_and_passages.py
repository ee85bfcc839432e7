"""Near duplicates and benchmark passages against plain searches of all pairs and places."""

from __future__ import annotations

import random
import re

import xxhash

import corpus_pipeline
from keelson.llm import phrase_index
from keelson.llm.batches import WORD
from keelson.llm.components import connected_components
from keelson.llm.simhash import link_fingerprints, near_duplicates


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(links, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for u, v in links:
            low = min(least[u], least[v])
            changed |= least[u] != low or least[v] != low
            least[u] = least[v] = low
    return least


def test_near_duplicates(spark, odd_docs, odd_rows, no_docs):
    rows = near_duplicates(odd_docs).collect()
    prints = {i: _fingerprint(t) for i, t in odd_rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    ids = [i for i in prints if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    least = _components(links, ids)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == least
    assert near_duplicates(no_docs).count() == 0


def test_links_of_a_crowded_bucket(spark):
    rng, base = random.Random(2), 0x5A5A_1234_5678_9ABC
    prints = {base}
    while len(prints) < 3_000:  # chains of prints that differ in a bit or two
        prints.add(rng.choice(sorted(prints)[-50:]) ^ 1 << rng.randrange(24) ^ 1 << rng.randrange(24))
    prints = sorted(prints)
    rows = [(p - 2**64 if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = link_fingerprints(spark.createDataFrame(rows, "fingerprint long, id long")).collect()
    found = _components([(r.u, r.v) for r in links], range(len(prints)))
    near = [(i, j) for i, p in enumerate(prints) for j in range(i) if (p ^ prints[j]).bit_count() <= 3]
    assert found == _components(near, range(len(prints)))
    assert len(links) < 64 * 4 * len(prints)  # up to four for each variant of a print, however many are close


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_passages(spark, odd_docs, odd_rows, no_docs, monkeypatch):
    tests = [(1, "a b c d e"), (2, "many words many words"), (3, None), (4, "word"), (None, "two words"), (1, "a b c d e")]
    items = spark.createDataFrame(tests, "item_id long, text string")
    words_of = lambda t: re.findall(WORD, (t or "").encode().lower())
    windows = {}
    for item, text in tests:
        words = words_of(text)
        for i in range(max(1, len(words) - 3) if words else 0):
            windows.setdefault(tuple(words[i : i + 4]), set()).add(item)
    expected = {}
    for doc, text in odd_rows:
        words, hit, names = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    names |= found - {None}
        expected[doc] = (len(words), len(hit), sorted(map(str, names)))
    for at_once in (phrase_index.TESTS_PER_PASS_BYTES, 20):  # in one pass, and in several
        monkeypatch.setattr(phrase_index, "TESTS_PER_PASS_BYTES", at_once)
        rows = phrase_index.search_corpus(odd_docs, items, window_words=4).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows} == expected
    assert phrase_index.search_corpus(no_docs, items).count() == 0
    assert phrase_index.search_corpus(odd_docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_near_but_not_exact(spark):
    docs = spark.createDataFrame([(1, "beta the alpha gamma"), (2, "alpha " + "far " * 50 + "beta gamma")], "doc_id long, text string")
    tests = spark.createDataFrame([("t", "alpha beta gamma")], "item_id string, text string")
    rows = {r.doc_id: r for r in phrase_index.search_corpus(docs, tests).collect()}
    assert (rows[1].n_hit, rows[1].near_items, rows[2].near_items) == (0, ["t"], [])


def test_rows_are_dropped_whatever_their_ids(spark, tmp_path):
    copied, other, leaked = (" ".join(f"{w}{i}" for i in range(40)) for w in ("copied", "other", "leaked"))
    rows = [(5, copied), (5, copied), (3, copied), (3, other), (None, copied), (None, leaked), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {(3, copied), (3, other), (None, leaked), (None, "alone")}
    assert kept.count() == 4
    tests = spark.createDataFrame([("t", leaked)], "item_id string, text string")
    tests.write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, kept, str(tmp_path))
    assert {tuple(r) for r in clean.collect()} == {(3, copied), (3, other), (None, "alone")}

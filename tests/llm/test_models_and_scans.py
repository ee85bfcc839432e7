"""Learnt scores on rows they can be told apart by; scans against plain expressions."""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from keelson.llm.chat_perspectives import rotate_perspectives
from keelson.llm.license_scan import Finding, add_licenses, scan, signature_rules, suppress
from keelson.llm.masked_lm import BUCKETS, CODES, Network, digit_shares, score_documents, train
from keelson.llm.personal_data import add_personal_data, mask_personal_data
from keelson.llm.toxicity import FactorizationMachine, _Buckets, _terms, add_toxicity, fit, fit_machine
from keelson.llm.vector_forest import nearest_vectors


def test_toxicity_on_held_out_rows(spark, odd_docs, no_docs):
    rng = random.Random(3)
    plain = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(1_200):  # made up: an insult word makes a text toxic
        toxic = i % 5 == 0
        words = rng.choices(plain, k=30) + (rng.choices(["fool", "dolt"], k=2) if toxic else [])
        rows.append((i, " ".join(rng.sample(words, len(words))), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = fit(docs.drop("toxic"), docs.select("doc_id", "toxic"), F.col("doc_id") < 900)
    scored = add_toxicity(docs, machine).where("doc_id >= 900").collect()
    assert np.mean([(r.toxicity >= 0.3) == (r.toxic == 1) for r in scored]) > 0.97
    assert all(0 <= r.toxicity <= 1 for r in add_toxicity(odd_docs, machine).collect())
    nothing = fit(no_docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True))
    assert {r.toxicity for r in add_toxicity(docs, nothing).collect()} == {0.5}


def test_toxicity_learns_what_only_a_pair_of_words_tells():
    rng = random.Random(2)

    def draw(n: int) -> tuple[list[bytes], np.ndarray]:  # made up: toxic only in two of four combinations
        texts, toxic = [], []
        for _ in range(n):
            insult, group = rng.random() < 0.5, rng.random() < 0.5
            words = [f"word{rng.randrange(60)}" for _ in range(6)] + ["fool" if insult else "champ", "tribe" if group else "friend"]
            texts.append(" ".join(rng.sample(words, len(words))).encode())
            toxic.append(float(insult == group))
        return texts, np.array(toxic)

    texts, toxic = draw(2_000)
    machine = fit_machine(*_terms(texts, _Buckets()), toxic)
    texts, toxic = draw(500)
    right = lambda m: np.mean((m.scores(*_terms(texts, _Buckets())) > 0.5) == toxic)
    single_words = FactorizationMachine(machine.bias, machine.weights, np.zeros_like(machine.factors))
    assert right(machine) > 0.95 and right(single_words) < 0.65


def test_toxicity_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(5)
    machine = FactorizationMachine(0.3, rng.normal(size=50), rng.normal(size=(50, 4)))
    machine.weights[:5] = 0  # not part of the model
    texts = [rng.choice(50, n, replace=False) for n in (0, 1, 2, 20)]
    expected = []
    for text in texts:
        known = [t for t in text if t >= 5]
        pairs = sum(machine.factors[a] @ machine.factors[b] for i, a in enumerate(known) for b in known[:i])
        expected.append(0.3 + sum(machine.weights[t] for t in known) + pairs)
    assert np.allclose(machine.margins(np.concatenate(texts), np.array([len(t) for t in texts])), expected)


def test_language_model_prefers_usual_order(spark, odd_docs, odd_rows, no_docs):
    rng = random.Random(6)
    usual = [" ".join(["red green blue black"] * 30)] * 300
    shuffled = [" ".join(rng.sample(t.split(), 120)) for t in usual[:10]]
    docs = spark.createDataFrame(list(enumerate(usual + shuffled)), "doc_id long, text string")
    rows = {r.doc_id: r.log_likelihood for r in score_documents(docs).collect()}
    assert min(rows[i] for i in range(300)) > max(rows[i] for i in range(300, 310))
    odd = {r.doc_id: r for r in score_documents(odd_docs).collect()}
    assert len(odd) == len(odd_rows) and odd[0].mean_log_likelihood is None and odd[3].log_likelihood < 0
    assert score_documents(no_docs).count() == 0


def test_language_model_learns_from_every_word(spark):
    codes = np.arange(40, dtype=np.int32) * 26_003  # 40 different words
    shares = digit_shares(np.ones(CODES))
    learnt = train(spark.createDataFrame([(codes.tobytes(),)], "codes binary"), shares)
    text = np.r_[-1, -1, codes, -1, -1].astype(np.int32)
    places = np.arange(2, 42)
    assert (learnt.log_p(text, places) > Network(shares).log_p(text, places)).all()


def test_language_model_equals_a_plain_loop():
    rng = np.random.default_rng(1)
    network = Network(digit_shares(rng.integers(0, 9, CODES)))
    network.all += rng.normal(0, 0.3, len(network.all)).astype(np.float32)
    text = np.r_[-1, -1, rng.integers(0, CODES, 30), -1, -1].astype(np.int32)
    for place in range(2, 32):
        hidden = network.bias.astype(float)
        for i, d in enumerate((-2, -1, 1, 2)):
            c = int(text[place + d])
            hidden = hidden + network.near[i * (BUCKETS + 1) + (BUCKETS if c < 0 else c % BUCKETS)]
        log_p, digits = 0.0, f"{text[place]:05x}"
        for i, digit in enumerate(digits):
            begun = sum(16**j for j in range(i)) + int(digits[:i] or "0", 16)
            gate = network.gates[begun % len(network.gates)]
            weights = np.exp(network.shares[begun] + (np.tanh(hidden) * gate) @ network.out[i])
            log_p += np.log(weights[int(digit, 16)] / weights.sum())
        assert np.isclose(network.log_p(text, np.array([place]))[0], log_p, atol=1e-3)


def test_language_model_tells_equally_frequent_words_apart(spark):
    rng = random.Random(9)
    pairs = [(f"left{i}", f"right{i}") for i in range(40)]
    text = lambda chosen: " ".join(w for pair in chosen for w in pair)
    right = [rng.choices(pairs, k=50) for _ in range(1_000)]
    wrong = [[(a, b) for (a, _), (_, b) in zip(x, x[1:] + x[:1])] for x in right[:20]]  # the same words
    docs = spark.createDataFrame(list(enumerate(map(text, right + wrong))), "doc_id long, text string")
    scores = {r.doc_id: r.log_likelihood for r in score_documents(docs).collect()}
    assert all(scores[i] > scores[1_000 + i] + 20 for i in range(20))


def test_language_model_scores_rare_words_alike(spark, odd_docs):
    docs = odd_docs.where("doc_id is not null")
    all_held, few_held = ({r.doc_id: r.log_likelihood for r in score_documents(docs, listed=k).collect()} for k in (10**6, 5))
    assert all(np.isclose(all_held[i], few_held[i], rtol=1e-3, atol=0.05) for i in all_held)


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3_000, 16)) * rng.uniform(0.5, 2, (3_000, 1))
    vectors[50:80] = vectors[50]  # more copies than a query's answers
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3_000, None), (3_001, [0.0] * 16), (3_002, [None] + [1.0] * 15), (3_003, [float("nan")] * 16), (3_004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3_000, 20))
    found = 0
    for q, answers in got.items():
        scores = vectors @ vectors[q]
        assert np.allclose([s for _, s in answers], scores[[i for i, _ in answers]], rtol=1e-12)
        best = [i for i in np.lexsort((np.arange(3_000), -scores.round(9))) if i != q][:20]
        found += len({i for i, _ in answers} & set(best))
    assert found / (20 * len(got)) >= 0.9
    few = nearest_vectors(table.where("vec_id < 5"), table.where("vec_id = 0")).collect()
    assert len(few) == 4
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_repeated_vectors_take_no_places(spark):
    vectors = np.random.default_rng(2).normal(size=(60, 8))
    vectors[:21] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows * 3, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id in (0, 40)")).collect()
    for q in (0, 40):
        scores = (vectors @ vectors[q]).round(9)
        best = [i for i in np.lexsort((np.arange(60), -scores)) if i != q][:20]
        assert {r.vec_id for r in got if r.query_id == q} == set(best)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _right(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    if kind == "ip":
        return all(int(p) < 256 for p in found.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data(spark, no_docs):
    rng = random.Random(5)  # made-up addresses and numbers
    parts = "1 2 4111_1111_1111_1111 +49 ( - . a b@c.de @ é 😀 \n 192.168.0.1 x@y.zz 00 255 % _".split(" ")
    texts = ["".join(rng.choice(parts).replace("_", " ") for _ in range(rng.randint(0, 25))) for _ in range(2_000)]
    texts += ["a" * 100_000, "1 " * 50_000, "account DE89 3704 0044 0532 0130 00", "ssn 123-45-6789", "id 123-45-6789"]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = {r.doc_id: r.personal_data for r in add_personal_data(docs).collect()}
    for i, text in enumerate(texts):
        expected = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _right(k, m[0])]
        assert [(s.kind, s.start, s.stop) for s in found[i] if s.kind in PATTERNS] == expected
    assert found[-1] == [] and [s.kind for s in found[2_002]] == ["iban"]
    assert [s.kind for s in found[2_003]] == ["ssn"] and found[2_004] == []
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[-1] is None and masked[2_003] == "ssn <SSN>" and masked[2_000] == texts[2_000]
    for i, text in enumerate(texts):
        parts, at = [], 0
        for start, stop, kind in sorted((s.start, s.stop, s.kind) for s in found[i]):
            parts += [text[at:start], f"<{kind.upper()}>"] if start >= at else []
            at = max(at, stop)
        assert masked[i] == "".join(parts) + text[at:]
    assert add_personal_data(no_docs).count() == 0


def test_license_notices(spark, odd_docs, odd_rows, no_docs):
    texts = {
        "Licensed under the Apache License, Version 2.0.": ("apache", [(4, "apache")], {"apache"}),
        "# GNU Lesser\n# General Public License v3": ("gpl", [(2, "gpl")], {"lgpl"}),
        "SPDX-License-Identifier: MIT": ("", [], {"mit"}),
        "the mit licensee": ("", [], set()),
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in add_licenses(docs).collect():
        _, phrases, labels = texts[r.text]
        words = re.findall("[a-z0-9]+", r.text.lower())
        assert r.n_words == len(words) and {n.label for n in r.notices} == labels
        assert [(words.index("license") - (2 if p.label == "gpl" else 1), p.label) for p in r.phrases] == [
            (p.word, p.label) for p in r.phrases
        ] and len(r.phrases) == len(phrases)
    again = [(f"{w} under the MIT license",) for w in ("relicensed", "redistributed")]
    assert [[n.score for n in r.notices] for r in add_licenses(spark.createDataFrame(again, "text string")).collect()] == [[0.95]] * 2
    assert add_licenses(odd_docs).count() == len(odd_rows) and add_licenses(no_docs).count() == 0


def test_license_findings_against_all_pairs():
    rng = random.Random(12)
    covers = lambda k, f: k.start <= f.start and f.stop <= k.stop
    rank = lambda f: (-f.priority, f.start - f.stop, f.label)
    for _ in range(500):
        found = {Finding(a, a + rng.randint(1, 6), rng.choice("xyz"), rng.randint(0, 3), 1.0) for a in rng.choices(range(12), k=10)}
        expected = [f for f in found if not any(covers(k, f) and rank(k) < rank(f) for k in found)]
        assert suppress(list(found)) == sorted(expected)


def test_license_places_in_random_word_lists():
    rng = random.Random(13)
    words = b"the mit license licensed under apache 2 0 public domain in is all rights reserved".split()
    rules = signature_rules()
    keywords = frozenset().union(*(k for r in rules for k in r.keywords))
    for _ in range(300):
        text = rng.choices(words, k=rng.randint(1, 40))
        every = []  # each rule on every text, with words counted by splitting
        for r in rules:
            for m in r.pattern.finditer(b" ".join(text)):
                start = len(b" ".join(text)[: m.start()].split())
                every.append(Finding(start, start + len(m[0].split()), r.label, r.priority, r.score))
        assert scan(text, rules, keywords) == suppress(every)


def test_texts_with_very_many_matches(spark):
    # Made-up addresses; each list would take minutes if its time grew with its square.
    mails = "\ufeff" + "".join(f"é{i} me{i}@example.org, " for i in range(50_000))
    notices = "Licensed under the MIT License. " * 50_000
    docs = spark.createDataFrame([(mails,), (notices,)], "text string")
    started = time.monotonic()
    masked = mask_personal_data(docs).collect()
    assert masked[0].text == re.sub(r"me\d+@example.org", "<EMAIL>", mails) and masked[1].text == notices
    assert [len(r.notices) for r in add_licenses(docs).collect()] == [0, 50_000]
    assert time.monotonic() - started < 60


def test_perspectives(spark):
    rows = [  # a made-up talk, with a repeated row, nulls and a late turn
        (1, 0, "system", "Be brief."), (1, 1, "Ann", "Hi"), (1, 2, "Bob", "Hello 🙂"), (1, 2, "Bob", "Hello 🙂"),
        (1, 3, None, None), (1, 70, "Ann", "Bye"), (1, None, "Ann", "When?"), (None, 0, "Eve", "Alone"),
        (1, 71, "system", "Stop."),
    ]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part, r.perspective): r for r in rotate_perspectives(talks).collect()}
    everyone = {(1, part, name) for part in (0, 1, None) for name in ("Ann", "Bob", "unknown")}
    assert set(got) == everyone | {(None, 0, "Eve")}
    bob = got[1, 0, "Bob"]
    assert [(m.role, m.name, m.content) for m in bob.messages] == [
        ("system", None, "Be brief."), ("user", "Ann", "Hi"), ("assistant", None, "Hello 🙂"), ("user", "unknown", ""),
    ]
    assert [bob.text[s.start : s.stop] for s in bob.learn] == ["Hello 🙂"]
    late = got[1, 1, "Bob"]
    assert [(m.role, m.content) for m in late.messages] == [("system", "Be brief."), ("user", "Bye"), ("system", "Stop.")]
    assert late.learn == [] and got[1, None, "Bob"].n_messages == 1
    assert rotate_perspectives(talks.limit(0)).count() == 0


def test_perspectives_of_overfull_parts(spark):
    # Made-up messages: turn numbers that start again and again, and lost conversation ids.
    rows = [(1, i % 4, "Ann", f"again {i}") for i in range(400)] + [(1, 9, "Ann", f"at once {i}") for i in range(400)]
    rows += [(None, 0, "Eve", f"lost {i}") for i in range(50)]
    talks = spark.createDataFrame(rows + rows[:20], "conv_id long, turn long, role string, text string")
    got = rotate_perspectives(talks, part_messages=50).collect()
    assert sorted(m.content for r in got for m in r.messages) == sorted(text for *_, text in rows)
    assert max(r.n_messages for r in got) <= 150
    assert [r.n_messages for r in got if r.conv_id is None] == [1] * 50
    assert len({(r.part, r.piece) for r in got if r.conv_id == 1}) == sum(r.conv_id == 1 for r in got) > 10


def test_perspectives_equal_a_plain_rendering(spark):
    rng = random.Random(4)  # made-up conversations
    rows = [
        (conv, rng.randrange(200), rng.choice(["Ann", "Bob", "Cy", "system"]), rng.choice(["", "ok", "why 🙂", "two\nlines"]))
        for conv in range(12) for _ in range(rng.randint(1, 40))
    ]
    expected = {}
    for conv in range(12):
        said = sorted({r[1:] for r in rows if r[0] == conv})
        for part in {turn // 64 for turn, *_ in said}:
            now = [m for m in said if m[0] // 64 == part]
            for who in {speaker for _, speaker, _ in said} - {"system"}:
                text, learn = "", []
                for _, speaker, content in [m for m in said if m[1] == "system" and m[0] // 64 < part] + now:
                    role = {who: "assistant", "system": "system"}.get(speaker, f"user name={speaker}")
                    text += f"<|{role}|>\n"
                    if speaker == who:
                        learn.append((len(text), len(text) + len(content)))
                    text += content + "\n"
                expected[conv, part, who] = (text, learn)
    talks = spark.createDataFrame(rows + rows[:9], "conv_id long, turn long, role string, text string")
    found = rotate_perspectives(talks).collect()
    assert {(r.conv_id, r.part, r.perspective): (r.text, [tuple(s) for s in r.learn]) for r in found} == expected
    assert len(found) == len(expected)

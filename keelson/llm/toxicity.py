"""Toxicity scores from a factorization machine over hashed terms.

The score of a text sums a weight for each of its terms and, for each pair of terms, the
inner product of their two factor vectors.  So the model learns that an insult counts for
more beside a mention of a group, which a sum of single weights cannot state.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import WORD, add_columns, ragged

#: Documents the model is fitted on at most: a fixed number, drawn by a hash of their ids.
TRAIN_DOCUMENTS = 20_000
#: Terms are hashed into two to this power buckets.
HASH_BITS = 18
#: A bucket takes part in the model if so many of the fitted documents have it.
LEAST_DOCUMENTS = 4


class _Buckets(dict):
    """Hashes terms, remembering up to a bound."""

    def __missing__(self, term: bytes) -> int:
        import xxhash

        if len(self) > 300_000:
            self.clear()
        self[term] = bucket = xxhash.xxh3_64_intdigest(term) >> (64 - HASH_BITS)
        return bucket


def _terms(texts: list[bytes], buckets: _Buckets) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, end to end, and their number per text.  Its
    terms are its words and their first four bytes, which inflected forms share."""
    words_of, of = re.compile(WORD).findall, buckets.__getitem__
    sets = []
    for text in texts:
        words = {*words_of(text.lower())}
        sets.append(np.array([*{*map(of, words), *map(of, {b"^" + w[:4] for w in words})}], np.int32))
    return np.concatenate([*sets, np.zeros(0, np.int32)]), np.array([len(s) for s in sets])


@dataclass
class FactorizationMachine:
    """``bias + sum w[i] + sum over pairs <v[i], v[j]>`` over the terms i, j of a text."""

    bias: float
    weights: np.ndarray  # (buckets,)
    factors: np.ndarray  # (buckets, k)

    def margins(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        known = self.weights[terms] != 0
        text = np.repeat(np.arange(len(sizes)), sizes)[known]
        terms = terms[known]
        v = self.factors[terms]
        out = self.bias + np.bincount(text, self.weights[terms], len(sizes))
        for f in range(v.shape[1]):
            sums = np.bincount(text, v[:, f], len(sizes))
            out += (sums**2 - np.bincount(text, v[:, f] ** 2, len(sizes))) / 2
        return out

    def scores(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(terms, sizes), -30, 30)))


def fit_machine(
    terms: np.ndarray, sizes: np.ndarray, labels: np.ndarray, factors: int = 4, steps: int = 900, seed: int = 11
) -> FactorizationMachine:
    """Fits by gradient steps with one rate per weight (AdaGrad) on the logistic loss."""
    n, size = len(sizes), 1 << HASH_BITS
    seen = np.bincount(terms, minlength=size)
    # A term in nearly every text says nothing, and a rare one too little.
    used = np.flatnonzero((seen >= LEAST_DOCUMENTS) & (seen < 0.8 * max(n, 1)))
    place = np.full(size, -1)
    place[used] = np.arange(len(used))
    text, term = np.repeat(np.arange(n), sizes), place[terms]
    text, term = text[term >= 0], term[term >= 0]
    starts = np.searchsorted(text, np.arange(n + 1))
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if n else 0.5, 0.01, 0.99)
    bias = float(np.log(share / (1 - share)))
    w, v = np.zeros(len(used)), rng.normal(0, 0.01, (len(used), factors))
    past_w, past_v = np.full(len(used), 1e-2), np.full(v.shape, 1e-2)
    for _ in range(steps if len(used) else 0):
        batch = rng.integers(0, n, 96)
        rows = np.concatenate([term[starts[i] : starts[i + 1]] for i in batch])
        which = np.repeat(np.arange(len(batch)), starts[batch + 1] - starts[batch])
        vr = v[rows]
        sums = np.stack([np.bincount(which, vr[:, f], len(batch)) for f in range(factors)], axis=1)
        squares = np.bincount(which, (vr**2).sum(axis=1), len(batch))
        margin = bias + np.bincount(which, w[rows], len(batch)) + ((sums**2).sum(axis=1) - squares) / 2
        slope = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)
        some, back = np.unique(rows, return_inverse=True)
        gw = np.bincount(back, slope[which], len(some)) + 2e-4 * np.sign(w[some])
        gv = slope[which, None] * (sums[which] - vr)
        gv = np.stack([np.bincount(back, gv[:, f], len(some)) for f in range(factors)], axis=1) + 1e-3 * v[some]
        past_w[some] += gw**2
        past_v[some] += gv**2
        w[some] -= 0.1 * gw / np.sqrt(past_w[some])
        v[some] -= 0.02 * gv / np.sqrt(past_v[some])
        bias -= 0.1 * float(slope.sum())
    weights, table = np.zeros(size, np.float32), np.zeros((size, factors), np.float32)
    weights[used], table[used] = np.where(w == 0, 1e-12, w), v
    return FactorizationMachine(bias, weights, table)


def fit(
    docs: DataFrame, labels: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic",
) -> FactorizationMachine:
    """Fits on the labelled documents for which ``train`` (a condition on ``id_col``) holds,
    or on ``TRAIN_DOCUMENTS`` of them, drawn by a hash of the id, if there are more.

    Rows with a null id or label take no part; a null text has no terms.  With no labelled
    document at all, every text gets the score 0.5.
    """
    chosen = (
        labels.where(train & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(label_col).cast("double").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(TRAIN_DOCUMENTS)
    )
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))

    def start():
        buckets = _Buckets()

        def compute(texts: list[bytes]) -> list:
            terms, sizes = _terms(texts, buckets)
            return [ragged(terms, sizes)]

        return compute

    sample = add_columns(texts, text_col, "terms array<int>", start, keep=["_label"]).toArrow()
    lists = sample.column("terms").combine_chunks()
    return fit_machine(
        lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()), sample.column("_label").to_numpy()
    )


def add_toxicity(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``toxicity`` (double from 0 to 1), computed from whole texts alone."""
    sent = docs.sparkSession.sparkContext.broadcast(machine)  # a fixed size, by HASH_BITS

    def start():
        machine, buckets = sent.value, _Buckets()
        return lambda texts: [machine.scores(*_terms(texts, buckets))]

    return add_columns(docs, text_col, "toxicity double", start, keep)

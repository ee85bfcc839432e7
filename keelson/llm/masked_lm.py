"""Scores documents by the pseudo-likelihood of a masked language model.

A small network sees the words on both sides of a place and predicts the word there.  A
document's score is the sum of the log-probabilities of all its words, each predicted
from its neighbours.

The network reads a word by its hash, so it needs no list of words.  It predicts the hash
digit by digit: each digit starts from its share in the corpus, which the context raises
or lowers.  Words with the same hash split its probability by how often they occur.
Those counts grow with the corpus: tasks hold the most frequent words, and rarer ones are
joined with the table of all words, so every word is scored in the same way.

Training covers every word of the corpus: each task starts from the same parameters and
learns from its own documents, and the results are averaged.  So scores depend a little
on how the documents are dealt to tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import WORD, add_columns, slices, texts
from keelson.session import materialize

#: Words whose counts each task holds in memory; it has no effect on the scores.
LISTED = 100_000
#: A word's code is the last 20 bits of its hash, in five digits from 0 to 15.
DIGITS = 5
CODES = 16**DIGITS
#: Words on each side of a place that the network sees.
WINDOW = 2
#: Rows of the tables that turn a neighbour's code into its effect.
BUCKETS = 2048
HIDDEN = 16
#: Rounds of training, each over an equal part of the documents.
ROUNDS = 2
#: How far the context may raise or lower a digit's log-probability, before normalization.
MOST_EFFECT = 30

_COUNTED_AT_ONCE = 300_000
_PAD = -1
_SHIFTS = 4 * np.arange(DIGITS - 1, -1, -1, dtype=np.int32)[:, None]
#: Beginnings of a code are numbered, the empty one first, then those of one digit, and so on.
_FIRST = np.array([(16**i - 1) // 15 for i in range(DIGITS)], np.int32)[:, None]
#: Only beginnings of up to three digits have a row of their own among the gates.
_GATES = (16 ** (DIGITS - 1) - 1) // 15
_SIZES = [(2 * WINDOW * (BUCKETS + 1), HIDDEN), (HIDDEN,), (_GATES, HIDDEN), (DIGITS, HIDDEN, 16)]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (binary, A-Z lower-cased) and ``n``, over all texts; counted within tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, counts = re.compile(WORD).findall, Counter()
        part = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
        )
        for batch in batches:
            for piece in slices(batch, text_col):
                for text in texts(piece, text_col):
                    counts.update(words_of(text.lower()))
                if len(counts) > _COUNTED_AT_ONCE:
                    yield part()
                    counts.clear()
        yield part()

    return docs.select(text_col).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def code_of(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 42) % CODES  # as Spark's xxhash64 has it


class Words(dict):
    """Each listed word's code and its log-share among the words of that code, as one number;
    for all other words the code alone, below zero."""

    def __init__(self, words: list[bytes], log_shares: np.ndarray):
        super().__init__((w, round(-s * 4096) << 20 | code_of(w)) for w, s in zip(words, log_shares.tolist()))
        self.most = len(self) + 200_000

    def __missing__(self, word: bytes) -> int:
        code = -1 - code_of(word)
        if len(self) < self.most:
            self[word] = code
        return code


def digit_shares(counts: np.ndarray) -> np.ndarray:
    """For every beginning of a code, the log-shares of the 16 digits that may follow, given
    how many words of the corpus have each code."""
    smooth, rows = counts + 0.01, []
    for i in range(DIGITS):
        next_digit = smooth.reshape(16**i, 16, -1).sum(axis=2)
        rows.append(np.log(next_digit / next_digit.sum(axis=1, keepdims=True)))
    return np.concatenate(rows).astype(np.float32)


def _parts(flat: np.ndarray) -> list[np.ndarray]:
    cuts = np.cumsum([int(np.prod(s)) for s in _SIZES])[:-1]
    return [p.reshape(s) for p, s in zip(np.split(flat, cuts), _SIZES)]


def _sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` and the sum of the values at each; values repeat if they are fewer."""
    order = np.argsort(rows, kind="stable")
    ordered = rows.take(order)
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return ordered.take(first), np.add.reduceat(values.take(order % len(values), axis=0), first, axis=0)


class Network:
    """Predicts a word's code from the codes of its neighbours."""

    def __init__(self, shares: np.ndarray, parameters: np.ndarray | None = None, seed: int = 5):
        self.shares = shares
        if parameters is None:
            parameters = np.zeros(sum(int(np.prod(s)) for s in _SIZES))
            near, _, gates, out = _parts(parameters)
            rng = np.random.default_rng(seed)
            near[:], out[:], gates[:] = rng.normal(0, 0.3, near.shape), rng.normal(0, 0.1, out.shape), 1
        self.all = parameters.astype(np.float32)
        self.near, self.bias, self.gates, self.out = _parts(self.all)

    def _forward(self, codes: np.ndarray, places: np.ndarray):
        """The rows used, the layers' values, and each digit's probabilities."""
        around = np.stack([codes[places + d] for d in range(-WINDOW, WINDOW + 1) if d])
        near = np.where(around == _PAD, BUCKETS, around % BUCKETS)
        near = (near + (BUCKETS + 1) * np.arange(2 * WINDOW)[:, None]).astype(np.uint16)
        hidden = self.near.take(near[0], axis=0) + self.bias
        for rows in near[1:]:
            hidden += self.near.take(rows, axis=0)
        np.tanh(hidden, out=hidden)
        known = _FIRST + (codes[places] >> _SHIFTS >> 4)
        gated = (known % _GATES).astype(np.uint16)
        gates = self.gates.take(gated, axis=0)
        gated_hidden = gates * hidden
        p = gated_hidden @ self.out
        np.clip(p, -MOST_EFFECT, MOST_EFFECT, out=p)
        p += self.shares.take(known, axis=0)
        np.exp(p, out=p)
        p /= p @ np.ones((16, 16), np.float32)
        return near, hidden, gated, gates, gated_hidden, p

    @staticmethod
    def _true(codes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the digits of the words at these places stand among the probabilities."""
        return np.arange(DIGITS)[:, None], np.arange(len(places)), codes[places] >> _SHIFTS & 15

    def log_p(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of the code at each place, given those around it."""
        out = np.empty(len(places), np.float32)
        for i in range(0, len(places), 2048):
            now = places[i : i + 2048]
            true = self._forward(codes, now)[-1][self._true(codes, now)]
            out[i : i + len(now)] = np.log(np.maximum(true, 1e-30)).sum(axis=0)
        return out

    def learn(self, codes: np.ndarray, places: np.ndarray, past: np.ndarray, batch: int = 1024) -> None:
        """Gradient steps on the given places; ``past`` sums the squares of all gradients."""
        past_near, past_bias, past_gates, past_out = _parts(past)

        def step(values: np.ndarray, squares: np.ndarray, slope: np.ndarray) -> None:
            squares += slope**2
            values -= 0.1 * slope / np.sqrt(squares)

        def step_at(rows: np.ndarray, values: np.ndarray, squares: np.ndarray, slope: np.ndarray) -> None:
            some, past = values.take(rows, axis=0), squares.take(rows, axis=0)
            step(some, past, slope)
            values[rows], squares[rows] = some, past

        for i in range(0, len(places), batch):
            now = places[i : i + batch]
            near, hidden, gated, gates, gated_hidden, p = self._forward(codes, now)
            p[self._true(codes, now)] -= 1
            p /= len(now)
            back = p @ self.out.transpose(0, 2, 1).copy()  # the product is faster with ordered rows
            slope = (back * gates).sum(axis=0) * (1 - hidden**2)
            step(self.out, past_out, gated_hidden.transpose(0, 2, 1) @ p)
            rows, sums = _sums(gated.ravel(), (back * hidden).reshape(-1, HIDDEN))
            step_at(rows, self.gates, past_gates, sums)
            rows, sums = _sums(near.ravel(), slope)
            step_at(rows, self.near, past_near, sums)
            step(self.bias, past_bias, slope.sum(axis=0))


def _joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All documents' codes with padding between them, the places of the words, and the
    number of words in each document."""
    gap = np.full(WINDOW, _PAD, np.int32).tobytes()
    documents = batch.column("codes").to_pylist()
    codes = np.frombuffer(gap + gap.join(documents) + gap, np.int32)
    return codes, np.flatnonzero(codes != _PAD), np.array([len(d) // 4 for d in documents])


def train(coded: DataFrame, shares: np.ndarray, rounds: int = ROUNDS) -> Network:
    """Trains on the ``codes`` (binary, 32-bit) of all documents, an equal part in each round."""
    network = Network(shares)
    given = coded.sparkSession.sparkContext.broadcast(shares)  # 16 numbers for each beginning of a code
    for r in range(rounds):
        start = network.all

        def run(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            own, seen, rng = Network(given.value, start.copy()), 0, np.random.default_rng(3)
            past = np.full(len(own.all), 1e-6, np.float32)
            for batch in batches:
                for piece in slices(batch, "codes"):
                    text, places, _ = _joined(piece)
                    own.learn(text, rng.permutation(places), past)
                    seen += len(places)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([float(seen)]), pa.array([own.all], pa.list_(pa.float32()))], names=["seen", "parameters"]
                )

        part = coded.where(F.pmod(F.xxhash64("codes"), F.lit(rounds)) == r).select("codes")
        learnt = part.mapInArrow(run, "seen double, parameters array<float>")
        # As many rows as the network has parameters, however many tasks took part.
        mean = (
            learnt.select("seen", F.posexplode("parameters").alias("place", "value"))
            .groupBy("place")
            .agg((F.sum(F.col("value") * F.col("seen")) / F.sum("seen")).alias("value"))
            .toArrow()
        )
        if mean.num_rows:
            parameters = np.zeros(len(start), np.float32)
            parameters[mean.column("place").to_numpy()] = mean.column("value").to_numpy()
            network = Network(shares, parameters)
    return network


def score_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", listed: int = LISTED
) -> DataFrame:
    """``id_col, n_words, log_likelihood, mean_log_likelihood`` for every row of ``docs``,
    by a model trained on these same documents.

    The likelihood is the sum over all words of a whole text, in natural logarithms.  A
    null text or one without words has the likelihood 0 and a null mean.  Repeated rows
    are trained on and scored like any other.
    """
    context = docs.sparkSession.sparkContext
    code = F.pmod(F.xxhash64("word"), F.lit(CODES)).cast("int")
    counts = materialize(count_words(docs, text_col).withColumn("code", code))
    of_code = counts.groupBy("code").agg(F.sum("n").alias("of_code"))
    totals, found = np.zeros(CODES), of_code.toArrow()  # at most CODES rows
    totals[found.column("code").to_numpy()] = found.column("of_code").to_numpy()

    top = counts.orderBy(F.desc("n"), "word").limit(listed).toArrow()
    n = top.column("n").to_numpy()
    log_shares = np.log(n / totals[top.column("code").to_numpy()])
    words = context.broadcast((top.column("word").to_pylist(), log_shares))  # at most ``listed`` words

    def start():
        known, words_of = Words(*words.value), re.compile(WORD).findall

        def compute(texts: list[bytes]) -> list:
            codes, within, rare = [], [], []
            for text in texts:
                found = words_of(text.lower())
                code = np.fromiter(map(known.__getitem__, found), np.int64, len(found))
                others = code < 0
                rare.append([found[i] for i in np.flatnonzero(others).tolist()])
                within.append(-float((code[~others] >> 20).sum()) / 4096)
                codes.append(np.where(others, -1 - code, code % CODES).astype(np.int32).tobytes())
            return [codes, within, rare]

        return compute

    rows = docs.select(id_col, text_col, F.monotonically_increasing_id().alias("_row"))
    fields = "codes binary, within double, rare array<binary>"
    coded = materialize(add_columns(rows, text_col, fields, start, keep=[id_col, "_row"]))
    network = context.broadcast(train(coded, digit_shares(totals)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "codes"):
                text, places, sizes = _joined(piece)
                document = np.repeat(np.arange(len(sizes)), sizes)
                by_context = np.bincount(document, network.value.log_p(text, places), len(sizes))
                likelihood = by_context + piece.column("within").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [piece.column(id_col), piece.column("_row"), pa.array(sizes), pa.array(likelihood)],
                    names=[id_col, "_row", "n_words", "known"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = coded.select(id_col, "_row", "codes", "within").mapInArrow(
        run, f"`{id_col}` {id_type}, _row long, n_words long, known double"
    )
    # The words that tasks do not hold are no more frequent than the last one they do.
    others = counts.where(F.col("n") <= int(n[-1]) if len(n) else F.lit(True)).join(of_code, "code")
    rare = (
        coded.select("_row", F.explode("rare").alias("word"))
        .join(others.select("word", F.log(F.col("n") / F.col("of_code")).alias("log_share")), "word")
        .groupBy("_row")
        .agg(F.sum("log_share").alias("rare"))
    )
    likelihood = F.col("known") + F.coalesce("rare", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        id_col,
        "n_words",
        likelihood.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, likelihood / F.col("n_words")).alias("mean_log_likelihood"),
    )

"""Encodes text with a merge-type SentencePiece vocabulary, and decodes it.

Adjacent symbols of a text merge in the order of the scores of the pieces they form: an
agenda holds every adjacent pair whose merger is in the vocabulary, the best one is
merged, and the pairs beside the merged symbol join the agenda.  Pieces never reach
across certain places in a text (the end of a word, above all), so each stretch between
such places is merged on its own and remembered.  Every new stretch is held against the
sentencepiece library, a list at a time; where the two differ, the library decides.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from keelson.llm.batches import add_columns, ragged

#: Stretches remembered in a task before it starts afresh.
REMEMBERED = 500_000

#: Characters from which a stretch's agenda is a heap.
_MANY_SYMBOLS = 100

_SPACE = "▁"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_MARKS = r"\n!-/:-@\[-^`{-~"
#: A word up to a space or mark; other characters up to a line's end or a space; anything up to a space.
_BY_WORDS = (
    rf"{_SPACE}*+[{_LETTERS}]++(?=[{_MARKS}{_SPACE}]|\Z)|[^{_SPACE}{_LETTERS}\n]*+\n"
    rf"|[^{_SPACE}{_LETTERS}]++(?={_SPACE}|\Z)|{_SPACE}*+[^{_SPACE}\n]++|{_SPACE}++"
)
_BY_SPACES = rf"(?s:{_SPACE}*+[^{_SPACE}]++|{_SPACE}++)"


class PieceVocabulary:
    """A merge-type vocabulary file of the sentencepiece library."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError(f"{model_file}: not a merge-type vocabulary for text as it is")
        self.prefix = _SPACE if rules.add_dummy_prefix else ""
        rules.add_dummy_prefix = False
        self._stretches = SentencePieceProcessor(model_proto=model.SerializeToString())
        normal = [(i, p) for i, p in enumerate(model.pieces) if p.type == p.NORMAL]
        self.known: dict[str, bytes] = {}
        self.ids = {p.piece: i for i, p in normal}
        self.ranks = {p.piece: -p.score for _, p in normal}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        pieces = "\n".join(self.ids)
        if re.search(f"[^{_SPACE}\n]{_SPACE}", pieces):
            self.pattern = r"(?s:.+)"
        elif re.search(rf"[{_LETTERS}][{_MARKS}]", pieces.replace("\n", " ")) or any("\n" in p for p in self.ids):
            self.pattern = _BY_SPACES
        else:
            self.pattern = _BY_WORDS

    def merge(self, text: str) -> list[int]:
        """The ids of ``text``, in which spaces are written as in the vocabulary."""
        symbols = self._merged_few(list(text)) if len(text) < _MANY_SYMBOLS else self._merged_many(text)
        out = []
        for s in symbols:
            out += [self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()]
        return out

    def _merged_few(self, symbols: list[str]) -> list[str]:
        """An agenda as a list, in order of place: looking through a short one is quickest."""
        rank, never = self.ranks.get, math.inf
        agenda = [rank(a + b, never) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < never:
            i = agenda.index(best)
            symbols[i] = piece = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + piece, never)
            if i < len(agenda):
                agenda[i] = rank(piece + symbols[i + 1], never)
        return symbols

    def _merged_many(self, text: str) -> list[str]:
        """An agenda as a heap, so that a very long stretch takes little more than its length."""
        ranks, symbols, end = self.ranks, list(text), len(text)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(ranks[p], i, p) for i, p in enumerate(map("".join, zip(symbols, symbols[1:]))) if p in ranks]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            if right == end or not symbols[left] or symbols[left] + symbols[right] != piece:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[left], symbols[right] = piece, ""
            after[left] = beyond = after[right]
            if beyond < end:
                before[beyond] = left
                if (new := piece + symbols[beyond]) in ranks:
                    heappush(agenda, (ranks[new], left, new))
            if (ahead := before[left]) >= 0 and (new := symbols[ahead] + piece) in ranks:
                heappush(agenda, (ranks[new], ahead, new))
        return [s for s in symbols if s]

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[int]]:
        """For each text, its ids as 32-bit integers and how many of its new stretches the
        library corrected."""
        known = self.known
        stretches_of = re.compile(self.pattern).findall
        split = [stretches_of((self.prefix + t).replace(" ", _SPACE)) if t else [] for t in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = [s for s in dict.fromkeys(chain.from_iterable(split)) if s not in known]
        wrong = set()
        for s, ids in zip(new, self._stretches.encode(new, num_threads=1) if new else []):
            if self.merge(s) != ids:
                wrong.add(s)
            known[s] = array("i", ids).tobytes()
        encoded = [b"".join(map(known.__getitem__, stretches)) for stretches in split]
        return encoded, [len(wrong.intersection(stretches)) if wrong else 0 for stretches in split]


@lru_cache(maxsize=1)
def _vocabulary(model_file: str) -> PieceVocabulary:
    """A worker process keeps its vocabulary, and the stretches it knows, from task to task."""
    return PieceVocabulary(model_file)


def add_pieces(docs: DataFrame, model_file: str, text_col: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``ids`` (array<int>), ``decoded`` (string, the text that the ids stand
    for) and ``n_corrected`` (int, stretches on which the library overruled the agenda).

    Whole texts are encoded, without begin or end ids.  Null reads as empty: no ids, and
    an empty decoded text.  ``model_file`` is read on the driver and sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def start():
        vocabulary = _vocabulary(SparkFiles.get(name))

        def compute(texts: list[bytes]) -> list:
            encoded, corrected = vocabulary.encode([t.decode() for t in texts])
            decoded = [vocabulary.library.decode(np.frombuffer(x, np.int32).tolist()) if x else "" for x in encoded]
            ids = np.frombuffer(b"".join(encoded), np.int32)
            return [ragged(ids, [len(x) // 4 for x in encoded]), decoded, corrected]

        return compute

    return add_columns(docs, text_col, "ids array<int>, decoded string, n_corrected int", start, keep)

"""Turns documents into fill-in-the-middle training texts.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the end,
so that a model learns to fill a gap.  Cuts fall between units: words of ASCII letters, and
single other characters.

To find a cut in a long text, a Fenwick tree over blocks of bytes stores how many units and
code points start in each.  A descent by powers of two finds the block in which the wanted
unit starts, and only this block is searched for the place itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.llm.batches import slices

#: Bytes of text summed up by one leaf of the tree.
BLOCK_BYTES = 1024
#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Out of a hundred texts, those that are cut, and of these the ones with the suffix first.
CUT_SHARE, SUFFIX_FIRST_SHARE = 90, 20

_UNIT_START, _POINT_START = 1, 2
# What starts with a byte, by the byte before it (0: no letter, 1: a letter) and itself.
_byte = np.arange(256)
_is_letter = ((_byte | 32) >= ord("a")) & ((_byte | 32) <= ord("z"))
_starts = np.where((_byte & 0xC0) == 0x80, 0, _POINT_START | _UNIT_START)
_STARTS = np.stack([_starts, np.where(_is_letter, _POINT_START, _starts)]).astype(np.uint8)


class TextBlocks:
    """A text in UTF-8 whose units and code points can be counted up to any place."""

    def __init__(self, text: bytes, block_bytes: int = BLOCK_BYTES):
        data = np.frombuffer(text, np.uint8)
        letter = _is_letter[data]
        self.starts = _STARTS[np.r_[False, letter[:-1]].view(np.uint8)[: len(data)], data]
        self.block_bytes = block_bytes
        blocks = np.arange(0, len(data), block_bytes)
        counts = np.zeros((len(blocks) + 1, 2), np.int64)
        if len(blocks):
            counts[1:, 0] = np.add.reduceat(self.starts & _UNIT_START, blocks, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self.starts >> 1, blocks, dtype=np.int64)
        self.n_units, self.n_points = counts.sum(axis=0).tolist()
        # Node i sums up the blocks from i - (i & -i) to i.
        sums, i = counts.cumsum(axis=0), np.arange(len(counts))
        self.tree = (sums - sums[i - (i & -i)]).tolist()

    def cut_behind(self, n_units: int) -> tuple[int, int]:
        """The byte and the code point at which the first ``n_units`` units end."""
        if n_units == self.n_units:
            return len(self.starts), self.n_points
        block = points = 0
        left, step = n_units, 1 << len(self.tree).bit_length()
        while step:  # as far as no more than the wanted units start there
            if block + step < len(self.tree) and self.tree[block + step][0] <= left:
                block += step
                left -= self.tree[block][0]
                points += self.tree[block][1]
            step >>= 1
        here = self.starts[block * self.block_bytes : (block + 1) * self.block_bytes]
        at = int(np.flatnonzero(here & _UNIT_START)[left])
        return block * self.block_bytes + at, points + int((here[:at] >> 1).sum(dtype=np.int64))


def _draw(id_col: str, seed: int) -> Column:
    """Four random numbers below 2**32 for each row, fixed by the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def _transform(text: bytes, draw: list[int]) -> tuple[int, str, int | None, int | None, bytes]:
    blocks = TextBlocks(text)
    n = blocks.n_units
    if not text or draw[2] % 100 >= CUT_SHARE or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    (a, before), (b, behind) = (blocks.cut_behind(k) for k in sorted((draw[0] % (n + 1), draw[1] % (n + 1))))
    prefix, suffix = PREFIX.encode() + text[:a], SUFFIX.encode() + text[b:]
    form, first = ("spm", suffix + prefix) if draw[3] % 100 < SUFFIX_FIRST_SHARE else ("psm", prefix + suffix)
    return n, form, before, behind - before, first + MIDDLE.encode() + text[a:b]


def add_fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """``id_col, n_units, form, prefix_chars, middle_chars, output`` for every row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: a tenth
    of the texts, empty ones, and those that hold a mark already stay as they are.  Null reads
    as empty.  The same id and seed always give the same cuts, so repeated rows stay equal;
    rows with a null id draw alike.
    """
    fields = "n_units long, form string, prefix_chars long, middle_chars long, output string"
    schema = T.StructType([docs.schema[id_col], *T.StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, draws = part.column("text").cast(pa.binary()).to_pylist(), part.column("draw").to_pylist()
                made = [_transform(t or b"", d) for t, d in zip(texts, draws)]
                n, form, prefix, middle, output = zip(*made)
                counts = [pa.array(x, pa.int64()) for x in (n, prefix, middle)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), counts[0], pa.array(form), *counts[1:], pa.array(output, pa.binary()).cast(pa.string())],
                    names=schema.names,
                )

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _draw(id_col, seed).alias("draw")).mapInArrow(
        run, schema
    )


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that an output was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    behind = lambda mark: F.substring_index(head, mark, -1)
    prefix = F.when(form == "psm", F.substring_index(behind(PREFIX), SUFFIX, 1)).otherwise(behind(PREFIX))
    suffix = F.when(form == "spm", F.substring_index(behind(SUFFIX), PREFIX, 1)).otherwise(behind(SUFFIX))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))

"""Adds columns computed from a text column, one Arrow batch after another.

The helpers here keep a task's memory bounded: a batch of very long texts is cut
into slices of a few megabytes, and nothing outlives its slice but the caches that
the caller bounds itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Text bytes handled at once.
SLICE_BYTES = 2 << 20

#: A word of UTF-8 text lower-cased by ``bytes.lower``, which changes A-Z only.
WORD = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch``, each of about ``max_bytes`` in ``column`` (or one row)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8; null reads as empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def ragged(values: np.ndarray, counts: Sequence[int] | np.ndarray) -> pa.ListArray:
    """A list column from its concatenated values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def add_columns(
    df: DataFrame,
    text_col: str,
    fields: str,
    start: Callable[[], Callable[[list[bytes]], list]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL string) computed from ``text_col``.

    ``start`` runs once in each task and returns the function that turns a list of
    texts into one column after another.  ``keep`` names the columns to carry along,
    all by default; one that shares its name with a new column gives way to it.
    """
    added = T.StructType.fromDDL(fields)
    new = {f.name.lower() for f in added}
    kept = [f for f in df.schema if (keep is None or f.name in keep) and f.name.lower() not in new]
    schema = T.StructType(kept + list(added))
    types = to_arrow_schema(added).types
    source = df if keep is None else df.select(*dict.fromkeys([f.name for f in kept] + [text_col]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, text_col):
                columns = compute(texts(part, text_col))
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in kept]
                    + [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)],
                    names=schema.names,
                )

    return source.mapInArrow(run, schema)

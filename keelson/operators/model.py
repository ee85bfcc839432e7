"""Modeling operators: deduplication, validity history, surrogate keys and lookups."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.session import materialize, shuffle_partitions

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def project_rename(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Selects, orders and renames columns: ``[(source, target), ...]``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drops NULL keys and keeps the newest whole row per key.

    NULL ``order_col`` values rank below every date.  Ties are broken by the other
    columns, largest first, so the result is deterministic.  Written as a grouped
    ``max`` over a struct rather than a window: the aggregate combines map-side, so a
    key holding a third of all rows is reduced before the shuffle instead of landing
    in one task.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    packed = F.struct(*[F.col(c) for c in [order_col, *others]])
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_best"))
    )
    return best.select(*[
        F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns
    ])


def derive_validity(
    df: DataFrame, key: str, start_col: str, tie_break: Sequence[str], name: str
) -> DataFrame:
    """Adds ``name``, a version's end date: the next version's start (same ``key``,
    ordered by start then ``tie_break``) as a date minus one day; NULL for the last
    version."""
    out = with_next_value(df, key, [start_col, *tie_break], start_col, "_dv_next")
    return out.select(
        *[F.col(c) for c in df.columns],
        F.date_sub(F.col("_dv_next").cast("date"), 1).alias(name),
    )


# Largest key group that a single task sorts for a window.
MAX_WINDOW_GROUP_ROWS = 1_000_000


def with_next_value(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value: str,
    name: str,
    buckets: int | None = None,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Adds ``name``: ``value`` of the next row with the same ``key`` (NULL keys form
    one group) in ascending ``order_cols`` order, NULLs first; NULL for the last row.
    Rows tied in ``order_cols`` follow each other in any order.

    Same result as ``lead(value) over (partition by key order by order_cols)``, but a
    key holding a large share of the rows (or many exact copies) is not pulled into
    one task: rows are range-partitioned on (key, order, position) and materialized,
    ``lead`` runs within each (key, range) segment, and the last row of a segment
    takes the first value of the key's next segment from a table with one row per
    segment.  When the largest key group (measured with one map-side-combined count)
    holds at most ``max_group_rows`` rows, the plain window is used.
    """
    if max_group_rows is None:
        max_group_rows = MAX_WINDOW_GROUP_ROWS
    largest = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0]
    if largest is None or largest <= max_group_rows:
        w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
        return df.withColumn(name, F.lead(value).over(w))
    spark = df.sparkSession
    n = buckets or shuffle_partitions(spark)
    order = [F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order_cols],
             F.col("_nv_tie").asc()]
    ranged = (
        df.withColumn("_nv_tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_nv_pos", F.monotonically_increasing_id())
    )
    rows = materialize(ranged.withColumn("_nv_part", F.shiftright("_nv_pos", _PARTITION_SHIFT)))
    in_segment = Window.partitionBy(key, "_nv_part").orderBy("_nv_pos")
    local = rows.withColumn("_nv_next", F.lead(value).over(in_segment)).withColumn(
        "_nv_last", F.lead("_nv_pos").over(in_segment).isNull()
    )
    segments = rows.groupBy(key, "_nv_part").agg(
        F.min_by(value, "_nv_pos").alias("_nv_first")
    )
    # A key spans at most ``n`` segments, so this window stays small per key.
    following = segments.select(
        F.col(key).alias("_nv_key"), F.col("_nv_part").alias("_nv_seg"),
        F.lead("_nv_first").over(Window.partitionBy(key).orderBy("_nv_part")).alias("_nv_after"),
    )
    joined = local.join(
        following,
        F.col(key).eqNullSafe(F.col("_nv_key")) & (F.col("_nv_part") == F.col("_nv_seg")),
        "left",
    )
    result = F.when(F.col("_nv_last"), F.col("_nv_after")).otherwise(F.col("_nv_next"))
    return joined.select(*[F.col(c) for c in df.columns], result.alias(name))


def assign_surrogate_key(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    buckets: int | None = None,
) -> DataFrame:
    """Adds ``name`` = 1..N, gapless, in the global order ``order_by``.

    A single unpartitioned ``row_number`` window would pull every row into one task.
    Instead the rows are range-partitioned on the full sort order, sorted within each
    range, and numbered with ``monotonically_increasing_id`` (partition index in the
    high bits, position in the low bits).  That layout is materialized once so the
    per-range row counts and the rows agree; a running sum over the (at most
    ``buckets``) counts gives each range its offset.  Only one shuffle touches the data.  Pass every column in ``order_by`` (the caller adds
    tie-breakers) so that a hot leading key still spreads over several ranges.
    """
    spark = df.sparkSession
    n = buckets or shuffle_partitions(spark)
    # Rows equal in every ordering column are exact copies and may take their keys in
    # any order; the input position as a last tie-breaker lets even a third of the
    # rows being copies of one row spread over several ranges.
    with_tie = df.withColumn("_sk_tie", F.monotonically_increasing_id())
    order = [*order_by, F.col("_sk_tie").asc()]
    ordered = with_tie.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = materialize(ordered.withColumn("_sk_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_sk_pos"), _PARTITION_SHIFT)
    local = F.col("_sk_pos").bitwiseAND((1 << _PARTITION_SHIFT) - 1)
    # One count per range partition comes to the driver, never more than ``buckets``.
    counts = dict(tagged.groupBy(part).count().collect())
    starts = [0, *accumulate(counts.get(i, 0) for i in range(max(counts, default=0)))]
    return tagged.select(
        (F.lit(starts)[part.cast("int")] + local + 1).cast("long").alias(name),
        *[F.col(c) for c in df.columns],
    )

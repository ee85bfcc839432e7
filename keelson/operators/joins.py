"""Joins between a table and its lookups, and searches for keys without a partner.

They are plain joins: Spark broadcasts a side below its size limit, and splits hot keys of
larger joins at run time (``spark.sql.adaptive.skewJoin``).  Large lookups are hashed, so that
a hot key below Spark's limit for a split is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Lookups of more rows are hashed; whether a smaller one is broadcast is left to Spark.
LARGE_LOOKUP_ROWS = 400_000


def join_lookup(lines: DataFrame, lookup: DataFrame, on: Column) -> DataFrame:
    """Every row of ``lines`` with the rows of ``lookup`` that match it, or with NULLs.

    A task holds its part of a large lookup and streams the lines past it.  By default it would
    sort the lines, and those of one very frequent key would all take memory at once.
    The lookup's rows are counted first, so it should be cheap to read.
    """
    if lookup.count() > LARGE_LOOKUP_ROWS:
        lookup = lookup.hint("shuffle_hash")
    return lines.join(lookup, on, "left")


def anti_join_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL key equals no non-NULL key of ``parent``.

    Parent keys are deduplicated before they are shuffled, so a key that most parent rows
    share costs no more than any other.
    """
    parents = parent.select(F.col(parent_key).alias("_pk")).where("_pk is not null").distinct()
    return child.where(F.col(child_key).isNotNull()).join(parents, F.col(child_key) == F.col("_pk"), "left_anti")


def find_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, null_aware: bool = False) -> DataFrame:
    """Child rows whose key matches no parent key.

    By default NULL keys are ignored on both sides.  With ``null_aware`` the result
    is that of SQL ``fk NOT IN (SELECT pk FROM parent)``: empty as soon as the parent
    has a NULL key, all rows when it has no rows, and otherwise without NULL child keys.
    """
    if null_aware:
        if parent.where(F.col(pk).isNull()).limit(1).count():
            return child.limit(0)
        if parent.isEmpty():
            return child
    return anti_join_keys(child, fk, parent, pk)


def find_unreferenced(
    dim: DataFrame, key_expr: Column, fact: DataFrame, fk: str, null_aware: bool = False
) -> DataFrame:
    """Dimension rows whose computed key ``key_expr`` appears in no fact row."""
    return find_orphans(dim.withColumn("_dim_key", key_expr), "_dim_key", fact, fk, null_aware).drop("_dim_key")

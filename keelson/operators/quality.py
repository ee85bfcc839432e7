"""Data-quality checks.  Each returns the offending rows (or keys) as a DataFrame.

A row whose predicate is NULL is not reported.  Row-level checks are also available
as predicates (see :class:`RowCheck`) so a suite can count several checks of one table
in a single scan with ``count_if``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.expressions import amount_mismatch, any_of, bad_int_date, is_padded


@dataclass(frozen=True)
class RowCheck:
    """A filter over one table: offending rows are those where ``predicate`` is true;
    ``columns`` are the columns reported (all when empty); ``order`` names the columns
    that sort the report (ascending, NULLs first)."""

    predicate: Callable[[], Column]
    columns: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        out = df.where(self.predicate())
        if self.columns:
            out = out.select(*self.columns)
        if self.order:
            out = out.orderBy(*[F.col(c).asc_nulls_first() for c in self.order])
        return out


def filter_keys(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Drill-down: every row whose ``column`` equals one of ``values``; NULL never matches."""
    return df.where(F.col(column).isin(list(values)))


def filter_keys_from(df: DataFrame, column: str, keys: DataFrame, key_column: str) -> DataFrame:
    """Drill-down by a key set computed by Spark (a semi join, so nothing is collected)."""
    k = keys.select(F.col(key_column).alias("_dk")).where(F.col("_dk").isNotNull()).distinct()
    return df.join(k, F.col(column) == F.col("_dk"), "left_semi")


def check_primary_key(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key and row count for every key that occurs more than once, plus the NULL group
    whenever it has a row.  Partial aggregation keeps hot keys off a single task."""
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return grouped.where((F.col(count_name) > 1) | F.col(key).isNull())


def check_join_fanout(joined: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Keys that occur in more than one row after an enrichment join."""
    grouped = joined.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return grouped.where(F.col(count_name) > 1)


def padded_check(cols: Sequence[str], report: Sequence[str] = (), leading_only: bool = False) -> RowCheck:
    """Rows in which any of ``cols`` has a leading or trailing space.  With
    ``leading_only`` only leading spaces count, as when text comparison ignores
    trailing spaces."""
    if leading_only:
        return RowCheck(lambda: any_of([F.rtrim(F.col(c)) != F.trim(F.col(c)) for c in cols]), tuple(report))
    return RowCheck(lambda: any_of([is_padded(c) for c in cols]), tuple(report))


def check_whitespace(df: DataFrame, cols: Sequence[str], leading_only: bool = False) -> DataFrame:
    """Every row in which a listed column is padded."""
    return padded_check(cols, leading_only=leading_only).apply(df)


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every row in which a required column is NULL."""
    return not_null_check(cols).apply(df)


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Every row whose value is negative or NULL; zero passes."""
    return negative_or_null_check(column).apply(df)


def check_int_dates(df: DataFrame, column: str, low: int = 19000101, high: int = 20500101) -> DataFrame:
    """Every row whose raw integer date is <= 0, not eight digits, or out of range."""
    return df.where(bad_int_date(column, low, high))


def check_date_range(df: DataFrame, column: str, low: dt.date, high: dt.date, distinct: bool = False) -> DataFrame:
    """Rows (or, with ``distinct``, distinct values) outside the inclusive bounds."""
    if distinct:
        return distinct_values_outside(df, column, low, high)
    return date_range_check(column, low, high).apply(df)


def check_date_order(df: DataFrame, earlier: str, later_cols: Sequence[str]) -> DataFrame:
    """Every row where ``earlier`` is after one of ``later_cols``."""
    return date_order_check(earlier, later_cols).apply(df)


def check_amounts(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Amount, quantity and price of every line failing the arithmetic audit, sorted."""
    return amount_check(amount, qty, price).apply(df)


def not_null_check(cols: Sequence[str], report: Sequence[str] = ()) -> RowCheck:
    """Rows in which any required column is NULL."""
    return RowCheck(lambda: any_of([F.col(c).isNull() for c in cols]), tuple(report))


def negative_or_null_check(column: str, report: Sequence[str] = ()) -> RowCheck:
    """Rows whose value is NULL or below zero; zero passes."""
    return RowCheck(lambda: (F.col(column) < 0) | F.col(column).isNull(), tuple(report))


def date_order_check(earlier: str, later: Sequence[str], report: Sequence[str] = ()) -> RowCheck:
    """Rows where ``earlier`` is after any of ``later``; equal values pass."""
    return RowCheck(lambda: any_of([F.col(earlier) > F.col(c) for c in later]), tuple(report))


def date_range_check(
    column: str, low: dt.date, high: dt.date, report: Sequence[str] = ()
) -> RowCheck:
    """Rows whose value lies outside the inclusive bounds; NULL is not reported."""
    return RowCheck(
        lambda: (F.col(column) < F.lit(low)) | (F.col(column) > F.lit(high)), tuple(report)
    )


def int_date_check(column: str, low: int = 19000101, high: int = 20500101) -> RowCheck:
    """Raw integer dates that are <= 0, not eight characters long, or out of range."""
    return RowCheck(
        lambda: bad_int_date(column, low, high),
        ("sls_ord_num", "sls_prd_key", column),
    )


def amount_check(amount: str, qty: str, price: str) -> RowCheck:
    """Sales arithmetic audit, sorted by the three values with NULLs first."""
    return RowCheck(
        lambda: amount_mismatch(amount, qty, price),
        (amount, qty, price),
        (amount, qty, price),
    )


def distinct_values_outside(
    df: DataFrame, column: str, low: dt.date, high: dt.date
) -> DataFrame:
    """Distinct values earlier than ``low`` or later than ``high``; NULL not reported."""
    c = F.col(column)
    return df.select(column).where((c < F.lit(low)) | (c > F.lit(high))).distinct()


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort with NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def preview(df: DataFrame, n: int = 1000, order_by: Sequence[str] = ()) -> DataFrame:
    """``n`` rows (or all, if fewer): any, or the first by ``order_by`` ascending, NULLs first.
    Rows that tie there are taken by their other columns, so the result is repeatable."""
    if not order_by:
        return df.limit(n)
    return sort_rows(df, [*order_by, *(c for c in df.columns if c not in order_by)]).limit(n)

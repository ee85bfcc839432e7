"""Profiling operators: value domains, rule reviews, column profiles and text limits.

Each profile reads its table once: per-column values are packed into an array of
structs and exploded, so the work is one scan plus a map-side-combined aggregate
instead of one scan per column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.expressions import text_as_sortable


def profile_domain(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values per column, NULL included: ``column_name``, ``value``."""
    packed = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols
    ])
    return df.select(F.explode(packed).alias("_v")).select("_v.column_name", "_v.value").distinct()


def profile_mapping(
    df: DataFrame, raw: str, rule: Callable[[Column], Column], raw_name: str, clean_name: str
) -> DataFrame:
    """Distinct raw values (NULL included) with the value a cleaning rule gives them,
    sorted by the cleaned value.  The rule runs on distinct values only."""
    distinct = df.select(F.col(raw).alias(raw_name)).distinct()
    out = distinct.select(raw_name, rule(F.col(raw_name)).alias(clean_name))
    return out.orderBy(F.col(clean_name).asc_nulls_first(), F.col(raw_name).asc_nulls_first())


def reconcile_sources(
    joined: DataFrame, primary: str, fallback: str, resolved: Column, names: Sequence[str]
) -> DataFrame:
    """Distinct (primary, fallback, resolved) triples, agreeing pairs included, sorted."""
    a, b, c = names
    out = joined.select(F.col(primary).alias(a), F.col(fallback).alias(b)).distinct()
    out = out.select(a, b, resolved.alias(c))
    return out.orderBy(F.col(a).asc_nulls_first(), F.col(b).asc_nulls_first())


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda x, y: x.unionByName(y), frames)


def _distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-NULL values per column in one pass: (column, value-as-text)
    pairs are deduplicated map-side and then counted per column.  Text renderings of
    integers, dates and timestamps are one-to-one, so distinctness is preserved."""
    packed = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
        for f in df.schema.fields
    ])
    pairs = df.select(F.explode(packed).alias("_v")).select("_v.column_name", "_v.value")
    pairs = pairs.where(F.col("value").isNotNull()).distinct()
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, NULLs, exact distinct non-NULL values, and minimum
    and maximum as text (code-point order for text).  Per table, one aggregate for
    counts and extremes and one deduplicating pass for the distinct counts."""
    frames = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs += [
                F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
                F.min(c).alias(f"{f.name}__min"),
                F.max(c).alias(f"{f.name}__max"),
            ]
        stats = df.agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"{f.name}__nulls").cast("long").alias("nulls"),
                text_as_sortable(F.col(f"{f.name}__min"), f.dataType.simpleString()).alias("min_value"),
                text_as_sortable(F.col(f"{f.name}__max"), f.dataType.simpleString()).alias("max_value"),
            )
            for f in df.schema.fields
        ])
        per_column = stats.select(F.explode(rows).alias("_p")).select("_p.*")
        # Both sides have one row per column of the table.
        distinct = F.broadcast(_distinct_counts(df))
        joined = per_column.join(distinct, "column_name", "left").select(
            "table_name", "column_name", "rows", "nulls",
            F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
            "min_value", "max_value",
        )
        frames.append(joined)
    return _union_all(frames)


def _sketch_input(c: Column, data_type: str) -> Column:
    """Sketch input for a column: integers as they are, everything else as text with a
    fixed first character, which is one-to-one and never empty (the sketch ignores
    empty strings, which are values here)."""
    if data_type in ("int", "bigint"):
        return c
    return F.concat(F.lit("~"), c.cast("string"))


def approx_cardinality(tables: Mapping[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Per (table, column): exact row count and the number of distinct non-NULL values
    estimated with an HLL sketch of 2^``lg_config_k`` buckets (relative standard
    error about 0.8% at 14; small counts are practically exact).

    Sketches are compact objects merged map-side, so each table is one scan and one
    aggregate whose result is a single row, whatever the table's size.
    """
    frames = []
    for name, df in tables.items():
        stats = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[
                F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(F.col(f.name), f.dataType.simpleString()),
                                                       lg_config_k)).alias(f"_a{i}")
                for i, f in enumerate(df.schema.fields)
            ],
        )
        rows = F.array(*[
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"_a{i}").cast("long").alias("approx_distinct"),
            )
            for i, f in enumerate(df.schema.fields)
        ])
        frames.append(stats.select(F.explode(rows).alias("_p")).select("_p.*"))
    return _union_all(frames)


def long_text_values(tables: Mapping[str, DataFrame], limit: int = 50) -> DataFrame:
    """Text values longer than ``limit`` code points: table, column, value, length and
    the number of rows holding it.  One scan per table; only long values are exploded."""
    frames = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        packed = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols
        ])
        long_only = F.filter(packed, lambda s: F.length(s["value"]) > limit)
        exploded = df.select(F.explode(long_only).alias("_v")).select("_v.column_name", "_v.value")
        frames.append(
            exploded.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(name).alias("table_name"),
                "column_name",
                "value",
                F.length("value").alias("length"),
                "rows",
            )
        )
    return _union_all(frames)

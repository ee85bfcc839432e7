"""Revenue per order day, kept up to date while sales delta files arrive.

Senders repeat lines in later files, at any distance in time, so a line may only count as it
was first delivered.  A time limit on what the stream remembers would count late repeats again;
the lines seen so far are a table instead, to which each micro-batch adds its distinct lines
with their earliest delivery.  Revenue can be read from it between any two files.

Restarts neither skip nor repeat a file: the stream's checkpoint records which files each batch
read, and storing a batch again adds only lines that are known already.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.silver import clean_sales
from keelson.sources.extract_lines import SALES_FIELDS, accepted_rows, classify_lines, delivery_date
from keelson.sources.store import TableStore
from keelson.streaming.sales_stream import read_deliveries

SEEN = "_streams/revenue_lines"
_RAW = [f.name for f in SALES_FIELDS]


def _first_deliveries(lines: DataFrame) -> DataFrame:
    """Distinct lines by their nine raw fields, with the day they were first delivered on."""
    return lines.groupBy(*_RAW).agg(F.min("delivered_on").alias("delivered_on"))


def store_lines(store: TableStore, lines: DataFrame, batch: str) -> None:
    """Adds the accepted lines of delivered files to those seen so far."""
    accepted = accepted_rows(classify_lines(lines)).withColumn("delivered_on", delivery_date("file_name"))
    _first_deliveries(accepted).write.mode("append").parquet(f"{store.root}/{SEEN}/batch={batch}")


def start_revenue_stream(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, *options, **named):
    """Starts the stream; see :func:`~keelson.streaming.sales_stream.read_deliveries`."""
    return read_deliveries(
        spark, landing_dir, lambda lines, batch: store_lines(store, lines, batch), checkpoint, *options, **named
    )


def daily_revenue(store: TableStore, max_delay: int = 7) -> DataFrame:
    """``order_date, lines, revenue, late_lines, late_revenue`` of everything delivered so far.
    A line is late when it was ordered more than ``max_delay`` days before its delivery; lines
    without an order date never are."""
    seen = _first_deliveries(store.spark.read.parquet(f"{store.root}/{SEEN}"))
    lines = clean_sales(seen, dt.datetime(1970, 1, 1), keep=["delivered_on"])
    late = F.coalesce(F.date_diff("delivered_on", "sls_order_dt") > max_delay, F.lit(False))
    amount = F.coalesce(F.col("sls_sales").cast("long"), F.lit(0))
    return lines.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count_if(~late).alias("lines"),
        F.sum(F.when(~late, amount).otherwise(0)).alias("revenue"),
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, amount).otherwise(0)).alias("late_revenue"),
    )

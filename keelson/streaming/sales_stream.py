"""Continuous ingest of sales delta files into silver sales (Structured Streaming).

Delivered files land in a folder as line records ``(file_name, line_no, line)``, one
Parquet file per delivered file.  Each micro-batch is stored as a delivery, as the batch
merge does (see :mod:`keelson.plans.deliveries`), so a batch costs its own size only.

Restarts neither skip nor repeat a file: the stream's checkpoint records which files
each batch read, and storing a batch again changes no result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelson.plans.deliveries import SALES, add_delivery
from keelson.sources.store import TableStore

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def initialize_target(store: TableStore, start: DataFrame, run_id: str = "stream-start") -> None:
    """Publishes ``start`` (silver sales) as the target of deltas unless one exists."""
    if not store.has("silver", SALES):
        store.commit("silver", {SALES: store.write("silver", SALES, start, run_id)}, run_id)


def read_deliveries(
    spark: SparkSession,
    landing_dir: str,
    store_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
):
    """Passes the lines of arriving files, with a name for each micro-batch, to ``store_batch``
    and returns the ``StreamingQuery``.  With ``available_now`` the query processes every file
    present and stops; otherwise it keeps polling."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def named_batch(lines: DataFrame, batch_id: int) -> None:
        store_batch(lines, f"stream-{batch_id:012d}")

    writer = reader.parquet(landing_dir).writeStream.foreachBatch(named_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_stream(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, *options, **named):
    """Starts the stream of sales deltas into ``store``; see :func:`read_deliveries`."""

    def store_batch(lines: DataFrame, batch: str) -> None:
        add_delivery(store, lines, batch, dt.datetime.now().replace(microsecond=0))

    return read_deliveries(spark, landing_dir, store_batch, checkpoint, *options, **named)

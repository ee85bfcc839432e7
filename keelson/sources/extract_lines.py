"""Parsing of raw sales delta-file lines into typed rows, with a quarantine.

Input rows are ``(file_name, line_no, line)``.  A final CR is dropped; header lines
(the nine column names joined by commas) and empty lines are skipped.  Other lines
split on every comma (quotes are ordinary characters, spaces are kept) and are
accepted when they have exactly nine fields, fields 3-9 are empty or a minus-signed
decimal integer within range (field 3 in 64 bits, fields 4-9 in 32 bits) and fields
1-2 have at most 50 characters.  Everything is a projection and a filter, so parsing
runs in the scan's tasks with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.sources.schemas import BRONZE_DDL, MAX_TEXT_LENGTH, schema_of

SALES_FIELDS = schema_of(BRONZE_DDL["crm_sales_details"]).fields
HEADER = ",".join(f.name for f in SALES_FIELDS)
_INTEGER = r"^-?[0-9]+\z"


def _field(i: int) -> Column:
    return F.try_element_at(F.col("_fields"), F.lit(i + 1))


def _number_ok(i: int, spark_type: str) -> Column:
    f = _field(i)
    return (f == "") | (f.rlike(_INTEGER) & f.try_cast(spark_type).isNotNull())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``status`` ('skipped', 'accepted' or 'rejected'), ``reason`` for rejected
    lines ('field_count', 'bad_number' or 'too_long', the first that applies) and the
    split ``_fields``."""
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.expr("substr(line, 1, length(line) - 1)")).otherwise(line)
    df = lines.withColumn("_text", text)
    df = df.withColumn("_fields", F.split(F.col("_text"), ",", -1))
    skipped = (F.col("_text") == "") | (F.col("_text") == HEADER)
    count_ok = F.size("_fields") == len(SALES_FIELDS)
    numbers_ok = F.lit(True)
    for i, f in enumerate(SALES_FIELDS):
        if i >= 2:
            numbers_ok = numbers_ok & _number_ok(i, f.dataType.simpleString())
    length_ok = (F.length(_field(0)) <= MAX_TEXT_LENGTH) & (F.length(_field(1)) <= MAX_TEXT_LENGTH)
    reason = (
        F.when(skipped, F.lit(None).cast("string"))
        .when(~count_ok, F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
        .when(~length_ok, F.lit("too_long"))
    )
    df = df.withColumn("reason", reason)
    status = F.when(skipped, "skipped").when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    return df.withColumn("status", status)


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as ``file_name, line_no`` plus the nine typed sales columns;
    empty fields are NULL and text is kept exactly."""
    cols = []
    for i, f in enumerate(SALES_FIELDS):
        raw = F.when(_field(i) != "", _field(i))
        cols.append((raw if i < 2 else raw.cast(f.dataType)).alias(f.name))
    return classified.where(F.col("status") == "accepted").select("file_name", "line_no", *cols)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantine: file name, line number, the line as stored, and the reason."""
    return classified.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")


def file_counts(classified: DataFrame) -> DataFrame:
    """Per file: accepted, rejected and skipped line counts."""
    return classified.groupBy("file_name").agg(
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )


def delivery_date(file_name: Column | str) -> Column:
    """The delivery day named in ``sales_details_<yyyyMMdd>_b<batch>.csv``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, r"(\d{8})", 1), "yyyyMMdd")

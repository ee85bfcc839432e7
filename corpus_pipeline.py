"""Prepares a text corpus for training, one stage after another.

Toxic documents go, one document of each group of near copies stays, documents with
benchmark passages go, personal data is masked, and what remains is encoded.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm import personal_data, phrase_index, queries, sentence_pieces, simhash, toxicity
from keelson.session import materialize
from keelson.sources.tables import read_table

#: Bits of a row key that number the rows of one file.
_ROWS_OF_A_FILE = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that score below the toxic threshold."""
    machine = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), ~queries.held_out())
    scored = toxicity.add_toxicity(docs, machine)
    return scored.where(F.col("toxicity") < queries.TOXIC_FROM).select(docs.columns)


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, a key of each row, since ids can be missing or repeated: the
    number of the row's file and its place there.  Rows that come from no file are stored."""
    try:
        files = docs.select(F.col("_metadata.file_path").alias("_path")).distinct()
    except AnalysisException:
        docs = materialize(docs)
        files = docs.select(F.col("_metadata.file_path").alias("_path")).distinct()
    # One row per file.
    numbered = materialize(files.withColumn("_file", F.row_number().over(Window.orderBy("_path")).cast("long")))
    placed = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_place"))
    row = F.shiftleft("_file", _ROWS_OF_A_FILE) + F.col("_place")
    return placed.join(F.broadcast(numbered), "_path").select(*docs.columns, row.alias("_row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, or any if
    none has an id."""
    rows = _with_row_keys(docs)
    groups = simhash.near_duplicates(rows, id_col="_row", shingle_words=3, max_bits=3, keep=["doc_id"])
    groups = materialize(groups.select("_row", "doc_id", "component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first["_row"].alias("_row"))
    # Stored, so that Spark knows how few they are and spares the texts a shuffle if it can.
    copies = materialize(groups.select("_row").join(kept, "_row", "left_anti"))
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without ten consecutive words of a benchmark item."""
    rows = _with_row_keys(docs)
    texts = rows.select(F.col("_row").alias("doc_id"), "text")
    found = phrase_index.search_corpus(texts, read_table(spark, sf_dir, "benchmark"), window_words=10)
    hit = materialize(found.where("n_hit > 0").select(F.col("doc_id").alias("_row")))
    return rows.join(hit, "_row", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their personal data masked and ``n_chars`` counted anew."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, decoded, n_corrected`` of all documents, ready for training."""
    model = queries.vocabulary_file("piece_bpe_32k.model", None)
    return sentence_pieces.add_pieces(docs, model, keep=["doc_id"])


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("drop_contaminated", drop_contaminated),
    ("mask_personal_data", mask_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each stage's result is stored."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

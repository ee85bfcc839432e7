"""The corpus operators applied to whole tables: each function takes a session and the
folder of the tables ``documents``, ``embeddings``, ``benchmark``, ``labels`` and
``conversations``, and returns one row per document (or per vector or dialogue).

Vocabulary files are read from ``tokenizer_dir``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    best_fit_packing,
    chat_perspectives,
    fill_in_middle,
    license_scan,
    masked_lm,
    personal_data,
    phrase_index,
    sentence_pieces,
    simhash,
    token_alignment,
    token_files,
    toxicity,
    vector_forest,
)
from keelson.session import checkpoint_dir
from keelson.sources.tables import read_table

#: The score from which a text counts as toxic.
TOXIC_FROM = 0.3
#: The kinds of personal data that every scan reports.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Appended to each document in token files and packed sequences.
END_OF_TEXT = 2


def vocabulary_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _digest(values: Column) -> Column:
    """The SHA-256 of an array's comma-joined values."""
    return F.sha2(F.array_join(values, ","), 256)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training, to measure accuracy on: a quarter is."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_forest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well a masked language model of the corpus predicts each document's words."""
    return masked_lm.score_documents(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    documents, tests = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = phrase_index.search_corpus(documents, tests, window_words=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    documents = read_table(spark, folder, "documents")
    model = vocabulary_file("piece_bpe_32k.model", tokenizer_dir)
    return sentence_pieces.add_pieces(documents, model, keep=["doc_id"]).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_corrected",
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, by kind and place."""
    found = personal_data.add_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")
    listed = lambda a: F.transform(a, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"]))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k) for k in BASE_KINDS],
        _digest(listed(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS)))).alias("base_sha256"),
        F.array_join(listed(spans), ",").alias("spans"),
    )


def chat_perspective_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its participants."""
    return chat_perspectives.rotate_perspectives(read_table(spark, folder, "conversations"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, where first and last, and how surely."""
    found = license_scan.add_licenses(read_table(spark, folder, "documents"), keep=["doc_id"])
    labels = lambda *arrays: F.array_join(F.array_sort(F.array_distinct(F.concat(*arrays))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        labels("phrases.label").alias("base_labels"),
        labels("phrases.label", "notices.label").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from three quarters of the labelled ones."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    machine = toxicity.fit(documents, labels, ~held_out())
    return toxicity.add_toxicity(documents, machine, keep=["doc_id"]).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_token_file(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents' tokens to a token file and reads back where each one stands."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens/{uuid.uuid4().hex}"
    documents = read_table(spark, folder, "documents")
    vocabulary = vocabulary_file("word_bpe_49k.json", tokenizer_dir)
    encoded = token_files.add_tokens(documents, vocabulary, END_OF_TEXT, keep=["doc_id"])
    token_files.write_tokens(encoded, path, keys=documents)
    tokens = token_files.read_tokens(spark, path, with_ids=False)
    return tokens.select("doc_id", "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def aligned_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in each document."""
    files = (vocabulary_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align_corpus(read_table(spark, folder, "documents"), *files)


def document_gap_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was turned into a fill-in-the-middle text, with digests of that text
    and of the document restored from it."""
    made = fill_in_middle.add_fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored_text("output", "form"), 256).alias("restored_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of a document stands in training sequences of 1,024 tokens."""
    documents = read_table(spark, folder, "documents")
    vocabulary = vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    packed = best_fit_packing.pack_documents(documents, vocabulary, END_OF_TEXT, with_ids=False)
    return packed.withColumnRenamed("crc32", "ids_crc32")

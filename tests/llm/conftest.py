from __future__ import annotations

import random

import pytest

# Made-up rows: nulls, no words, repeated rows, odd spaces, marks and letters, long texts.
ODD_TEXTS = [
    None, "", " \n\t", "word", "two words", "a b c d e f", "a b c d e f", "Ünïcode ÉÉ ß 日本語 🙂🙂 ²",
    "no break space\x1fmark\x01x", "x" * 30_000, "many words " * 20_000, "<|endoftext|> <s> </s> don't, 'll.",
    "▁▁ a▁b   c", ");\r\n});\r\n", "é É. (So) it's: 3.14!",
]


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text) rows with odd texts, random ones, and a null id."""
    rng = random.Random(4)
    parts = ["a", "B", "é", "É", " ", " ", ".", ",", "'", "\n", "1", "日", "ing", "the", "<|", "%", "́"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    return [*enumerate(ODD_TEXTS + made), (None, "a row without an id")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows, with columns that share names with what the operators add."""
    rows = [(i, t, "x", 1.5) for i, t in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, toxicity double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")

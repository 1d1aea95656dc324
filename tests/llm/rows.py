"""Made-up documents for the tests: ordinary ones, and every odd kind of row."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Columns that an input may have beside the needed ones, named as results or inner columns are.
CLASHING = ("key", "size", "position", "shard", "slot", "copies", "fingerprint", "root", "kept", "score", "pieces", "doc", "spans", "_slice")


def made_up_words(count: int, seed: int) -> str:
    drawn = random.Random(seed)
    return " ".join("".join(drawn.choice("abcdefghij") for _ in range(drawn.randint(2, 6))) for _ in range(count))


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty, blank and very long texts, copies, repeated rows and clashing columns."""
    long_text = made_up_words(30_000, 1)
    rows = [
        (1, made_up_words(50, 2), "en", "a"),
        (2, made_up_words(50, 2), "en", "a"),
        (2, made_up_words(50, 2), "en", "a"),
        (3, "", "en", "b"),
        (4, None, "de", "b"),
        (5, " \n\t ", None, None),
        (6, long_text, "de", "c"),
        (7, long_text + " end", "de", None),
        (8, "x" * 20_000, "fr", "c"),
        (None, "no id, 漢字 and 𝄞", "fr", "a"),
        (None, None, None, None),
        (-9, "one", "en", "A"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", *[f"'{name}' AS {name}" for name in CLASHING])

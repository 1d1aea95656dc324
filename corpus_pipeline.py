"""From raw documents to training tokens: each stage reads what the one before it has written.

Language ID, exact copies, near copies, the mix of sources, and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm import exact_dedup, language, mixing, pieces, simhash
from reviewflow.llm.jobs import documents
from reviewflow.session import new_run_folder

# The score is a share among the learned languages alone, so this limit rejects near ties. A text in another
# language that uses the same script mostly stays.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents but those without letters and those whose best languages nearly tie."""
    found = language.identify(docs, language.train(docs))
    known = (F.col("lang_pred") != language.UNDECIDED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near-duplicates: 3-word shingles, fingerprints up to 2 bits apart."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for, so some rows repeat and some go."""
    return mixing.mixed(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    encoded = pieces.encode_texts(docs, pieces.load_pieces(pieces.default_model_file()))
    return encoded.select("doc.doc_id", "doc.lang", "doc.source", F.size("pieces").alias("n_pieces"), "pieces")


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder; returns the last one's result as written."""
    folder = new_run_folder(spark, "corpus")
    docs = documents(spark, sf_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

import os
import tracemalloc

from pyspark.sql import functions as F

from reviewflow.llm import language


def test_known_words_come_before_letter_groups():
    model = language.LanguageModel([("en", "the", 9), ("en", "thing", 2), ("de", "das", 9), ("de", "ding", 2), ("de", "the", 1)])
    found = model.predict(["the", "das the das", "thin", "ЖЖ", "12 _", "", None, "½a"])
    assert [lang for lang, _ in found] == ["en", "de", "en", "de", "und", "und", "und", "de"]
    assert found[3][1] == 0.5
    assert all(score == 0 for lang, score in found if lang == "und")
    assert all(0 < score <= 1 for lang, score in found if lang != "und")


def test_without_labels_nothing_is_decided(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id bigint, text string, lang string")
    assert [tuple(r)[1:] for r in language.identify(docs, language.train(docs)).collect()] == [("und", 0.0)]


def test_a_large_vocabulary_takes_little_memory(spark):
    word = "translate(substr(md5(concat(id, '-', i)), 1, 9), '0123456789', 'ghijklmnop')"
    docs = spark.range(900).selectExpr("id AS doc_id", f"array_join(transform(sequence(1, 200), i -> {word}), ' ') AS text", "'en' AS lang")
    tracemalloc.start()
    model = language.train(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.words) > 179_000
    assert peak < 50_000_000


def test_accuracy_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 1
    found = language.identify(docs.where(held_out), language.train(docs.where(~held_out)))
    right = found.where("doc.lang is not null").agg(F.avg((F.col("doc.lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95

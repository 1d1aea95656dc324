import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_copies(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf001).checkpoint()
        assert kept.columns == docs.columns
        assert 0.8 * docs.count() <= kept.count() <= docs.count()
        docs = kept
    assert docs.count() == docs.select("text").distinct().count()


def test_the_whole_pipeline_gives_ids_for_every_document_of_the_mix(spark, sf001):
    made = corpus_pipeline.run(spark, sf001)
    assert made.count() > 0
    assert made.where("n_pieces != size(pieces)").count() == 0

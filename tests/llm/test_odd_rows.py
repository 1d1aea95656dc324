"""Every operator on odd rows and on an empty table."""

import pytest
from pyspark.sql import functions as F

from reviewflow.llm import exact_dedup, language, mixing, pieces, quality, secret_scan, sharding, simhash, token_counts

from .rows import odd_documents


def secrets(docs):
    return secret_scan.scan_secrets(docs, secret_scan.train_ratio(secret_scan.labelled_strings(docs, random_strings=50)))


def tokens(docs):
    return token_counts.count_tokens(docs.withColumn("parts", F.array("text", "source")), token_counts.default_rank_file())


def round_trip(docs):
    model = pieces.load_pieces(pieces.default_model_file())
    return pieces.decode_pieces(pieces.encode_texts(docs, model), model)


ONE_ROW_EACH = {
    "near-duplicates": simhash.near_duplicate_groups,
    "secrets": secrets,
    "pieces": round_trip,
    "language": lambda docs: language.identify(docs, language.train(docs)),
    "shards": lambda docs: sharding.place_documents(docs, [1.0, 2.0]),
    "tokens": tokens,
    "mix": mixing.mix_copies,
    "quality": quality.judge_quality,
    "exact copies": exact_dedup.copy_groups,
}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_row_for_each_odd_row(spark, name):
    docs = odd_documents(spark)
    assert len(ONE_ROW_EACH[name](docs).collect()) == docs.count()


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_empty_table_gives_no_rows(spark, name):
    assert ONE_ROW_EACH[name](odd_documents(spark).limit(0)).collect() == []


@pytest.mark.parametrize("keep", [exact_dedup.drop_copies, simhash.drop_near_duplicates, mixing.mixed])
def test_filters_keep_the_columns(spark, keep):
    docs = odd_documents(spark)
    kept = keep(docs)
    assert kept.dtypes == docs.dtypes
    assert 0 < kept.count()
    assert keep(docs.limit(0)).count() == 0

import hashlib

import pytest
from pyspark.sql import functions as F

from reviewflow.llm import exact_dedup

from .rows import SCHEMA, odd_documents


def test_groups_of_equal_texts(spark):
    docs = odd_documents(spark)
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    expected = []
    for doc_id, text in texts:
        group = [i for i, other in texts if other == text]
        keep = max((i for i in group if i is not None), default=None)
        expected.append((doc_id, keep, len(group), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, exact_dedup.copy_groups(docs).collect()), key=str) == sorted(expected, key=str)


def test_one_row_for_each_text_stays(spark):
    docs = odd_documents(spark)
    kept = [(r["doc_id"], r["text"] or "") for r in exact_dedup.drop_copies(docs).collect()]
    assert sorted(text for _, text in kept) == sorted({r["text"] or "" for r in docs.collect()})
    assert (2, docs.where("doc_id = 2").first()["text"]) in kept


@pytest.mark.parametrize("room", [100, 3, 10_000])
def test_overfull_buckets_are_split(spark, room):
    keys = spark.range(5_000).select(F.xxhash64("id").alias("key"))
    directory = exact_dedup.grow_directory(keys.union(keys), bucket_keys=room)
    sizes = [row["count"] for row in directory.with_bucket(keys).groupBy("bucket").count().collect()]
    assert max(sizes) <= room and sum(sizes) == 5_000
    assert len(sizes) == 1 if room > 5_000 else directory.bits > 5


def test_texts_that_differ_only_in_blanks_or_case_are_kept_apart(spark):
    docs = spark.createDataFrame([(1, "a b", None, None), (2, "a b ", None, None), (3, "A b", None, None)], SCHEMA)
    assert {r["group_size"] for r in exact_dedup.copy_groups(docs).collect()} == {1}

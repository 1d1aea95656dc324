"""Streams reach the batch result whatever the file order, batch split or restarts."""

import tempfile

import pyarrow.parquet as pq
import pytest

from reviewflow.jobs import common, marts, models, streams
from reviewflow.operators.staging import with_review_json
from reviewflow.streaming import raw_stream
from reviewflow.streaming.sources import table_stream
from tests.helpers import TABLES, rows_of, same_rows


def split_table(source_folder: str, name: str, parts: int, reverse: bool) -> list[tuple[str, object]]:
    """The table's rows cut into ``parts`` Arrow tables, optionally in reverse row order."""
    table = pq.read_table(f"{source_folder}/{name}.parquet")
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    size = -(-table.num_rows // parts)
    return [(f"{name}_{i:03d}.parquet", table.slice(i * size, size)) for i in range(parts)]


@pytest.mark.parametrize("job", [streams.stream_feed_pages, streams.stream_latest_reviews, streams.stream_raw_files_to_staging, streams.stream_raw_to_mart])
def test_tables_of_several_files_in_a_folder_are_streamed_whole(spark, sf001, job):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    ok, why = same_rows(rows_of(job(spark, folder)), rows_of(job(spark, sf001)))
    assert ok, why


def test_raw_stream_keeps_staging_and_mart_equal_to_full_build(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = split_table(odd, "review_files", 4, reverse=True)
    store = common.new_store(spark, "raw_stream_test")
    lookup = common.lookup(spark, odd)
    for stop_after in (2, 4):
        for file_name, part in pieces[:stop_after]:
            pq.write_table(part, f"{folder}/{file_name}")
        stream = table_stream(spark, folder, "review_files", max_files_per_trigger=1)
        raw_stream.start_raw_stream(stream, store, f"{store.location}/checkpoint", lookup=lookup).awaitTermination()
    staged = rows_of(with_review_json(store.read(raw_stream.STAGING)).drop("review_json"))
    ok, why = same_rows(staged, rows_of(models.stage_reviews_full_build(spark, odd).drop("review_json")))
    assert ok, why
    ok, why = same_rows(rows_of(store.read(raw_stream.MART)), rows_of(marts.full_mart(spark, odd)))
    assert ok, why

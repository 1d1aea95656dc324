"""Streaming jobs: each consumes an input table as a stream until it is drained, then returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewflow.jobs import common
from reviewflow.session import new_run_folder
from reviewflow.streaming import feed_stream, latest_reviews, raw_stream
from reviewflow.streaming.sources import table_stream


def stream_feed_pages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume feed pages as a stream; every distinct page's records once."""
    store = common.new_store(spark, "feed_stream")
    query = feed_stream.start_page_stream(
        table_stream(spark, folder, "feed_pages", max_files_per_trigger), f"{store.location}/out", f"{store.location}/checkpoint"
    )
    query.awaitTermination()
    return feed_stream.read_page_records(spark, f"{store.location}/out")


def stream_latest_reviews(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the pages of both hosts as streams; the latest delivered version of every review."""
    output = new_run_folder(spark, "latest_reviews")
    pages = {name: table_stream(spark, folder, name, max_files_per_trigger) for name in ("feed_pages", "relayed_pages")}
    latest_reviews.start_latest_stream(pages, f"{output}/out", f"{output}/checkpoint").awaitTermination()
    return latest_reviews.read_latest(spark, f"{output}/out")


def stream_raw_files_to_staging(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume raw file loads as a stream, keeping staging equal to a full build."""
    store = common.new_store(spark, "raw_stream")
    query = raw_stream.start_raw_stream(
        table_stream(spark, folder, "review_files", max_files_per_trigger), store, f"{store.location}/checkpoint"
    )
    query.awaitTermination()
    from reviewflow.operators.staging import with_review_json

    return with_review_json(store.read(raw_stream.STAGING))


def stream_raw_to_mart(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume raw file loads as a stream, keeping the aggregate equal to a full build."""
    store = common.new_store(spark, "mart_stream")
    query = raw_stream.start_raw_stream(
        table_stream(spark, folder, "review_files", max_files_per_trigger),
        store,
        f"{store.location}/checkpoint",
        lookup=common.lookup(spark, folder),
    )
    query.awaitTermination()
    return store.read(raw_stream.MART)

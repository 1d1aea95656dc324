"""Feed pages as an append-only stream, each page's records kept exactly once.

Pages are deduplicated on (capture_id, offset) by Spark's streaming state,
so a page stored twice, or delivered again after a restart, yields its
records once. Each micro-batch writes its records and its unreadable pages
into a folder named after the batch id, replacing that folder: a batch
replayed after a failure rewrites the same rows instead of adding them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.functions.json import json_kind, json_text, parse_array, review_id_of

RECORD_SCHEMA = "capture_id bigint, offset bigint, pos int, review_id string, date_text string"


def batch_records(pages: DataFrame) -> DataFrame:
    """Records of already-distinct pages."""
    exploded = pages.select("capture_id", "offset", F.posexplode(parse_array("body")).alias("pos", "document"))
    date_text = F.when(json_kind("document", "$.date") == "STRING", json_text("document", "$.date"))
    return exploded.select(
        "capture_id", "offset", F.col("pos").cast("int").alias("pos"), review_id_of("document").alias("review_id"), date_text.alias("date_text")
    )


class PageBatchWriter:
    """``foreachBatch`` sink writing records and quarantined pages per batch id."""

    def __init__(self, output: str):
        self.output = output

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        batch_records(pages).write.mode("overwrite").parquet(f"{self.output}/records/batch_id={batch_id}")
        bad = pages.where(parse_array("body").isNull()).select("capture_id", "offset", "fetched_at", "body")
        bad.write.mode("overwrite").parquet(f"{self.output}/quarantine/batch_id={batch_id}")


def start_page_stream(pages: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Start the stream from a streaming DataFrame of feed pages; returns the StreamingQuery."""
    distinct = pages.dropDuplicates(["capture_id", "offset"])
    writer = distinct.writeStream.foreachBatch(PageBatchWriter(output)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_page_records(spark: SparkSession, output: str) -> DataFrame:
    """All records the stream has written so far."""
    try:
        records = spark.read.parquet(f"{output}/records")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD_SCHEMA)  # the stream has had no batch yet
    return records.select("capture_id", "offset", "pos", "review_id", "date_text")

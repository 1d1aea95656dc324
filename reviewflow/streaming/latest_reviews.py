"""The latest delivered version of every review, kept up to date from streams of feed pages.

A batch writes the latest versions among its own deliveries into a folder of its own. Which
version is later depends on the deliveries alone, so late pages, repeated pages and replayed
batches change nothing, and the stream has no state to remember pages by. As soon as
``MERGED`` folders of one level are complete, they are merged into one of the next level. A reader
needs fewer than ``MERGED`` folders of each level, and a review is rewritten once a level.
Merged folders stay; those that ``folders_to_read`` no longer names may be deleted at any time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewflow.functions.json import parse_array, review_id_of

MERGED = 10
# What makes a delivery later than another, most important first.
DELIVERY_ORDER = ("fetched_at", "capture_id", "offset", "pos", "source")
COLUMNS = ("review_id", "source", "capture_id", "offset", "pos", "fetched_at", "review_json")
SCHEMA = "review_id string, source string, capture_id bigint, offset bigint, pos int, fetched_at timestamp_ntz, review_json string"


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """The latest delivery of each review. Spark keeps one row per review in each task before it shuffles."""
    newest_first = Window.partitionBy("review_id").orderBy(*[F.col(name).desc() for name in DELIVERY_ORDER])
    return deliveries.withColumn("_rank", F.row_number().over(newest_first)).where("_rank = 1").select(*COLUMNS)


def deliveries(pages: DataFrame) -> DataFrame:
    """One row per array element with an id; ``pages`` name their table in ``source``."""
    elements = pages.select("source", "capture_id", "offset", "fetched_at", F.posexplode(parse_array("body")).alias("pos", "document"))
    named = elements.withColumn("review_id", review_id_of("document")).where("review_id is not null")
    return named.withColumn("review_json", F.to_json("document")).select(*COLUMNS)


def folders_to_read(output: str, batches: int, merged: int = MERGED) -> list[str]:
    """The fewest folders that hold the first ``batches`` batches: as many of each level as that number's digit says."""
    folders, level, size = [], 0, 1
    while size <= batches:
        end = batches // size
        folders += [f"{output}/level={level}/batch={i * size - 1}" for i in range(end - end % merged + 1, end + 1)]
        level, size = level + 1, size * merged
    return folders


class LatestVersionsWriter:
    """``foreachBatch`` sink that writes a batch's latest versions and unreadable pages, and merges full levels."""

    def __init__(self, spark: SparkSession, output: str, merged: int = MERGED):
        self.spark, self.output, self.merged = spark, output, merged

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        pages = pages.persist()
        try:
            latest_versions(deliveries(pages)).write.mode("overwrite").parquet(f"{self.output}/level=0/batch={batch_id}")
            bad = pages.where(parse_array("body").isNull())
            bad.write.mode("overwrite").parquet(f"{self.output}/quarantine/batch={batch_id}")
        finally:
            pages.unpersist()
        level, size = 1, self.merged
        while (batch_id + 1) % size == 0:
            part = size // self.merged
            full = [f"{self.output}/level={level - 1}/batch={batch_id - i * part}" for i in range(self.merged)]
            latest_versions(self.spark.read.parquet(*full)).write.mode("overwrite").parquet(f"{self.output}/level={level}/batch={batch_id}")
            level, size = level + 1, size * self.merged


def start_latest_stream(tables: dict[str, DataFrame], output: str, checkpoint: str, available_now: bool = True, merged: int = MERGED):
    """Follow streams of pages, given by the name of their table, as one stream; returns the StreamingQuery.

    ``merged`` must stay the same for one ``output``.
    """
    pages = None
    for name, table in tables.items():
        named = table.select(F.lit(name).alias("source"), "capture_id", "offset", "fetched_at", "body")
        pages = named if pages is None else pages.union(named)
    sink = LatestVersionsWriter(pages.sparkSession, output, merged)
    writer = pages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest(spark: SparkSession, output: str, merged: int = MERGED) -> DataFrame:
    """The latest version of every review that the stream has seen."""
    try:
        last = spark.read.parquet(f"{output}/level=0").agg(F.max("batch")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    if last is None:  # no batch yet, or none with a review
        return spark.createDataFrame([], SCHEMA)
    return latest_versions(spark.read.parquet(*folders_to_read(output, last + 1, merged)))

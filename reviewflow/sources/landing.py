"""Landing folders: one JSON array of review documents per file, under ``partition_date=YYYY-MM-DD/``.

A day is split over several files by ranges of feed offset, so no file
grows with the size of a day. Every window day gets at least one file;
a day without records gets ``[]``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.functions.dates import iso_day, path_date
from reviewflow.plans.store import dynamic_partition_overwrite

# Feed records per landing file: offsets advance by one page of 30 records.
RECORDS_PER_FILE = 3000
DAY = ("partition_date",)


def json_arrays(records: DataFrame, days: DataFrame, records_per_file: int = RECORDS_PER_FILE, keys: tuple[str, ...] = DAY) -> DataFrame:
    """``(partition_date, shard, value)`` rows, each value one JSON array of documents in feed order; so are a day's shards.

    ``records`` carries ``partition_date, offset, pos, document``; ``days``
    lists every day to land (``partition_date``), so empty days get ``[]``.
    With the run among ``keys``, each run has days of its own.
    """
    shard = F.floor(F.col("offset") / F.lit(records_per_file))
    entries = F.sort_array(F.collect_list(F.struct("offset", "pos", F.to_json("document").alias("json"))))
    arrays = records.groupBy(*keys, shard.alias("shard")).agg(entries.alias("_entries")).select(
        *keys,
        "shard",
        F.concat(F.lit("["), F.array_join(F.transform("_entries", lambda e: e["json"]), ","), F.lit("]")).alias("value"),
    )
    empty = days.select(*keys).join(arrays.select(*keys).distinct(), list(keys), "left_anti")
    return arrays.unionByName(empty.select(*keys, F.lit(0).cast("bigint").alias("shard"), F.lit("[]").alias("value")))


def write_landing(arrays: DataFrame, path: str, keys: tuple[str, ...] = DAY) -> None:
    """Write one file per array, replacing only the days present in ``arrays``.

    One array per file matters: a reader of whole files parses one JSON
    value per file. A day's files are numbered in feed order, since the
    first copy of a review by file name is the one that counts. Ranges of
    days and files keep that order and share a hot day out to several tasks.
    There is a level of folders for each of ``keys``, the day being the last.
    """
    spark = arrays.sparkSession
    with dynamic_partition_overwrite(spark):
        (
            arrays.withColumn("partition_date", iso_day(F.col("partition_date")))
            .repartitionByRange(*keys, "shard")
            .sortWithinPartitions(*keys, "shard")
            .drop("shard")
            .write.mode("overwrite")
            .option("maxRecordsPerFile", 1)
            .partitionBy(*keys)
            .text(path)
        )


def read_landing(spark: SparkSession, path: str, by_run: bool = False) -> DataFrame:
    """One row per landed file: ``file_name`` (from the day's folder on), ``partition_date``, ``json_extract``.

    ``by_run`` adds ``capture_id``, the level of folders above the days.
    """
    files = spark.read.option("wholetext", True).text(path).select("value", F.col("_metadata.file_path").alias("_path"))
    file_name = F.regexp_extract("_path", r"(partition_date=[^/]*/[^/]+)$", 1)
    run = [F.regexp_extract("_path", r"capture_id=([^/]*)/", 1).cast("bigint").alias("capture_id")] if by_run else []
    return files.select(
        *run, file_name.alias("file_name"), path_date(file_name).alias("partition_date"), F.col("value").alias("json_extract")
    )

"""Input tables as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = ("file_name", "partition_date", "json_extract", "loaded_at")
PAGE_COLUMNS = ("capture_id", "offset", "fetched_at", "body")
RUN_COLUMNS = ("capture_id", "trigger", "requested_at", "run_date", "backfill_start", "backfill_end")
LOOKUP_COLUMNS = ("state_name", "state_code", "region_name", "division_name")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def review_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "review_files").select(*RAW_COLUMNS)


def feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "feed_pages").select(*PAGE_COLUMNS)


def relayed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Feed pages of runs made on a second host and copied over later."""
    return read_input(spark, folder, "relayed_pages").select(*PAGE_COLUMNS)


def fetch_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "fetch_runs").select(*RUN_COLUMNS)


def state_regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "state_regions").select(*LOOKUP_COLUMNS)

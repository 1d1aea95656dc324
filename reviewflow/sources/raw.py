"""The raw load table: one row per loaded file, its body one JSON array of reviews.

A file can be loaded more than once: identical copies of a load, and later
loads of the same name with changed content. Only the latest load of each
file name counts for the models; the reports look at every load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.dates import path_date
from reviewflow.functions.json import is_document, json_text, parse_array, review_id_of

LOAD_KEY = ("file_name", "loaded_at")


def distinct_loads(raw: DataFrame) -> DataFrame:
    """One row per load (file_name, loaded_at); rows equal on that pair are copies."""
    return raw.dropDuplicates(list(LOAD_KEY))


def latest_loads(raw: DataFrame) -> DataFrame:
    """The latest load of every file name, once.

    A top-1 per file name; Spark limits each map task to one row per name
    before the shuffle, so repeated and superseded loads never cross it.
    """
    newest_first = Window.partitionBy("file_name").orderBy(F.col("loaded_at").desc())
    return raw.withColumn("_load_rank", F.row_number().over(newest_first)).where("_load_rank = 1").drop("_load_rank")


def in_window(df: DataFrame, start, end, column: str = "partition_date") -> DataFrame:
    """Rows whose day lies in the inclusive window (pruned to partitions on stored tables)."""
    from reviewflow.functions.dates import as_date

    return df.where(F.col(column).between(as_date(start), as_date(end)))


def with_body(loads: DataFrame) -> DataFrame:
    """Add ``body``: the parsed array, NULL when json_extract is not a JSON array."""
    return loads.withColumn("body", parse_array("json_extract"))


def review_elements(loads: DataFrame, keep: tuple[str, ...] = ("file_name", "loaded_at", "partition_date")) -> DataFrame:
    """One row per array element: ``pos`` (0-based), ``review_id`` and the element as ``document``.

    Bodies that are not arrays and empty arrays give no rows.
    """
    exploded = loads.select(*keep, F.posexplode(parse_array("json_extract")).alias("pos", "document"))
    return exploded.withColumn("review_id", review_id_of("document"))


def scan_raw_files(raw: DataFrame) -> DataFrame:
    """One row per load with checks on its body and on the date in its path."""
    loads = with_body(distinct_loads(raw))
    by_file = Window.partitionBy("file_name")
    return loads.select(
        "file_name",
        "loaded_at",
        "partition_date",
        path_date(F.col("file_name")).alias("path_date"),
        F.col("body").isNotNull().alias("body_ok"),
        F.size("body").cast("long").alias("record_count_raw"),
        (F.col("loaded_at") == F.max("loaded_at").over(by_file)).alias("is_latest"),
    ).select(
        "file_name",
        "loaded_at",
        "partition_date",
        "path_date",
        "body_ok",
        F.when(F.col("body_ok"), F.col("record_count_raw")).alias("record_count"),
        "is_latest",
    )


def unreadable_loads(raw: DataFrame) -> DataFrame:
    """Loads whose body is not a JSON array, kept apart from the models."""
    return distinct_loads(raw.where(parse_array("json_extract").isNull()))


def unreadable_elements(raw: DataFrame) -> DataFrame:
    """Array elements that are no valid documents, with their text; the models count them as reviews without an id."""
    elements = review_elements(raw).where(~is_document("document"))
    texts = elements.select("file_name", "loaded_at", "partition_date", "pos", json_text("document", "$").alias("text"))
    return texts.dropDuplicates([*LOAD_KEY, "pos"])


def flatten_json_array(raw: DataFrame) -> DataFrame:
    """Every element of every load (copies once, every load kept)."""
    return review_elements(distinct_loads(raw)).select(
        "file_name", "loaded_at", "partition_date", F.col("pos").cast("int").alias("pos"), "review_id"
    )

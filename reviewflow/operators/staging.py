"""Staging: one row per review id from the raw load table, keeping the whole document.

The review id is the document's id as text, so a numeric id and its text
form are one review. Among copies the earliest day wins, then the smallest
file name, then the smallest position; days run NULL last. All documents
without an id form one group, as in the warehouse models this replaces;
array elements that are no objects have no id either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.operators.entities import mart_inputs
from reviewflow.sources.raw import in_window, latest_loads, review_elements

STAGING_KEY = ("partition_date", "review_id")
# What decides which copy of a review is staged.
COPY_ORDER = ("partition_date", "review_id", "file_name", "loaded_at", "pos")


def earliest_first() -> tuple:
    """Copy order: earliest day (NULL last), then file name, then position."""
    return (F.col("partition_date").asc_nulls_last(), F.col("file_name").asc(), F.col("pos").asc())


def dedupe_earliest(elements: DataFrame, key: str | tuple[str, ...] = "review_id", order: tuple | None = None) -> DataFrame:
    """Keep the first row of every key (one column or several) under ``order``.

    Planned as a per-key top-1: each map task keeps one row per key before
    the shuffle, so a hot key (the id-less group) costs one row per task.
    """
    order = earliest_first() if order is None else order
    keys = (key,) if isinstance(key, str) else tuple(key)
    ranked = elements.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where("_rank = 1").drop("_rank")


def review_elements_of_latest_loads(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Elements of the latest load of each file, optionally for a window of days."""
    if (start is None) != (end is None):
        raise ValueError("give both window bounds or neither")
    if start is not None:
        raw = in_window(raw, start, end)
    return review_elements(latest_loads(raw))


def stage_fields(raw: DataFrame, read: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A few fields of every staged review, without moving any document.

    ``read`` takes them from the elements where the files lie, and keeps ``COPY_ORDER``.
    Superseded loads go by a join with the newest load of each file name, repeated
    ones with the other copies.
    """
    fields = read(review_elements(raw))
    newest = raw.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
    return dedupe_earliest(fields.join(newest, ["file_name", "loaded_at"], "left_semi"))


def stage_mart_inputs(raw: DataFrame) -> DataFrame:
    """What the aggregate reads of every staged review."""
    return stage_fields(raw, lambda elements: mart_inputs(elements, carry=("file_name", "loaded_at", "pos")))


def stage_reviews(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Staging rows: ``partition_date, review_id, file_name, pos, document``.

    With a window only its days are read and deduplicated, so an id whose
    earlier copy lies before the window is staged again on its window day.
    """
    elements = review_elements_of_latest_loads(raw, start, end)
    return dedupe_earliest(elements).select(
        "partition_date", "review_id", "file_name", F.col("pos").cast("int").alias("pos"), "document"
    )


def with_review_json(staging: DataFrame) -> DataFrame:
    """Staging with the document as compact JSON text, as published."""
    return staging.select("partition_date", "review_id", "file_name", "pos", F.to_json("document").alias("review_json"))


def replay_daily(raw: DataFrame) -> DataFrame:
    """Staging as if every raw day were loaded alone as a one-day window.

    One row per (partition_date, review_id) of each day, the smallest file
    name then position winning. Days are independent, so this is one job
    instead of a loop, and the order in which days are loaded cannot matter.
    Rows without a day are never loaded.
    """
    elements = review_elements_of_latest_loads(raw.where(F.col("partition_date").isNotNull()))
    order = (F.col("file_name").asc(), F.col("pos").asc())
    return dedupe_earliest(elements, key=("partition_date", "review_id"), order=order).select(
        "partition_date", "review_id", "file_name", F.col("pos").cast("int").alias("pos"), "document"
    )

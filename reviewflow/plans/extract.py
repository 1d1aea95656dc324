"""The extract job: feed pages to landing folders to the raw table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.operators import feedcut
from reviewflow.operators.runs import accepted_windows
from reviewflow.plans.store import TableStore
from reviewflow.sources import feed
from reviewflow.sources.landing import json_arrays, read_landing, write_landing
from reviewflow.sources.raw import review_elements

RAW = "raw"


@dataclass
class Landed:
    path: str
    winners: DataFrame
    state: DataFrame


def capture_to_landing(pages: DataFrame, runs: DataFrame, store: TableStore, path: str | None = None) -> Landed:
    """Land the final state of all accepted runs: per day, the latest request's kept records.

    Unreadable pages and records whose date does not parse are written to
    quarantine tables. Returns the landing path, the winning run per day
    and the per-day state (ids in feed order), read back from the landed files.
    """
    path = path or f"{store.location}/landing"
    store.overwrite("quarantine_pages", feed.bad_pages(pages), partition_by=None)
    unparsed = feed.page_records(pages).where(F.col("partition_date").isNull())
    store.overwrite(
        "quarantine_records", unparsed.select("capture_id", "offset", "pos", "review_id", "date_text"), partition_by=None
    )
    winners, records = feedcut.final_landing_records(pages, runs)
    write_landing(json_arrays(records, winners), path)
    windows = accepted_windows(runs).select("capture_id", "requested_at")
    winners = winners.join(windows, "capture_id")
    return Landed(path, winners, landed_state(read_landing(store.spark, path), winners))


def landed_state(landed: DataFrame, winners: DataFrame) -> DataFrame:
    """``partition_date, capture_id, record_count, review_ids`` of each landed day, its ids in the order of its files."""
    # Wrapping ids in a struct keeps NULL ids, which collect_list would skip.
    entries = F.sort_array(F.collect_list(F.struct("file_name", "pos", "review_id")))
    elements = review_elements(landed, keep=("partition_date", "file_name")).groupBy("partition_date")
    ids = elements.agg(F.transform(entries, lambda e: e["review_id"]).alias("ids"))
    days = landed.select("partition_date").distinct().join(winners.select("partition_date", "capture_id"), "partition_date")
    state = days.join(ids, "partition_date", "left").withColumn("review_ids", F.coalesce("ids", F.array().cast("array<string>")))
    return state.select("partition_date", "capture_id", F.size("review_ids").cast("long").alias("record_count"), "review_ids")


def load_landing(store: TableStore, path: str, winners: DataFrame) -> DataFrame:
    """Reload the landed days of the raw table from the landing folder.

    Each landed file becomes one raw row stamped with its run's request
    time. Only days present in the landing are replaced.
    """
    landed = read_landing(store.spark, path)
    stamped = landed.join(winners.select("partition_date", F.col("requested_at").alias("loaded_at")), "partition_date", "left")
    rows = stamped.select("file_name", "partition_date", "json_extract", "loaded_at")
    return store.replace_days(RAW, rows, [])  # every landed day has a file, an empty one [] in it


def landed_day_summary(raw: DataFrame) -> DataFrame:
    """Per raw day: files, elements and every element's id (sorted, NULLs first)."""
    elements = review_elements(raw, keep=("partition_date", "file_name"))
    # Wrapping ids in a struct keeps NULL ids, which collect_list would skip.
    entries = F.sort_array(F.collect_list(F.struct("review_id")))
    ids = elements.groupBy("partition_date").agg(
        F.transform(entries, lambda e: e["review_id"]).alias("_ids"), F.count(F.lit(1)).alias("record_count")
    )
    files = raw.groupBy("partition_date").agg(F.count(F.lit(1)).alias("files"))
    out = files.join(ids, "partition_date", "left")
    return out.select(
        "partition_date", "files",
        F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"),
        F.coalesce("_ids", F.array().cast("array<string>")).alias("review_ids"),
    )

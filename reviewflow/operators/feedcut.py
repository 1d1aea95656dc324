"""What each fetch run keeps from the feed, by day, and how its paging ended.

The feed is newest first. Walking a run's records in feed order, records
dated after the window are skipped, and the first record dated before the
window ends the run: it and everything after it are dropped. Records whose
date does not parse strictly are dropped without ending the run.

The walk is expressed without a loop: the stop point of a run is the
smallest feed position holding a too-old record, found by an aggregate,
and a record is kept when it lies in the window before that point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.dates import day_sequence
from reviewflow.functions.json import parse_array
from reviewflow.operators.runs import accepted_windows, landing_winners, resolve_run_windows, superseded_runs
from reviewflow.sources.feed import distinct_pages, newest_day, page_records

FEED_POSITION = ("offset", "pos")
PAGE_RECORDS = 30
# Pages of a run that one task looks through at a time.
PAGES_PER_SLICE = 10_000


def cut_feed_at_window(records: DataFrame, windows: DataFrame) -> DataFrame:
    """Records each accepted run keeps, with the run's window columns.

    ``records`` come from ``sources.feed.page_records``; ``windows`` from
    ``operators.runs.accepted_windows``. Adaptive execution broadcasts
    the per-run tables when they are small.
    """
    runs = windows.select("capture_id", "window_start", "window_end")
    dated = records.where(F.col("partition_date").isNotNull()).join(runs, "capture_id")
    position = F.struct(*FEED_POSITION)
    stops = (
        dated.where(F.col("partition_date") < F.col("window_start"))
        .groupBy("capture_id")
        .agg(F.min(position).alias("_stop"))
    )
    cut = dated.join(stops, "capture_id", "left")
    keep = (
        F.col("partition_date").between(F.col("window_start"), F.col("window_end"))
        & (F.col("_stop").isNull() | (position < F.col("_stop")))
    )
    return cut.where(keep).drop("_stop")


def kept_records(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """``cut_feed_at_window`` straight from feed pages and fetch runs."""
    return cut_feed_at_window(page_records(pages), accepted_windows(runs))


def ids_in_feed_order(kept: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per ``keys``: ``review_ids`` in feed order (repeats kept, NULL ids as NULL) and their count.

    This gathers one array per group by design; a group is one run's day.
    """
    entries = F.sort_array(F.collect_list(F.struct(*FEED_POSITION, "review_id")))
    return kept.groupBy(*keys).agg(entries.alias("_entries")).select(
        *keys, F.transform("_entries", lambda e: e["review_id"]).alias("review_ids")
    )


def bucket_by_day(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per accepted run and window day with its kept ids in feed order; empty days included."""
    windows = accepted_windows(runs)
    kept = cut_feed_at_window(page_records(pages), windows)
    buckets = ids_in_feed_order(kept, ("capture_id", "partition_date"))
    spine = windows.select("capture_id", F.explode(day_sequence(F.col("window_start"), F.col("window_end"))).alias("partition_date"))
    out = spine.join(buckets, ["capture_id", "partition_date"], "left")
    ids = F.coalesce(F.col("review_ids"), F.array().cast("array<string>"))
    return out.select("capture_id", "partition_date", F.size(ids).cast("long").alias("record_count"), ids.alias("review_ids"))


def final_landing_records(pages: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The landing state after all accepted runs in request order: (winners per day, their kept records).

    A day written by several runs ends with the latest request's records,
    even when that run kept none for the day.
    """
    winners = landing_winners(runs).withColumnRenamed("day", "partition_date")
    kept = kept_records(pages, runs)
    records = kept.join(winners, ["partition_date", "capture_id"], "left_semi")
    return winners, records


def landing_state(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per landed day: the run that wrote it last, its ids in feed order and their count."""
    winners, records = final_landing_records(pages, runs)
    ids = ids_in_feed_order(records, ("partition_date", "capture_id"))
    out = winners.join(ids, ["partition_date", "capture_id"], "left")
    review_ids = F.coalesce(F.col("review_ids"), F.array().cast("array<string>"))
    return out.select("partition_date", "capture_id", F.size(review_ids).cast("long").alias("record_count"), review_ids.alias("review_ids"))


def feed_run_coverage(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per fetch run: pages stored, unreadable pages, how paging ended and whether a rerun replaced it."""
    resolved = resolve_run_windows(runs)
    page_stats = (
        distinct_pages(pages)
        .select("capture_id", "offset", parse_array("body").alias("records"))
        .groupBy("capture_id")
        .agg(
            F.count_distinct("offset").alias("page_count"),
            F.count_if(F.col("records").isNull()).alias("bad_pages"),
            F.max((F.size("records") == 0) & F.col("records").isNotNull()).alias("has_empty_page"),
        )
    )
    windows = resolved.select("capture_id", "window_start")
    old = (
        page_records(pages)
        .join(windows, "capture_id")
        .where(F.col("partition_date") < F.col("window_start"))
        .select("capture_id")
        .distinct()
        .withColumn("has_old", F.lit(True))
    )
    superseded = superseded_runs(resolved.where(~F.col("rejected")))
    out = resolved.join(page_stats, "capture_id", "left").join(old, "capture_id", "left").join(superseded, "capture_id", "left")
    end_state = (
        F.when(F.col("rejected"), "rejected")
        .when(F.col("has_old"), "stopped")
        .when(F.col("has_empty_page"), "exhausted")
        .otherwise("incomplete")
    )
    return out.select(
        "capture_id",
        F.coalesce("page_count", F.lit(0)).cast("long").alias("page_count"),
        F.coalesce("bad_pages", F.lit(0)).cast("long").alias("bad_pages"),
        end_state.alias("end_state"),
        F.coalesce("superseded", F.lit(False)).alias("superseded"),
    )


def feed_repeated_reviews(pages: DataFrame) -> DataFrame:
    """Ids the feed delivered more than once, with how many runs and distinct versions."""
    records = page_records(pages).where(F.col("review_id").isNotNull())
    return (
        records.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("seen_count"),
            F.count_distinct("capture_id").alias("capture_count"),
            F.count_distinct(F.to_json("document")).alias("distinct_versions"),
        )
        .where("seen_count > 1")
    )


def gaps_between(stored: DataFrame, step: int = PAGE_RECORDS) -> DataFrame:
    """Where pages are missing in each run: the page ``before`` (NULL at a run's start), the page ``after``, and the missing offsets from ``first`` to ``last``.

    ``stored`` has distinct rows of ``capture_id`` and ``page``, a struct that begins with
    the page's offset. A long run is cut into slices of offsets, and a slice starts
    from the last page of the slice before.
    """
    stored = stored.withColumn("slice", F.floor(F.col("page.offset") / (step * PAGES_PER_SLICE)))
    before_slice = Window.partitionBy("capture_id").orderBy("slice")
    earlier = stored.groupBy("capture_id", "slice").agg(F.max("page").alias("last"))
    earlier = earlier.select("capture_id", "slice", F.lag("last").over(before_slice).alias("earlier"))
    before_page = F.lag("page").over(Window.partitionBy("capture_id", "slice").orderBy("page"))
    followed = stored.withColumn("inside", before_page).join(earlier, ["capture_id", "slice"])
    followed = followed.withColumn("before", F.coalesce("inside", "earlier"))
    first = F.coalesce(F.floor(F.col("before.offset") / step) + 1, F.lit(0)) * step
    last = (F.ceil(F.col("page.offset") / step) - 1) * step
    return followed.select("capture_id", "before", F.col("page").alias("after"), first.alias("first"), last.alias("last")).where("first <= last")


def missing_pages(step: int = PAGE_RECORDS) -> Column:
    """How many pages a row of ``gaps_between`` lacks."""
    return ((F.col("last") - F.col("first")) / step + 1).cast("bigint")


def feed_page_gaps(pages: DataFrame, step: int = PAGE_RECORDS) -> DataFrame:
    """Pages lost inside each run's paging: one row per missing offset below the run's highest stored one."""
    gaps = gaps_between(pages.select("capture_id", F.struct("offset").alias("page")).distinct(), step)
    lost = F.explode(F.sequence("first", "last", F.lit(step).cast("bigint"))).alias("offset")
    return gaps.select(
        "capture_id", lost, F.col("before.offset").alias("stored_before"), F.col("after.offset").alias("stored_after"), missing_pages(step).alias("gap_pages")
    )


def lost_page_backfills(pages: DataFrame) -> DataFrame:
    """The date windows that backfill runs must fetch again, because pages with reviews of those days were lost.

    A page without a readable review date counts as lost. What a gap lacks lies between the days
    of the pages around it; where a run's first pages are lost, between the day it was fetched and the
    first page left. Gaps whose days overlap or touch give one window, so no two runs fetch a day twice.
    """
    page = F.struct("offset", newest_day(parse_array("body")).alias("day"), F.to_date("fetched_at").alias("fetched"))
    dated = pages.select("capture_id", page.alias("page")).where("page.day is not null").distinct()
    newer = F.coalesce("before.day", "after.fetched")
    gaps = gaps_between(dated).select(
        "capture_id", F.least(newer, "after.day").alias("start"), F.greatest(newer, "after.day").alias("end"), missing_pages().alias("lost")
    )
    # One row per day from here on, however many gaps begin on it.
    spans = gaps.groupBy("start").agg(F.max("end").alias("end"))
    by_day = Window.orderBy("start")
    reached = F.max("end").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("start") > F.date_add(reached, 1)), F.col("start"))
    windows = spans.withColumn("begins", begins).select("start", F.last("begins", ignorenulls=True).over(by_day).alias("backfill_start"))
    return gaps.join(windows, "start").groupBy("backfill_start").agg(
        F.max("end").alias("backfill_end"), F.sum("lost").alias("lost_pages"), F.count_distinct("capture_id").alias("runs")
    )

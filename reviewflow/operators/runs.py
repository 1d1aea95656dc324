"""Fetch-run requests and the day windows they load.

A scheduled run loads its run date. A manual backfill gives two inclusive
bounds. A request with one bound, or with bounds reversed, is rejected
instead of silently falling back to a one-day run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.dates import day_sequence


def resolve_run_windows(runs: DataFrame) -> DataFrame:
    """Each request with ``window_start, window_end, day_count, is_backfill, rejected``."""
    start, end, day = F.col("backfill_start"), F.col("backfill_end"), F.col("run_date")
    no_bounds = start.isNull() & end.isNull()
    ordered = start.isNotNull() & end.isNotNull() & (start <= end)
    window_start = F.when(no_bounds, day).when(ordered, start)
    window_end = F.when(no_bounds, day).when(ordered, end)
    return runs.select(
        "capture_id",
        "requested_at",
        window_start.alias("window_start"),
        window_end.alias("window_end"),
        (F.datediff(window_end, window_start) + 1).cast("int").alias("day_count"),
        (start.isNotNull() | end.isNotNull()).alias("is_backfill"),
        (~(no_bounds | ordered)).alias("rejected"),
    )


def rejected_requests(runs: DataFrame) -> DataFrame:
    """Requests that must be reported as errors instead of run."""
    return resolve_run_windows(runs).where("rejected")


def accepted_windows(runs: DataFrame) -> DataFrame:
    """Accepted requests: ``capture_id, requested_at, window_start, window_end``."""
    return resolve_run_windows(runs).where(~F.col("rejected")).select("capture_id", "requested_at", "window_start", "window_end")


def date_spine(runs: DataFrame) -> DataFrame:
    """One row per (capture_id, day) of every request's range; one bound or reversed bounds give none."""
    start, end = F.col("backfill_start"), F.col("backfill_end")
    both = start.isNotNull() & end.isNotNull()
    none = start.isNull() & end.isNull()
    lo = F.when(both, start).when(none, F.col("run_date"))
    hi = F.when(both, end).when(none, F.col("run_date"))
    return runs.select("capture_id", F.explode(day_sequence(lo, hi)).alias("day"))


def window_day_rows(windows: DataFrame) -> DataFrame:
    """Every (capture_id, day) of accepted windows, with the run's request time."""
    return windows.select(
        "capture_id", "requested_at", F.explode(day_sequence(F.col("window_start"), F.col("window_end"))).alias("day")
    )


def overlapping_run_days(runs: DataFrame) -> DataFrame:
    """Days covered by two or more accepted runs, the latest request winning the landing."""
    days = window_day_rows(accepted_windows(runs))
    return (
        days.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.max_by("capture_id", F.struct("requested_at", "capture_id")).alias("winner"),
            F.sort_array(F.collect_list("capture_id")).alias("capture_ids"),
        )
        .where("runs >= 2")
    )


def landing_winners(runs: DataFrame) -> DataFrame:
    """Per day of any accepted window, the run whose landing is final (latest request, then larger id)."""
    days = window_day_rows(accepted_windows(runs))
    latest = Window.partitionBy("day").orderBy(F.col("requested_at").desc(), F.col("capture_id").desc())
    return days.withColumn("_r", F.row_number().over(latest)).where("_r = 1").select("day", "capture_id")


def uncovered_days(runs: DataFrame) -> DataFrame:
    """Days between the first and last accepted day that no accepted window covers, with their gap.

    The history spans a bounded number of days, so the day list is ordered
    in one partition to find runs of consecutive days.
    """
    windows = accepted_windows(runs)
    covered = window_day_rows(windows).select("day").distinct()
    bounds = windows.agg(F.min("window_start").alias("first"), F.max("window_end").alias("last"))
    every = bounds.select(F.explode(day_sequence(F.col("first"), F.col("last"))).alias("day"))
    gaps = every.join(covered, "day", "left_anti")
    island = F.date_sub(F.col("day"), F.row_number().over(Window.orderBy("day")))
    gaps = gaps.withColumn("_island", island)
    per_gap = Window.partitionBy("_island")
    return gaps.select(
        "day",
        F.min("day").over(per_gap).alias("gap_start"),
        F.max("day").over(per_gap).alias("gap_end"),
        F.count(F.lit(1)).over(per_gap).cast("int").alias("gap_days"),
    )


def superseded_runs(windows: DataFrame) -> DataFrame:
    """Accepted runs with a later-requested accepted run of the same window."""
    same = Window.partitionBy("window_start", "window_end")
    return windows.withColumn("_last", F.max("requested_at").over(same)).select(
        "capture_id", (F.col("requested_at") < F.col("_last")).alias("superseded")
    )

"""Fetch runs end to end: feed pages to landing, raw table, models, checks and export."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.operators import feedcut
from reviewflow.operators.entities import mart_inputs
from reviewflow.operators.mart import review_aggregate
from reviewflow.operators.quality import quality_gate
from reviewflow.operators.runs import accepted_windows, landing_winners, rejected_requests, window_day_rows
from reviewflow.operators.staging import STAGING_KEY, dedupe_earliest
from reviewflow.operators.trends import filter_trailing_days
from reviewflow.plans import builds, serving
from reviewflow.plans.builds import MART, MODEL_TABLES, STAGING, TYPED, Window
from reviewflow.plans.store import TableStore
from reviewflow.sources.feed import page_records
from reviewflow.sources.landing import json_arrays, read_landing, write_landing
from reviewflow.sources.raw import review_elements

RAW = "raw"
EXTRACT = "review_aggregate_extract"
RUN_MARTS = "run_aggregates"
CHECKS = "quality_checks"
# Tables with the rows of many runs.
RUN = ("capture_id",)
RUN_DAY = ("capture_id", "partition_date")
RUN_RAW = "run_raw"
RUN_CHECKS = "run_quality_checks"


def of_runs(name: str) -> str:
    """The table that holds a model's rows run by run."""
    return f"run_{name}"


def isolated_run_marts(pages: DataFrame, runs: DataFrame, lookup: DataFrame) -> DataFrame:
    """The aggregate each accepted run would produce alone on empty tables, keyed by ``capture_id``.

    A plan that writes no tables. Runs are independent, so all of them are
    computed in one job: the feed cut per run, staging per (run, review id) keeping the earliest day then
    feed order, and the aggregate grouped by run as well.
    """
    kept = feedcut.kept_records(pages, runs)
    order = (F.col("partition_date").asc_nulls_last(), F.col("offset").asc(), F.col("pos").asc())
    staged = dedupe_earliest(kept, key=("capture_id", "review_id"), order=order)
    return review_aggregate(mart_inputs(staged, carry=("capture_id",)), lookup, extra_keys=("capture_id",))


def run_once(store: TableStore, records: DataFrame, lookup: DataFrame, run, landing: str) -> bool:
    """One accepted run: land its window, reload raw days, update the models, check and export.

    Returns whether the quality gate passed (and the export was replaced).
    """
    window = Window(run.window_start, run.window_end)
    one = feedcut.cut_feed_at_window(
        records.where(F.col("capture_id") == F.lit(run.capture_id)),
        store.spark.createDataFrame([run], "capture_id long, requested_at timestamp_ntz, window_start date, window_end date"),
    )
    days = store.spark.createDataFrame([(d,) for d in _days(window)], "partition_date date")
    write_landing(json_arrays(one, days), landing)
    landed = read_landing(store.spark, landing).where(F.col("partition_date").between(F.lit(window.start), F.lit(window.end)))
    stamped = landed.withColumn("loaded_at", F.lit(run.requested_at).cast("timestamp_ntz"))
    store.reload_date_range(RAW, stamped.select("file_name", "partition_date", "json_extract", "loaded_at"), window.start, window.end)
    mart = builds.window_build(store, store.read(RAW), lookup, window)
    gate = quality_gate({name: store.read(name) for name in MODEL_TABLES})
    passed = gate.agg(F.min(F.col("gate_passed").cast("int"))).first()[0] == 1
    serving.export_extract(store, store.read(MART), EXTRACT, run.requested_at.date(), passed)
    return passed and mart is not None


def _days(window: Window) -> list[dt.date]:
    from reviewflow.plans.store import window_days

    return window_days(window.start, window.end)


def build_runs(store: TableStore, pages: DataFrame, runs: DataFrame, lookup: DataFrame, landing: str | None = None) -> DataFrame:
    """Take all accepted runs at once through all steps, each as if alone; returns their aggregates.

    A run's folder in the landing, its raw files, its rows of the models, its checks and its extract are
    told apart by ``capture_id``. A window run reads only what it has just landed, so no run needs
    another's tables, and the number of jobs doesn't grow with the number of runs.
    """
    landing, windows = landing or f"{store.location}/landing", accepted_windows(runs)
    days = window_day_rows(windows).withColumnRenamed("day", "partition_date")
    write_landing(json_arrays(feedcut.kept_records(pages, runs), days, keys=RUN_DAY), landing, RUN_DAY)
    landed = read_landing(store.spark, landing, by_run=True).join(windows.select("capture_id", F.col("requested_at").alias("loaded_at")), "capture_id")
    raw = store.overwrite(RUN_RAW, landed.select("capture_id", "file_name", "partition_date", "json_extract", "loaded_at"))
    staged = dedupe_earliest(review_elements(raw, keep=("capture_id", "partition_date", "file_name")), ("capture_id", "review_id"))
    tables = {STAGING: store.overwrite(of_runs(STAGING), staged.withColumn("pos", F.col("pos").cast("int")))}
    typed = {name: project(tables[STAGING], RUN) for name, project in TYPED.items()}
    marts = review_aggregate(mart_inputs(tables[STAGING], carry=RUN), lookup, extra_keys=RUN)
    written = store.overwrite_all({of_runs(name): rows for name, rows in (typed | {MART: marts}).items()}, in_place=[of_runs(name) for name in TYPED])
    tables |= {name: written[of_runs(name)] for name in (*typed, MART)}
    checks = store.overwrite(RUN_CHECKS, quality_gate(tables, by=RUN), partition_by=None)
    passed = windows.join(checks.where("not gate_passed"), "capture_id", "left_anti").select("capture_id", "requested_at")
    rows = filter_trailing_days(tables[MART].join(passed, "capture_id"), F.to_date("requested_at"), serving.EXPORT_DAYS)
    store.publish(of_runs(EXTRACT), rows.select(*tables[MART].columns))
    return tables[MART]


def run_history(store: TableStore, pages: DataFrame, runs: DataFrame, lookup: DataFrame, landing: str | None = None) -> DataFrame:
    """Run every fetch run in request order, all tables carried from run to run; returns the aggregate.

    All runs are built at once, and the tables then get what the runs leave behind in that order: a day's raw files
    and aggregate are those of its last run, a staged review those of the last run that had it on that day.
    Rejected requests are recorded in a table instead of being run.
    """
    store.overwrite("rejected_requests", rejected_requests(runs), partition_by=None)
    marts = build_runs(store, pages, runs, lookup, landing)
    windows = accepted_windows(runs)
    store.overwrite(RAW, of_last_runs(store.read(RUN_RAW), runs))
    order = (F.col("requested_at").desc(), F.col("capture_id").desc())
    staged = store.read(of_runs(STAGING)).join(windows.select("capture_id", "requested_at"), "capture_id")
    staged = store.overwrite(STAGING, dedupe_earliest(staged, STAGING_KEY, order).drop("capture_id", "requested_at"))
    tables = {name: project(staged) for name, project in TYPED.items()}
    mart = store.overwrite_all(tables | {MART: of_last_runs(marts, runs)}, in_place=TYPED)[MART]
    store.overwrite(CHECKS, quality_gate({name: store.read(name) for name in MODEL_TABLES}), partition_by=None)
    export_last_passed(store, marts, runs)
    return mart


def of_last_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Of each day the rows of the last run that loaded it."""
    winners = landing_winners(runs).withColumnRenamed("day", "partition_date")
    return rows.join(winners, list(RUN_DAY), "left_semi").drop("capture_id")


def export_last_passed(store: TableStore, marts: DataFrame, runs: DataFrame) -> DataFrame | None:
    """Publish the aggregate as it was after the last run whose checks passed; later runs left that extract as it was.

    Staged reviews are replaced but never removed, so once a run has failed, the checks of all later ones fail too.
    """
    place = F.struct("requested_at", "capture_id")
    failed = store.read(RUN_CHECKS).where("not gate_passed")
    first_failed = accepted_windows(runs).join(failed, "capture_id", "left_semi").agg(F.min(place).alias("failed"))
    passed = runs.crossJoin(first_failed).where(F.col("failed").isNull() | (place < F.col("failed"))).select(runs.columns)
    last = accepted_windows(passed).agg(F.max("requested_at")).first()[0]
    return None if last is None else serving.export_extract(store, of_last_runs(marts, passed), EXTRACT, last.date(), True)


def run_each_alone(results: TableStore, new_store: Callable[[], TableStore], pages: DataFrame, runs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Take every accepted run through all its steps on empty tables of its own.

    For a few runs whose tables are to be kept apart; ``build_runs`` takes any number at once.
    ``new_store`` gives each run its store, which keeps the run's landing
    folder, tables and extract. Returns the aggregates of all runs, keyed by
    ``capture_id``, from a table in ``results``.
    """
    records = page_records(pages)
    none = review_aggregate(mart_inputs(records.limit(0)), lookup)
    marts = results.overwrite(RUN_MARTS, none.select(F.lit(0).cast("bigint").alias("capture_id"), "*"), partition_by=None)
    for run in accepted_windows(runs).orderBy("requested_at", "capture_id").collect():
        store = new_store()
        run_once(store, records, lookup, run, f"{store.location}/landing")
        mart = store.read(MART).select(F.lit(run.capture_id).cast("bigint").alias("capture_id"), "*")
        marts = results.append(RUN_MARTS, mart, partition_by=None)
    return marts

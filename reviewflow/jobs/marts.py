"""Jobs that build the daily aggregate, maintain it incrementally, check it, publish it and query it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.jobs import common
from reviewflow.operators import breaks, reports, trends
from reviewflow.operators.entities import mart_inputs
from reviewflow.operators.mart import keyed_join_totals, review_aggregate
from reviewflow.operators.quality import quality_gate as run_quality_gate
from reviewflow.operators.staging import replay_daily, stage_mart_inputs, stage_reviews
from reviewflow.plans import builds, nightly, runs, serving
from reviewflow.plans.builds import MART, REVIEWS, STAGING, TYPED, USERS, VENUES, Window
from reviewflow.plans.store import TableStore

CHECKS = "quality_checks"


def full_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate of all raw history as a plan (no tables written)."""
    return review_aggregate(stage_mart_inputs(common.raw(spark, folder)), common.lookup(spark, folder))


def review_aggregate_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: build staging, the typed tables and the aggregate from all raw history."""
    store = common.new_store(spark, "full_build")
    return builds.full_build(store, common.raw(spark, folder), common.lookup(spark, folder))


def review_aggregate_window(spark: SparkSession, folder: str, start: str = common.DEFAULT_WINDOW[0],
                            end: str = common.DEFAULT_WINDOW[1]) -> DataFrame:
    """One incremental run of a window on empty tables; returns the aggregate's window days."""
    store = common.new_store(spark, "window_build")
    return builds.window_build(store, common.raw(spark, folder), common.lookup(spark, folder), Window(start, end))


def reload_mart_window(spark: SparkSession, folder: str, start: str = common.DEFAULT_WINDOW[0],
                       end: str = common.DEFAULT_WINDOW[1]) -> DataFrame:
    """Full build, then an incremental run of a window replacing the window's days."""
    store = common.new_store(spark, "reload_mart")
    raw, lookup = common.raw(spark, folder), common.lookup(spark, folder)
    builds.full_build(store, raw, lookup)
    builds.window_build(store, raw, lookup, Window(start, end))
    return store.read(MART)


def resume_interrupted_window(spark: SparkSession, folder: str, start: str = common.DEFAULT_WINDOW[0],
                              end: str = common.DEFAULT_WINDOW[1], done: tuple[str, ...] = (STAGING, REVIEWS)) -> DataFrame:
    """Full build; a window run that stops once the tables in ``done`` are loaded; then the whole window again."""
    store = common.new_store(spark, "resume")
    raw, lookup = common.raw(spark, folder), common.lookup(spark, folder)
    builds.full_build(store, raw, lookup)
    builds.window_build(store, raw, lookup, Window(start, end), only=done)
    builds.window_build(store, raw, lookup, Window(start, end))
    return store.read(MART)


def mart_by_reference_joins(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how the stored tables join up by ids alone and with the day, when days were loaded one by one."""
    store = common.new_store(spark, "keyed_joins")
    staged = store.overwrite(STAGING, replay_daily(common.raw(spark, folder)))
    reviews, venues, users = (store.overwrite(name, TYPED[name](staged)) for name in (REVIEWS, VENUES, USERS))
    lookup = common.lookup(spark, folder)
    facts = reviews.groupBy("partition_date").agg(F.count(F.lit(1)).alias("fact_rows"))
    by_ids = keyed_join_totals(reviews, venues, users, lookup, "reference")
    dated = keyed_join_totals(reviews, venues, users, lookup, "dated", extra=("partition_date",))
    return facts.join(by_ids, "partition_date").join(dated, "partition_date")


def mart_append_increment(spark: SparkSession, folder: str, start: str = common.DEFAULT_WINDOW[0],
                          end: str = common.DEFAULT_WINDOW[1]) -> DataFrame:
    """The keyless append mode: two runs of one window append their rows twice."""
    store = common.new_store(spark, "append_mart")
    raw, lookup = common.raw(spark, folder), common.lookup(spark, folder)
    builds.append_increment(store, raw, lookup, Window(start, end))
    return builds.append_increment(store, raw, lookup, Window(start, end))


def _checked_build(store: TableStore, spark: SparkSession, folder: str, as_of: str) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Full build, the checks, and the export if all pass: the aggregate, the checks and what is published."""
    mart = builds.full_build(store, common.raw(spark, folder), common.lookup(spark, folder))
    gate = store.overwrite(CHECKS, run_quality_gate({name: store.read(name) for name in builds.MODEL_TABLES}), partition_by=None)
    passed = gate.where("not gate_passed").isEmpty()
    return mart, gate, serving.export_extract(store, mart, runs.EXTRACT, as_of, passed)


def quality_gate(spark: SparkSession, folder: str, as_of: str = common.DEFAULT_AS_OF) -> DataFrame:
    """Full build, then the not-null checks over the five tables; the extract is published only if all pass."""
    return _checked_build(common.new_store(spark, "quality_gate"), spark, folder, as_of)[1]


def serving_extract_export(spark: SparkSession, folder: str, as_of: str = common.DEFAULT_AS_OF) -> DataFrame:
    """Full build, quality gate, then publish the trailing 181 days before ``as_of``.

    Returns the published extract, or the extract's rows that would have
    been published when the gate failed and nothing was replaced.
    """
    mart, _, published = _checked_build(common.new_store(spark, "serving"), spark, folder, as_of)
    return published if published is not None else trends.filter_trailing_days(mart, as_of, serving.EXPORT_DAYS)


def mart_totals_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, staged reviews against the aggregate's summed counts."""
    staged = stage_reviews(common.raw(spark, folder))
    mart = review_aggregate(mart_inputs(staged), common.lookup(spark, folder))
    return reports.mart_totals_reconcile(staged, mart)


def average_score_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and average score per region."""
    return trends.average_score(full_mart(spark, folder), ["region_name"])


def trend_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily series of count, total and average score."""
    return trends.trend_by_period(full_mart(spark, folder), "day")


def trend_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly series (weeks start on Monday)."""
    return trends.trend_by_period(full_mart(spark, folder), "week")


def trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series."""
    return trends.trend_by_period(full_mart(spark, folder), "month")


def trend_split_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """One weekly series per region name."""
    return trends.trend_split_by(full_mart(spark, folder), "week", "region_name")


def trend_split_by_user_type(spark: SparkSession, folder: str) -> DataFrame:
    """One monthly series per user type as recorded."""
    return trends.trend_split_by(full_mart(spark, folder), "month", "user_type")


def dashboard_all_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every trend line of the dashboard in one table."""
    return trends.all_series(full_mart(spark, folder))


def region_score_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of weeks in which a region's average score kept its level."""
    return breaks.score_breaks(trend_split_by_region(spark, folder))


def nightly_catch_up_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Catch up on all nights on which files arrived; returns how each night changed the days it reloaded."""
    store = common.new_store(spark, "nightly")
    log = nightly.catch_up(store, common.raw(spark, folder), common.lookup(spark, folder))
    return log.select("loaded_on", "partition_date", "review_count", "review_score_total", "count_change")


def mart_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every change to the aggregate's figures, night by night."""
    return nightly.follow_mart(common.new_store(spark, "change_log"), common.raw(spark, folder), common.lookup(spark, folder))


def filter_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rows of US or GB venues at price level 2 or unknown."""
    selections = {"country_code": ["US", "GB"], "price_level": ["2", None]}
    return trends.filter_dimensions(full_mart(spark, folder), selections)


def trend_metric_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard query: US venues at price levels 1 and 2, monthly, split by division."""
    filters = {"country_code": ["US"], "price_level": ["1", "2"]}
    return trends.trend_metric(full_mart(spark, folder), "month", split_by="division_name", filters=filters)


def trailing_weekly_trend(spark: SparkSession, folder: str, as_of: str = common.DEFAULT_AS_OF) -> DataFrame:
    """Weekly trend over the published trailing extract."""
    extract = trends.filter_trailing_days(full_mart(spark, folder), as_of, serving.EXPORT_DAYS)
    return trends.trend_by_period(extract, "week")


def single_run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted fetch run alone through all steps on empty tables, from feed pages to the export; returns their aggregates."""
    store = common.new_store(spark, "single_runs")
    return runs.build_runs(store, common.pages(spark, folder), common.runs(spark, folder), common.lookup(spark, folder))


def daily_run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetch run in request order through all steps, carrying tables between runs; returns the final aggregate."""
    store = common.new_store(spark, "daily_runs")
    return runs.run_history(store, common.pages(spark, folder), common.runs(spark, folder), common.lookup(spark, folder))

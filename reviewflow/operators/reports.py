"""Monitoring reports over the raw load table and the staged models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.dates import as_date, leading_day, path_date, period_start
from reviewflow.functions.geo import normalize_country
from reviewflow.functions.json import json_boolean, json_number, json_text, parse_array
from reviewflow.operators.entities import mart_inputs, project_venues
from reviewflow.operators.mart import join_state_regions
from reviewflow.operators.staging import dedupe_earliest
from reviewflow.sources.raw import LOAD_KEY, distinct_loads, latest_loads, review_elements


def load_copies(raw: DataFrame) -> DataFrame:
    """One row per load with ``copies`` (identical rows) and its parsed ``body``."""
    grouped = raw.groupBy(*LOAD_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first("partition_date").alias("partition_date"), F.first("json_extract").alias("json_extract")
    )
    return grouped.withColumn("body", parse_array("json_extract"))


def raw_day_profile(raw: DataFrame) -> DataFrame:
    """Per raw day: rows, loads, files, unreadable loads, and elements, ids and empty files of latest loads."""
    loads = load_copies(raw).withColumn(
        "is_latest", F.col("loaded_at") == F.max("loaded_at").over(Window.partitionBy("file_name"))
    )
    latest_ok = F.col("is_latest") & F.col("body").isNotNull()
    per_day = loads.groupBy("partition_date").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct("file_name").alias("files"),
        F.count_if(F.col("body").isNull()).alias("bad_bodies"),
        F.sum(F.when(latest_ok, F.size("body")).otherwise(0)).cast("long").alias("reviews"),
        F.count_if(latest_ok & (F.size("body") == 0)).alias("empty_files"),
    )
    ids = (
        review_elements(latest_loads(distinct_loads(raw)))
        .groupBy("partition_date")
        .agg(F.count_distinct("review_id").alias("distinct_ids"))
        .withColumnRenamed("partition_date", "_day")
    )
    joined = per_day.join(ids, per_day["partition_date"].eqNullSafe(ids["_day"]), "left")
    return joined.select(
        "partition_date", "rows", "loads", "files", "bad_bodies", "reviews",
        F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"), "empty_files",
    )


def validate_raw_files(raw: DataFrame) -> DataFrame:
    """Loads with problems: unreadable body, no day, path date mismatch, repeated, superseded."""
    loads = load_copies(raw)
    day, from_path = F.col("partition_date"), path_date(F.col("file_name"))
    newest = F.max("loaded_at").over(Window.partitionBy("file_name"))
    problems = F.array(
        F.when(F.col("body").isNull(), F.lit("bad_json")),
        F.when(day.isNull(), F.lit("no_day")),
        F.when(day.isNotNull() & (from_path.isNull() | (from_path != day)), F.lit("path_mismatch")),
        F.when(F.col("copies") > 1, F.lit("loaded_twice")),
        F.when(F.col("loaded_at") < newest, F.lit("superseded")),
    )
    found = loads.select("file_name", "loaded_at", F.filter(problems, lambda p: p.isNotNull()).alias("problems"), F.col("copies").cast("long"))
    return found.where(F.size("problems") > 0)


def _latest_dated_elements(raw: DataFrame) -> DataFrame:
    loads = latest_loads(raw).where(F.col("partition_date").isNotNull())
    return review_elements(loads)


def cross_day_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids found on two or more raw days (latest loads), with those days."""
    elements = _latest_dated_elements(raw).where(F.col("review_id").isNotNull())
    return (
        elements.groupBy("review_id")
        .agg(
            F.min("partition_date").alias("first_day"),
            F.sort_array(F.collect_set("partition_date")).alias("days"),
            F.count(F.lit(1)).alias("occurrences"),
        )
        .where(F.size("days") >= 2)
        .select("review_id", "first_day", "days", "occurrences")
    )


def late_dated_reviews(raw: DataFrame) -> DataFrame:
    """Elements whose own date falls on another day than the raw day they were landed under."""
    elements = _latest_dated_elements(raw)
    review_day = leading_day(json_text("document", "$.date"))
    return (
        elements.withColumn("review_day", review_day)
        .where(F.col("review_day").isNotNull() & (F.col("review_day") != F.col("partition_date")))
        .select(
            "partition_date", "file_name", F.col("pos").cast("int").alias("pos"), "review_id", "review_day",
            F.datediff("partition_date", "review_day").cast("int").alias("day_gap"),
        )
    )


def reload_changes_by_file(raw: DataFrame) -> DataFrame:
    """Per file loaded twice or more: reviews removed, added or changed between its last two loads."""
    loads = distinct_loads(raw)
    by_file = Window.partitionBy("file_name")
    ranked = loads.withColumn("_load_order", F.row_number().over(by_file.orderBy(F.col("loaded_at").desc()))).withColumn(
        "_loads", F.count(F.lit(1)).over(by_file)
    )
    pair = ranked.where((F.col("_load_order") <= 2) & (F.col("_loads") >= 2))
    latest_day = pair.where("_load_order = 1").select("file_name", F.col("partition_date").alias("latest_day"))
    elements = review_elements(pair, keep=("file_name", "_load_order")).where(F.col("review_id").isNotNull())
    first = dedupe_earliest(elements, key=("file_name", "_load_order", "review_id"), order=(F.col("pos").asc(),)).select(
        "file_name", "_load_order", "review_id", F.to_json("document").alias("doc")
    )
    new = first.where("_load_order = 1").select("file_name", "review_id", F.col("doc").alias("new_doc"))
    old = first.where("_load_order = 2").select("file_name", "review_id", F.col("doc").alias("old_doc"))
    both = new.join(old, ["file_name", "review_id"], "full")
    change = (
        F.when(F.col("old_doc").isNull(), "added")
        .when(F.col("new_doc").isNull(), "removed")
        .when(F.col("old_doc") != F.col("new_doc"), "changed")
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .join(latest_day, "file_name")
        .select("file_name", "review_id", "change", F.col("latest_day").alias("partition_date"))
    )


def days_to_reload_since(raw: DataFrame, since) -> DataFrame:
    """Raw days with any load after ``since``, which the next incremental run must reload."""
    since = F.lit(str(since)).cast("timestamp_ntz")
    recent = raw.where((F.col("loaded_at") > since) & F.col("partition_date").isNotNull())
    return recent.groupBy("partition_date").agg(
        F.count_distinct("file_name", "loaded_at").alias("new_loads"),
        F.min("loaded_at").alias("first_load"),
        F.max("loaded_at").alias("last_load"),
    ).select(
        "partition_date", "new_loads", "first_load", "last_load",
        F.datediff(F.to_date("last_load"), "partition_date").cast("int").alias("days_late"),
    )


def flagged_reviews_counted(staging: DataFrame, doc: str = "document") -> DataFrame:
    """Per day, staged reviews that are deleted or by banned or deleted users (all still counted)."""
    deleted = F.coalesce(json_boolean(doc, "$.deleted"), F.lit(False))
    banned = F.coalesce(json_boolean(doc, "$.user.banned"), F.lit(False))
    gone = F.coalesce(json_boolean(doc, "$.user.deleted"), F.lit(False))
    return staging.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(deleted).alias("deleted_reviews"),
        F.count_if(banned).alias("banned_users"),
        F.count_if(gone).alias("deleted_users"),
        F.count_if(deleted | banned | gone).alias("any_flag"),
    )


def unscored_reviews_by_day(staging: DataFrame, doc: str = "document") -> DataFrame:
    """Per day: reviews, unscored ones, the total, and the average with and without unscored reviews."""
    score = json_number(doc, "$.score")
    counted = staging.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(score.isNull()).alias("unscored"), F.sum(score).alias("score_total")
    )
    return counted.select(
        "partition_date", "reviews", "unscored", "score_total",
        F.try_divide("score_total", "reviews").alias("average_all"),
        F.try_divide(F.col("score_total"), F.col("reviews") - F.col("unscored")).alias("average_scored"),
    )


DRIFT_COLUMNS = ("venue_name", "city_name", "country_code", "state_code", "price_level")


def venue_attribute_drift(staging: DataFrame) -> DataFrame:
    """Venue ids whose embedded attributes differ between the reviews that mention them."""
    venues = project_venues(staging).where(F.col("venue_id").isNotNull())
    stats = venues.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct(F.struct(*DRIFT_COLUMNS)).alias("variants"),
        *[F.count_distinct(F.struct(c)).alias(f"_{c}") for c in DRIFT_COLUMNS],
    )
    drifting = F.filter(F.array(*[F.when(F.col(f"_{c}") > 1, F.lit(c)) for c in DRIFT_COLUMNS]), lambda c: c.isNotNull())
    return stats.select("venue_id", "reviews", "variants", drifting.alias("drifting")).where(F.size("drifting") > 0)


def country_alias_report(staging: DataFrame) -> DataFrame:
    """How each raw venue country value maps to the aggregate's code, with its reviews."""
    inputs = mart_inputs(staging)
    code = normalize_country(F.col("country_raw"))
    return inputs.groupBy("country_raw").agg(F.count(F.lit(1)).alias("reviews")).select(
        "country_raw", code.alias("country_code"), "reviews", (~F.col("country_raw").eqNullSafe(code)).alias("changed")
    )


def unmatched_state_codes(staging: DataFrame, lookup: DataFrame) -> DataFrame:
    """(country, state) pairs whose state code finds no lookup row or several, with their reviews."""
    venues = project_venues(staging).where(F.col("venue_id").isNotNull() & F.col("review_id").isNotNull())
    pairs = venues.groupBy(normalize_country(F.col("country_code")).alias("country_code"), "state_code").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    matches = lookup.groupBy(F.col("state_code").alias("_code")).agg(F.count(F.lit(1)).alias("lookup_matches"))
    joined = pairs.join(matches, pairs["state_code"] == matches["_code"], "left")
    out = joined.select("country_code", "state_code", F.coalesce("lookup_matches", F.lit(0)).cast("long").alias("lookup_matches"), "reviews")
    return out.where(F.col("lookup_matches") != 1)


def venue_regions(staging: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each staged review's venue state with the names the lookup gives it."""
    venues = project_venues(staging).select("review_id", "state_code")
    return join_state_regions(venues, lookup).select("review_id", "state_code", "state_name", "region_name", "division_name")


def approx_unique_reviews_by_week(raw: DataFrame, lookup: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct review ids per (week, region) from a HyperLogLog sketch."""
    elements = _latest_dated_elements(raw).where(F.col("review_id").isNotNull())
    located = elements.select(
        period_start(F.col("partition_date"), "week").alias("period"),
        "review_id",
        json_text("document", "$.venue.state").alias("state_code"),
    )
    regions = join_state_regions(located, lookup)
    return regions.groupBy("period", "region_name").agg(
        F.approx_count_distinct("review_id", relative_error).cast("double").alias("approx_reviews")
    )


def mart_totals_reconcile(staging: DataFrame, mart: DataFrame) -> DataFrame:
    """Per day, staged rows against the aggregate's summed count; a positive difference is lookup fan-out."""
    staged = staging.groupBy("partition_date").agg(F.count(F.lit(1)).alias("staged_reviews"), F.lit(0).cast("long").alias("mart_reviews"))
    marted = mart.groupBy("partition_date").agg(F.lit(0).cast("long").alias("staged_reviews"), F.sum("review_count").cast("long").alias("mart_reviews"))
    both = staged.unionByName(marted).groupBy("partition_date").agg(
        F.sum("staged_reviews").cast("long").alias("staged_reviews"), F.sum("mart_reviews").cast("long").alias("mart_reviews")
    )
    diff = F.col("mart_reviews") - F.col("staged_reviews")
    return both.select("partition_date", "staged_reviews", "mart_reviews", diff.alias("difference"), (diff == 0).alias("balanced"))

"""Jobs that build or inspect the staging table and the typed review, user and venue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.jobs import common
from reviewflow.operators import audience, entities, fair_scores, history, quality, reports, same_venues
from reviewflow.operators.staging import replay_daily, stage_reviews, with_review_json
from reviewflow.plans.builds import REVIEWS, STAGING, TYPED, USERS, VENUES
from reviewflow.plans.erasure import erase_accounts
from reviewflow.sources.lookup import repeated_state_codes

SKETCHES = "reviewer_sketches"
STAGED_KEY_COLUMNS = ("partition_date", "review_id", "file_name", "pos")


def stage_reviews_full_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write staging from all raw history, one row per review id from its earliest day."""
    store = common.new_store(spark, "staging_full")
    return with_review_json(store.overwrite(STAGING, stage_reviews(common.raw(spark, folder))))


def stage_reviews_window(spark: SparkSession, folder: str, start: str = common.DEFAULT_WINDOW[0],
                         end: str = common.DEFAULT_WINDOW[1]) -> DataFrame:
    """Stage one load window into an empty staging table by upsert."""
    store = common.new_store(spark, "staging_window")
    staged = store.upsert_by_key(STAGING, stage_reviews(common.raw(spark, folder), start, end))
    return with_review_json(staged)


def upsert_staging_by_key(spark: SparkSession, folder: str, start: str = common.DEFAULT_WINDOW[0],
                          end: str = common.DEFAULT_WINDOW[1]) -> DataFrame:
    """Build staging in full, then upsert one window's staged rows into it."""
    raw = common.raw(spark, folder)
    store = common.new_store(spark, "staging_upsert")
    store.overwrite(STAGING, stage_reviews(raw))
    merged = store.upsert_by_key(STAGING, stage_reviews(raw, start, end))
    return merged.select(*STAGED_KEY_COLUMNS)


def replay_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load every raw day as its own window into an empty staging table."""
    store = common.new_store(spark, "staging_replay")
    return store.upsert_by_key(STAGING, replay_daily(common.raw(spark, folder))).select(*STAGED_KEY_COLUMNS)


def full_vs_incremental_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Staged keys present in only one of a full build and a day-by-day replay."""
    raw = common.raw(spark, folder)
    full = stage_reviews(raw).select("partition_date", "review_id", F.lit(1).alias("a"), F.lit(0).alias("b"))
    replay = replay_daily(raw).select("partition_date", "review_id", F.lit(0).alias("a"), F.lit(1).alias("b"))
    keys = full.unionByName(replay).groupBy("partition_date", "review_id").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    return keys.where("a + b = 1").select("partition_date", "review_id", (F.col("a") == 1).alias("in_full"), (F.col("b") == 1).alias("in_replay"))


def _typed_build(spark: SparkSession, folder: str, name: str) -> DataFrame:
    store = common.new_store(spark, f"{name}_build")
    staged = stage_reviews(common.raw(spark, folder))
    return store.upsert_by_key(name, TYPED[name](staged))


def reviews_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review facts of the full staging build; unconvertible values go to a quarantine table."""
    store = common.new_store(spark, "reviews_build")
    staged = stage_reviews(common.raw(spark, folder))
    store.overwrite("quarantine_casts", quality.cast_failures(staged), partition_by=None)
    return store.upsert_by_key(REVIEWS, entities.project_reviews(staged))


def users_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """The reviewer embedded in each staged review."""
    return _typed_build(spark, folder, USERS)


def venues_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """The venue embedded in each staged review, country still raw."""
    return _typed_build(spark, folder, VENUES)


def cast_failures_report(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values a strict typed build would fail on; written to a quarantine table."""
    store = common.new_store(spark, "cast_checks")
    failures = quality.cast_failures(stage_reviews(common.raw(spark, folder)))
    return store.overwrite("quarantine_casts", failures, partition_by=None)


def typed_rejects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file, the reviews with values that a typed build would reject, to be mended at the source."""
    return quality.typed_rejects_by_file(common.raw(spark, folder))


def staging_null_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files with documents that have no id; all of them together give one staged row."""
    return quality.staging_null_id_report(common.raw(spark, folder))


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite raw files, staging and the users table without personal fields of deleted accounts; returns the users."""
    store = common.new_store(spark, "erasure")
    return erase_accounts(store, common.raw(spark, folder))


def venue_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Every venue's average score, and those by each type of user."""
    return audience.venue_scorecard(common.raw(spark, folder))


def fair_venue_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every venue's score, corrected for how harsh or generous its reviewers are."""
    return fair_scores.fair_venue_scores(fair_scores.scored_pairs(common.raw(spark, folder)))


def reviewer_retention_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users who first reviewed in a month review again in later months."""
    return audience.reviewer_retention_by_month(common.raw(spark, folder))


def venue_as_of_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every review's venue, its missing place and price level filled from what was known when it was written."""
    return history.venue_as_of_review(history.venue_sightings(common.raw(spark, folder)))


def venue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which name, address, place and price level each venue showed, from when until when."""
    return history.venue_history(history.venue_sightings(common.raw(spark, folder)))


def same_venue_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Venues listed under several ids."""
    return same_venues.same_venue_groups(history.venue_sightings(common.raw(spark, folder)))


def active_reviewers_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """How many users reviewed in ranges of 1 to 365 days, from stored summaries of each day."""
    store = common.new_store(spark, "active_reviewers")
    sketches = store.replace_days(SKETCHES, audience.reviewer_sketches(common.raw(spark, folder)), [])
    return audience.active_reviewers(sketches)


def documented_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged reviews outside the documented score, user type and country domains."""
    return quality.documented_domain_violations(stage_reviews(common.raw(spark, folder)))


def check_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The row-count test on the review score column at three thresholds."""
    reviews = entities.project_reviews(stage_reviews(common.raw(spark, folder)))
    return quality.check_row_count(reviews, "review_score", (0, 1000, 1000000))


def flagged_reviews_counted(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, counted reviews that are deleted or by banned or deleted users."""
    return reports.flagged_reviews_counted(stage_reviews(common.raw(spark, folder)))


def unscored_reviews_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, reviews without a usable score and the two averages."""
    return reports.unscored_reviews_by_day(stage_reviews(common.raw(spark, folder)))


def venue_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Venue ids whose attributes differ between reviews."""
    return reports.venue_attribute_drift(stage_reviews(common.raw(spark, folder)))


def country_alias_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw venue country values and the codes the aggregate maps them to."""
    return reports.country_alias_report(stage_reviews(common.raw(spark, folder)))


def unmatched_state_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Venue state codes with no lookup row or several."""
    return reports.unmatched_state_codes(stage_reviews(common.raw(spark, folder)), common.lookup(spark, folder))


def join_state_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Venue rows with the state names the lookup gives their code."""
    return reports.venue_regions(stage_reviews(common.raw(spark, folder)), common.lookup(spark, folder))


def approx_unique_reviews_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct review ids per week and region."""
    return reports.approx_unique_reviews_by_week(common.raw(spark, folder), common.lookup(spark, folder))


def _keyed_partner_matches(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    staged = replay_daily(common.raw(spark, folder))
    reviews = entities.project_reviews(staged).select("partition_date", "review_id", f"{entity}_id")
    project = entities.project_users if entity == "user" else entities.project_venues
    keys = [f"{entity}_id", "review_id"]
    partners = project(staged).groupBy(*keys).agg(F.count(F.lit(1)).alias("matches"))
    joined = reviews.join(partners, keys, "left")
    return joined.select("partition_date", "review_id", f"{entity}_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))


def user_matches_ignoring_day(spark: SparkSession, folder: str) -> DataFrame:
    """User rows each review meets when days load separately and the join ignores the day."""
    return _keyed_partner_matches(spark, folder, "user")


def venue_matches_ignoring_day(spark: SparkSession, folder: str) -> DataFrame:
    """Venue rows each review meets when days load separately and the join ignores the day."""
    return _keyed_partner_matches(spark, folder, "venue")


def state_lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """The state lookup verbatim; codes on several rows are written to a report table."""
    lookup = common.lookup(spark, folder)
    store = common.new_store(spark, "lookup")
    store.overwrite("repeated_state_codes", repeated_state_codes(lookup), partition_by=None)
    return lookup

"""Who reviews what: venue scores by type of user, how long reviewers stay, and how many are active."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.json import json_number, json_text
from reviewflow.operators.quality import USER_TYPES
from reviewflow.operators.staging import COPY_ORDER, stage_fields

VENUE_NAMES = {"venue_name": "$.venue.name", "city_name": "$.venue.city", "state_code": "$.venue.state"}


def venue_scorecard(raw: DataFrame) -> DataFrame:
    """One row per venue: its names as last reviewed, and count and average score over all reviews and by type of user.

    Unscored reviews count in the divisor; an average is null when no review is scored.
    """
    reviews = stage_fields(
        raw,
        lambda elements: elements.select(
            *COPY_ORDER,
            json_text("document", "$.venue.id").alias("venue_id"),
            *[json_text("document", path).alias(name) for name, path in VENUE_NAMES.items()],
            F.when(json_text("document", "$.user.id").isNotNull(), json_text("document", "$.user.type")).alias("user_type"),
            json_number("document", "$.score").alias("score"),
        ),
    ).where("review_id is not null and venue_id is not null")
    by_type = []
    for user_type in reversed(USER_TYPES):
        label, of_type = user_type.lower(), F.col("user_type") == user_type
        count = F.count_if(of_type)
        by_type += [count.alias(f"{label}_count"), F.try_divide(F.sum(F.when(of_type, F.col("score"))), count).alias(f"{label}_average")]
    last = F.max_by(F.struct(*VENUE_NAMES), F.struct("partition_date", "review_id")).alias("last")
    scored = reviews.groupBy("venue_id").agg(
        last, F.count(F.lit(1)).alias("review_count"), (F.sum("score") / F.count(F.lit(1))).alias("average_score"), *by_type
    )
    return scored.select("venue_id", "last.*", *scored.columns[2:])


def reviewer_retention_by_month(raw: DataFrame) -> DataFrame:
    """Per month of first reviews and months since: users of that cohort, how many reviewed then, and their share."""
    reviews = stage_fields(raw, lambda elements: elements.select(*COPY_ORDER, json_text("document", "$.user.id").alias("user_id")))
    month = F.trunc("partition_date", "month").alias("month")
    active = reviews.where("partition_date is not null and user_id is not null").select("user_id", month).distinct()
    since = F.months_between("month", "cohort_month").cast("int").alias("months_after")
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    counted = cohorts.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone is active in the month of their first review.
    users = F.max(F.when(F.col("months_after") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_users", users).select(
        "cohort_month", "months_after", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )


RANGE_DAYS = (1, 7, 28, 91, 365)
# Sketches of 2 ** 14 registers: estimates lie within about 1% of the exact number.
SKETCH_SIZE = 14


def reviewer_sketches(raw: DataFrame) -> DataFrame:
    """``partition_date, sketch``: a small summary of who reviewed on each day, of bounded size however many did."""
    reviews = stage_fields(raw, lambda elements: elements.select(*COPY_ORDER, json_text("document", "$.user.id").alias("user_id")))
    known = reviews.where("partition_date is not null and user_id is not null")
    return known.groupBy("partition_date").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("sketch"))


def shorter_ranges(days: int, ranges: Sequence[int]) -> list[tuple[int, int]]:
    """A range of days as shorter ones: how long each is, and how many days before the range's end it ends."""
    parts, back = [], 0
    while back < days:
        parts.append((max(r for r in ranges if r < days and r <= days - back), back))
        back += parts[-1][0]
    return parts


def active_reviewers(sketches: DataFrame, ranges: Sequence[int] = RANGE_DAYS) -> DataFrame:
    """``range_end, range_days, active_users``: estimated different users in the days that end with each day of reviews.

    Sketches merge without counting anyone twice. A long range is merged from the next shorter ones, so a year
    takes a few merges a day, and no review is read. ``ranges`` begins with 1.
    """
    merged = {1: sketches.select(F.col("partition_date").alias("range_end"), "sketch")}
    for days in ranges[1:]:
        pieces = None
        for length in {length for length, _ in shorter_ranges(days, list(merged))}:
            ends = F.array(*[F.date_add("range_end", back) for size, back in shorter_ranges(days, list(merged)) if size == length])
            piece = merged[length].select(F.explode(ends).alias("range_end"), "sketch")
            pieces = piece if pieces is None else pieces.union(piece)
        merged[days] = pieces.groupBy("range_end").agg(F.hll_union_agg("sketch").alias("sketch"))
    ends = sketches.select(F.col("partition_date").alias("range_end"))
    counted = [
        of_days.join(ends, "range_end", "left_semi").select(
            "range_end", F.lit(days).alias("range_days"), F.hll_sketch_estimate("sketch").cast("double").alias("active_users")
        )
        for days, of_days in merged.items()
    ]
    return reduce(DataFrame.union, counted)

"""Typed tables extracted from staged documents: reviews, users and venues.

Each holds one row per staged review; users and venues are the person and
place as embedded in that review, never deduplicated by their own id.
Values that do not convert become NULL here; ``operators.quality`` lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.json import json_boolean, json_number, json_text, json_wall_time

KEY = ("partition_date", "review_id")

# (column, path, reader) of the review fact table.
REVIEW_FIELDS = (
    ("review_timestamp", "$.date", "time"),
    ("deleted_review", "$.deleted", "boolean"),
    ("featured_review", "$.featured", "boolean"),
    ("review_message", "$.message", "text"),
    ("review_score", "$.score", "number"),
    ("review_status", "$.status", "text"),
    ("user_id", "$.user.id", "text"),
    ("venue_id", "$.venue.id", "text"),
)

USER_FIELDS = (
    ("user_id", "$.user.id", "text"),
    ("user_type", "$.user.type", "text"),
    ("user_created_at", "$.user.createdAt", "time"),
    ("first_name", "$.user.firstName", "text"),
    ("last_name", "$.user.lastName", "text"),
    ("username", "$.user.username", "text"),
    ("email", "$.user.email", "text"),
    ("apple_id", "$.user.appleId", "text"),
    ("facebook_id", "$.user.facebookId", "text"),
    ("user_admin", "$.user.admin", "boolean"),
    ("user_banned", "$.user.banned", "boolean"),
    ("user_deleted", "$.user.deleted", "boolean"),
)

VENUE_FIELDS = (
    ("venue_id", "$.venue.id", "text"),
    ("venue_name", "$.venue.name", "text"),
    ("address", "$.venue.address1", "text"),
    ("address_more", "$.venue.address2", "text"),
    ("city_name", "$.venue.city", "text"),
    ("country_code", "$.venue.country", "text"),
    ("state_code", "$.venue.state", "text"),
    ("timezone", "$.venue.timeZone", "text"),
    ("price_level", "$.venue.priceLevel", "text"),
    ("venue_zip", "$.venue.zip", "text"),
    ("venue_type", "$.venue.type", "text"),
    ("phone_number", "$.venue.phoneNumber", "text"),
)

READERS = {"text": json_text, "number": json_number, "boolean": json_boolean, "time": json_wall_time}


def _extract(staging: DataFrame, fields, carry: tuple[str, ...] = (), doc: str = "document") -> DataFrame:
    cols = [READERS[reader](doc, path).alias(name) for name, path, reader in fields]
    return staging.select(*carry, *KEY, *cols)


def project_reviews(staging: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The review fact table (10 columns)."""
    return _extract(staging, REVIEW_FIELDS, carry)


def project_users(staging: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The reviewer of every staged review (14 columns)."""
    return _extract(staging, USER_FIELDS, carry)


def project_venues(staging: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The venue of every staged review (14 columns), country still raw."""
    return _extract(staging, VENUE_FIELDS, carry)


def mart_inputs(staging: DataFrame, doc: str = "document", carry: tuple[str, ...] = ()) -> DataFrame:
    """The columns the aggregate reads, straight from staged documents.

    Equal to joining the review table to its venue and user rows on their
    id, the review id and the day: those tables are projections of the same
    staged row, so the join only re-attaches this document's fields, and a
    NULL venue id, user id or review id finds no partner. Reading them here
    saves two fact-sized shuffles.
    """
    has_review = F.col("review_id").isNotNull()
    venue_known = has_review & json_text(doc, "$.venue.id").isNotNull()
    user_known = has_review & json_text(doc, "$.user.id").isNotNull()
    return staging.select(
        *carry,
        "partition_date",
        "review_id",
        F.when(venue_known, json_text(doc, "$.venue.country")).alias("country_raw"),
        F.when(venue_known, json_text(doc, "$.venue.state")).alias("state_code"),
        F.when(venue_known, json_text(doc, "$.venue.city")).alias("city_name"),
        F.when(venue_known, json_text(doc, "$.venue.priceLevel")).alias("price_level"),
        F.when(user_known, json_text(doc, "$.user.type")).alias("user_type"),
        json_number(doc, "$.score").alias("review_score"),
    )

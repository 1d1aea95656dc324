"""Venues that are listed under several ids: same city, same house number, nearly the same name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.operators.components import connected_components


def letters_and_digits(text: Column) -> Column:
    """Lower-case text without blanks, punctuation and marks."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "")


def latest_listing(venues: DataFrame) -> DataFrame:
    """``venue_id, venue_name, address, city_name`` of each id's review of the latest day (ties: the largest review id)."""
    row = F.struct("partition_date", "review_id", "venue_name", "address", "city_name")  # a NULL day sorts first
    return venues.where("venue_id is not null").groupBy("venue_id").agg(F.max(row).alias("row")).select("venue_id", "row.*")


def same_venue_links(listings: DataFrame) -> DataFrame:
    """Pairs of ids whose names are at most a quarter of the longer one apart, in one city at one house number.

    Ids of the same name are linked to the smallest of them first, so only different names are compared.
    """
    keyed = listings.select(
        "venue_id",
        letters_and_digits(F.col("venue_name")).alias("name"),
        letters_and_digits(F.col("city_name")).alias("city"),
        F.regexp_replace("address", r"\P{Nd}", "").alias("number"),
    ).where("name != '' and city != '' and number != ''")
    names = keyed.groupBy("city", "number", "name").agg(F.min("venue_id").alias("first"))
    equal = keyed.join(names, ["city", "number", "name"]).select("venue_id", F.col("first").alias("other"))
    other = names.select("city", "number", F.col("name").alias("other_name"), F.col("first").alias("other"))
    most = F.floor(F.greatest(F.length("name"), F.length("other_name")) / 4)
    pairs = names.join(other, ["city", "number"]).where(F.col("name") < F.col("other_name"))
    close = pairs.where(F.abs(F.length("name") - F.length("other_name")) <= most)
    near = close.where(F.levenshtein("name", "other_name") <= most)
    return near.select(F.col("first").alias("venue_id"), "other").union(equal.where("venue_id != other"))


def same_venue_groups(venues: DataFrame) -> DataFrame:
    """``venue_id``, ``place_id`` (the smallest id of its group) and ``ids`` (how many the group has)."""
    listings = latest_listing(venues)
    groups = connected_components(same_venue_links(listings)).select(F.col("node").alias("venue_id"), "root")
    placed = listings.select("venue_id").join(groups, "venue_id", "left").select("venue_id", F.coalesce("root", "venue_id").alias("place_id"))
    return placed.join(placed.groupBy("place_id").agg(F.count(F.lit(1)).alias("ids")), "place_id").select("venue_id", "place_id", "ids")

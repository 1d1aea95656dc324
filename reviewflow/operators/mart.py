"""The daily review aggregate: count and total score per day, place, price level and user type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.geo import normalize_country

MART_KEYS = (
    "partition_date",
    "country_code",
    "state_code",
    "state_name",
    "region_name",
    "division_name",
    "city_name",
    "price_level",
    "user_type",
)
MART_COLUMNS = MART_KEYS + ("review_count", "review_score_total")
LOOKUP_NAMES = ("state_name", "region_name", "division_name")


def join_state_regions(df: DataFrame, lookup: DataFrame, code: str = "state_code") -> DataFrame:
    """Left join on exact state-code equality, ignoring the country.

    A code on several lookup rows yields several rows; an unknown or NULL
    code keeps its row with NULL names.
    """
    names = lookup.select(F.col("state_code").alias("_lookup_code"), *LOOKUP_NAMES)
    joined = df.join(names, df[code] == names["_lookup_code"], "left")
    return joined.drop("_lookup_code")


def _left_join(left: DataFrame, right: DataFrame, keys, null_safe=()) -> DataFrame:
    keys = list(keys)
    others = [c for c in right.columns if c not in keys and c not in left.columns]
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *others)
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) if k in null_safe else left[k] == r[f"_r_{k}"] for k in keys]
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def join_venues(reviews: DataFrame, venues: DataFrame, keys=("venue_id", "review_id"), null_safe=()) -> DataFrame:
    """Left join of reviews to venue rows on ``keys``; ids compare plainly (NULL matches nothing).

    Keys listed in ``null_safe`` (the day, when it is added) match NULL to NULL.
    """
    return _left_join(reviews, venues, keys, null_safe)


def join_users(reviews: DataFrame, users: DataFrame, keys=("user_id", "review_id"), null_safe=()) -> DataFrame:
    """Left join of reviews to user rows on ``keys``; ids compare plainly (NULL matches nothing)."""
    return _left_join(reviews, users, keys, null_safe)


def review_count() -> F.Column:
    """Rows counted, reviews without a score included."""
    return F.count(F.lit(1)).alias("review_count")


def review_score_total() -> F.Column:
    """Sum of scores; NULL when no row of the group has one."""
    return F.sum("review_score").alias("review_score_total")


def review_aggregate(inputs: DataFrame, lookup: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Group mart inputs by day and the eight dimensions, NULLs grouping together.

    ``inputs`` carries ``country_raw, state_code, city_name, price_level,
    user_type, review_score`` per review (see ``entities.mart_inputs``).
    Partial aggregation before the shuffle keeps a hot venue cheap.
    """
    enriched = join_state_regions(inputs.withColumn("country_code", normalize_country(F.col("country_raw"))), lookup)
    keys = tuple(extra_keys) + MART_KEYS
    return enriched.groupBy(*keys).agg(review_count(), review_score_total()).select(*extra_keys, *MART_COLUMNS)


def keyed_join_totals(reviews: DataFrame, venues: DataFrame, users: DataFrame, lookup: DataFrame, name: str,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """``partition_date, <name>_count, <name>_total``: rows and scores after joining on the ids and ``extra`` keys."""
    facts = reviews.select("partition_date", "review_id", "venue_id", "user_id", "review_score")
    with_venue = join_venues(facts, venues.select("venue_id", "review_id", *extra, "state_code"), ("venue_id", "review_id", *extra))
    with_user = join_users(with_venue, users.select("user_id", "review_id", *extra, "user_type"), ("user_id", "review_id", *extra))
    joined = join_state_regions(with_user, lookup)
    return joined.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias(f"{name}_count"), F.sum("review_score").alias(f"{name}_total")
    )


def review_aggregate_from_tables(reviews: DataFrame, venues: DataFrame, users: DataFrame, lookup: DataFrame,
                                 day_keys: bool = True) -> DataFrame:
    """The aggregate from the typed tables by their keyed joins.

    With ``day_keys`` the joins also match the day, so a review staged on
    two days meets only its own venue and user rows; without it a fact row
    can meet the venue and user rows of its other days too.
    """
    extra = ("partition_date",) if day_keys else ()
    v = venues.select("venue_id", "review_id", *extra, "country_code", "state_code", "city_name", "price_level")
    u = users.select("user_id", "review_id", *extra, "user_type")
    r = reviews.select("partition_date", "review_id", "venue_id", "user_id", "review_score")
    with_venue = join_venues(r, v, ("venue_id", "review_id") + extra, null_safe=extra)
    joined = join_users(with_venue, u, ("user_id", "review_id") + extra, null_safe=extra)
    return review_aggregate(joined.withColumnRenamed("country_code", "country_raw"), lookup)

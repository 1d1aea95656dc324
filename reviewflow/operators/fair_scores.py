"""Venue scores corrected for how harsh or generous the reviewers are.

A score is taken as the mean of all scores, plus what its user adds, plus what its
venue adds. The users' and venues' parts are the ones that leave the smallest squared
errors, where a pull towards zero keeps those with few reviews near the mean.
That is one linear equation per user and venue. Users are put in terms of venues,
and the venues' equations are solved by conjugate gradients: each step sends a value from
every venue to its users and back, which is two joins with the pairs of user and venue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.json import json_number, json_text
from reviewflow.operators.staging import COPY_ORDER, stage_fields

PULL = 5.0
TOLERANCE = 1e-6
SCORES = (1, 10)


def scored_pairs(raw: DataFrame) -> DataFrame:
    """``user_id, venue_id, reviews, total``: how often each user scored each venue within the documented range, and the sum."""
    reviews = stage_fields(
        raw,
        lambda elements: elements.select(
            *COPY_ORDER,
            json_text("document", "$.user.id").alias("user_id"),
            json_text("document", "$.venue.id").alias("venue_id"),
            json_number("document", "$.score").alias("score"),
        ),
    )
    known = reviews.where("review_id is not null and user_id is not null and venue_id is not null").where(F.col("score").between(*SCORES))
    return known.groupBy("user_id", "venue_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("score").alias("total"))


def _through_users(pairs: DataFrame, by_user: DataFrame) -> DataFrame:
    """``venue_id, back``: what the users' parts (``user_id, part``) add up to over each venue's reviews."""
    return pairs.join(by_user, "user_id").groupBy("venue_id").agg(F.sum(F.col("reviews") * F.col("part")).alias("back"))


def fair_venue_scores(pairs: DataFrame, pull: float = PULL, tolerance: float = TOLERANCE) -> DataFrame:
    """``venue_id, review_count, average_score, fair_score`` from rows like those of ``scored_pairs``.

    Stops once no score can be off by more than ``tolerance``: every eigenvalue of the venues' equations
    is ``pull`` or more, so an error is at most what is left of the equations, divided by it.
    """
    pairs = pairs.checkpoint()
    reviews, total = pairs.agg(F.sum("reviews"), F.sum("total")).first()
    mean = total / reviews if reviews else 0.0
    of_user = F.sum("reviews") + pull
    pairs = pairs.withColumn("above", F.col("total") - mean * F.col("reviews"))
    venues = pairs.groupBy("venue_id").agg(F.sum("reviews").alias("review_count"), F.sum("total").alias("total"), F.sum("above").alias("above"))
    first = _through_users(pairs, pairs.groupBy("user_id").agg((F.sum("above") / of_user).alias("part")))
    weight = F.col("review_count") + pull
    state = venues.join(first, "venue_id").select(
        "venue_id", "review_count", "total", F.lit(0.0).alias("part"), (F.col("above") - F.col("back")).alias("left")
    )
    state = state.withColumn("step", F.col("left") / weight).checkpoint()
    rest, scaled = _sizes(state, weight)
    while rest > (tolerance * pull) ** 2:
        sent = pairs.join(state.select("venue_id", "step"), "venue_id")
        by_user = sent.groupBy("user_id").agg((F.sum(F.col("reviews") * F.col("step")) / of_user).alias("part"))
        moved = state.join(_through_users(pairs, by_user), "venue_id")
        moved = moved.withColumn("change", weight * F.col("step") - F.col("back")).drop("back").checkpoint()
        length = scaled / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        moved = moved.withColumns({"part": F.col("part") + length * F.col("step"), "left": F.col("left") - length * F.col("change")})
        before = scaled
        rest, scaled = _sizes(moved, weight)
        # Read from the checkpoint above in the next pass, whose own checkpoint cuts the lineage again.
        state = moved.withColumn("step", F.col("left") / weight + scaled / before * F.col("step")).drop("change")
    return state.select(
        "venue_id", "review_count", (F.col("total") / F.col("review_count")).alias("average_score"), (mean + F.col("part")).alias("fair_score")
    )


def _sizes(state: DataFrame, weight) -> tuple[float, float]:
    """The squared size of what is left of the equations, plain and divided by each venue's weight."""
    squared = F.col("left") * F.col("left")
    return tuple(state.agg(F.coalesce(F.sum(squared), F.lit(0.0)), F.coalesce(F.sum(squared / weight), F.lit(0.0))).first())

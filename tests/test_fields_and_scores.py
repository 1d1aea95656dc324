"""The fields of the feed and fair venue scores against plain versions. Reviews written here are made up."""

import datetime as dt
import json
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from reviewflow.jobs import models
from reviewflow.operators.fair_scores import fair_venue_scores
from reviewflow.operators.inventory import review_field_inventory
from tests.helpers import rows_of, same_rows

LOADS = "file_name string, partition_date date, json_extract string, loaded_at timestamp_ntz"


def test_every_field_is_listed(spark):
    first, second, at = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.datetime(2024, 1, 3)
    deep = '{"a": ' * 300 + "1" + "}" * 300
    rows = [
        ("f1", first, '[{"id": "x", "user": {"id": 7, "Id": null}, "photos": [{"w": 1}, {"w": 2.5}, "p", [true]], "tags": []}, 5, null, [1]]', at),
        ("f2", second, '[{"id": 1, "id": "last"}, {"id": "x", "user": {"id": "7"}}, {"a.b": {"": false}}]', at),
        ("f2", second, '[{"old": 1}]', at - dt.timedelta(1)),
        ("f3", None, '[{"undated": {}}]', at), ("f4", first, '{"id": 1}', at), ("f5", first, '[{"id": ', at), ("f6", first, "[]", at),
        ("f7", first, f"[{deep}]", at),
    ]
    table = spark.createDataFrame(rows, LOADS)
    found = [row for row in rows_of(review_field_inventory(table.union(table))) if not row[0].startswith("a.a") and row[0] != "a"]
    expected = [
        ("id", "string", 3, first, second), ("user", "object", 2, first, second), ("user.id", "number", 1, first, first),
        ("user.Id", "null", 1, first, first), ("user.id", "string", 1, second, second), ("photos", "array", 1, first, first),
        ("photos[]", "object", 1, first, first), ("photos[]", "string", 1, first, first), ("photos[]", "array", 1, first, first),
        ("photos[].w", "number", 1, first, first), ("photos[][]", "boolean", 1, first, first), ("tags", "array", 1, first, first),
        ("a.b", "object", 1, second, second), ("a.b.", "boolean", 1, second, second), ("undated", "object", 1, None, None),
    ]
    ok, why = same_rows(found, expected)
    assert ok, why


def exact_scores(reviews, pull=5.0):
    """Solve for all users and venues at once."""
    users, venues = ({key: i for i, key in enumerate(sorted({r[side] for r in reviews}))} for side in (0, 1))
    design = np.zeros((len(reviews), len(users) + len(venues)))
    for i, (user, venue, _) in enumerate(reviews):
        design[i, users[user]] = design[i, len(users) + venues[venue]] = 1
    scores = np.array([score for _, _, score in reviews])
    parts = np.linalg.solve(design.T @ design + pull * np.eye(design.shape[1]), design.T @ (scores - scores.mean()))
    return {venue: scores.mean() + parts[len(users) + i] for venue, i in venues.items()}


def test_fair_scores_solve_the_equations(spark):
    drawn = random.Random(5)
    # One venue and one user hold a third of all reviews each; some users are harsh.
    reviews = [
        ("u0" if drawn.random() < 0.33 else f"u{drawn.randrange(60)}", "v0" if drawn.random() < 0.33 else f"v{drawn.randrange(40)}", drawn.randrange(10, 101) / 10)
        for _ in range(3000)
    ]
    reviews = [(user, venue, max(1.0, score - 3) if user < "u3" else score) for user, venue, score in reviews]
    pairs = spark.createDataFrame(reviews, "user_id string, venue_id string, score double").groupBy("user_id", "venue_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("score").alias("total")
    )
    expected = exact_scores(reviews)
    found = {row["venue_id"]: row["fair_score"] for row in fair_venue_scores(pairs).collect()}
    assert found.keys() == expected.keys()
    assert max(abs(found[venue] - expected[venue]) for venue in expected) < 2e-6
    assert fair_venue_scores(pairs.limit(0)).count() == 0


def test_fair_scores_of_the_given_reviews(spark, odd):
    stored = models.reviews_table_build(spark, odd).select("review_id", "user_id", "venue_id", "review_score").collect()
    reviews = [tuple(row)[1:] for row in stored if None not in tuple(row) and 1 <= row["review_score"] <= 10]
    exact = exact_scores(reviews)
    by_venue = defaultdict(list)
    for _, venue, score in reviews:
        by_venue[venue].append(score)
    found = models.fair_venue_scores(spark, odd).collect()
    assert len(found) == len(exact)
    for venue, count, average, fair in found:
        assert count == len(by_venue[venue]) and abs(average - np.mean(by_venue[venue])) < 1e-9
        assert abs(fair - exact[venue]) < 1e-4 * abs(exact[venue])

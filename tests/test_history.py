"""Nights, changes and histories against plain Python versions of what they return, on the given tables.

Reviews in the last tests are made up.
"""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewflow.jobs import common, marts, models
from reviewflow.operators import breaks, same_venues
from reviewflow.operators.audience import shorter_ranges
from reviewflow.operators.mart import MART_KEYS
from reviewflow.plans import nightly
from tests.helpers import rows_of, same_rows


def loads_of(folder):
    """``(file_name, loaded_at, partition_date, reviews)`` of every load, None for a body that is no array."""
    found = {}
    for row in pq.read_table(f"{folder}/review_files.parquet").to_pylist():
        try:
            body = json.loads(row["json_extract"])
        except ValueError:
            body = None
        found[row["file_name"], row["loaded_at"]] = (row["partition_date"], body if isinstance(body, list) else None)
    return [(name, at, *rest) for (name, at), rest in found.items()]


def latest(loads, night):
    newest = {}
    for load in sorted(loads, key=lambda load: load[1]):
        if load[1].date() <= night:
            newest[load[0]] = load
    return list(newest.values())


def id_of(review):
    value = review.get("id") if isinstance(review, dict) else None
    return None if value is None else str(value)


def score_of(review):
    value = review.get("score") if isinstance(review, dict) else None
    try:
        return float(value) if not isinstance(value, bool) and value is not None and str(value).strip() == str(value) else None
    except ValueError:
        return None


def test_each_night_sees_only_what_had_arrived(spark, odd):
    loads = loads_of(odd)
    before, expected = {}, []
    for night in sorted({load[1].date() for load in loads}):
        for day in sorted({load[2] for load in loads if load[1].date() == night and load[2]}):
            reviews = {}
            for _, _, _, body in sorted((load for load in latest(loads, night) if load[2] == day), key=lambda load: load[0]):
                for review in body or []:
                    reviews.setdefault(id_of(review), score_of(review))
            scores = [score for score in reviews.values() if score is not None]
            change = len(reviews) - before[day] if day in before else None
            expected.append((night, day, len(reviews), math.fsum(scores) if scores else None, change))
            before[day] = len(reviews)
    ok, why = same_rows(rows_of(marts.nightly_catch_up_runs(spark, odd)), expected)
    assert ok, why


def some_days(spark, folder):
    return common.raw(spark, folder).where("partition_date is null or partition_date between '2024-02-08' and '2024-02-19'")


def test_missed_nights_end_like_nightly_runs(spark, odd):
    raw, lookup = some_days(spark, odd), common.lookup(spark, odd)
    stop = dt.date(2024, 2, 20)
    at_once, in_turn = common.new_store(spark, "at_once"), common.new_store(spark, "in_turn")
    logs = [nightly.catch_up(at_once, raw, lookup)]
    nightly.catch_up(in_turn, raw, lookup, until=stop)
    for _ in range(2):  # a repeated run changes nothing
        log = nightly.catch_up(in_turn, raw, lookup, after=stop)
    ok, why = same_rows(rows_of(logs[0]), rows_of(log))
    assert ok, why
    for name in ("reviews", "review_aggregate"):  # the last state of every day
        ok, why = same_rows(rows_of(at_once.read(name)), rows_of(in_turn.read(name)))
        assert ok, (name, why)


def test_logged_changes_add_up_to_the_full_build_after_every_night(spark, odd):
    raw, lookup = some_days(spark, odd), common.lookup(spark, odd)
    store = common.new_store(spark, "changes")
    after = None
    for until in (dt.date(2024, 2, 12), dt.date(2024, 2, 20), None):
        log = nightly.follow_mart(store, raw, lookup, after, until)
        known = nightly.known_by(raw, until)
        full = rows_of(marts.review_aggregate(marts.stage_mart_inputs(known), lookup))
        ok, why = same_rows(rows_of(store.read("review_aggregate")), full)
        assert ok, (until, why)
        after = until or after
    again = rows_of(nightly.follow_mart(store, raw, lookup, after))
    ok, why = same_rows(rows_of(log), again)
    assert ok, why
    assert len({tuple(row[name] for name in ("loaded_on", *MART_KEYS)) for row in log.collect()}) == log.count()


def sightings(spark, folder):
    staged = models.reviews_table_build(spark, folder).select("review_id", "partition_date", "review_timestamp")
    venues = models.venues_table_build(spark, folder).drop("partition_date")
    return [row.asDict() for row in staged.where("review_id is not null").join(venues, "review_id").collect()]


def test_places_are_filled_from_earlier_reviews_only(spark, odd):
    rows, expected = sightings(spark, odd), []
    for row in rows:
        values, filled = [], []
        for name in ("city_name", "country_code", "state_code", "price_level"):
            value = row[name]
            if value is None and row["venue_id"] is not None and row["review_timestamp"] is not None:
                known = [r for r in rows if r["venue_id"] == row["venue_id"] and r[name] is not None and r["review_timestamp"] and r["review_timestamp"] < row["review_timestamp"]]
                if known:
                    value = max(known, key=lambda r: (r["review_timestamp"], r["review_id"]))[name]
                    filled.append(name)
            values.append(value)
        expected.append((row["review_id"], row["partition_date"], row["venue_id"], *values, filled))
    found = rows_of(models.venue_as_of_review(spark, odd))
    assert any(row[-1] for row in found)
    ok, why = same_rows(found, expected)
    assert ok, why


def test_periods_give_back_what_reviews_told(spark, odd):
    names = ("venue_name", "address", "city_name", "country_code", "state_code", "price_level")
    told = defaultdict(dict)
    for row in sorted((r for r in sightings(spark, odd) if r["venue_id"] is not None and r["review_timestamp"]), key=lambda r: r["review_id"]):
        told[row["venue_id"]][row["review_timestamp"]] = tuple(row[name] for name in names)
    expected = []
    for venue_id, moments in told.items():
        starts = []
        for moment in sorted(moments):
            if not starts or moments[starts[-1]] != moments[moment]:
                starts.append(moment)
        expected += [(venue_id, start, end, *moments[start]) for start, end in zip(starts, [*starts[1:], None])]
    ok, why = same_rows(rows_of(models.venue_history(spark, odd)), expected)
    assert ok, why


def test_active_users_are_near_the_exact_numbers(spark, odd):
    users = defaultdict(set)
    for row in models.reviews_table_build(spark, odd).select("partition_date", "user_id").collect():
        if None not in tuple(row):
            users[row["partition_date"]].add(row["user_id"])
    found = rows_of(models.active_reviewers_by_range(spark, odd))
    assert {row[:2] for row in found} == {(day, days) for day in users for days in (1, 7, 28, 91, 365)} and len(found) == 5 * len(users)
    for end, days, estimate in found:
        exact = len(set().union(*(users.get(end - dt.timedelta(i), set()) for i in range(days))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_ranges_are_made_of_shorter_ones_without_gaps():
    for days, ranges in ((7, [1]), (28, [1, 7]), (91, [1, 7, 28]), (365, [1, 7, 28, 91]), (9, [1, 4])):
        covered = [back + i for length, back in shorter_ranges(days, ranges) for i in range(length)]
        assert covered == list(range(days))


def test_all_series_hold_each_series(spark, odd):
    lines = marts.dashboard_all_series(spark, odd).cache()
    counts = Counter()
    for row in lines.collect():
        counts[row["grain"], row["period"], row["split_by"]] += row["review_count"]
    assert all(count == counts[grain, period, "none"] for (grain, period, _), count in counts.items())
    assert len({split for _, _, split in counts}) == 9
    for grain, split, single in (("week", "region_name", marts.trend_split_by_region), ("month", "user_type", marts.trend_split_by_user_type)):
        one = lines.where((F.col("grain") == grain) & (F.col("split_by") == split)).drop("grain", "split_by")
        ok, why = same_rows(rows_of(one), rows_of(single(spark, odd)))
        assert ok, why


@pytest.mark.parametrize("levels,starts", [
    ([6.0] * 30, [0]),
    ([6.0, 6.2] * 10 + [8.0, 8.2] * 10, [0, 20]),
    ([5.0, 5.1, 4.9, 5.0] * 3 + [7.0, 7.1, 6.9, 7.0] * 3 + [5.0, 5.1, 4.9, 5.0] * 3, [0, 12, 24]),
    ([1.0, 9.0, 1.0], [0]),
    ([6.0, 6.3, 5.8, 6.1, 5.9, 6.2, 6.0, 5.7, 6.1, 6.0, 5.9, 6.2], [0]),
])
def test_breaks_are_found_where_levels_change(levels, starts):
    assert breaks.level_runs(breaks.np.array(levels)) == starts


def test_runs_hold_each_week_once(spark, odd):
    weeks = Counter(row["region_name"] for row in marts.trend_split_by_region(spark, odd).collect() if row["average_score"] is not None)
    runs = Counter()
    for row in marts.region_score_breaks(spark, odd).collect():
        runs[row["region_name"]] += row["weeks"]
    assert runs == weeks


def test_venues_under_several_ids_are_found(spark):
    day = dt.date(2024, 3, 1)
    rows = [
        ("b", "Tony's Pizza", "12 Main St.", "New York"), ("a", "TONYS PIZZA", "12, Main Street", "new york"), ("c", "Tony Pizzas", "12 Main", "New-York"),
        ("d", "Tony's Pizza", "21 Main St.", "New York"), ("e", "Tony's Pizza", "12 Main St.", "Albany"), ("f", "Corner Grill", "12 Main St.", "New York"),
        ("g", None, "12 Main St.", "New York"), ("h", "!!", "12", "New York"), ("i", "Tony's Pizza", "Main St.", "New York"),
    ]
    venues = spark.createDataFrame([(f"r{i}", day, *row) for i, row in enumerate(rows)], "review_id string, partition_date date, venue_id string, venue_name string, address string, city_name string")
    older = venues.where("venue_id = 'a'").withColumns({"venue_name": F.lit("Old Name"), "partition_date": F.lit(None).cast("date"), "review_id": F.lit("z")})
    found = {row["venue_id"]: (row["place_id"], row["ids"]) for row in same_venues.same_venue_groups(venues.union(older)).collect()}
    assert found == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3)} | {name: (name, 1) for name in "defghi"}

"""Hand-written reviews with known results: full build, window runs, reruns, odd documents.

All review documents, people and places below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reviewflow.jobs import common
from reviewflow.operators.entities import mart_inputs, project_venues
from reviewflow.operators.mart import review_aggregate
from reviewflow.operators.staging import stage_reviews
from reviewflow.plans import builds
from reviewflow.plans.builds import MART, STAGING, Window
from reviewflow.sources.lookup import load_state_lookup
from tests.helpers import rows_of, same_rows

D1, D4 = dt.date(2024, 3, 1), dt.date(2024, 3, 4)
LOADED = dt.datetime(2024, 3, 5, 2, 0)


def review(rid, day, score=None, user=("u1", "FAN"), venue=("v1", "USA", "NY", "Albany", 2), **extra):
    doc = {"id": rid, "date": f"{day.isoformat()}T12:00:00.000Z"}
    if score is not None:
        doc["score"] = score
    if user is not None:
        doc["user"] = {"id": user[0], "type": user[1]}
    if venue is not None:
        doc["venue"] = dict(zip(("id", "country", "state", "city", "priceLevel"), venue))
    doc.update(extra)
    return doc


def golden_raw(spark):
    day1 = [
        review("a", D1, 8.0),
        review("b", D1, "6.5", user=("u2", "FAN"), venue=("v2", "United States", "NY", "Albany", 2)),
        review("c", D1),
        review("a", D1, 8.0),
        review("d", D1, 9.0, user=("u3", "CELEBRITY"), venue=("v3", "England", "LND", "London", 3)),
    ]
    day4 = [
        review("a", D4, 2.0),
        review("e", D4, 5.0, user=(None, "FAN"), venue=(None, "US", "TX", "Austin", 1)),
        review("f", D4, venue=("v4", "AU", "WA", "Perth", 1)),
    ]
    rows = [
        ("partition_date=2024-03-01/2024-03-01.json", D1, json.dumps(day1), LOADED),
        ("partition_date=2024-03-02/2024-03-02.json", dt.date(2024, 3, 2), "[]", LOADED),
        ("partition_date=2024-03-04/2024-03-04.json", D4, json.dumps(day4), LOADED),
    ]
    return spark.createDataFrame(rows, "file_name string, partition_date date, json_extract string, loaded_at timestamp_ntz")


def golden_lookup(spark):
    rows = [("New York", "NY", "Northeast", "Middle Atlantic"), ("Washington", "WA", "West", "Pacific"),
            ("Texas", "TX", "South", "West South Central")]
    return load_state_lookup(spark.createDataFrame(rows, "state_name string, state_code string, region_name string, division_name string"))


FULL_MART = [
    (D1, "US", "NY", "New York", "Northeast", "Middle Atlantic", "Albany", "2", "FAN", 3, 14.5),
    (D1, "GB", "LND", None, None, None, "London", "3", "CELEBRITY", 1, 9.0),
    (D4, "AU", "WA", "Washington", "West", "Pacific", "Perth", "1", "FAN", 1, None),
    (D4, None, None, None, None, None, None, None, None, 1, 5.0),
]


def test_full_build_matches_golden_mart(spark):
    staged = stage_reviews(golden_raw(spark))
    assert staged.count() == 6
    ok, why = same_rows(rows_of(review_aggregate(mart_inputs(staged), golden_lookup(spark))), FULL_MART)
    assert ok, why


def test_window_run_sees_only_its_days(spark):
    store = common.new_store(spark, "golden_window")
    got = builds.window_build(store, golden_raw(spark), golden_lookup(spark), Window("2024-03-04", "2024-03-04"))
    expected = FULL_MART[2:] + [(D4, "US", "NY", "New York", "Northeast", "Middle Atlantic", "Albany", "2", "FAN", 1, 2.0)]
    ok, why = same_rows(rows_of(got), expected)
    assert ok, why


def table_rows(store, name):
    df = store.read(name)
    if "document" in df.columns:
        df = df.withColumn("document", F.to_json("document"))
    return rows_of(df)


def test_reruns_change_nothing_and_append_doubles(spark):
    raw, lookup = golden_raw(spark), golden_lookup(spark)
    store = common.new_store(spark, "golden_rerun")
    builds.full_build(store, raw, lookup)
    before = {name: table_rows(store, name) for name in builds.MODEL_TABLES}
    builds.window_build(store, raw, lookup, Window("2024-03-01", "2024-03-04"))
    for name in builds.MODEL_TABLES:
        ok, why = same_rows(table_rows(store, name), before[name])
        assert ok, (name, why)
    for _ in range(2):
        again = rows_of(builds.window_build(store, raw, lookup, Window("2024-03-04", "2024-03-04")))
    # 'a' is staged again on 03-04: the one-day window cannot see its earlier copy
    assert len(rows_of(store.read(STAGING))) == len(before[STAGING]) + 1
    assert sum(r[-2] for r in again) == 3
    appended = common.new_store(spark, "golden_append")
    builds.append_increment(appended, raw, lookup, Window("2024-03-01", "2024-03-04"))
    twice = builds.append_increment(appended, raw, lookup, Window("2024-03-01", "2024-03-04"))
    assert twice.count() == 2 * len(FULL_MART)


def test_reload_from_empty_drops_the_day(spark):
    store = common.new_store(spark, "golden_empty")
    raw, lookup = golden_raw(spark), golden_lookup(spark)
    builds.full_build(store, raw, lookup)
    empty = store.read(MART).limit(0)
    store.reload_date_range(MART, empty, "2024-03-04", "2024-03-04")
    days = {r.partition_date for r in store.read(MART).collect()}
    assert days == {D1}


def test_upsert_replaces_matching_keys_only(spark):
    store = common.new_store(spark, "golden_upsert")
    raw = golden_raw(spark)
    store.overwrite(STAGING, stage_reviews(raw))
    rescored = [review("a", D1, 1.0), review("d", D1, 1.5, user=("u3", "CELEBRITY"))]
    new_raw = spark.createDataFrame(
        [("partition_date=2024-03-01/again.json", D1, json.dumps(rescored), LOADED)],
        "file_name string, partition_date date, json_extract string, loaded_at timestamp_ntz",
    )
    store.upsert_by_key(STAGING, stage_reviews(new_raw))
    store.upsert_by_key(STAGING, stage_reviews(new_raw))
    staged = {(r.partition_date, r.review_id): r.file_name for r in store.read(STAGING).collect()}
    assert staged[(D1, "b")].endswith("2024-03-01.json")  # not in the new batch: kept
    assert staged[(D1, "d")].endswith("again.json")  # replaced
    assert len(staged) == 6


def test_delete_date_range_and_reversed_bounds(spark):
    store = common.new_store(spark, "golden_delete")
    store.overwrite("raw", golden_raw(spark))
    assert store.delete_date_range("raw", "2024-03-04", "2024-03-01").count() == 3
    left = store.delete_date_range("raw", "2024-03-02", "2024-03-04")
    assert {r.partition_date for r in left.collect()} == {D1}


def test_venue_text_keeps_zip_zeros_and_prints_numbers_short(spark):
    doc = review("q", D1, venue=("v9", "usa", "ny", " albany ", 2.0), zip_note="x")
    doc["venue"]["zip"] = "02134"
    raw = spark.createDataFrame(
        [("partition_date=2024-03-01/z.json", D1, json.dumps([doc]), LOADED)],
        "file_name string, partition_date date, json_extract string, loaded_at timestamp_ntz",
    )
    v = project_venues(stage_reviews(raw)).first()
    assert (v.venue_zip, v.price_level, v.country_code, v.city_name) == ("02134", "2", "usa", " albany ")


@pytest.mark.parametrize("score,expected", [("x", None), ("", None), ("6.5", 6.5), (7, 7.0), (True, None), (None, None)])
def test_score_reading(spark, score, expected):
    raw = spark.createDataFrame(
        [("partition_date=2024-03-01/s.json", D1, json.dumps([review("s", D1, score)]), LOADED)],
        "file_name string, partition_date date, json_extract string, loaded_at timestamp_ntz",
    )
    got = mart_inputs(stage_reviews(raw)).select("review_score").first()[0]
    assert got == expected

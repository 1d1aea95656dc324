"""Feed cut, run windows and landing.

The feed pages, reviews and fetch requests below are made up for the tests.
"""

import datetime as dt
import json

from reviewflow.jobs import common
from reviewflow.operators import feedcut
from reviewflow.operators.runs import resolve_run_windows
from reviewflow.plans import extract
from reviewflow.sources import landing
from reviewflow.sources import raw as raw_source


def pages_of(spark, capture_id, days):
    records = [{"id": f"r{i}", "date": f"{d}T10:00:00.000Z"} for i, d in enumerate(days)]
    rows = [(capture_id, 0, dt.datetime(2024, 3, 5), json.dumps(records[:2])),
            (capture_id, 30, dt.datetime(2024, 3, 5), json.dumps(records[2:])),
            (capture_id, 30, dt.datetime(2024, 3, 5), json.dumps(records[2:])),
            (capture_id, 60, dt.datetime(2024, 3, 5), '{"error": "rate limited"}')]
    return spark.createDataFrame(rows, "capture_id long, offset long, fetched_at timestamp_ntz, body string")


def runs_of(spark, rows):
    return spark.createDataFrame(
        rows, "capture_id long, trigger string, requested_at timestamp_ntz, run_date date, backfill_start date, backfill_end date"
    )


def test_cut_stops_at_first_older_record(spark):
    pages = pages_of(spark, 1, ["2024-03-05", "2024-03-04", "2024-02-28", "2024-03-02"])
    runs = runs_of(spark, [(1, "manual", dt.datetime(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 1), dt.date(2024, 3, 4))])
    kept = feedcut.kept_records(pages, runs).select("review_id").collect()
    assert [r.review_id for r in kept] == ["r1"]
    buckets = {r.partition_date: r.review_ids for r in feedcut.bucket_by_day(pages, runs).collect()}
    assert len(buckets) == 4 and buckets[dt.date(2024, 3, 4)] == ["r1"] and buckets[dt.date(2024, 3, 2)] == []


def test_requests_with_one_or_reversed_bounds_are_rejected(spark):
    runs = runs_of(spark, [
        (1, "manual", dt.datetime(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 1), None),
        (2, "manual", dt.datetime(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 4), dt.date(2024, 3, 1)),
        (3, "scheduled", dt.datetime(2024, 3, 5), dt.date(2024, 3, 5), None, None),
    ])
    got = {r.capture_id: (r.rejected, r.day_count) for r in resolve_run_windows(runs).collect()}
    assert got == {1: (True, None), 2: (True, None), 3: (False, 1)}


def test_landing_round_trip_includes_empty_days(spark):
    pages = pages_of(spark, 1, ["2024-03-05", "2024-03-04", "2024-03-01", "2024-02-20"])
    runs = runs_of(spark, [(1, "manual", dt.datetime(2024, 3, 5), dt.date(2024, 3, 5), dt.date(2024, 3, 1), dt.date(2024, 3, 4))])
    store = common.new_store(spark, "landing_test")
    landed = extract.capture_to_landing(pages, runs, store)
    raw = extract.load_landing(store, landed.path, landed.winners)
    summary = {r.partition_date: (r.record_count, r.review_ids) for r in extract.landed_day_summary(raw).collect()}
    assert summary == {
        dt.date(2024, 3, 1): (1, ["r2"]),
        dt.date(2024, 3, 2): (0, []),
        dt.date(2024, 3, 3): (0, []),
        dt.date(2024, 3, 4): (1, ["r1"]),
    }
    assert store.read("quarantine_pages").count() == 1


def test_files_of_a_hot_day_keep_the_feed_order(spark):
    """Made-up records of one day, more than one file holds."""
    day = spark.createDataFrame([("2024-02-14",)], "d string").selectExpr("cast(d as date) AS partition_date")
    records = spark.range(3000).crossJoin(day).selectExpr("partition_date", "id * 30 AS offset", "0 AS pos", "parse_json(concat('{\"id\":', id, '}')) AS document")
    path = common.new_store(spark, "hot_day").location + "/landing"
    landing.write_landing(landing.json_arrays(records, day, records_per_file=900), path)
    rows = raw_source.review_elements(landing.read_landing(spark, path), keep=("file_name",)).orderBy("file_name", "pos").collect()
    assert [int(row["review_id"]) for row in rows] == list(range(3000))

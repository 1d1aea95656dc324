"""What lost pages ask for, and the latest version of every review, against plain Python versions."""

import datetime as dt
import json
import re
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from reviewflow.operators.feedcut import lost_page_backfills
from reviewflow.streaming import latest_reviews
from reviewflow.streaming.sources import table_stream
from tests.helpers import rows_of, same_rows
from tests.test_streams import split_table

TABLES = ("feed_pages", "relayed_pages")


def array_of(body):
    try:
        found = json.loads(body)
    except ValueError:
        return None
    return found if isinstance(found, list) else None


def day_of(review):
    text = review.get("date") if isinstance(review, dict) else None
    strict = isinstance(text, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,6}Z", text)
    return dt.date.fromisoformat(text[:10]) if strict else None


def windows_of(pages):
    """``pages``: capture_id, offset, fetched_at and body of each."""
    runs = defaultdict(dict)
    for capture_id, offset, fetched_at, body in pages:
        days = [day for day in map(day_of, array_of(body) or []) if day]
        if days:
            runs[capture_id][offset] = (max(days), fetched_at.date())
    gaps = []
    for capture_id, dated in runs.items():
        before, day_before = -1, None
        for offset in sorted(dated):
            day, fetched = dated[offset]
            lost = sum(1 for missing in range(0, offset, 30) if missing > before)
            ends = sorted([day, day_before or fetched])
            if lost:
                gaps.append((*ends, lost, capture_id))
            before, day_before = offset, day
    covered = {start + dt.timedelta(i) for start, end, _, _ in gaps for i in range((end - start).days + 1)}
    found = []
    for start in sorted(day for day in covered if day - dt.timedelta(1) not in covered):
        end = start
        while end + dt.timedelta(1) in covered:
            end += dt.timedelta(1)
        inside = [gap for gap in gaps if start <= gap[0] <= end]
        found.append((start, end, sum(gap[2] for gap in inside), len({gap[3] for gap in inside})))
    return found


def pages_in(folder, name):
    return [tuple(row[column] for column in ("capture_id", "offset", "fetched_at", "body")) for row in {
        (row["capture_id"], row["offset"]): row for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()}.values()]


def test_backfills_neither_overlap_nor_touch(spark):
    def page(run, offset, *days):  # made-up pages
        return run, offset, dt.datetime(2024, 3, 20, 5), json.dumps([{"date": f"2024-03-{day:02}T10:00:00.000Z"} for day in days])

    pages = [
        page(1, 0, 19), page(1, 60, 17, 16), page(1, 90), page(1, 120, 18),  # an empty page is lost; the feed is out of order
        page(2, 30, 12), page(2, 60, 11), page(2, 150, 9),  # the first page is lost, and two more
        page(3, 0, 5), page(3, 60, 5), page(3, 90, 4), page(4, 0, 2), page(4, 75, 1), page(5, 0), (6, 0, dt.datetime(2024, 3, 1), "{"),
    ]
    rows = spark.createDataFrame(pages, "capture_id bigint, offset bigint, fetched_at timestamp_ntz, body string")
    found = rows_of(lost_page_backfills(rows.union(rows)))
    day = dt.date(2024, 3, 1).replace
    assert sorted(found) == [(day(day=1), day(day=2), 2, 1), (day(day=5), day(day=5), 1, 1), (day(day=9), day(day=20), 5, 2)]
    assert same_rows(found, windows_of(pages))[0]
    assert lost_page_backfills(rows.limit(0)).count() == 0


def latest_of(folder):
    newest = {}
    for name in TABLES:
        for capture_id, offset, fetched_at, body in pages_in(folder, name):
            for pos, review in enumerate(array_of(body) or []):
                review_id = review.get("id") if isinstance(review, dict) else None
                if review_id is not None:
                    version = ((fetched_at, capture_id, offset, pos, name), review)
                    newest[str(review_id)] = max(newest.get(str(review_id), version), version, key=lambda v: v[0])
    return {review_id: (order, review) for review_id, (order, review) in newest.items()}


def test_latest_versions_survive_restarts_and_late_pages(spark, odd):
    source, folder = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    pieces = [piece for name in TABLES for piece in split_table(odd, name, 4, reverse=True)]
    pieces.append(("feed_pages_again.parquet", pieces[0][1]))  # pages that arrive once more at the end
    for stop_after in (5, len(pieces)):
        for file_name, part in pieces[:stop_after]:
            pq.write_table(part, f"{source}/{file_name}")
        streams = {name: table_stream(spark, source, name, 1) for name in TABLES}
        latest_reviews.start_latest_stream(streams, f"{folder}/out", f"{folder}/checkpoint", merged=2).awaitTermination()
    found = {
        row["review_id"]: (tuple(row[name] for name in latest_reviews.DELIVERY_ORDER), json.loads(row["review_json"]))
        for row in latest_reviews.read_latest(spark, f"{folder}/out", merged=2).collect()
    }
    assert found == latest_of(odd)


def test_every_batch_is_read_once():
    for merged in (2, 3, 10):
        for batches in range(1, 250):
            held = []
            for folder in latest_reviews.folders_to_read("", batches, merged):
                level, batch = (int(part.split("=")[1]) for part in folder.split("/")[1:])
                held += range(batch + 1 - merged**level, batch + 1)
                assert (batch + 1) % merged**level == 0
            assert sorted(held) == list(range(batches))


def test_no_batch_gives_no_review(spark):
    assert latest_reviews.read_latest(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/none").count() == 0

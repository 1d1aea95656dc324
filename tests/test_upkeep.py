"""Rejected values, checks before an export, and erased accounts. All reviews and people are made up for the tests."""

import json

from pyspark.sql import functions as F

from reviewflow.jobs import common, marts, models
from reviewflow.operators.feedcut import feed_page_gaps
from reviewflow.plans.builds import STAGING
from tests.helpers import rows_of, same_rows


def test_gaps_are_found_across_slices(spark, monkeypatch):
    monkeypatch.setattr("reviewflow.operators.feedcut.PAGES_PER_SLICE", 2)
    offsets = [(1, 60), (1, 90), (1, 90), (1, 270), (2, 0), (2, 30)]
    gaps = rows_of(feed_page_gaps(spark.createDataFrame(offsets, "capture_id long, offset long")))
    expected = [(1, o, None, 60, 2) for o in (0, 30)] + [(1, o, 90, 270, 5) for o in (120, 150, 180, 210, 240)]
    assert [(c, o, b, a, n) for c, o, b, a, n in sorted(gaps, key=lambda g: g[1])] == expected


def test_every_failing_cast_is_among_the_rejects(spark, odd):
    rejects = models.typed_rejects_by_file(spark, odd).select("review_id", F.explode(F.arrays_zip("fields", "raw_values")).alias("f")).select("review_id", "f.*")
    failures = models.cast_failures_report(spark, odd).select("review_id", "field", "raw_value")
    assert failures.count() > 0
    assert failures.exceptAll(rejects).isEmpty()


def person(account, deleted, **more):
    return {"id": account, "type": "FAN", "deleted": deleted, "firstName": "Ann", "email": "ann@example.com", **more}


def test_erasing_changes_nothing_else(spark, odd):
    personal = ("first_name", "last_name", "username", "email", "apple_id", "facebook_id")
    erased, before = models.erase_deleted_users(spark, odd), models.users_table_build(spark, odd)
    ok, why = same_rows(rows_of(erased.drop("erased", *personal)), rows_of(before.drop(*personal)))
    assert ok, why
    kept = erased.where("not erased").drop("erased")
    assert kept.exceptAll(before).isEmpty()
    assert erased.where("erased").count() > 0


def test_failed_checks_publish_nothing(spark, odd, monkeypatch):
    stores = []
    new_store = common.new_store
    monkeypatch.setattr(common, "new_store", lambda *args: stores.append(new_store(*args)) or stores[-1])
    checks = marts.quality_gate(spark, odd).collect()
    assert len(checks) == 9 and not any(r["gate_passed"] for r in checks)
    assert stores[0].exists("review_aggregate") and not stores[0].exists("review_aggregate_extract")

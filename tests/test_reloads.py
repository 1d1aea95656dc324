"""Later loads, late days, interrupted runs and failing writes. All reviews are made up for the tests."""

import datetime as dt
import json
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.json import json_number
from reviewflow.jobs import common, marts
from reviewflow.operators.entities import mart_inputs
from reviewflow.operators.history import counted_spans, day_reloads, load_spans
from reviewflow.operators.mart import review_aggregate
from reviewflow.operators.staging import stage_mart_inputs, stage_reviews
from reviewflow.plans import builds, extract
from reviewflow.plans.builds import MART, MODEL_TABLES, Window
from reviewflow.sources.raw import LOAD_KEY, flatten_json_array, review_elements, unreadable_elements
from reviewflow.streaming.raw_stream import STAGING, StagingMaintainer
from tests.helpers import rows_of, same_rows
from tests.test_golden import D1, D4, LOADED, golden_lookup, golden_raw, review

RAW_SCHEMA = "file_name string, partition_date date, json_extract string, loaded_at timestamp_ntz"
LATER = LOADED + dt.timedelta(days=1)


def raw_file(spark, name, day, body, loaded_at=LOADED):
    body = body if isinstance(body, str) else json.dumps(body)
    return spark.createDataFrame([(name, day, body, loaded_at)], RAW_SCHEMA)


@pytest.mark.parametrize("repeated", ['{"id":"b","id":"b"}', '{"no":"id"}'])
def test_every_element_is_a_review(spark, repeated):
    """Texts have no id, even one that holds a document, and neither has an object that repeats a key."""
    raw = raw_file(spark, "f", D4, f'[{{"id":"a"}}, {repeated}, {{"id":"c","score":7.5}}, "{{\\"id\\":\\"z\\"}}", "text"]')
    assert [r["review_id"] for r in flatten_json_array(raw).orderBy("pos").collect()] == ["a", None, "c", None, None]
    assert [r["text"] for r in unreadable_elements(raw).orderBy("pos").collect()][-2:] == ['{"id":"z"}', "text"]
    staged = {(r["review_id"], r["pos"]) for r in stage_reviews(raw).collect()}
    assert staged == {("a", 0), (None, 1), ("c", 2)}
    store = common.new_store(spark, "odd_elements")
    StagingMaintainer(store)(raw, 0)
    assert {(r["review_id"], r["pos"]) for r in store.read(STAGING).collect()} == staged


def test_fields_read_before_the_dedup_give_the_same_aggregate(spark, odd):
    raw = common.raw(spark, odd)
    columns = ["partition_date", "review_id", "country_raw", "state_code", "city_name", "price_level", "user_type", "review_score"]
    ok, why = same_rows(rows_of(stage_mart_inputs(raw).select(columns)), rows_of(mart_inputs(stage_reviews(raw)).select(columns)))
    assert ok, why


def test_no_document_is_shuffled_for_a_trend(spark, odd):
    plan = marts.trend_by_week(spark, odd)._jdf.queryExecution().executedPlan().toString()
    exchanges = plan.split("Exchange ")[1:]
    assert exchanges
    assert not any(name in exchange.split("\n")[1] for exchange in exchanges for name in ("json_extract", "document"))


def exchanged(df):
    """The columns of each shuffle in a plan."""
    return [part.split("\n")[1] for part in df._jdf.queryExecution().executedPlan().toString().split("Exchange ")[1:]]


def test_no_file_is_shuffled_to_find_unreadable_elements(spark):
    assert not any("json_extract" in columns for columns in exchanged(unreadable_elements(golden_raw(spark))))


def test_no_file_is_shuffled_to_log_the_nights(spark, odd):
    """And a review that stays as it is has one row, however many nights reload its day."""
    assert not any("json_extract" in columns for columns in exchanged(day_reloads(common.raw(spark, odd))))
    loads = [raw_file(spark, "f", D4, [review("a", D4, 8.0)])]
    loads += [raw_file(spark, "g", D4, [review("b", D4, float(i))], LOADED + dt.timedelta(days=i)) for i in range(1, 5)]
    raw = reduce(DataFrame.union, loads)
    copies = review_elements(raw).withColumn("review_score", json_number("document", "$.score")).join(load_spans(raw), list(LOAD_KEY))
    assert counted_spans(copies).count() == 5
    assert [r["review_score_total"] for r in day_reloads(raw).orderBy("loaded_on").collect()] == [8.0, 9.0, 10.0, 11.0, 12.0]


def test_a_window_run_writes_its_documents_once_before_the_upsert(spark, monkeypatch):
    store, lookup, day = common.new_store(spark, "written_once"), golden_lookup(spark), Window(D4, D4)
    builds.window_build(store, golden_raw(spark), lookup, day)
    copied, scratch = [], store._scratch
    monkeypatch.setattr(store, "_scratch", lambda df, *more: copied.extend(df.columns) or scratch(df, *more))
    builds.window_build(store, golden_raw(spark), lookup, day)
    assert copied and "document" not in copied


def test_a_window_run_drops_reviews_that_a_later_load_lacks(spark):
    store, lookup, day = common.new_store(spark, "reload_removed"), golden_lookup(spark), Window(D4, D4)
    first = raw_file(spark, "f", D4, [review("a", D4, 8.0), review("b", D4, 6.0)])
    builds.window_build(store, first, lookup, day)
    second = first.union(raw_file(spark, "f", D4, [review("a", D4, 8.0)], LATER))
    assert [r["review_count"] for r in builds.window_build(store, second, lookup, day).collect()] == [1]


def test_a_review_that_gets_its_day_later_is_kept_once(spark):
    store, lookup = common.new_store(spark, "late_day"), golden_lookup(spark)
    keep_up = StagingMaintainer(store, lookup)
    keep_up(raw_file(spark, "f", None, [review("a", D4, 8.0)]), 0)
    assert [r["partition_date"] for r in store.read(STAGING).collect()] == [None]
    keep_up(raw_file(spark, "g", D4, [review("a", D4, 8.0)], LATER), 1)
    assert [r["partition_date"] for r in store.read(STAGING).collect()] == [D4]
    assert [r["review_count"] for r in store.read(MART).collect()] == [1]


def test_a_small_batch_leaves_other_days_unwritten(spark):
    store = common.new_store(spark, "small_batch")
    keep_up = StagingMaintainer(store, golden_lookup(spark))

    def files(day):
        return {r[0] for name in (STAGING, MART) for r in store.read(name).where(F.col("partition_date") == day).select(F.input_file_name()).collect()}

    keep_up(raw_file(spark, "f", D1, [review("a", D1, 8.0)]).union(raw_file(spark, "g", D4, [review("b", D4, 6.0)])), 0)
    first, last = files(D1), files(D4)
    keep_up(raw_file(spark, "h", D4, [review("c", D4, 3.0)], LATER), 1)
    assert files(D1) == first and not files(D4) & last
    assert store.read(MART).agg(F.sum("review_count"), F.sum("review_score_total")).first() == (3, 17.0)


def test_landing_loaded_twice_changes_nothing(spark, sf001):
    store = common.new_store(spark, "load_twice")
    counts = []
    for _ in range(2):
        landed = extract.capture_to_landing(common.pages(spark, sf001), common.runs(spark, sf001), store)
        counts.append(rows_of(extract.landed_day_summary(extract.load_landing(store, landed.path, landed.winners))))
    ok, why = same_rows(*counts)
    assert ok, why


def test_a_failing_export_leaves_the_old_one(spark):
    store = common.new_store(spark, "failing_export")
    store.publish("extract", spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        store.publish("extract", spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")))
    assert store.read("extract").count() == 3
    assert store.publish("extract", spark.range(5)).count() == 5


@pytest.mark.parametrize("done", [0, 1, 3])
def test_a_rerun_ends_like_a_clean_run_wherever_the_first_stopped(spark, done):
    raw, lookup, window = golden_raw(spark), golden_lookup(spark), Window(D4, D4)
    store = common.new_store(spark, "stopped")
    builds.window_build(store, raw, lookup, Window("2024-03-01", "2024-03-04"))
    if done:
        builds.window_build(store, raw, lookup, window, only=MODEL_TABLES[:done])
    builds.window_build(store, raw, lookup, window)
    staged = stage_reviews(raw, D4, D4)
    ok, why = same_rows(rows_of(store.read(MART).where(F.col("partition_date") == D4)), rows_of(review_aggregate(mart_inputs(staged), lookup)))
    assert ok, why


def test_joins_by_ids_alone_count_other_days_too(spark, sf001):
    days = marts.mart_by_reference_joins(spark, sf001).collect()
    assert days
    assert all(r["reference_count"] >= r["dated_count"] >= r["fact_rows"] for r in days)
    assert any(r["reference_count"] > r["dated_count"] for r in days)

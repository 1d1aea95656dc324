"""The nightly load: catch up on every night on which raw files arrived since the last run.

A run takes all missed nights at once. Tables get the newest state of each
touched day; the logs get a row for each night, as if it had been run by itself.
Running it again for the same nights changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.operators.entities import mart_inputs
from reviewflow.operators.history import day_reloads, mart_changes, mart_of_changes
from reviewflow.operators.mart import review_aggregate
from reviewflow.operators.staging import replay_daily
from reviewflow.plans.builds import MART, STAGING, TYPED
from reviewflow.plans.store import TableStore

NIGHT_LOG = "night_log"
CHANGE_LOG = "mart_change_log"
NIGHT = "loaded_on"


def known_by(raw: DataFrame, night: dt.date | None) -> DataFrame:
    """The loads that had arrived by the end of a night; all of them for None."""
    return raw if night is None else raw.where(F.col("loaded_at").cast("date") <= F.lit(night))


def catch_up(store: TableStore, raw: DataFrame, lookup: DataFrame, after: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Run all nights later than ``after``, up to ``until``; returns the log of reloaded days.

    Every day with a load in those nights is built afresh from the loads known by ``until``, and replaced in
    staging, the typed tables and the aggregate. Other days stay.
    """
    known = known_by(raw, until)
    nights = day_reloads(known)
    log = store.upsert_by_key(NIGHT_LOG, nights if after is None else nights.where(F.col(NIGHT) > F.lit(after)), ("partition_date", NIGHT))
    recent = log if after is None else log.where(F.col(NIGHT) > F.lit(after))
    days = [row[0] for row in recent.select("partition_date").distinct().collect()]
    staged = store.replace_days(STAGING, replay_daily(known.where(F.col("partition_date").isin(days))), days)
    staged = staged.where(F.col("partition_date").isin(days))
    tables = {name: project(staged) for name, project in TYPED.items()} | {MART: review_aggregate(mart_inputs(staged), lookup)}
    if not store.exists(MART):
        store.overwrite_all(tables, in_place=TYPED)
        return log
    for name, rows in tables.items():
        store.replace_days(name, rows, days, in_place=name in TYPED)
    return log


def follow_mart(store: TableStore, raw: DataFrame, lookup: DataFrame, after: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Log how each night later than ``after``, up to ``until``, changed the aggregate, and apply it; returns the log.

    The stored aggregate is what the log adds up to, so it equals a full build of the loads known by ``until``.
    """
    changes = mart_changes(known_by(raw, until), lookup)
    log = store.replace_partitions(CHANGE_LOG, changes if after is None else changes.where(F.col(NIGHT) > F.lit(after)), NIGHT)
    recent = log if after is None else log.where(F.col(NIGHT) > F.lit(after))
    days = [row[0] for row in recent.select("partition_date").distinct().collect()]
    changed = F.col("partition_date").isin([day for day in days if day is not None])
    changed = changed | F.col("partition_date").isNull() if None in days else changed
    store.replace_days(MART, mart_of_changes(log.where(changed)), days)
    return log

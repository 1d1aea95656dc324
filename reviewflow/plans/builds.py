"""Model builds: raw table to staging, typed tables and the daily aggregate.

``full_build`` rebuilds every model from all raw history. ``window_build``
is the daily or backfill run: it stages only the window's raw days, upserts
staging and the typed tables on (partition_date, review_id) and reloads the
window's days of the aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reviewflow.operators.entities import mart_inputs, project_reviews, project_users, project_venues
from reviewflow.operators.mart import review_aggregate
from reviewflow.operators.staging import stage_reviews
from reviewflow.plans.store import TableStore
from reviewflow.sources.raw import in_window

STAGING = "staging"
# The rows staged by the last window run alone. The aggregate is made of them, so a review that a
# later load no longer has is not counted, though the upsert leaves it in staging.
FRESH = "window_staging"
REVIEWS = "reviews"
USERS = "users"
VENUES = "venues"
MART = "review_aggregate"
MODEL_TABLES = (STAGING, REVIEWS, USERS, VENUES, MART)
TYPED = {REVIEWS: project_reviews, USERS: project_users, VENUES: project_venues}


@dataclass(frozen=True)
class Window:
    """An inclusive pair of days a run loads."""

    start: object
    end: object


def full_build(store: TableStore, raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Build all five models from all of ``raw``, replacing them whole; returns the aggregate.

    Staging is written once and read back for the typed tables and the
    aggregate, so the raw documents are parsed and deduplicated only once.
    These four only read staging and are written side by side.
    """
    staged = store.overwrite(STAGING, stage_reviews(raw))
    tables = {name: project(staged) for name, project in TYPED.items()}
    return store.overwrite_all(tables | {MART: review_aggregate(mart_inputs(staged), lookup)}, in_place=TYPED)[MART]


def window_build(store: TableStore, raw: DataFrame, lookup: DataFrame, window: Window,
                 only: tuple[str, ...] = MODEL_TABLES) -> DataFrame:
    """One incremental run over ``window``; returns the aggregate's window rows.

    ``only`` limits the run to some models, as when a run resumes; every
    step is idempotent, so repeating a step or the whole run is safe.
    """
    fresh = store.overwrite(FRESH, stage_reviews(raw, window.start, window.end))
    if STAGING in only:
        store.upsert_table(STAGING, FRESH)
    for name, project in TYPED.items():
        if name in only:
            store.upsert_by_key(name, project(fresh), in_place=True)
    if MART in only:
        store.reload_date_range(MART, review_aggregate(mart_inputs(fresh), lookup), window.start, window.end)
    return in_window(store.read(MART), window.start, window.end)


def append_increment(store: TableStore, raw: DataFrame, lookup: DataFrame, window: Window) -> DataFrame:
    """The keyless append mode: stage the window alone and append its aggregate rows."""
    staged = stage_reviews(raw, window.start, window.end)
    return store.append(MART, review_aggregate(mart_inputs(staged), lookup))

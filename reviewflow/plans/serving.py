"""Publishing the trailing slice of the aggregate after the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewflow.operators.trends import filter_trailing_days
from reviewflow.plans.store import TableStore

EXPORT_DAYS = 181


def export_extract(store: TableStore, mart: DataFrame, name: str, as_of, gate_passed: bool,
                   days: int = EXPORT_DAYS) -> DataFrame | None:
    """Replace the extract table ``name`` with the mart's trailing ``days`` before ``as_of``.

    The new slice is written as a version of its own and only then shown,
    so a failing query or write leaves the previous extract intact. A
    failed quality gate skips the export and keeps the old extract.
    Returns the published extract, or None when nothing is published.
    """
    if not gate_passed:
        return store.read(name) if store.exists(name) else None
    fresh = filter_trailing_days(mart, as_of, days)
    return store.publish(name, fresh)

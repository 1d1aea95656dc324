"""Inputs and table stores for the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewflow.plans.store import TableStore
from reviewflow.session import new_run_folder
from reviewflow.sources import tables
from reviewflow.sources.lookup import load_state_lookup

# Defaults of the jobs' parameters: a one-week backfill window, the export day and a reload cut-off.
DEFAULT_WINDOW = ("2024-02-10", "2024-02-16")
DEFAULT_AS_OF = "2024-07-01"
DEFAULT_SINCE = "2024-03-01 00:00:00"


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return tables.review_files(spark, folder)


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.feed_pages(spark, folder)


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.fetch_runs(spark, folder)


def lookup(spark: SparkSession, folder: str) -> DataFrame:
    return load_state_lookup(tables.state_regions(spark, folder))


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A fresh database for one run of a job, below the shared folder."""
    location = new_run_folder(spark, label)
    return TableStore(spark, f"{label}_{uuid.uuid4().hex[:12]}", location)

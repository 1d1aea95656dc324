"""Raw file loads as a stream, keeping staging (and the aggregate) equal to a full build.

Each micro-batch:

1. writes its distinct loads into a folder named after the batch id
   (replacing it, so a replayed batch adds nothing twice) and its
   unreadable loads into a quarantine folder;
2. finds the days the batch touches: the days of its loads and of every
   earlier load of the same file names, since a later load replaces them;
3. recomputes, for those days only, the best element of every review id
   within the day (latest load per file, then file name, then position)
   and replaces those days of the ``day_best`` table;
4. stages the ids of those days anew, each from its earliest day in
   ``day_best``, and rewrites only the days that hold one of them, in
   staging and optionally in the aggregate.

Only touched days are parsed again, and the result does not depend on the
order in which loads arrive or on how batches are split. A batch that stopped
part way names the same days when it is replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.json import parse_array
from reviewflow.operators.entities import mart_inputs
from reviewflow.operators.mart import review_aggregate
from reviewflow.operators.staging import dedupe_earliest
from reviewflow.plans.store import TableStore
from reviewflow.sources.raw import latest_loads, review_elements

DAY_BEST = "day_best"
STAGING = "staging"
MART = "review_aggregate"


def best_per_day(loads: DataFrame) -> DataFrame:
    """Per (day, review id) the element of the latest loads that a one-day staging would keep."""
    elements = review_elements(latest_loads(loads))
    order = (F.col("file_name").asc(), F.col("pos").asc())
    return dedupe_earliest(elements, key=("partition_date", "review_id"), order=order).select(
        "partition_date", "review_id", "file_name", F.col("pos").cast("int").alias("pos"), "document"
    )


class StagingMaintainer:
    """``foreachBatch`` sink maintaining ``day_best``, ``staging`` and optionally the aggregate."""

    def __init__(self, store: TableStore, lookup: DataFrame | None = None):
        self.store = store
        self.lookup = lookup
        self.loads_path = f"{store.location}/loads"
        self.quarantine_path = f"{store.location}/quarantine"

    def _all_loads(self) -> DataFrame:
        return self.store.spark.read.parquet(self.loads_path).drop("batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        loads = batch.dropDuplicates(["file_name", "loaded_at"]).select("file_name", "partition_date", "json_extract", "loaded_at")
        # Sorted by day, so that a later read of some days skips most row groups.
        written = f"{self.loads_path}/batch_id={batch_id}"
        loads.sortWithinPartitions("partition_date").write.mode("overwrite").parquet(written)
        loads = self.store.spark.read.schema(loads.schema).parquet(written)
        loads.where(parse_array("json_extract").isNull()).write.mode("overwrite").parquet(
            f"{self.quarantine_path}/batch_id={batch_id}"
        )
        everything = self._all_loads()
        names = loads.select("file_name").distinct()
        touched = [r[0] for r in everything.join(names, "file_name", "left_semi").select("partition_date").distinct().collect()]
        if not touched:
            return
        self.store.replace_days(DAY_BEST, best_per_day(everything.where(on_days(touched))), touched)
        self._restage(touched)

    def _restage(self, touched: list) -> None:
        """Stage the ids anew that touched days hold, or held when they were last staged."""
        best = self.store.read(DAY_BEST)
        staged = self.store.read(STAGING) if self.store.exists(STAGING) else best.limit(0)
        ids = best.where(on_days(touched)).select("review_id").union(staged.where(on_days(touched)).select("review_id"))
        ids = ids.distinct().withColumnRenamed("review_id", "_id").checkpoint()
        same = F.col("review_id").eqNullSafe(F.col("_id"))
        copies = best.join(ids, same, "left_semi")
        days = list({row[0] for row in copies.select("partition_date").distinct().collect()} | set(touched))
        others = staged.where(on_days(days)).join(ids, same, "left_anti")
        staged = self.store.replace_days(STAGING, others.unionByName(dedupe_earliest(copies)), days)
        if self.lookup is not None:
            fresh = review_aggregate(mart_inputs(staged.where(on_days(days))), self.lookup)
            self.store.replace_days(MART, fresh, days)


def on_days(days: list) -> Column:
    """Whether a row is of one of the days, None being no day."""
    dated = F.col("partition_date").isin([day for day in days if day is not None])
    return dated | F.col("partition_date").isNull() if None in days else dated


def start_raw_stream(loads: DataFrame, store: TableStore, checkpoint: str, lookup: DataFrame | None = None,
                     available_now: bool = True):
    """Start maintaining staging (and the aggregate when ``lookup`` is given) from a stream of raw loads."""
    writer = loads.writeStream.foreachBatch(StagingMaintainer(store, lookup)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

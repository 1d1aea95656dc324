"""Managed, date-partitioned Parquet tables in one database.

Plain Parquet has no DELETE or MERGE, so the writes are built from what it
does have:

* a window reload writes the new rows to a scratch table first, replaces
  the window's day partitions from it with a dynamic partition overwrite,
  then drops window days that no longer have rows;
* an upsert writes the incoming rows to a scratch table, merges them with
  the stored rows of the days they touch (a null-safe anti join on the key)
  and replaces only those days.

Computing into a scratch table before touching the target means a job that
stops part way leaves every day either old or new, and a rerun of the same
window converges to the same tables. Scratch tables are dropped by the run
that made them.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_COLUMN = "partition_date"
# Table property holding the column order a table was created with; partitioned
# tables otherwise read back with the partition column last.
COLUMN_ORDER = "reviewflow.columns"


def window_days(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    """Every day of an inclusive window (a run's window is short and bounded)."""
    start = dt.date.fromisoformat(str(start))
    end = dt.date.fromisoformat(str(end))
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


@contextlib.contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Overwrite only the partitions present in the written rows, then restore the setting."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class TableStore:
    """Tables of one database, each partitioned by ``partition_date``.

    Rows are rebalanced by day and adaptive execution sizes the files,
    splitting a hot day over several tasks.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    # names and reads -------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        """The table, columns in the order it was created with."""
        df = self.spark.table(self.qualified(name))
        props = {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}
        order = props.get(COLUMN_ORDER)
        return df.select(*order.split(",")) if order else df

    def days(self, name: str) -> list[dt.date | None]:
        """The table's day partitions, from catalog metadata (no data scan)."""
        out = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect():
            value = row[0].split("=", 1)[1]
            out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else dt.date.fromisoformat(value))
        return out

    # writes ----------------------------------------------------------
    def overwrite(self, name: str, df: DataFrame, partition_by: str | None = DATE_COLUMN, in_place: bool = False) -> DataFrame:
        """Replace the whole table with ``df``.

        ``in_place`` is for rows read from a table of the same partitions and not moved since:
        they lie together already, and are written where they are read.
        """
        if partition_by and not in_place:
            # Cluster rows by day so each day is written by few tasks; adaptive
            # execution still splits a hot day into several files.
            df = df.hint("rebalance", partition_by)
        # Documents are mostly text, which this codec stores in less space than the default one.
        writer = df.write.mode("overwrite").format("parquet").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.saveAsTable(self.qualified(name))
        order = ",".join(df.columns)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('{COLUMN_ORDER}' = '{order}')")
        return self.read(name)

    def overwrite_all(self, tables: dict[str, DataFrame], in_place: Iterable[str] = ()) -> dict[str, DataFrame]:
        """Replace several whole tables that don't read one another, side by side; ``in_place`` names those to write as in ``overwrite``."""
        with ThreadPoolExecutor(len(tables)) as pool:
            written = {name: pool.submit(inheritable_thread_target(self.spark)(self.overwrite), name, df, in_place=name in in_place) for name, df in tables.items()}
            return {name: table.result() for name, table in written.items()}

    def append(self, name: str, df: DataFrame, partition_by: str | None = DATE_COLUMN) -> DataFrame:
        """Add ``df`` to the table, creating it if missing; nothing is removed."""
        if self.exists(name):
            df.select(*self.spark.table(self.qualified(name)).columns).write.insertInto(self.qualified(name))
        else:
            self.overwrite(name, df, partition_by)
        return self.read(name)

    def _scratch(self, df: DataFrame, partition_by: str | None, in_place: bool = False) -> str:
        name = f"scratch_{uuid.uuid4().hex[:12]}"
        self.overwrite(name, df, partition_by, in_place)
        return name

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _replace_days_from(self, name: str, scratch: str) -> None:
        # insertInto matches columns by position, in the table's physical order.
        target_columns = self.spark.table(self.qualified(name)).columns
        with dynamic_partition_overwrite(self.spark):
            self.read(scratch).select(*target_columns).write.insertInto(self.qualified(name), overwrite=True)

    def drop_days(self, name: str, days: Iterable[dt.date | None]) -> None:
        """Drop day partitions of a managed table, None being the one without a day (missing days are ignored)."""
        values = ["NULL" if d is None else f"DATE'{d.isoformat()}'" for d in days]
        specs = [f"PARTITION ({DATE_COLUMN} = {value})" for value in values]
        for i in range(0, len(specs), 200):
            chunk = ", ".join(specs[i : i + 200])
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {chunk}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Show ``df`` under ``name`` once it is completely written.

        ``name`` is a view of the newest version. Writing a version touches no
        earlier one, so readers see the old rows until the view is switched,
        and for good if the write fails.
        """
        version = f"{name}_{uuid.uuid4().hex[:12]}"
        self.overwrite(version, df, None)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT * FROM {self.qualified(version)}")
        return self.read(name)

    def delete_date_range(self, name: str, start, end) -> DataFrame:
        """Remove every row whose day lies in the inclusive window; reversed bounds remove nothing."""
        if self.exists(name) and str(start) <= str(end):
            wanted = set(window_days(start, end))
            self.drop_days(name, [d for d in self.days(name) if d in wanted])
        return self.read(name)

    def reload_date_range(self, name: str, df: DataFrame, start, end) -> DataFrame:
        """Make the window's days hold exactly ``df``'s rows; other days stay.

        ``df`` should only hold rows of the window. The table is created when
        missing; window days without new rows are dropped.
        """
        return self.replace_days(name, df, window_days(start, end))

    def replace_days(self, name: str, df: DataFrame, days: Iterable[dt.date | None], in_place: bool = False) -> DataFrame:
        """Make each listed day hold exactly ``df``'s rows of that day; unlisted days stay.

        The days need not be contiguous; listed days left without rows are dropped.
        """
        if not self.exists(name):
            return self.overwrite(name, df, DATE_COLUMN, in_place)
        scratch = self._scratch(df, DATE_COLUMN, in_place)
        try:
            self._replace_days_from(name, scratch)
            loaded = set(self.days(scratch))
            self.drop_days(name, [d for d in days if d not in loaded])
        finally:
            self._drop(scratch)
        return self.read(name)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> DataFrame:
        """Replace the partitions that ``df`` has rows of, in a table partitioned by any column; others stay."""
        if not self.exists(name):
            return self.overwrite(name, df, partition_by)
        columns = self.spark.table(self.qualified(name)).columns
        with dynamic_partition_overwrite(self.spark):
            df.select(*columns).hint("rebalance", partition_by).write.insertInto(self.qualified(name), overwrite=True)
        return self.read(name)

    def upsert_by_key(self, name: str, df: DataFrame, keys: Sequence[str] = (DATE_COLUMN, "review_id"),
                      in_place: bool = False) -> DataFrame:
        """Replace stored rows whose key matches an incoming row; keep the rest.

        Keys compare null-safely, so a NULL review id replaces the stored
        NULL-id row of its day instead of piling up. The day must be part of
        the key: only days that incoming rows touch are read and rewritten.
        """
        if DATE_COLUMN not in keys:
            raise ValueError(f"the upsert key must include {DATE_COLUMN}")
        if not self.exists(name):
            return self.overwrite(name, df, DATE_COLUMN, in_place)
        scratch = self._scratch(df, DATE_COLUMN, in_place)
        try:
            return self.upsert_table(name, scratch, keys)
        finally:
            self._drop(scratch)

    def upsert_table(self, name: str, source: str, keys: Sequence[str] = (DATE_COLUMN, "review_id")) -> DataFrame:
        """``upsert_by_key`` with the rows of the table ``source``."""
        if not self.exists(name):
            return self.overwrite(name, self.read(source), DATE_COLUMN, in_place=True)
        touched = self.days(source)
        days = [d for d in touched if d is not None]
        cond = F.col(DATE_COLUMN).isin(days) if days else F.lit(False)
        if None in touched:
            cond = cond | F.col(DATE_COLUMN).isNull()
        old, fresh = self.read(name).where(cond), self.read(source)
        incoming = fresh.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
        match = [old[k].eqNullSafe(incoming[f"_new_{k}"]) for k in keys]
        merged = old.join(incoming, match, "left_anti").unionByName(fresh.select(*old.columns))
        # Spark writes all new days beside the table before it puts any in place, so the table may be read here.
        columns = self.spark.table(self.qualified(name)).columns
        with dynamic_partition_overwrite(self.spark):
            merged.select(*columns).hint("rebalance", DATE_COLUMN).write.insertInto(self.qualified(name), overwrite=True)
        return self.read(name)

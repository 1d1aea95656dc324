"""Fetch runs leave their landing days, tables and extracts, and land a day's records in feed order."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F
from reviewflow.plans import runs
from reviewflow.plans.builds import MODEL_TABLES
from reviewflow.sources.landing import json_arrays, read_landing, write_landing


def test_a_day_lands_in_feed_order_and_an_empty_one_as_an_empty_array(spark):
    full, empty = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    records = spark.range(40).select(
        F.lit(full).alias("partition_date"), (F.col("id") * 30).alias("offset"), F.lit(0).alias("pos"), F.struct("id").alias("document")
    )
    days = spark.createDataFrame([(full,), (empty,)], "partition_date date")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_landing(json_arrays(records, days, records_per_file=60), f"{folder}/landing")
    files = read_landing(spark, f"{folder}/landing").orderBy("file_name").collect()
    assert [doc["id"] for row in files for doc in json.loads(row.json_extract)] == list(range(40))
    assert [row.json_extract for row in files if row.partition_date == empty] == ["[]"]

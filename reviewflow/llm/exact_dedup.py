"""Exact copies of texts, found with an extendible-hash index kept in shared files.

A text's 64-bit hash is its key, and a bucket holds the keys that share their
leading bits. A bucket with too many keys is split by one more bit, which may
double the directory, until every bucket fits. Texts are then placed in their
buckets, where equal keys are told apart by the bytes of their texts.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.session import new_run_folder

BUCKET_KEYS = 20_000
# A directory of 2 ** 20 slots takes some 16 MB in every task. Of more texts than fill it, its buckets hold more each.
LARGEST_DIRECTORY = 20
# By how many bits a directory is larger at first than equally full buckets need.
SPARE_BITS = 4


def whole_text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def leading_bits(key: str, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


class Directory(NamedTuple):
    """``depths`` has a row ``(slot, depth)`` for each value of the first ``bits`` bits that a key has: by how many of them its bucket is split."""

    depths: DataFrame
    bits: int

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """Add ``bucket``, the first slot of the bucket that the row's ``key`` belongs to; a key of an unknown slot is in none of the texts."""
        below = F.lit(self.bits) - F.col("depth")
        bucket = F.call_function("shiftleft", F.call_function("shiftrightunsigned", F.col("slot"), below), below)
        placed = rows.withColumn("slot", leading_bits("key", self.bits)).join(F.broadcast(self.depths), "slot")
        return placed.withColumn("bucket", bucket).drop("slot", "depth")


def grow_directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> Directory:
    """Split buckets until none holds more than ``bucket_keys`` distinct values of ``key``."""
    finest = keys.select("key").distinct().groupBy(leading_bits("key", LARGEST_DIRECTORY).alias("slot")).agg(F.count(F.lit(1)).alias("held")).checkpoint()
    total = finest.agg(F.sum("held")).first()[0] or 1
    bucket_keys = max(bucket_keys, total >> (LARGEST_DIRECTORY - SPARE_BITS))
    bits = min(LARGEST_DIRECTORY, SPARE_BITS + math.ceil(math.log2(max(1, total / bucket_keys))))

    def held_by_slots() -> DataFrame:
        return finest.groupBy(F.shiftright("slot", LARGEST_DIRECTORY - bits).alias("slot")).agg(F.sum("held").alias("held"))

    while bits < LARGEST_DIRECTORY and (held_by_slots().agg(F.max("held")).first()[0] or 0) > bucket_keys:
        bits += 1
    slots = held_by_slots()
    depths = slots.select("slot", "held", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    prefix = F.call_function("shiftrightunsigned", F.col("slot"), F.lit(bits) - F.col("depth")).alias("prefix")
    fitting = depths.groupBy("depth", prefix).agg(F.sum("held").alias("held"), F.collect_list("slot").alias("slots"))
    shallowest = (
        fitting.where((F.col("held") <= bucket_keys) | (F.col("depth") == bits))
        .select(F.explode("slots").alias("slot"), "depth")
        .groupBy("slot")
        .agg(F.min("depth").alias("depth"))
    )
    return Directory(shallowest.checkpoint(), bits)


def build_index(docs: DataFrame, folder: str) -> tuple[DataFrame, Directory]:
    """Write the index of ``docs`` below ``folder``: one entry per distinct text with its largest doc_id and number of copies.

    Inside a bucket, texts are grouped by key and then by their bytes, so texts whose keys collide stay apart.
    Copies are first combined where they are read, so that a text with any share of the rows crosses
    the network once per task. Each file belongs to the task that owns a range of buckets, and is sorted
    by bucket and key: entries whose keys collide follow one another.
    """
    keyed = docs.select("doc_id", F.xxhash64(whole_text()).alias("key"), whole_text().alias("body"))
    directory = grow_directory(keyed)
    entries = (
        directory.with_bucket(keyed)
        .groupBy("bucket", "key", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
        .checkpoint()
    )
    entries.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key").write.parquet(f"{folder}/entries")
    return docs.sparkSession.read.parquet(f"{folder}/entries"), directory


def copy_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Of equal texts the row with the largest doc_id stays. A null text equals
    the empty one. Rows that repeat a doc_id and its text count in
    ``group_size`` and share their verdict; a null doc_id stays only where
    all ids of its text are null. ``docs`` may have any other columns.
    """
    index, directory = build_index(docs, new_run_folder(docs.sparkSession, "text-index"))
    keyed = docs.select("doc_id", F.xxhash64(whole_text()).alias("key"), F.sha2(whole_text(), 256).alias("text_sha256"))
    return directory.with_bucket(keyed).join(index, ["bucket", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: one for each distinct text, that with the largest doc_id.

    Rows are matched by doc_id and text, which spreads them evenly however
    many copies a text has. Of rows that repeat both, one stays.
    """
    index, _ = build_index(docs, new_run_folder(docs.sparkSession, "text-index"))
    named = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")
    rows = docs.select(F.struct("*").alias("doc"), named, F.sha2(whole_text(), 256).alias("text_sha256"))
    staying = index.select(F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("id"), "text_sha256")
    return rows.join(staying, ["id", "text_sha256"], "left_semi").dropDuplicates(["id", "text_sha256"]).select("doc.*")

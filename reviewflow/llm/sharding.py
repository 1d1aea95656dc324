"""Sharding by weighted rendezvous hashing of record keys.

Every shard draws a number for a key, and the record goes to the shard with the
best draw. Adding a shard moves only the records for which the new one wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.running import hash_position, running_totals


def shard_of(key: Column, weights: list[float]) -> Column:
    """The winning shard, 0 to ``len(weights) - 1``; a shard twice the weight gets twice the keys."""
    draws = []
    for shard, weight in enumerate(weights):
        drawn = hash_position(key, seed=shard) + F.lit(2.0**-54)  # never 0
        draws.append(F.struct((F.lit(float(weight)) / -F.log(drawn)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def place_documents(docs: DataFrame, weights: list[float]) -> DataFrame:
    """``doc`` (the whole input row), ``shard`` and ``slot``, the record's gapless place in its shard from 0.

    ``docs`` needs ``doc_id``, the stable key; a null one is a key like any
    other. Slots follow a hash of the key, so a shard is also shuffled. Rows
    that repeat a key share its shard and take neighbouring slots.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        hash_position("doc_id", seed=-1).alias("position"),
        F.lit(1).alias("one"),
    )
    placed = running_totals(rows, ["shard"], "position", "one", "place")
    return placed.select("doc", "shard", (F.col("place") - 1).alias("slot"))


def write_shards(docs: DataFrame, weights: list[float], folder: str) -> DataFrame:
    """Write ``docs`` as one folder of Parquet files per shard and return them as read back: ``doc``, ``slot``, ``shard``."""
    place_documents(docs, weights).write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.parquet(folder)

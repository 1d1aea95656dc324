"""Mixing sources to target weights with a cap on how often a source repeats.

Targets come from capped water-filling: a source that would exceed its cap is
clamped to it, and what it leaves is shared by weight among the others, until
none is above. The final level is where the capped shares add up to the total,
so it is read off the sources sorted by cap per unit of weight.

Documents are then taken whole: each as often as its source's target fits in
whole, and a seeded choice of them once more for the rest. The choice is a cut
on a hash of the id, kept per source, so no document has to be moved or ranked
to learn its number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.llm.running import hash_position, running_totals

MAX_EPOCHS = 3
SEED = 7
# A document above this share of its source is long: chosen first, so that the short ones can even out the sum.
LONG_SHARE = 0.01
# Tables of sources up to this size go to every task; larger ones are joined by source.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ... ``cycle`` and again, over sources by code point with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", (place % cycle + 1).cast("double"))


def fill_targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and a positive ``weight``.

    The targets add up to the sum of all sizes. Works on the table of sources alone.
    """
    cap = F.col("source_size") * float(max_epochs)
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("_level", cap / F.col("weight"))
        .withColumn("_capped", F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("_open_weight", F.sum("weight").over(onward))
        .withColumn("_share", (F.sum("source_size").over(everything) - F.col("_capped")) / F.col("_open_weight"))
        # The first source that its share does not fill sets the level for itself and all after it.
        .withColumn("_final", F.min(F.when(F.col("_share") <= F.col("_level"), F.struct("_level", "_share"))).over(everything)["_share"])
        .withColumn("target", F.least(cap, F.col("weight") * F.col("_final")))
        .drop("_level", "_capped", "_open_weight", "_share", "_final")
    )


def plan_mix(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, long_cut, short_cut``.

    A document is taken ``whole`` times, and once more if its position is at
    most the cut for its length.
    """
    sized = docs.select("source", word_count(F.col("text")).alias("size"), hash_position("doc_id", seed=seed).alias("position")).checkpoint()
    sources = fill_targets(cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), max_epochs)
    sources = sources.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    sources = sources.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()
    marked = with_source(sized.where("size > 0"), sources).select(
        "source", "size", "position", "rest", "source_size", (F.col("size") > LONG_SHARE * F.col("source_size")).alias("long")
    )
    summed = running_totals(marked, ["source", "long"], "position", "size", "total").checkpoint()
    # A document is taken if the budget reaches its middle: the sum then misses the budget by half a document at most.
    middle = F.col("total") - F.col("size") / 2
    long_size = summed.where("long").groupBy("source").agg(F.sum("size").alias("long_size"))
    long_taken = (
        with_source(summed.where("long"), long_size)
        .where(middle <= F.col("long_size") * F.col("rest") / F.col("source_size"))
        .groupBy("source")
        .agg(F.sum("size").alias("long_taken"), F.max("position").alias("long_cut"))
    ).checkpoint()
    short_cut = (
        with_source(summed.where("not long"), long_taken)
        .where(middle <= F.col("rest") - F.coalesce("long_taken", F.lit(0)))
        .groupBy("source")
        .agg(F.max("position").alias("short_cut"))
    )
    planned = with_source(with_source(sources, long_taken), short_cut)
    return planned.select("source", "source_size", "target", "whole", "long_cut", "short_cut").checkpoint()


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Left join a table with one row per source; null is a source of its own."""
    named = sources.withColumnRenamed("source", "_source").select("_source", *[c for c in sources.columns if c not in rows.columns])
    if sources.count() <= BROADCAST_SOURCES:
        named = F.broadcast(named)
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix_copies(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document: ``doc`` (the whole input row), ``size``, ``source_size``, ``target``, ``copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. One row per input row,
    in the same sources by the same seed on every run. Documents without words
    are taken as often as their source is taken whole. Rows that share a
    doc_id share the choice; a null doc_id is an id like any other.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"), hash_position("doc_id", seed=seed).alias("position")
    )
    planned = with_source(rows, plan_mix(docs, max_epochs, seed))
    cut = F.when(F.col("size") > LONG_SHARE * F.col("source_size"), F.col("long_cut")).otherwise(F.col("short_cut"))
    once_more = F.coalesce((F.col("size") > 0) & (F.col("position") <= cut), F.lit(False)).cast("int")
    return planned.select("doc", "size", "source_size", "target", (F.col("whole") + once_more).alias("copies"))


def mixed(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with the columns of ``docs``."""
    copies = mix_copies(docs, max_epochs, seed).where("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")

"""Running totals inside groups that may hold any share of the rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What one task sorts at a time.
ROWS_PER_CHUNK = 10_000


def hash_position(*key: Column | str, seed: int = 0) -> Column:
    """A repeatable position in [0, 1) for a key, spread evenly; equal keys share it."""
    return F.shiftrightunsigned(F.xxhash64(*key, F.lit(seed)), 11) / F.lit(float(2**53))


def running_totals(rows: DataFrame, groups: list[str], position: str, amount: str, out: str) -> DataFrame:
    """Add ``out``: the group's sum of ``amount`` up to and including the row, by rising ``position``.

    Positions are spread evenly over [0, 1), so equal slices of that range hold
    about ``ROWS_PER_CHUNK`` rows at most. Each slice is summed by itself and
    starts from the total of the slices before it; no task ever sorts a whole group.
    Null group values form a group. ``rows`` is read three times and moved once: the
    total before a slice comes as one more row at its start, so nothing is joined.
    """
    slices = max(1, math.ceil(rows.count() / ROWS_PER_CHUNK))
    cut = rows.withColumn("_slice", F.floor(F.col(position) * slices))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy(*groups, "_slice").agg(F.sum(amount).alias("_sum"))
    before = F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias(amount)
    starts = sums.select(*groups, "_slice", before, F.lit(-1.0).alias(position))
    inside = Window.partitionBy(*groups, "_slice").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    return (
        cut.unionByName(starts, allowMissingColumns=True)
        .withColumn(out, F.sum(amount).over(inside))
        .where(F.col(position) >= 0)
        .drop("_slice")
    )

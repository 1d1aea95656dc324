"""Queries over the aggregate: trailing slices, drill-downs, averages and trend series.

Counts and totals are additive, so any coarser grain sums them; an average
is always summed total over summed count, never a mean of means.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.dates import GRAINS, as_date, days_before, period_start

METRICS = ("review_count", "review_score_total", "average_score")
DIMENSIONS = (
    "country_code",
    "state_code",
    "state_name",
    "region_name",
    "division_name",
    "city_name",
    "price_level",
    "user_type",
)


def filter_trailing_days(mart: DataFrame, as_of, days: int = 181, column: str = "partition_date") -> DataFrame:
    """Rows with ``as_of - days <= day < as_of``: the day itself is excluded."""
    day = F.col(column)
    end = as_date(as_of)
    return mart.where((day >= days_before(end, days)) & (day < end))


def filter_dimensions(mart: DataFrame, selections: Mapping[str, Sequence[str | None]]) -> DataFrame:
    """Keep rows matching any listed value of every selected dimension (exact match).

    Listing ``None`` keeps rows where that dimension is NULL.
    """
    cond = F.lit(True)
    for dim, values in selections.items():
        concrete = [v for v in values if v is not None]
        match = F.col(dim).isin(concrete) if concrete else F.lit(False)
        if any(v is None for v in values):
            match = match | F.col(dim).isNull()
        cond = cond & match
    return mart.where(cond)


def summed_metrics() -> list:
    """Count, total and average of a group of aggregate rows."""
    count = F.sum("review_count").cast("long")
    total = F.sum("review_score_total")
    return [count.alias("review_count"), total.alias("review_score_total"), F.try_divide(total, count).alias("average_score")]


def average_score(mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, total and average per ``keys`` (NULL keys form their own row)."""
    return mart.groupBy(*keys).agg(*summed_metrics())


def with_period(mart: DataFrame, grain: str, column: str = "partition_date") -> DataFrame:
    """Add ``period``, the start of the row's day, week (Monday) or month; NULL days are dropped."""
    return mart.where(F.col(column).isNotNull()).withColumn("period", period_start(F.col(column), grain))


def trend_by_period(mart: DataFrame, grain: str) -> DataFrame:
    """One row per period with rows: count, total and average."""
    return average_score(with_period(mart, grain), ["period"])


def trend_split_by(mart: DataFrame, grain: str, dimension: str) -> DataFrame:
    """One series per value of ``dimension`` (compared exactly; NULL is a series)."""
    return average_score(with_period(mart, grain), ["period", dimension])


def trend_metric(mart: DataFrame, grain: str, metric: str | None = None, split_by: str | None = None,
                 filters: Mapping[str, Sequence[str | None]] | None = None) -> DataFrame:
    """The dashboard query: drill down, roll up to a grain, optionally split, pick metrics.

    ``metric`` None keeps all three metrics; otherwise only the one named.
    """
    if filters:
        mart = filter_dimensions(mart, filters)
    keys = ["period"] + ([split_by] if split_by else [])
    out = average_score(with_period(mart, grain), keys)
    if metric is None:
        return out
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, not {metric!r}")
    return out.select(*keys, metric)


def all_series(mart: DataFrame) -> DataFrame:
    """Every line the dashboard can draw: each granularity, whole or split by each dimension.

    ``split_by`` is ``none`` or a dimension, and ``split_value`` its value, NULL also for the dimension's own
    NULLs. All splits are summed per day in one pass; weeks and months are made of the days.
    """
    day, dimensions = "partition_date", DIMENSIONS
    sets = [[day], *[[day, name] for name in dimensions]]
    split = [(F.grouping(name) == 0, name) for name in dimensions]
    days = mart.where(F.col(day).isNotNull()).groupingSets(sets, day, *dimensions).agg(
        F.sum("review_count").alias("review_count"),
        F.sum("review_score_total").alias("review_score_total"),
        F.coalesce(*[F.when(used, F.lit(name)) for used, name in split], F.lit("none")).alias("split_by"),
        F.coalesce(*[F.when(used, F.col(name)) for used, name in split]).alias("split_value"),
    )
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), period_start(F.col(day), grain).alias("period")) for grain in GRAINS])
    lines = days.select(F.explode(periods).alias("at"), "split_by", "split_value", "review_count", "review_score_total")
    return average_score(lines.select("at.*", "split_by", "split_value", "review_count", "review_score_total"), ["grain", "period", "split_by", "split_value"])

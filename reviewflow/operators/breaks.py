"""Weeks in which a series of average scores moved to a lasting new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LEAST_POINTS = 4
PENALTY = 3.0
SAME_COST = 1e-9
RUNS = "region_name string, first_week date, last_week date, weeks bigint, level double, level_change double"


def level_runs(values: np.ndarray) -> list[int]:
    """Where the runs of a series start, 0 first, so that squared distances to the runs' means plus the price of cuts are smallest.

    A run has four points at least. A cut costs ``3 * v * ln(n)``, ``v`` being half the mean squared step between
    neighbours: what a steady series with such steps would hardly ever save. Of equal costs, fewer and then earlier cuts win.
    """
    n = len(values)
    if n < 2 * LEAST_POINTS:
        return [0]
    price = PENALTY * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best: dict[int, tuple[float, list[int]]] = {0: (-price, [])}
    for end in range(LEAST_POINTS, n + 1):
        chosen = None
        for start in [s for s in best if s <= end - LEAST_POINTS]:
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            cost, cuts = best[start][0] + max(spread, 0.0) + price, [*best[start][1], start]
            if chosen is None or cost < chosen[0] - SAME_COST or (cost <= chosen[0] + SAME_COST and (len(cuts), cuts) < (len(chosen[1]), chosen[1])):
                chosen = (cost, cuts)
        best[end] = chosen
    return best[n][1]


def runs_of_region(series: pd.DataFrame) -> pd.DataFrame:
    """One row per run of one region's series."""
    series = series.sort_values("period")
    values = series["average_score"].to_numpy(float)
    starts = level_runs(values)
    parts = [slice(start, end) for start, end in zip(starts, [*starts[1:], len(values)])]
    levels = [values[part].mean() for part in parts]
    weeks = series["period"].to_numpy()
    return pd.DataFrame({
        "region_name": series["region_name"].iloc[0],
        "first_week": [weeks[part][0] for part in parts],
        "last_week": [weeks[part][-1] for part in parts],
        "weeks": [part.stop - part.start for part in parts],
        "level": levels,
        "level_change": [None, *np.diff(levels)],
    })


def score_breaks(weekly: DataFrame) -> DataFrame:
    """Runs of a steady level in each region's weekly averages (``region_name``, ``period``, ``average_score``).

    A region has one row a week, so its series fits a task however many reviews there are.
    """
    series = weekly.where("average_score is not null").select("region_name", "period", "average_score")
    return series.groupBy("region_name").applyInPandas(runs_of_region, RUNS)

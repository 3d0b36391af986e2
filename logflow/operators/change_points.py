"""Years in which a station's temperature level shifts, by cutting its series at the least possible cost."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workers receive these helpers by value, so they need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST = 5


def best_cuts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where to cut a series into level stretches of at least ``shortest`` values.

    The cost is the squared distance of each value from its stretch's mean, and for each cut
    ``2 * ln(n)`` times the variance of the series. Among equally cheap ways the one with the fewest cuts is taken,
    then the one that cuts earlier. Solved from the end: the best way on from each place is
    the cheapest first stretch and the best way on from there.
    """
    n = len(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values.astype(float) ** 2))
    whole = squares[n] - sums[n] ** 2 / n
    penalty, same = 2 * math.log(n) * whole / n, 1e-9 * max(1.0, whole)
    cost, cuts, then = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + np.where(ends == n, 0, penalty + cost[ends])
        count = np.where(ends == n, 0, 1 + cuts[ends])
        cheapest = np.flatnonzero(total <= total.min() + same)
        best = min(cheapest, key=lambda i: (count[i], ends[i]))
        cost[start], cuts[start], then[start] = total[best], count[best], ends[best]
    found, at = [], int(then[0])
    while at < n:
        found.append(at)
        at = int(then[at])
    return found


def change_points(yearly: DataFrame, fewest_years: int = 2 * SHORTEST) -> DataFrame:
    """``station, year, level_before, level_after`` for each shift in the yearly maxima of a station.

    ``year`` is the first one of the new level. Years that are not four digits are left out, and so are
    stations with fewer than ``fewest_years``. A task holds the years of one station.
    """
    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("year", ignore_index=True)
        values, rows = series["max_temperature"].to_numpy(), []
        if len(values) >= fewest_years:
            edges = [0, *best_cuts(values), len(values)]
            levels = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
            rows = [(series["station"][0], series["year"][cut], *pair) for cut, pair in zip(edges[1:], zip(levels, levels[1:]))]
        return pd.DataFrame(rows, columns=["station", "year", "level_before", "level_after"])

    return yearly.where(F.regexp_like("year", F.lit("^[0-9]{4}$"))).select("station", F.col("year").cast("int"), "max_temperature") \
        .groupBy("station").applyInPandas(shifts, "station string, year int, level_before double, level_after double")
